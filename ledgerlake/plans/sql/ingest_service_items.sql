-- Services bronze: service lines unchanged.
SELECT line_id, company_code, vendor, posting_date, value_date, item_text, sent_sheet
FROM ap_line_items
WHERE ledger = 'SERV'
