-- Materials bronze: the first line (smallest line_id) of each invoice reference.
SELECT line_id, company_code, document_type, document_date, posting_date, vendor, vendor_name, reference, item_text
FROM (
    SELECT *, row_number() OVER (PARTITION BY reference ORDER BY line_id) AS rn
    FROM ap_line_items
    WHERE ledger = 'MAT'
)
WHERE rn = 1
