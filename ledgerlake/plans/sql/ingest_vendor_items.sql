-- Vendor-item bronze: vendor lines unchanged.
SELECT line_id, company_code, vendor, document_type, net_due_date, amount
FROM ap_line_items
WHERE ledger = 'VEND'
