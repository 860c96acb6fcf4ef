-- First five line items in extract order.
SELECT line_id, ledger, company_code, document_no, reference
FROM ap_line_items
ORDER BY line_id
LIMIT 5
