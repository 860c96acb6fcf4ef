-- Vendor items report: reportable vendor lines typed by the carrier list.
SELECT i.line_id, i.vendor, i.document_type, i.net_due_date,
       CASE WHEN c.vendor IS NOT NULL THEN 'FRETE' ELSE 'NOTA' END AS tipo
FROM ap_line_items i
LEFT JOIN (SELECT vendor FROM ap_vendor_lists WHERE list_name = 'carriers') c ON c.vendor = i.vendor
WHERE i.ledger = 'VEND'
  AND i.vendor IS NOT NULL
  AND substr(i.vendor, 1, 3) <> '309'
  AND i.document_type IS NOT NULL
