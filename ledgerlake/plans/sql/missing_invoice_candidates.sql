-- Workflow documents whose reference is that of an invoice not received, but for blanks and letter case.
WITH mat AS (
    SELECT * FROM ap_line_items WHERE ledger = 'MAT'
    QUALIFY row_number() OVER (PARTITION BY reference ORDER BY line_id) = 1
),
missing AS (
    SELECT * FROM mat m WHERE NOT EXISTS (
        SELECT 1 FROM ap_workflow v
        WHERE v.company_code = m.company_code AND v.reference = m.reference AND v.document_date = m.document_date)
)
SELECT m.line_id, v.document_id, m.company_code, m.reference, v.reference AS queue_reference,
       CAST(v.document_date - m.document_date AS INTEGER) AS date_gap, coalesce(v.vendor = m.vendor, false) AS same_vendor
FROM missing m JOIN ap_workflow v
    ON v.company_code = m.company_code AND upper(trim(v.reference, ' ')) = upper(trim(m.reference, ' '))
WHERE trim(m.reference, ' ') <> ''
