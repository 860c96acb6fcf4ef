-- Workflow documents sharing company, trimmed upper-case reference, vendor and gross amount with another document.
WITH keyed AS (
    SELECT document_id, company_code, upper(trim(reference)) AS invoice_reference, vendor, gross_amount, document_date
    FROM ap_workflow
    WHERE company_code IS NOT NULL AND trim(reference) <> '' AND vendor IS NOT NULL
),
groups AS (
    SELECT company_code, invoice_reference, vendor, gross_amount, count(*) AS documents,
        min(document_id) AS first_document_id
    FROM keyed
    GROUP BY 1, 2, 3, 4
    HAVING count(*) > 1
)
SELECT k.document_id, k.company_code, k.invoice_reference, k.vendor, k.gross_amount, k.document_date,
    g.documents, g.first_document_id, k.document_id <> g.first_document_id AS is_repeat
FROM keyed k
JOIN groups g ON g.company_code = k.company_code AND g.invoice_reference = k.invoice_reference
    AND g.vendor = k.vendor AND g.gross_amount IS NOT DISTINCT FROM k.gross_amount
