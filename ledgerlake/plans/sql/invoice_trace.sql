-- Rows of each invoice (company and reference) in every payables extract.
WITH seen AS (
    SELECT company_code, reference, 'cockpit' AS place, vendor, NULL::DATE AS document_date FROM ap_cockpit
    UNION ALL SELECT company_code, reference, 'workflow', vendor, document_date FROM ap_workflow
    UNION ALL SELECT company_code, reference, ledger, vendor, document_date FROM ap_line_items
    UNION ALL SELECT company_code, bill_of_lading, 'freight', NULL, document_date FROM (SELECT DISTINCT * FROM ap_freight_moves)
)
SELECT company_code, reference,
    count(*) FILTER (place = 'cockpit'), count(*) FILTER (place = 'workflow'),
    count(*) FILTER (place = 'MAT'), count(*) FILTER (place = 'SERV'), count(*) FILTER (place = 'VEND'),
    count(*) FILTER (place = 'freight'), count(DISTINCT vendor), min(document_date)
FROM seen
WHERE company_code IS NOT NULL AND regexp_matches(reference, '[^ ]')
GROUP BY company_code, reference
