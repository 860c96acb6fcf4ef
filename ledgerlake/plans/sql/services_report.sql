-- Services report: service lines with owner and urgency-aware aging.
SELECT
    i.line_id,
    i.company_code,
    i.vendor,
    i.posting_date,
    DATE '2023-07-03' AS hoje,
    CAST(DATE '2023-07-03' - i.posting_date AS INTEGER) AS dias,
    coalesce(CASE
        WHEN i.company_code = 'ADN' THEN 'owner_1'
        WHEN i.company_code = 'BRP' THEN 'owner_2'
        WHEN i.company_code = 'PAM' THEN 'owner_3'
        WHEN i.company_code IN ('CPA', 'EGA', 'HCO', 'AHB', 'HNB', 'HRB', 'CPH', 'HSF') THEN 'owner_4'
    END, 'ERROR') AS responsavel,
    CASE
        WHEN s.flag = 'URGENTE' THEN 'Urgente'
        WHEN DATE '2023-07-03' - i.posting_date <= 24 THEN 'Atencao'
        ELSE 'Critico'
    END AS aging
FROM ap_line_items i
LEFT JOIN (SELECT vendor, flag FROM ap_vendor_lists WHERE list_name = 'critical_services') s
    ON s.vendor = i.vendor
WHERE i.ledger = 'SERV'
