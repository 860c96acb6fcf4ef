-- Documents per queue, owner and aging bucket on every extract day, and the change since the extract before.
WITH items AS (
    SELECT * FROM ap_snapshot_items
    QUALIFY row_number() OVER (PARTITION BY extract_date, reference ORDER BY line_id) = 1
),
documents AS (
    SELECT extract_date, 'materials' AS queue, company_code, vendor, CASE
        WHEN extract_date - document_date <= 20 THEN 'A Vencer'
        WHEN extract_date - document_date <= 25 THEN 'Atencao'
        ELSE 'Critico' END AS bucket
    FROM items
    UNION ALL
    SELECT extract_date, 'workflow', company_code, vendor, CASE
        WHEN days_to_due <= 0 THEN 'Vencido' WHEN days_to_due BETWEEN 1 AND 10 THEN 'Atenção' ELSE 'A Vencer' END
    FROM (SELECT DISTINCT extract_date, document_id, company_code, vendor, days_to_due FROM ap_snapshot_workflow)
),
owned AS (
    SELECT extract_date, queue, bucket, coalesce(CASE
        WHEN company_code = 'ADN' THEN 'owner_1'
        WHEN company_code = 'BRP' THEN 'owner_2'
        WHEN company_code = 'PAM' THEN 'owner_3'
        WHEN company_code IN ('CPA', 'EGA', 'HCO', 'AHB', 'HNB', 'HRB', 'CPH', 'HSF') THEN 'owner_4'
    END,
        CASE WHEN vendor IS NULL OR length(vendor) < 7 THEN 'CE/IC' ELSE 'ERROR' END) AS responsavel
    FROM documents
),
days AS (SELECT extract_date FROM ap_snapshot_items UNION SELECT extract_date FROM ap_snapshot_workflow),
grid AS (SELECT * FROM days, (SELECT DISTINCT queue, responsavel, bucket FROM owned)),
counted AS (
    SELECT g.extract_date, g.queue, g.responsavel, g.bucket, count(o.queue) AS documents
    FROM grid g LEFT JOIN owned o USING (extract_date, queue, responsavel, bucket)
    GROUP BY ALL
)
SELECT *, documents - lag(documents) OVER (PARTITION BY queue, responsavel, bucket ORDER BY extract_date) AS change
FROM counted
