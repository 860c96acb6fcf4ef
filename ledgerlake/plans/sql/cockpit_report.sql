-- Cockpit report: age since the strict MM/dd/yyyy transfer date and its bucket.
WITH c AS (
    SELECT cockpit_id, date_transferred,
        CASE WHEN regexp_matches(substr(date_transferred, 1, 10), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
             THEN try_strptime(substr(date_transferred, 1, 10), '%m/%d/%Y')::DATE END AS transferred
    FROM ap_cockpit
)
SELECT
    cockpit_id,
    date_transferred,
    CAST(DATE '2023-07-03' - transferred AS INTEGER) AS dias_aging,
    CASE
        WHEN DATE '2023-07-03' - transferred < 0 THEN 'A Vencer'
        WHEN DATE '2023-07-03' - transferred BETWEEN 1 AND 5 THEN 'Atenção'
        ELSE 'Critico'
    END AS aging
FROM c
