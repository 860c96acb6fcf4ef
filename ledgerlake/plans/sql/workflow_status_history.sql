-- Runs of one exception reason per workflow document, from all extracts at once (gaps and islands).
WITH days AS (
    SELECT extract_date, lead(extract_date) OVER (ORDER BY extract_date) AS next_date,
           row_number() OVER (ORDER BY extract_date) AS n
    FROM (SELECT DISTINCT extract_date FROM ap_snapshot_workflow)
),
seen AS (
    SELECT DISTINCT w.document_id, replace(w.exception_reason, 'Brazil - ', '') AS exception_reason, d.*
    FROM ap_snapshot_workflow w JOIN days d USING (extract_date)
),
islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY document_id, exception_reason ORDER BY n) AS island
    FROM seen
)
SELECT document_id, exception_reason, min(extract_date) AS valid_from, arg_max(struct_pack(d := next_date), n).d AS valid_to,
       count(*) AS extracts
FROM islands
GROUP BY document_id, exception_reason, island
