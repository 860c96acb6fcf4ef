-- Assets under construction with the state of the projects behind them, on 2023-07-03.
WITH rec AS (
    SELECT file_name, line_no, split_part(line, chr(9), 1) AS receiver
    FROM pj_settlement_lines
    WHERE line_no > 5 AND line <> ''
),
filled AS (
    SELECT *, last_value(CASE WHEN receiver LIKE 'WBS%' THEN substr(receiver, 5) END IGNORE NULLS) OVER (
        PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wbs
    FROM rec
),
links AS (
    SELECT DISTINCT substr(receiver, 5, 3) AS company_code, substr(receiver, 9, 7) AS auc, wbs
    FROM filled
    WHERE receiver LIKE 'FXA%' AND wbs IS NOT NULL AND substr(receiver, 9, 3) IN ('107', '112', '122')
),
finishes AS (
    SELECT l.company_code, l.auc, l.wbs, p.object_id, p.finish_date
    FROM links l
    LEFT JOIN pj_structure w ON w.object_type = 'WBS' AND w.company_code = l.company_code AND w.wbs_element = l.wbs
    LEFT JOIN pj_structure p ON p.object_type = 'PD' AND p.company_code = l.company_code AND p.project_definition = w.project_definition
),
elements AS (
    SELECT company_code, auc, wbs, max(finish_date) AS finish_date,
        count(object_id) > 0 AND count(object_id) = count(*) FILTER (finish_date <= DATE '2023-07-03') AS closed
    FROM finishes
    GROUP BY ALL
)
SELECT company_code, auc, count(*) AS elements, count(*) FILTER (NOT closed) AS open_elements,
    CASE WHEN bool_and(closed) THEN max(finish_date) END AS closed_on,
    (SELECT max(p.posting_date) FROM pj_postings p JOIN links l ON l.company_code = p.company_code AND l.wbs = p.object
        WHERE p.cost_element IS DISTINCT FROM '193100' AND l.company_code = e.company_code AND l.auc = e.auc) AS last_posting,
    (SELECT sum(coalesce(current_book_value, 0)) FROM (SELECT DISTINCT * FROM fa_register) r
        WHERE r.company_code = e.company_code AND r.asset = e.auc) AS asset_value
FROM elements e
GROUP BY company_code, auc
