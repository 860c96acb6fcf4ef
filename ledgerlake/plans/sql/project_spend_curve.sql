-- Monthly and cumulative spend per project and currency over a gapless calendar.
WITH cleaned AS (
    SELECT DISTINCT document_no, line_item, company_code, object, coalesce(cost_element, '0') AS cost_element, posting_date,
        coalesce(period, 0) AS period, coalesce(fiscal_year, 0) AS fiscal_year, value_in_obj_crcy, extracted_at, currency
    FROM pj_postings
    WHERE coalesce(cost_element, '0') <> '193100' AND posting_date IS NOT NULL
),
rows AS (
    SELECT company_code, split_part(object, '.', 1) AS project, currency, date_trunc('month', posting_date)::DATE AS month, value_in_obj_crcy
    FROM cleaned
),
calendar AS (
    SELECT company_code, project, currency, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM rows
    GROUP BY 1, 2, 3
),
monthly AS (
    SELECT c.company_code, c.project, c.currency, c.month, count(r.month) AS postings, coalesce(sum(r.value_in_obj_crcy), 0)::DECIMAL(28,2) AS spend
    FROM calendar c
    LEFT JOIN rows r ON r.month = c.month
        AND (c.company_code, c.project, c.currency) IS NOT DISTINCT FROM (r.company_code, r.project, r.currency)
    GROUP BY 1, 2, 3, 4
)
SELECT *, sum(spend) OVER (PARTITION BY company_code, project, currency ORDER BY month)::DECIMAL(28,2) AS cumulative
FROM monthly
