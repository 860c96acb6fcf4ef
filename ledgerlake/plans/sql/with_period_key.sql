-- Postings with the period-year key.
SELECT document_no, line_item, period, fiscal_year,
    CAST(period AS VARCHAR) || '-' || CAST(fiscal_year AS VARCHAR) AS key_period
FROM pj_postings
