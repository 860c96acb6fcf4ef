-- Cleaned postings: zero-filled period, year and cost element, excluded element dropped, stamped.
SELECT document_no, line_item, company_code, object, coalesce(cost_element, '0') AS cost_element, posting_date,
        coalesce(period, 0) AS period, coalesce(fiscal_year, 0) AS fiscal_year, value_in_obj_crcy, extracted_at,
        TIMESTAMPTZ '2023-07-03 00:00:00+00' AS aux_timestamp
    FROM pj_postings
    WHERE coalesce(cost_element, '0') <> '193100'
