-- First load of the posting history: postings delivered before the monthly feed.
SELECT document_no, line_item, company_code, object, coalesce(cost_element, '0') AS cost_element, posting_date,
        period, fiscal_year, value_in_obj_crcy, extracted_at, TIMESTAMPTZ '2023-07-03 00:00:00+00' AS aux_timestamp
    FROM pj_postings
    WHERE extracted_at < TIMESTAMPTZ '2022-07-01 00:00:00+00' AND period IS NOT NULL AND fiscal_year IS NOT NULL
