-- Distinct cost elements, NULL included.
SELECT DISTINCT cost_element AS value FROM pj_postings
