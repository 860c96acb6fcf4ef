-- Brute force: each WBS element against every element of its company below it in the code tree.
WITH wbs AS (SELECT wbs_element, company_code FROM pj_structure WHERE object_type = 'WBS'),
own AS (
    SELECT p.company_code, p.object AS wbs_element, max(p.posting_date) AS last_posting, count(*) AS postings
    FROM pj_postings p
    JOIN wbs w ON w.company_code = p.company_code AND w.wbs_element = p.object
    GROUP BY 1, 2
)
SELECT w.wbs_element, w.company_code,
    (SELECT o.last_posting FROM own o WHERE o.company_code = w.company_code AND o.wbs_element = w.wbs_element)
        AS own_last_posting,
    (SELECT max(o.last_posting) FROM own o WHERE o.company_code = w.company_code
        AND (o.wbs_element = w.wbs_element OR starts_with(o.wbs_element, w.wbs_element || '.'))) AS subtree_last_posting,
    coalesce((SELECT sum(o.postings) FROM own o WHERE o.company_code = w.company_code
        AND (o.wbs_element = w.wbs_element OR starts_with(o.wbs_element, w.wbs_element || '.'))), 0) AS subtree_postings
FROM wbs w
