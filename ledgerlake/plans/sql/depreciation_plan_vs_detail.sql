-- Planned 2023 depreciation per asset key against the different fiscal-year values of its detail rows.
WITH amounts AS (
    SELECT company_code, coalesce(CASE WHEN regexp_matches(asset, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(asset, '\.0$', ''), '0'), ''), '0') ELSE asset END, '0') AS asset, coalesce(CASE WHEN regexp_matches(subnumber, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(subnumber, '\.0$', ''), '0'), ''), '0') ELSE subnumber END, '0') AS subnumber,
        unnest([dep_0123, dep_0223, dep_0323, dep_0423, dep_0523, dep_0623, dep_0723, dep_0823, dep_0923, dep_1023, dep_1123, dep_1223]) AS amount
    FROM (SELECT DISTINCT * FROM fa_depreciation)
),
plan AS (SELECT company_code, asset, subnumber, sum(amount) AS planned FROM amounts GROUP BY ALL),
detail AS (
    SELECT cocd AS company_code, coalesce(CASE WHEN regexp_matches(asset, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(asset, '\.0$', ''), '0'), ''), '0') ELSE asset END, '0') AS asset, coalesce(CASE WHEN regexp_matches(sno, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(sno, '\.0$', ''), '0'), ''), '0') ELSE sno END, '0') AS subnumber,
        count(DISTINCT depfys) AS detail_values, min(depfys) AS booked
    FROM fa_detail
    GROUP BY 1, 2, 3
),
keys AS (SELECT company_code, asset, subnumber FROM plan UNION SELECT company_code, asset, subnumber FROM detail)
SELECT k.company_code, k.asset, k.subnumber, p.planned::DECIMAL(28,2) AS planned, coalesce(d.detail_values, 0) AS detail_values,
    CASE WHEN d.detail_values = 1 THEN d.booked END AS booked,
    (p.planned - CASE WHEN d.detail_values = 1 THEN d.booked END)::DECIMAL(28,2) AS difference
FROM keys k
LEFT JOIN plan p ON (k.company_code, k.asset, k.subnumber) IS NOT DISTINCT FROM (p.company_code, p.asset, p.subnumber)
LEFT JOIN detail d ON (k.company_code, k.asset, k.subnumber) IS NOT DISTINCT FROM (d.company_code, d.asset, d.subnumber)
