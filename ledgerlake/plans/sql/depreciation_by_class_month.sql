-- Planned depreciation and depreciating assets per class and month.
WITH report AS (
SELECT l.company_code, l.asset, l.subnumber, l.period, l.depreciation, substr(l.asset, 1, 3) AS at13_class,
    c.class_description AS class_descr, c.depreciation_account AS conta, c.account_description AS conta_descr
FROM (
    SELECT company_code, cost_center, coalesce(CASE WHEN regexp_matches(asset, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(asset, '\.0$', ''), '0'), ''), '0') ELSE asset END, '0') AS asset, coalesce(CASE WHEN regexp_matches(subnumber, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(subnumber, '\.0$', ''), '0'), ''), '0') ELSE subnumber END, '0') AS subnumber, asset_description, depreciation_calculation_start_date, DATE '2023-01-01' AS period, dep_0123 AS depreciation FROM fa_depreciation
    UNION ALL
    SELECT company_code, cost_center, coalesce(CASE WHEN regexp_matches(asset, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(asset, '\.0$', ''), '0'), ''), '0') ELSE asset END, '0') AS asset, coalesce(CASE WHEN regexp_matches(subnumber, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(subnumber, '\.0$', ''), '0'), ''), '0') ELSE subnumber END, '0') AS subnumber, asset_description, depreciation_calculation_start_date, DATE '2023-02-01' AS period, dep_0223 AS depreciation FROM fa_depreciation
    UNION ALL
    SELECT company_code, cost_center, coalesce(CASE WHEN regexp_matches(asset, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(asset, '\.0$', ''), '0'), ''), '0') ELSE asset END, '0') AS asset, coalesce(CASE WHEN regexp_matches(subnumber, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(subnumber, '\.0$', ''), '0'), ''), '0') ELSE subnumber END, '0') AS subnumber, asset_description, depreciation_calculation_start_date, DATE '2023-03-01' AS period, dep_0323 AS depreciation FROM fa_depreciation
    UNION ALL
    SELECT company_code, cost_center, coalesce(CASE WHEN regexp_matches(asset, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(asset, '\.0$', ''), '0'), ''), '0') ELSE asset END, '0') AS asset, coalesce(CASE WHEN regexp_matches(subnumber, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(subnumber, '\.0$', ''), '0'), ''), '0') ELSE subnumber END, '0') AS subnumber, asset_description, depreciation_calculation_start_date, DATE '2023-04-01' AS period, dep_0423 AS depreciation FROM fa_depreciation
    UNION ALL
    SELECT company_code, cost_center, coalesce(CASE WHEN regexp_matches(asset, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(asset, '\.0$', ''), '0'), ''), '0') ELSE asset END, '0') AS asset, coalesce(CASE WHEN regexp_matches(subnumber, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(subnumber, '\.0$', ''), '0'), ''), '0') ELSE subnumber END, '0') AS subnumber, asset_description, depreciation_calculation_start_date, DATE '2023-05-01' AS period, dep_0523 AS depreciation FROM fa_depreciation
    UNION ALL
    SELECT company_code, cost_center, coalesce(CASE WHEN regexp_matches(asset, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(asset, '\.0$', ''), '0'), ''), '0') ELSE asset END, '0') AS asset, coalesce(CASE WHEN regexp_matches(subnumber, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(subnumber, '\.0$', ''), '0'), ''), '0') ELSE subnumber END, '0') AS subnumber, asset_description, depreciation_calculation_start_date, DATE '2023-06-01' AS period, dep_0623 AS depreciation FROM fa_depreciation
    UNION ALL
    SELECT company_code, cost_center, coalesce(CASE WHEN regexp_matches(asset, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(asset, '\.0$', ''), '0'), ''), '0') ELSE asset END, '0') AS asset, coalesce(CASE WHEN regexp_matches(subnumber, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(subnumber, '\.0$', ''), '0'), ''), '0') ELSE subnumber END, '0') AS subnumber, asset_description, depreciation_calculation_start_date, DATE '2023-07-01' AS period, dep_0723 AS depreciation FROM fa_depreciation
    UNION ALL
    SELECT company_code, cost_center, coalesce(CASE WHEN regexp_matches(asset, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(asset, '\.0$', ''), '0'), ''), '0') ELSE asset END, '0') AS asset, coalesce(CASE WHEN regexp_matches(subnumber, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(subnumber, '\.0$', ''), '0'), ''), '0') ELSE subnumber END, '0') AS subnumber, asset_description, depreciation_calculation_start_date, DATE '2023-08-01' AS period, dep_0823 AS depreciation FROM fa_depreciation
    UNION ALL
    SELECT company_code, cost_center, coalesce(CASE WHEN regexp_matches(asset, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(asset, '\.0$', ''), '0'), ''), '0') ELSE asset END, '0') AS asset, coalesce(CASE WHEN regexp_matches(subnumber, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(subnumber, '\.0$', ''), '0'), ''), '0') ELSE subnumber END, '0') AS subnumber, asset_description, depreciation_calculation_start_date, DATE '2023-09-01' AS period, dep_0923 AS depreciation FROM fa_depreciation
    UNION ALL
    SELECT company_code, cost_center, coalesce(CASE WHEN regexp_matches(asset, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(asset, '\.0$', ''), '0'), ''), '0') ELSE asset END, '0') AS asset, coalesce(CASE WHEN regexp_matches(subnumber, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(subnumber, '\.0$', ''), '0'), ''), '0') ELSE subnumber END, '0') AS subnumber, asset_description, depreciation_calculation_start_date, DATE '2023-10-01' AS period, dep_1023 AS depreciation FROM fa_depreciation
    UNION ALL
    SELECT company_code, cost_center, coalesce(CASE WHEN regexp_matches(asset, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(asset, '\.0$', ''), '0'), ''), '0') ELSE asset END, '0') AS asset, coalesce(CASE WHEN regexp_matches(subnumber, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(subnumber, '\.0$', ''), '0'), ''), '0') ELSE subnumber END, '0') AS subnumber, asset_description, depreciation_calculation_start_date, DATE '2023-11-01' AS period, dep_1123 AS depreciation FROM fa_depreciation
    UNION ALL
    SELECT company_code, cost_center, coalesce(CASE WHEN regexp_matches(asset, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(asset, '\.0$', ''), '0'), ''), '0') ELSE asset END, '0') AS asset, coalesce(CASE WHEN regexp_matches(subnumber, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(subnumber, '\.0$', ''), '0'), ''), '0') ELSE subnumber END, '0') AS subnumber, asset_description, depreciation_calculation_start_date, DATE '2023-12-01' AS period, dep_1223 AS depreciation FROM fa_depreciation
) l
LEFT JOIN (SELECT DISTINCT CAST(class_code AS VARCHAR) AS classe, class_description, depreciation_account,
                           account_description FROM fa_classes) c
    ON c.classe = substr(l.asset, 1, 3)
)
SELECT at13_class, class_descr, period, CAST(sum(depreciation) AS DECIMAL(28, 2)) AS depreciation,
    count(DISTINCT CASE WHEN depreciation IS NOT NULL THEN (company_code, asset, subnumber) END) AS assets
FROM report
GROUP BY 1, 2, 3
