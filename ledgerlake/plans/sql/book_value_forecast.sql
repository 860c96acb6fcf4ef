-- Book value per asset after the depreciation planned from July 2023 on, and the month that uses it up.
WITH book AS (
    SELECT company_code, coalesce(CASE WHEN regexp_matches(asset, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(asset, '\.0$', ''), '0'), ''), '0') ELSE asset END, '0') AS asset, coalesce(CASE WHEN regexp_matches(subnumber, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(subnumber, '\.0$', ''), '0'), ''), '0') ELSE subnumber END, '0') AS subnumber,
        sum(current_book_value) AS book_value
    FROM (SELECT DISTINCT * FROM fa_register)
    GROUP BY 1, 2, 3
),
amounts AS (
    SELECT company_code, coalesce(CASE WHEN regexp_matches(asset, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(asset, '\.0$', ''), '0'), ''), '0') ELSE asset END, '0') AS asset, coalesce(CASE WHEN regexp_matches(subnumber, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(subnumber, '\.0$', ''), '0'), ''), '0') ELSE subnumber END, '0') AS subnumber,
        unnest(range(7, 13)) AS month, unnest([dep_0723, dep_0823, dep_0923, dep_1023, dep_1123, dep_1223]) AS amount
    FROM (SELECT DISTINCT * FROM fa_depreciation)
),
months AS (SELECT company_code, asset, subnumber, month, coalesce(sum(amount), 0) AS amount FROM amounts GROUP BY ALL),
running AS (
    SELECT *, sum(m.amount) OVER (PARTITION BY company_code, asset, subnumber ORDER BY month) AS so_far
    FROM months m FULL JOIN book b USING (company_code, asset, subnumber)
)
SELECT company_code, asset, subnumber, any_value(book_value)::DECIMAL(28,2) AS book_value,
    coalesce(sum(amount), 0)::DECIMAL(28,2) AS planned,
    (any_value(book_value) + coalesce(sum(amount), 0))::DECIMAL(28,2) AS closing_value,
    make_date(2023, min(month) FILTER (book_value > 0 AND book_value + so_far <= 0), 1) AS exhausted_on
FROM running
GROUP BY company_code, asset, subnumber
