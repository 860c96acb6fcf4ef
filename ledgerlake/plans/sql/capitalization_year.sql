-- Capitalization year from the strict dd/MM/yyyy prefix, per register key.
SELECT DISTINCT company_code, asset, subnumber,
    CAST(year(CASE WHEN regexp_matches(substr(capitalized_on, 1, 10), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
        THEN try_strptime(substr(capitalized_on, 1, 10), '%d/%m/%Y') END) AS INTEGER) AS year_of_capitalization
FROM fa_register
