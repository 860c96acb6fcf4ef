-- Register bronze: canonical asset and subnumber ids, missing ids as 0.
SELECT company_code, coalesce(CASE WHEN regexp_matches(asset, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(asset, '\.0$', ''), '0'), ''), '0') ELSE asset END, '0') AS asset, coalesce(CASE WHEN regexp_matches(subnumber, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(subnumber, '\.0$', ''), '0'), ''), '0') ELSE subnumber END, '0') AS subnumber,
    asset_class, asset_description, capitalized_on, current_apc, current_book_value, inventory_number,
    type_name, depreciation_key
FROM fa_register
