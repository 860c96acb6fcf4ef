-- Zero cost flag per register key.
SELECT DISTINCT company_code, asset, subnumber,
    CASE
        WHEN current_apc = 0 AND company_code = 'BRP' AND asset_class = 521 THEN 'NA'
        WHEN current_apc = 0 THEN 'Yes'
        ELSE 'No'
    END AS cost_value_0
FROM fa_register
