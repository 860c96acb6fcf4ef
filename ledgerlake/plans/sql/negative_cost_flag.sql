-- Negative cost flag per register key.
SELECT DISTINCT company_code, asset, subnumber,
    CASE
        WHEN current_apc >= 0 THEN 'No'
        WHEN current_apc < 0 AND (contains(asset_description, 'PIS') OR contains(asset_description, 'COFINS')
             OR contains(asset_description, 'ARO') OR contains(asset_description, 'MINA')) THEN 'NA'
        WHEN current_apc < 0 THEN 'YES'
        ELSE 'ERROR'
    END AS with_negative_cost_value
FROM fa_register
