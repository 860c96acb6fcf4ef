-- Reason a class does not depreciate, per register key.
SELECT DISTINCT company_code, asset, subnumber,
    CASE
        WHEN asset_class = 102 THEN 'Class of land'
        WHEN asset_class IN (809, 811) THEN 'Exhaustion'
        WHEN asset_class = 521 THEN 'First-fill'
        WHEN asset_class = 160 THEN 'Spare parts - Relining'
        ELSE 'NA'
    END AS why_not_depreciation
FROM fa_register
