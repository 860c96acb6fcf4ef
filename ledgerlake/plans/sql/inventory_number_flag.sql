-- Inventory number flag per register key.
SELECT DISTINCT company_code, asset, subnumber,
    CASE
        WHEN asset_class IN (356, 601, 603, 704, 705, 160) THEN 'NA'
        WHEN inventory_number IS NULL THEN 'No'
        ELSE 'Yes'
    END AS with_inv_number
FROM fa_register
