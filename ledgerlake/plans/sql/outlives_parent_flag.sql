-- Brute force: every detail row's remaining life against every detail row of the main asset.
WITH keys AS (SELECT DISTINCT company_code, asset, subnumber, asset_class FROM fa_register)
SELECT DISTINCT k.company_code, k.asset, k.subnumber,
    CASE
        WHEN k.subnumber = '0' THEN 'No'
        WHEN o.arul > m.arul THEN
            CASE WHEN k.asset_class IN (313, 525) AND k.company_code = 'BRP' THEN 'NA' ELSE 'Yes' END
        ELSE 'No'
    END AS sub_asset_with_useful_life_maior_main_asset_useful_life
FROM keys k
LEFT JOIN fa_detail o ON o.cocd = k.company_code AND o.asset = k.asset AND o.sno = k.subnumber
LEFT JOIN fa_detail m ON m.cocd = k.company_code AND m.asset = k.asset AND m.sno = '0'
