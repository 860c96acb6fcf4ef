-- Excluded class label per register key.
SELECT DISTINCT company_code, asset, subnumber,
    CASE
        WHEN asset_class IN (101, 107, 112, 122, 160, 607) THEN 'EXCLUIR'
        WHEN asset_class = 110 AND company_code = 'ADN' THEN 'EXCLUIR'
        ELSE 'MANTER'
    END AS class_excluded
FROM fa_register
