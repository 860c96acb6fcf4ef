-- Sub-assets without a main asset (subnumber 0) in the register.
SELECT DISTINCT r.company_code, r.asset, r.subnumber,
    CASE WHEN EXISTS (
        SELECT 1 FROM fa_register m
        WHERE m.company_code = r.company_code AND m.asset = r.asset AND m.subnumber = '0'
    ) THEN 'No' ELSE 'Yes' END AS sub_asset_without_asset
FROM fa_register r
