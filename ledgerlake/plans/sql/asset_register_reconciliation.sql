-- Per company: register keys missing detail or depreciation, and detail keys unknown to the register.
WITH reg AS (SELECT DISTINCT company_code, asset, subnumber FROM fa_register),
det AS (SELECT DISTINCT cocd AS company_code, asset, sno AS subnumber FROM fa_detail),
dep AS (SELECT DISTINCT company_code, asset, subnumber FROM fa_depreciation),
companies AS (
    SELECT company_code FROM reg UNION SELECT company_code FROM det UNION SELECT company_code FROM dep
)
SELECT c.company_code,
    (SELECT count(*) FROM reg r WHERE r.company_code IS NOT DISTINCT FROM c.company_code) AS register_keys,
    (SELECT count(*) FROM reg r WHERE r.company_code IS NOT DISTINCT FROM c.company_code
        AND NOT EXISTS (SELECT 1 FROM det d WHERE d.company_code = r.company_code AND d.asset = r.asset
                        AND d.subnumber = r.subnumber)) AS missing_detail,
    (SELECT count(*) FROM reg r WHERE r.company_code IS NOT DISTINCT FROM c.company_code
        AND NOT EXISTS (SELECT 1 FROM dep d WHERE d.company_code = r.company_code AND d.asset = r.asset
                        AND d.subnumber = r.subnumber)) AS missing_depreciation,
    (SELECT count(*) FROM det d WHERE d.company_code IS NOT DISTINCT FROM c.company_code
        AND NOT EXISTS (SELECT 1 FROM reg r WHERE d.company_code = r.company_code AND d.asset = r.asset
                        AND d.subnumber = r.subnumber)) AS detail_orphans
FROM companies c
