-- Brute force: every detail row of a key against every detail row of its main asset.
WITH keys AS (SELECT DISTINCT company_code, asset, subnumber FROM fa_register),
has_main AS (SELECT DISTINCT company_code, asset FROM fa_register WHERE subnumber = '0')
SELECT DISTINCT k.company_code, k.asset, k.subnumber,
    CASE
        WHEN h.asset IS NULL THEN 'Yes'
        WHEN o.cocd IS NULL OR m.cocd IS NULL THEN 'Yes'
        WHEN o.cost_ctr IS NOT DISTINCT FROM m.cost_ctr THEN 'No'
        ELSE 'Yes'
    END AS sub_in_different_cc
FROM keys k
LEFT JOIN has_main h ON h.company_code = k.company_code AND h.asset = k.asset
LEFT JOIN fa_detail o ON o.cocd = k.company_code AND o.asset = k.asset AND o.sno = k.subnumber
LEFT JOIN fa_detail m ON m.cocd = k.company_code AND m.asset = k.asset AND m.sno = '0'
