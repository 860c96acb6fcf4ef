-- Depreciation key 0000 or a stopping location, per register key and detail row.
SELECT DISTINCT r.company_code, r.asset, r.subnumber,
    CASE
        WHEN r.depreciation_key = '0000' THEN 'Yes'
        WHEN d.location IN ('71C', 'MP370', '911B') THEN 'CMD'
        ELSE 'No'
    END AS without_depreciation
FROM fa_register r
LEFT JOIN fa_detail d ON d.cocd = r.company_code AND d.asset = r.asset AND d.sno = r.subnumber
