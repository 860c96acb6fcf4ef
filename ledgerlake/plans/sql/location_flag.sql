-- Location (main companies) or plant (others) present in the detail, per register key and detail row.
SELECT DISTINCT r.company_code, r.asset, r.subnumber,
    CASE
        WHEN r.company_code IS NULL THEN 'ERROR'
        WHEN d.cocd IS NULL THEN 'Yes'
        WHEN r.company_code IN ('BRP', 'ADN', 'PAM') THEN
            CASE WHEN d.location IS NULL OR trim(d.location) = '' THEN 'No' ELSE 'Yes' END
        ELSE CASE WHEN d.plnt IS NULL OR trim(d.plnt) = '' THEN 'No' ELSE 'Yes' END
    END AS with_location
FROM fa_register r
LEFT JOIN fa_detail d ON d.cocd = r.company_code AND d.asset = r.asset AND d.sno = r.subnumber
