-- Per company: register keys and keys marked by each single-row audit flag.
WITH keys AS (
    SELECT DISTINCT company_code, asset, subnumber, current_apc, asset_description, asset_class, inventory_number
    FROM fa_register
),
mains AS (SELECT DISTINCT company_code, asset FROM fa_register WHERE subnumber = '0')
SELECT k.company_code,
    count(*) AS assets,
    count(*) FILTER (WHERE k.current_apc < 0 AND NOT coalesce(contains(k.asset_description, 'PIS')
        OR contains(k.asset_description, 'COFINS') OR contains(k.asset_description, 'ARO')
        OR contains(k.asset_description, 'MINA'), false)) AS negative_cost,
    count(*) FILTER (WHERE k.current_apc = 0 AND NOT (k.company_code = 'BRP' AND k.asset_class = 521)) AS zero_cost,
    count(*) FILTER (WHERE m.asset IS NULL) AS orphan_subs,
    count(*) FILTER (WHERE k.asset_class IN (101, 107, 112, 122, 160, 607)
        OR (k.asset_class = 110 AND k.company_code = 'ADN')) AS excluded,
    count(*) FILTER (WHERE k.asset_class NOT IN (356, 601, 603, 704, 705, 160) AND k.inventory_number IS NULL)
        AS no_inventory
FROM keys k
LEFT JOIN mains m ON m.company_code = k.company_code AND m.asset = k.asset
GROUP BY k.company_code
