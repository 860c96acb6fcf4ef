-- Cost centres per company: distinct assets planned on each and placed on each by the detail.
WITH planned AS (
    SELECT company_code AS cocd, cost_center, asset || '-' || subnumber AS asset_key
    FROM fa_depreciation WHERE cost_center IS NOT NULL
),
placed AS (
    SELECT cocd, cost_ctr AS cost_center, asset || '-' || sno AS asset_key
    FROM fa_detail WHERE cost_ctr IS NOT NULL
),
centres AS (SELECT cocd, cost_center FROM planned UNION SELECT cocd, cost_center FROM placed),
counted AS (
    SELECT c.cocd, c.cost_center,
        (SELECT count(DISTINCT p.asset_key) FROM planned p
         WHERE p.cocd IS NOT DISTINCT FROM c.cocd AND p.cost_center = c.cost_center) AS planned_assets,
        (SELECT count(DISTINCT d.asset_key) FROM placed d
         WHERE d.cocd IS NOT DISTINCT FROM c.cocd AND d.cost_center = c.cost_center) AS placed_assets
    FROM centres c
)
SELECT cocd, cost_center, planned_assets, placed_assets,
    CASE WHEN planned_assets > 0 AND placed_assets > 0 THEN 'both'
         WHEN planned_assets > 0 THEN 'depreciation' ELSE 'detail' END AS seen_in
FROM counted
