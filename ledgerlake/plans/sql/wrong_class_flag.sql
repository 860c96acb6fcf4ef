-- Asset class against every class whose species list holds the asset's type name.
WITH species AS (
    SELECT unnest(type_names) AS type_name, class_code FROM fa_classes
)
SELECT DISTINCT r.company_code, r.asset, r.subnumber,
    CASE
        WHEN s.class_code = r.asset_class THEN 'No'
        WHEN s.class_code <> r.asset_class THEN 'Yes'
        WHEN r.type_name IS NULL THEN 'No, to be confirmed'
        ELSE 'Yes'
    END AS wrong_class_deprec
FROM fa_register r
LEFT JOIN species s ON s.type_name = r.type_name
