-- Depreciation-account dimension.
SELECT DISTINCT depreciation_account AS conta, hfm_group, account_description AS description
FROM fa_classes
