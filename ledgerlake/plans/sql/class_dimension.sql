-- Asset-class dimension.
SELECT DISTINCT CAST(class_code AS VARCHAR) AS classe, class_name AS classe_denominacao,
    class_description AS classe_descricao, depreciation_account AS conta, account_description AS conta_descricao
FROM fa_classes
