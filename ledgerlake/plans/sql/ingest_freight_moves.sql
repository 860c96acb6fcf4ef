-- Freight bronze: supplier and purchase order as integers, NULL and '*' as 0.
SELECT material_doc, doc_item, company_code, bill_of_lading, document_date, posting_date,
    CASE WHEN supplier IS NULL OR supplier = '*' THEN 0 ELSE CAST(supplier AS BIGINT) END AS supplier,
    CASE WHEN purchase_order IS NULL OR purchase_order = '*' THEN 0 ELSE CAST(purchase_order AS BIGINT) END
        AS purchase_order
FROM ap_freight_moves
