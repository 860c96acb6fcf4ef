-- Freight report: recent freight moves matched to freight workflow documents, repeats removed.
WITH moves AS (
    SELECT material_doc, doc_item, company_code, bill_of_lading, document_date, posting_date,
        CASE WHEN supplier IS NULL OR supplier = '*' THEN 0 ELSE CAST(supplier AS BIGINT) END AS supplier,
        CASE WHEN purchase_order IS NULL OR purchase_order = '*' THEN 0 ELSE CAST(purchase_order AS BIGINT) END
            AS purchase_order
    FROM ap_freight_moves
    WHERE bill_of_lading IS NOT NULL AND DATE '2023-07-03' - posting_date < 60
),
docs AS (
    SELECT company_code, reference, document_id, vendor_name
    FROM ap_workflow
    WHERE dp_document_type = 'ZBR_FREIGT'
)
SELECT DISTINCT
    m.company_code || m.bill_of_lading AS ref_key,
    m.material_doc, m.doc_item, m.company_code, m.bill_of_lading, m.document_date, m.posting_date,
    m.supplier, m.purchase_order,
    CAST(DATE '2023-07-03' - m.posting_date AS INTEGER) AS sla,
    CASE WHEN DATE '2023-07-03' - m.document_date < 5 THEN 'CRITICO' ELSE 'ATENÇÃO' END AS aging,
    coalesce(CAST(d.document_id AS VARCHAR), 'Não encontrado') AS doc_id,
    d.vendor_name AS transportadora
FROM moves m
LEFT JOIN docs d ON d.company_code = m.company_code AND d.reference = m.bill_of_lading
