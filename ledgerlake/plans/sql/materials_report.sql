-- Materials report: first line per invoice reference, matched to the workflow queue.
WITH labels(reason, label) AS (
    VALUES
        ('Invalid Vendor (PO)', 'Fornecedor inválido'),
        ('Suspected Duplicate (PO)', 'Susp. Duplicidade'),
        ('Due date Mismatch', 'Incompatibilidade de vencimento'),
        ('Manual Check Needed / Missing Data for Indexing Li', 'Verificação manual necessária'),
        ('Invalid Vendor CNPJ/CPF Number', 'CPF/CNPJ do Fornecedor inválido'),
        ('Tolerance exceeded (PO)', 'Limite de Tolerância Excedido'),
        ('Service Entry Required - Enhanced Check (', 'Entrada de serviço necessária'),
        ('Delivery Note Not Found', 'Nota de entrega não encontrada'),
        ('Process PO Invoice (PO) OCR Service', 'Processar fatura com OC - Serviço'),
        ('Invalid ORG CNPJ Number', 'CNPJ ORG inválido'),
        ('Invalid Currency (PO)', 'Verificar moeda'),
        ('SES not approved', 'FRS não aprovada'),
        ('Missing Mandatory Information (PO)', 'Falta informação obrigatória '),
        ('Invoice Older than Allowed (PO)', 'Fatura mais antiga do que o permitido'),
        ('Validate "Inscrição Estadual" Number', 'Validar número da Inscrição Estadual'),
        ('Invalid Tax Info (PO)', 'Informação de imposto inválida (OC)'),
        ('Wait for GR - Enhanced Check (PO)', 'Aguardar GR'),
        ('Missing PO Number', 'Informar número do pedido'),
        ('Invalid PO Number (PO)', 'Informar número do pedido'),
        ('Vendor Mismatch (PO)', 'Divergência de fornecedor'),
        ('Unable to Match PO Lines (PO)', 'Derivação automática de linha de PO'),
        ('Missing Material Origin', 'NBS não informado'),
        ('Plant/Branch Mismatch', 'Planta ou Filial' || chr(160) || ' inválida ou não informa')
),
mat AS (
    SELECT * FROM (
        SELECT line_id, company_code, reference, vendor, item_text, document_date, posting_date,
               row_number() OVER (PARTITION BY reference ORDER BY line_id) AS rn
        FROM ap_line_items
        WHERE ledger = 'MAT'
    ) WHERE rn = 1
),
vim AS (
    SELECT document_id, company_code, reference, document_date, purchasing_document, days_to_due,
           replace(exception_reason, 'Brazil - ', '') AS exception_reason
    FROM ap_workflow
)
SELECT
    m.line_id,
    m.company_code,
    m.reference,
    m.vendor,
    v.purchasing_document,
    CASE WHEN m.item_text IN ('Ajuste CFOP', 'Ajuste IVA', 'Ajuste NCM / alíquota', 'Cadastrar fornecedor /' || chr(160) || ' Parceiro', 'Falta NF', 'OM fechada / Orç. excedido', 'Pendente almoxarifado', 'Pendente suprimentos') THEN m.item_text ELSE 'Outros' END AS texto_padrao,
    DATE '2023-07-03' AS updated,
    coalesce(CASE
        WHEN m.company_code = 'ADN' THEN 'owner_1'
        WHEN m.company_code = 'BRP' THEN 'owner_2'
        WHEN m.company_code = 'PAM' THEN 'owner_3'
        WHEN m.company_code IN ('CPA', 'EGA', 'HCO', 'AHB', 'HNB', 'HRB', 'CPH', 'HSF') THEN 'owner_4'
    END,
        CASE WHEN m.vendor IS NULL OR length(m.vendor) < 7 THEN 'CE/IC' ELSE 'ERROR' END) AS responsavel,
    CAST(DATE '2023-07-03' - m.posting_date AS INTEGER) AS sla,
    CASE
        WHEN DATE '2023-07-03' - m.document_date <= 20 THEN 'A Vencer'
        WHEN DATE '2023-07-03' - m.document_date <= 25 THEN 'Atencao'
        ELSE 'Critico'
    END AS aging,
    CASE WHEN contains(m.item_text, 'GL') THEN 'GL_CASE' ELSE 'NO_CASE_GL' END AS casos_gl,
    coalesce(CAST(v.document_id AS VARCHAR), 'NF não recebida') AS status_vim,
    coalesce(l.label, 'Outros') AS excecao,
    CASE WHEN v.days_to_due <= 0 THEN 'Vencido' WHEN v.days_to_due BETWEEN 1 AND 10 THEN 'Atenção' ELSE 'A Vencer' END AS aging_vim
FROM mat m
LEFT JOIN vim v
    ON v.company_code = m.company_code AND v.reference = m.reference AND v.document_date = m.document_date
LEFT JOIN labels l ON l.reason = v.exception_reason
