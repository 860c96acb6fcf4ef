-- Workflow documents, amount and oldest document date per company and exception label.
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
)
SELECT w.company_code, coalesce(l.label, 'Outros') AS excecao, count(*) AS documents,
       CAST(sum(w.gross_amount) AS DECIMAL(28, 2)) AS gross_amount, min(w.document_date) AS oldest_document_date
FROM ap_workflow w
LEFT JOIN labels l ON l.reason = replace(w.exception_reason, 'Brazil - ', '')
GROUP BY 1, 2
