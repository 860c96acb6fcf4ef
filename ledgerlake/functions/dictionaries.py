"""Label dictionaries and code lists used by the business rules.

Texts are exact, including case, accents, trailing blanks and the no-break
spaces (written ``\\u00a0``) that the source systems put in some of them.
"""

from __future__ import annotations

# Organization name used in the one exception reason that names the group.
DEFAULT_ORGANIZATION = "ORG"


def exception_labels(organization: str = DEFAULT_ORGANIZATION) -> dict[str, str]:
    """Workflow exception reason -> Portuguese label (23 reasons, 22 labels).

    Reasons are matched exactly after the country prefix is removed; any other
    reason, NULL included, is labelled ``Outros`` by the rule.
    """
    return {
        "Invalid Vendor (PO)": "Fornecedor inválido",
        "Suspected Duplicate (PO)": "Susp. Duplicidade",
        "Due date Mismatch": "Incompatibilidade de vencimento",
        "Manual Check Needed / Missing Data for Indexing Li": "Verificação manual necessária",
        "Invalid Vendor CNPJ/CPF Number": "CPF/CNPJ do Fornecedor inválido",
        "Tolerance exceeded (PO)": "Limite de Tolerância Excedido",
        "Service Entry Required - Enhanced Check (": "Entrada de serviço necessária",
        "Delivery Note Not Found": "Nota de entrega não encontrada",
        "Process PO Invoice (PO) OCR Service": "Processar fatura com OC - Serviço",
        f"Invalid {organization} CNPJ Number": f"CNPJ {organization} inválido",
        "Invalid Currency (PO)": "Verificar moeda",
        "SES not approved": "FRS não aprovada",
        "Missing Mandatory Information (PO)": "Falta informação obrigatória ",
        "Invoice Older than Allowed (PO)": "Fatura mais antiga do que o permitido",
        'Validate "Inscrição Estadual" Number': "Validar número da Inscrição Estadual",
        "Invalid Tax Info (PO)": "Informação de imposto inválida (OC)",
        "Wait for GR - Enhanced Check (PO)": "Aguardar GR",
        "Missing PO Number": "Informar número do pedido",
        "Invalid PO Number (PO)": "Informar número do pedido",
        "Vendor Mismatch (PO)": "Divergência de fornecedor",
        "Unable to Match PO Lines (PO)": "Derivação automática de linha de PO",
        "Missing Material Origin": "NBS não informado",
        "Plant/Branch Mismatch": "Planta ou Filial\u00a0 inválida ou não informa",
    }


# The eight standard item texts of the materials report; others become Outros.
ALLOWED_TEXTS = (
    "Ajuste CFOP",
    "Ajuste IVA",
    "Ajuste NCM / alíquota",
    "Cadastrar fornecedor /\u00a0 Parceiro",
    "Falta NF",
    "OM fechada / Orç. excedido",
    "Pendente almoxarifado",
    "Pendente suprimentos",
)

# Company code -> owner of its payables queue.
PAYABLES_OWNERS = (
    ("ADN", "owner_1"),
    ("BRP", "owner_2"),
    ("PAM", "owner_3"),
    ("CPA", "owner_4"),
    ("EGA", "owner_4"),
    ("HCO", "owner_4"),
    ("AHB", "owner_4"),
    ("HNB", "owner_4"),
    ("HRB", "owner_4"),
    ("CPH", "owner_4"),
    ("HSF", "owner_4"),
)

# Asset class -> reason the class does not depreciate; other classes are NA.
NO_DEPRECIATION_REASONS = (
    (102, "Class of land"),
    (809, "Exhaustion"),
    (811, "Exhaustion"),
    (521, "First-fill"),
    (160, "Spare parts - Relining"),
)

# Project code fragments -> company, first match wins; otherwise PAM.
PROJECT_COMPANIES = (
    (("BR",), "BRP"),
    (("HA",), "ADN"),
    (("HC",), "HCO"),
    (("CP",), "CPA"),
    (("TESTGFG", "GFB", "GIB"), "HCO"),
)

# Days since the last posting -> inactivity range (inclusive bounds).
INACTIVITY_RANGES = (
    (0, 91, "0 to 90 days"),
    (92, 180, "91 to 180 days"),
    (181, 360, "181 to 360 days"),
)
