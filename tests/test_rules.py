"""Every rule branch, both sides of every threshold, and NULL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import asset_rules as AR
from ledgerlake.functions import payables_rules as PR
from ledgerlake.functions import project_rules as JR
from ledgerlake.functions.columns import as_identifier, as_integer, parse_date_prefix

AS_OF = dt.date(2023, 7, 3)


def values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("out")).collect()]


def days_ago(n):
    return None if n is None else AS_OF - dt.timedelta(days=n)


def test_due_bucket(spark):
    got = values(spark, [(0,), (1,), (10,), (11,), (None,), (-3,)], "d int", PR.due_bucket("d"))
    assert got == ["Vencido", "Atenção", "Atenção", "A Vencer", "A Vencer", "Vencido"]


def test_exception_label_exact_match(spark):
    rows = [("Invalid Vendor (PO)",), ("invalid vendor (po)",), (None,), ("Plant/Branch Mismatch",), ("",)]
    got = values(spark, rows, "r string", PR.exception_label("r"))
    assert got == ["Fornecedor inválido", "Outros", "Outros", "Planta ou Filial\u00a0 inválida ou não informa", "Outros"]


def test_standard_reason_keeps_exact_texts(spark):
    rows = [("Falta NF",), ("Falta NF ",), ("falta nf",), (None,), ("Cadastrar fornecedor /\u00a0 Parceiro",)]
    got = values(spark, rows, "t string", PR.standard_reason("t"))
    assert got == ["Falta NF", "Outros", "Outros", "Outros", "Cadastrar fornecedor /\u00a0 Parceiro"]


def test_material_owner(spark):
    rows = [("ADN", "1"), ("HSF", None), ("ZZZ", "123456"), ("ZZZ", "1234567"), ("ZZZ", None), (None, "12345678")]
    got = values(spark, rows, "c string, v string", PR.material_owner("c", "v"))
    assert got == ["owner_1", "owner_4", "CE/IC", "ERROR", "CE/IC", "ERROR"]


def test_service_owner(spark):
    got = values(spark, [("BRP",), ("PAM",), ("XYZ",), (None,)], "c string", PR.service_owner("c"))
    assert got == ["owner_2", "owner_3", "ERROR", "ERROR"]


def test_material_aging(spark):
    rows = [(days_ago(n),) for n in (-1, 20, 21, 25, 26, None)]
    got = values(spark, rows, "d date", PR.material_aging("d", AS_OF))
    assert got == ["A Vencer", "A Vencer", "Atencao", "Atencao", "Critico", "Critico"]


def test_ledger_case_and_receipt(spark):
    got = values(spark, [("Caso GL 1",), ("gl",), (None,)], "t string", PR.ledger_case("t"))
    assert got == ["GL_CASE", "NO_CASE_GL", "NO_CASE_GL"]
    got = values(spark, [(12,), (None,)], "i long", PR.receipt_status("i", "NF não recebida"))
    assert got == ["12", "NF não recebida"]


def test_service_aging(spark):
    rows = [(None, days_ago(24)), (None, days_ago(25)), ("URGENTE", days_ago(25)), ("URGENTE ", days_ago(1)),
            ("urgente", days_ago(30)), (None, None)]
    got = values(spark, rows, "f string, d date", PR.service_aging("f", "d", AS_OF))
    assert got == ["Atencao", "Critico", "Urgente", "Atencao", "Critico", "Critico"]


def test_freight_and_cockpit_aging(spark):
    got = values(spark, [(days_ago(4),), (days_ago(5),), (None,)], "d date", PR.freight_aging("d", AS_OF))
    assert got == ["CRITICO", "ATENÇÃO", "ATENÇÃO"]
    got = values(spark, [(-1,), (0,), (1,), (5,), (6,), (None,)], "d int", PR.cockpit_aging("d"))
    assert got == ["A Vencer", "Critico", "Atenção", "Atenção", "Critico", "Critico"]


def test_cockpit_date_prefix_is_strict(spark):
    rows = [("06/08/2023 16:54:33",), ("6/8/2023 4:05",), ("2023-06-30 17:02:52",), ("pendente",), (None,)]
    got = values(spark, rows, "t string", parse_date_prefix("t", "MM/dd/yyyy"))
    assert got == [dt.date(2023, 6, 8), None, None, None, None]


def test_negative_and_zero_cost(spark):
    rows = [(0.0, None), (-1.0, "LUMINARIA"), (-1.0, None), (None, "x"), (-5.0, "cofins")]
    got = values(spark, rows, "a double, t string", AR.negative_cost("a", "t"))
    assert got == ["No", "NA", "YES", "ERROR", "YES"]
    rows = [(0.0, "BRP", 521), (0.0, "ADN", 521), (1.0, "BRP", 521), (None, "BRP", 100)]
    got = values(spark, rows, "a double, c string, k int", AR.zero_cost("a", "c", "k"))
    assert got == ["NA", "Yes", "No", "No"]


def test_location_and_depreciation(spark):
    rows = [("BRP", " ", "P1", True), ("BRP", None, None, None), (None, "L", "P", True), ("HCO", "L", "", True),
            ("ADN", "L1", None, True)]
    got = values(spark, rows, "c string, l string, p string, m boolean", AR.has_location("c", "l", "p", "m"))
    assert got == ["No", "Yes", "ERROR", "No", "Yes"]
    rows = [("0000", "71C"), ("0001", "MP370"), ("0001", "911b"), ("0001", None)]
    got = values(spark, rows, "k string, l string", AR.not_depreciating("k", "l"))
    assert got == ["Yes", "CMD", "No", "No"]


def test_wrong_class_and_classes(spark):
    rows = [(300, 300, "t"), (300, 301, "t"), (300, None, None), (300, None, "t")]
    got = values(spark, rows, "a int, c int, t string", AR.wrong_class("a", "c", "t"))
    assert got == ["No", "Yes", "No, to be confirmed", "Yes"]
    rows = [(101, "X"), (110, "ADN"), (110, "BRP"), (300, "ADN")]
    got = values(spark, rows, "k int, c string", AR.class_excluded("k", "c"))
    assert got == ["EXCLUIR", "EXCLUIR", "MANTER", "MANTER"]
    got = values(spark, [(356, None), (300, None), (300, "I-1")], "k int, n string", AR.has_inventory_number("k", "n"))
    assert got == ["NA", "No", "Yes"]
    got = values(spark, [(102,), (811,), (521,), (160,), (300,)], "k int", AR.no_depreciation_reason("k"))
    assert got == ["Class of land", "Exhaustion", "First-fill", "Spare parts - Relining", "NA"]


def test_outlives_parent(spark):
    rows = [("1", 10, 9, 300, "ADN"), ("1", 10, 9, 313, "BRP"), ("1", 10, None, 300, "ADN"), ("0", 10, 1, 300, "ADN")]
    got = values(spark, rows, "s string, l long, m long, k int, c string", AR.outlives_parent("s", "l", "m", "k", "c"))
    assert got == ["Yes", "NA", "No", "No"]


def test_project_rules(spark):
    got = values(spark, [("HA-BR1",), ("CP-GFB",), (None,), ("GFB-01",), ("PM-1",)], "p string", JR.project_company("p"))
    assert got == ["BRP", "CPA", "PAM", "HCO", "PAM"]
    got = values(spark, [("1070001",), ("1120001",), ("1121070",), (None,)], "a string", JR.has_auc("a"))
    assert got == ["With AUC", "Without AUC", "With AUC", "Without AUC"]
    rows = [(AS_OF,), (AS_OF + dt.timedelta(days=1),), (None,)]
    got = values(spark, rows, "d date", JR.closing_status("d", AS_OF))
    assert got == ["Expired", "On time", "On time"]
    rows = [(days_ago(n),) for n in (91, 92, 181, 361, -1, None)]
    got = values(spark, rows, "d date", JR.inactivity_bucket("d", AS_OF))
    assert got == ["0 to 90 days", "91 to 180 days", "181 to 360 days", "more 360 days", "more 360 days",
                   "more 360 days"]
    got = values(spark, [(dt.date(2023, 1, 5),), (None,)], "d date", JR.last_activity_label("d"))
    assert got == ["2023-01-05", "Não Existe"]


def test_identifiers_and_integers(spark):
    rows = [("0001070001.0",), ("000",), ("AB-01",), (None,), ("12.5",), ("0",)]
    got = values(spark, rows, "s string", as_identifier("s", "0"))
    assert got == ["1070001", "0", "AB-01", "0", "12.5", "0"]
    rows = [(None,), ("*",), ("'-1",), ("12.0",), ("0042",)]
    got = values(spark, rows, "s string", as_integer("s", 0, {"*": 0, "'-1": -1}))
    assert got == [0, 0, -1, 12, 42]


def test_integer_junk_fails(spark):
    df = spark.createDataFrame([("12",), ("abc",)], "s string")
    with pytest.raises(Exception):
        df.select(as_integer("s")).collect()


def test_capitalization_year(spark):
    rows = [("17/07/2020",), ("1/7/2020",), ("2020-07-17",), (None,), ("31/12/1999 extra",)]
    got = values(spark, rows, "s string", AR.capitalization_year("s"))
    assert got == [2020, None, None, None, 1999]


def test_labels_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 200).select((F.col("id") % 30 - 10).cast("int").alias("d"))
    one = sorted(r[0] for r in df.coalesce(1).select(PR.due_bucket("d")).collect())
    many = sorted(r[0] for r in df.repartition(7).select(PR.due_bucket("d")).collect())
    assert one == many


def test_cost_centre_mismatch(spark):
    rows = [(False, True, True, True), (True, None, True, None), (True, True, False, None), (True, True, True, True),
            (True, True, True, False)]
    got = values(spark, rows, "h boolean, o boolean, m boolean, s boolean", AR.cost_centre_mismatch("h", "o", "m", "s"))
    assert got == ["Yes", "Yes", "Yes", "No", "Yes"]
