"""The register in four deliveries, the posting seed file and the species catalogue (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from test_extract_specs import write_files

from ledgerlake.jobs import assets, projects
from ledgerlake.plans import assets as A
from ledgerlake.plans import histories as H
from ledgerlake.sources.tables import Warehouse


def warehouse(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="ledgerlake-wh-"))


def test_register_lookups_neither_add_nor_drop_rows(spark):
    key = "Company Code,Asset,Subnumber"
    base = write_files({"a.csv": [f"{key},Asset Class,Asset description,Capitalized on,Current APC,Curr.bk.val.",
                                  "ADN,1070001,0,107,Mill,01/02/2020,10.00,7.50", "ADN,1070001,0,107,Mill,01/02/2020,10.00,7.50",
                                  "BRP,0031,1.0,3,,,,"]})
    inventory = write_files({"a.csv": [f"{key},Inventory number,Type name", "ADN,1070001,0,I-2,", "ADN,1070001,0,I-1,PUMP", "ADN,31,1,I-9,FAN"]})
    keys = write_files({"a.csv": [f"{key},Depreciation key", "ADN,1070001,0,0000"]})
    values = write_files({"a.csv": [f"{key},Curr.bk.val.", "ADN,1070001,0,7.50"]})
    wh = warehouse(spark)
    rows = sorted(tuple(r) for r in assets.ingest_register_extracts(spark, base, inventory, keys, values, wh).collect())
    mill = ("ADN", "1070001", "0", 107, "Mill", "01/02/2020", Decimal("10.00"), Decimal("7.50"), "I-1", "PUMP", "0000", Decimal("7.50"))
    assert rows == [mill, mill, ("BRP", "31", "1", 3, *[None] * 8)]
    assert wh.read("bronze", "asset_inventory_numbers").count() == 3


SEED_HEADER = ("Document Number;Line item;Company Code;Object;Cost Element;Document Date;Posting Date;Period;Fiscal Year;"
               "Value in Obj. Crcy;Purchasing Document;Extracted at;Offsetting Account")


def seed_line(purchasing: str = "", offsetting: str = "", period: str = "12") -> str:
    return f"D1;1;ADN;W.01;;31/12/2021;1/2/2022;{period};2021;-1.50;{purchasing};05/01/2022 06:07:08.000009;{offsetting}"


def test_posting_seed_file_and_a_later_month(spark):
    wh = warehouse(spark)
    lines = [seed_line("4500000001", "'-1"), seed_line("4500000001", "'-1"), seed_line(), seed_line(period="")]
    rows = projects.seed_posting_history_from_file(spark, write_files({"seed.csv": [SEED_HEADER, *lines]}), wh)
    assert sorted((r.purchasing_document, r.offsetting_account) for r in rows.collect()) == [(0, 0), (4500000001, -1), (4500000001, -1)]
    first = rows.first()
    assert (first.document_date, first.posting_date, first.cost_element) == (dt.date(2021, 12, 31), dt.date(2022, 2, 1), "0")
    assert first.extracted_at.microsecond == 9
    H.append_posting_periods(wh, H.posting_history(wh).limit(1).selectExpr("* except (period)", "1 as period"))
    assert H.posting_history(wh).count() == 4


@pytest.mark.parametrize("text", ["12a", "*", "1.5", "'-2"])
def test_posting_seed_file_fails_on_text_that_is_no_integer(spark, text):
    path = write_files({"seed.csv": [SEED_HEADER, seed_line(text)]})
    with pytest.raises(Exception, match="not a purchasing document"):
        projects.seed_posting_history_from_file(spark, path, warehouse(spark))


def test_species_catalogue_keeps_repeats_and_reads_empty_text_as_missing(spark):
    rows = spark.createDataFrame([("Bomba ", 311), ("Bomba ", 312), ("Bomba ", 312), ("", 313), (None, 313)], "ESPECIE string, CLASSE long")
    assert sorted(A.ingest_species_catalogue(rows).collect(), key=str) == sorted(
        [("Bomba ", 311), ("Bomba ", 312), ("Bomba ", 312), (None, 313), (None, 313)], key=str)
