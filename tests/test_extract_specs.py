"""Raw delimited extracts read through specs (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from ledgerlake.jobs import assets
from ledgerlake.jobs import payables as J

HEADER = "Company Code,Document Type,Document Date,Posting Date,Vendor,Name 1,Reference,Text"


def write_files(files: dict[str, list[str]]) -> str:
    d = tempfile.mkdtemp(prefix="ledgerlake-extract-")
    for name, lines in files.items():
        with open(os.path.join(d, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    return d


def test_materials_extract_keeps_first_line_in_file_order(spark):
    body = [f"ADN,RE,12/15/2022 00:00:00,1/2/2023 00:00:00,{100000 + i},Vendor {i},NF{i % 40},Falta NF" for i in range(200)]
    body[3] = 'BRP,RE,6/1/2023 13:05:00,6/2/2023 00:00:00,309123,"Name, with comma",,'
    body[7] = "BRP,KR,6/3/2023 00:00:00,6/4/2023 00:00:00,309124,Other,,Caso GL 1"
    d = write_files({"a.csv": [HEADER] + body, "b.csv": [HEADER] + body[:5]})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        rows = {r.reference: r for r in J.ingest_material_extract_files(spark, d).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 41
    assert rows["NF5"].file_name == "a.csv" and rows["NF5"].position == 6
    assert rows["NF5"].document_date == dt.date(2022, 12, 15) and rows["NF5"].posting_date == dt.date(2023, 1, 2)
    empty = rows[None]
    assert (empty.file_name, empty.position, empty.vendor_name, empty.item_text) == ("a.csv", 4, "Name, with comma", None)
    assert empty.document_date == dt.date(2023, 6, 1)


def test_freight_extract_placeholders_and_junk(spark):
    header = "Material Doc.,Doc. Item,Company Code,Bill of Lading,Document Date,Posting Date,Supplier,Purchase Order"
    good = write_files({"f.csv": [header, "M1,1,ADN,NF1,1/5/2023 00:00:00,1/6/2023 00:00:00,*,",
                                   "M2,2,ADN,,1/5/2023 00:00:00,1/6/2023 00:00:00,0012,'-1"]})
    rows = sorted((r.material_doc, r.doc_item, r.supplier, r.purchase_order) for r in
                  J.ingest_freight_extract_files(spark, good).collect())
    assert rows == [("M1", 1, 0, 0), ("M2", 2, 12, -1)]
    bad = write_files({"f.csv": [header, "M1,1,ADN,NF1,1/5/2023 00:00:00,1/6/2023 00:00:00,abc,1"]})
    with pytest.raises(Exception):
        J.ingest_freight_extract_files(spark, bad).collect()


def test_missing_column_is_reported(spark):
    d = write_files({"a.csv": ["Company Code,Vendor", "ADN,1"]})
    with pytest.raises(ValueError, match="lacks columns"):
        J.ingest_material_extract_files(spark, d)


def test_asset_register_and_detail_extracts(spark):
    reg = write_files({"reg.csv": [
        "Company Code,Asset,Subnumber,Asset Class,Asset description,Capitalized on,Current APC,Curr.bk.val.,"
        "Inventory number,Type name,Depreciation key",
        "ADN,0001070001.0,,107,OBRA,,-1.50,0,,,0000",
        "BRP,3130001,1.0,313,MOTOR,01/02/2020,10,2.25,INV-1,Motor,0001",
    ]})
    rows = sorted(tuple(r)[:8] for r in assets.ingest_asset_register_extract_files(spark, reg).collect())
    assert [(r[0], r[1], r[2], r[3], str(r[6])) for r in rows] == [
        ("ADN", "1070001", "0", 107, "-1.50"), ("BRP", "3130001", "1", 313, "10.00")]
    det = write_files({"det.csv": [
        "CoCd,Asset,SNo.,Cost Ctr,Location,Plnt,Room,DepStart,Use,Per,EUL,ELP,ARUL,ARULP,"
        "Cum.acquis.val._1,Cum.acquis.val._2,Dep.FYs_1,Dep.FYs_2,Bk.val. FYs_1,Bk.val. FYs_2",
        "ADN,1070001,0,CC1,  ,P1,,31.01.2020,100,1,10,2,8,80,100.00,90.00,-10.00,-9.00,90.00,81.00",
    ]})
    d = assets.ingest_asset_detail_extract_files(spark, det).first()
    assert (d.cocd, d.asset, d.sno, d.location, d.plnt, d.depstart, d.eul, d.arul) == (
        "ADN", "1070001", "0", None, "P1", dt.date(2020, 1, 31), 10, 8)
    assert (str(d.cumacquisval), str(d.cumacquisval1), str(d.bkval_fys1)) == ("100.00", "90.00", "81.00")


def test_workflow_extract_strips_country_prefix(spark):
    # Made-up workflow rows.
    d = write_files({"w.csv": [
        "Document ID,Company Code,Reference,Document Date,Posting Date,Purchasing Document,Days to Due,"
        "Exception Reason,DP Document Type,Vendor Name",
        "10,ADN,NF1,1/5/2023 00:00:00,1/6/2023 00:00:00,4500,-3,Brazil - Brazil - SES not approved,ZBR_MAT,V",
        "11,ADN,NF2,1/5/2023 00:00:00,1/6/2023 00:00:00,,,Brazil - ,ZBR_FREIGT,",
    ]})
    rows = sorted((r.document_id, r.days_to_due, r.exception_reason) for r in
                  J.ingest_workflow_extract_files(spark, d).collect())
    assert rows == [(10, -3, "SES not approved"), (11, None, "")]


def test_wide_depreciation_extract_months_from_header(spark):
    d = write_files({"dep.csv": [
        "Company Code,Cost Center,Asset,Subnumber,Asset description,Depreciation calculation start date,"
        "Dep 0123,Dep 0223,Dep 1223",
        "ADN,CC1,0003000001,,Truck,01.01.2022,-1.000,,-2.5",
    ]})
    rows = sorted((r.period, r.asset, r.subnumber, None if r.depreciation is None else str(r.depreciation))
                  for r in assets.depreciation_long_extract_files(spark, d).collect())
    assert rows == [(dt.date(2023, 1, 1), "3000001", "0", "-1.00"), (dt.date(2023, 2, 1), "3000001", "0", None),
                    (dt.date(2023, 12, 1), "3000001", "0", "-2.50")]
