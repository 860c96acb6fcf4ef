"""Randomized checks of the aggregate-based asset flags against pairwise brute force.

Registers and detail extracts here are made up: a few assets with repeated,
missing and NULL-valued detail rows.
"""

from __future__ import annotations

import random
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.functions.columns import as_identifier
from ledgerlake.plans import assets as A

REG = ("company_code string, asset string, subnumber string, asset_class int, asset_description string, "
       "capitalized_on string, current_apc decimal(18,2), current_book_value decimal(18,2), "
       "inventory_number string, type_name string, depreciation_key string")
DET = "cocd string, asset string, sno string, cost_ctr string, location string, plnt string, arul long"


def random_case(rnd: random.Random):
    register, detail = [], []
    for asset in ("1000001", "1000002", "3130003"):
        subs = rnd.sample(["0", "1", "2", "3"], rnd.randint(1, 4))
        for s in subs:
            cls = 313 if asset.startswith("313") else 300
            register.append(("BRP", asset, s, cls, None, None, None, None, None, None, None))
            for _ in range(rnd.choice([0, 1, 1, 2, 3])):
                detail.append(("BRP", asset, s, rnd.choice(["C1", "C2", None]), None, None,
                               rnd.choice([None, 1, 5, 9])))
    return register, detail


def brute(register, detail):
    keys = {(r[0], r[1], r[2]): r[3] for r in register}
    mains = {(c, a) for (c, a, s) in keys if s == "0"}
    det = {}
    for d in detail:
        det.setdefault((d[0], d[1], d[2]), []).append(d)
    cc, life = set(), set()
    for (c, a, s), cls in keys.items():
        own = det.get((c, a, s), [])
        main = det.get((c, a, "0"), [])
        if (c, a) not in mains or not own or not main:
            cc.add((c, a, s, "Yes"))
        else:
            for o in own:
                for m in main:
                    cc.add((c, a, s, "No" if o[3] == m[3] else "Yes"))
        if s == "0" or not own or not main:
            life.add((c, a, s, "No"))
        else:
            for o in own:
                for m in main:
                    greater = o[6] is not None and m[6] is not None and o[6] > m[6]
                    label = ("NA" if cls in (313, 525) and c == "BRP" else "Yes") if greater else "No"
                    life.add((c, a, s, label))
    return cc, life


def test_main_asset_flags_match_pairwise_brute_force(spark):
    rnd = random.Random(11)
    for _ in range(12):
        register, detail = random_case(rnd)
        reg = spark.createDataFrame(register, REG)
        det = spark.createDataFrame(detail, DET) if detail else spark.createDataFrame([], DET)
        want_cc, want_life = brute(register, detail)
        got_cc = {tuple(r) for r in A.cost_centre_mismatch_flag(reg, det).collect()}
        got_life = {tuple(r) for r in A.outlives_parent_flag(reg, det).collect()}
        assert got_cc == want_cc
        assert got_life == want_life


def canonical(text):
    if text is None:
        return "0"
    if re.fullmatch(r"[0-9]+(\.0)?", text):
        digits = text[:-2] if text.endswith(".0") else text
        return digits.lstrip("0") or "0"
    return text


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.from_regex(r"0{0,3}[0-9]{0,5}(\.0|\.5)?", fullmatch=True),
                          st.text(alphabet="AB0.-", max_size=6)), min_size=1, max_size=40))
def test_canonical_ids_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(as_identifier("s", "0")).collect()]
    assert got == [canonical(v) for v in values]


def test_audit_has_one_row_per_register_and_detail_row(spark):
    """Rows written by hand: a species in two classes, two detail rows, no detail row, an exact repeat."""
    register = spark.createDataFrame([
        ("ADN", "2010001", "0", 201, "Pump", "01/02/2020", Decimal("100.00"), Decimal("50.00"), "I1", "PUMP", "LINR"),
        ("ADN", "2010001", "1", 202, "Pump part", "01/02/2020", Decimal("10.00"), Decimal("0.00"), None, "PUMP", "LINR"),
        ("ADN", "2030001", "0", 203, "Odd pump", None, Decimal("-7.00"), None, None, "PUMP", "LINR"),
        ("ADN", "2030001", "0", 203, "Odd pump", None, Decimal("-7.00"), None, None, "PUMP", "LINR"),
    ], REG)
    place = "cocd string, asset string, sno string, cost_ctr string, location string, plnt string, room string, depstart date, " \
            "use_pct long, per long, eul long, elp long, arul long, arulp long"
    detail = spark.createDataFrame([
        ("ADN", "2010001", "0", "C1", "L", "P", None, None, 0, 0, 10, 0, 5, 0),
        ("ADN", "2010001", "1", "C1", "L", "P", None, None, 0, 0, 10, 0, 5, 0),
        ("ADN", "2010001", "1", "C2", "L", "P", None, None, 0, 0, 10, 0, 9, 0),
    ], place)
    classes = spark.createDataFrame([(201, ["PUMP", "FAN"]), (202, ["PUMP"])], "class_code int, type_names array<string>")
    rows = sorted((r.asset, r.subnumber, r.cost_centre or "", r.current_apc, r.wrong_class_deprec, r.sub_in_different_cc)
                  for r in A.asset_audit_report(register, detail, classes).collect())
    assert [r[:5] for r in rows] == [
        ("2010001", "0", "C1", Decimal("100.00"), "No"),
        ("2010001", "1", "C1", Decimal("10.00"), "No"),
        ("2010001", "1", "C2", Decimal("10.00"), "No"),
        ("2030001", "0", "", Decimal("-7.00"), "Yes"),
        ("2030001", "0", "", Decimal("-7.00"), "Yes"),
    ]
    assert [r[5] for r in rows[:3]] == ["No", "No", "Yes"]
