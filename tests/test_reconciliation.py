"""Assets under construction against project costs: groups and totals equal a plain union-find."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest
from ledgerlake.operators.groups import connected_groups
from ledgerlake.plans.reference_sql import reference_sql
from ledgerlake.sources.tables import Warehouse
from helpers import duck


def union_find(links) -> dict:
    parent: dict = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for company, wbs, auc in links:
        parent[root((company, "wbs", wbs))] = root((company, "auc", auc))
    groups = defaultdict(list)
    for link in links:
        groups[root((link[0], "auc", link[2]))].append(link)
    return {link: min(x[2] for x in members) for members in groups.values() for link in members}


def test_groups_follow_long_chains_within_one_company(spark):
    chain = [("A", f"w{i:03}", f"a{n:03}") for i in range(40) for n in (199 - i, 198 - i)]
    links = [*chain, ("B", "w000", "a199"), ("A", "lone", "z"), ("A", "hub", "h0"), *(("A", "hub", f"h{i}") for i in range(50)),
             ("A", None, "a1"), (None, "w", "a1"), ("A", "w", None)]
    df = spark.createDataFrame(links, "c string, w string, a string")
    got = {(r.c, r.w, r.a): r.g for r in connected_groups(df, "c", "w", "a", "g", Warehouse.for_session(spark)).collect()}
    assert got == union_find({x for x in links if None not in x})
    assert got["A", "w000", "a199"] == "a159" and got["B", "w000", "a199"] == "a199"


def expected(con: duckdb.DuckDBPyConnection) -> dict:
    links = con.execute(f"SELECT DISTINCT cocd, wbs, auc FROM ({reference_sql('settlement_links')}) "
                        "WHERE wbs IS NOT NULL AND auc[1:3] IN ('107', '112', '122')").fetchall()
    costs, other = defaultdict(Decimal), defaultdict(int)
    for company, wbs, currency, value in con.execute(
            "SELECT company_code, object, currency, value_in_obj_crcy FROM (SELECT DISTINCT * FROM pj_postings) "
            "WHERE cost_element IS DISTINCT FROM '193100'").fetchall():
        if currency == "BRL":
            costs[company, wbs] += value
        else:
            other[company, wbs] += 1
    values = defaultdict(Decimal)
    for company, asset, value in con.execute("SELECT company_code, asset, current_apc FROM (SELECT DISTINCT * FROM fa_register)").fetchall():
        values[company, asset] += value or 0
    members = defaultdict(lambda: (set(), set()))
    for (company, wbs, auc), group in union_find(links).items():
        members[company, group][0].add((company, wbs))
        members[company, group][1].add((company, auc))
    out = {}
    for key, (elements, assets) in members.items():
        posted = sum((costs[x] for x in elements if x in costs), Decimal(0))
        value = sum((values[x] for x in assets if x in values), Decimal(0))
        out[key] = (len(elements), len(assets), posted, sum(other[x] for x in elements if x in other), value,
                    sum(x not in values for x in assets), posted - value)
    return out
