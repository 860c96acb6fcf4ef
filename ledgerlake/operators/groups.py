"""Connected groups of a two-sided graph.

Settlement rules tie cost objects to the assets they settle on, many to many.
Totals of the two sides only compare over whole groups: everything that any
chain of links connects.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.tables import Warehouse


def connected_groups(links: DataFrame, scope: str, left: str, right: str, out: str, wh: Warehouse) -> DataFrame:
    """The distinct links (``scope``, ``left``, ``right``), each with its group.

    Links belong together when any chain of links within one ``scope`` connects
    them; ``out`` is the smallest ``right`` of the group, in text order.  Links
    with a missing part are left out.

    In each round every link takes the smallest label among the links of its
    ``left``, then among those of its ``right``, and then the label of the link
    end that its label names, so that long chains shrink by half.  A round is
    aggregates with map-side combine and equi-joins; it is written to ``wh`` and
    read back, which cuts the lineage.  Only whether anything changed reaches
    the driver.
    """
    name = f"groups_{uuid.uuid4().hex}"
    whole = F.col(scope).isNotNull() & F.col(left).isNotNull() & F.col(right).isNotNull()
    rows = links.select(scope, left, right).where(whole).distinct().withColumn(out, F.col(right))
    rows = wh.replace(rows, "silver", f"{name}_0")
    turn, changed = 0, True
    while changed:
        turn += 1
        labelled = rows.withColumn("__before", F.col(out))
        for side in (left, right):
            least = labelled.groupBy(scope, side).agg(F.min(out).alias("__least"))
            labelled = labelled.join(least, [scope, side]).withColumn(out, F.col("__least")).drop("__least")
        named = labelled.groupBy(scope, F.col(right).alias(out)).agg(F.min(out).alias("__named"))
        labelled = labelled.join(named, [scope, out]).withColumn(out, F.col("__named"))
        step = wh.replace(labelled.select(scope, left, right, out, (F.col(out) < F.col("__before")).alias("__changed")),
                          "silver", f"{name}_{turn}")
        rows = step.drop("__changed")
        changed = step.where("__changed").limit(1).count() > 0
    return rows
