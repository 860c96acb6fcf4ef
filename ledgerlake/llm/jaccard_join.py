"""Near copies among documents: an exact Jaccard join in metric space.

Jaccard distance is a metric, so pivots can divide the work: documents close to
each other are about as far from any pivot.  The join goes through these steps.

1.  Documents with equal shingle sets become one class.
2.  Most classes leave at once: too many of their smallest-hashed shingles stand
    in no other class for any partner to be close enough.
3.  Classes that share a rare shingle meet at that shingle's pivot.  Every pair
    that is close enough shares one, so both lie in one pivot's region.
4.  Distances to the pivots give the first links and components.  Shingles whose
    classes are all connected are done.
5.  Where few classes share a shingle, the pairs that aren't connected yet and
    whose distances to the pivot differ by no more than the triangle inequality
    allows are compared.
6.  Where many do, the region around their pivot is divided by pivots of its own:
    a class goes to the nearest one and to every other one within the window that
    the triangle inequality leaves open for its partners.  Regions that this
    doesn't thin out stay whole.  Then cells of bounded size compare the classes
    outside a region's largest component with all of its classes.

Shingles are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import component_labels
from ledgerlake.llm.words import LOWER, mix, slices, split_words, window_hashes, word_hashes
from ledgerlake.sources.tables import Warehouse

WORDS = 5
#: Pairs link when 100 * intersection >= SHARE * union; RADIUS is the distance that this allows.
SHARE = 80
RADIUS = 1 - SHARE / 100 + 1e-9
#: Commonest shingles that are known to every task, to use them last in telling classes apart.  Beyond this
#: number the less common ones count as rare, which costs comparisons but never changes a result.
ORDERED_SHINGLES = 2_000_000
#: Classes on each side of a cell, classes that are paired off without one, and pivots that divide a region.
CELL, PAIRED, PIVOTS = 128, 64, 4


def _strangers(n: int) -> int:
    """Shingles that a set of ``n`` may have and a partner lacks, at most."""
    return n * (100 - SHARE) // 100


def _spare(n: int) -> int:
    """How many more of the smallest-hashed shingles step 2 looks at.

    A partner must share as many of them as the smaller of both sets has to spare.
    """
    return -(-n // 10)


def _most_lonely(n: int) -> int:
    """Shingles that no other class has, among those of step 2, if there is a partner."""
    return _strangers(n) + _spare(n) - _spare(-(-n * SHARE // 100))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; fewer words than a shingle has are one shingle, no words none."""
    words = split_words(texts, LOWER)
    hashes = word_hashes(words)
    shingles, at = window_hashes(hashes, words.bounds, WORDS)
    cuts = np.searchsorted(at, words.bounds)
    for low, high, first, last in zip(cuts, cuts[1:], words.bounds, words.bounds[1:], strict=False):
        if high > low:
            yield np.unique(shingles[low:high])
        elif last > first:
            yield window_hashes(hashes[first:last], np.array([0, last - first]), int(last - first))[0] + np.uint64(last - first)
        else:
            yield np.zeros(0, np.uint64)


def set_key(shingles: np.ndarray) -> int:
    """A hash of a set, the same for equal sets."""
    total = np.uint64(len(shingles)) + mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
    return int(mix(np.array([total]))[0].view(np.int64))


def _map_sets(docs: DataFrame, rows, schema: str) -> DataFrame:
    """``rows`` turns the sets of a batch and the batch into columns of ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            columns = rows(list(shingle_sets(batch.column("text"))), batch)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(run, schema)


def _profile(sets: list[np.ndarray], batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return {"doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "key": pa.array([set_key(s) for s in sets], pa.int64()),
            "most_lonely": pa.array([_most_lonely(len(s)) for s in sets], pa.int64())}


def _smallest(sets: list[np.ndarray], _) -> dict[str, pa.Array]:
    taken = [s[: _strangers(len(s)) + _spare(len(s))] for s in sets]
    keys = np.repeat(np.array([set_key(s) for s in sets], np.int64), [len(s) for s in taken])
    return {"shingle": pa.array(np.concatenate(taken).view(np.int64)), "key": pa.array(keys)}


def _wanted(sets: list[np.ndarray], batch: pa.RecordBatch) -> dict[str, pa.Array]:
    keys = np.array([set_key(s) for s in sets], np.int64)
    fits = np.flatnonzero(keys == batch.column("key").to_numpy())
    return {"key": pa.array(keys[fits]), "shingles": pa.array([sets[i].tobytes() for i in fits], pa.binary())}


def _distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds the distance of the classes ``key`` and ``pivot``."""
    names = pairs.columns
    full = (pairs.join(sets, "key").withColumnRenamed("shingles", "one")
            .join(sets.select(F.col("key").alias("pivot"), F.col("shingles").alias("other")), "pivot"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            d = [distance(np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64))
                 for a, b in zip(batch.column("one"), batch.column("other"), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(d, pa.float64())], [*names, "distance"])

    fields = ", ".join(f"{c} {pairs.schema[c].dataType.simpleString()}" for c in names)
    return full.select(*names, "one", "other").mapInArrow(measure, f"{fields}, distance double")


def shared(one: np.ndarray, other: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    if len(one) > len(other):
        one, other = other, one
    at = np.searchsorted(other, one)
    return int((other[np.minimum(at, len(other) - 1)] == one).sum()) if len(one) else 0


def distance(one: np.ndarray, other: np.ndarray) -> float:
    both = shared(one, other)
    return 1 - both / (len(one) + len(other) - both)


def _compare_cell(cell: pa.Table) -> pa.Table:
    """The links between both sides of a cell that may be close and aren't connected yet."""
    component, away = cell.column("component").to_numpy(), cell.column("distance").to_numpy()
    side, keys = cell.column("side").to_numpy(), cell.column("key").to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in cell.column("shingles").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    found = []
    right = np.flatnonzero(side == 1)
    for a in np.flatnonzero(side == 0):
        near = right[(component[right] != component[a]) & (np.abs(away[right] - away[a]) <= RADIUS)
                     & (100 * np.minimum(sizes[right], sizes[a]) >= SHARE * np.maximum(sizes[right], sizes[a]))]
        for b in near:
            both = shared(sets[a], sets[b])
            if 100 * both >= SHARE * (sizes[a] + sizes[b] - both):
                found.append((keys[a], keys[b]))
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _divide(regions: DataFrame, sets: DataFrame, keep) -> DataFrame:
    """Regions (region, key, component, distance) by pivots of their own, where that leaves fewer pairs.

    A class goes to all pivots within twice the radius of its nearest one.
    """
    picks = [F.min(F.struct(F.xxhash64("key", F.lit(i)).alias("order"), "key")).getField("key") for i in range(PIVOTS)]
    pivots = regions.groupBy("region").agg(F.array_distinct(F.array(*picks)).alias("pivots"))
    pairs = regions.join(pivots, "region").select("region", "key", "component", F.explode("pivots").alias("pivot"))
    measured = keep(_distances(pairs, sets), "divided")
    nearest = measured.groupBy("region", "key").agg(F.min("distance").alias("nearest"))
    parts = measured.join(nearest, ["region", "key"]).where(F.col("distance") <= F.col("nearest") + 2 * RADIUS)
    work = parts.groupBy("region", "pivot").count().groupBy("region").agg(F.sum(F.col("count") * F.col("count")).alias("after"))
    thinner = (regions.groupBy("region").count().join(work, "region").where(F.col("after") < F.col("count") * F.col("count"))
               .select("region"))
    return regions.join(thinner, "region", "left_anti").unionByName(
        parts.join(thinner, "region").select(F.xxhash64("region", "pivot").alias("region"), "key", "component", "distance"))


def near_copies(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    Two documents link when the Jaccard similarity of their sets of five-word
    shingles, in lower case, is 0.8 or more; ``component_id`` is the smallest
    doc_id that links reach.  Null texts and texts without words have no shingles
    and link with nothing.  Rows that share a doc_id are told apart by their text.
    """
    spark = docs.sparkSession
    store = Warehouse.for_session(spark)
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def keep(df: DataFrame, name: str) -> DataFrame:
        return store.replace(df, "silver", name)

    profile = keep(_map_sets(docs, _profile, f"doc_id {kind}, n_shingles long, key long, most_lonely long"), "profile")
    classes = profile.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("most_lonely").alias("most_lonely"))

    lonely = (_map_sets(docs, _smallest, "shingle long, key long")
              .groupBy("shingle").agg(F.min("key").alias("key"), F.max("key").alias("other")).where("key = other")
              .groupBy("key").agg(F.count("*").alias("lonely")))
    hopeful = classes.join(lonely, "key", "left").where(F.coalesce("lonely", F.lit(0)) <= F.col("most_lonely"))
    sets = docs.join(hopeful.select(F.col("doc_id").alias("first"), "key"), F.col("doc_id").eqNullSafe(F.col("first"))).select("text", "key")
    sets = keep(_map_sets(sets, _wanted, "key long, shingles binary").dropDuplicates(["key"]), "sets")

    blocks = keep(_blocks(sets, keep), "blocks")
    measured = keep(_distances(blocks.select("key", "pivot").distinct(), sets), "distances")
    links = measured.where((F.col("distance") <= RADIUS) & (F.col("key") != F.col("pivot"))).select(F.col("key").alias("a"), F.col("pivot").alias("b"))
    labels = component_labels(links)

    live = (blocks.join(measured, ["key", "pivot"]).join(labels.withColumnRenamed("node", "key"), "key", "left")
            .withColumn("component", F.coalesce("component", "key")))
    live = keep(_unfinished(live), "unfinished")
    near = _distances(_open_pairs(live.where(F.col("size") <= PAIRED)), sets).where(F.col("distance") <= RADIUS)
    large = live.where(F.col("size") > PAIRED).select(F.col("pivot").alias("region"), "key", "component", "distance").distinct()
    regions = keep(_divide(keep(large, "large"), sets, keep), "regions")
    links = keep(links.union(near.select("key", "pivot")).union(_cell_links(regions, sets)), "links")

    labels = component_labels(links).withColumnRenamed("node", "key")
    first = classes.select("key", "doc_id").join(labels, "key")
    smallest = first.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = first.join(smallest, "component").select("key", "component_id")
    own = classes.select("key", F.col("doc_id").alias("own"))
    final = own.join(linked, "key", "left").select("key", F.coalesce("component_id", "own").alias("component_id"))
    return (profile.join(final, "key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def _blocks(sets: DataFrame, keep) -> DataFrame:
    """(shingle, key, n, pivot): the rare shingles that classes share, with class size and the shingle's pivot."""

    def every(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column("shingles"):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(row.as_py(), np.int64))], ["shingle"])

    counts = keep(sets.select("shingles").mapInArrow(every, "shingle long").groupBy("shingle").count().where("count > 2"), "shared")
    least, known = 0, 0
    for row in counts.groupBy("count").agg(F.count("*").alias("shingles")).orderBy(F.desc("count")).collect():
        known += row["shingles"]
        if known > ORDERED_SHINGLES:
            break
        least = row["count"]
    common = counts.where(F.col("count") >= (least or F.lit(None).cast("long"))).toArrow()
    names = common.column("shingle").to_numpy()
    order = np.argsort(names)
    names, times = names[order], common.column("count").to_numpy()[order]

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, row in zip(batch.column("key"), batch.column("shingles"), strict=True):
                own = np.frombuffer(row.as_py(), np.int64)
                at = np.minimum(np.searchsorted(names, own), max(len(names) - 1, 0))
                count = np.where(names[at] == own, times[at], 0) if len(names) else np.zeros(len(own), int)
                own = own[np.lexsort((own, count))][: _strangers(len(own)) + 1]
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.full(len(own), key.as_py())),
                                                  pa.array(np.full(len(own), len(row.as_py()) // 8))], ["shingle", "key", "n"])

    rare = sets.mapInArrow(rarest, "shingle long, key long, n long")
    pivots = (rare.groupBy("shingle").agg(F.min(F.xxhash64("key")).alias("order"), F.min("key").alias("low"), F.max("key").alias("high"))
              .where("low < high").select("shingle", "order"))
    order = sets.select(F.col("key").alias("pivot"), F.xxhash64("key").alias("order"))  # one to one
    return rare.join(pivots, "shingle").join(order, "order").select("shingle", "key", "n", "pivot")


def _unfinished(blocks: DataFrame) -> DataFrame:
    """The shingles with classes of several components, with their size; one of those that the same classes share."""
    mixed = (blocks.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"),
                                           F.bit_xor(F.xxhash64("key")).alias("who"), F.bit_xor(F.xxhash64("key", F.lit(1))).alias("who_else"))
             .where("low < high").groupBy("who", "who_else", "size").agg(F.min("shingle").alias("shingle")).select("shingle", "size"))
    return blocks.join(mixed, "shingle")


def _open_pairs(blocks: DataFrame) -> DataFrame:
    """Pairs (key, pivot) of classes that share a shingle, aren't connected and may be close."""
    names = ("key", "component", "n", "distance")
    one, other = (blocks.select("shingle", *(F.col(c).alias(f"{c}{i}") for c in names)) for i in (1, 2))
    may_link = ((F.col("key1") < F.col("key2")) & (F.col("component1") != F.col("component2"))
                & (F.abs(F.col("distance1") - F.col("distance2")) <= RADIUS)
                & (100 * F.least("n1", "n2") >= SHARE * F.greatest("n1", "n2")))
    return (one.join(other, (one["shingle"] == other["shingle"]) & may_link)
            .select(F.col("key1").alias("key"), F.col("key2").alias("pivot")).distinct())


def _cell_links(regions: DataFrame, sets: DataFrame) -> DataFrame:
    """Links in each region (region, key, component, distance) between different components.

    The classes outside the largest component are one side, all classes the
    other; both are dealt into parts, and each two parts meet in a cell.
    """
    parts = regions.groupBy("region", "component").count().groupBy("region").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.sum("count").alias("size"), F.max("count").alias("most"))
    rows = regions.join(parts.where("most < size"), "region").select(
        "region", "key", "component", "distance", (F.col("component") != F.col("main")).alias("outside"),
        F.ceil((F.col("size") - F.col("most")) / CELL).alias("left"), F.ceil(F.col("size") / CELL).alias("right"))

    def side(rows: DataFrame, which: int, own: str, other: str) -> DataFrame:
        return rows.select("region", F.pmod(F.xxhash64("key"), own).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other),
                           F.lit(which).alias("side"), "key", "component", "distance")

    cells = side(rows.where("outside"), 0, "left", "right").unionByName(side(rows, 1, "right", "left"))
    return cells.join(sets, "key").groupBy("region", "left", "right").applyInArrow(_compare_cell, "a long, b long").distinct()


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each group of near copies, and all texts without words.

    The row with the smallest doc_id stays, one without a doc_id only if the group
    has no other.  Rows are told apart by doc_id and text, so a different text that
    shares a copy's doc_id stays; of rows equal in both, any one does.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    row = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text")).cast(f"struct<missing: boolean, id: {kind}, version: bigint>")
    groups = near_copies(docs.select(row.alias("doc_id"), "text")).where("n_shingles > 0")
    surplus = groups.groupBy("doc_id").agg(F.max(F.col("component_id") < F.col("doc_id")).alias("copy"), F.count("*").alias("n"))
    surplus = Warehouse.for_session(docs.sparkSession).replace(
        surplus.where("copy or n > 1").select(F.col("doc_id.id").alias("id"), F.col("doc_id.version").alias("version"), "copy"), "silver", "surplus")

    def match(rows: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(rows["id"]) & (F.xxhash64(docs["text"]) == rows["version"])

    kept, repeated = docs.join(surplus, match(surplus), "left_anti"), surplus.where("not copy")
    if repeated.isEmpty():
        return kept
    return kept.union(docs.join(repeated, match(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))
