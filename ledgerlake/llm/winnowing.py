"""Document fingerprints by winnowing, in DataFrame functions alone.

A text is cut into pieces of up to four characters that never span white space;
every run of ``GRAM`` pieces is hashed, and the smallest hash of each ``WINDOW``
runs is kept, the rightmost of equal ones, with its position.  Two texts that
share ``GRAM + WINDOW - 1`` pieces in a row therefore share a kept hash.

Cuts fall into step again at white space.  Where that is far, as in Chinese, Thai
or encoded data, pieces overlap and one begins at every character, so a passage is
found wherever it stands; only the last ``LONG`` characters before white space are
cut like a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters of a usual word, at most.
LONG = 16
CHAR = r"[^\x20\x09-\x0D]"
#: Group 1 is the piece; the next one begins behind it, or one character on if more than ``LONG`` are left before white space.
PIECE = f"(?=({CHAR}{{1,4}}))(?:{CHAR}(?={CHAR}{{{LONG}}})|{CHAR}{{1,4}})"
GRAM, WINDOW = 4, 16
#: Low bits of a packed value: the position from the right, so that the smallest value is the rightmost of equal hashes.
PLACE_BITS = 24
LAST_PLACE = (1 << PLACE_BITS) - 1


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``: the kept hashes of the column ``text``, packed with their positions, in text order.

    A text shorter than a run or a window is one; null counts as empty, and empty
    texts share one hash of their own.
    """
    pieces, grams = f"{name}_pieces", f"{name}_grams"

    def packed(i: Column) -> Column:
        run = F.xxhash64(*(F.get(pieces, i + j) for j in range(GRAM)))
        place = F.lit(LAST_PLACE) - F.pmod(i, F.lit(LAST_PLACE + 1))
        return F.shiftleft(F.shiftrightunsigned(run, PLACE_BITS + 1), PLACE_BITS) + place

    def starts(array: str, size: int) -> Column:
        return F.sequence(F.lit(0), F.greatest(F.size(array) - size, F.lit(0)))

    df = df.withColumn(pieces, F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(PIECE), F.lit(1)))
    df = df.withColumn(grams, F.transform(starts(pieces, GRAM), packed))
    kept = F.array_distinct(F.transform(starts(grams, WINDOW), lambda i: F.array_min(F.slice(F.col(grams), i + 1, F.lit(WINDOW)))))
    return df.withColumn(name, kept).drop(pieces, grams)


def fingerprint_text(kept: str) -> Column:
    """hash@position of each kept hash, the hash in hexadecimal."""
    return F.array_join(F.transform(kept, lambda v: F.concat(
        F.lower(F.hex(F.shiftright(v, PLACE_BITS))), F.lit("@"), (F.lit(LAST_PLACE) - v.bitwiseAND(LAST_PLACE)).cast("string"))), " ")


def likeness(a: str, b: str) -> Column:
    """Twice the shared hashes over all hashes of both: 1 for equal fingerprints, 0 for disjoint ones."""
    one, other = (F.array_distinct(F.transform(x, lambda v: F.shiftright(v, PLACE_BITS))) for x in (a, b))
    return 2.0 * F.size(F.array_intersect(one, other)) / (F.size(one) + F.size(other))


def with_next_document(docs: DataFrame) -> DataFrame:
    """doc_id, text and fingerprint of each document and of the next by doc_id (the first, after the last).

    Null texts are empty.  Documents are dealt out in ranges of doc_id, and each
    range learns from a table of first documents what follows its last one, so no
    task sorts them all.  Rows that share a doc_id follow each other by text.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)])).first()[0]
    cuts = F.array(*map(F.lit, sorted(set(cuts or [])))) if cuts else F.array().cast("array<long>")
    part = F.coalesce(F.size(F.filter(cuts, lambda cut: cut < F.col("doc_id"))), F.lit(0))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), part.alias("part"))

    heads = rows.groupBy("part").agg(F.min(F.struct("doc_id", "text")).alias("head")).select("part", "head.text")
    heads = with_fingerprint(heads, "text", "kept").select("part", F.struct("text", "kept").alias("head"))
    along = Window.orderBy("part")  # one row for each range
    first = F.first("head").over(along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = heads.select("part", F.coalesce(F.lead("head").over(along), first).alias("following"))

    rows = with_fingerprint(rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "part"), "text", "kept")
    within = Window.partitionBy("part").orderBy("doc_id", "text")
    after = F.coalesce(F.lead(F.struct("text", "kept")).over(within), F.col("following"))
    return (rows.join(heads.hint("merge"), "part").select("doc_id", "text", "kept", after.alias("next"))
            .select("doc_id", "text", "kept", F.col("next.text").alias("next_text"), F.col("next.kept").alias("next_kept")))
