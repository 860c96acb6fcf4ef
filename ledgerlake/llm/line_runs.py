"""Drop lines that an earlier document already has, batch by batch.

The keys of all lines seen so far lie in levelled runs: tables sorted and
bucketed by key.  A new batch is merge-anti-joined with every run, so only keys
new to the corpus remain; those, with the document that owns them, become a run
of their own.  When a level has ``fanout`` runs, the next batch first compacts
them into one run of the next level, so a batch meets few runs however many came
before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.tables import Warehouse

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def trimmed(line: Column) -> Column:
    """The line without white space at its ends."""
    return F.trim(line, F.lit(WHITE_SPACE))


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    line = trimmed(line)
    ascii_only = F.octet_length(line) == F.char_length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """The line keys of all batches added so far.

    A key is two 64-bit hashes of the line.  Lines shorter than ``min_chars``
    code points are never dropped.
    """

    def __init__(self, docs: DataFrame, min_chars: int = 10, fanout: int = 2):
        self.spark = docs.sparkSession
        self.store = Warehouse.for_session(self.spark)
        self.name = f"line_runs_{uuid.uuid4().hex}"
        self.min_chars, self.fanout = min_chars, fanout
        self.buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, keys: DataFrame) -> str:
        self.written += 1
        table = f"{self.name}_{self.written}"
        (keys.repartition(self.buckets, "k1", "k2").write.bucketBy(self.buckets, "k1", "k2").sortBy("k1", "k2")
         .option("path", self.store.path("silver", table)).saveAsTable(table))
        return table

    def _lines(self, docs: DataFrame) -> DataFrame:
        # The version is taken before the lines are: in one select, Spark would hash the whole text for every line.
        lines = docs.where("doc_id is not null").withColumn("version", F.xxhash64("text")).select(
            "doc_id", "version", F.posexplode(text_lines(F.col("text"))).alias("at", "line"))
        # A key is as long as its trimmed line.  A filter on the key itself would make Spark compute every key twice.
        return (lines.where(F.char_length(trimmed(F.col("line"))) >= self.min_chars)
                .select("doc_id", "version", "at", line_key(F.col("line")).alias("key"))
                .select("doc_id", "version", "at", F.xxhash64("key").alias("k1"), F.xxhash64(F.lit(1), "key").alias("k2")))

    def add(self, docs: DataFrame) -> DataFrame:
        """Add a batch; returns (doc_id, version, dropped): positions of its lines that are not new.

        A key belongs to the smallest doc_id of the batch that first had it.
        ``version`` is the hash of the text, for rows that share a doc_id.
        """
        self._compact()
        # Written down, because the batch's keys are needed twice and reading them costs far less than splitting the texts again.
        lines = self.store.replace(self._lines(docs.select("doc_id", "text")), "silver", f"{self.name}_lines_{self.written}")
        fresh = lines.groupBy("k1", "k2").agg(F.min("doc_id").alias("doc_id"))
        for level in self.levels:
            for run in level:
                fresh = fresh.join(self.spark.table(run).select("k1", "k2"), ["k1", "k2"], "left_anti")
        run = self._write(fresh)
        self.levels[0].append(run)
        # The document is part of the join key, so a line that is everywhere still spreads over all tasks.
        dropped = lines.join(self.spark.table(run), ["k1", "k2", "doc_id"], "left_anti")
        return self.store.replace(dropped.groupBy("doc_id", "version").agg(F.collect_set("at").alias("dropped")), "silver", f"{run}_dropped")

    def close(self) -> None:
        """Take the runs out of the catalog; what ``add`` returned stays readable."""
        for number in range(1, self.written + 1):
            self.spark.sql(f"drop table if exists {self.name}_{number}")

    def _compact(self) -> None:
        for i, level in enumerate(self.levels):
            if len(level) >= self.fanout:
                merged = self.spark.table(level[0])
                for run in level[1:]:
                    merged = merged.union(self.spark.table(run))
                self.levels[i] = []
                if i + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[i + 1].append(self._write(merged))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4, fanout: int = 2) -> DataFrame:
    """The documents without the lines that a document with a smaller doc_id already has.

    Returns the columns of ``docs`` with the new ``text``, then ``n_lines`` (before
    dropping) and ``n_dropped``; columns of those names are replaced.  A null text
    comes back empty.  Rows without a doc_id keep all their lines and drop none
    elsewhere; rows that share one count as one document.  Batches are ranges of
    doc_id of about equal size, added in ascending order.
    """
    runs = LineRuns(docs, min_chars, fanout)
    shares = [i / batches for i in range(1, batches)]
    cuts = docs.select(F.percentile_approx("doc_id", shares)).first()[0] if batches > 1 else []
    edges = [None, *sorted(set(cuts or [])), None]
    dropped = None
    for low, high in zip(edges, edges[1:], strict=False):
        batch = docs
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        found = runs.add(batch)
        dropped = found if dropped is None else dropped.union(found)
    runs.close()

    whole = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"))
    dropped = dropped.withColumnRenamed("doc_id", "id")
    lines = text_lines(F.col("row.text"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    joined = whole.join(dropped, ["id", "version"], "left").select("row", "dropped", lines.alias("lines")).select(
        "row",
        F.when(F.col("dropped").isNull(), F.coalesce("row.text", F.lit("")))
        .otherwise(F.array_join(F.transform(kept, lambda i: F.col("lines")[i]), "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.coalesce("dropped", F.array().cast("array<int>"))).cast("long").alias("n_dropped"))
    added = ("n_lines", "n_dropped")
    return joined.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in added), *added)
