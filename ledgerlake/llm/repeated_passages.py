"""Remove passages that stand word for word in more than one place.

Level-wise doubling: windows of half the length are compared first, and only
those that repeat are extended to the whole length and compared again.  At the
first level it is enough to compare the smallest-hashed half window within every
whole one, because a repeated passage has the same smallest one in each place.

A level shuffles hashes, which are counted before they travel, so a passage that
is everywhere costs one row per task.  What comes back to a document is the list
of its windows that stand alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlake.llm.words import rolling_hashes, slices, split_words, whole_windows, word_hashes
from ledgerlake.sources.tables import Warehouse


def _sliding(best: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The minimum or maximum of each ``size`` values in a row."""
    width = 1
    while 2 * width <= size:
        values = best(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return best(values[: len(values) - rest], values[rest:]) if rest else values


class Passages:
    """The windows of a batch of texts, level by level."""

    def __init__(self, texts: pa.Array, size: int):
        self.words, self.size, self.half = split_words(texts), size, (size + 1) // 2
        self.hashes = word_hashes(self.words)
        self.whole = whole_windows(self.words.bounds, size)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of the half windows that are the smallest of a whole window."""
        n = len(self.hashes) - self.size + 1
        if n <= 0 or not self.whole.any():
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        half = rolling_hashes(self.hashes, self.half)
        inside = self.size - self.half + 1
        smallest = np.where(self.whole[:n], _sliding(np.minimum, half, inside), np.uint64(0))
        edge = np.zeros(inside - 1, np.uint64)
        reached = _sliding(np.maximum, np.concatenate([edge, smallest, edge]), inside)
        at = np.flatnonzero((reached == half) & (half > 0))
        return half[at], at

    def extended(self, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of the whole windows around the half windows that don't stand alone."""
        _, at = self.anchors()
        at = at[~np.isin(at, alone)]
        if not len(at):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        first = np.repeat(self.words.bounds[:-1], self.words.counts())[at]
        change = np.zeros(len(self.hashes) + 1, np.int64)
        np.add.at(change, np.maximum(at - (self.size - self.half), first), 1)
        np.add.at(change, at + 1, -1)
        at = np.flatnonzero((np.cumsum(change[:-1]) > 0) & self.whole)
        return rolling_hashes(self.hashes, self.size)[at], at

    def removed(self, alone: np.ndarray, alone_extended: np.ndarray) -> np.ndarray:
        """For each word, whether a repeated whole window covers it."""
        _, at = self.extended(alone)
        at = at[~np.isin(at, alone_extended)]
        change = np.zeros(len(self.hashes) + self.size + 1, np.int64)
        change[at] += 1
        change[at + self.size] -= 1
        return np.cumsum(change)[: len(self.hashes)] > 0

    def global_index(self, lists: pa.Array) -> np.ndarray:
        """Words of the batch from lists of word numbers in each text."""
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.combine_chunks()
        sizes = np.array(pa.compute.fill_null(pa.compute.list_value_length(lists), 0))
        return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(self.words.bounds[:-1], sizes)

    def kept_text(self, removed: np.ndarray) -> pa.Array:
        """The texts of the words that stay, with one space between two."""
        words = self.words
        text, stays = words.text_index(), ~removed
        change = np.zeros(len(words.data) + 1, np.int8)
        starts, ends = words.starts[stays], words.ends[stays].copy()
        own = text[stays]
        follows = np.append(own[1:] == own[:-1], False) if len(own) else np.zeros(0, bool)
        data = np.where(np.isin(words.data, np.frombuffer(b"\t\n\x0b\x0c\r", np.uint8)), np.uint8(32), words.data)
        np.add.at(change, starts, 1)
        np.add.at(change, ends + follows, -1)  # a word that another follows takes the white space after it along
        kept = np.cumsum(change[:-1], dtype=np.int8) > 0
        offsets = np.concatenate([[0], np.cumsum(kept)])[words.offsets]
        return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[kept])).cast(pa.string())


def remove_repeated_passages(docs: DataFrame, size: int = 35) -> DataFrame:
    """The documents without the words of any ``size``-word window that stands elsewhere too.

    Elsewhere is any other place, in the same document as well.  All places lose
    the passage.  Windows are judged on the input.  Returns the columns of
    ``docs``, with the words that stay as ``text``, one space between two, then
    ``n_words`` (before) and ``n_removed``; columns of those names are replaced.
    Null texts come back empty; texts with fewer than ``size`` words stay whole.
    """
    spark = docs.sparkSession
    added = ("n_words", "n_removed")
    docs = docs.drop(*added)
    names = docs.columns
    place = names.index("text")
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), *(F.col(c).alias(f"c{i}") for i, c in enumerate(names)))
    text = f"c{place}"

    def emit(windows):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text):
                passages = Passages(batch.column(text), size)
                hashes, at = windows(passages, batch)
                own = passages.words.text_index()[at]
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch.column("row").take(pa.array(own)),
                                                  pa.array((at - passages.words.bounds[own]).astype(np.int32))], ["hash", "row", "at"])

        return search

    def standing_alone(windows: DataFrame, name: str) -> DataFrame:
        return (windows.groupBy("hash").agg(F.count("*").alias("n"), F.min("row").alias("row"), F.min("at").alias("at"))
                .where("n = 1").groupBy("row").agg(F.collect_list("at").alias(name)))

    schema = "hash long, row long, at int"
    alone = standing_alone(rows.select("row", text).mapInArrow(emit(lambda p, b: p.anchors()), schema), "alone")
    alone = Warehouse.for_session(spark).replace(alone, "silver", "alone")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Both uses below read the same exchange of the texts.
    known = rows.repartition(parts, "row").join(alone, "row", "left")
    extended = standing_alone(known.mapInArrow(emit(lambda p, b: p.extended(p.global_index(b.column("alone")))), schema), "alone_extended")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            passages = Passages(batch.column(text), size)
            removed = passages.removed(*(passages.global_index(batch.column(c)) for c in ("alone", "alone_extended")))
            columns = [batch.column(f"c{i}") for i in range(len(names))]
            columns[place] = passages.kept_text(removed)
            gone = np.concatenate([[0], np.cumsum(removed)])[passages.words.bounds]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(passages.words.counts()), pa.array(np.diff(gone))], schema=arrow)

    fields = rows.drop("row").schema.add("n_words", "long").add("n_removed", "long")
    arrow = to_arrow_schema(fields)
    return known.join(extended, "row", "left").mapInArrow(clean, fields).toDF(*names, *added)
