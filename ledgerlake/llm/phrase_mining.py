"""Frequent phrases and collocations by partitioned mining.

Documents fall into shards.  Every shard counts all its phrases in a fixed number
of counters, several phrases to a counter, and the counters of all shards are
added up.  A phrase that is frequent in the whole corpus has a counter that
reaches the support; what has such a counter is then counted exactly.  So what a
shard hands on doesn't grow with the corpus.

Pairs of words come first.  Longer phrases are only looked for where all their
pairs are frequent, which leaves little of most texts.  Languages are mined side
by side: the language is part of every phrase's key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.bit_filters import COUNTER_BLOCKS, add_keys, counter_blocks, frequency_filter, key_filter, new_counters, passes
from ledgerlake.llm.words import LOWER, WORD_BASE, Words, mix, signed, slices, split_words, word_hashes
from ledgerlake.sources.tables import Warehouse

LONGEST = 5
#: Words of a shard, on average.
SHARD_WORDS = 8_000_000
#: Phrases hashed at once.
KEY_BLOCK = 1 << 20
#: Text bytes counted at once.
SLICE = 4 << 20
UNKNOWN = "und"

#: Lower case, and a line feed for all that ends a piece: punctuation and line breaks.
PIECES = LOWER.copy()
PIECES[[*b".,;:!?", *range(10, 14)]] = 10

COUNTS = "lang string, phrase string, size int, key long, n long"


@dataclass
class Tokens:
    """Hashed words of one language, one after another, with the ends of their pieces."""

    hashes: np.ndarray
    ends: np.ndarray  # for each word, the index just behind the last word of its piece


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words, Tokens]]:
    """The words of each slice of texts, language by language; the language is part of the hashes."""
    for batch in slices(batches, "text", SLICE):
        for name in batch.column("lang").unique().to_pylist():
            words = split_words(batch.column("text").filter(pc.equal(batch.column("lang"), name)), PIECES)
            salt = int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")
            piece = np.searchsorted(np.flatnonzero(words.data == 10), words.starts)
            last = np.flatnonzero((np.diff(piece, append=-1) != 0) | (np.diff(words.text_index(), append=-1) != 0))
            ends = np.repeat((last + 1).astype(np.int32), np.diff(last, prepend=-1))
            yield name, words, Tokens(mix(word_hashes(words) ^ np.uint64(salt)), ends)


def _keys(tokens: Tokens, first: np.ndarray, size: int) -> np.ndarray:
    """Keys of the phrases of ``size`` words that begin at the words ``first``; a word's key is its hash."""
    out = np.empty(len(first), np.uint64)
    for low in range(0, len(first), KEY_BLOCK):
        at = first[low: low + KEY_BLOCK]
        rolled = tokens.hashes[at]
        for j in range(1, size):
            rolled *= np.uint64(WORD_BASE)
            rolled += tokens.hashes[at + j]
        out[low: low + KEY_BLOCK] = mix(rolled) if size > 1 else rolled
    return out


def _phrases(tokens: Tokens, sizes: range, inner: int, frequent: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each size, the first words and keys of the phrases whose parts of ``inner`` words are all frequent."""
    words = len(tokens.ends)
    if frequent is None:
        yield 1, np.arange(words), tokens.hashes
        return
    good = np.zeros(words + LONGEST, bool)
    for low in range(0, words, KEY_BLOCK):
        whole = np.arange(low, min(words, low + KEY_BLOCK))
        whole = whole[whole + inner <= tokens.ends[whole]]
        good[whole[passes(frequent, _keys(tokens, whole, inner))]] = True
    for size in sizes:
        first = np.flatnonzero(good[:words])
        first = first[first + size <= tokens.ends[first]]
        for j in range(1, size - inner + 1):
            first = first[good[first + j]]
        yield size, first, _keys(tokens, first, size)


def _counted(docs: DataFrame, sizes: range, inner: int, frequent: np.ndarray | None, wanted: np.ndarray | None) -> DataFrame:
    """Exact counts of all phrases of these sizes that pass both filters (``None``: any)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, words, tokens in _tokens(batches):
            data = words.data.tobytes()
            for size, first, keys in _phrases(tokens, sizes, inner, frequent):
                if wanted is not None:
                    hit = passes(wanted, keys)
                    first, keys = first[hit], keys[hit]
                found, at, n = np.unique(keys, return_index=True, return_counts=True)
                at = first[at]
                spans = zip(words.starts[at].tolist(), words.ends[at + size - 1].tolist(), strict=True)
                texts = [b" ".join(data[a:b].split()) if size > 1 else data[a:b] for a, b in spans]
                yield pa.RecordBatch.from_arrays([
                    pa.array([name] * len(found), pa.string()), pa.array(texts, pa.binary()).cast(pa.string()),
                    pa.array(np.full(len(found), size, np.int32)), pa.array(signed(found)), pa.array(n.astype(np.int64))],
                    ["lang", "phrase", "size", "key", "n"])

    return docs.mapInArrow(count, COUNTS).groupBy("lang", "phrase").agg(
        F.first("size").alias("size"), F.first("key").alias("key"), F.sum("n").alias("n"))


def _mined(docs: DataFrame, sizes: range, inner: int, frequent: np.ndarray, totals: dict[str, int], support: int) -> np.ndarray:
    """The filter of the phrases that may occur ``support`` times or more.

    A shard takes in several partitions where they are small: its counters take
    the same room for few phrases as for many.
    """

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = new_counters()
        for name, _, tokens in _tokens(batches):
            if name in totals:
                for _, _, keys in _phrases(tokens, sizes, inner, frequent):
                    add_keys(counters, keys)
        yield from counter_blocks(counters)

    shards = docs.coalesce(1 + sum(totals.values()) // SHARD_WORDS)
    return frequency_filter(shards.mapInArrow(mine, COUNTER_BLOCKS), support)


def frequent_phrases(docs: DataFrame, support: int = 100, wh: Warehouse | None = None) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to 5 words that occur ``support`` times or more in a language, and the languages' sizes.

    The first table has ``lang``, ``phrase`` (lower case, words joined by one
    space), ``size`` and ``n``, its occurrences; the second ``lang`` and
    ``words``.  Phrases don't reach across punctuation or line breaks.  A null
    text has no words and a null ``lang`` is ``und``.

    Counts are exact.  Filters of fixed size carry what is frequent from one step
    to the next; they only ever let too much through, and what passes is counted.
    """
    wh = wh or Warehouse.for_session(docs.sparkSession)
    texts = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    words = wh.replace(_counted(texts, range(1, 2), 1, None, None), "silver", "word_counts")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("words"))
    totals = {r["lang"]: r["words"] for r in sizes.where(F.col("words") >= support).collect()}  # one number for each language
    found = [words.where(F.col("n") >= support)]
    for inner, lengths in ((1, range(2, 3)), (2, range(3, LONGEST + 1))):
        frequent = key_filter(found[-1])
        wanted = _mined(texts, lengths, inner, frequent, totals, support)
        counts = _counted(texts, lengths, inner, frequent, wanted).where(F.col("n") >= support)
        found.append(wh.replace(counts, "silver", f"phrase_counts_{lengths[-1]}"))
    columns = ["lang", "phrase", "size", "n"]
    return found[0].select(columns).union(found[1].select(columns)).union(found[2].select(columns)), sizes


def collocations(docs: DataFrame, support: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of 2 to 5 words in each language.

    A phrase is as strong as its weakest joint: of all cuts into two parts, the
    one where the parts come together least beyond chance, as 1000 times the ratio
    to the expected number (``score``; ``l`` and ``r`` are the occurrences of the
    parts, ``a`` those of the phrase, ``n`` the language's words).  Phrases that
    only ever occur inside one longer phrase give way to it.  Ranks go by score,
    then occurrences, then text.
    """
    phrases, sizes = frequent_phrases(docs, support)
    several = phrases.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def part(first: int | Column, length: int | Column) -> Column:
        return F.array_join(F.slice("words", first, length), " ")

    # A part of a frequent phrase is frequent, so its count is at hand; one word less is enough to find a phrase that hides another.
    longer = several.where(F.size("words") > 2).select("lang", "a", F.explode(F.array(
        part(1, F.size("words") - 1), part(2, F.size("words") - 1))).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    own = several.join(longer, ["lang", "phrase"], "left").where("inside is null or inside < a").drop("inside")

    cuts = own.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": part(1, F.col("k")), "right": part(F.col("k") + 1, F.size("words") - F.col("k"))})
    counts = phrases.select("lang", "phrase", "n")
    cuts = (cuts.join(counts.withColumnsRenamed({"phrase": "left", "n": "l"}), ["lang", "left"])
            .join(counts.withColumnsRenamed({"phrase": "right", "n": "r"}), ["lang", "right"])
            .join(sizes.withColumnRenamed("words", "n"), "lang"))
    exact = {c: F.col(c).cast("decimal(19,0)").alias(c) for c in "alrn"}
    score = F.call_function("div", (exact["a"] * exact["n"]).cast("decimal(34,0)") * F.lit(1000).cast("decimal(4,0)"), exact["l"] * exact["r"])
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
