"""Language of a text from bit-sliced Bloom filters of n-grams.

One table serves all languages: each slot holds a mask with one bit per language,
and the masks at an n-gram's slots, combined, tell at once which languages have
the n-gram.  Counting each language's bit over the n-grams of a text and taking
out the hits expected by chance gives the share of the text that fits each
language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import LOWER, slices, text_bytes

#: Bytes of an n-gram; it fits a 32-bit number.
GRAM = 4
#: N-grams handled at once.
BLOCK = 1 << 19
#: Text bytes of a batch handled at once; a longer text stays whole.
SLICE = 1 << 20
SLOT_BITS = 20
#: Odd multipliers of the slot hashes; their number is the number of slots of an n-gram.
SLOT_HASHES = (0x9E3779B1, 0x85EBCA6B)
#: A language has an n-gram that makes up this share of its sampled n-grams or more ...
LEAST_SHARE = 2e-5
#: ... and at least this part of the largest share in any language.
LEAST_PART = 0.2
#: Labelled documents of each language to learn from, as expected from their hashes.
SAMPLE_ROWS = 2_000
#: Languages in one mask.
MASK_BITS = 64
#: Every 64 languages take 8 MB of filters in each worker, so their number is bounded.
MOST_LANGUAGES = 512
UNDETERMINED = "und"

#: Lower case; a space for digits, punctuation and control characters.
SPELLING = np.where((LOWER >= 128) | ((LOWER >= 97) & (LOWER <= 122)), LOWER, 32).astype(np.uint8)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each segment of ``values``, without a wider copy of them; 0 for an empty one."""
    out = np.zeros(len(bounds) - 1, np.int64)
    full = np.diff(bounds) > 0
    if full.any():
        out[full] = np.add.reduceat(values, bounds[:-1][full], dtype=np.int64)
    return out


def grams(texts: pa.Array, block: int = BLOCK) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The n-grams that begin at each byte of each text, and the text of each, a block at a time.

    A text ends with a space, and runs of spaces count once.  Blocks bound the
    wide arrays: a very long text takes a few times its own size, not more.
    """
    data, offsets = text_bytes(texts)
    data = np.insert(SPELLING[data], np.concatenate([offsets[:-1], offsets[1:]]), 32)
    kept = data != 32
    kept[1:] |= data[:-1] != 32
    bounds = np.concatenate([[0], np.cumsum(segment_sums(kept, offsets + 2 * np.arange(len(offsets))))])
    data = data[kept]
    for low in range(0, len(data) - GRAM + 1, block):
        n = min(block, len(data) - GRAM + 1 - low)
        gram = np.zeros(n, np.uint32)
        for j in range(GRAM):
            gram |= data[low + j: low + j + n].astype(np.uint32) << np.uint32(8 * j)
        first = max(0, int(np.searchsorted(bounds, low, side="right")) - 1)
        last = int(np.searchsorted(bounds, low + n, side="left"))
        near = bounds[first: last + 1]
        row = np.repeat(np.arange(first, last, dtype=np.int32), np.diff(np.clip(near, low, low + n)))
        whole = np.ones(n, bool)
        for j in range(1, GRAM):  # those that would reach into the next text
            at = near[1:] - j - low
            whole[at[(at >= 0) & (at < n)]] = False
        yield gram[whole], row[whole]


def slots(gram: np.ndarray) -> list[np.ndarray]:
    return [(gram * np.uint32(m)) >> np.uint32(32 - SLOT_BITS) for m in SLOT_HASHES]


@dataclass
class LanguageFilters:
    languages: list[str]
    tables: list[np.ndarray]  # a mask of languages in each slot, for every 64 languages
    chance: np.ndarray  # of a hit by an n-gram that the language doesn't have
    usual: np.ndarray  # share of hits in texts of the language itself

    @classmethod
    def build(cls, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageFilters:
        """From each language's n-grams and their numbers in the sample, the commonest language first."""
        languages = list(counts)
        every = np.unique(np.concatenate([g for g, _ in counts.values()])) if counts else np.zeros(0, np.uint32)
        most = np.zeros(len(every))
        for gram, n in counts.values():
            at = np.searchsorted(every, gram)
            most[at] = np.maximum(most[at], n / max(1, n.sum()))
        tables, chance, usual = [], [], []
        for first in range(0, len(languages), MASK_BITS):
            group = languages[first: first + MASK_BITS]
            table = np.zeros(1 << SLOT_BITS, f"u{next(w for w in (8, 16, 32, 64) if len(group) <= w) // 8}")
            for i, name in enumerate(group):
                gram, n = counts[name]
                share = n / max(1, n.sum())
                owned = (share >= LEAST_SHARE) & (share >= LEAST_PART * most[np.searchsorted(every, gram)])
                for slot in slots(gram[owned]):
                    table[slot] |= table.dtype.type(1 << i)
                usual.append(max(share[owned].sum(), 1e-9))
            chance += [_bit(table, i).mean() ** len(SLOT_HASHES) for i in range(len(group))]
            tables.append(table)
        return cls(languages, tables, np.array(chance), np.array(usual))

    def fits(self, texts: pa.Array) -> np.ndarray:
        """For each text and language, the corrected share of hits over what is usual in the language."""
        hits, n = np.zeros((len(texts), len(self.languages)), np.int64), np.zeros(len(texts), np.int64)
        for gram, row in grams(texts):
            if not len(gram):
                continue
            begins = np.flatnonzero(np.diff(row, prepend=-1))  # of each text in the block
            at = row[begins]
            n[at] += np.diff(begins, append=len(row))
            places = slots(gram)
            for group, table in enumerate(self.tables):
                masks = table[places[0]]
                for slot in places[1:]:
                    masks &= table[slot]
                for i in range(group * MASK_BITS, min(len(self.languages), (group + 1) * MASK_BITS)):
                    hits[at, i] += np.add.reduceat(_bit(masks, i % MASK_BITS), begins, dtype=np.int64)
        share = hits / np.maximum(n, 1)[:, None]
        return np.maximum(share - self.chance, 0) / (1 - self.chance) / self.usual


def _bit(masks: np.ndarray, i: int) -> np.ndarray:
    return (masks >> masks.dtype.type(i)) & masks.dtype.type(1)


def _has_letter(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    letters = LOWER[data]
    found = segment_sums((letters >= 97) & (letters <= 122), offsets) > 0
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = any(c.isalpha() for c in texts[int(i)].as_py())
    return found


def learn_filters(docs: DataFrame) -> LanguageFilters:
    """Filters from a sample of the rows of ``docs`` that have a text and a lang.

    More than ``MOST_LANGUAGES`` languages are an error.
    """
    rows = docs.where("text is not null and lang is not null").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES + 1).collect()}
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    if not sizes:
        return LanguageFilters.build({})
    chance = F.coalesce(F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, SAMPLE_ROWS / n)))[F.col("lang")], F.lit(0.0))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < chance * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            names, lang = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
            for gram, row in grams(batch.column("text")):
                found, n = np.unique((lang[row].astype(np.int64) << 32) | gram, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(names[found >> 32], pa.string()), pa.array(found & 0xFFFFFFFF), pa.array(n)],
                                                 ["lang", "gram", "n"])

    totals = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = totals.toArrow()  # n-grams of the bounded sample
    lang = np.array(table.column("lang").to_pylist(), object)
    gram, n = table.column("gram").to_numpy().astype(np.uint32), table.column("n").to_numpy()
    return LanguageFilters.build({name: (gram[lang == name], n[lang == name]) for name in sizes})


def detect_language(docs: DataFrame, filters: LanguageFilters, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row, then ``lang_pred`` and ``score`` (0 to 1).

    ``und`` with score 0 where the text is null or has no letter, or where no
    language was learned.  The score is the best language's part of all fits; a
    text that fits none gets the commonest language with score 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*filters.languages, UNDETERMINED], object)
        for batch in slices(batches, "_text", SLICE):
            texts = batch.column("_text")
            fit = np.concatenate([filters.fits(texts), np.zeros((len(texts), 1))], axis=1)
            best = np.where(_has_letter(texts), fit[:, :-1].argmax(axis=1) if len(names) > 1 else 0, len(names) - 1)
            score = fit[np.arange(len(best)), best] / np.maximum(fit.sum(axis=1), 1e-12)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(names[best], pa.string()), pa.array(score)],
                                             [*keep, "lang_pred", "score"])

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(predict, f"{fields}, lang_pred string, score double")


def fold(column: str, folds: int) -> Column:
    """The fold of a row, from the CRC-32 of a column's text; null counts as empty."""
    return (F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % folds).cast("int")


#: A text of this many n-grams that fits every language worse than this is in none of them.
JUDGED_GRAMS, LEAST_FIT = 100, 0.2


def drop_undetermined(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """The rows whose text has letters and isn't plainly in another language than those learned, unchanged.

    Short texts with letters always stay.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            texts = batch.column("text")
            foreign = (filters.fits(texts).max(axis=1, initial=0) < LEAST_FIT) & (np.diff(text_bytes(texts)[1]) >= JUDGED_GRAMS)
            yield batch.filter(pa.array(_has_letter(texts) & ~foreign))

    return docs.mapInArrow(judge, docs.schema)
