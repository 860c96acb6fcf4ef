"""Find passages of benchmark items in documents, tolerating replaced words.

Spaced seeds: a mask names which of the next few words are hashed and which are
ignored, so a copy is still hit when a word under an ignored place was replaced.
A hit fixes how document and item lie on each other; the overlap is then compared
word by word.  The benchmark goes to the tasks in blocks of bounded size, and the
documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerlake.llm.words import LETTERS, WORD_BASE, mix, slices, split_words, word_hashes

#: 1: the word is hashed, 0: it is ignored.  Together they fit every passage of 8 to 13 words that counts below,
#: wherever its replaced words are.
MASKS = ("11111", "110111", "1101011", "11100101")
#: A passage counts when this many consecutive words of an item (or all, in a shorter item) ...
WINDOW_WORDS = 13
#: ... lie on words of the document and so many of them at least are equal.
EQUAL_WORDS = 10
#: Benchmark characters that are sent to the tasks at once.
BLOCK_CHARS = 20_000_000
FLAG_BITS = 22
#: Text bytes searched at once.
SLICE = 1 << 20


def seed_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """One hash for each word at which the mask fits, over the words that it keeps."""
    n = max(0, len(hashes) - len(mask) + 1)
    out = np.full(n, len(mask), np.uint64)
    for j, kept in enumerate(mask):
        if kept == "1":
            out *= np.uint64(WORD_BASE)
            out += hashes[j: j + n]
    return mix(out)


class ItemIndex:
    """The words of a block of benchmark items and their seeds, sorted by hash."""

    def __init__(self, ids: list, texts: list[str | None], masks: tuple[str, ...] = MASKS):
        words = split_words(pa.array(texts, pa.string()), LETTERS)
        self.ids, self.masks = ids, masks
        self.words, self.bounds = word_hashes(words), words.bounds
        item = words.text_index()
        self.seeds = []
        for mask in masks:
            seeds = seed_hashes(self.words, mask)
            at = np.flatnonzero(np.arange(len(seeds)) + len(mask) <= self.bounds[item[: len(seeds)] + 1])
            at = at[np.argsort(seeds[at], kind="stable")]
            flags = np.zeros(1 << FLAG_BITS, bool)  # tells most words without a search that no seed begins there
            flags[seeds[at] >> np.uint64(64 - FLAG_BITS)] = True
            self.seeds.append((seeds[at], at, flags))
        self.item = item

    def hits(self, hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Distinct (text, item, word at which the item begins or would begin)."""
        found, span = [], len(hashes) + len(self.words) + 1
        for mask, (seeds, at, flags) in zip(self.masks, self.seeds, strict=True):
            own = seed_hashes(hashes, mask)
            here = np.flatnonzero(flags[own >> np.uint64(64 - FLAG_BITS)])
            low, high = np.searchsorted(seeds, own[here]), np.searchsorted(seeds, own[here], side="right")
            here, low, n = here[high > low], low[high > low], (high - low)[high > low]
            seed = at[np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())]
            here = np.repeat(here, n)
            item, begin = self.item[seed], here - (seed - self.bounds[self.item[seed]])
            found.append(np.unique(((text[here] * len(self.ids) + item) * span) + begin + len(self.words)))
        found = np.unique(np.concatenate(found))
        return np.stack([found // span // len(self.ids), found // span % len(self.ids), found % span - len(self.words)], axis=1)

    def overlap(self, hashes: np.ndarray, low: int, high: int, item: int, begin: int) -> tuple[int, int, int] | None:
        """First word, words and equal words of the passage, if the item laid at ``begin`` has one."""
        own = self.words[self.bounds[item]: self.bounds[item + 1]]
        first, last = max(begin, low), min(begin + len(own), high)
        equal = hashes[first:last] == own[first - begin: last - begin]
        window = min(WINDOW_WORDS, len(own))
        if len(equal) < window:
            return None
        sums = np.concatenate([[0], np.cumsum(equal)])
        good = np.flatnonzero(sums[window:] - sums[:-window] >= -(-window * EQUAL_WORDS // WINDOW_WORDS))
        if not len(good):
            return None
        start, end = int(good[0]), int(good[-1]) + window
        return first - low + start, end - start, int(sums[end] - sums[start])


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of the benchmark items, in blocks of bounded size; one empty block if there are none."""
    items = benchmark.select("item_id", "text").where("text is not null")
    blocks = 1 + (items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // BLOCK_CHARS
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield [r["item_id"] for r in rows], [r["text"] for r in rows]


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that share a passage.

    Columns: doc_id, item_id, start_word (in the document, from 0), n_words and
    n_equal of the longest such passage.  Words are compared without case and
    punctuation.  Null and empty texts share nothing, and neither do items with
    fewer words than the shortest mask, which say nothing about copying.
    """
    key, item = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    docs = docs.select("doc_id", "text")
    out = None
    for ids, texts in _blocks(benchmark):
        found = docs.mapInArrow(_search(ids, texts, to_arrow_type(benchmark.schema["item_id"].dataType)),
                                f"doc_id {key}, item_id {item}, start_word long, n_words long, n_equal long")
        out = found if out is None else out.union(found)
    return out


def _passages(index: ItemIndex, texts: pa.Array) -> dict[tuple[int, int], tuple[int, int, int]]:
    """The longest passage of each text and item that share one."""
    words = split_words(texts, LETTERS)
    hashes, best = word_hashes(words), {}
    for text, item, begin in index.hits(hashes, words.text_index()).tolist():
        low, high = words.bounds[text], words.bounds[text + 1]
        passage = index.overlap(hashes, low, high, item, begin)
        if passage and passage[1] > best.get((text, item), (0, 0))[1]:
            best[text, item] = passage
    return best


def _search(ids: list, texts: list[str], id_type: pa.DataType):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(ids, texts)
        for batch in slices(batches, "text", SLICE):
            best = _passages(index, batch.column("text"))
            names = ["start_word", "n_words", "n_equal"]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array([t for t, _ in best], pa.int64())),
                 pa.array([ids[i] for _, i in best], id_type),
                 *(pa.array([p[k] for p in best.values()], pa.int64()) for k in range(3))], ["doc_id", "item_id", *names])

    return search


def _without_passages(ids: list, texts: list[str]):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(ids, texts)
        for batch in slices(batches, "text", SLICE):
            kept = np.ones(batch.num_rows, bool)
            kept[[text for text, _ in _passages(index, batch.column("text"))]] = False
            yield batch.filter(pa.array(kept))

    return clean


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with any benchmark item, unchanged.

    Every row is judged by its own text, whatever its doc_id.
    """
    for ids, texts in _blocks(benchmark):
        docs = docs.mapInArrow(_without_passages(ids, texts), docs.schema)
    return docs
