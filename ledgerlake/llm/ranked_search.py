"""Ranked search for many queries at once, term owner by term owner.

The terms of all queries are dealt to a few owners, rare terms first.  Bundles of
queries travel from owner to owner and carry what every document has scored so
far; each owner adds the contributions of its terms.  Rare terms touch few
documents, so the bundles stay small until the last owner, which holds the common
terms and selects the best documents on the spot.

Bundles are split by blocks of documents.  A task sees one bundle, one block and
one owner's terms, which bounds its memory however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.bit_filters import key_filter, passes
from ledgerlake.llm.words import LETTERS, signed, slices, split_words, word_hashes
from ledgerlake.sources.tables import Warehouse

#: A term belongs to the first owner whose share of the documents it doesn't exceed.
OWNERS = (0.002, 0.02, 1.0)
#: Documents of a block and queries of a bundle, at most.
BLOCK_DOCS, BUNDLE_ITEMS = 8192, 256

BLOCK = "block long, key long, docs array<int>, counts array<int>, doc_ids array<long>"
STATE = "bundle int, block long, doc_ids array<long>, lengths array<int>, items array<int>, docs array<int>, scores array<long>"
HITS = "item int, doc_id long, score long"


def _terms(items: DataFrame) -> DataFrame:
    """The distinct terms of every item: ``item_id``, ``key``."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            words = split_words(batch.column("text"), LETTERS)
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(words.text_index())), pa.array(signed(word_hashes(words)))],
                                             ["item_id", "key"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(split, f"item_id {kind}, key long").distinct()


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, values)]).astype(np.int32), pa.array(np.concatenate([*values, np.zeros(0, np.int64)]), kind))


def index_terms(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Blocks of documents with the occurrences of the terms that pass the filter.

    Each block has one row without a key, with the ids of its documents and their
    numbers of terms, and a row for each term with the documents (by their place
    in the block) that hold it and how often.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def block() -> pa.RecordBatch:
            ids = pa.concat_arrays([i for i, *_ in held])
            shift = np.cumsum([0, *(len(i) for i, *_ in held)])
            lengths = np.concatenate([n for _, n, *_ in held])
            keys, doc, n = (np.concatenate([x[j] + (s if j == 3 else 0) for x, s in zip(held, shift, strict=False)]) for j in (2, 3, 4))
            order = np.argsort(keys, kind="stable")
            keys, doc, n = keys[order], doc[order], n[order]
            cuts = np.flatnonzero(np.diff(keys)) + 1 if len(keys) else np.zeros(0, np.int64)
            own = keys[np.concatenate([[0], cuts])] if len(keys) else keys
            parts = len(own)
            none = [np.zeros(0, np.int64)]
            return pa.RecordBatch.from_arrays([
                pa.array(np.full(parts + 1, number)), pa.array([None, *signed(own).tolist()], pa.int64()),
                _lists([*none, *np.split(doc, cuts)[: parts]], pa.int32()), _lists([lengths, *np.split(n, cuts)[: parts]], pa.int32()),
                pa.ListArray.from_arrays(np.array([0, *[len(ids)] * (parts + 1)], np.int32), ids)], ["block", "key", "docs", "counts", "doc_ids"])

        for batch in slices(batches, "text", 4 << 20):
            for low in range(0, batch.num_rows, BLOCK_DOCS):
                part = batch.slice(low, BLOCK_DOCS)
                words = split_words(part.column("text"), LETTERS)
                hashes = word_hashes(words)
                hit = np.flatnonzero(passes(wanted, hashes))
                found, code = np.unique(hashes[hit], return_inverse=True)
                pair, n = np.unique(words.text_index()[hit] * max(1, len(found)) + code, return_counts=True)
                if size + part.num_rows > BLOCK_DOCS:
                    yield block()
                    number, held, size = number + 1, [], 0
                held.append((part.column("doc_id"), words.counts(), found[pair % max(1, len(found))], pair // max(1, len(found)), n))
                size += part.num_rows
        if held:
            yield block()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(index, BLOCK)


def _values(column: pa.ChunkedArray, row: int) -> np.ndarray:
    return column[row].values.to_numpy(zero_copy_only=False)


def _add(n_docs: int, n_terms: int, best: int | None):
    """An owner's work on one bundle and block: add its terms' contributions, then pass the scores on or select."""

    def work(carried: pa.Table, postings: pa.Table) -> pa.Table:
        ids, lengths = carried["doc_ids"][0].values, _values(carried["lengths"], 0).astype(np.int64)
        scores = np.zeros((BUNDLE_ITEMS, len(ids)), np.int64)
        scores[_values(carried["items"], 0), _values(carried["docs"], 0)] = _values(carried["scores"], 0)
        long = 50 + 50 * lengths * n_docs // n_terms
        for row in range(postings.num_rows):
            docs, n = _values(postings["docs"], row), _values(postings["counts"], row).astype(np.int64)
            part = postings["weight"][row].as_py() * (1_000_000_000 * n // (1000 * n + 20 * long[docs]))
            for item in _values(postings["holders"], row):
                scores[item, docs] += part
        bundle = carried["bundle"][0].as_py()
        if best is None:
            items, docs = np.nonzero(scores)
            return pa.table([carried["bundle"], carried["block"], carried["doc_ids"], carried["lengths"],
                             _lists([items], pa.int32()), _lists([docs], pa.int32()), _lists([scores[items, docs]], pa.int64())],
                            names=carried.column_names)
        hits = []
        order = np.argsort(np.argsort(ids.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
        for item, own in enumerate(scores):
            docs = np.flatnonzero(own)
            if len(docs) > best:
                docs = docs[own[docs] >= np.partition(own[docs], -best)[-best]]
            docs = docs[np.lexsort((order[docs], -own[docs]))][:best]
            hits.append((np.full(len(docs), bundle * BUNDLE_ITEMS + item), docs, own[docs]))
        items, docs, found = (np.concatenate(x) for x in zip(*hits, strict=True))
        return pa.table([pa.array(items, pa.int32()), ids.take(pa.array(docs)), pa.array(found)], names=["item", "doc_id", "score"])

    return work


def search(docs: DataFrame, items: DataFrame, best: int = 50, wh: Warehouse | None = None) -> DataFrame:
    """The ``best`` documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Terms are runs of letters, digits and characters beyond ASCII; A to Z count as
    lower case.  A term weighs more the fewer documents hold it, and an occurrence
    counts less the more there are and the longer the document is.  All scores are
    integers, so they don't depend on the order of additions.  Equal scores go by
    ascending ``doc_id``.

    Null and empty texts have no terms: such documents are never found, such items
    find nothing.  Rows with one ``item_id`` are one item with all their terms; each
    row of ``docs`` is a document of its own, also where ids repeat.
    """
    wh = wh or Warehouse.for_session(docs.sparkSession)
    terms = wh.replace(_terms(items), "silver", "query_terms")
    index = wh.replace(index_terms(docs, key_filter(terms)), "silver", "term_index")
    n_docs, n_terms = index.where("key is null").agg(
        F.sum(F.size(F.filter("counts", lambda n: n > 0))), F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    n_docs, n_terms = n_docs or 0, max(1, n_terms or 0)

    # Numbers of items: few compared with documents, and only their ids are sorted.
    numbered = wh.replace(terms.select("item_id").distinct().withColumn("item", F.row_number().over(Window.orderBy("item_id")) - 1), "silver", "query_items")
    found = index.where("key is not null").groupBy("key").agg(F.sum(F.size("docs")).alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))
    owner = F.array_position(F.array(*(F.col("df") <= share * n_docs for share in OWNERS)), True)
    held = terms.join(numbered, terms["item_id"].eqNullSafe(numbered["item_id"])).groupBy(
        "key", F.floor(F.col("item") / BUNDLE_ITEMS).cast("int").alias("bundle")).agg(
        F.collect_list((F.col("item") % BUNDLE_ITEMS).cast("int")).alias("holders"))
    owned = wh.replace(held.join(found, "key").select("key", "bundle", "holders", weight.alias("weight"), owner.cast("int").alias("owner")),
                       "silver", "owned_terms")

    none = F.array().cast("array<int>")
    bundles = F.explode(F.sequence(F.lit(0), F.lit(max(0, (numbered.count() - 1) // BUNDLE_ITEMS))))
    carried = index.where("key is null").select(bundles.alias("bundle"), F.col("block").alias("block"), "doc_ids", F.col("counts").alias("lengths"),
                                                none.alias("items"), none.alias("docs"), F.array().cast("array<long>").alias("scores"))
    for stage in range(1, len(OWNERS) + 1):
        own = owned.where((F.col("owner") == stage) & (F.col("weight") > 0)).drop("owner")
        postings = index.where("key is not null").select("block", "key", "docs", "counts").join(own, "key")
        last = stage == len(OWNERS)
        carried = carried.groupBy("bundle", "block").cogroup(postings.groupBy("bundle", "block")).applyInArrow(
            _add(n_docs, n_terms, best if last else None), HITS if last else STATE)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    top = carried.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return top.join(numbered, "item").select("item_id", "rank", "doc_id", "score")
