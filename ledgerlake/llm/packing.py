"""Pack tokenized documents into fixed-length training sequences.

Shortest-pack-first over the histogram of piece lengths: lengths are placed
longest first, each into the emptiest open packs, as patterns with counts.  The
histogram has at most one bin per length, so planning costs the same for any
corpus; the patterns go back to the pieces by each piece's rank among the pieces
of its length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tokens import tokenizer
from ledgerlake.llm.words import slices
from ledgerlake.sources.tables import Warehouse

#: Pieces of one length that are ranked together in one group.
RANKED_TOGETHER = 200_000
#: Text bytes turned into ids at once.
SLICE = 1 << 20


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1,
                 with_ids: bool = False) -> DataFrame:
    """Documents as pieces of at most ``capacity`` token ids, ``end_id`` after each document.

    A null text counts as empty and gives one piece that holds ``end_id`` alone.
    Columns: doc_id, start (ids of the document before the piece), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens, and with
    ``with_ids`` the ids themselves.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_path)
        for batch in slices(batches, "text", SLICE):
            ids, bounds = encode(batch.column("text"))
            sizes = np.diff(bounds) + 1
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            length = np.minimum(capacity, sizes[row] - start)
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            first = (bounds[:-1] + np.arange(len(sizes)))[row] + start
            raw = memoryview(ids.tobytes())
            crc = [zlib.crc32(raw[4 * a: 4 * (a + n)]) for a, n in zip(first.tolist(), length.tolist(), strict=True)]
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length),
                       pa.array(crc, pa.int64()), pa.array(sizes[row])]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(np.cumsum(length) - length, len(ids)), pa.int32()),
                                                        pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names[: len(columns)])

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def plan_packs(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Slots of all packs: rows (length, first rank, first sequence, offset in the sequence).

    A slot row stands for as many pieces and sequences in a row as its pattern's count.
    """
    packs: list[tuple[int, int, tuple[int, ...]]] = []  # (filled, count, lengths), emptiest first
    for length in sorted(histogram, reverse=True):
        left, grown = histogram[length], []
        while left:
            if packs and packs[0][0] + length <= capacity:
                filled, count, lengths = heapq.heappop(packs)
                used = min(count, left)
                if used < count:
                    heapq.heappush(packs, (filled, count - used, lengths))
                heapq.heappush(packs, (filled + length, used, (*lengths, length)))
            else:
                used = left
                grown.append((length, used, (length,)))
                fits = capacity // length  # a fresh pack takes more pieces of this length at once
                if fits > 1 and left >= fits:
                    used = left // fits * fits
                    grown[-1] = (length * fits, left // fits, (length,) * fits)
            left -= used
        for pack in grown:
            heapq.heappush(packs, pack)
    rank, sequence, slots = dict.fromkeys(histogram, 0), 0, []
    for _, count, lengths in packs:
        offset = 0
        for length in lengths:
            slots.append((length, rank[length], sequence, offset))
            rank[length] += count
            offset += length
        sequence += count
    return np.array(sorted(slots), np.int64).reshape(-1, 4)


def pack_sequences(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1,
                   with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place: sequence_id and offset, gapless from 0.

    Only the columns doc_id and text are read; rows that repeat are packed each.
    """
    spark = docs.sparkSession
    store = Warehouse.for_session(spark)
    pieces = store.replace(token_pieces(docs, tokenizer_path, capacity, end_id, with_ids), "silver", "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    slots = plan_packs(histogram, capacity)

    groups = 1 + max(histogram.values(), default=0) // RANKED_TOGETHER
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    first = (pieces.groupBy("length", "_group").count()
             .select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "start", "ids_crc32")
    ranked = (pieces.withColumn("_rank", F.row_number().over(within) - 1)
              .join(first, ["length", "_group"])
              .withColumn("_rank", F.col("_rank") + F.col("_first")))

    key = slots[:, 0] << 40 | slots[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            slot = slots[np.searchsorted(key, length << 40 | rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])],
                [*kept, "sequence_id", "offset"])

    kept = [c for c in pieces.columns if c != "_group"]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema if f.name in kept)
    return ranked.select(*kept, "_rank").mapInArrow(place, f"{fields}, sequence_id long, offset long")
