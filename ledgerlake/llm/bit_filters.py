"""Fixed-size bit filters of 64-bit keys.

A filter lets every key through that it was built from, and some others.  It is
as large for a billion keys as for a thousand, so it can be sent to every task;
what wrongly passes has to be sorted out by an exact step afterwards.

A filter of the frequent keys comes from counters, one for each bit: every part of
the data counts its keys, and the counters of all parts are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter, as a power of two: 8 MB.
FILTER_BITS = 26
#: Counters in a row.
BLOCK = 1 << 12
#: A counter that stands here has stopped; it may mean any larger number.
FULL = 255
COUNTER_BLOCKS = "block int, counts binary"


def key_filter(keys: DataFrame, column: str = "key") -> np.ndarray:
    """The filter of a column of evenly spread keys, put together by Spark from one bit for each key."""
    slot = F.shiftrightunsigned(column, 64 - FILTER_BITS)
    bits = keys.select(F.shiftright(slot, 6).alias("at"), (slot % 64).cast("int").alias("bit"))
    rows = bits.groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()  # at most 2 ** (FILTER_BITS - 6)
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().astype(np.int64).view(np.uint64)
    return table


def passes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned keys the filter lets through."""
    slot = keys >> np.uint64(64 - FILTER_BITS)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) != 0


def new_counters() -> np.ndarray:
    return np.zeros(1 << FILTER_BITS, np.uint8)


def add_keys(counters: np.ndarray, keys: np.ndarray) -> None:
    """Count each of the unsigned keys once."""
    slot, n = np.unique(keys >> np.uint64(64 - FILTER_BITS), return_counts=True)
    counters[slot] = np.minimum(counters[slot] + n, FULL)


def counter_blocks(counters: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The counters as rows of ``BLOCK`` counters each, without those that counted nothing."""
    blocks = counters.reshape(-1, BLOCK)
    used = np.flatnonzero(blocks.any(axis=1)).astype(np.int32)
    for low in range(0, len(used), 1024):
        at = used[low: low + 1024]
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array([blocks[i].tobytes() for i in at], pa.binary())], ["block", "counts"])


def frequency_filter(blocks: DataFrame, support: int) -> np.ndarray:
    """The filter of all keys that were counted ``support`` times or more, from the ``counter_blocks`` of all parts."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, total = None, np.zeros(BLOCK, np.int64)

        def bits() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "bits": [np.packbits(total >= support, bitorder="little").tobytes()]})

        for batch in batches:
            for at, counts in zip(batch.column("block").to_pylist(), batch.column("counts"), strict=True):
                if at != block:
                    if block is not None:
                        yield bits()
                    block, total = at, np.zeros(BLOCK, np.int64)
                part = np.frombuffer(counts.as_buffer(), np.uint8)
                total += np.where(part == FULL, np.int64(max(support, FULL)), part)
        if block is not None:
            yield bits()

    rows = blocks.repartition("block").sortWithinPartitions("block").mapInArrow(add, "block int, bits binary").toArrow()  # 8 MB at most
    table = np.zeros(((1 << FILTER_BITS) // BLOCK, BLOCK // 64), np.uint64)
    for at, bits in zip(rows.column("block").to_pylist(), rows.column("bits").to_pylist(), strict=True):
        table[at] = np.frombuffer(bits, np.uint64)
    return table.ravel()
