"""Token counts of the documents in flat token files that have no index.

A file is one long run of fixed-width token ids, with a separator id after each
document.  Blocks of the files are searched side by side; a prefix scan over one
small row per block then tells each block where its first document began and how
many documents came before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.sources.tables import Warehouse


def document_lengths(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2",
                     block_tokens: int = 1 << 23) -> DataFrame:
    """One row per document: file, ordinal in its file, start and n_tokens (without the separator).

    ``folder`` holds ``*.bin`` files.  Tokens after a file's last separator are a
    document of their own with ``terminated`` false; an empty file has none.  A
    file that ends within a token is an error.
    """
    width = np.dtype(dtype).itemsize
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder)
             .select(F.col("path").alias("file"), "length"))
    last = F.floor((F.col("length") - 1) / (block_tokens * width)).cast("long")
    blocks = (files.where("length > 0").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last)))
              .repartition(max(spark.sparkContext.defaultParallelism, spark.sparkContext.defaultMinPartitions), "file", "block"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["length"] % width:
                    raise ValueError(f"{row['file']} ends within a token")
                start = row["block"] * block_tokens
                store, path = fs.FileSystem.from_uri(row["file"])
                with store.open_input_file(path) as f:
                    tokens = np.frombuffer(f.read_at(block_tokens * width, start * width), dtype)
                ends = start + np.flatnonzero(tokens == separator)
                yield pa.RecordBatch.from_pylist([{
                    "file": row["file"], "block": row["block"], "until": start + len(tokens),
                    "found": len(ends), "last_end": int(ends[-1]) if len(ends) else None, "ends": ends}], schema)

    schema = pa.schema([("file", pa.string()), ("block", pa.int64()), ("until", pa.int64()), ("found", pa.int64()),
                        ("last_end", pa.int64()), ("ends", pa.list_(pa.int64()))])
    found = Warehouse.for_session(spark).replace(
        blocks.mapInArrow(scan, "file string, block long, until long, found long, last_end long, ends array<long>"),
        "silver", "separators")

    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file")
    carry = found.select(  # one small row per block, never the positions
        "file", "block",
        F.coalesce(F.last("last_end", ignorenulls=True).over(earlier) + 1, F.lit(0)).alias("begun"),
        F.coalesce(F.sum("found").over(earlier), F.lit(0)).alias("before"),
        (F.col("block") == F.max("block").over(whole)).alias("final"))
    ends = F.col("ends")
    tail = F.when(F.col("final") & (F.coalesce(F.col("last_end") + 1, F.col("begun")) < F.col("until")), F.array("until"))
    starts = F.concat(F.array("begun"), F.transform(ends, lambda e: e + 1))
    spans = F.arrays_zip(starts.alias("start"), F.concat(ends, F.coalesce(tail, F.array().cast("array<long>"))).alias("end"))
    return (found.join(carry, ["file", "block"])
            .select("file", "before", "found", F.posexplode(spans).alias("at", "span"))
            .where("span.end is not null")
            .select("file", (F.col("before") + F.col("at")).alias("ordinal"), F.col("span.start").alias("start"),
                    (F.col("span.end") - F.col("span.start")).alias("n_tokens"),
                    (F.col("at") < F.col("found")).alias("terminated")))
