"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before kept and returns documents;
the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.decontamination import drop_contaminated
from ledgerlake.llm.jaccard_join import keep_one_of_each
from ledgerlake.llm.language_filters import drop_undetermined, learn_filters
from ledgerlake.llm.line_runs import drop_repeated_lines
from ledgerlake.llm.packing import pack_sequences
from ledgerlake.sources.tables import Warehouse


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones are in."""
    return drop_undetermined(docs, learn_filters(docs))


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document has; a document may be left empty."""
    kept = drop_repeated_lines(docs).select(docs.columns)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else kept


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, packed into training sequences."""
    return pack_sequences(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near copies", one_of_each),
    ("benchmark", without_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is written before the next stage reads it."""
    store = Warehouse.for_session(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = store.replace(stage(spark, docs, folder), "gold", f"stage_{i}")
    return docs
