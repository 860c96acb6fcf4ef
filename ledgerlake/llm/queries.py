"""Corpus jobs over a folder of tables: each applies one operator to all documents."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.byte_bpe import encode_and_decode
from ledgerlake.llm.decontamination import benchmark_overlaps
from ledgerlake.llm.jaccard_join import near_copies
from ledgerlake.llm.language_filters import detect_language, fold, learn_filters
from ledgerlake.llm.line_runs import drop_repeated_lines
from ledgerlake.llm.packing import pack_sequences
from ledgerlake.llm.phrase_mining import collocations
from ledgerlake.llm.ranked_search import search
from ledgerlake.llm.repeated_passages import remove_repeated_passages
from ledgerlake.llm.secret_formats import KINDS, find_secrets, learn_formats
from ledgerlake.llm.toxicity import learn_tagger, tag_toxicity
from ledgerlake.llm.winnowing import fingerprint_text, likeness, with_fingerprint, with_next_document


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _word_vocabulary() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; a fifth of them, by id, is never learned from."""
    docs = _documents(spark, folder)
    held_out = fold("doc_id", 5) == 0
    tagger = learn_tagger(docs.where(~held_out), spark.read.parquet(f"{folder}/labels.parquet"))
    return tag_toxicity(docs, tagger).select("doc_id", held_out.alias("held_out"), "score",
                                             (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all documents that an earlier document has, dropped; the rest as a digest."""
    return drop_repeated_lines(_documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share with benchmark items."""
    return benchmark_overlaps(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how they tell an edited copy from another document.

    The edited copy has its last quarter replaced by the beginning of the next document.
    """
    docs = with_next_document(_documents(spark, folder)).withColumn("n_chars", F.char_length("text"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars") - quarter), F.left("next_text", quarter))
    docs = with_fingerprint(docs.withColumn("edited", edited), "edited", "edited_kept")
    return docs.select("doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       fingerprint_text("kept").alias("fingerprint"), fingerprint_text("edited_kept").alias("edited_fingerprint"),
                       likeness("kept", "edited_kept").alias("near_edited"), likeness("kept", "next_kept").alias("near_next"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by near copies."""
    return near_copies(_documents(spark, folder))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts by kind, a digest of the known ones, and all spans."""
    docs = _documents(spark, folder)

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["known"])
    return find_secrets(docs, learn_formats(docs)).select(
        "doc_id", *(number(k) for k in KINDS), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_sequences(_documents(spark, folder), _word_vocabulary())


def passage_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 35 words that stand in several places, removed; the rest as a digest."""
    return remove_repeated_passages(_documents(spark, folder), 35).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents; a quarter of them, by id, is never learned from."""
    docs = _documents(spark, folder)
    held_out = fold("doc_id", 4) == 2
    return detect_language(docs, learn_filters(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents and the texts that they give back, both as digests."""
    tokens = encode_and_decode(_documents(spark, folder), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return collocations(_documents(spark, folder))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that rank highest for each benchmark item."""
    return search(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
