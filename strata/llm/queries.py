"""Each operation applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    contamination,
    exact_copies,
    filter_overlap,
    language_model,
    near_copies,
    packing,
    pages,
    repeated_passages,
    repeated_strings,
    secret_scan,
    shards,
    toxicity,
)

#: Tokens of a training sequence, and the id that ends each document.
SEQUENCE_TOKENS = 4096
END_ID = 1
SHINGLE_WORDS = 3
MAX_BITS = 2
WINDOW_WORDS = 13
#: A document is contaminated if at least one word in so many is a benchmark's.
ONE_WORD_IN = 20
SHARDS = 16
#: Words compared for spelling have so many letters and occurrences, and a form so many times those of its word.
LEAST_LETTERS = 7
LEAST_COUNT = 2
FORM_TIMES = 10
#: Strings of so many bytes are removed wherever they occur twice.
STRING_BYTES = 200
#: White space of ASCII, which separates words.
BLANKS = " \t\n\v\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article of every web page."""
    return pages.page_texts(read(spark, tables, "pages"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Trigram scores of all documents, each under the counts of all others."""
    return language_model.corpus_scores(read(spark, tables, "documents"), order=3, least=1, backoff=0.4, others_only=True)


def document_severity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity grades of all documents, by a model fitted on the labelled ones."""
    docs = read(spark, tables, "documents")
    return toxicity.severity(docs, toxicity.fit_severity(docs, read(spark, tables, "labels")))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document in training sequences."""
    docs = read(spark, tables, "documents")
    return packing.pack_documents(docs, tokenizer_file(), END_ID, SEQUENCE_TOKENS)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the passages that earlier ones hold."""
    return repeated_passages.remove_repeated_passages(read(spark, tables, "documents"))


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of equal documents, and the one of each that stays."""
    return exact_copies.exact_copies(read(spark, tables, "documents"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in shards of near-equal byte size, in order of id."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, tables, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    placed = shards.balanced_shards(docs, "doc_id", F.col("size"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is a benchmark's text."""
    docs, items = read(spark, tables, "documents"), read(spark, tables, "benchmark")
    return contamination.benchmark_overlap(docs, items, WINDOW_WORDS, ONE_WORD_IN)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Passwords, keys and long hexadecimal strings in all documents."""
    return secret_scan.secrets(read(spark, tables, "documents"))


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that are nearly equal."""
    return near_copies.near_copies(read(spark, tables, "documents"), SHINGLE_WORDS, MAX_BITS)


def quality_failures() -> dict[str, Column]:
    """Conditions on a text that quality filters remove: few words (A), many
    repeated words (B), many capitals (C) and symbols (D)."""
    words = F.array_remove(F.split(F.translate("text", BLANKS[1:], " " * len(BLANKS[1:])), " "), "")
    capitals = F.length("text") - F.length(F.translate("text", CAPITALS, ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def filter_audit(spark: SparkSession, tables: str) -> DataFrame:
    """What quality filters and copy removal (E) take from each language, in every order."""
    docs, labels = read(spark, tables, "documents"), read(spark, tables, "labels")
    return filter_overlap.filter_overlap(docs, labels, quality_failures(), "E", "lang")


def documents_without_repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is long strings found elsewhere too, and a digest of the rest."""
    kept = repeated_strings.remove_repeated_strings(read(spark, tables, "documents"), STRING_BYTES, with_text=False)
    return kept.drop("kept")
