"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables) and works on all that the stage before
it kept; `run` writes each stage's result and reads it again for the next, so
a failed run repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import contamination, near_copies, packing, queries, repeated_passages, toxicity
from strata.sources.storage import work_root


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a toxic grade, by a model fitted on the labelled ones."""
    model = toxicity.fit_severity(docs, queries.read(spark, tables, "labels"))
    return docs.where(~toxicity.severity_of(model)("text")["toxic"])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the passages that earlier ones hold."""
    shortened = repeated_passages.remove_repeated_passages(docs)
    return shortened.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The first document of each group of near copies."""
    groups = near_copies.near_copies(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)
    copies = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no notable share of a benchmark's text."""
    items = queries.read(spark, tables, "benchmark")
    found = contamination.benchmark_overlap(docs, items, queries.WINDOW_WORDS, queries.ONE_WORD_IN)
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of each remaining document in training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file(), queries.END_ID, queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in the folder `tables`."""
    docs, folder = queries.read(spark, tables, "documents"), work_root(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
