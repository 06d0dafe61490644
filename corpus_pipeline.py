"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept.  ``run`` writes every
stage's result to the shared folder and reads it back, so a lost executor costs no more
than the stage at work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbfleet.llm import jobs, long_repeats, near_copies, packing, perplexity, toxicity
from dbfleet.llm.tables import picked, stored


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are short, repetitive or of unusual perplexity for their language."""
    marked = docs.withColumn("_row_key", F.xxhash64("doc_id", "text", "lang"))
    ruled = perplexity.perplexity_rules(marked.select("_row_key", "text", "lang"), keep_text=False)
    return picked(marked, "_row_key", ruled.select("_row_key", F.col("kept").alias("wanted"))).select(docs.columns)


def toxic_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a classifier trained on all labelled ones finds toxic."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return toxicity.toxicity_scores(docs, docs, labels).where("predicted = 0").select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return near_copies.one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document has; all documents stay."""
    left = long_repeats.remove_repeats(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    pieces = packing.token_pieces(docs.select("doc_id", "text"), jobs.tokenizer_file("byte_bpe_50k.tiktoken", None))
    return packing.pack(pieces, ["doc_id", "piece"])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("toxicity", toxic_documents),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
