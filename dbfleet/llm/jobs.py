"""Runnable corpus jobs: each takes ``(spark, root)`` and reads ``<root>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbfleet.llm import (contamination, fill_in_middle, filter_audit, lattice, licences, line_quality, long_repeats, near_copies,
                         neighbours, packing, perplexity, sentencepieces, toxicity)


def documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The given columns of the documents table."""
    return spark.read.parquet(f"{root}/documents.parquet").select(*columns)


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word counts, repetition, perplexity and the resulting verdict on every document."""
    scored = perplexity.perplexity_rules(documents(spark, root, "doc_id", "text", "lang"), keep_text=False)
    return scored.select("doc_id", *perplexity.COUNTS, "base_failed", "kept", "log_perplexity")


def split_of(key: str, parts: int) -> Column:
    """Number from 0 to ``parts`` - 1 that deals rows into splits by their key."""
    return F.crc32(F.col(key).cast("string")) % parts


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; split 0 of 5 is held out from training."""
    docs = documents(spark, root, "doc_id", "text").withColumn("held_out", split_of("doc_id", 5) == 0)
    scored = toxicity.toxicity_scores(docs, docs.where("not held_out"), spark.read.parquet(f"{root}/labels.parquet"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def line_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document from its lines; split 1 of 3 is held out from training."""
    docs = documents(spark, root, "doc_id", "text").withColumn("held_out", split_of("doc_id", 3) == 1)
    scored = line_quality.quality_scores(docs, docs.where("not held_out"), spark.read.parquet(f"{root}/labels.parquet"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def tokenizer_file(name: str, folder: str | None) -> str:
    """Path of a tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(documents(spark, root, "doc_id", "text"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
    return packing.pack(pieces, ["doc_id", "piece"])


def sentencepiece_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Number of pieces of every document, and digests of their ids and of the text they spell."""
    encoded = sentencepieces.round_trip(documents(spark, root, "doc_id", "text"), tokenizer_file("piece_bpe_32k.model", tokenizers))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies.near_copies(documents(spark, root, "doc_id", "text"))


def text_likelihood(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Probability of every document under a subword model; split 0 of 10 is held out from training."""
    docs = documents(spark, root, "doc_id", "text").withColumn("held_out", split_of("doc_id", 10) == 0)
    return lattice.text_likelihood(docs, tokenizer_file("piece_bpe_32k.model", tokenizers))


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return licences.licence_scan(documents(spark, root, "doc_id", "text")).select("doc_id", "licences", "sentence_ids")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding, by inner product."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that an earlier document has."""
    left = long_repeats.remove_repeats(documents(spark, root, "doc_id", "text"))
    return left.select("doc_id", *long_repeats.REMOVED.names)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five common filters remove from each source, in every order of applying them."""
    docs = filter_audit.with_counts(documents(spark, root, "doc_id", "text", "source"))
    filters = {"A": F.col("n_words") < 200, "B": 100 * F.col("n_distinct_words") < 50 * F.col("n_words"),
               "C": 100 * F.col("n_upper") > 2 * F.col("n_chars"), "D": F.col("text").rlike("[#$%&*|]"), "E": None}
    return filter_audit.filter_audit(docs, filters, spark.read.parquet(f"{root}/labels.parquet"))


def fill_in_middle_forms(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the output and of the text restored from it."""
    return fill_in_middle.round_trip(documents(spark, root, "doc_id", "text"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = contamination.verbatim_matches(documents(spark, root, "doc_id", "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return contamination.summarised(found).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
