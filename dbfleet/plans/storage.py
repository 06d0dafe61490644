"""Runnable storage reports: each reads the fleet tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dbfleet.operators import storage
from dbfleet.sources.fleet import read_table


def _rel(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "relation_polls")


def vacuum_pressure(spark: SparkSession, root: str) -> DataFrame:
    """Top 30 tables per database snapshot by dead-row pressure, above 10,000 dead rows."""
    return storage.vacuum_pressure(_rel(spark, root), read_table(spark, root, "setting_polls"))


def autovacuum_due(spark: SparkSession, root: str) -> DataFrame:
    return storage.autovacuum_due(_rel(spark, root), read_table(spark, root, "setting_polls"))


def largest_relations(spark: SparkSession, root: str) -> DataFrame:
    return storage.largest_relations(_rel(spark, root))


def table_size_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return storage.table_size_breakdown(_rel(spark, root))


def schema_sizes(spark: SparkSession, root: str) -> DataFrame:
    return storage.schema_sizes(_rel(spark, root))


def duplicate_indexes(spark: SparkSession, root: str) -> DataFrame:
    return storage.duplicate_indexes(_rel(spark, root))


def index_cache_ratio(spark: SparkSession, root: str) -> DataFrame:
    return storage.index_cache_ratio(_rel(spark, root))


def dead_tuple_total(spark: SparkSession, root: str) -> DataFrame:
    return storage.dead_tuple_total(_rel(spark, root))


def index_columns(spark: SparkSession, root: str) -> DataFrame:
    return storage.index_columns(_rel(spark, root))


def index_usage_pct(spark: SparkSession, root: str) -> DataFrame:
    return storage.index_usage_pct(_rel(spark, root))


def maintenance_status(spark: SparkSession, root: str) -> DataFrame:
    return storage.maintenance_status(_rel(spark, root))


def missing_index_candidates(spark: SparkSession, root: str) -> DataFrame:
    return storage.missing_index_candidates(_rel(spark, root))


def seq_scan_report(spark: SparkSession, root: str) -> DataFrame:
    return storage.seq_scan_report(_rel(spark, root))


def unused_indexes(spark: SparkSession, root: str) -> DataFrame:
    return storage.unused_indexes(_rel(spark, root))


def write_activity(spark: SparkSession, root: str) -> DataFrame:
    return storage.write_activity(_rel(spark, root))


def grantable_objects(spark: SparkSession, root: str) -> DataFrame:
    return storage.grantable_objects(_rel(spark, root))
