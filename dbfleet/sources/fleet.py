"""Readers for the fleet tables shipped by the collectors.

Every table is one Parquet dataset ``<root>/<name>.parquet``.  Collectors sometimes
send a row twice; such rows are exact copies and agree on the table's copy key below,
so dropping repeats only needs to compare those columns.  Readers return the raw rows:
operators filter first and drop copies afterwards, which keeps filters next to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLEET_TABLES = (
    "host_polls", "setting_polls", "database_polls", "relation_polls", "session_polls",
    "lock_polls", "statement_polls", "role_polls", "admin_requests", "rule_requests",
    "server_logs", "backup_jobs",
)

# Columns on which two rows of a table that are copies of each other agree.
COPY_KEYS = {
    "host_polls": ["poll_id"],
    "setting_polls": ["host", "snapshot_ts", "name"],
    "database_polls": ["host", "snapshot_ts", "datname"],
    "relation_polls": ["host", "snapshot_ts", "datname", "oid"],
    "session_polls": ["host", "snapshot_ts", "pid"],
    "statement_polls": ["host", "snapshot_ts", "queryid", "datname", "usename"],
    "role_polls": ["host", "snapshot_ts", "oid"],
    "admin_requests": ["request_id"],
    "rule_requests": ["rule_id"],
    "server_logs": ["line_id"],
    "backup_jobs": ["job_id"],
}

# The scopes of the poll tables: instance-wide (I) and per database (K).
INSTANCE = ["host", "snapshot_ts"]
DATABASE = ["host", "snapshot_ts", "datname"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one fleet (or stand-in) table from ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def drop_copies(df: DataFrame, table: str, scope: list[str] | None = None) -> DataFrame:
    """Keep one row of each group of repeated rows of ``table``.

    With ``scope`` the rows are first hash-partitioned on those columns (a subset of the
    copy key), so that the following windows or aggregates over the same scope reuse
    this single shuffle instead of adding one of their own.
    """
    keys = COPY_KEYS[table]
    if scope:
        df = df.repartition(*scope)
    return df.dropDuplicates(keys)
