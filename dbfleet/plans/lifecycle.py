"""Runnable backup, export and partition-lifecycle jobs over the tables under ``root``.

Listing jobs (expired files, partitions past retention) delete nothing; they return what
an operator would remove.  Export jobs write into a fresh run folder and return what was
written, read back from storage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbfleet.operators import lifecycle
from dbfleet.plans.fleet import size_history_throttle
from dbfleet.session import run_dir
from dbfleet.sources import sinks
from dbfleet.sources.fleet import FLEET_TABLES, read_table

AS_OF = "2024-03-11 00:00:00"
AS_OF_DAY = "2024-03-11"
EXPORT_SCHEMAS = ["archive"]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def backup_plan(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.backup_plan(_t(spark, root, "database_polls"), _t(spark, root, "backup_jobs"))


def expired_backup_files(spark: SparkSession, root: str, as_of: str = AS_OF, keep_days: int = 3) -> DataFrame:
    return lifecycle.expired_backup_files(_t(spark, root, "backup_jobs"), _t(spark, root, "host_polls"),
                                          as_of, keep_days)


def backup_generations(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.backup_generations(_t(spark, root, "backup_jobs"))


def server_restore_plan(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Which backups to restore, in which order, to bring every server back to its state before ``as_of``."""
    return lifecycle.server_restore_plan(_t(spark, root, "database_polls"), _t(spark, root, "backup_jobs"), as_of)


def backup_summary(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.backup_summary(_t(spark, root, "backup_jobs"))


def archive_recovery_windows(spark: SparkSession, root: str) -> DataFrame:
    """Spans of archived log segments within which each server can be recovered to a point in time."""
    return lifecycle.archive_recovery_windows(_t(spark, root, "backup_jobs"))


def dump_manager_run(spark: SparkSession, root: str, fmt: str = "parquet", alias: str = "fleet_",
                     as_of: str = AS_OF, out: str | None = None) -> DataFrame:
    """Write every fleet table in full to a stamped folder; returns the manifest."""
    out = out or run_dir(spark, "dump_manager")
    stamp = datetime.fromisoformat(as_of).strftime("%Y%m%d_%H%M%S")
    tables = {name: _t(spark, root, name) for name in FLEET_TABLES}
    return sinks.dump_tables(tables, out, fmt=fmt, alias=alias, stamp=stamp)


def export_candidates(spark: SparkSession, root: str, as_of: str = AS_OF_DAY,
                      schemas: list[str] | None = None) -> DataFrame:
    return lifecycle.export_candidates(_t(spark, root, "relation_polls"), as_of, schemas or EXPORT_SCHEMAS)


def export_copy_text(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Administration requests as gzipped copy text, one folder per request day."""
    out = out or run_dir(spark, "export_copy_text")
    return sinks.export_copy_text(_t(spark, root, "admin_requests"), f"{out}/admin_requests",
                                  "requested_at", "requested_date")


def restore_copy_text(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Administration requests loaded back from the copy text that their export wrote.

    Lines that don't fit the table go to ``<out>/rejected``.
    """
    out = out or run_dir(spark, "restore_copy_text")
    export_copy_text(spark, root, out)
    lines = spark.read.option("lineSep", "\n").text(f"{out}/admin_requests").select(F.col("value").alias("line"))
    rows, rejected = sinks.restored_copy_text(lines, _t(spark, root, "admin_requests").schema)
    rejected.write.mode("errorifexists").text(f"{out}/rejected")
    return rows


def partition_calendar(spark: SparkSession, root: str, as_of: str = AS_OF_DAY, premake: int = 4) -> DataFrame:
    return lifecycle.partition_calendar(_t(spark, root, "relation_polls"), as_of, premake)


def partition_retention(spark: SparkSession, root: str, as_of: str = AS_OF, retention_days: int = 7,
                        keep_table: bool = False) -> DataFrame:
    return lifecycle.partition_retention(_t(spark, root, "relation_polls"), as_of, retention_days, keep_table)


def route_to_ranges(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.route_to_ranges(_t(spark, root, "relation_polls"), _t(spark, root, "database_polls"))


def size_history_shifted(spark: SparkSession, root: str, hours: int = 3) -> DataFrame:
    """The accepted size history with record times moved back a fixed number of hours."""
    history = size_history_throttle(spark, root)
    return history.select("host", "datname",
                          (F.col("record_date") - F.make_dt_interval(hours=F.lit(hours))).alias("record_date"),
                          "size_bytes")
