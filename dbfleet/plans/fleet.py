"""Runnable fleet jobs: lock chains, partition trees, the daily scorecard, alarm feeds,
latest-state tables, collector reports, the size history and settings as of a time.

Jobs that keep state take an ``out`` folder; without one they start a fresh run folder
under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbfleet.operators import activity, alarms, changes, fleet, instances, inventory, storage
from dbfleet.session import run_dir
from dbfleet.sources import sinks
from dbfleet.sources.fleet import INSTANCE, read_table, table_path
from dbfleet.sources.logs import ERROR_LEVELS, parse_server_logs

AS_OF = "2024-03-11 00:00:00"
SETTINGS_AS_OF = "2024-03-08 12:00:00"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def lock_wait_chains(spark: SparkSession, root: str) -> DataFrame:
    pairs = activity.blocking_locks(_t(spark, root, "lock_polls"), _t(spark, root, "session_polls"))
    return activity.lock_wait_chains(pairs)


def server_list(spark: SparkSession, root: str, environment: str | None = None) -> DataFrame:
    """Names, addresses and environments of the servers in the company's inventory."""
    tables = (spark.read.parquet(table_path(root, f"inventory_{t}")) for t in ("services", "items", "links", "attributes"))
    return inventory.server_list(*tables, environment)


def inventory_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Monitored servers that the inventory lacks, calls deleted or records wrongly."""
    tables = (spark.read.parquet(table_path(root, f"inventory_{t}")) for t in ("services", "items", "links", "attributes"))
    return changes.inventory_reconciliation(_t(spark, root, "host_polls"), *tables)


def setting_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changed server settings with their old and new values."""
    return changes.setting_changes(_t(spark, root, "setting_polls"))


def catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    """What changed in every database's catalog from one snapshot to the next."""
    return changes.catalog_changes(_t(spark, root, "relation_polls"))


def cluster_primary_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Times when a cluster had no primary or more than one."""
    return changes.cluster_primary_incidents(_t(spark, root, "host_polls"))


def privilege_drift(spark: SparkSession, root: str) -> DataFrame:
    """Privileges given or taken away outside the administration functions."""
    return changes.privilege_drift(_t(spark, root, "relation_polls"), _t(spark, root, "admin_requests"))


def partition_tree(spark: SparkSession, root: str) -> DataFrame:
    return storage.partition_tree(_t(spark, root, "relation_polls"))


def fleet_health_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return fleet.health_scorecard(
        _t(spark, root, "host_polls"), _t(spark, root, "session_polls"), _t(spark, root, "setting_polls"),
        _t(spark, root, "database_polls"), _error_lines(spark, root),
        _t(spark, root, "backup_jobs"))


def _error_lines(spark: SparkSession, root: str) -> DataFrame:
    """Parsed lines of the error levels only; raw lines without an error level are never parsed."""
    raw = _t(spark, root, "server_logs")
    cond = None
    for level in ERROR_LEVELS:
        c = F.col("value").contains(f"{level}:  ")
        cond = c if cond is None else cond | c
    return parse_server_logs(raw.filter(cond))


def settings_as_of(spark: SparkSession, root: str, as_of: str = SETTINGS_AS_OF,
                   delay_seconds: int = 0) -> DataFrame:
    return fleet.settings_as_of(_t(spark, root, "setting_polls"), as_of, delay_seconds)


def alarm_feed_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Alarm records of every poll; each host's latest poll goes to ``<out>/host=<h>/`` as text."""
    out = out or run_dir(spark, "alarm_feed")
    polls, sessions, settings = (_t(spark, root, n) for n in ("host_polls", "session_polls", "setting_polls"))
    feed = alarms.alarm_feed(polls, alarms.active_session_alarm(sessions, polls),
                             alarms.connection_limit_alarm(sessions, settings, polls))
    feed = feed.persist()
    try:
        latest = polls.groupBy("host").agg(F.max("snapshot_ts").alias("snapshot_ts"))
        current = feed.join(latest, INSTANCE, "left_semi").select("host", F.col("record").alias("value"))
        # one file per host: all of a host's records meet in one task before the write
        current.repartition("host").write.mode("overwrite").partitionBy("host").text(f"{out}/alarms")
        return _stored(spark, feed, f"{out}/feed")
    finally:
        feed.unpersist()


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def host_state_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the delivered polls into the latest-state table at ``<out>/state``; returns it."""
    out = out or run_dir(spark, "host_state")
    path = f"{out}/state"
    batch = instances.host_state_upsert(_t(spark, root, "host_polls"))
    current = sinks.read_latest(spark, path)
    merged = instances.merge_latest_state(current, batch)
    version = sinks.write_version(merged, path)
    return spark.read.parquet(f"{path}/v={version}")


def stats_collector_run(spark: SparkSession, root: str, as_of: str = AS_OF,
                        out: str | None = None) -> DataFrame:
    """Refresh the four collector report tables under ``out``; returns rows written per scope.

    Each report table is versioned: the new version holds the old rows of hosts that were
    not collected plus the fresh rows of those that were, so a collected host whose new
    result is empty loses its old rows and a rerun on the same input writes the same rows.
    """
    out = out or run_dir(spark, "stats_collector")
    relations = _t(spark, root, "relation_polls")
    run = f"{out}/_collected/{len(sinks.complete_versions(spark, f'{out}/version'))}"
    hosts = _stored(spark, fleet.collected_snapshots(_t(spark, root, "host_polls"), relations, as_of), f"{run}/hosts")
    relations = _stored(spark, fleet.collected_relations(hosts, relations), f"{run}/relations")
    reports = fleet.collector_reports(hosts, relations, _t(spark, root, "database_polls"), _t(spark, root, "setting_polls"))
    written = {name: sinks.refresh_scope(spark, f"{out}/{name}", fresh, hosts.select("host")) for name, fresh in reports.items()}
    return _stored(spark, fleet.collector_counts(hosts, relations, written),
                   f"{out}/_counts/{len(sinks.complete_versions(spark, f'{out}/version'))}")


def size_history_throttle(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the samples the one-hour throttle accepts to ``<out>/history``; returns them.

    An existing history continues the clock: a host's first new sample must be an hour
    after its last stored one.
    """
    out = out or run_dir(spark, "size_history")
    path = f"{out}/history"
    history = spark.read.parquet(path) if sinks.path_exists(spark, path) else None
    accepted = fleet.size_history_samples(_t(spark, root, "database_polls"), history)
    batch = f"{out}/batches/v={len(sinks.complete_versions(spark, f'{out}/batches'))}"
    stored = _stored(spark, accepted, batch)
    stored.write.mode("append").parquet(path)
    return stored
