"""Fleet-wide jobs: the daily scorecard, settings as of a time, the size-history throttle
and the latest-state collector reports.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbfleet.functions.scalars import SERVICE_DATABASES, is_user_database, ntz_to_micros
from dbfleet.operators import alarms, instances, storage
from dbfleet.sources.fleet import DATABASE, INSTANCE, drop_copies
from dbfleet.sources.logs import ERROR_LEVELS, SERVER_LOG_PARSE_SQL

HOUR_US = 3_600_000_000


# ---------------------------------------------------------------- daily scorecard


def health_scorecard(polls: DataFrame, sessions: DataFrame, settings: DataFrame, databases: DataFrame,
                     parsed_logs: DataFrame, backups: DataFrame) -> DataFrame:
    """One row per host and day: availability, sessions, alarms, cache hits, log errors, failed backups.

    Every input is first reduced to one row per host and day, so the final joins touch
    hosts x days rows only, however large the inputs are.
    """
    day = F.to_date("snapshot_ts")
    # one row per poll (repeated rows fold in), down if any of its rows failed to connect
    per_poll = polls.groupBy(*INSTANCE).agg(F.max(~F.col("connect_ok")).alias("_down"))
    base = per_poll.groupBy("host", day.alias("day")).agg(
        F.count("snapshot_ts").alias("polls"),
        F.count_if(F.col("_down") & F.col("snapshot_ts").isNotNull()).alias("down_polls"))
    # both session alarms come from one per-poll row, so the sessions are read once
    _, active_raised = alarms.active_severity(F.col("active"))
    _, limit_raised = alarms.limit_severity(F.col("pct"))
    act = alarms.session_load(sessions, settings, polls).groupBy("host", day.alias("day")).agg(
        F.max("active").alias("max_active"), F.sum(active_raised).alias("_r1"),
        F.sum(limit_raised).alias("_r2"))
    hits = (instances.instance_hit_ratio(databases)
            .groupBy("host", day.alias("day")).agg(F.min("hit_pct").alias("min_hit_pct")))
    errs = (parsed_logs.filter(F.col("level").isin(*ERROR_LEVELS))
            .groupBy("host", F.to_date("log_time").alias("day")).agg(F.count(F.lit(1)).alias("log_errors")))
    failed = (backups.filter(F.col("ok") == F.lit(False))
              .groupBy("host", F.to_date("started_at").alias("day"))
              .agg(F.count_distinct("job_id").alias("failed_backups")))
    keys = ["host", "day"]
    out = (base.join(act, keys, "left").join(hits, keys, "left")
           .join(errs, keys, "left").join(failed, keys, "left"))
    zero = F.lit(0).cast("long")
    return out.select(
        "host", "day", F.col("polls").cast("long"), F.col("down_polls").cast("long"),
        F.coalesce(F.col("max_active"), zero).cast("long").alias("max_active"),
        (F.coalesce(F.col("_r1"), zero) + F.coalesce(F.col("_r2"), zero)).cast("long").alias("raised_alarms"),
        F.col("min_hit_pct").cast("double"),
        F.coalesce(F.col("log_errors"), zero).cast("long").alias("log_errors"),
        F.coalesce(F.col("failed_backups"), zero).cast("long").alias("failed_backups"))


# ---------------------------------------------------------------- settings as of a time


def settings_as_of(settings: DataFrame, as_of: str, delay_seconds: int = 0) -> DataFrame:
    """Each host's settings from its latest snapshot at or before ``as_of - delay``."""
    cut = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(secs=F.lit(delay_seconds))
    rows = settings.filter(F.col("snapshot_ts") <= cut)
    # one small row per host; joined back to pick that snapshot's settings
    latest = rows.groupBy("host").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    picked = drop_copies(rows.join(latest, INSTANCE, "left_semi"), "setting_polls")
    return picked.select("host", "name", "setting", "unit", F.col("snapshot_ts").alias("valid_from"))


# ---------------------------------------------------------------- size-history throttle


def _throttle(seed_col: str):
    def accept(pdf: pd.DataFrame) -> pd.DataFrame:
        times = np.sort(pdf["_us"].to_numpy(dtype=np.int64))
        seed = pdf[seed_col].iloc[0]
        # jump from one accepted time straight to the first time an hour later: the loop
        # runs once per accepted sample, not once per sample
        i = 0 if pd.isna(seed) else int(np.searchsorted(times, int(seed) + HOUR_US, "left"))
        picked = []
        while i < len(times):
            picked.append(i)
            i = int(np.searchsorted(times, times[i] + HOUR_US, "left"))
        return pd.DataFrame({"host": pdf["host"].iloc[0], "_us": times[picked]})
    return accept


def accepted_times(databases: DataFrame, last_accepted: DataFrame | None = None) -> DataFrame:
    """Poll times (``host, snapshot_ts``) the one-hour throttle accepts.

    The throttle is a running rule (a sample counts only against the last *accepted*
    one), so it runs per host over that host's distinct sample times in a grouped
    pandas function; each group holds one number per poll of the host, never its rows.
    ``last_accepted`` (``host, record_date``) continues the clock of an existing history:
    only later samples are considered, against its latest time per host.
    """
    samples = databases.select("host", "snapshot_ts").distinct().withColumn("_us", ntz_to_micros("snapshot_ts"))
    if last_accepted is not None:
        seed = last_accepted.groupBy("host").agg(F.max(ntz_to_micros("record_date")).alias("_seed"))
        samples = samples.join(seed, "host", "left")
        samples = samples.filter(F.col("_seed").isNull() | (F.col("_us") > F.col("_seed")))
    else:
        samples = samples.withColumn("_seed", F.lit(None).cast("long"))
    accepted = (samples.select("host", "_us", "_seed").groupBy("host")
                .applyInPandas(_throttle("_seed"), "host string, _us long"))
    return accepted.join(samples.select("host", "_us", "snapshot_ts"), ["host", "_us"]).drop("_us")


def history_rows(databases: DataFrame, times: DataFrame) -> DataFrame:
    """User-database sizes at the given poll times (``host, snapshot_ts``)."""
    dbs = drop_copies(databases.filter(is_user_database("datname"))
                      .select(*DATABASE, "size_bytes"), "database_polls")
    return dbs.join(times, INSTANCE, "left_semi").select(
        "host", "datname", F.col("snapshot_ts").alias("record_date"), "size_bytes")


def size_history_samples(databases: DataFrame, last_accepted: DataFrame | None = None) -> DataFrame:
    """Database sizes of the samples the one-hour throttle accepts (see ``accepted_times``)."""
    return history_rows(databases, accepted_times(databases, last_accepted))


# ---------------------------------------------------------------- collector reports


COLLECTOR_REPORTS = ["dead_rows", "cache_hit", "large_tables", "version"]


def collected_hosts(polls: DataFrame, as_of: str) -> DataFrame:
    """Hosts whose latest poll at or before ``as_of`` answered as a primary, with that poll."""
    p = polls.filter(F.col("snapshot_ts") <= F.lit(as_of).cast("timestamp_ntz"))
    latest = instances.latest_per_host(p.select("host", "poll_id", "snapshot_ts", "in_recovery",
                                                "server_version"),
                                       [F.col("snapshot_ts").desc(), F.col("poll_id").desc()])
    return latest.filter(F.col("in_recovery") == F.lit(False)).select(
        "host", F.col("snapshot_ts").alias("poll_ts"), "server_version")


def collected_snapshots(polls: DataFrame, relations: DataFrame, as_of: str) -> DataFrame:
    """The collected hosts, each with the time of its latest catalog snapshot at or before ``as_of``, if it has one."""
    snaps = relations.filter(F.col("snapshot_ts") <= F.lit(as_of).cast("timestamp_ntz")).groupBy("host").agg(
        F.max("snapshot_ts").alias("snapshot_ts"))
    return collected_hosts(polls, as_of).join(snaps, "host", "left")


def collected_relations(hosts: DataFrame, relations: DataFrame) -> DataFrame:
    """Relations of the user databases in the snapshots of ``hosts`` (see ``collected_snapshots``)."""
    return relations.join(hosts, INSTANCE, "left_semi").filter(is_user_database("datname"))


def collector_reports(hosts: DataFrame, relations: DataFrame, databases: DataFrame, settings: DataFrame) -> dict[str, DataFrame]:
    """The four collector reports: name to rows, each with ``host`` and, except ``version``, ``datname``.

    Several reports read ``hosts`` (of ``collected_snapshots``) and ``relations`` (of ``collected_relations``), so
    both are best stored before.
    """
    dbs = databases.join(hosts, INSTANCE, "left_semi")
    return {
        "dead_rows": storage.vacuum_pressure(relations, settings.join(hosts, INSTANCE, "left_semi"), n=30, min_dead=10000),
        "cache_hit": instances.cache_hit_ratio(dbs).filter(F.col("datname").isNotNull())
        .join(relations, DATABASE, "left_semi"),
        "large_tables": storage.largest_relations(relations, n=30, min_bytes=100_000_000),
        "version": hosts.select("host", "server_version"),
    }


def collector_counts(hosts: DataFrame, relations: DataFrame, written: dict[str, DataFrame]) -> DataFrame:
    """One row per report, collected host and database with its number of rows in the ``written`` reports."""
    scopes = relations.select(*DATABASE).distinct()
    out = hosts.select(F.lit("version").alias("report"), "host", F.lit(None).cast("string").alias("datname"),
                       F.lit(1).cast("long").alias("rows"))
    for name in ("dead_rows", "cache_hit", "large_tables"):
        n = written[name].groupBy(*DATABASE).agg(F.count(F.lit(1)).alias("rows"))
        out = out.unionByName(scopes.join(n, DATABASE, "left").select(
            F.lit(name).alias("report"), "host", "datname", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))
    return out


__all__ = ["health_scorecard", "settings_as_of", "accepted_times", "history_rows", "size_history_samples", "collected_snapshots",
           "collected_relations", "collector_reports", "collector_counts",
           "COLLECTOR_REPORTS", "SERVICE_DATABASES"]


# Reference SQL (DuckDB dialect) for the settings in force at 2024-03-08 12:00:00.
SETTINGS_AS_OF_SQL = """
WITH s AS (SELECT DISTINCT host, snapshot_ts, name, setting, unit FROM setting_polls
           WHERE snapshot_ts <= TIMESTAMP '2024-03-08 12:00:00'),
l AS (SELECT host, max(snapshot_ts) AS ts FROM s GROUP BY host)
SELECT s.host, s.name, s.setting, s.unit, s.snapshot_ts AS valid_from
FROM s JOIN l ON s.host = l.host AND s.snapshot_ts = l.ts
"""


# Reference SQL (DuckDB dialect) for the throttled size history: a recursive walk from each
# accepted sample to the first sample at least an hour later; and the history shown three
# hours earlier.
SIZE_HISTORY_THROTTLE_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT host, snapshot_ts FROM database_polls),
accepted(host, t) AS (
  SELECT host, min(snapshot_ts) FROM s GROUP BY host
  UNION ALL
  SELECT n.host, n.t FROM (
    SELECT a.host, (SELECT min(s.snapshot_ts) FROM s
                    WHERE s.host = a.host AND s.snapshot_ts >= a.t + INTERVAL 1 HOUR) AS t
    FROM accepted a) n
  WHERE n.t IS NOT NULL)
SELECT DISTINCT d.host, d.datname, d.snapshot_ts AS record_date, d.size_bytes
FROM database_polls d JOIN accepted a ON a.host = d.host AND a.t = d.snapshot_ts
WHERE d.datname NOT IN ('postgres', 'powa', 'template0', 'template1')
"""

SIZE_HISTORY_SHIFTED_SQL = f"""
WITH h AS ({SIZE_HISTORY_THROTTLE_SQL})
SELECT host, datname, record_date - INTERVAL 3 HOUR AS record_date, size_bytes FROM h
"""


# Reference SQL (DuckDB dialect) for the daily health scorecard, built from the alarm, cache and log SQL.
FLEET_HEALTH_SCORECARD_SQL = f"""
WITH days AS (SELECT host, CAST(snapshot_ts AS DATE) AS day, count(DISTINCT snapshot_ts) AS polls,
                     count(DISTINCT CASE WHEN connect_ok = false THEN snapshot_ts END) AS down_polls
              FROM host_polls GROUP BY host, CAST(snapshot_ts AS DATE)),
active AS ({alarms.ACTIVE_SESSION_ALARM_SQL}),
limits AS ({alarms.CONNECTION_LIMIT_ALARM_SQL}),
hits AS ({instances.CACHE_HIT_RATIO_SQL}),
lines AS ({SERVER_LOG_PARSE_SQL}),
a AS (SELECT host, CAST(snapshot_ts AS DATE) AS day, max(active) AS max_active, sum(raised) AS raised
      FROM active GROUP BY host, CAST(snapshot_ts AS DATE)),
c AS (SELECT host, CAST(snapshot_ts AS DATE) AS day, sum(raised) AS raised
      FROM limits GROUP BY host, CAST(snapshot_ts AS DATE)),
h AS (SELECT host, CAST(snapshot_ts AS DATE) AS day, min(hit_pct) AS min_hit_pct
      FROM hits WHERE datname IS NULL GROUP BY host, CAST(snapshot_ts AS DATE)),
l AS (SELECT host, CAST(log_time AS DATE) AS day, count(*) AS log_errors
      FROM lines WHERE parsed AND level IN ('ERROR', 'FATAL', 'PANIC') GROUP BY host, CAST(log_time AS DATE)),
b AS (SELECT host, CAST(started_at AS DATE) AS day, count(DISTINCT job_id) AS failed_backups
      FROM backup_jobs WHERE ok = false GROUP BY host, CAST(started_at AS DATE))
SELECT d.host, d.day, d.polls, d.down_polls, CAST(coalesce(a.max_active, 0) AS BIGINT) AS max_active,
       CAST(coalesce(a.raised, 0) + coalesce(c.raised, 0) AS BIGINT) AS raised_alarms, h.min_hit_pct,
       coalesce(l.log_errors, 0) AS log_errors, coalesce(b.failed_backups, 0) AS failed_backups
FROM days d
LEFT JOIN a ON a.host = d.host AND a.day = d.day
LEFT JOIN c ON c.host = d.host AND c.day = d.day
LEFT JOIN h ON h.host = d.host AND h.day = d.day
LEFT JOIN l ON l.host = d.host AND l.day = d.day
LEFT JOIN b ON b.host = d.host AND b.day = d.day
"""


# Reference SQL (DuckDB dialect) for the collector report counts at 2024-03-11 00:00:00: every
# collected host's databases in its latest relation snapshot, one count per report.
STATS_COLLECTOR_RUN_SQL = f"""
WITH hp AS (SELECT DISTINCT * FROM host_polls WHERE snapshot_ts <= TIMESTAMP '2024-03-11 00:00:00'),
lh AS (SELECT host, in_recovery, server_version,
              row_number() OVER (PARTITION BY host ORDER BY snapshot_ts DESC, poll_id DESC) AS n FROM hp),
hosts AS (SELECT host, server_version FROM lh WHERE n = 1 AND in_recovery = false),
snap AS (SELECT r.host, max(r.snapshot_ts) AS ts FROM relation_polls r JOIN hosts h ON h.host = r.host
         WHERE r.snapshot_ts <= TIMESTAMP '2024-03-11 00:00:00' GROUP BY r.host),
scopes AS (SELECT DISTINCT r.host, r.datname FROM relation_polls r JOIN snap s ON s.host = r.host AND s.ts = r.snapshot_ts
           WHERE r.datname NOT IN ('postgres', 'powa', 'template0', 'template1')),
vp AS ({storage.VACUUM_PRESSURE_SQL}),
lr AS ({storage.LARGEST_RELATIONS_SQL}),
ch AS ({instances.CACHE_HIT_RATIO_SQL}),
counts AS (
  SELECT 'dead_rows' AS report, x.host, x.datname, count(*) AS n FROM vp x
    JOIN snap s ON s.host = x.host AND s.ts = x.snapshot_ts GROUP BY x.host, x.datname
  UNION ALL
  SELECT 'large_tables', x.host, x.datname, count(*) FROM lr x
    JOIN snap s ON s.host = x.host AND s.ts = x.snapshot_ts GROUP BY x.host, x.datname
  UNION ALL
  SELECT 'cache_hit', x.host, x.datname, count(*) FROM ch x
    JOIN snap s ON s.host = x.host AND s.ts = x.snapshot_ts WHERE x.datname IS NOT NULL GROUP BY x.host, x.datname),
reports AS (SELECT unnest(['dead_rows', 'cache_hit', 'large_tables']) AS report)
SELECT r.report, sc.host, sc.datname, CAST(coalesce(c.n, 0) AS BIGINT) AS rows
FROM scopes sc CROSS JOIN reports r
LEFT JOIN counts c ON c.report = r.report AND c.host = sc.host AND c.datname = sc.datname
UNION ALL
SELECT 'version', host, CAST(NULL AS VARCHAR), CAST(1 AS BIGINT) FROM hosts
"""
