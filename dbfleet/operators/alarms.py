"""Alarm rules evaluated for every poll of every host.

The thresholds are the monitoring script's: more than 300 active sessions is a major
alarm and more than 500 a critical one; sessions above 80, 90 and 95 percent of the
connection limit raise minor, major and critical alarms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbfleet.operators.activity import answered_polls, session_counts, setting_as_of_poll
from dbfleet.sources.fleet import INSTANCE, drop_copies

ALARM_SEPARATOR = "|||"


def active_severity(active, critical: int = 500, major: int = 300):
    sev = (F.when(active > critical, F.lit("CRITICAL"))
           .when(active > major, F.lit("MAJOR")).otherwise(F.lit("MINOR")))
    raised = F.when((active > critical) | (active > major), F.lit(1)).otherwise(F.lit(0))
    return sev, raised


def limit_severity(pct, levels=(95, 90, 80)):
    crit, major, minor = levels
    sev = (F.when(pct > crit, F.lit("CRITICAL")).when(pct > major, F.lit("MAJOR"))
           .otherwise(F.lit("MINOR")))
    raised = F.when(pct > minor, F.lit(1)).otherwise(F.lit(0))
    return sev, raised


def active_session_alarm(sessions: DataFrame, polls: DataFrame, critical: int = 500,
                         major: int = 300) -> DataFrame:
    """Active sessions per answered poll and the alarm they raise."""
    counts = session_counts(sessions).select(*INSTANCE, "active")
    out = answered_polls(polls).join(counts, INSTANCE, "left") \
        .withColumn("active", F.coalesce(F.col("active"), F.lit(0)).cast("long"))
    sev, raised = active_severity(F.col("active"), critical, major)
    return out.select(*INSTANCE, "active", sev.alias("severity"), raised.cast("int").alias("raised"))


def session_load(sessions: DataFrame, settings: DataFrame, polls: DataFrame) -> DataFrame:
    """Answered polls with their session and active counts, the connection limit in force
    and the sessions as a percentage of it, from one pass over the sessions."""
    p = answered_polls(polls)
    limit = setting_as_of_poll(p, settings, "max_connections", "max_connections") \
        .withColumn("max_connections", F.col("max_connections").try_cast("int"))
    return (p.join(session_counts(sessions), INSTANCE, "left").join(limit, INSTANCE, "left")
            .withColumn("active", F.coalesce(F.col("active"), F.lit(0)).cast("long"))
            .withColumn("sessions", F.coalesce(F.col("sessions"), F.lit(0)).cast("long"))
            .withColumn("pct", F.try_divide(F.col("sessions") * 100.0,
                                            F.nullif(F.col("max_connections"), F.lit(0)).cast("double"))))


def connection_limit_alarm(sessions: DataFrame, settings: DataFrame, polls: DataFrame,
                           levels=(95, 90, 80)) -> DataFrame:
    """All sessions as a percentage of the connection limit, and the alarm they raise."""
    sev, raised = limit_severity(F.col("pct"), levels)
    return session_load(sessions, settings, polls).select(
        *INSTANCE, "sessions", "pct", sev.alias("severity"), raised.cast("int").alias("raised"))


def alarm_feed(polls: DataFrame, active: DataFrame, limit: DataFrame) -> DataFrame:
    """Alarm records of every poll: probe results plus the two session alarms."""
    p = drop_copies(polls.select("poll_id", *INSTANCE, "server_addr", "service_ok", "ping_ok",
                                 "connect_ok"), "host_polls")
    probes = p.select(*INSTANCE, F.explode(F.array(
        F.struct(F.lit("Service").alias("alarm_id"), F.lit("Service Problem").alias("alarm_text"),
                 (~F.col("service_ok")).alias("raised")),
        F.struct(F.concat(F.lit("IPReachControl:"), F.col("server_addr")).alias("alarm_id"),
                 F.when(F.col("ping_ok"), F.lit("IP -> OK")).otherwise(F.lit("IP -> DOWN")).alias("alarm_text"),
                 (~F.col("ping_ok")).alias("raised")),
        F.struct(F.lit("DBConnect").alias("alarm_id"), F.lit("DB connection Problem").alias("alarm_text"),
                 (~F.col("connect_ok")).alias("raised")),
    )).alias("a")).select(*INSTANCE, "a.alarm_id", "a.alarm_text",
                          F.lit("CRITICAL").alias("severity"),
                          F.when(F.col("a.raised"), 1).otherwise(0).alias("raised"))
    act = active.select(*INSTANCE, F.lit("ActiveSession").alias("alarm_id"),
                        F.concat(F.lit("Active Session reached:"), F.col("active").cast("string"),
                                 F.lit(" ")).alias("alarm_text"), "severity", "raised")
    lim = limit.select(*INSTANCE, F.lit("ClusterConnectionLimit").alias("alarm_id"),
                       F.concat(F.lit("Cluster Connection limit is reached:"),
                                F.col("sessions").cast("string"), F.lit(" ")).alias("alarm_text"),
                       "severity", "raised")
    feed = probes.unionByName(act).unionByName(lim).withColumn("service_model", F.lit(1))
    record = F.concat_ws(ALARM_SEPARATOR, "alarm_id", "alarm_text", "severity",
                         F.col("raised").cast("string"), F.col("service_model").cast("string"))
    return feed.select(*INSTANCE, "alarm_id", "alarm_text", "severity",
                       F.col("raised").cast("int"), F.col("service_model").cast("int"),
                       record.alias("record"))


# Reference SQL (DuckDB dialect) for the connection-limit alarm of every answered poll.
CONNECTION_LIMIT_ALARM_SQL = """
WITH p AS (SELECT DISTINCT host, snapshot_ts FROM host_polls WHERE connect_ok),
c AS (SELECT host, snapshot_ts, count(DISTINCT pid) AS n FROM session_polls GROUP BY host, snapshot_ts),
snap AS (SELECT p.host, p.snapshot_ts, max(s.snapshot_ts) AS sts FROM p
         JOIN (SELECT DISTINCT host, snapshot_ts FROM setting_polls) s
           ON s.host = p.host AND s.snapshot_ts <= p.snapshot_ts GROUP BY p.host, p.snapshot_ts),
lim AS (SELECT snap.host, snap.snapshot_ts, max(TRY_CAST(sp.setting AS INTEGER)) AS max_connections FROM snap
        JOIN setting_polls sp ON sp.host = snap.host AND sp.snapshot_ts = snap.sts AND sp.name = 'max_connections'
        GROUP BY snap.host, snap.snapshot_ts),
j AS (SELECT p.host, p.snapshot_ts, CAST(coalesce(c.n, 0) AS BIGINT) AS sessions,
             CAST(coalesce(c.n, 0) AS DOUBLE) * 100 / lim.max_connections AS pct
      FROM p LEFT JOIN c ON c.host = p.host AND c.snapshot_ts = p.snapshot_ts
      LEFT JOIN lim ON lim.host = p.host AND lim.snapshot_ts = p.snapshot_ts)
SELECT host, snapshot_ts, sessions, pct,
       CASE WHEN pct > 95 THEN 'CRITICAL' WHEN pct > 90 THEN 'MAJOR' ELSE 'MINOR' END AS severity,
       CASE WHEN pct > 80 THEN 1 ELSE 0 END AS raised
FROM j
"""


# Reference SQL (DuckDB dialect) for the active-session alarm of every answered poll.
ACTIVE_SESSION_ALARM_SQL = """
WITH p AS (SELECT DISTINCT host, snapshot_ts FROM host_polls WHERE connect_ok),
a AS (SELECT host, snapshot_ts, count(DISTINCT pid) AS n FROM session_polls WHERE state = 'active'
      GROUP BY host, snapshot_ts),
j AS (SELECT p.host, p.snapshot_ts, CAST(coalesce(a.n, 0) AS BIGINT) AS active
      FROM p LEFT JOIN a ON a.host = p.host AND a.snapshot_ts = p.snapshot_ts)
SELECT host, snapshot_ts, active,
       CASE WHEN active > 500 THEN 'CRITICAL' WHEN active > 300 THEN 'MAJOR' ELSE 'MINOR' END AS severity,
       CASE WHEN active > 300 THEN 1 ELSE 0 END AS raised
FROM j
"""


# Reference SQL (DuckDB dialect) for the alarm records of every poll.
ALARM_FEED_RUN_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM host_polls),
active AS ({ACTIVE_SESSION_ALARM_SQL}),
limits AS ({CONNECTION_LIMIT_ALARM_SQL}),
probes AS (
  SELECT host, snapshot_ts, 'Service' AS alarm_id, 'Service Problem' AS alarm_text, 'CRITICAL' AS severity,
         CASE WHEN service_ok = false THEN 1 ELSE 0 END AS raised FROM p
  UNION ALL
  SELECT host, snapshot_ts, 'IPReachControl:' || server_addr,
         CASE WHEN ping_ok = false THEN 'IP -> DOWN' ELSE 'IP -> OK' END, 'CRITICAL',
         CASE WHEN ping_ok = false THEN 1 ELSE 0 END FROM p
  UNION ALL
  SELECT host, snapshot_ts, 'DBConnect', 'DB connection Problem', 'CRITICAL',
         CASE WHEN connect_ok = false THEN 1 ELSE 0 END FROM p
  UNION ALL
  SELECT a.host, a.snapshot_ts, 'ActiveSession', 'Active Session reached:' || CAST(a.active AS VARCHAR) || ' ',
         a.severity, a.raised FROM active a
  UNION ALL
  SELECT l.host, l.snapshot_ts, 'ClusterConnectionLimit',
         'Cluster Connection limit is reached:' || CAST(l.sessions AS VARCHAR) || ' ', l.severity, l.raised FROM limits l)
SELECT host, snapshot_ts, alarm_id, alarm_text, severity, raised, 1 AS service_model,
       alarm_id || '|||' || alarm_text || '|||' || severity || '|||' || CAST(raised AS VARCHAR) || '|||1' AS record
FROM probes
"""
