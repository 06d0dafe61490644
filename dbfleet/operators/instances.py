"""Instance-level reports over ``host_polls``, ``database_polls`` and ``setting_polls``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbfleet.functions.scalars import (
    is_user_database, seconds_between, size_pretty, xid_age,
)
from dbfleet.sources.fleet import DATABASE, INSTANCE, drop_copies

GIB = 1 << 30

# Autovacuum workers of a server that doesn't report the setting: the server's default.
DEFAULT_AUTOVACUUM_WORKERS = 3

# Multipliers of the units in which the server reports memory settings.
UNIT_BYTES = {"8kB": 8192, "kB": 1024, "MB": 1048576}


def role_of(in_recovery):
    """Health-check classification: (role, HTTP-style status code)."""
    role = (F.when(in_recovery.isNull(), F.lit("DB Down"))
            .when(in_recovery, F.lit("Standby")).otherwise(F.lit("Primary")))
    code = (F.when(in_recovery.isNull(), F.lit(503))
            .when(in_recovery, F.lit(206)).otherwise(F.lit(200)))
    return role, code


def node_roles(polls: DataFrame) -> DataFrame:
    p = drop_copies(polls.select("poll_id", *INSTANCE, "in_recovery"), "host_polls")
    role, code = role_of(F.col("in_recovery"))
    return p.select(*INSTANCE, role.alias("role"), code.cast("int").alias("code"))


def node_role_history(polls: DataFrame) -> DataFrame:
    """Periods in which each node stayed primary, standby or down.

    A period is a run of polls with one role, in time order; a missing poll doesn't end it.
    """
    # Copies of a poll meet in their host's partition, where the windows need them as well.
    p = polls.select("poll_id", *INSTANCE, "in_recovery").repartition("host").dropDuplicates(["host", "poll_id"])
    in_order = Window.partitionBy("host").orderBy("snapshot_ts", "poll_id")
    p = p.withColumn("role", role_of(F.col("in_recovery"))[0])
    p = p.withColumn("_turn", (~F.col("role").eqNullSafe(F.lag("role").over(in_order))).cast("int"))
    p = p.withColumn("_period", F.sum("_turn").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    first = F.min(F.struct("snapshot_ts", "poll_id"))
    periods = p.groupBy("host", "_period", "role").agg(first.alias("_first"), F.max("snapshot_ts").alias("last_seen_at"), F.count(F.lit(1)).alias("polls"))
    return periods.select(F.col("_first.poll_id").alias("first_poll_id"), "host", "role", F.col("_first.snapshot_ts").alias("started_at"), "last_seen_at",
                          F.lead("_first.snapshot_ts").over(Window.partitionBy("host").orderBy("_period")).alias("ended_at"), "polls")


def database_growth_daily(databases: DataFrame) -> DataFrame:
    """Size and growth of every user database for each day from its first to its last poll.

    Days without polls repeat the last known size: every day with polls also fills the gap after it.
    """
    key = ["host", "datname"]
    rows = databases.filter(is_user_database("datname")).select(*DATABASE, "size_bytes", F.to_date("snapshot_ts").alias("day"))
    # Polls that were sent twice count once.
    polls = rows.groupBy(*key, "day", "snapshot_ts").agg(F.max("size_bytes").alias("size_bytes"))
    days = polls.groupBy(*key, "day").agg(F.count(F.lit(1)).alias("polls"), F.max_by("size_bytes", "snapshot_ts").alias("size_bytes"))
    by_day = Window.partitionBy(*key).orderBy("day")
    days = days.withColumns({"_grown": F.col("size_bytes") - F.lag("size_bytes").over(by_day),
                             "_last": F.date_sub(F.coalesce(F.lead("day").over(by_day), F.date_add("day", 1)), 1)})
    filled = days.withColumnRenamed("day", "_polled").withColumn("day", F.explode(F.sequence("_polled", "_last")))
    polled = F.col("day") == F.col("_polled")
    return filled.select(*key, "day", F.when(polled, F.col("polls")).otherwise(0).alias("polls"), "size_bytes",
                         F.when(polled, F.col("_grown")).otherwise(0).alias("growth_bytes"))


def bgwriter_health(polls: DataFrame) -> DataFrame:
    p = drop_copies(polls.filter(F.col("connect_ok"))
                    .select("poll_id", *INSTANCE, "buffers_clean", "maxwritten_clean",
                            "buffers_backend_fsync", "checkpoints_req", "checkpoints_timed"),
                    "host_polls")
    return p.select(*INSTANCE, "buffers_clean",
                    (F.col("maxwritten_clean") > 0).alias("maxwritten_flag"),
                    (F.col("buffers_backend_fsync") > 0).alias("fsync_flag"),
                    F.when(F.col("checkpoints_req") > F.col("checkpoints_timed"), F.lit("bad"))
                     .otherwise(F.lit("good")).alias("checkpoints"))


def replication_lag(polls: DataFrame) -> DataFrame:
    p = drop_copies(polls.filter(F.col("in_recovery") & F.col("replay_lag_ms").isNotNull())
                    .select("poll_id", *INSTANCE, "upstream_host", "replay_lag_ms"), "host_polls")
    return p.select(F.col("upstream_host").alias("primary_host"), F.col("host").alias("standby_host"),
                    "snapshot_ts", (F.col("replay_lag_ms") / 1000.0).alias("lag_s"),
                    F.expr("timestampadd(MILLISECOND, -replay_lag_ms, snapshot_ts)").alias("standby_time"))


def latest_per_host(df: DataFrame, order: list, partition: list[str] | None = None) -> DataFrame:
    """The first row of each host (or ``partition``) by ``order``."""
    w = Window.partitionBy(*(partition or ["host"])).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def latest_snapshot(df: DataFrame, partition: list[str], cut=None) -> DataFrame:
    """Rows of each partition's latest ``snapshot_ts`` (at or before ``cut`` if given)."""
    if cut is not None:
        df = df.filter(F.col("snapshot_ts") <= F.lit(cut).cast("timestamp_ntz"))
    # one row per partition key, joined back: no task ever holds a whole host's rows
    latest = df.groupBy(*partition).agg(F.max("snapshot_ts").alias("snapshot_ts"))
    return df.join(latest, [*partition, "snapshot_ts"], "left_semi")


def config_advice(polls: DataFrame, settings: DataFrame) -> DataFrame:
    """Each host's memory and connection settings against sizing formulas."""
    hw = latest_per_host(polls.filter(F.col("connect_ok"))
                         .select("host", "snapshot_ts", "poll_id", "cores", "ram_bytes", "os_cache_bytes"),
                         [F.col("snapshot_ts").desc(), F.col("poll_id").desc()])
    names = ["max_connections", "shared_buffers", "work_mem", "maintenance_work_mem",
             "effective_cache_size", "autovacuum_max_workers"]
    conf = latest_snapshot(settings.select("host", "snapshot_ts", "name", "setting", "unit"), ["host"])
    conf = drop_copies(conf, "setting_polls")
    mult = F.coalesce(F.element_at(F.create_map(*[x for k, v in UNIT_BYTES.items()
                                                  for x in (F.lit(k), F.lit(v))]), F.col("unit")),
                      F.lit(1))
    conf = conf.withColumn("current", F.col("setting").try_cast("double") * mult)
    wide = conf.groupBy("host").agg(
        *[F.max(F.when(F.col("name") == n, F.col("current"))).alias(n) for n in names])
    j = hw.join(wide, "host")
    ram = F.col("ram_bytes").cast("double")
    b = F.least(ram / 2, F.lit(float(10 * GIB)))
    rec = j.select(
        "host", F.col("cores").cast("double").alias("cores"), ram.alias("ram"), b.alias("b"),
        F.col("os_cache_bytes").cast("double").alias("os_cache"), *names)
    def advice(name, recommended):
        return F.struct(F.lit(name).alias("name"), F.col(name).cast("double").alias("current"),
                        recommended.cast("double").alias("recommended"))
    rec = rec.select("host", F.explode(F.array(
        advice("max_connections", F.greatest(4 * F.col("cores"), F.lit(100.0))),
        advice("shared_buffers", F.col("b")),
        advice("work_mem", (F.col("ram") - F.col("b")) / (16 * F.col("cores"))),
        advice("maintenance_work_mem",
               F.least(0.15 * (F.col("ram") - F.col("b")) / F.coalesce("autovacuum_max_workers", F.lit(DEFAULT_AUTOVACUUM_WORKERS)),
                       F.lit(float(GIB)))),
        advice("effective_cache_size", F.col("b") + F.col("os_cache")),
    )).alias("r"))
    return rec.select("host", "r.name", F.col("r.current").cast("double").alias("current"),
                      F.col("r.recommended").cast("double").alias("recommended"))


def xid_wraparound_risk(databases: DataFrame, polls: DataFrame) -> DataFrame:
    """Transaction id age of every database against its instance's current id."""
    dbs = drop_copies(databases.select(*DATABASE, "datfrozenxid"), "database_polls")
    cur = (polls.filter(F.col("current_xid").isNotNull()).groupBy(*INSTANCE)
           .agg(F.max("current_xid").alias("current_xid")))
    j = dbs.join(cur, INSTANCE).withColumn("xid_age", xid_age("datfrozenxid", "current_xid"))
    return j.select(*DATABASE, "xid_age",
                    F.round(F.col("xid_age") * 100.0 / F.lit(2147483648.0), 2).alias("pct_of_limit"))


def host_state_upsert(polls: DataFrame) -> DataFrame:
    """Latest-state row per host: the greatest snapshot_ts wins, then the greatest poll_id."""
    latest = latest_per_host(polls, [F.col("snapshot_ts").desc(), F.col("poll_id").desc()])
    role, _ = role_of(F.col("in_recovery"))
    return latest.select("host", "poll_id", "snapshot_ts", "received_at", "in_recovery",
                         role.alias("status"), "server_version", "cluster_name", "connect_ok")


def cache_hit_ratio(databases: DataFrame) -> DataFrame:
    """Buffer cache hit percentage per user database and per instance, for every poll."""
    dbs = drop_copies(databases.select(*DATABASE, "blks_hit", "blks_read"), "database_polls",
                      scope=INSTANCE)
    denom = F.col("blks_hit") + F.col("blks_read")
    per_db = dbs.filter(is_user_database("datname")).select(
        *DATABASE,
        F.round(F.try_divide(F.col("blks_hit") * 100.0, F.nullif(denom, F.lit(0)).cast("double")), 2)
         .alias("hit_pct"))
    inst = instance_hit_ratio(databases).select(*INSTANCE, F.lit(None).cast("string").alias("datname"),
                                                "hit_pct")
    both = per_db.unionByName(inst)
    return both.select(*DATABASE, F.col("hit_pct").cast("double"),
                       (F.col("hit_pct") > 90).alias("healthy"))


def instance_hit_ratio(databases: DataFrame) -> DataFrame:
    """Buffer cache hit percentage over all databases of an instance, for every poll."""
    dbs = drop_copies(databases.select(*DATABASE, "blks_hit", "blks_read"), "database_polls",
                      scope=INSTANCE)
    agg = dbs.groupBy(*INSTANCE).agg(F.sum("blks_hit").alias("h"),
                                     F.sum(F.col("blks_hit") + F.col("blks_read")).alias("t"))
    return agg.select(*INSTANCE, F.try_divide(F.col("h") * 100.0,
                                              F.nullif(F.col("t"), F.lit(0)).cast("double")).alias("hit_pct"))


def database_anomalies(databases: DataFrame) -> DataFrame:
    """Commit and rollback percentages, deadlocks, conflicts and temp use per database."""
    dbs = drop_copies(databases.select(*DATABASE, "xact_commit", "xact_rollback", "deadlocks",
                                       "conflicts", "temp_files", "temp_bytes"), "database_polls")
    t = F.col("xact_commit") + F.col("xact_rollback")
    commit = F.when(t != 0, F.expr("(xact_commit * 100) div (xact_commit + xact_rollback)"))
    rollback = F.when(t != 0, F.expr("(xact_rollback * 100) div (xact_commit + xact_rollback)"))
    out = dbs.select(*DATABASE, commit.cast("long").alias("commit_pct"),
                     rollback.cast("long").alias("rollback_pct"),
                     "deadlocks", "conflicts", "temp_files", "temp_bytes")
    return out.select(*DATABASE, "commit_pct", "rollback_pct",
                      (F.col("commit_pct") > 95).alias("commit_ok"),
                      (F.col("rollback_pct") < 5).alias("rollback_ok"),
                      "deadlocks", "conflicts", "temp_files", "temp_bytes")


def database_sizes(databases: DataFrame) -> DataFrame:
    """Databases of every instance snapshot by size, smallest first."""
    dbs = drop_copies(databases.select(*DATABASE, "size_bytes"), "database_polls", scope=INSTANCE)
    w = Window.partitionBy(*INSTANCE).orderBy("size_bytes", "datname")
    return dbs.select(*DATABASE, "size_bytes", size_pretty("size_bytes").alias("size_pretty"),
                      F.row_number().over(w).cast("int").alias("rank"))


def database_throughput(databases: DataFrame) -> DataFrame:
    """Rates between consecutive polls of each database, NULL across a statistics reset."""
    key = ["host", "datname"]
    dbs = drop_copies(databases.select(*DATABASE, "xact_commit", "xact_rollback", "blks_read",
                                       "stats_reset"), "database_polls", scope=key)
    w = Window.partitionBy(*key).orderBy("snapshot_ts")
    prev = {c: F.lag(c).over(w) for c in ("snapshot_ts", "xact_commit", "xact_rollback", "blks_read",
                                          "stats_reset")}
    d = dbs.select(*key, "snapshot_ts", "xact_commit", "xact_rollback", "blks_read", "stats_reset",
                   *[v.alias(f"p_{k}") for k, v in prev.items()])
    d = d.filter(F.col("p_snapshot_ts").isNotNull())
    reset = (~F.col("stats_reset").eqNullSafe(F.col("p_stats_reset"))
             | (F.col("xact_commit") < F.col("p_xact_commit"))
             | (F.col("xact_rollback") < F.col("p_xact_rollback"))
             | (F.col("blks_read") < F.col("p_blks_read")))
    secs = seconds_between("snapshot_ts", "p_snapshot_ts")

    def rate(c):
        return F.when(~F.col("reset"), F.try_divide((F.col(c) - F.col(f"p_{c}")).cast("double"),
                                                    F.nullif(F.col("seconds"), F.lit(0.0))))
    d = d.withColumn("seconds", secs).withColumn("reset", F.coalesce(reset, F.lit(False)))
    return d.select("host", "datname", "snapshot_ts", F.col("p_snapshot_ts").alias("prev_ts"), "seconds",
                    rate("xact_commit").alias("commits_per_s"), rate("xact_rollback").alias("rollbacks_per_s"),
                    rate("blks_read").alias("reads_per_s"), "reset")


def merge_latest_state(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into a latest-state table: per host the greatest (snapshot_ts, poll_id) wins.

    Rows equal to the stored one change nothing, so applying a batch twice gives the same table.
    """
    if current is None:
        return batch
    both = current.unionByName(batch.select(*current.columns)).distinct()
    return latest_per_host(both, [F.col("snapshot_ts").desc(), F.col("poll_id").desc()])


def node_transitions(probes: DataFrame, down_after: int = 3, up_after: int = 2) -> DataFrame:
    """UP/DOWN transitions of each node from its connect probes in time order.

    Every node starts UP.  Probes form runs of equal results; a failing run of at least
    ``down_after`` probes always leaves the node DOWN and a good run of at least
    ``up_after`` always leaves it UP, shorter runs change nothing.  So the state entering
    a run is fixed by the last decisive run before it, and a decisive run whose result
    differs from that state makes a transition at its ``down_after``-th (or
    ``up_after``-th) probe.  Written with windows over each host's probes.
    """
    p = probes.select("host", "snapshot_ts", "poll_id", F.col("connect_ok").alias("ok")).distinct()
    order = Window.partitionBy("host").orderBy("snapshot_ts", "poll_id")
    p = p.withColumn("_change", F.when(F.lag("ok").over(order).eqNullSafe(F.col("ok")), 0).otherwise(1))
    p = p.withColumn("_run", F.sum("_change").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    p = p.withColumn("_pos", F.row_number().over(Window.partitionBy("host", "_run").orderBy("snapshot_ts", "poll_id")))
    runs = p.groupBy("host", "_run").agg(
        F.first("ok").alias("ok"), F.count(F.lit(1)).alias("_len"),
        F.max(F.when(~F.col("ok") & (F.col("_pos") == down_after), F.col("snapshot_ts"))).alias("_down_at"),
        F.max(F.when(F.col("ok") & (F.col("_pos") == up_after), F.col("snapshot_ts"))).alias("_up_at"))
    decisive = F.when(~F.col("ok") & (F.col("_len") >= down_after), F.lit("DOWN")) \
        .when(F.col("ok") & (F.col("_len") >= up_after), F.lit("UP"))
    runs = runs.withColumn("_ends", decisive)
    before = Window.partitionBy("host").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_entering", F.coalesce(F.last("_ends", ignorenulls=True).over(before), F.lit("UP")))
    moves = runs.filter(F.col("_ends").isNotNull() & (F.col("_ends") != F.col("_entering")))
    return moves.select("host", F.when(F.col("_ends") == "DOWN", F.col("_down_at")).otherwise(F.col("_up_at"))
                        .alias("snapshot_ts"), F.col("_ends").alias("state"))


# Reference SQL (DuckDB dialect) for per-second rates between consecutive database polls.
DATABASE_THROUGHPUT_SQL = """
WITH d AS (SELECT DISTINCT * FROM database_polls),
l AS (SELECT host, datname, snapshot_ts, xact_commit, xact_rollback, blks_read, stats_reset,
             lag(snapshot_ts) OVER w AS prev_ts, lag(xact_commit) OVER w AS pc, lag(xact_rollback) OVER w AS pr,
             lag(blks_read) OVER w AS pb, lag(stats_reset) OVER w AS ps, row_number() OVER w AS n
      FROM d WINDOW w AS (PARTITION BY host, datname ORDER BY snapshot_ts)),
x AS (SELECT *, date_diff('microsecond', prev_ts, snapshot_ts) / 1e6 AS seconds,
             (stats_reset IS DISTINCT FROM ps) OR coalesce(xact_commit < pc, false)
             OR coalesce(xact_rollback < pr, false) OR coalesce(blks_read < pb, false) AS reset
      FROM l WHERE n > 1)
SELECT host, datname, snapshot_ts, prev_ts, seconds,
       CASE WHEN NOT reset THEN (xact_commit - pc) / seconds END AS commits_per_s,
       CASE WHEN NOT reset THEN (xact_rollback - pr) / seconds END AS rollbacks_per_s,
       CASE WHEN NOT reset THEN (blks_read - pb) / seconds END AS reads_per_s, reset
FROM x
"""


# Reference SQL (DuckDB dialect) for databases by size per instance snapshot.
DATABASE_SIZES_SQL = """
WITH d AS (SELECT DISTINCT * FROM database_polls)
SELECT host, snapshot_ts, datname, size_bytes, CASE WHEN size_bytes IS NULL THEN NULL
  WHEN round(size_bytes) < 10240 THEN CAST(round(size_bytes) AS BIGINT) || ' bytes'
  WHEN round(size_bytes / 1024) < 10240 THEN CAST(round(size_bytes / 1024) AS BIGINT) || ' kB'
  WHEN round(size_bytes / 1048576) < 10240 THEN CAST(round(size_bytes / 1048576) AS BIGINT) || ' MB'
  WHEN round(size_bytes / 1073741824) < 10240 THEN CAST(round(size_bytes / 1073741824) AS BIGINT) || ' GB'
  ELSE CAST(round(size_bytes / 1099511627776) AS BIGINT) || ' TB' END AS size_pretty,
       CAST(row_number() OVER (PARTITION BY host, snapshot_ts ORDER BY size_bytes ASC NULLS FIRST, datname ASC NULLS FIRST)
            AS INTEGER) AS rank
FROM d
"""


# Reference SQL (DuckDB dialect) for cache hit percentages per user database and per instance.
CACHE_HIT_RATIO_SQL = """
WITH d AS (SELECT DISTINCT * FROM database_polls),
per_db AS (SELECT host, snapshot_ts, datname,
                  CASE WHEN blks_hit + blks_read <> 0
                       THEN CAST(round(CAST(CAST(blks_hit AS DOUBLE) * 100 / (blks_hit + blks_read) AS DECIMAL(38, 10)), 2)
                                 AS DOUBLE) END AS hit_pct
           FROM d WHERE datname NOT IN ('postgres', 'powa', 'template0', 'template1')),
per_instance AS (SELECT host, snapshot_ts, CAST(NULL AS VARCHAR) AS datname,
                        CASE WHEN sum(blks_hit + blks_read) <> 0
                             THEN CAST(sum(blks_hit) AS DOUBLE) * 100 / CAST(sum(blks_hit + blks_read) AS DOUBLE) END
                        AS hit_pct
                 FROM d GROUP BY host, snapshot_ts)
SELECT host, snapshot_ts, datname, hit_pct, hit_pct > 90 AS healthy
FROM (SELECT * FROM per_db UNION ALL SELECT * FROM per_instance)
"""


# Reference SQL (DuckDB dialect) for commit and rollback percentages per database.
DATABASE_ANOMALIES_SQL = """
WITH d AS (SELECT DISTINCT *, xact_commit + xact_rollback AS t FROM database_polls),
p AS (SELECT *, CASE WHEN t <> 0 THEN (xact_commit * 100) // t END AS commit_pct,
             CASE WHEN t <> 0 THEN (xact_rollback * 100) // t END AS rollback_pct FROM d)
SELECT host, snapshot_ts, datname, commit_pct, rollback_pct, commit_pct > 95 AS commit_ok, rollback_pct < 5 AS rollback_ok,
       deadlocks, conflicts, temp_files, temp_bytes
FROM p
"""


# Reference SQL (DuckDB dialect) for node roles and health-check codes per poll.
NODE_ROLES_SQL = """
SELECT DISTINCT host, snapshot_ts,
       CASE WHEN in_recovery IS NULL THEN 'DB Down' WHEN in_recovery THEN 'Standby' ELSE 'Primary' END AS role,
       CASE WHEN in_recovery IS NULL THEN 503 WHEN in_recovery THEN 206 ELSE 200 END AS code
FROM host_polls
"""


# Reference SQL (DuckDB dialect) for background writer flags per answered poll.
BGWRITER_HEALTH_SQL = """
SELECT DISTINCT host, snapshot_ts, buffers_clean, maxwritten_clean > 0 AS maxwritten_flag,
       buffers_backend_fsync > 0 AS fsync_flag,
       CASE WHEN checkpoints_req > checkpoints_timed THEN 'bad' ELSE 'good' END AS checkpoints
FROM host_polls WHERE connect_ok
"""


# Reference SQL (DuckDB dialect) for transaction id ages per database.
XID_WRAPAROUND_RISK_SQL = """
WITH d AS (SELECT DISTINCT * FROM database_polls),
h AS (SELECT DISTINCT host, snapshot_ts, current_xid FROM host_polls WHERE current_xid IS NOT NULL),
a AS (SELECT d.host, d.snapshot_ts, d.datname,
             CASE WHEN d.datfrozenxid < 3 THEN 2147483647
                  ELSE ((h.current_xid - d.datfrozenxid + 2147483648) % 4294967296 + 4294967296) % 4294967296
                       - 2147483648 END AS xid_age
      FROM d JOIN h ON h.host = d.host AND h.snapshot_ts = d.snapshot_ts)
SELECT host, snapshot_ts, datname, CAST(xid_age AS BIGINT) AS xid_age,
       CAST(round(CAST(100 * xid_age / 2147483648 AS DECIMAL(38, 10)), 2) AS DOUBLE) AS pct_of_limit
FROM a
"""


# Reference SQL (DuckDB dialect) for standby replay lag per poll.
REPLICATION_LAG_SQL = """
SELECT DISTINCT upstream_host AS primary_host, host AS standby_host, snapshot_ts,
       CAST(replay_lag_ms AS DOUBLE) / 1000 AS lag_s, snapshot_ts - to_milliseconds(replay_lag_ms) AS standby_time
FROM host_polls WHERE in_recovery AND replay_lag_ms IS NOT NULL
"""


# Reference SQL (DuckDB dialect) for settings against the sizing formulas.
CONFIG_ADVICE_SQL = """
WITH lp AS (SELECT host, max(snapshot_ts) AS ts FROM host_polls WHERE connect_ok GROUP BY host),
hw AS (SELECT h.host, any_value(h.cores) AS cores, any_value(h.ram_bytes) AS ram, any_value(h.os_cache_bytes) AS os_cache
       FROM host_polls h JOIN lp ON lp.host = h.host AND lp.ts = h.snapshot_ts WHERE h.connect_ok GROUP BY h.host),
ls AS (SELECT host, max(snapshot_ts) AS ts FROM setting_polls GROUP BY host),
st AS (SELECT s.host, s.name, max(TRY_CAST(s.setting AS DOUBLE) * CASE s.unit WHEN '8kB' THEN 8192 WHEN 'kB' THEN 1024
                                                                  WHEN 'MB' THEN 1048576 ELSE 1 END) AS current
       FROM setting_polls s JOIN ls ON ls.host = s.host AND ls.ts = s.snapshot_ts GROUP BY s.host, s.name),
b AS (SELECT hw.*, least(CAST(ram AS DOUBLE) / 2, 10737418240) AS buf,
             (SELECT current FROM st WHERE st.host = hw.host AND st.name = 'autovacuum_max_workers') AS workers
      FROM hw WHERE hw.host IN (SELECT host FROM ls)),
names AS (SELECT unnest(['max_connections', 'shared_buffers', 'work_mem', 'maintenance_work_mem',
                         'effective_cache_size']) AS name)
SELECT b.host, n.name, st.current,
       CAST(CASE n.name WHEN 'max_connections' THEN greatest(4 * b.cores, 100)
                        WHEN 'shared_buffers' THEN b.buf
                        WHEN 'work_mem' THEN (b.ram - b.buf) / (16 * b.cores)
                        WHEN 'maintenance_work_mem' THEN least(0.15 * (b.ram - b.buf) / coalesce(b.workers, 3), 1073741824)
                        WHEN 'effective_cache_size' THEN b.buf + b.os_cache END AS DOUBLE) AS recommended
FROM b CROSS JOIN names n LEFT JOIN st ON st.host = b.host AND st.name = n.name
"""


# Reference SQL (DuckDB dialect) for the latest state of every host.
HOST_STATE_UPSERT_SQL = """
WITH h AS (SELECT DISTINCT * FROM host_polls),
k AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY snapshot_ts DESC, poll_id DESC) AS n FROM h)
SELECT host, poll_id, snapshot_ts, received_at, in_recovery,
       CASE WHEN in_recovery IS NULL THEN 'DB Down' WHEN in_recovery THEN 'Standby' ELSE 'Primary' END AS status,
       server_version, cluster_name, connect_ok
FROM k WHERE n = 1
"""


# Reference SQL (DuckDB dialect) for periods of one role.
NODE_ROLE_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT poll_id, host, snapshot_ts,
                  CASE WHEN in_recovery IS NULL THEN 'DB Down' WHEN in_recovery THEN 'Standby' ELSE 'Primary' END AS role FROM host_polls),
n AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY snapshot_ts, poll_id)
              - row_number() OVER (PARTITION BY host, role ORDER BY snapshot_ts, poll_id) AS run FROM p),
g AS (SELECT host, role, run, arg_min(poll_id, (snapshot_ts, poll_id)) AS first_poll_id, min(snapshot_ts) AS started_at,
             max(snapshot_ts) AS last_seen_at, count(*) AS polls FROM n GROUP BY host, role, run)
SELECT first_poll_id, host, role, started_at, last_seen_at,
       lead(started_at) OVER (PARTITION BY host ORDER BY started_at, first_poll_id) AS ended_at, polls FROM g
"""


# Reference SQL (DuckDB dialect) for the daily size series: every calendar day looks up the last poll up to its end.
DATABASE_GROWTH_DAILY_SQL = """
WITH p AS (SELECT DISTINCT host, datname, snapshot_ts, size_bytes FROM database_polls
           WHERE datname NOT IN ('postgres', 'powa', 'template0', 'template1')),
s AS (SELECT host, datname, CAST(unnest(generate_series(CAST(min(snapshot_ts) AS DATE), CAST(max(snapshot_ts) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
      FROM p GROUP BY host, datname),
d AS (SELECT s.host, s.datname, s.day, count(DISTINCT p.snapshot_ts) FILTER (WHERE CAST(p.snapshot_ts AS DATE) = s.day) AS polls,
             arg_max(p.size_bytes, p.snapshot_ts) AS size_bytes
      FROM s JOIN p ON p.host = s.host AND p.datname = s.datname AND CAST(p.snapshot_ts AS DATE) <= s.day GROUP BY ALL)
SELECT *, size_bytes - lag(size_bytes) OVER (PARTITION BY host, datname ORDER BY day) AS growth_bytes FROM d
"""
