"""Session, lock and connection reports over the activity snapshots of every server.

``sessions`` is ``session_polls`` (one row per server process per poll), ``locks`` is
``lock_polls`` and ``polls`` is ``host_polls``.  All work is scoped by
``host, snapshot_ts``: process ids repeat across hosts and over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbfleet.functions.scalars import seconds_between, xid_age
from dbfleet.sources.fleet import INSTANCE, drop_copies

LOCK_TARGET = ["database", "relation", "page", "tuple", "virtualxid", "transactionid",
               "classid", "objid", "objsubid"]


def answered_polls(polls: DataFrame) -> DataFrame:
    """Distinct (host, snapshot_ts) of polls whose server answered a connection."""
    return polls.filter(F.col("connect_ok")).select(*INSTANCE).distinct()


def distinct_sessions(sessions: DataFrame, *cols: str) -> DataFrame:
    return drop_copies(sessions.select(*INSTANCE, "pid", *[c for c in cols if c not in ("host", "snapshot_ts", "pid")]),
                       "session_polls")


def running_queries(sessions: DataFrame) -> DataFrame:
    """Sessions showing a statement other than the idle marker or a monitoring query."""
    rows = sessions.filter((F.col("query") != "<IDLE>") & ~F.col("query").ilike("%pg_stat_activity%"))
    rows = distinct_sessions(rows, "usename", "query", "query_start")
    return rows.select(*INSTANCE, "pid", "usename", "query",
                       seconds_between("snapshot_ts", "query_start").alias("age_s"))


def long_running_queries(sessions: DataFrame, seconds: float = 120) -> DataFrame:
    """Sessions whose statement started more than ``seconds`` before the poll."""
    runtime = seconds_between("snapshot_ts", "query_start")
    rows = sessions.filter(F.col("query_start").isNotNull() & (runtime > seconds))
    rows = distinct_sessions(rows, "usename", "datname", "waiting", "state", "query", "query_start")
    return rows.select(*INSTANCE, "pid", runtime.alias("runtime_s"), "usename", "datname",
                       "waiting", "state", "query")


def transaction_ages(sessions: DataFrame) -> DataFrame:
    """Transaction and statement age of every session at each poll."""
    rows = distinct_sessions(sessions, "client_addr", "usename", "datname", "xact_start",
                             "query_start", "query")
    return rows.select(*INSTANCE, "pid", "client_addr", "usename", "datname",
                       seconds_between("snapshot_ts", "xact_start").alias("xact_age_s"),
                       seconds_between("snapshot_ts", "query_start").alias("query_age_s"), "query")


def idle_in_transaction(sessions: DataFrame) -> DataFrame:
    """Sessions idle inside an open or aborted transaction."""
    rows = sessions.filter(F.col("state").isin("idle in transaction", "idle in transaction (aborted)"))
    return distinct_sessions(rows, "usename", "datname", "client_addr", "state", "xact_start", "query") \
        .select(*INSTANCE, "pid", "usename", "datname", "client_addr", "state", "xact_start", "query")


def waiting_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions flagged as waiting."""
    rows = sessions.filter(F.col("waiting"))
    return distinct_sessions(rows, "usename", "datname", "state", "query_start", "query") \
        .select(*INSTANCE, "pid", "usename", "datname", "state", "query_start", "query")


def connections_by_client(sessions: DataFrame) -> DataFrame:
    """Session count per client address, user and database; NULL is a group of its own."""
    rows = drop_copies(sessions.select(*INSTANCE, "pid", "client_addr", "usename", "datname"),
                       "session_polls", scope=INSTANCE)
    return rows.groupBy(*INSTANCE, "client_addr", "usename", "datname").agg(
        F.count(F.lit(1)).alias("sessions"))


def blocking_locks(locks: DataFrame, sessions: DataFrame, ignore_user: str = "postgres") -> DataFrame:
    """Each ungranted lock paired with other processes' locks on the same object.

    The nine object columns are compared NULL-safely; Spark keeps this an equi-join
    (hash or sort-merge) on the scope, lock type and object, with ``pid <>`` as residual.
    """
    cols = [*INSTANCE, "pid", "locktype", *LOCK_TARGET]
    waiting = locks.filter(~F.col("granted")).select(*cols).alias("b")
    other = locks.select(*cols).alias("k")
    keys = [F.col(f"b.{c}") == F.col(f"k.{c}") for c in [*INSTANCE, "locktype"]]
    keys += [F.col(f"b.{c}").eqNullSafe(F.col(f"k.{c}")) for c in LOCK_TARGET]
    cond = keys[0]
    for k in keys[1:]:
        cond = cond & k
    pairs = (waiting.join(other, cond & (F.col("b.pid") != F.col("k.pid")))
             .select(F.col("b.host").alias("host"), F.col("b.snapshot_ts").alias("snapshot_ts"),
                     F.col("b.pid").alias("blocked_pid"), F.col("k.pid").alias("blocking_pid"))
             .distinct())
    sess = drop_copies(sessions.select(*INSTANCE, "pid", "usename", "query", "application_name"),
                       "session_polls")
    blocked = sess.select(*INSTANCE, F.col("pid").alias("blocked_pid"),
                          F.col("usename").alias("blocked_user"),
                          F.col("query").alias("blocked_statement"),
                          F.col("application_name").alias("blocked_application"))
    blocking = sess.filter(F.col("usename").isNotNull() & (F.col("usename") != ignore_user)).select(
        *INSTANCE, F.col("pid").alias("blocking_pid"), F.col("usename").alias("blocking_user"),
        F.col("query").alias("blocking_statement"),
        F.col("application_name").alias("blocking_application"))
    return (pairs.join(blocked, [*INSTANCE, "blocked_pid"])
            .join(blocking, [*INSTANCE, "blocking_pid"])
            .select(*INSTANCE, "blocked_pid", "blocked_user", "blocking_pid", "blocking_user",
                    "blocked_statement", "blocking_statement", "blocked_application",
                    "blocking_application"))


def lock_waiter_count(locks: DataFrame, polls: DataFrame) -> DataFrame:
    """Distinct processes waiting for a lock at every answered poll, 0 when none."""
    waiters = (locks.filter(~F.col("granted")).groupBy(*INSTANCE)
               .agg(F.count_distinct("pid").alias("waiters")))
    return (answered_polls(polls).join(waiters, INSTANCE, "left")
            .select(*INSTANCE, F.coalesce(F.col("waiters"), F.lit(0)).cast("long").alias("waiters")))


def session_counts(sessions: DataFrame) -> DataFrame:
    """Per poll: distinct processes, and distinct processes in state 'active'."""
    # one row per process first (a process counts as active if any of its rows is), then
    # plain counts: two ordinary aggregations instead of an expansion of every row for
    # two distinct counts; rows without a pid count for neither but keep their poll
    procs = sessions.groupBy(*INSTANCE, "pid").agg(F.max(F.col("state") == "active").alias("_active"))
    return procs.groupBy(*INSTANCE).agg(
        F.count("pid").alias("sessions"),
        F.count_if(F.col("_active") & F.col("pid").isNotNull()).alias("active"))


def setting_as_of_poll(polls: DataFrame, settings: DataFrame, name: str, alias: str) -> DataFrame:
    """For each poll, the setting ``name`` of the host's latest settings snapshot at or before it.

    An as-of join written as a union and a running ``last(ignorenulls)`` per host, so that
    no poll is compared with every snapshot of its host.
    """
    # a snapshot without the setting counts too: its value is a struct around NULL
    snaps = settings.groupBy(*INSTANCE).agg(F.max(F.when(F.col("name") == name, F.col("setting"))).alias("_s"))
    snaps = snaps.select(*INSTANCE, F.struct("_s").alias("_v"), F.lit(0).alias("_side"))
    p = polls.select(*INSTANCE, F.lit(None).cast("struct<_s:string>").alias("_v"), F.lit(1).alias("_side"))
    w = (Window.partitionBy("host").orderBy("snapshot_ts", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = snaps.unionByName(p).withColumn("_cur", F.last("_v", ignorenulls=True).over(w))
    return both.filter(F.col("_side") == 1).select(*INSTANCE, F.col("_cur._s").alias(alias))


def connection_usage(sessions: DataFrame, settings: DataFrame, polls: DataFrame) -> DataFrame:
    """Sessions at each answered poll as a whole percentage of the connection limit."""
    p = answered_polls(polls)
    counts = session_counts(sessions).select(*INSTANCE, "sessions")
    limit = setting_as_of_poll(p, settings, "max_connections", "max_connections") \
        .withColumn("max_connections", F.col("max_connections").try_cast("int"))
    out = (p.join(counts, INSTANCE, "left").join(limit, INSTANCE, "left")
           .withColumn("sessions", F.coalesce(F.col("sessions"), F.lit(0)).cast("long")))
    return out.select(*INSTANCE, "sessions", "max_connections",
                      F.when(F.col("max_connections").isNotNull() & (F.col("max_connections") != 0),
                             F.expr("(sessions * 100) div max_connections")).cast("long").alias("usage_pct"))


def xmin_holders(sessions: DataFrame, polls: DataFrame) -> DataFrame:
    """Sessions holding back cleanup, oldest transaction horizon first within each poll."""
    rows = distinct_sessions(sessions.filter(F.col("backend_xmin").isNotNull()),
                             "usename", "state", "backend_xmin")
    cur = (polls.filter(F.col("current_xid").isNotNull())
           .groupBy(*INSTANCE).agg(F.max("current_xid").alias("current_xid")))
    aged = rows.join(cur, INSTANCE).withColumn("xmin_age", xid_age("backend_xmin", "current_xid"))
    w = Window.partitionBy(*INSTANCE).orderBy(F.col("xmin_age").desc(), F.col("pid").asc())
    return aged.select(*INSTANCE, F.lit("session").alias("kind"), "pid", "usename", "state",
                       "xmin_age", F.row_number().over(w).cast("int").alias("rank"))


def lock_wait_chains(pairs: DataFrame) -> DataFrame:
    """For every waiting process, the root blockers reached through waits, and cycles.

    ``pairs`` has ``host, snapshot_ts, blocked_pid, blocking_pid`` (the blocking-lock
    pairs).  A root is a reached process that waits for nobody; ``depth`` is the length
    of the shortest wait path to it.  A process that reaches only cycles gets one row
    without a root.
    """
    from dbfleet.operators.graph import reachability
    from dbfleet.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(pairs.sparkSession)
    # the waiters and every closure round read the edges: compute the lock pairs once
    edges = pairs.select(*INSTANCE, F.col("blocked_pid").alias("src"),
                         F.col("blocking_pid").alias("dst")).distinct().checkpoint()
    waiters = edges.select(*INSTANCE, F.col("src").alias("pid")).distinct()
    blockers = edges.select(*INSTANCE, F.col("dst").alias("pid")).distinct()
    # Walk back from the roots: the processes that wait for one lock also wait for each other,
    # and following every one of them forwards would visit each pair once per process.
    ends = blockers.join(waiters, [*INSTANCE, "pid"], "left_anti").withColumnRenamed("pid", "dst")
    roots = (reachability(edges, INSTANCE, src="dst", dst="src", starts=ends, materialised=True)
             .select(*INSTANCE, F.col("src").alias("pid"), F.col("dst").alias("root_pid"), "depth"))
    # Two processes that wait for each other are a cycle; only others need a search for a longer one.
    turned = edges.select(*INSTANCE, F.col("dst").alias("src"), F.col("src").alias("dst"))
    mutual = edges.join(turned, [*INSTANCE, "src", "dst"], "left_semi").select(*INSTANCE, F.col("src").alias("pid")).distinct()
    open_ = waiters.join(blockers, [*INSTANCE, "pid"], "left_semi").join(mutual, [*INSTANCE, "pid"], "left_anti")
    longer = reachability(edges, INSTANCE, starts=open_.withColumnRenamed("pid", "src"), materialised=True)
    cyclic = mutual.union(longer.filter("src = dst").select(*INSTANCE, F.col("src").alias("pid"))).withColumn("_cyc", F.lit(True))
    rows = waiters.join(roots, [*INSTANCE, "pid"], "left").join(cyclic, [*INSTANCE, "pid"], "left")
    in_cycle = F.coalesce(F.col("_cyc"), F.lit(False)) | F.col("root_pid").isNull()
    return rows.select(*INSTANCE, F.col("pid").cast("int"), F.col("root_pid").cast("int"),
                       F.col("depth").cast("int"), in_cycle.alias("in_cycle"))


# Reference SQL (DuckDB dialect) for the lock waiters of every answered poll.
LOCK_WAITER_COUNT_SQL = """
WITH p AS (SELECT DISTINCT host, snapshot_ts FROM host_polls WHERE connect_ok),
w AS (SELECT host, snapshot_ts, count(DISTINCT pid) AS n FROM lock_polls WHERE NOT granted GROUP BY host, snapshot_ts)
SELECT p.host, p.snapshot_ts, CAST(coalesce(w.n, 0) AS BIGINT) AS waiters
FROM p LEFT JOIN w ON p.host = w.host AND p.snapshot_ts = w.snapshot_ts
"""


# Reference SQL (DuckDB dialect) for blocking lock pairs with both sessions.
BLOCKING_LOCKS_SQL = """
WITH pairs AS (
  SELECT DISTINCT b.host, b.snapshot_ts, b.pid AS blocked_pid, k.pid AS blocking_pid
  FROM lock_polls b JOIN lock_polls k
    ON b.host = k.host AND b.snapshot_ts = k.snapshot_ts AND b.pid <> k.pid AND b.locktype = k.locktype
   AND b.database IS NOT DISTINCT FROM k.database AND b.relation IS NOT DISTINCT FROM k.relation
   AND b.page IS NOT DISTINCT FROM k.page AND b.tuple IS NOT DISTINCT FROM k.tuple
   AND b.virtualxid IS NOT DISTINCT FROM k.virtualxid AND b.transactionid IS NOT DISTINCT FROM k.transactionid
   AND b.classid IS NOT DISTINCT FROM k.classid AND b.objid IS NOT DISTINCT FROM k.objid
   AND b.objsubid IS NOT DISTINCT FROM k.objsubid
  WHERE NOT b.granted)
SELECT DISTINCT p.host, p.snapshot_ts, p.blocked_pid, sb.usename AS blocked_user, p.blocking_pid,
       sk.usename AS blocking_user, sb.query AS blocked_statement, sk.query AS blocking_statement,
       sb.application_name AS blocked_application, sk.application_name AS blocking_application
FROM pairs p
JOIN session_polls sb ON sb.host = p.host AND sb.snapshot_ts = p.snapshot_ts AND sb.pid = p.blocked_pid
JOIN session_polls sk ON sk.host = p.host AND sk.snapshot_ts = p.snapshot_ts AND sk.pid = p.blocking_pid
WHERE sk.usename IS NOT NULL AND sk.usename <> 'postgres'
"""


# Reference SQL (DuckDB dialect) for sessions as a share of the connection limit per answered poll.
CONNECTION_USAGE_SQL = """
WITH p AS (SELECT DISTINCT host, snapshot_ts FROM host_polls WHERE connect_ok),
c AS (SELECT host, snapshot_ts, count(DISTINCT pid) AS n FROM session_polls GROUP BY host, snapshot_ts),
snap AS (SELECT p.host, p.snapshot_ts, max(s.snapshot_ts) AS sts FROM p
         JOIN (SELECT DISTINCT host, snapshot_ts FROM setting_polls) s
           ON s.host = p.host AND s.snapshot_ts <= p.snapshot_ts GROUP BY p.host, p.snapshot_ts),
lim AS (SELECT snap.host, snap.snapshot_ts, max(TRY_CAST(sp.setting AS INTEGER)) AS max_connections FROM snap
        JOIN setting_polls sp ON sp.host = snap.host AND sp.snapshot_ts = snap.sts AND sp.name = 'max_connections'
        GROUP BY snap.host, snap.snapshot_ts)
SELECT p.host, p.snapshot_ts, CAST(coalesce(c.n, 0) AS BIGINT) AS sessions, lim.max_connections,
       CASE WHEN lim.max_connections <> 0 THEN (coalesce(c.n, 0) * 100) // lim.max_connections END AS usage_pct
FROM p LEFT JOIN c ON c.host = p.host AND c.snapshot_ts = p.snapshot_ts
LEFT JOIN lim ON lim.host = p.host AND lim.snapshot_ts = p.snapshot_ts
"""


# Reference SQL (DuckDB dialect) for sessions per client, user and database.
CONNECTIONS_BY_CLIENT_SQL = """
SELECT host, snapshot_ts, client_addr, usename, datname, count(*) AS sessions
FROM (SELECT DISTINCT * FROM session_polls) GROUP BY host, snapshot_ts, client_addr, usename, datname
"""


# Reference SQL (DuckDB dialect) for sessions running a statement other than the idle marker or monitoring.
RUNNING_QUERIES_SQL = """
SELECT DISTINCT host, snapshot_ts, pid, usename, query,
       date_diff('microsecond', query_start, snapshot_ts) / 1e6 AS age_s
FROM session_polls
WHERE query <> '<IDLE>' AND NOT contains(lower(query), 'pg_stat_activity')
"""


# Reference SQL (DuckDB dialect) for sessions whose statement started over two minutes before the poll.
LONG_RUNNING_QUERIES_SQL = """
SELECT DISTINCT host, snapshot_ts, pid, date_diff('microsecond', query_start, snapshot_ts) / 1e6 AS runtime_s,
       usename, datname, waiting, state, query
FROM session_polls
WHERE date_diff('microsecond', query_start, snapshot_ts) > 120 * 1000000
"""


# Reference SQL (DuckDB dialect) for transaction and statement ages of every session.
TRANSACTION_AGES_SQL = """
SELECT DISTINCT host, snapshot_ts, pid, client_addr, usename, datname,
       date_diff('microsecond', xact_start, snapshot_ts) / 1e6 AS xact_age_s,
       date_diff('microsecond', query_start, snapshot_ts) / 1e6 AS query_age_s, query
FROM session_polls
"""


# Reference SQL (DuckDB dialect) for sessions idle inside a transaction.
IDLE_IN_TRANSACTION_SQL = """
SELECT DISTINCT host, snapshot_ts, pid, usename, datname, client_addr, state, xact_start, query
FROM session_polls
WHERE state IN ('idle in transaction', 'idle in transaction (aborted)')
"""


# Reference SQL (DuckDB dialect) for sessions flagged as waiting.
WAITING_SESSIONS_SQL = """
SELECT DISTINCT host, snapshot_ts, pid, usename, datname, state, query_start, query
FROM session_polls WHERE waiting
"""


# Reference SQL (DuckDB dialect) for sessions holding back cleanup.
XMIN_HOLDERS_SQL = """
WITH s AS (SELECT DISTINCT host, snapshot_ts, pid, usename, state, backend_xmin FROM session_polls
           WHERE backend_xmin IS NOT NULL),
h AS (SELECT DISTINCT host, snapshot_ts, current_xid FROM host_polls WHERE current_xid IS NOT NULL),
a AS (SELECT s.*, CASE WHEN s.backend_xmin < 3 THEN 2147483647
                       ELSE ((h.current_xid - s.backend_xmin + 2147483648) % 4294967296 + 4294967296) % 4294967296
                            - 2147483648 END AS xmin_age
      FROM s JOIN h ON h.host = s.host AND h.snapshot_ts = s.snapshot_ts)
SELECT host, snapshot_ts, 'session' AS kind, pid, usename, state, CAST(xmin_age AS BIGINT) AS xmin_age,
       CAST(row_number() OVER (PARTITION BY host, snapshot_ts ORDER BY xmin_age DESC, pid ASC) AS INTEGER) AS rank
FROM a
"""


# Reference SQL (DuckDB dialect) for lock wait chains: a recursive walk over the blocking pairs,
# bounded by the number of processes in the poll, keeping the shortest depth per pair.
LOCK_WAIT_CHAINS_SQL = f"""
WITH RECURSIVE bl AS ({BLOCKING_LOCKS_SQL}),
e AS (SELECT DISTINCT host, snapshot_ts, blocked_pid AS src, blocking_pid AS dst FROM bl),
nodes AS (SELECT host, snapshot_ts, count(*) AS k FROM (SELECT host, snapshot_ts, src FROM e
                                                       UNION SELECT host, snapshot_ts, dst FROM e)
          GROUP BY host, snapshot_ts),
reach(host, snapshot_ts, src, dst, depth) AS (
  SELECT host, snapshot_ts, src, dst, 1 FROM e
  UNION
  SELECT r.host, r.snapshot_ts, r.src, e.dst, r.depth + 1
  FROM reach r JOIN e ON e.host = r.host AND e.snapshot_ts = r.snapshot_ts AND e.src = r.dst
  JOIN nodes n ON n.host = r.host AND n.snapshot_ts = r.snapshot_ts
  WHERE r.depth < n.k),
best AS (SELECT host, snapshot_ts, src, dst, min(depth) AS depth FROM reach GROUP BY host, snapshot_ts, src, dst),
waiters AS (SELECT DISTINCT host, snapshot_ts, src AS pid FROM e),
roots AS (SELECT b.* FROM best b
          WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.host = b.host AND e.snapshot_ts = b.snapshot_ts AND e.src = b.dst)),
cyclic AS (SELECT DISTINCT host, snapshot_ts, src AS pid FROM best WHERE src = dst)
SELECT w.host, w.snapshot_ts, w.pid, r.dst AS root_pid, CAST(r.depth AS INTEGER) AS depth,
       c.pid IS NOT NULL OR r.dst IS NULL AS in_cycle
FROM waiters w
LEFT JOIN roots r ON r.host = w.host AND r.snapshot_ts = w.snapshot_ts AND r.src = w.pid
LEFT JOIN cyclic c ON c.host = w.host AND c.snapshot_ts = w.snapshot_ts AND c.pid = w.pid
"""
