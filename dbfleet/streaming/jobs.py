"""Structured Streaming forms of the polling jobs.

Each job reads one fleet table as a file stream and handles it in micro-batches with an
``availableNow`` trigger, so it processes whatever has arrived and stops; run it again
(same ``out``) and it resumes from its checkpoint with the files it has not seen.

Exactly-once handling: every micro-batch writes its rows under ``<table>/batch=<id>``
with overwrite, so a batch that is replayed after a failure replaces its own earlier
attempt instead of adding to it.  What a result needs to know of earlier batches (a poll's
sessions so far, the rules already handled, a host's probes) lies in Spark's state store,
by key, so a batch costs no more the longer the stream has run.  Results do not depend on
how rows are split into batches or on where the stream was stopped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dbfleet.operators import access, alarms, fleet, instances
from dbfleet.operators.activity import setting_as_of_poll
from dbfleet.session import run_dir
from dbfleet.sources import sinks
from dbfleet.sources.fleet import COPY_KEYS, INSTANCE, table_path
from dbfleet.sources.logs import PARSED_COLUMNS, SERVER_LOG_PARSE_SQL, parse_server_logs
from dbfleet.streaming.health import MOVES, STATE_STORE, NodeHealth

AS_OF = "2024-03-11 00:00:00"
# A micro-batch has a price of its own (each partition's state is loaded and stored), whatever it holds.  So a run
# takes a table in this many at most, however many files it has, and a stop loses only the work of one of them.
BATCHES = 4
LEAST_PARTITIONS = 16


# ---------------------------------------------------------------- plumbing


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob."""
    fs, p = sinks._fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of a table's files, by default so many at a time that ``BATCHES`` micro-batches take them all."""
    table = spark.read.parquet(path)
    files = files_per_trigger or max(1, math.ceil(len(table.inputFiles()) / BATCHES))
    return spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files).parquet(stream_path(spark, path))


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold within the block; a streaming query keeps those it started with."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def state_partitions(spark: SparkSession) -> dict[str, str]:
    """Setting for keyed state that Python handles: a partition for each core, at least ``LEAST_PARTITIONS``.

    Every batch starts a Python worker and opens a store for each partition, which takes longer than the work on a few
    hosts.  A stream keeps the number that its first run had.
    """
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return {"spark.sql.shuffle.partitions": str(min(usual, max(LEAST_PARTITIONS, spark.sparkContext.defaultParallelism)))}


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append",
                settings: dict[str, str] | None = None) -> None:
    """Run ``handler`` on every micro-batch of what is available now, then stop.

    In ``mode`` "update" a batch holds the changed rows of an aggregate or of keyed state.
    """
    writer = (stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    with _settings(stream.sparkSession, settings or {}):
        q = writer.start()
    q.awaitTermination()


def write_batch(df: DataFrame, out: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{out}/{name}/batch={batch_id}")


def stored_batch(df: DataFrame, out: str, name: str, batch_id: int) -> DataFrame:
    """Write a batch's rows and read them back, so that later steps don't repeat the work before them."""
    write_batch(df, out, name, batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(f"{out}/{name}/batch={batch_id}")


def read_batches(spark: SparkSession, out: str, name: str, upto: int | None = None) -> DataFrame | None:
    """Rows written by the batches so far (up to and including ``upto``), with their ``batch``."""
    path = f"{out}/{name}"
    if not sinks.path_exists(spark, path):
        return None
    df = spark.read.parquet(path)
    return df if upto is None else df.filter(F.col("batch") <= upto)


def latest_per_key(df: DataFrame, keys: list[str], marks: DataFrame) -> DataFrame:
    """Rows of each key from the newest batch in ``marks`` (``keys`` + ``batch``) that touched it."""
    newest = marks.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return df.join(newest, [*keys, "batch"], "left_semi")


def _source(spark: SparkSession, root: str, table: str, source: str | None) -> str:
    return source or table_path(root, table)


# ---------------------------------------------------------------- alarms


def stream_alarms(spark: SparkSession, root: str, out: str | None = None, source: str | None = None) -> DataFrame:
    """Active-session and connection-limit alarms of every poll seen in the session stream.

    The state store holds the sessions seen, to drop copies, and each poll's running counts.
    """
    out = out or run_dir(spark, "stream_alarms")
    settings = spark.read.parquet(table_path(root, "setting_polls"))

    def handle(counts: DataFrame, batch_id: int) -> None:
        # the changed counts are used twice, and only once may the state be asked for them
        write_batch(counts, out, "counts", batch_id)
        counts = spark.read.parquet(f"{out}/counts/batch={batch_id}")
        known = settings.join(counts.select("host").distinct(), "host", "left_semi")
        limit = setting_as_of_poll(counts, known, "max_connections", "max_connections") \
            .withColumn("max_connections", F.col("max_connections").try_cast("int"))
        j = counts.join(limit, INSTANCE, "left")
        pct = F.try_divide(F.col("sessions") * 100.0, F.nullif(F.col("max_connections"), F.lit(0)).cast("double"))
        a_sev, a_raised = alarms.active_severity(F.col("active"))
        l_sev, l_raised = alarms.limit_severity(pct)
        write_batch(j.select(*INSTANCE, "active", a_sev.alias("active_severity"), a_raised.cast("int").alias("active_raised"), "sessions",
                             "max_connections", l_sev.alias("limit_severity"), l_raised.cast("int").alias("limit_raised")), out, "alarms", batch_id)

    sessions = read_stream(spark, _source(spark, root, "session_polls", source)).select(*INSTANCE, "pid", "state")
    counts = sessions.dropDuplicates(COPY_KEYS["session_polls"]).groupBy(*INSTANCE).agg(
        F.count("pid").alias("sessions"), F.count_if((F.col("state") == "active") & F.col("pid").isNotNull()).alias("active"))
    run_batches(counts, handle, f"{out}/_checkpoint", "update")
    result = read_batches(spark, out, "alarms")
    return latest_per_key(result, INSTANCE, result.select(*INSTANCE, "batch")).drop("batch")


# ---------------------------------------------------------------- rule queue


def stream_rule_queue(spark: SparkSession, root: str, out: str | None = None, source: str | None = None,
                      as_of: str = AS_OF) -> DataFrame:
    """Each queued rule handled once: validated, rendered, lines appended per cluster, outcome stored.

    The ids of handled rules lie in the state store, so a rule that comes again never reaches a batch.
    """
    out = out or run_dir(spark, "stream_rule_queue")

    def handle(rules: DataFrame, batch_id: int) -> None:
        write_batch(access.access_rule_queue(rules, as_of), out, "status", batch_id)
        sinks.write_rule_lines(spark.read.parquet(f"{out}/status/batch={batch_id}"), f"{out}/rules", batch_id)

    rules = read_stream(spark, _source(spark, root, "rule_requests", source))
    run_batches(rules.dropDuplicates(["rule_id"]), handle, f"{out}/_checkpoint")
    return read_batches(spark, out, "status").select("rule_id", "cluster_name", "reason", "new_status", "line")


# ---------------------------------------------------------------- node health


def stream_health_state(spark: SparkSession, root: str, out: str | None = None,
                        source: str | None = None) -> DataFrame:
    """UP/DOWN transitions per node from the connect probes of the poll stream.

    Hosts keep their probes by day in the state store (``NodeHealth``).  A batch writes the transitions of the days
    that it changed, and the newest batch of a day counts.
    """
    out = out or run_dir(spark, "stream_health_state")
    probes = read_stream(spark, _source(spark, root, "host_polls", source)).select("host", "poll_id", "snapshot_ts", "connect_ok")
    moves = probes.groupBy("host").transformWithStateInPandas(NodeHealth(), MOVES, "Update", "None")
    run_batches(moves, lambda batch, batch_id: write_batch(batch, out, "transitions", batch_id), f"{out}/_checkpoint", "update",
                {**STATE_STORE, **state_partitions(spark)})
    moves = read_batches(spark, out, "transitions")
    return latest_per_key(moves, ["host", "day"], moves).filter("snapshot_ts IS NOT NULL").select("host", "snapshot_ts", "state")


# ---------------------------------------------------------------- collector reports


def stream_collect_stats(spark: SparkSession, root: str, out: str | None = None,
                         source: str | None = None) -> DataFrame:
    """Collector reports kept current as polls stream in; returns rows per report scope.

    ``latest/batch=<id>`` holds the newest poll of every host after a batch, the only thing that the next one needs
    to know.  A host is collected again when its newest poll changes, and also when the time up to
    which reports are taken passes a catalog snapshot of it.
    """
    out = out or run_dir(spark, "stream_collect_stats")
    tables = {n: spark.read.parquet(table_path(root, n)) for n in ("relation_polls", "database_polls", "setting_polls")}

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select("host", "snapshot_ts", "poll_id", "in_recovery", "server_version")
        before = spark.read.parquet(f"{out}/latest/batch={batch_id - 1}") if batch_id else fresh.limit(0)
        newest = F.max_by(F.struct(*fresh.columns), F.struct("snapshot_ts", "poll_id")).alias("_poll")
        write_batch(before.unionByName(fresh).groupBy("host").agg(newest).select("_poll.*"), out, "latest", batch_id)
        now = spark.read.parquet(f"{out}/latest/batch={batch_id}")
        start, end = (polls.agg(F.max("snapshot_ts")).first()[0] for polls in (before, now))
        if end is None:
            return
        due = now.join(before, ["host", "snapshot_ts", "poll_id"], "left_anti").select("host")
        if start is not None:
            snapshots = tables["relation_polls"].filter((F.col("snapshot_ts") > F.lit(start)) & (F.col("snapshot_ts") <= F.lit(end)))
            due = due.unionByName(snapshots.select("host").join(now, "host", "left_semi"))
        # Several reports read each of these, so they are made once.
        due = stored_batch(due.distinct(), out, "_due", batch_id)
        hosts = stored_batch(fleet.collected_snapshots(now.join(due, "host", "left_semi"), tables["relation_polls"], end.isoformat(sep=" ")),
                             out, "_hosts", batch_id)
        relations = stored_batch(fleet.collected_relations(hosts, tables["relation_polls"]), out, "_relations", batch_id)
        reports = fleet.collector_reports(hosts, relations, tables["database_polls"], tables["setting_polls"])
        written = {name: sinks.refresh_scope(spark, f"{out}/{name}", rows, due) for name, rows in reports.items()}
        sinks.refresh_scope(spark, f"{out}/_counts", fleet.collector_counts(hosts, relations, written), due)

    run_batches(read_stream(spark, _source(spark, root, "host_polls", source)), handle, f"{out}/_checkpoint")
    counts = sinks.read_latest(spark, f"{out}/_counts")
    if counts is None:
        return spark.createDataFrame([], "report string, host string, datname string, rows bigint")
    return counts


# ---------------------------------------------------------------- size history


def stream_size_history(spark: SparkSession, root: str, out: str | None = None,
                        source: str | None = None) -> DataFrame:
    """The one-hour size-history throttle over a stream of database polls.

    Every micro-batch appends what it accepted: poll times under ``accepted/batch=<id>``
    and their database sizes under ``history/batch=<id>``.  It then commits with
    ``marks/batch=<id>``: for each host it touched, the earliest new sample time ``t0``
    and the host's last accepted and last seen sample times, the state the next batch
    continues from.  A host whose new samples all come after every sample seen so far is
    throttled against its last accepted time alone, so the work grows with the new data.
    A host that receives an older sample is throttled again from that sample's time over
    its stored samples; the batch's rows for it then replace its rows from ``t0`` on,
    which readers apply through the marks (``resolved_batches``).  The result equals the
    batch throttle however the samples are split into batches, and a replayed batch only
    overwrites its own folders.
    """
    out = out or run_dir(spark, "stream_size_history")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # copies are dropped where the samples are used
        write_batch(batch.select("host", "snapshot_ts", "datname", "size_bytes"), out, "samples", batch_id)
        new = spark.read.parquet(f"{out}/samples/batch={batch_id}")
        if not new.isEmpty():
            _throttle_batch(spark, out, new, batch_id)

    run_batches(read_stream(spark, _source(spark, root, "database_polls", source)), handle, f"{out}/_checkpoint")
    marks = read_batches(spark, out, "marks")
    if marks is None:
        return spark.createDataFrame([], "host string, datname string, record_date timestamp_ntz, size_bytes bigint")
    return resolved_batches(read_batches(spark, out, "history"), marks, "record_date")


def resolved_batches(rows: DataFrame, marks: DataFrame, time_col: str) -> DataFrame:
    """Rows of committed batches that no later batch replaced.

    A row of batch ``b`` and host ``h`` is replaced when a later batch marked ``h`` with a
    ``t0`` at or before the row's time.  Marks hold one row per batch and host, so the
    running minimum of later ``t0`` values is a window over a host's marks, not its rows.
    """
    later = Window.partitionBy("host").orderBy("batch").rowsBetween(1, Window.unboundedFollowing)
    cuts = marks.select("host", "batch", F.min("t0").over(later).alias("_cut"))
    kept = rows.join(cuts, ["host", "batch"], "inner")
    return kept.filter(F.col("_cut").isNull() | (F.col(time_col) < F.col("_cut"))).drop("_cut", "batch")


def _throttle_batch(spark: SparkSession, out: str, new: DataFrame, batch_id: int) -> None:
    touched = new.groupBy("host").agg(F.min("snapshot_ts").alias("t0"), F.max("snapshot_ts").alias("_newest"))
    marks = read_batches(spark, out, "marks")
    if marks is not None:
        marks = marks.filter(F.col("batch") < batch_id)
        prior = marks.groupBy("host").agg(F.max_by("last_accepted", "batch").alias("_accepted"),
                                          F.max_by("last_seen", "batch").alias("_seen"))
        hosts = touched.join(prior, "host", "left")
    else:
        hosts = touched.withColumn("_accepted", F.lit(None).cast("timestamp_ntz")) \
            .withColumn("_seen", F.lit(None).cast("timestamp_ntz"))
    hosts = stored_batch(hosts.withColumn("_late", F.col("_seen").isNotNull() & (F.col("t0") <= F.col("_seen"))), out, "_hosts", batch_id)
    on_time = hosts.filter(~F.col("_late"))
    samples = new.join(on_time.select("host"), "host", "left_semi")
    seeds = on_time.filter(F.col("_accepted").isNotNull()).select("host", F.col("_accepted").alias("record_date"))
    late = hosts.filter(F.col("_late")).select("host", "t0")
    if not late.isEmpty():
        # throttle late hosts again from t0 over their stored samples, continuing from
        # the last time accepted before t0
        stored = read_batches(spark, out, "samples", batch_id).drop("batch")
        samples = samples.unionByName(stored.join(late, "host").filter(F.col("snapshot_ts") >= F.col("t0"))
                                      .drop("t0"))
        times = resolved_batches(read_batches(spark, out, "accepted").filter(F.col("batch") < batch_id),
                                 marks, "snapshot_ts")
        before = times.join(late, "host").filter(F.col("snapshot_ts") < F.col("t0")) \
            .groupBy("host").agg(F.max("snapshot_ts").alias("record_date"))
        seeds = seeds.unionByName(before)
    seeds = stored_batch(seeds, out, "_seeds", batch_id)
    accepted = fleet.accepted_times(samples, seeds)
    taken = stored_batch(accepted, out, "accepted", batch_id)
    write_batch(fleet.history_rows(samples, taken), out, "history", batch_id)
    # the commit: a batch's rows count only once its marks are written
    newest = taken.groupBy("host").agg(F.max("snapshot_ts").alias("_taken"))
    late_seed = seeds.groupBy("host").agg(F.max("record_date").alias("_seed"))
    commit = (hosts.join(newest, "host", "left").join(late_seed, "host", "left")
              .select("host", "t0", F.coalesce("_taken", "_seed").alias("last_accepted"),
                      F.greatest("_seen", "_newest").alias("last_seen")))
    write_batch(commit, out, "marks", batch_id)


# ---------------------------------------------------------------- log ingest


def stream_log_ingest(spark: SparkSession, root: str, out: str | None = None,
                      source: str | None = None) -> DataFrame:
    """Parse streamed log lines into a day-partitioned store and a quarantine, exactly once.

    Both are partitions of one Spark file sink, ``parsed=true/log_day=<d>`` and ``parsed=false``, so a line is
    read and parsed once.  The sink's commit log makes every micro-batch visible
    exactly once to readers, also after a restart from the checkpoint.
    """
    out = out or run_dir(spark, "stream_log_ingest")
    parsed = parse_server_logs(read_stream(spark, _source(spark, root, "server_logs", source)),
                               keep=["log_file", "line_no"])
    (parsed.withColumn("log_day", F.to_date("log_time")).writeStream.format("parquet").partitionBy("parsed", "log_day")
     .option("checkpointLocation", f"{out}/_checkpoint").option("path", f"{out}/lines").trigger(availableNow=True)
     .start().awaitTermination())
    return sinks.read_parsed_logs(spark, f"{out}/lines").select(*PARSED_COLUMNS)


# Reference SQL (DuckDB dialect) for the final results of the alarm and size-history streams:
# every poll seen in the session stream, and the batch throttle over the whole table.
STREAM_ALARMS_SQL = """
WITH p AS (SELECT DISTINCT host, snapshot_ts FROM session_polls),
a AS (SELECT host, snapshot_ts, count(DISTINCT pid) FILTER (WHERE state = 'active') AS active,
             count(DISTINCT pid) AS sessions FROM session_polls GROUP BY host, snapshot_ts),
snap AS (SELECT p.host, p.snapshot_ts, max(s.snapshot_ts) AS sts FROM p
         JOIN (SELECT DISTINCT host, snapshot_ts FROM setting_polls) s
           ON s.host = p.host AND s.snapshot_ts <= p.snapshot_ts GROUP BY p.host, p.snapshot_ts),
lim AS (SELECT snap.host, snap.snapshot_ts, max(TRY_CAST(sp.setting AS INTEGER)) AS max_connections FROM snap
        JOIN setting_polls sp ON sp.host = snap.host AND sp.snapshot_ts = snap.sts AND sp.name = 'max_connections'
        GROUP BY snap.host, snap.snapshot_ts),
j AS (SELECT a.host, a.snapshot_ts, a.active, a.sessions, lim.max_connections,
             CAST(a.sessions AS DOUBLE) * 100 / lim.max_connections AS pct
      FROM a LEFT JOIN lim ON lim.host = a.host AND lim.snapshot_ts = a.snapshot_ts)
SELECT host, snapshot_ts, active,
       CASE WHEN active > 500 THEN 'CRITICAL' WHEN active > 300 THEN 'MAJOR' ELSE 'MINOR' END AS active_severity,
       CASE WHEN active > 300 THEN 1 ELSE 0 END AS active_raised,
       sessions, max_connections,
       CASE WHEN pct > 95 THEN 'CRITICAL' WHEN pct > 90 THEN 'MAJOR' ELSE 'MINOR' END AS limit_severity,
       CASE WHEN pct > 80 THEN 1 ELSE 0 END AS limit_raised
FROM j
"""

STREAM_SIZE_HISTORY_SQL = fleet.SIZE_HISTORY_THROTTLE_SQL

# Reference SQL (DuckDB dialect) for the node state transitions: runs of equal probe results,
# the third probe of a failed run and the second of a good run as candidates, and a recursive
# walk alternating from the first DOWN candidate to the next UP one and back.
STREAM_HEALTH_STATE_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT host, snapshot_ts, poll_id, coalesce(connect_ok, false) AS ok FROM host_polls),
o AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY snapshot_ts, poll_id) AS rn FROM p),
g AS (SELECT *, rn - row_number() OVER (PARTITION BY host, ok ORDER BY snapshot_ts, poll_id) AS run FROM o),
r AS (SELECT *, row_number() OVER (PARTITION BY host, ok, run ORDER BY rn) AS pos FROM g),
cand AS (SELECT host, rn, snapshot_ts, CASE WHEN ok THEN 'UP' ELSE 'DOWN' END AS state FROM r
         WHERE (NOT ok AND pos = 3) OR (ok AND pos = 2)),
t(host, rn, state) AS (
  SELECT host, min(rn), 'DOWN' FROM cand WHERE state = 'DOWN' GROUP BY host
  UNION ALL
  SELECT n.host, n.rn, n.state FROM (
    SELECT t.host, CASE t.state WHEN 'DOWN' THEN 'UP' ELSE 'DOWN' END AS state,
           (SELECT min(c.rn) FROM cand c WHERE c.host = t.host AND c.rn > t.rn
              AND c.state = CASE t.state WHEN 'DOWN' THEN 'UP' ELSE 'DOWN' END) AS rn
    FROM t) n
  WHERE n.rn IS NOT NULL)
SELECT t.host, c.snapshot_ts, t.state FROM t JOIN cand c ON c.host = t.host AND c.rn = t.rn
"""

# The rule-queue stream ends with the outcomes of one queue run over the whole table.
STREAM_RULE_QUEUE_SQL = access.ACCESS_RULE_QUEUE_RUN_SQL

# The log-ingest stream stores exactly the parsed lines of the whole table.
STREAM_LOG_INGEST_SQL = SERVER_LOG_PARSE_SQL

# The collector stream ends with the reports of one run as of the newest poll.
STREAM_COLLECT_STATS_SQL = fleet.STATS_COLLECTOR_RUN_SQL.replace(
    "TIMESTAMP '2024-03-11 00:00:00'", "(SELECT max(snapshot_ts) FROM host_polls)")
