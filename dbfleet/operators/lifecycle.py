"""Backups, exports and time partitions: plans, retention, generations, run summaries,
daily-table selection, partition calendars and routing of rows to range partitions.

Every "latest snapshot" below is found with an aggregate (one row per host or
database) and a semi-join, never with a window over a whole host's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbfleet.functions.scalars import is_user_database, seconds_between
from dbfleet.operators.instances import latest_per_host
from dbfleet.sources.fleet import DATABASE, INSTANCE, drop_copies

DUMP_KINDS = ["dump", "role_dump", "full_dump"]
DEFAULT_DUMP_FORMAT = "custom"

# FOR VALUES FROM ('a') TO ('b') of a range partition, and of one by time: both bounds start with a full date.
# A bound like '1000' is a number, though it could be read as a year.
RANGE_BOUND = r"^FOR VALUES FROM \('([^']*)'\) TO \('([^']*)'\)$"

TIME_BOUND = r"^FOR VALUES FROM \('([0-9]{4,}-[0-9]{2}-[0-9]{2}[^']*)'\) TO \('([0-9]{4,}-[0-9]{2}-[0-9]{2}[^']*)'\)$"

# <stem>_<year>_<month>_<day>, numbers without leading zeros
DAILY_SUFFIX = r"^(.+)_([1-9][0-9]*)_([1-9][0-9]?)_([1-9][0-9]?)$"


def latest_of(df: DataFrame, scope: list[str], cut=None) -> DataFrame:
    """Rows of each ``scope``'s latest ``snapshot_ts`` (at or before ``cut``)."""
    if cut is not None:
        df = df.filter(F.col("snapshot_ts") <= F.lit(cut).cast("timestamp_ntz"))
    latest = df.groupBy(*scope).agg(F.max("snapshot_ts").alias("snapshot_ts"))
    return df.join(latest, [*scope, "snapshot_ts"], "left_semi")


# ---------------------------------------------------------------- backups


def backup_plan(databases: DataFrame, jobs: DataFrame, keep_days: int = 3, schemas: str = "all") -> DataFrame:
    """Every user database of the fleet with its dump settings."""
    dbs = latest_of(databases.select(*DATABASE), ["host"]).filter(is_user_database("datname")) \
        .select("host", "datname").distinct()
    fmt = (jobs.filter(F.col("kind") == "dump").groupBy("host", "datname")
           .agg(F.max_by("format", F.struct("started_at", "job_id")).alias("format")))
    out = dbs.join(fmt, ["host", "datname"], "left")
    return out.select("host", "datname", F.coalesce("format", F.lit(DEFAULT_DUMP_FORMAT)).alias("format"),
                      F.lit(keep_days).cast("int").alias("keep_days"), F.lit(schemas).alias("schemas"),
                      F.col("format").isNotNull().alias("configured"))


def expired_backup_files(jobs: DataFrame, polls: DataFrame, as_of: str, keep_days: int = 3) -> DataFrame:
    """Files past retention: dumps only once a newer good backup exists, archives only on primaries."""
    cut = F.lit(as_of).cast("timestamp_ntz")
    good = drop_copies(jobs.filter(F.col("ok") & F.col("finished_at").isNotNull()), "backup_jobs")
    age_us = F.unix_micros(cut.cast("timestamp")) - F.unix_micros(F.col("finished_at").cast("timestamp"))
    files = good.withColumn("_age_us", age_us).withColumn("age_days", F.floor(F.col("_age_us") / 86_400_000_000))
    newest = (jobs.filter(F.col("ok")).groupBy("host", "kind", "datname")
              .agg(F.max("started_at").alias("_newest")))
    dumps = (files.filter(F.col("kind").isin(*DUMP_KINDS))
             .join(newest, [files["host"] == newest["host"], files["kind"] == newest["kind"],
                            files["datname"].eqNullSafe(newest["datname"])], "left")
             .filter((F.col("age_days") > keep_days) & (F.col("_newest") > F.col("started_at")))
             .select(files["job_id"], files["host"], files["kind"], "path", "age_days"))
    exports = files.filter((F.col("kind") == "export") & (F.col("age_days") > keep_days)) \
        .select("job_id", "host", "kind", "path", "age_days")
    p = polls.filter(F.col("snapshot_ts") <= cut)
    primaries = latest_per_host(p.select("host", "snapshot_ts", "poll_id", "in_recovery"),
                                [F.col("snapshot_ts").desc(), F.col("poll_id").desc()]) \
        .filter(F.col("in_recovery") == F.lit(False)).select("host")
    wal = (files.filter((F.col("kind") == "wal_archive") & (F.col("_age_us") > 1440 * 60_000_000))
           .join(primaries, "host", "left_semi").select("job_id", "host", "kind", "path", "age_days"))
    out = dumps.unionByName(exports).unionByName(wal)
    return out.select("job_id", "host", "kind", "path", F.col("age_days").cast("int"))


def backup_generations(jobs: DataFrame, keep: int = 3) -> DataFrame:
    """Successful dumps of each database numbered newest first; the ``keep`` newest are kept."""
    dumps = drop_copies(jobs.filter((F.col("kind") == "dump") & F.col("ok")), "backup_jobs")
    w = Window.partitionBy("host", "datname").orderBy(F.col("started_at").desc(), F.col("job_id").desc())
    g = dumps.withColumn("generation", F.row_number().over(w).cast("int"))
    return g.select("job_id", "host", "datname", "started_at", "generation",
                    (F.col("generation") <= keep).alias("keep"))


def server_restore_plan(databases: DataFrame, jobs: DataFrame, as_of: str) -> DataFrame:
    """Backup files that bring each server back to its state before ``as_of``: its roles first, then every user database.

    The newest backup finished by then is taken, be it of the one database or of the whole server.  Steps
    without a usable backup are listed with empty columns.
    """
    cut = F.lit(as_of).cast("timestamp_ntz")
    present = latest_of(databases.select(*DATABASE), ["host"], as_of)
    steps = present.select("host", F.lit(1).alias("step"), F.lit(None).cast("string").alias("datname")).unionByName(
        present.filter(is_user_database("datname")).select("host", F.lit(2).alias("step"), "datname")).distinct()
    usable = jobs.filter(F.col("ok") & (F.col("finished_at") <= cut))
    newest = F.max_by(F.struct("job_id", "kind", "path", "started_at"), F.struct("started_at", "job_id")).alias("_job")
    roles = usable.filter(F.col("kind").isin("role_dump", "full_dump")).groupBy("host").agg(newest).select("host", F.lit(1).alias("step"), F.col("_job").alias("_roles"))
    whole = usable.filter("kind = 'full_dump'").groupBy("host").agg(newest).select("host", F.lit(2).alias("step"), F.col("_job").alias("_whole"))
    single = usable.filter("kind = 'dump'").groupBy("host", "datname").agg(newest).select("host", F.lit(2).alias("step"), "datname", F.col("_job").alias("_single"))
    found = steps.join(roles, ["host", "step"], "left").join(whole, ["host", "step"], "left").join(single, ["host", "step", "datname"], "left")
    age = lambda job: F.struct(F.col(f"{job}.started_at"), F.col(f"{job}.job_id"))
    job = F.when(F.col("_single").isNull() | (age("_whole") > age("_single")), F.coalesce("_whole", "_single")).otherwise(F.col("_single"))
    found = found.select("host", "step", "datname", F.coalesce("_roles", job).alias("_job")).select("host", "step", "datname", "_job.*")
    return found.withColumn("lost_seconds", F.floor(seconds_between(cut, "started_at")))


def backup_summary(jobs: DataFrame) -> DataFrame:
    """Jobs, outcomes and deleted files of each nightly run."""
    j = drop_copies(jobs.filter(F.col("kind") != "wal_archive"), "backup_jobs")
    return j.groupBy("host", "run_id").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(F.col("ok") == F.lit(True)).alias("ok_jobs"),
        F.count_if(F.col("ok") == F.lit(False)).alias("failed_jobs"),
        F.count_if(F.col("ok").isNull()).alias("killed_jobs"),
        F.sum("deleted_files").cast("long").alias("deleted_files"),
        F.min("started_at").alias("started_at"), F.max("finished_at").alias("finished_at"))


# Timeline, log and segment of an archived file, eight hexadecimal digits each; a log has 256 segments.
SEGMENT_FILE = r"(?:^|/)([0-9A-Fa-f]{8})([0-9A-Fa-f]{8})(000000[0-9A-Fa-f]{2})\z"


def archive_recovery_windows(jobs: DataFrame) -> DataFrame:
    """Unbroken runs of archived log segments of each host and timeline, and what is missing after each.

    Recovery to a point in time needs every segment up to it.  Segments are numbered, so within a run
    the number and the row's place in order grow alike, and their difference names the run.
    """
    archived = jobs.filter((F.col("kind") == "wal_archive") & F.col("ok") & F.col("path").rlike(SEGMENT_FILE))
    timeline, log, segment = (F.conv(F.regexp_extract("path", SEGMENT_FILE, k), 16, 10).cast("long") for k in (1, 2, 3))
    lines = ["host", "timeline"]
    segments = archived.select("host", timeline.alias("timeline"), (log * 256 + segment).alias("position"), "started_at").groupBy(*lines, "position").agg(
        F.min("started_at").alias("archived_from"), F.max("started_at").alias("archived_to"))
    in_order = Window.partitionBy(*lines).orderBy("position")
    runs = segments.withColumn("_run", F.col("position") - F.row_number().over(in_order)).groupBy(*lines, "_run").agg(
        F.min("position").alias("_first"), F.max("position").alias("_last"), F.count(F.lit(1)).alias("segments"),
        F.min("archived_from").alias("archived_from"), F.max("archived_to").alias("archived_to"))
    after = F.lead("_first").over(Window.partitionBy(*lines).orderBy("_first"))
    digits = lambda number: F.lpad(F.hex(number), 8, "0")
    name = lambda position: F.concat(digits("timeline"), digits(F.shiftright(position, 8)), digits(F.col(position) % 256))
    return runs.select(*lines, name("_first").alias("first_segment"), name("_last").alias("last_segment"), "segments", "archived_from", "archived_to",
                       (after - F.col("_last") - 1).alias("missing_after"))


# ---------------------------------------------------------------- exports


def export_candidates(relations: DataFrame, as_of: str, schemas: list[str]) -> DataFrame:
    """Daily tables whose date suffix lies from one month before ``as_of`` to the day before."""
    rel = latest_of(relations.select(*DATABASE, "schemaname", "relname", "relkind"), ["host", "datname"]).filter(
        (F.col("relkind") == "r") & F.col("schemaname").isin(*schemas))
    parts = [F.regexp_extract("relname", DAILY_SUFFIX, i) for i in range(1, 5)]
    y, m, d = (p.try_cast("int") for p in parts[1:])
    text = F.concat_ws("-", F.lpad(parts[1], 4, "0"), F.lpad(parts[2], 2, "0"), F.lpad(parts[3], 2, "0"))
    day = F.try_to_date(text, "yyyy-MM-dd")
    valid = (F.year(day) == y) & (F.month(day) == m) & (F.dayofmonth(day) == d)
    start = F.add_months(F.lit(as_of).cast("date"), -1)
    end = F.date_sub(F.lit(as_of).cast("date"), 1)
    out = (rel.filter(F.col("relname").rlike(DAILY_SUFFIX))
           .select("host", "datname", "schemaname", "relname", parts[0].alias("stem"), day.alias("table_date"),
                   valid.alias("_valid"))
           .filter(F.col("_valid") & F.col("table_date").between(start, end)))
    return out.select("host", "datname", "schemaname", "relname", "stem", "table_date").distinct()


# ---------------------------------------------------------------- range partitions


def range_partitions(relations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Children with a FROM/TO range of every partitioned parent in each database's latest snapshot."""
    rel = drop_copies(latest_of(relations.select(*DATABASE, "oid", "schemaname", "relname", "relkind",
                                                 "relispartition", "parent_oid", "partition_bound"),
                                ["host", "datname"]), "relation_polls")
    parents = rel.filter(F.col("relkind") == "p").select(
        *DATABASE, F.col("oid").alias("parent_oid"), F.col("schemaname").alias("parent_schema"),
        F.col("relname").alias("parent_name"))
    children = rel.filter(F.col("relispartition") & F.col("partition_bound").rlike(TIME_BOUND)).select(
        *DATABASE, "parent_oid", F.col("relname").alias("partition_name"),
        F.regexp_extract("partition_bound", RANGE_BOUND, 1).try_cast("timestamp_ntz").alias("lower_bound"),
        F.regexp_extract("partition_bound", RANGE_BOUND, 2).try_cast("timestamp_ntz").alias("upper_bound"))
    # nor is a range with impossible dates a time partition
    return parents, children.filter("lower_bound IS NOT NULL AND upper_bound IS NOT NULL")


def partition_calendar(relations: DataFrame, as_of: str, premake: int = 4) -> DataFrame:
    """The daily partitions each parent needs up to ``premake`` days ahead, and which exist."""
    parents, children = range_partitions(relations)
    keys = [*DATABASE, "parent_oid"]
    span = children.groupBy(*keys).agg(F.min(F.to_date("lower_bound")).alias("_first"))
    end = F.date_add(F.lit(as_of).cast("date"), premake)
    # a parent whose first range lies beyond the horizon needs no partition yet
    days = span.filter(F.col("_first") <= end).select(*keys, F.explode(F.sequence("_first", end)).alias("partition_date"))
    daily = children.filter(F.col("upper_bound") == F.col("lower_bound") + F.expr("INTERVAL 1 DAY")) \
        .filter(F.col("lower_bound") == F.col("lower_bound").cast("date").cast("timestamp_ntz")) \
        .select(*keys, F.to_date("lower_bound").alias("partition_date"), "partition_name")
    # two children with the same day: report the first name
    daily = daily.groupBy(*keys, "partition_date").agg(F.min("partition_name").alias("partition_name"))
    out = days.join(daily, [*keys, "partition_date"], "left").join(parents, keys)
    return out.select("host", "datname", F.concat_ws(".", "parent_schema", "parent_name").alias("parent"),
                      "partition_date", F.col("partition_name").isNotNull().alias("exists"), "partition_name")


def partition_retention(relations: DataFrame, as_of: str, retention_days: int = 7,
                        keep_table: bool = False) -> DataFrame:
    """Range partitions wholly before the retention cut-off and what to do with them."""
    parents, children = range_partitions(relations)
    rel = latest_of(relations.select(*DATABASE, "oid", "relname"), ["host", "datname"]).select(
        *DATABASE, F.col("oid").alias("parent_oid"), F.col("relname").alias("parent")).distinct()
    cut = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(days=F.lit(retention_days))
    expired = children.filter(F.col("upper_bound") <= cut).join(rel, [*DATABASE, "parent_oid"], "left")
    return expired.select("host", "datname", "parent", "partition_name", "upper_bound",
                          F.lit("detach" if keep_table else "drop").alias("action")).distinct()


def route_to_ranges(relations: DataFrame, databases: DataFrame) -> DataFrame:
    """Each database sample paired with every partitioned parent and the child covering its time.

    An as-of join: range starts and sample times of one parent are merged in time order,
    each sample takes the last start at or before it (ranges of a parent never overlap)
    and keeps it only if its time is below that range's end.
    """
    parents, children = range_partitions(relations)
    scope = ["host", "datname", "parent_oid"]
    samples = databases.select(*DATABASE).distinct().join(
        parents.select("host", "datname", "parent_oid"), ["host", "datname"])
    starts = children.select(*scope, F.col("lower_bound").alias("_t"), F.lit(0).alias("_side"),
                             F.struct("partition_name", "upper_bound").alias("_range"))
    rows = samples.select(*scope, F.col("snapshot_ts").alias("_t"), F.lit(1).alias("_side"),
                          F.lit(None).cast("struct<partition_name:string,upper_bound:timestamp_ntz>").alias("_range"))
    w = (Window.partitionBy(*scope).orderBy("_t", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = starts.unionByName(rows).withColumn("_cur", F.last("_range", ignorenulls=True).over(w))
    hit = merged.filter(F.col("_side") == 1).withColumn(
        "partition_name", F.when(F.col("_t") < F.col("_cur.upper_bound"), F.col("_cur.partition_name")))
    return hit.join(parents.drop("snapshot_ts"), scope).select(
        "host", "datname", F.concat_ws(".", "parent_schema", "parent_name").alias("parent"),
        F.col("_t").alias("snapshot_ts"), "partition_name")


# Reference SQL (DuckDB dialect, fleet tables registered as views under their names) that
# states what the reports above return; the tests compare the Spark jobs with it.

BACKUP_SUMMARY_SQL = """
WITH j AS (SELECT DISTINCT * FROM backup_jobs WHERE kind <> 'wal_archive')
SELECT host, run_id, count(*) AS jobs,
       count(*) FILTER (WHERE ok) AS ok_jobs,
       count(*) FILTER (WHERE NOT ok) AS failed_jobs,
       count(*) FILTER (WHERE ok IS NULL) AS killed_jobs,
       sum(deleted_files) AS deleted_files, min(started_at) AS started_at, max(finished_at) AS finished_at
FROM j GROUP BY host, run_id
"""

BACKUP_GENERATIONS_SQL = """
WITH d AS (SELECT DISTINCT job_id, host, datname, started_at FROM backup_jobs WHERE kind = 'dump' AND ok),
g AS (SELECT *, CAST(row_number() OVER (PARTITION BY host, datname ORDER BY started_at DESC, job_id DESC) AS INT)
             AS generation FROM d)
SELECT job_id, host, datname, started_at, generation, generation <= 3 AS keep FROM g
"""

BACKUP_PLAN_SQL = """
WITH latest AS (SELECT host, max(snapshot_ts) AS ts FROM database_polls GROUP BY host),
dbs AS (SELECT DISTINCT d.host, d.datname FROM database_polls d
        JOIN latest l ON d.host = l.host AND d.snapshot_ts = l.ts
        WHERE d.datname NOT IN ('postgres', 'powa', 'template0', 'template1')),
fmt AS (SELECT host, datname, format FROM (
          SELECT host, datname, format,
                 row_number() OVER (PARTITION BY host, datname ORDER BY started_at DESC, job_id DESC) AS rn
          FROM backup_jobs WHERE kind = 'dump') WHERE rn = 1)
SELECT dbs.host, dbs.datname, coalesce(fmt.format, 'custom') AS format, CAST(3 AS INT) AS keep_days,
       'all' AS schemas, fmt.format IS NOT NULL AS configured
FROM dbs LEFT JOIN fmt ON dbs.host = fmt.host AND dbs.datname = fmt.datname
"""

PARTITION_RETENTION_SQL = r"""
WITH latest AS (SELECT host, datname, max(snapshot_ts) AS ts FROM relation_polls GROUP BY host, datname),
r AS (SELECT DISTINCT p.host, p.datname, p.oid, p.relname, p.relispartition, p.parent_oid, p.partition_bound
      FROM relation_polls p JOIN latest l ON p.host = l.host AND p.datname = l.datname AND p.snapshot_ts = l.ts),
parts AS (SELECT *, CAST(regexp_extract(partition_bound,
                   '^FOR VALUES FROM \(''([^'']*)''\) TO \(''([^'']*)''\)$', 2) AS TIMESTAMP) AS upper_bound
          FROM r WHERE relispartition
            AND regexp_matches(partition_bound, '^FOR VALUES FROM \(''([^'']*)''\) TO \(''([^'']*)''\)$'))
SELECT DISTINCT parts.host, parts.datname, par.relname AS parent, parts.relname AS partition_name,
       parts.upper_bound, 'drop' AS action
FROM parts LEFT JOIN r par ON par.host = parts.host AND par.datname = parts.datname AND par.oid = parts.parent_oid
WHERE parts.upper_bound <= TIMESTAMP '2024-03-11 00:00:00' - INTERVAL 7 DAY
"""


# Reference SQL (DuckDB dialect) for files past retention at 2024-03-11 00:00:00, keeping 3 days.
EXPIRED_BACKUP_FILES_SQL = """
WITH f AS (SELECT job_id, any_value(host) AS host, any_value(kind) AS kind, any_value(datname) AS datname,
                  any_value(path) AS path, any_value(started_at) AS started_at, any_value(finished_at) AS finished_at
           FROM (SELECT DISTINCT * FROM backup_jobs WHERE ok AND finished_at IS NOT NULL) GROUP BY job_id),
a AS (SELECT *, date_diff('microsecond', finished_at, TIMESTAMP '2024-03-11 00:00:00') / 1e6 AS age_s FROM f),
latest AS (SELECT host, max(snapshot_ts) AS ts FROM host_polls
           WHERE snapshot_ts <= TIMESTAMP '2024-03-11 00:00:00' GROUP BY host),
primaries AS (SELECT DISTINCT h.host FROM host_polls h JOIN latest l ON h.host = l.host AND h.snapshot_ts = l.ts
              WHERE h.in_recovery = false)
SELECT job_id, host, kind, path, CAST(floor(age_s / 86400) AS INTEGER) AS age_days FROM a
WHERE (kind IN ('dump', 'role_dump', 'full_dump') AND floor(age_s / 86400) > 3
       AND EXISTS (SELECT 1 FROM backup_jobs j WHERE j.ok AND j.host = a.host AND j.kind = a.kind
                   AND j.datname IS NOT DISTINCT FROM a.datname AND j.started_at > a.started_at))
   OR (kind = 'export' AND floor(age_s / 86400) > 3)
   OR (kind = 'wal_archive' AND age_s > 1440 * 60 AND host IN (SELECT host FROM primaries))
"""


# Reference SQL (DuckDB dialect) for routing samples to range partitions, the partition
# calendar at 2024-03-11 with four days made ahead, and export candidates in 'archive'; all
# read each host and database's latest relation snapshot.
_LATEST_RELATIONS = """latest AS (SELECT host, datname, max(snapshot_ts) AS ts FROM relation_polls GROUP BY host, datname),
r AS (SELECT DISTINCT rp.* FROM relation_polls rp
      JOIN latest l ON l.host = rp.host AND l.datname = rp.datname AND l.ts = rp.snapshot_ts)"""

_RANGES = r"""ranges AS (
  SELECT host, datname, parent_oid, relname AS partition_name,
         TRY_CAST(regexp_extract(partition_bound, '^FOR VALUES FROM \(''([^'']*)''\) TO \(''([^'']*)''\)$', 1) AS TIMESTAMP) AS lo,
         TRY_CAST(regexp_extract(partition_bound, '^FOR VALUES FROM \(''([^'']*)''\) TO \(''([^'']*)''\)$', 2) AS TIMESTAMP) AS hi
  FROM r WHERE regexp_matches(partition_bound, '^FOR VALUES FROM \(''([^'']*)''\) TO \(''([^'']*)''\)$'))"""

ROUTE_TO_RANGES_SQL = rf"""
WITH {_LATEST_RELATIONS},
parents AS (SELECT DISTINCT host, datname, oid, schemaname || '.' || relname AS parent FROM r WHERE relkind = 'p'),
{_RANGES},
samples AS (SELECT DISTINCT host, datname, snapshot_ts FROM database_polls)
SELECT s.host, s.datname, p.parent, s.snapshot_ts,
       (SELECT min(g.partition_name) FROM ranges g
        WHERE g.host = p.host AND g.datname = p.datname AND g.parent_oid = p.oid
          AND s.snapshot_ts >= g.lo AND s.snapshot_ts < g.hi) AS partition_name
FROM samples s JOIN parents p ON p.host = s.host AND p.datname = s.datname
"""

PARTITION_CALENDAR_SQL = rf"""
WITH {_LATEST_RELATIONS},
parents AS (SELECT DISTINCT host, datname, oid, schemaname || '.' || relname AS parent FROM r WHERE relkind = 'p'),
{_RANGES},
firsts AS (SELECT p.host, p.datname, p.oid, p.parent, min(CAST(g.lo AS DATE)) AS first_day
           FROM parents p JOIN ranges g ON g.host = p.host AND g.datname = p.datname AND g.parent_oid = p.oid
           GROUP BY p.host, p.datname, p.oid, p.parent),
days AS (SELECT host, datname, oid, parent,
                CAST(unnest(generate_series(first_day, DATE '2024-03-15', INTERVAL 1 DAY)) AS DATE) AS partition_date
         FROM firsts)
SELECT d.host, d.datname, d.parent, d.partition_date,
       (SELECT count(*) FROM ranges g WHERE g.host = d.host AND g.datname = d.datname AND g.parent_oid = d.oid
          AND g.lo = CAST(d.partition_date AS TIMESTAMP) AND g.hi = CAST(d.partition_date + 1 AS TIMESTAMP)) > 0 AS exists,
       (SELECT min(g.partition_name) FROM ranges g WHERE g.host = d.host AND g.datname = d.datname AND g.parent_oid = d.oid
          AND g.lo = CAST(d.partition_date AS TIMESTAMP) AND g.hi = CAST(d.partition_date + 1 AS TIMESTAMP))
       AS partition_name
FROM days d
"""

EXPORT_CANDIDATES_SQL = rf"""
WITH {_LATEST_RELATIONS},
t AS (SELECT host, datname, schemaname, relname,
             regexp_extract(relname, '^(.*)_([1-9][0-9]*)_([1-9][0-9]*)_([1-9][0-9]*)$', ['stem', 'y', 'm', 'd']) AS p
      FROM r WHERE relkind = 'r' AND schemaname IN ('archive')
        AND regexp_matches(relname, '^(.*)_([1-9][0-9]*)_([1-9][0-9]*)_([1-9][0-9]*)$')),
dated AS (SELECT *, TRY_CAST(p.y || '-' || lpad(p.m, 2, '0') || '-' || lpad(p.d, 2, '0') AS DATE) AS table_date
          FROM t WHERE length(p.m) <= 2 AND length(p.d) <= 2)
SELECT DISTINCT host, datname, schemaname, relname, p.stem AS stem, table_date FROM dated
WHERE table_date BETWEEN CAST(DATE '2024-03-11' - INTERVAL 1 MONTH AS DATE) AND DATE '2024-03-10'
"""


# Reference SQL (DuckDB dialect) for runs of archived segments: a run starts where the position before is missing.
ARCHIVE_RECOVERY_WINDOWS_SQL = """
WITH s AS (SELECT host, upper(regexp_extract(path, '[^/]*$')) AS file, started_at FROM backup_jobs
           WHERE kind = 'wal_archive' AND ok AND regexp_matches(path, '(^|/)[0-9A-Fa-f]{16}000000[0-9A-Fa-f]{2}$')),
n AS (SELECT host, CAST('0x' || file[1:8] AS BIGINT) AS timeline, CAST('0x' || file[9:16] AS BIGINT) * 256 + CAST('0x' || file[17:24] AS BIGINT) AS position,
             file, min(started_at) AS a, max(started_at) AS b FROM s GROUP BY ALL),
f AS (SELECT *, coalesce(position > 1 + lag(position) OVER w, true) AS fresh FROM n WINDOW w AS (PARTITION BY host, timeline ORDER BY position)),
r AS (SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY host, timeline ORDER BY position) AS run FROM f),
g AS (SELECT host, timeline, run, min(file) AS first_segment, max(file) AS last_segment, count(*) AS segments, min(a) AS archived_from,
             max(b) AS archived_to, min(position) AS lo, max(position) AS hi FROM r GROUP BY host, timeline, run)
SELECT host, timeline, first_segment, last_segment, segments, archived_from, archived_to,
       lead(lo) OVER (PARTITION BY host, timeline ORDER BY lo) - hi - 1 AS missing_after FROM g
"""


# Reference SQL (DuckDB dialect) for the restore plan at 2024-03-11 00:00:00.
SERVER_RESTORE_PLAN_SQL = """
WITH d AS (SELECT DISTINCT host, datname, snapshot_ts FROM database_polls WHERE snapshot_ts <= TIMESTAMP '2024-03-11'),
l AS (SELECT d.* FROM d JOIN (SELECT host, max(snapshot_ts) AS ts FROM d GROUP BY host) m ON m.host = d.host AND m.ts = d.snapshot_ts),
s AS (SELECT DISTINCT host, 1 AS step, NULL AS datname FROM l
      UNION ALL SELECT host, 2, datname FROM l WHERE datname NOT IN ('postgres', 'powa', 'template0', 'template1')),
j AS (SELECT DISTINCT job_id, host, datname AS of, kind, path, started_at FROM backup_jobs WHERE ok AND finished_at <= TIMESTAMP '2024-03-11'),
r AS (SELECT s.*, j.job_id, j.kind, j.path, j.started_at, row_number() OVER (PARTITION BY s.host, s.step, s.datname ORDER BY j.started_at DESC NULLS LAST, j.job_id DESC) AS n
      FROM s LEFT JOIN j ON j.host = s.host AND (j.kind = 'full_dump' OR s.step = 1 AND j.kind = 'role_dump' OR s.step = 2 AND j.kind = 'dump' AND j.of = s.datname))
SELECT host, step, datname, job_id, kind, path, started_at, CAST(floor(epoch(TIMESTAMP '2024-03-11' - started_at)) AS BIGINT) AS lost_seconds FROM r WHERE n = 1
"""
