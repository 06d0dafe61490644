"""Writers: partitioned tables, copy-text exports, exports of whole tables and
latest-state report tables that are replaced one host at a time.

Parquet tables cannot be updated in place, so a report table is a folder of complete
versions ``<path>/v=<n>``; a version counts once its ``_SUCCESS`` marker exists, and
readers take the newest such version.  Every write produces a new version, so a failed
or repeated job never leaves a half-written table behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, LongType, MapType, StringType, StructField, StructType, TimestampNTZType,
    TimestampType,
)

from dbfleet.sources.logs import ERROR_LEVELS, SERVER_LOG_PARSE_SQL, parse_server_logs

# ---------------------------------------------------------------- file system helpers


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers under ``path`` that have a success marker, ascending."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[2:]))
    return sorted(out)


def read_latest(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The newest complete version of a versioned table, or None if there is none."""
    versions = complete_versions(spark, path)
    if not versions:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{path}/v={versions[-1]}")


def write_version(df: DataFrame, path: str, fmt: str = "parquet", partition_cols: list[str] | None = None) -> int:
    """Write ``df`` as the next version of the table at ``path``; returns its number."""
    spark = df.sparkSession
    fs, p = _fs(spark, path)
    existing = []
    if fs.exists(p):
        existing = [int(s.getPath().getName()[2:]) for s in fs.listStatus(p)
                    if s.getPath().getName().startswith("v=") and s.getPath().getName()[2:].isdigit()]
    version = (max(existing) + 1) if existing else 0
    df.write.mode("errorifexists").partitionBy(*(partition_cols or [])).format(fmt).save(f"{path}/v={version}")
    return version


def replace_scope(current: DataFrame | None, fresh: DataFrame, scopes: DataFrame) -> DataFrame:
    """Rows of ``current`` outside ``scopes``, plus ``fresh``.

    ``scopes`` holds the key columns of every collected scope, so a scope whose fresh
    result is empty still loses its old rows.
    """
    if current is None:
        return fresh
    keys = scopes.columns
    kept = current.join(scopes, keys, "left_anti").select(*current.columns)
    return kept.unionByName(fresh.select(*current.columns))


def refresh_scope(spark: SparkSession, path: str, fresh: DataFrame, scopes: DataFrame) -> DataFrame:
    """Write the next version of the table at ``path``, with ``fresh`` for the rows of ``scopes``; returns that version."""
    write_version(replace_scope(read_latest(spark, path, schema=fresh.schema), fresh, scopes), path)
    return read_latest(spark, path, schema=fresh.schema)


# ---------------------------------------------------------------- partitioned tables


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str],
                      fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions present."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))


def write_time_partitioned(df: DataFrame, col: str, grain: str, path: str,
                           partition_col: str | None = None) -> None:
    """Store a table by day or month of ``col`` so time filters read only matching folders."""
    if grain not in ("day", "month"):
        raise ValueError("grain must be 'day' or 'month'")
    name = partition_col or f"{col}_{grain}"
    value = F.to_date(col) if grain == "day" else F.trunc(F.col(col), "month")
    write_partitioned(df.withColumn(name, value), path, [name])


def write_rule_lines(outcomes: DataFrame, path: str, run: int) -> None:
    """Write rendered access-file lines to ``<path>/cluster_name=<c>/run=<run>``, replacing an earlier try of the run.

    A line break inside a field becomes a space: it would start a rule of its own.
    """
    lines = outcomes.filter(F.col("line").isNotNull()).select(
        "cluster_name", F.lit(run).alias("run"), F.regexp_replace("line", r"[\r\n]+", " ").alias("line"))
    # A cluster's lines go to few tasks, so that a run adds few files to it.
    write_partitioned(lines.hint("rebalance", F.col("cluster_name")), path, ["cluster_name", "run"], "text")


def write_access_files(outcomes: DataFrame, clusters: DataFrame, path: str) -> int:
    """Write one complete access file for each cluster, as the next version of all files at ``path``.

    A file starts with a comment, so a cluster without rules has one too; its lines follow in the order of the rules.
    Line breaks inside a field become spaces, as one would start a rule of its own.
    """
    heads = clusters.filter("cluster_name IS NOT NULL").select(
        "cluster_name", F.lit(None).cast("long").alias("rule_id"), F.concat(F.lit("# client access rules of "), "cluster_name").alias("line"))
    lines = heads.unionByName(outcomes.filter("line IS NOT NULL").select("cluster_name", "rule_id", "line"))
    lines = lines.withColumn("line", F.regexp_replace("line", r"[\r\n]+", " "))
    # A cluster's lines meet in one task, in order, and so in one file.
    lines = lines.repartition("cluster_name").sortWithinPartitions("cluster_name", F.col("rule_id").asc_nulls_first())
    return write_version(lines.select("cluster_name", "line"), path, "text", ["cluster_name"])


def store_parsed_logs(logs: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Parse log lines once and store them: parsed ones under ``parsed=true``, the rest under ``parsed=false``.

    Further ``partition_cols`` may name columns of the parsed lines or their ``log_day``.
    Only the partitions present in the input are replaced.  Returns what is stored.
    """
    parsed = parse_server_logs(logs, keep=["log_file", "line_no"])
    if partition_cols:
        # Each day's lines go to few tasks, so that a day has few files; a large day is split.
        parsed = parsed.withColumn("log_day", F.to_date("log_time")).hint("rebalance", *[F.col(c) for c in partition_cols])
    write_partitioned(parsed, path, ["parsed", *partition_cols])
    return read_parsed_logs(logs.sparkSession, path)


def read_parsed_logs(spark: SparkSession, path: str) -> DataFrame:
    """The lines that ``store_parsed_logs`` wrote."""
    return spark.read.parquet(path).withColumn("parsed", F.col("parsed").cast("boolean"))


def write_logs_by_day(logs: DataFrame, lines_path: str, quarantine_path: str) -> DataFrame:
    """Parse log lines, store parsed ones by ``log_day`` and gather the rest in a quarantine.

    Returns lines written and error lines per day and host, read back from the store.
    Rewriting the same input replaces its days instead of adding to them.  The quarantine is a
    versioned table; lines of earlier inputs stay in it until an input holds them again.
    """
    stored = store_parsed_logs(logs, lines_path, "log_day")
    bad = stored.filter(~F.col("parsed")).select("line_id", "host", "log_file", "line_no", F.col("message").alias("value"))
    earlier = read_latest(logs.sparkSession, quarantine_path)
    write_version(replace_scope(earlier, bad, logs.select("line_id").distinct()), quarantine_path)
    return stored.filter("parsed").groupBy(F.col("log_day").cast("date").alias("log_day"), "host").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("level").isin(*ERROR_LEVELS)).alias("errors"))


# ---------------------------------------------------------------- copy text


def copy_text_value(col: str, dtype) -> F.Column:
    """One field of the server's text COPY format: ``\\N`` for NULL, backslash escapes."""
    c = F.col(col)
    if isinstance(dtype, StringType):
        v = F.replace(c, F.lit("\\"), F.lit("\\\\"))
        v = F.replace(v, F.lit("\t"), F.lit("\\t"))
        v = F.replace(v, F.lit("\n"), F.lit("\\n"))
        v = F.replace(v, F.lit("\r"), F.lit("\\r"))
    elif isinstance(dtype, (TimestampNTZType, TimestampType)):
        frac = F.regexp_replace(F.date_format(c, "SSSSSS"), "0+$", "")
        v = F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"),
                     F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")))
    elif isinstance(dtype, DateType):
        v = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, BooleanType):
        v = F.when(c, F.lit("t")).when(~c, F.lit("f"))
    else:
        v = c.cast("string")
    return F.coalesce(v, F.lit("\\N"))


def copy_text_lines(df: DataFrame) -> DataFrame:
    """``df`` as copy-text lines: every column in order, tab separated."""
    fields = [copy_text_value(f.name, f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws("\t", *fields).alias("line"))


def export_copy_text(df: DataFrame, path: str, date_col: str, partition_col: str) -> DataFrame:
    """Export as gzipped copy text, one folder per day of ``date_col``; returns what was written."""
    spark = df.sparkSession
    fields = [copy_text_value(f.name, f.dataType) for f in df.schema.fields]
    out = df.select(F.to_date(date_col).alias(partition_col), F.concat_ws("\t", *fields).alias("line"))
    out.write.mode("overwrite").partitionBy(partition_col).option("compression", "gzip").text(path)
    back = spark.read.text(path)
    return back.select(F.col(partition_col).cast("date").alias(partition_col), F.col("value").alias("line"))


# What a field of a type other than text looks like in copy text.
FIELD_PATTERNS = {LongType: r"-?[0-9]+", TimestampNTZType: r"[0-9]{4,}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
                  TimestampType: r"[0-9]{4,}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?", DateType: r"[0-9]{4,}-[0-9]{2}-[0-9]{2}",
                  BooleanType: "[tf]"}


def _unescaped(field: F.Column) -> F.Column:
    """Undo the escapes of a text field.  Pairs of backslashes are cut out first, so what follows one is no escape."""
    def plain(part):
        for written, meant in (("\\t", "\t"), ("\\n", "\n"), ("\\r", "\r")):
            part = F.replace(part, F.lit(written), F.lit(meant))
        return part

    return F.array_join(F.transform(F.split(field, r"\\\\", -1), plain), "\\")


def restored_copy_text(lines: DataFrame, schema: StructType, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Rows of ``schema`` from copy-text lines, and the lines that don't fit it.

    A line needs one field for each column, in order, and each field the form and range of its column's
    type.  Repeated lines give repeated rows.
    """
    parts = F.split(F.col(line_col), "\t", -1)
    rows = lines.select(F.col(line_col).alias("_line"), parts.alias("_parts"))
    values, fits = [], F.size("_parts") == len(schema.fields)
    for i, f in enumerate(schema.fields):
        field = F.nullif(F.get("_parts", F.lit(i)), F.lit("\\N"))
        if isinstance(f.dataType, StringType):
            value = _unescaped(field)
        else:
            value = (field == "t") if isinstance(f.dataType, BooleanType) else field.try_cast(f.dataType)
            pattern = FIELD_PATTERNS.get(type(f.dataType))
            fits &= field.isNull() | (value.isNotNull() & (field.rlike(f"^{pattern}\\z") if pattern else F.lit(True)))
        values.append(value.alias(f.name))
    rows = rows.withColumn("_fits", fits)
    return rows.filter("_fits").select(*values), rows.filter("NOT _fits").select(F.col("_line").alias(line_col))


def parse_copy_text(lines: DataFrame, schema: StructType, line_col: str = "line") -> DataFrame:
    """Read copy-text lines back into typed columns of ``schema`` (the inverse of the export)."""
    return restored_copy_text(lines, schema, line_col)[0]


# ---------------------------------------------------------------- whole-table exports


CSV_OPTIONS = {"header": "true", "escape": '"'}


def flat_columns(df: DataFrame) -> DataFrame:
    """``df`` with arrays, maps and structs as JSON text, for formats that hold plain values only."""
    nested = (ArrayType, MapType, StructType)
    return df.select(*[F.to_json(f.name).alias(f.name) if isinstance(f.dataType, nested) else F.col(f.name)
                       for f in df.schema.fields])


def dump_tables(tables: dict[str, DataFrame], out_root: str, fmt: str = "parquet",
                alias: str = "fleet_", stamp: str = "") -> DataFrame:
    """Write every table in full to ``<alias><table>_<format>_<stamp>`` and return a manifest.

    Each table is one distributed write.  A table that fails gets status FAILED and the
    others still run; the row count of a written table is read back from what was written.
    """
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        folder = f"{alias}{name}_{fmt}_{stamp}"
        target = f"{out_root.rstrip('/')}/{folder}"
        try:
            if fmt == "csv":
                flat_columns(df).write.mode("errorifexists").options(**CSV_OPTIONS).csv(target)
                n = spark.read.options(**CSV_OPTIONS, multiLine="true").csv(target).count()
            else:
                df.write.mode("errorifexists").format(fmt).save(target)
                n = spark.read.format(fmt).schema(df.schema).load(target).count()
            rows.append((name, fmt, folder, int(n), "OK"))
        except Exception:  # the manifest records the failure; other tables go on
            rows.append((name, fmt, folder, None, "FAILED"))
    schema = StructType([StructField("table_name", StringType()), StructField("format", StringType()),
                         StructField("path", StringType()), StructField("rows", LongType()),
                         StructField("status", StringType())])
    manifest = spark.createDataFrame(rows, schema)
    manifest.coalesce(1).write.mode("overwrite").json(f"{out_root.rstrip('/')}/{alias}manifest_{stamp}")
    return manifest


# Reference SQL (DuckDB dialect) for the summary of the day-partitioned log store.
WRITE_LOGS_BY_DAY_SQL = f"""
WITH p AS ({SERVER_LOG_PARSE_SQL})
SELECT CAST(log_time AS DATE) AS log_day, host, count(*) AS lines,
       count(*) FILTER (WHERE level IN ('ERROR', 'FATAL', 'PANIC')) AS errors
FROM p WHERE parsed GROUP BY CAST(log_time AS DATE), host
"""


# Reference SQL (DuckDB dialect) for the manifest of a parquet dump with alias 'fleet_' at
# 2024-03-11 00:00:00, and for the copy-text lines of admin_requests.
DUMP_MANAGER_RUN_SQL = """
SELECT 'host_polls' AS table_name, 'parquet' AS format, 'fleet_host_polls_parquet_20240311_000000' AS path,
       count(*) AS rows, 'OK' AS status FROM host_polls
UNION ALL
SELECT 'setting_polls' AS table_name, 'parquet' AS format, 'fleet_setting_polls_parquet_20240311_000000' AS path,
       count(*) AS rows, 'OK' AS status FROM setting_polls
UNION ALL
SELECT 'database_polls' AS table_name, 'parquet' AS format, 'fleet_database_polls_parquet_20240311_000000' AS path,
       count(*) AS rows, 'OK' AS status FROM database_polls
UNION ALL
SELECT 'relation_polls' AS table_name, 'parquet' AS format, 'fleet_relation_polls_parquet_20240311_000000' AS path,
       count(*) AS rows, 'OK' AS status FROM relation_polls
UNION ALL
SELECT 'session_polls' AS table_name, 'parquet' AS format, 'fleet_session_polls_parquet_20240311_000000' AS path,
       count(*) AS rows, 'OK' AS status FROM session_polls
UNION ALL
SELECT 'lock_polls' AS table_name, 'parquet' AS format, 'fleet_lock_polls_parquet_20240311_000000' AS path,
       count(*) AS rows, 'OK' AS status FROM lock_polls
UNION ALL
SELECT 'statement_polls' AS table_name, 'parquet' AS format, 'fleet_statement_polls_parquet_20240311_000000' AS path,
       count(*) AS rows, 'OK' AS status FROM statement_polls
UNION ALL
SELECT 'role_polls' AS table_name, 'parquet' AS format, 'fleet_role_polls_parquet_20240311_000000' AS path,
       count(*) AS rows, 'OK' AS status FROM role_polls
UNION ALL
SELECT 'admin_requests' AS table_name, 'parquet' AS format, 'fleet_admin_requests_parquet_20240311_000000' AS path,
       count(*) AS rows, 'OK' AS status FROM admin_requests
UNION ALL
SELECT 'rule_requests' AS table_name, 'parquet' AS format, 'fleet_rule_requests_parquet_20240311_000000' AS path,
       count(*) AS rows, 'OK' AS status FROM rule_requests
UNION ALL
SELECT 'server_logs' AS table_name, 'parquet' AS format, 'fleet_server_logs_parquet_20240311_000000' AS path,
       count(*) AS rows, 'OK' AS status FROM server_logs
UNION ALL
SELECT 'backup_jobs' AS table_name, 'parquet' AS format, 'fleet_backup_jobs_parquet_20240311_000000' AS path,
       count(*) AS rows, 'OK' AS status FROM backup_jobs
"""

EXPORT_COPY_TEXT_SQL = r"""
SELECT CAST(requested_at AS DATE) AS requested_date,
       coalesce(CAST(request_id AS VARCHAR), '\N') || chr(9) || coalesce(replace(replace(replace(replace(CAST(host AS VARCHAR), '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N') || chr(9) || coalesce(replace(replace(replace(replace(CAST(datname AS VARCHAR), '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N') || chr(9) || coalesce(strftime(requested_at, '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(requested_at) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(requested_at) % 1000000 AS VARCHAR), 6, '0'), '0') END, '\N')
       || chr(9) || coalesce(replace(replace(replace(replace(CAST(action AS VARCHAR), '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N') || chr(9) || coalesce(replace(replace(replace(replace(CAST(username AS VARCHAR), '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N') || chr(9) || coalesce(replace(replace(replace(replace(CAST(rolename AS VARCHAR), '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N') || chr(9)
       || coalesce(replace(replace(replace(replace(CAST(password AS VARCHAR), '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N') || chr(9) || coalesce(replace(replace(replace(replace(CAST(privilege AS VARCHAR), '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N') || chr(9) || coalesce(replace(replace(replace(replace(CAST(schema_name AS VARCHAR), '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N') || chr(9)
       || coalesce(replace(replace(replace(replace(CAST(object_name AS VARCHAR), '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N') || chr(9) || coalesce(replace(replace(replace(replace(CAST(requested_by AS VARCHAR), '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N') AS line
FROM admin_requests
"""


# Reference SQL for the restored table: the rows that were exported.
RESTORE_COPY_TEXT_SQL = "SELECT * FROM admin_requests"
