"""Statement statistics reports over ``statement_polls`` snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbfleet.sources.fleet import INSTANCE, drop_copies

ENTRY = ["queryid", "datname", "usename"]


def top_statements(statements: DataFrame, by: str = "total", n: int | None = 20) -> DataFrame:
    """Statements using the most total (or mean) time in every snapshot, with share of all time."""
    rows = drop_copies(statements.select(*INSTANCE, *ENTRY, "query", "calls", "total_time", "rows"),
                       "statement_polls", scope=INSTANCE)
    width = 100 if by == "mean" else 50
    share = F.try_divide(100 * F.col("total_time"), F.sum("total_time").over(Window.partitionBy(*INSTANCE)))
    scored = rows.select(
        *INSTANCE, *ENTRY, F.substring("query", 1, width).alias("short_query"), "calls", "rows",
        F.round("total_time", 2).alias("total_ms"),
        F.round(F.try_divide(F.col("total_time"), F.nullif(F.col("calls"), F.lit(0)).cast("double")), 2)
         .alias("mean_ms"),
        F.round(share, 2).alias("pct"))
    key = "mean_ms" if by == "mean" else "total_ms"
    w = Window.partitionBy(*INSTANCE).orderBy(F.col(key).desc_nulls_last(), *ENTRY)
    ranked = scored.withColumn("rank", F.row_number().over(w))
    if n is not None:
        ranked = ranked.filter(F.col("rank") <= n)
    return ranked.select(*INSTANCE, *ENTRY, "short_query", "calls", "rows", "total_ms", "mean_ms",
                         "pct", F.col("rank").cast("int"))


def statements_by_io(statements: DataFrame, metric: str = "shared_blks_dirtied") -> DataFrame:
    """Statements that dirtied blocks (or spent time reading), ranked by that metric."""
    if metric == "shared_blks_dirtied":
        cond = F.col(metric) > 0
    elif metric == "blk_read_time":
        cond = F.col(metric) != 0
    else:
        raise ValueError(f"unknown metric {metric!r}")
    rows = drop_copies(statements.filter(cond).select(*INSTANCE, *ENTRY, "query", metric),
                       "statement_polls", scope=INSTANCE)
    w = Window.partitionBy(*INSTANCE).orderBy(F.col(metric).desc(), *ENTRY)
    return rows.select(*INSTANCE, *ENTRY, "query", F.col(metric).cast("double").alias("value"),
                       F.row_number().over(w).cast("int").alias("rank"))


def mean_statement_time(statements: DataFrame) -> DataFrame:
    """Mean time per call over all statements of a snapshot, as decimal(18,3)."""
    rows = drop_copies(statements.select(*INSTANCE, *ENTRY, "calls", "total_time"), "statement_polls",
                       scope=INSTANCE)
    agg = rows.groupBy(*INSTANCE).agg(F.sum("total_time").alias("t"), F.sum("calls").alias("c"))
    mean = F.when(F.col("c") != 0, F.col("t") / F.col("c"))
    return agg.select(*INSTANCE, F.round(mean.cast("decimal(30,9)"), 3).cast("decimal(18,3)").alias("mean_ms"))


def statement_deltas(statements: DataFrame) -> DataFrame:
    """Per-interval calls and time of every statement entry, detecting counter resets."""
    key = ["host", *ENTRY]
    rows = drop_copies(statements.select(*INSTANCE, *ENTRY, "calls", "total_time"), "statement_polls",
                       scope=key)
    w = Window.partitionBy(*key).orderBy("snapshot_ts")
    d = rows.select(*key, "snapshot_ts", "calls", "total_time",
                    F.lag("snapshot_ts").over(w).alias("prev_ts"),
                    F.lag("calls").over(w).alias("p_calls"),
                    F.lag("total_time").over(w).alias("p_time")).filter(F.col("prev_ts").isNotNull())
    reset = (F.col("calls") < F.col("p_calls")) | (F.col("total_time") < F.col("p_time"))
    d = d.withColumn("reset", reset)
    calls_delta = F.when(F.col("reset"), F.col("calls")).otherwise(F.col("calls") - F.col("p_calls"))
    time_delta = F.when(F.col("reset"), F.col("total_time")).otherwise(F.col("total_time") - F.col("p_time"))
    d = d.withColumn("calls_delta", calls_delta.cast("long")).withColumn("time_delta", time_delta)
    return d.select("host", *ENTRY, "snapshot_ts", "prev_ts", "calls_delta", "time_delta",
                    F.when(F.col("calls_delta") != 0, F.col("time_delta") / F.col("calls_delta")).alias("mean_ms"),
                    "reset")


def statement_regressions(statements: DataFrame, since: str) -> DataFrame:
    """Mean time of every statement in the intervals since a time and in those before it."""
    key, cut = ["host", *ENTRY], F.lit(since).cast("timestamp_ntz")
    d = statement_deltas(statements).withColumn("_recent", F.when(F.col("prev_ts") >= cut, True).when(F.col("snapshot_ts") <= cut, False))
    sides = {"recent": F.col("_recent"), "baseline": ~F.col("_recent")}
    sums = d.filter("_recent IS NOT NULL").groupBy(*key).agg(
        *[F.coalesce(F.sum(F.when(side, F.col("calls_delta"))), F.lit(0)).alias(f"{name}_calls") for name, side in sides.items()],
        *[F.sum(F.when(side, F.col("time_delta"))).alias(f"_{name}_time") for name, side in sides.items()])
    for name in sides:
        sums = sums.withColumn(f"{name}_ms", F.try_divide(f"_{name}_time", f"{name}_calls"))
    texts = statements.groupBy(*key).agg(F.max_by("query", "snapshot_ts").alias("query"))
    return sums.join(texts, key).select(*key, "query", "recent_calls", "recent_ms", "baseline_calls", "baseline_ms",
                                        F.try_divide("recent_ms", "baseline_ms").alias("ratio"))


# Tables that a statement reads or changes, and columns that it compares with something.
_TABLES = r'(?i)\b(?:from|join|update)\s+(?:only\s+)?((?:[\w$]+|"[^"]+")(?:\.(?:[\w$]+|"[^"]+"))?)'
_COMPARED = r'(?i)((?:[\w$]+|"[^"]+")(?:\.(?:[\w$]+|"[^"]+"))?)\s*(?:=|<|>|!=|\b(?:in|like|ilike|between|is)\b)'


def index_advice(statements: DataFrame, relations: DataFrame) -> DataFrame:
    """Columns that statements filter or join by and that no index of their table starts with, costliest first.

    Statements count with their totals in each host's latest snapshot, and tables and indexes as in each database's.
    A statement's columns are looked up in the tables it names, so words that are no columns of these
    drop out.  Names without a schema stand for the tables of that name in every schema.  ``total_ms`` is the time of all
    these statements; ``rank`` goes by it within a database.
    """
    scope = ["host", "datname"]
    newest = lambda df, by: df.join(df.groupBy(*by).agg(F.max("snapshot_ts").alias("snapshot_ts")), [*by, "snapshot_ts"], "left_semi")
    rows = drop_copies(newest(statements.select(*INSTANCE, *ENTRY, "query", "calls", "total_time"), ["host"]), "statement_polls")
    # Literals and comments hold no columns; what is compared stands after the first WHERE or ON.
    text = F.regexp_replace("query", r"'[^']*'|--[^\n]*|(?s:/\*.*?\*/)", " ")
    unquoted = lambda names: F.array_distinct(F.transform(names, lambda n: F.when(n.contains('"'), F.replace(n, F.lit('"'), F.lit(""))).otherwise(F.lower(n))))
    rows = rows.withColumn("_text", text).filter(F.col("_text").rlike(r"(?i)\b(?:where|on)\b"))
    rows = rows.select(*scope, "queryid", "usename", "calls", "total_time", unquoted(F.regexp_extract_all("_text", F.lit(_TABLES), F.lit(1))).alias("_tables"),
                       unquoted(F.regexp_extract_all(F.regexp_extract("_text", r"(?is)\b(?:where|on)\b(.*)", 1), F.lit(_COMPARED), F.lit(1))).alias("_columns"))
    last = lambda name: F.substring_index(name, ".", -1)
    used = rows.select(*scope, "queryid", "usename", "calls", "total_time", "_columns", F.explode("_tables").alias("_table")).withColumn("relname", last(F.col("_table")))

    current = drop_copies(newest(relations.filter(F.col("relkind").isin("r", "p", "i")).select(
        *INSTANCE, "datname", "oid", "schemaname", "relname", "relkind", "column_names", "total_bytes", "n_live_tup", "indrelid", "indkey"), scope), "relation_polls")
    leading = current.filter("relkind = 'i'").groupBy(*scope, F.col("indrelid").alias("oid")).agg(F.collect_set(F.get("indkey", F.lit(0))).alias("_leading"))
    tables = current.filter("relkind <> 'i'").join(leading, [*scope, "oid"], "left")
    lacking = used.join(tables, [*scope, "relname"]).filter((F.col("_table") == F.col("relname")) | (F.col("_table") == F.concat_ws(".", "schemaname", "relname")))
    lacking = lacking.withColumn("column_name", F.explode(F.array_distinct(F.transform("_columns", last))))
    place = F.array_position("column_names", F.col("column_name"))
    lacking = lacking.filter((place > 0) & ~F.coalesce(F.array_contains("_leading", place.cast("int")), F.lit(False)))
    found = lacking.groupBy(*scope, "schemaname", "relname", "column_name").agg(
        F.count_distinct("queryid", "usename").alias("statements"), F.sum("calls").alias("calls"), F.sum("total_time").alias("total_ms"),
        F.max("n_live_tup").alias("live_rows"), F.max("total_bytes").alias("total_bytes"))
    order = Window.partitionBy(*scope).orderBy(F.col("total_ms").desc(), "schemaname", "relname", "column_name")
    return found.withColumn("rank", F.row_number().over(order))


# Reference SQL (DuckDB dialect) for the top statements by total time per statement snapshot.
TOP_STATEMENTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM statement_polls),
t AS (SELECT *, sum(total_time) OVER (PARTITION BY host, snapshot_ts) AS all_time FROM e),
r AS (SELECT host, snapshot_ts, queryid, datname, usename, left(query, 50) AS short_query, calls, rows,
             CAST(round(CAST(total_time AS DECIMAL(38, 10)), 2) AS DOUBLE) AS total_ms,
             CASE WHEN calls <> 0 THEN CAST(round(CAST(total_time / calls AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS mean_ms,
             CAST(round(CAST(100 * total_time / all_time AS DECIMAL(38, 10)), 2) AS DOUBLE) AS pct FROM t),
k AS (SELECT *, row_number() OVER (PARTITION BY host, snapshot_ts
                                   ORDER BY total_ms DESC NULLS LAST, queryid ASC NULLS FIRST,
                                            datname ASC NULLS FIRST, usename ASC NULLS FIRST) AS rank FROM r)
SELECT host, snapshot_ts, queryid, datname, usename, short_query, calls, rows, total_ms, mean_ms, pct,
       CAST(rank AS INTEGER) AS rank FROM k WHERE rank <= 20
"""


# Reference SQL (DuckDB dialect) for per-interval statement deltas.
STATEMENT_DELTAS_SQL = """
WITH e AS (SELECT DISTINCT * FROM statement_polls),
l AS (SELECT host, queryid, datname, usename, snapshot_ts, calls, total_time,
             lag(snapshot_ts) OVER w AS prev_ts, lag(calls) OVER w AS pc, lag(total_time) OVER w AS pt,
             row_number() OVER w AS n
      FROM e WINDOW w AS (PARTITION BY host, queryid, datname, usename ORDER BY snapshot_ts)),
x AS (SELECT *, coalesce(calls < pc, false) OR coalesce(total_time < pt, false) AS reset FROM l WHERE n > 1),
d AS (SELECT *, CASE WHEN reset THEN calls ELSE calls - pc END AS calls_delta,
             CASE WHEN reset THEN total_time ELSE total_time - pt END AS time_delta FROM x)
SELECT host, queryid, datname, usename, snapshot_ts, prev_ts, calls_delta, time_delta,
       CASE WHEN calls_delta <> 0 THEN time_delta / calls_delta END AS mean_ms, reset
FROM d
"""


# Reference SQL (DuckDB dialect) for the mean statement time per statement snapshot.
MEAN_STATEMENT_TIME_SQL = """
WITH e AS (SELECT DISTINCT * FROM statement_polls)
SELECT host, snapshot_ts,
       CASE WHEN sum(calls) <> 0
            THEN CAST(round(CAST(sum(total_time) / sum(calls) AS DECIMAL(38, 10)), 3) AS DECIMAL(18, 3)) END AS mean_ms
FROM e GROUP BY host, snapshot_ts
"""


# Reference SQL (DuckDB dialect) for statements that dirtied shared blocks, by blocks dirtied.
STATEMENTS_BY_IO_SQL = """
WITH e AS (SELECT DISTINCT * FROM statement_polls WHERE shared_blks_dirtied > 0)
SELECT host, snapshot_ts, queryid, datname, usename, query, CAST(shared_blks_dirtied AS DOUBLE) AS value,
       CAST(row_number() OVER (PARTITION BY host, snapshot_ts
                               ORDER BY shared_blks_dirtied DESC, queryid ASC NULLS FIRST,
                                        datname ASC NULLS FIRST, usename ASC NULLS FIRST) AS INTEGER) AS rank
FROM e
"""


# Reference SQL (DuckDB dialect) for mean statement times before and after a time.
STATEMENT_REGRESSIONS_SQL = f"""
WITH d AS ({STATEMENT_DELTAS_SQL}),
i AS (SELECT *, prev_ts >= TIMESTAMP '2024-03-10' AS recent FROM d WHERE prev_ts >= TIMESTAMP '2024-03-10' OR snapshot_ts <= TIMESTAMP '2024-03-10'),
q AS (SELECT host, queryid, datname, usename, arg_max(query, snapshot_ts) AS query FROM statement_polls GROUP BY ALL),
g AS (SELECT host, queryid, datname, usename, coalesce(sum(calls_delta) FILTER (WHERE recent), 0) AS recent_calls,
             sum(time_delta) FILTER (WHERE recent) / nullif(sum(calls_delta) FILTER (WHERE recent), 0) AS recent_ms,
             coalesce(sum(calls_delta) FILTER (WHERE NOT recent), 0) AS baseline_calls,
             sum(time_delta) FILTER (WHERE NOT recent) / nullif(sum(calls_delta) FILTER (WHERE NOT recent), 0) AS baseline_ms
      FROM i GROUP BY host, queryid, datname, usename)
SELECT g.*, q.query, recent_ms / nullif(baseline_ms, 0) AS ratio FROM g JOIN q USING (host, queryid, datname, usename)
"""
