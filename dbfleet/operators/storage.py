"""Storage, table and index health reports over relation catalog snapshots.

Input ``relations`` is the ``relation_polls`` table: one row per relation of every
database at every catalog snapshot.  Every report works per database snapshot
(``host, snapshot_ts, datname``); object ids repeat across hosts and databases, so the
scope is part of every join, window and aggregate.  Top-n limits are per scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbfleet.functions.scalars import (
    is_user_schema, qualified_name, relation_option, size_pretty,
)
from dbfleet.sources.fleet import DATABASE, INSTANCE, drop_copies


def user_tables(relations: DataFrame, with_stats: bool = True) -> DataFrame:
    """Ordinary tables outside system and toast schemas (the server's "user" tables)."""
    cond = (F.col("relkind") == "r") & is_user_schema("schemaname")
    if with_stats:
        cond = cond & F.col("n_live_tup").isNotNull()
    return relations.filter(cond)


def settings_wide(settings: DataFrame, names: list[str]) -> DataFrame:
    """One row per instance snapshot with the named settings as double columns."""
    picked = drop_copies(settings.filter(F.col("name").isin(*names)), "setting_polls", scope=INSTANCE)
    return (picked.groupBy(*INSTANCE)
            .agg(*[F.max(F.when(F.col("name") == n, F.col("setting").try_cast("double"))).alias(n)
                   for n in names]))


def top_per_scope(df: DataFrame, scope: list[str], order: list, n: int | None) -> DataFrame:
    """Rank rows within each scope by ``order`` (which ends in a unique tie-break)."""
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(*scope).orderBy(*order)))
    if n is not None:
        ranked = ranked.filter(F.col("rank") <= n)
    return ranked


def vacuum_pressure(relations: DataFrame, settings: DataFrame, n: int | None = 30,
                    min_dead: int | None = 10000) -> DataFrame:
    """Tables ranked by dead rows relative to their autovacuum trigger level."""
    rows = relations.filter(F.col("n_dead_tup").isNotNull())
    if min_dead is not None:
        rows = rows.filter(F.col("n_dead_tup") > min_dead)
    rows = drop_copies(rows.select(*DATABASE, "oid", "schemaname", "relname", "n_live_tup",
                                   "n_dead_tup", "last_autovacuum"),
                       "relation_polls", scope=INSTANCE)
    conf = settings_wide(settings, ["autovacuum_vacuum_scale_factor", "autovacuum_vacuum_threshold"])
    conf = conf.filter(F.col("autovacuum_vacuum_scale_factor").isNotNull()
                       & F.col("autovacuum_vacuum_threshold").isNotNull())
    scored = rows.join(conf, INSTANCE).withColumn(
        "pressure",
        F.try_divide(F.col("n_dead_tup").cast("double"),
                     F.col("n_live_tup") * F.col("autovacuum_vacuum_scale_factor") + F.col("autovacuum_vacuum_threshold")))
    ranked = top_per_scope(scored, DATABASE, [F.col("pressure").desc_nulls_last(), "oid"], n)
    return ranked.select(
        *DATABASE, "schemaname", "relname", "n_live_tup", "n_dead_tup",
        F.date_format("last_autovacuum", "yyyy-MM-dd HH:mm:ss").alias("last_autovacuum"),
        "pressure", F.col("rank").cast("int"))


def autovacuum_due(relations: DataFrame, settings: DataFrame) -> DataFrame:
    """Autovacuum trigger level per user table; table options override server settings."""
    rows = drop_copies(user_tables(relations, with_stats=True)
                       .select(*DATABASE, "oid", "schemaname", "relname", "reltuples",
                               "reloptions", "n_dead_tup", "last_autovacuum"),
                       "relation_polls", scope=INSTANCE)
    conf = settings_wide(settings, ["autovacuum_vacuum_scale_factor", "autovacuum_vacuum_threshold"])
    joined = rows.join(conf, INSTANCE, "left")
    thr = F.coalesce(relation_option("reloptions", "autovacuum_vacuum_threshold").try_cast("double"),
                     F.col("autovacuum_vacuum_threshold"))
    sf = F.coalesce(relation_option("reloptions", "autovacuum_vacuum_scale_factor").try_cast("double"),
                    F.col("autovacuum_vacuum_scale_factor"))
    limit = thr + sf * F.col("reltuples")
    return (joined.withColumn("vacuum_limit", limit)
            .select(*DATABASE, "schemaname", "relname", "reltuples", "n_dead_tup", "vacuum_limit",
                    F.when(F.col("n_dead_tup") > F.col("vacuum_limit"), F.lit("*"))
                     .otherwise(F.lit("")).alias("due"),
                    F.date_format("last_autovacuum", "yyyy-MM-dd HH:mm").alias("last_autovacuum")))


def largest_relations(relations: DataFrame, n: int | None = 30,
                      min_bytes: int | None = 100_000_000) -> DataFrame:
    """Largest non-index relations outside system schemas, with readable sizes."""
    rows = relations.filter((F.col("relkind") != "i") & is_user_schema("schemaname"))
    if min_bytes is not None:
        rows = rows.filter(F.col("total_bytes") > min_bytes)
    rows = drop_copies(rows.select(*DATABASE, "oid", "schemaname", "relname", "total_bytes"),
                       "relation_polls", scope=DATABASE)
    ranked = top_per_scope(rows, DATABASE, [F.col("total_bytes").desc(), "oid"], n)
    return ranked.select(
        *DATABASE, F.col("schemaname").alias("schema_name"), F.col("relname").alias("table_name"),
        qualified_name("schemaname", "relname").alias("qualified_name"),
        F.col("total_bytes").alias("table_size"), size_pretty("total_bytes").alias("size_pretty"),
        F.col("rank").cast("int"))


def table_size_breakdown(relations: DataFrame, n: int | None = 10) -> DataFrame:
    """Total size, heap size and the rest (indexes plus toast) of the largest user tables."""
    rows = drop_copies(user_tables(relations, with_stats=False)
                       .select(*DATABASE, "oid", "schemaname", "relname", "total_bytes", "heap_bytes"),
                       "relation_polls", scope=DATABASE)
    ranked = top_per_scope(rows, DATABASE, [F.col("total_bytes").desc(), "oid"], n)
    return ranked.select(
        *DATABASE, "schemaname", "relname", "total_bytes", "heap_bytes",
        (F.col("total_bytes") - F.col("heap_bytes")).alias("other_bytes"),
        size_pretty("total_bytes").alias("total_pretty"), F.col("rank").cast("int"))


def schema_sizes(relations: DataFrame) -> DataFrame:
    """Heap bytes of tables summed per schema."""
    rows = drop_copies(relations.filter(F.col("relkind") == "r")
                       .select(*DATABASE, "oid", "schemaname", "heap_bytes"),
                       "relation_polls", scope=DATABASE)
    return (rows.groupBy(*DATABASE, "schemaname").agg(F.sum("heap_bytes").alias("heap_bytes"))
            .withColumn("size_pretty", size_pretty("heap_bytes")))


def duplicate_indexes(relations: DataFrame) -> DataFrame:
    """Groups of indexes on one table with equal key columns, operator classes and method."""
    rows = drop_copies(relations.filter(F.col("relkind") == "i")
                       .select(*DATABASE, "oid", "relname", "indrelid", "indkey", "indclass",
                               "amname", "total_bytes"),
                       "relation_polls", scope=DATABASE)
    groups = (rows.groupBy(*DATABASE, "indrelid", "indkey", "indclass", "amname")
              .agg(F.sort_array(F.collect_list("relname")).alias("index_names"),
                   F.count(F.lit(1)).cast("int").alias("n"),
                   F.sum("total_bytes").alias("total_bytes")))
    return groups.filter(F.col("n") > 1).select(
        *DATABASE, "indrelid", "amname", "index_names", "n", "total_bytes")


def index_cache_ratio(relations: DataFrame) -> DataFrame:
    """Index blocks read and hit, and (hit - read) / hit, per database snapshot."""
    rows = drop_copies(relations.filter((F.col("relkind") == "i") & is_user_schema("schemaname"))
                       .select(*DATABASE, "oid", "idx_blks_read", "idx_blks_hit"),
                       "relation_polls", scope=DATABASE)
    agg = rows.groupBy(*DATABASE).agg(F.sum("idx_blks_read").alias("idx_blks_read"),
                                      F.sum("idx_blks_hit").alias("idx_blks_hit"))
    return agg.withColumn(
        "ratio",
        F.try_divide((F.col("idx_blks_hit") - F.col("idx_blks_read")).cast("double"),
                     F.nullif(F.col("idx_blks_hit"), F.lit(0)).cast("double")))


def dead_tuple_total(relations: DataFrame) -> DataFrame:
    """Dead rows of user tables summed per database snapshot (0 when it has none)."""
    rows = drop_copies(relations.select(*DATABASE, "oid", "relkind", "schemaname", "n_dead_tup"),
                       "relation_polls", scope=DATABASE)
    is_user = (F.col("relkind") == "r") & is_user_schema("schemaname")
    return rows.groupBy(*DATABASE).agg(
        F.coalesce(F.sum(F.when(is_user, F.col("n_dead_tup"))), F.lit(0)).cast("long").alias("dead_rows"),
        F.count_if(is_user).cast("long").alias("tables"))


def index_columns(relations: DataFrame) -> DataFrame:
    """Column names of each index of ordinary tables, in key order."""
    idx = drop_copies(relations.filter(F.col("relkind") == "i")
                      .select(*DATABASE, "oid", "relname", "indrelid", "indkey"),
                      "relation_polls", scope=DATABASE)
    tables = drop_copies(relations.filter((F.col("relkind") == "r") & ~F.col("relname").like("pg_%"))
                         .select(*DATABASE, "oid", "relname", "column_names"),
                         "relation_polls", scope=DATABASE)
    t = tables.select(*DATABASE, F.col("oid").alias("indrelid"),
                      F.col("relname").alias("table_name"), "column_names")
    joined = idx.join(t, DATABASE + ["indrelid"])
    names = F.transform(
        F.filter(F.coalesce(F.col("indkey"), F.array().cast("array<int>")),
                 lambda k: (k > 0) & (k <= F.size(F.col("column_names")))),
        lambda k: F.element_at(F.col("column_names"), k))
    return joined.select(*DATABASE, "table_name", F.col("relname").alias("index_name"),
                         F.array_join(names, ",").alias("columns"))


def index_usage_pct(relations: DataFrame) -> DataFrame:
    """Share of index scans among all scans, as a whole percentage."""
    rows = drop_copies(user_tables(relations)
                       .select(*DATABASE, "oid", "schemaname", "relname", "seq_scan", "idx_scan",
                               "n_live_tup"),
                       "relation_polls")
    total = F.col("seq_scan") + F.col("idx_scan")
    pct = F.when(F.col("idx_scan").isNotNull() & (total != 0),
                 F.expr("(100 * idx_scan) div (seq_scan + idx_scan)"))
    return rows.select(*DATABASE, "schemaname", "relname", pct.cast("long").alias("pct"), "n_live_tup")


def maintenance_status(relations: DataFrame) -> DataFrame:
    """Last manual and automatic vacuum and analyze of every user table."""
    times = ["last_vacuum", "last_autovacuum", "last_analyze", "last_autoanalyze"]
    rows = drop_copies(user_tables(relations)
                       .select(*DATABASE, "oid", "schemaname", "relname", *times, "n_dead_tup"),
                       "relation_polls")
    return rows.select(*DATABASE, "schemaname", "relname", *times,
                       F.greatest(*[F.col(t) for t in times]).alias("last_maintained"), "n_dead_tup")


def missing_index_candidates(relations: DataFrame, schema: str = "public",
                             min_bytes: int = 80000) -> DataFrame:
    """Tables above a size that are scanned sequentially more often than by index."""
    rows = drop_copies(relations.filter((F.col("relkind") == "r") & (F.col("schemaname") == schema)
                                        & (F.col("heap_bytes") > min_bytes)
                                        & F.col("n_live_tup").isNotNull())
                       .select(*DATABASE, "oid", "relname", "heap_bytes", "seq_scan", "idx_scan"),
                       "relation_polls")
    excess = F.col("seq_scan") - F.col("idx_scan")
    return rows.select(*DATABASE, "relname", "heap_bytes", excess.alias("excess"),
                       F.when(excess > 0, F.lit("Missing Index?")).otherwise(F.lit("OK")).alias("verdict"))


def seq_scan_report(relations: DataFrame, n: int | None = 5) -> DataFrame:
    """User tables read sequentially, fewest scans first, with rows read per scan."""
    rows = drop_copies(user_tables(relations, with_stats=False).filter(F.col("seq_tup_read") > 0)
                       .select(*DATABASE, "oid", "schemaname", "relname", "seq_scan", "seq_tup_read"),
                       "relation_polls", scope=DATABASE)
    ranked = top_per_scope(rows, DATABASE,
                           [F.col("seq_scan").asc_nulls_last(), F.col("seq_tup_read").desc(), "oid"], n)
    return ranked.select(
        *DATABASE, "schemaname", "relname", "seq_scan", "seq_tup_read",
        F.when(F.col("seq_scan") != 0, F.expr("seq_tup_read div seq_scan")).cast("long")
         .alias("rows_per_scan"),
        F.col("rank").cast("int"))


def unused_indexes(relations: DataFrame) -> DataFrame:
    """Indexes never scanned, with their table and size."""
    idx = drop_copies(relations.filter((F.col("relkind") == "i") & (F.col("idx_scan") == 0))
                      .select(*DATABASE, "oid", "schemaname", "relname", "indrelid", "total_bytes"),
                      "relation_polls", scope=DATABASE)
    tables = drop_copies(relations.select(*DATABASE, "oid", "relname"), "relation_polls",
                         scope=DATABASE)
    t = tables.select(*DATABASE, F.col("oid").alias("indrelid"), F.col("relname").alias("table_name"))
    return idx.join(t, DATABASE + ["indrelid"], "left").select(
        *DATABASE, "schemaname", F.col("relname").alias("index_name"), "table_name",
        F.col("total_bytes").alias("index_bytes"))


def write_activity(relations: DataFrame, n: int | None = 50) -> DataFrame:
    """User tables by write volume, with the heap-only update rate and fill factor."""
    rows = drop_copies(user_tables(relations)
                       .select(*DATABASE, "oid", "schemaname", "relname", "n_tup_ins", "n_tup_upd",
                               "n_tup_hot_upd", "n_tup_del", "reloptions"),
                       "relation_polls", scope=DATABASE)
    z = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("n_tup_ins", "n_tup_upd", "n_tup_hot_upd", "n_tup_del")}
    writes = z["n_tup_ins"] + 2 * z["n_tup_upd"] - z["n_tup_hot_upd"] + z["n_tup_del"]
    d = F.when(z["n_tup_upd"] > 0, z["n_tup_upd"]).otherwise(F.lit(1))
    fill = F.regexp_extract(relation_option("reloptions", "fillfactor"), r"^(\d+)", 1)
    scored = rows.select(
        *DATABASE, "oid", "schemaname", "relname", writes.cast("long").alias("writes"),
        F.round(z["n_tup_hot_upd"] * 100.0 / d, 2).alias("hot_rate"),
        F.when(fill != "", fill.try_cast("int")).alias("fillfactor"))
    ranked = top_per_scope(scored, DATABASE, [F.col("writes").desc(), "oid"], n)
    return ranked.select(*DATABASE, "schemaname", "relname", "writes", "hot_rate", "fillfactor",
                         F.col("rank").cast("int"))


def grantable_objects(relations: DataFrame) -> DataFrame:
    """Tables and views that may be granted, with the privilege list of each kind."""
    schema = F.col("schemaname")
    cond = (F.col("relkind").isin("r", "v") & ~F.col("relname").like("pg_%")
            & ~schema.isin("information_schema", "pg_catalog", "admin_schema", "sox")
            & ~schema.like("pg_toast%") & ~schema.like("sys%") & ~schema.like("%timescaledb%"))
    rows = drop_copies(relations.filter(cond).select(*DATABASE, "oid", "schemaname", "relname", "relkind"),
                       "relation_polls")
    is_table = F.col("relkind") == "r"
    return rows.select(
        *DATABASE, F.col("schemaname").alias("schema_name"), F.col("relname").alias("object_name"),
        F.when(is_table, F.lit("TABLE")).otherwise(F.lit("VIEW")).alias("object_type"),
        F.when(is_table, F.lit("SELECT,INSERT,UPDATE,DELETE")).otherwise(F.lit("SELECT,INSERT"))
         .alias("privileges"))


def partition_tree(relations: DataFrame) -> DataFrame:
    """Every partitioned table's tree: the root and all descendants with level and size."""
    from dbfleet.operators.graph import reachability

    rel = drop_copies(relations.select(*DATABASE, "oid", "relname", "relkind", "relispartition",
                                       "parent_oid", "total_bytes"), "relation_polls")
    roots = rel.filter((F.col("relkind") == "p") & ~F.col("relispartition"))
    edges = rel.filter(F.col("relispartition") & F.col("parent_oid").isNotNull()).select(
        *DATABASE, F.col("parent_oid").alias("src"), F.col("oid").alias("dst"))
    reached = reachability(edges, DATABASE, starts=roots.select(*DATABASE, F.col("oid").alias("src")))
    members = reached.select(*DATABASE, F.col("src").alias("root_oid"), F.col("dst").alias("oid"),
                             F.col("depth").alias("level")).unionByName(
        roots.select(*DATABASE, F.col("oid").alias("root_oid"), "oid", F.lit(0).alias("level")))
    # a relation belongs to one tree: the nearest root wins should two trees ever share it
    w = Window.partitionBy(*DATABASE, "oid").orderBy("level", "root_oid")
    members = members.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    names = roots.select(*DATABASE, F.col("oid").alias("root_oid"), F.col("relname").alias("root_name"))
    return (members.join(names, [*DATABASE, "root_oid"])
            .join(rel.select(*DATABASE, "oid", "relname", "relkind", "total_bytes"), [*DATABASE, "oid"])
            .select(*DATABASE, "root_name", "oid", "relname", "relkind", F.col("level").cast("int"),
                    "total_bytes"))


# Reference SQL (DuckDB dialect) for the per-database dead-row totals.
DEAD_TUPLE_TOTAL_SQL = """
WITH r AS (SELECT DISTINCT host, snapshot_ts, datname, oid, relkind, schemaname, n_dead_tup FROM relation_polls),
u AS (SELECT *, relkind = 'r' AND schemaname NOT IN ('pg_catalog', 'information_schema')
                AND NOT starts_with(schemaname, 'pg_toast') AS is_user FROM r)
SELECT host, snapshot_ts, datname,
       CAST(coalesce(sum(n_dead_tup) FILTER (WHERE is_user), 0) AS BIGINT) AS dead_rows,
       count(*) FILTER (WHERE is_user) AS tables
FROM u GROUP BY host, snapshot_ts, datname
"""


# Reference SQL (DuckDB dialect) for the top tables by vacuum pressure per database snapshot.
VACUUM_PRESSURE_SQL = """
WITH r AS (SELECT DISTINCT * FROM relation_polls),
s AS (SELECT host, snapshot_ts,
             max(CASE WHEN name = 'autovacuum_vacuum_scale_factor' THEN TRY_CAST(setting AS DOUBLE) END) AS sf,
             max(CASE WHEN name = 'autovacuum_vacuum_threshold' THEN TRY_CAST(setting AS DOUBLE) END) AS thr
      FROM setting_polls GROUP BY host, snapshot_ts),
p AS (SELECT r.*, r.n_dead_tup / (r.n_live_tup * s.sf + s.thr) AS pressure
      FROM r JOIN s ON r.host = s.host AND r.snapshot_ts = s.snapshot_ts
      WHERE r.n_dead_tup IS NOT NULL AND r.n_dead_tup > 10000 AND s.sf IS NOT NULL AND s.thr IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY host, snapshot_ts, datname
                                   ORDER BY pressure DESC NULLS LAST, oid ASC NULLS FIRST) AS rank FROM p)
SELECT host, snapshot_ts, datname, schemaname, relname, n_live_tup, n_dead_tup,
       strftime(last_autovacuum, '%Y-%m-%d %H:%M:%S') AS last_autovacuum, pressure, CAST(rank AS INTEGER) AS rank
FROM k WHERE rank <= 30
"""


# Reference SQL (DuckDB dialect) for the largest
# non-index relations per database snapshot.
LARGEST_RELATIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM relation_polls),
f AS (SELECT * FROM r WHERE relkind <> 'i' AND schemaname NOT IN ('pg_catalog', 'information_schema')
      AND NOT starts_with(schemaname, 'pg_toast') AND total_bytes > 100000000),
k AS (SELECT *, row_number() OVER (PARTITION BY host, snapshot_ts, datname
                                   ORDER BY total_bytes DESC, oid ASC NULLS FIRST) AS rank FROM f)
SELECT host, snapshot_ts, datname, schemaname AS schema_name, relname AS table_name,
       CASE WHEN regexp_full_match(schemaname, '[a-z_][a-z0-9_]*') THEN schemaname
            ELSE '"' || replace(schemaname, '"', '""') || '"' END
       || '.' ||
       CASE WHEN regexp_full_match(relname, '[a-z_][a-z0-9_]*') THEN relname
            ELSE '"' || replace(relname, '"', '""') || '"' END AS qualified_name,
       total_bytes AS table_size,
       CASE WHEN total_bytes IS NULL THEN NULL
            WHEN round(total_bytes) < 10240 THEN CAST(round(total_bytes) AS BIGINT) || ' bytes'
            WHEN round(total_bytes / 1024) < 10240 THEN CAST(round(total_bytes / 1024) AS BIGINT) || ' kB'
            WHEN round(total_bytes / 1048576) < 10240 THEN CAST(round(total_bytes / 1048576) AS BIGINT) || ' MB'
            WHEN round(total_bytes / 1073741824) < 10240 THEN CAST(round(total_bytes / 1073741824) AS BIGINT) || ' GB'
            ELSE CAST(round(total_bytes / 1099511627776) AS BIGINT) || ' TB' END AS size_pretty,
       CAST(rank AS INTEGER) AS rank
FROM k WHERE rank <= 30
"""


# Reference SQL (DuckDB dialect) for autovacuum trigger levels of user tables.
AUTOVACUUM_DUE_SQL = """
WITH r AS (SELECT DISTINCT * FROM relation_polls),
s AS (SELECT host, snapshot_ts,
             max(CASE WHEN name = 'autovacuum_vacuum_threshold' THEN TRY_CAST(setting AS DOUBLE) END) AS thr,
             max(CASE WHEN name = 'autovacuum_vacuum_scale_factor' THEN TRY_CAST(setting AS DOUBLE) END) AS sf
      FROM setting_polls GROUP BY host, snapshot_ts),
t AS (SELECT r.*,
             list_filter(r.reloptions, lambda o: starts_with(o, 'autovacuum_vacuum_threshold='))[1] AS o_thr,
             list_filter(r.reloptions, lambda o: starts_with(o, 'autovacuum_vacuum_scale_factor='))[1] AS o_sf,
             s.thr AS s_thr, s.sf AS s_sf
      FROM r LEFT JOIN s ON r.host = s.host AND r.snapshot_ts = s.snapshot_ts
      WHERE r.relkind = 'r' AND r.schemaname NOT IN ('pg_catalog', 'information_schema')
        AND NOT starts_with(r.schemaname, 'pg_toast') AND r.n_live_tup IS NOT NULL),
v AS (SELECT *,
             CASE WHEN o_thr IS NOT NULL THEN TRY_CAST(substr(o_thr, 29) AS DOUBLE) ELSE s_thr END
             + CASE WHEN o_sf IS NOT NULL THEN TRY_CAST(substr(o_sf, 32) AS DOUBLE) ELSE s_sf END * reltuples
             AS vacuum_limit
      FROM t)
SELECT host, snapshot_ts, datname, schemaname, relname, reltuples, n_dead_tup, vacuum_limit,
       CASE WHEN n_dead_tup > vacuum_limit THEN '*' ELSE '' END AS due,
       strftime(last_autovacuum, '%Y-%m-%d %H:%M') AS last_autovacuum
FROM v
"""


# Reference SQL (DuckDB dialect) for groups of duplicate indexes.
DUPLICATE_INDEXES_SQL = """
WITH r AS (SELECT DISTINCT * FROM relation_polls WHERE relkind = 'i')
SELECT host, snapshot_ts, datname, indrelid, amname, list_sort(list(relname)) AS index_names,
       CAST(count(*) AS INTEGER) AS n, CAST(sum(total_bytes) AS BIGINT) AS total_bytes
FROM r GROUP BY host, snapshot_ts, datname, indrelid, indkey, indclass, amname
HAVING count(*) > 1
"""


# Reference SQL (DuckDB dialect) for the ten largest user tables per database snapshot.
TABLE_SIZE_BREAKDOWN_SQL = """
WITH r AS (SELECT DISTINCT * FROM relation_polls WHERE relkind = 'r' AND schemaname NOT IN ('pg_catalog', 'information_schema') AND NOT starts_with(schemaname, 'pg_toast')),
k AS (SELECT *, row_number() OVER (PARTITION BY host, snapshot_ts, datname
                                   ORDER BY total_bytes DESC NULLS LAST, oid ASC NULLS FIRST) AS rank FROM r)
SELECT host, snapshot_ts, datname, schemaname, relname, total_bytes, heap_bytes, total_bytes - heap_bytes AS other_bytes,
       CASE WHEN total_bytes IS NULL THEN NULL
  WHEN round(total_bytes) < 10240 THEN CAST(round(total_bytes) AS BIGINT) || ' bytes'
  WHEN round(total_bytes / 1024) < 10240 THEN CAST(round(total_bytes / 1024) AS BIGINT) || ' kB'
  WHEN round(total_bytes / 1048576) < 10240 THEN CAST(round(total_bytes / 1048576) AS BIGINT) || ' MB'
  WHEN round(total_bytes / 1073741824) < 10240 THEN CAST(round(total_bytes / 1073741824) AS BIGINT) || ' GB'
  ELSE CAST(round(total_bytes / 1099511627776) AS BIGINT) || ' TB' END AS total_pretty, CAST(rank AS INTEGER) AS rank
FROM k WHERE rank <= 10
"""


# Reference SQL (DuckDB dialect) for heap bytes per schema.
SCHEMA_SIZES_SQL = """
WITH r AS (SELECT DISTINCT * FROM relation_polls WHERE relkind = 'r'),
g AS (SELECT host, snapshot_ts, datname, schemaname, CAST(sum(heap_bytes) AS BIGINT) AS heap_bytes
      FROM r GROUP BY host, snapshot_ts, datname, schemaname)
SELECT host, snapshot_ts, datname, schemaname, heap_bytes, CASE WHEN heap_bytes IS NULL THEN NULL
  WHEN round(heap_bytes) < 10240 THEN CAST(round(heap_bytes) AS BIGINT) || ' bytes'
  WHEN round(heap_bytes / 1024) < 10240 THEN CAST(round(heap_bytes / 1024) AS BIGINT) || ' kB'
  WHEN round(heap_bytes / 1048576) < 10240 THEN CAST(round(heap_bytes / 1048576) AS BIGINT) || ' MB'
  WHEN round(heap_bytes / 1073741824) < 10240 THEN CAST(round(heap_bytes / 1073741824) AS BIGINT) || ' GB'
  ELSE CAST(round(heap_bytes / 1099511627776) AS BIGINT) || ' TB' END AS size_pretty FROM g
"""


# Reference SQL (DuckDB dialect) for indexes never scanned.
UNUSED_INDEXES_SQL = """
WITH r AS (SELECT DISTINCT * FROM relation_polls)
SELECT i.host, i.snapshot_ts, i.datname, i.schemaname, i.relname AS index_name, t.relname AS table_name,
       i.total_bytes AS index_bytes
FROM r i LEFT JOIN r t
  ON t.host = i.host AND t.snapshot_ts = i.snapshot_ts AND t.datname = i.datname AND t.oid = i.indrelid
WHERE i.relkind = 'i' AND i.idx_scan = 0
"""


# Reference SQL (DuckDB dialect) for the index share of scans per user table.
INDEX_USAGE_PCT_SQL = """
WITH r AS (SELECT DISTINCT * FROM relation_polls WHERE relkind = 'r' AND schemaname NOT IN ('pg_catalog', 'information_schema') AND NOT starts_with(schemaname, 'pg_toast') AND n_live_tup IS NOT NULL)
SELECT host, snapshot_ts, datname, schemaname, relname,
       CASE WHEN idx_scan IS NOT NULL AND seq_scan + idx_scan <> 0
            THEN (100 * idx_scan) // (seq_scan + idx_scan) END AS pct, n_live_tup
FROM r
"""


# Reference SQL (DuckDB dialect) for user tables read sequentially, fewest scans first.
SEQ_SCAN_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM relation_polls WHERE relkind = 'r' AND schemaname NOT IN ('pg_catalog', 'information_schema') AND NOT starts_with(schemaname, 'pg_toast') AND seq_tup_read > 0),
k AS (SELECT *, row_number() OVER (PARTITION BY host, snapshot_ts, datname
                                   ORDER BY seq_scan ASC NULLS LAST, seq_tup_read DESC, oid ASC NULLS FIRST) AS rank
      FROM r)
SELECT host, snapshot_ts, datname, schemaname, relname, seq_scan, seq_tup_read,
       CASE WHEN seq_scan <> 0 THEN seq_tup_read // seq_scan END AS rows_per_scan, CAST(rank AS INTEGER) AS rank
FROM k WHERE rank <= 5
"""


# Reference SQL (DuckDB dialect) for user tables ranked by writes.
WRITE_ACTIVITY_SQL = """
WITH r AS (SELECT DISTINCT * FROM relation_polls WHERE relkind = 'r' AND schemaname NOT IN ('pg_catalog', 'information_schema') AND NOT starts_with(schemaname, 'pg_toast') AND n_live_tup IS NOT NULL),
w AS (SELECT *,
             coalesce(n_tup_ins, 0) + 2 * coalesce(n_tup_upd, 0) - coalesce(n_tup_hot_upd, 0) + coalesce(n_tup_del, 0)
             AS writes,
             CAST(round(CAST(coalesce(n_tup_hot_upd, 0) * 100.0
                             / CASE WHEN coalesce(n_tup_upd, 0) > 0 THEN n_tup_upd ELSE 1 END AS DECIMAL(38, 10)), 2)
                  AS DOUBLE) AS hot_rate,
             TRY_CAST(regexp_extract(list_filter(reloptions, lambda o: starts_with(o, 'fillfactor='))[1],
                                     '^fillfactor=([0-9]+)', 1) AS INTEGER) AS fillfactor
      FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY host, snapshot_ts, datname
                                   ORDER BY writes DESC, oid ASC NULLS FIRST) AS rank FROM w)
SELECT host, snapshot_ts, datname, schemaname, relname, writes, hot_rate, fillfactor, CAST(rank AS INTEGER) AS rank
FROM k WHERE rank <= 50
"""


# Reference SQL (DuckDB dialect) for index block reads and hits per database snapshot.
INDEX_CACHE_RATIO_SQL = """
WITH r AS (SELECT DISTINCT * FROM relation_polls
           WHERE relkind = 'i' AND schemaname NOT IN ('pg_catalog', 'information_schema')
             AND NOT starts_with(schemaname, 'pg_toast'))
SELECT host, snapshot_ts, datname, CAST(sum(idx_blks_read) AS BIGINT) AS idx_blks_read,
       CAST(sum(idx_blks_hit) AS BIGINT) AS idx_blks_hit,
       CASE WHEN sum(idx_blks_hit) <> 0
            THEN CAST(sum(idx_blks_hit) - sum(idx_blks_read) AS DOUBLE) / CAST(sum(idx_blks_hit) AS DOUBLE) END AS ratio
FROM r GROUP BY host, snapshot_ts, datname
"""


# Reference SQL (DuckDB dialect) for index column names in key order.
INDEX_COLUMNS_SQL = """
WITH r AS (SELECT DISTINCT * FROM relation_polls),
t AS (SELECT * FROM r WHERE relkind = 'r' AND relname NOT LIKE 'pg_%'),
i AS (SELECT * FROM r WHERE relkind = 'i')
SELECT i.host, i.snapshot_ts, i.datname, t.relname AS table_name, i.relname AS index_name,
       array_to_string(list_transform(list_filter(coalesce(i.indkey, []),
                                                  lambda a: a > 0 AND a <= len(coalesce(t.column_names, []))),
                                      lambda a: t.column_names[a]), ',') AS columns
FROM i JOIN t ON t.host = i.host AND t.snapshot_ts = i.snapshot_ts AND t.datname = i.datname AND t.oid = i.indrelid
"""


# Reference SQL (DuckDB dialect) for vacuum and analyze times of user tables.
MAINTENANCE_STATUS_SQL = """
WITH r AS (SELECT DISTINCT * FROM relation_polls WHERE relkind = 'r' AND schemaname NOT IN ('pg_catalog', 'information_schema') AND NOT starts_with(schemaname, 'pg_toast') AND n_live_tup IS NOT NULL)
SELECT host, snapshot_ts, datname, schemaname, relname, last_vacuum, last_autovacuum, last_analyze, last_autoanalyze,
       greatest(last_vacuum, last_autovacuum, last_analyze, last_autoanalyze) AS last_maintained, n_dead_tup
FROM r
"""


# Reference SQL (DuckDB dialect) for public tables scanned sequentially more than by index.
MISSING_INDEX_CANDIDATES_SQL = """
WITH r AS (SELECT DISTINCT * FROM relation_polls
           WHERE relkind = 'r' AND schemaname = 'public' AND heap_bytes > 80000 AND n_live_tup IS NOT NULL)
SELECT host, snapshot_ts, datname, relname, heap_bytes, seq_scan - idx_scan AS excess,
       CASE WHEN seq_scan - idx_scan > 0 THEN 'Missing Index?' ELSE 'OK' END AS verdict
FROM r
"""


# Reference SQL (DuckDB dialect) for tables and views that may be granted.
GRANTABLE_OBJECTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM relation_polls
           WHERE relkind IN ('r', 'v') AND relname NOT LIKE 'pg_%'
             AND schemaname NOT IN ('information_schema', 'pg_catalog', 'admin_schema', 'sox')
             AND schemaname NOT LIKE 'pg_toast%' AND schemaname NOT LIKE 'sys%'
             AND schemaname NOT LIKE '%timescaledb%')
SELECT DISTINCT host, snapshot_ts, datname, schemaname AS schema_name, relname AS object_name,
       CASE relkind WHEN 'r' THEN 'TABLE' ELSE 'VIEW' END AS object_type,
       CASE relkind WHEN 'r' THEN 'SELECT,INSERT,UPDATE,DELETE' ELSE 'SELECT,INSERT' END AS privileges
FROM r
"""


# Reference SQL (DuckDB dialect) for partition trees from every root.
PARTITION_TREE_SQL = """
WITH RECURSIVE r AS (SELECT DISTINCT * FROM relation_polls),
tree(host, snapshot_ts, datname, root_name, oid, relname, relkind, level, total_bytes) AS (
  SELECT host, snapshot_ts, datname, relname, oid, relname, relkind, 0, total_bytes
  FROM r WHERE relkind = 'p' AND relispartition = false
  UNION
  SELECT c.host, c.snapshot_ts, c.datname, t.root_name, c.oid, c.relname, c.relkind, t.level + 1, c.total_bytes
  FROM tree t JOIN r c ON c.host = t.host AND c.snapshot_ts = t.snapshot_ts AND c.datname = t.datname
   AND c.parent_oid = t.oid AND c.relispartition = true
  WHERE t.level < 1000)
SELECT host, snapshot_ts, datname, root_name, oid, relname, relkind, CAST(level AS INTEGER) AS level, total_bytes
FROM tree
"""
