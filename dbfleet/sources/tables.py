"""Small table utilities: integer series, conditional updates, appends with defaults,
delimited client reports and stored results that are refreshed in full."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from dbfleet.functions.ids import consecutive_ids


def series_source(spark: SparkSession, start: int, stop: int, name: str = "n") -> DataFrame:
    """Integers from ``start`` to ``stop``, both included, generated in parallel."""
    return spark.range(start, stop + 1).withColumnRenamed("id", name)


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Rewrite columns of the rows where ``condition`` is true; a NULL condition leaves the row alone."""
    hit = F.coalesce(condition, F.lit(False))
    return df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
                       for c in df.columns])


def append_with_defaults(target: DataFrame, rows: DataFrame, defaults: dict[str, Column] | None = None,
                         id_col: str | None = None, order: list | None = None) -> DataFrame:
    """The rows to append to ``target``, shaped like it.

    Columns present in ``rows`` keep their values, explicit NULLs included; omitted
    columns take ``defaults`` or NULL.  ``id_col``, when given, continues after the
    target's largest id in the order of ``order`` (columns of ``rows``, unique), numbered
    across partitions without a single-task window.
    """
    defaults = defaults or {}
    if id_col:
        top = target.agg(F.max(id_col)).first()[0] or 0
        rows = consecutive_ids(rows, order or rows.columns, "_appended", start=1)
    cols = []
    for f in target.schema.fields:
        if f.name == id_col:
            c = F.lit(top) + F.col("_appended")
        elif f.name in rows.columns:
            c = F.col(f.name)
        else:
            c = defaults.get(f.name, F.lit(None))
        cols.append(c.cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def delimited_report_scan(spark: SparkSession, path: str, schema: StructType, sep: str = "|") -> DataFrame:
    """Typed rows of a client's delimited text output: cells trimmed, blank lines skipped."""
    lines = spark.read.text(path).filter(F.trim("value") != "")
    parts = F.split(F.col("value"), "\\" + sep if len(sep) == 1 else sep, -1)
    cols = []
    for i, f in enumerate(schema.fields):
        cell = F.nullif(F.trim(F.element_at(parts, i + 1)), F.lit(""))
        cols.append((cell if isinstance(f.dataType, StringType) else cell.try_cast(f.dataType)).alias(f.name))
    return lines.select(*cols)


def materialize_refresh(df: DataFrame, target: str) -> DataFrame:
    """Store a result in full at ``target`` (replacing the previous one) and read it back.

    The stored copy stays as it is until the next refresh, like a materialized view.
    """
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)
