"""Reading remote databases over JDBC: tables, whole schemas and query results.

Reads are split into parallel range scans on a numeric or time column when one is given
(``partition_column`` with bounds and a partition count), each fetching rows in batches
of ``fetch_size``; filters and the column list are pushed into the remote query.
Credentials come from the caller's ``properties`` and are never logged by these helpers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FETCH_SIZE = 10_000


def _reader(spark: SparkSession, url: str, properties: dict[str, str] | None, fetch_size: int):
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader


def foreign_table_scan(spark: SparkSession, url: str, table: str, columns: list[str] | None = None,
                       fetch_size: int = FETCH_SIZE, properties: dict[str, str] | None = None,
                       partition_column: str | None = None, lower_bound=None, upper_bound=None,
                       num_partitions: int | None = None) -> DataFrame:
    """The declared columns of a remote table, read in parallel batches."""
    reader = _reader(spark, url, properties, fetch_size).option("dbtable", table)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions)))
    df = reader.load()
    return df.select(*columns) if columns else df


def foreign_query_scan(spark: SparkSession, url: str, query: str, fetch_size: int = FETCH_SIZE,
                       properties: dict[str, str] | None = None) -> DataFrame:
    """The result of a query that runs on the remote server."""
    return _reader(spark, url, properties, fetch_size).option("query", query).load()


def foreign_schema_import(spark: SparkSession, url: str, schema: str, prefix: str = "",
                          fetch_size: int = FETCH_SIZE, properties: dict[str, str] | None = None,
                          register: bool = True) -> dict[str, DataFrame]:
    """Every table of a remote schema as a DataFrame, registered as ``<prefix><table>`` views.

    The table list is read from the remote catalog (one small query); each table is then
    its own lazy JDBC scan.
    """
    names = foreign_query_scan(
        spark, url, f"SELECT table_name FROM information_schema.tables WHERE table_schema = '{schema}'",
        fetch_size, properties).collect()
    out = {}
    for row in names:
        df = foreign_table_scan(spark, url, f'"{schema}"."{row.table_name}"', fetch_size=fetch_size,
                                properties=properties)
        out[prefix + row.table_name] = df
        if register:
            df.createOrReplaceTempView(prefix + row.table_name)
    return out
