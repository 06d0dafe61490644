"""Table utilities and the JDBC reader's option handling."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dbfleet.sources import jdbc, tables


def test_series_and_update(spark):
    s = tables.series_source(spark, 1, 5)
    assert [r.n for r in s.orderBy("n").collect()] == [1, 2, 3, 4, 5]
    df = spark.createDataFrame([(1, "a"), (2, None), (None, "c")], "k long, v string")
    out = tables.update_where(df, F.col("k") > 1, {"v": F.lit("z")}).collect()
    assert sorted(map(tuple, out), key=str) == sorted([(1, "a"), (2, "z"), (None, "c")], key=str)


def test_delimited_report(spark, tmp_path):
    p = tmp_path / "report.txt"
    p.write_text(" host-a | 12 | x \n\n  \nhost-b|oops|\n")
    schema = StructType([StructField("host", StringType()), StructField("n", LongType()),
                         StructField("note", StringType())])
    rows = sorted(map(tuple, tables.delimited_report_scan(spark, str(p), schema).collect()))
    assert rows == [("host-a", 12, "x"), ("host-b", None, None)]


def test_partitioned_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        jdbc.foreign_table_scan(spark, "jdbc:h2:mem:app", "t", partition_column="id")


def test_materialize_refresh(spark, tmp_path):
    target = str(tmp_path / "mv")
    assert tables.materialize_refresh(spark.range(3), target).count() == 3
    assert tables.materialize_refresh(spark.range(5), target).count() == 5


def test_append_with_defaults(spark):
    target = spark.createDataFrame([(1, "a", "md5", "x"), (7, "b", "trust", None)],
                                   "rule_id long, user_name string, method string, note string")
    # user_name given (one explicit NULL), method defaulted, note omitted without a default
    rows = spark.createDataFrame([("z", 30), (None, 10), ("y", 20)], "user_name string, seq int")
    out = tables.append_with_defaults(target, rows, {"method": F.lit("md5")}, "rule_id", ["seq"])
    assert out.columns == target.columns
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in target.schema]
    got = sorted((tuple(r) for r in out.collect()), key=str)
    assert got == sorted([(8, None, "md5", None), (9, "y", "md5", None), (10, "z", "md5", None)], key=str)
    plain = tables.append_with_defaults(target, rows.drop("seq"))
    assert sorted((tuple(r) for r in plain.collect()), key=str) == sorted([
        (None, None, None, None), (None, "y", None, None), (None, "z", None, None)], key=str)
