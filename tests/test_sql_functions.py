"""The SQL functions give the same values as the column functions they mirror."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dbfleet.functions import scalars
from dbfleet.functions import sql as fsql
from dbfleet.operators import privacy
from dbfleet.plans import access as access_jobs

from .conftest import data_root


def test_scalar_functions_match_columns(spark):
    fsql.register_scalar_functions(spark)
    sizes = [None, 0, 1, 10239, 10240, 10485760, -20000, 5 * (1 << 40), (1 << 62)]
    df = spark.createDataFrame([(s,) for s in sizes], "b long")
    got = df.selectExpr("fleet_size_pretty(b) AS s").collect()
    want = df.select(scalars.size_pretty("b").alias("s")).collect()
    assert got == want
    assert [r.s for r in got[3:6]] == ["10239 bytes", "10 kB", "10 MB"]
    # made-up user names for the masking check
    names = spark.createDataFrame([("u1",), ("alice",), (None,), ("é",)], "v string")
    got = names.selectExpr("fleet_mask_partial(v, 2, '******', 2) AS m").collect()
    assert got == names.select(privacy.mask_partial("v").alias("m")).collect()
    assert got[0].m == "u1******u1"
    x = spark.createDataFrame([(5, 10), (4294967290, 5), (1, 100)], "xid long, cur long")
    assert x.selectExpr("fleet_xid_age(xid, cur) AS a").collect() == \
        x.select(scalars.xid_age("xid", "cur").alias("a")).collect()
    opts = spark.createDataFrame([(["fillfactor=70", "fillfactor=80"],), (None,), ([],)], "o array<string>")
    assert opts.selectExpr("fleet_relation_option(o, 'fillfactor') AS v").collect() == \
        opts.select(scalars.relation_option("o", "fillfactor").alias("v")).collect()
    pw = spark.createDataFrame([("pw1", "alice")], "p string, u string")
    assert pw.selectExpr("fleet_password_digest(p, u) AS d").first().d == "md5f360b994561e345efc244bcf9a96111d"
    assert pw.selectExpr("fleet_sha256_text(p) AS d").first().d == \
        pw.select(scalars.sha256_text("p").alias("d")).first().d


def test_table_functions(spark):
    root = data_root("odd")
    access_jobs.register_sql_surface(spark, root)
    direct = access_jobs.role_privileges(spark, root)
    assert spark.sql("SELECT * FROM fleet_role_privileges(NULL)").count() == direct.count()
    some = direct.select("role").first()
    if some is not None:
        n = spark.sql(f"SELECT * FROM fleet_role_privileges('{some.role}')").count()
        assert n == direct.filter(F.col("role") == some.role).count()
    out = access_jobs.sql_function_surface(spark, root)
    assert out.count() == spark.read.parquet(f"{root}/relation_polls.parquet").count()


def test_value_formats(spark):
    df = spark.createDataFrame([(1234567.6, dt.datetime(2024, 3, 4, 5, 6, 7))], "n double, t timestamp_ntz")
    r = df.select(scalars.format_count("n").alias("c"), scalars.format_ts("t").alias("s"),
                  scalars.format_ts("t", "yyyy-MM-dd HH:mm").alias("m"),
                  scalars.format_ts("t", "yyyyMMdd_HHmmss").alias("f")).first()
    assert r.c == "     1,234,568" and len(r.c) == 14
    assert (r.s, r.m, r.f) == ("2024-03-04 05:06:07", "2024-03-04 05:06", "20240304_050607")
