"""Rows that must not fail a whole report, and cases on the edge of a rule.  All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dbfleet.operators import access, activity, instances, lifecycle, logs, statements, storage
from dbfleet.sources.logs import parse_server_logs

T = dt.datetime(2024, 3, 5)


def _relations(spark, rows):
    return spark.createDataFrame(
        [("h", ts, "d", oid, "public", name, kind, part, parent, bound) for ts, oid, name, kind, part, parent, bound in rows],
        "host string, snapshot_ts timestamp_ntz, datname string, oid long, schemaname string, relname string, relkind string, "
        "relispartition boolean, parent_oid long, partition_bound string")


def test_log_line_with_separator_and_impossible_date(spark):
    lines = ["2024-03-05 10:00:00.123 UTC [7] LOG:  hi\x01there\x02\x03", "2024-02-30 10:00:00.123 UTC [7] LOG:  no such day"]
    df = spark.createDataFrame([(i, "h", v) for i, v in enumerate(lines)], "line_id long, host string, value string")
    good, bad = parse_server_logs(df).orderBy("line_id").collect()
    assert good.parsed and good.message == "hi\x01there\x02\x03"
    assert not bad.parsed and bad.message == lines[1] and bad.log_time is None


def test_text_ranges_are_not_time_partitions(spark):
    rel = _relations(spark, [(T, 1, "p", "p", False, None, None), (T, 2, "a", "r", True, 1, "FOR VALUES FROM ('a') TO ('m')")])
    assert lifecycle.partition_calendar(rel, "2024-03-05").count() == 0
    assert lifecycle.partition_retention(rel, "2024-03-05").count() == 0


def test_calendar_starts_no_parent_beyond_the_horizon(spark):
    bound = "FOR VALUES FROM ('2024-06-01 00:00:00') TO ('2024-06-02 00:00:00')"
    rel = _relations(spark, [(T, 1, "p", "p", False, None, None), (T, 2, "a", "r", True, 1, bound)])
    assert lifecycle.partition_calendar(rel, "2024-03-05").count() == 0


def test_dropped_tables_are_not_exported(spark):
    old = [(T - dt.timedelta(days=1), 1, "t_2024_3_1", "r", False, None, None)]
    assert lifecycle.export_candidates(_relations(spark, old), "2024-03-05", ["public"]).count() == 1
    later = _relations(spark, [*old, (T, 2, "other", "v", False, None, None), (T, 3, "t_20240311120000_1_1", "r", False, None, None)])
    assert lifecycle.export_candidates(later, "2024-03-05", ["public"]).count() == 0


def test_zero_trigger_level_and_zero_total_time(spark):
    rel = spark.createDataFrame([("h", T, "d", 1, "s", "t", 0, 20000, None)],
                                "host string, snapshot_ts timestamp_ntz, datname string, oid long, schemaname string, relname string, "
                                "n_live_tup long, n_dead_tup long, last_autovacuum timestamp_ntz")
    conf = spark.createDataFrame([("h", T, "autovacuum_vacuum_scale_factor", "0.2"), ("h", T, "autovacuum_vacuum_threshold", "0")],
                                 "host string, snapshot_ts timestamp_ntz, name string, setting string")
    assert storage.vacuum_pressure(rel, conf).first().pressure is None
    calls = spark.createDataFrame([("h", T, 1, "d", "u", "select 1", 0, 0.0, 0)],
                                  "host string, snapshot_ts timestamp_ntz, queryid long, datname string, usename string, query string, "
                                  "calls long, total_time double, rows long")
    assert statements.top_statements(calls).first().pct is None


def test_address_with_line_break_is_invalid(spark):
    df = spark.createDataFrame([("10.0.0.1",), ("10.0.0.1\n",)], "a string")
    assert [r.ok for r in df.select(access.valid_ipv4(F.col("a")).alias("ok")).collect()] == [True, False]


def test_setting_missing_from_the_latest_snapshot_is_null(spark):
    settings = spark.createDataFrame([("h", T, "max_connections", "100"), ("h", T + dt.timedelta(hours=2), "other", "1")],
                                     "host string, snapshot_ts timestamp_ntz, name string, setting string")
    polls = spark.createDataFrame([("h", T + dt.timedelta(hours=k)) for k in (1, 3)], "host string, snapshot_ts timestamp_ntz")
    got = activity.setting_as_of_poll(polls, settings, "max_connections", "m").orderBy("snapshot_ts").collect()
    assert [r.m for r in got] == ["100", None]


def test_numeric_ranges_are_not_time_partitions(spark):
    rel = _relations(spark, [(T, 1, "p", "p", False, None, None), (T, 2, "a", "r", True, 1, "FOR VALUES FROM ('1000') TO ('2000')"),
                             (T, 3, "b", "r", True, 1, "FOR VALUES FROM ('2000') TO ('3000')")])
    assert lifecycle.partition_calendar(rel, "2024-03-05").count() == 0
    assert lifecycle.partition_retention(rel, "2024-03-05").count() == 0
    samples = spark.createDataFrame([("h", T, "d")], "host string, snapshot_ts timestamp_ntz, datname string")
    assert [r.partition_name for r in lifecycle.route_to_ranges(rel, samples).collect()] == [None]


def test_earliest_level_of_a_log_line_counts(spark):
    time = "2024-03-05 10:00:00.123 UTC "
    lines = {
        # format C, whose message could pass for the end of format A
        time + "[12] h d u tag LOG:  took 7 rows ERROR:  boom": (12, "h", None, "tag", "LOG", "took 7 rows ERROR:  boom"),
        # format B, not C with LOG: as client
        time + "[12] LOG:  a b c ERROR:  x": (12, None, None, None, "LOG", "a b c ERROR:  x"),
        # format A with the longest application, and with a level inside it
        time + "h d u app 1 2 34 tag  LOG:  5 x LOG:  y": (34, "h", "app 1 2", "tag ", "LOG", "5 x LOG:  y"),
        time + "h d u LOG:  app 34 tag LOG:  y": (34, "h", "LOG:  app", "tag", "LOG", "y"),
        time + "   my app 5  HINT:  ": (5, None, "my app", None, "HINT", ""),
        time + "h d u 7 8 LOG:  y": None,
    }
    df = spark.createDataFrame([(i, "h", v) for i, v in enumerate(lines)], "line_id long, host string, value string")
    for r, (line, want) in zip(parse_server_logs(df).orderBy("line_id").collect(), lines.items()):
        assert r.parsed == (want is not None), line
        assert want is None or (r.pid, r.client, r.application, r.command_tag, r.level, r.message) == want


def test_protected_objects(spark):
    sql = ["DROP TABLE public.T1", "ALTER TABLE t1 (x)", "CREATE TABLE s.other", 'drop table "t1"']
    df = spark.createDataFrame([(i, "h", f"2024-03-05 10:00:00.123 UTC [7] h d u x LOG:  statement: {v}") for i, v in enumerate(sql)], "line_id long, host string, value string")
    flagged = lambda *names: sorted(r.line_id for r in logs.ddl_policy_violations(parse_server_logs(df), protected=list(names) or None).collect())
    assert (flagged(), flagged("t1"), flagged("public.t1"), flagged("x")) == ([0, 1, 2, 3], [0, 1, 3], [0], [])


def test_advice_for_a_host_without_reported_settings(spark):
    polls = spark.createDataFrame([("h", T, 1, True, 8, 64 << 30, None)], "host string, snapshot_ts timestamp_ntz, poll_id long, connect_ok boolean, cores int, ram_bytes long, os_cache_bytes long")
    settings = spark.createDataFrame([("h", T, "port", "5432", None)], "host string, snapshot_ts timestamp_ntz, name string, setting string, unit string")
    got = {r.name: (r.current, r.recommended) for r in instances.config_advice(polls, settings).collect()}
    assert len(got) == 5 and got["maintenance_work_mem"] == (None, float(1 << 30)) and got["effective_cache_size"] == (None, None)
