"""What jobs leave in storage: log stores and quarantines, rendered access rules, dumps.  All rows are made up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dbfleet.plans import access as access_jobs
from dbfleet.sources import sinks

LOGS = "line_id long, host string, log_file string, line_no int, value string"


def _log(line_id, text):
    return (line_id, "h", "a.log", line_id, text)


def test_quarantine_keeps_lines_of_earlier_inputs(spark, tmp_path):
    store, bad = str(tmp_path / "lines"), str(tmp_path / "quarantine")
    good = "2024-03-{:02d} 10:00:00.000 UTC [12] ERROR:  no"
    one = spark.createDataFrame([_log(1, good.format(4)), _log(2, good.format(5)), _log(3, "junk"), _log(4, "")], LOGS)
    two = spark.createDataFrame([_log(5, good.format(5)), _log(6, "more"), _log(4, "")], LOGS)
    for _ in range(2):
        got = sinks.write_logs_by_day(one, store, bad)
        assert sorted((r.log_day.day, r.lines, r.errors) for r in got.collect()) == [(4, 1, 1), (5, 1, 1)]
    sinks.write_logs_by_day(two, store, bad)
    assert sorted(r.line_id for r in sinks.read_latest(spark, bad).collect()) == [3, 4, 6]
    assert sorted(r.line_id for r in sinks.read_parsed_logs(spark, store).filter("parsed").collect()) == [1, 5]


def _lines(spark, out):
    return sorted(r.value for r in spark.read.text(os.path.join(out, "rules")).collect())


def test_rules_are_rendered_once(spark, tmp_path):
    root, out = str(tmp_path), str(tmp_path / "out")
    row = ("host", "db", "u", "10.0.0.1", "md5", "first\nhost all all", "c1", "PROGRESS")
    rules = spark.createDataFrame([(1, *row), (2, *row[:3], "10.0.0", *row[4:])],
                                  "rule_id long, rule_type string, db_name string, user_name string, ip_address string, "
                                  "method string, comment string, cluster_name string, status string")
    rules.withColumn("expire_date", F.lit(None).cast("timestamp_ntz")).write.parquet(f"{root}/rule_requests.parquet")
    # A run that stopped between its two writes left these lines.
    stopped = spark.createDataFrame([("c1", "left over")], "cluster_name string, line string")
    sinks.write_rule_lines(stopped, f"{out}/rules", 0)
    for _ in range(2):
        access_jobs.access_rule_queue_run(spark, root, out=out).collect()
        lines = _lines(spark, out)
        assert len(lines) == 1 and "first host all all" in lines[0]


def test_csv_dump_of_nested_columns(spark, tmp_path):
    table = spark.createDataFrame([(1, ["a,b", 'q"'], "x\ny"), (2, None, None)], "id int, names array<string>, note string")
    manifest = sinks.dump_tables({"t": table}, str(tmp_path), fmt="csv", stamp="s").collect()
    assert [(r.rows, r.status) for r in manifest] == [(2, "OK")]
    back = spark.read.options(**sinks.CSV_OPTIONS, multiLine="true").csv(str(tmp_path / "fleet_t_csv_s"))
    assert back.filter("id = 1").select(F.from_json("names", "array<string>").alias("n")).first().n == ["a,b", 'q"']
