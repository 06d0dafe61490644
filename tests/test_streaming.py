"""Streaming jobs: results equal the batch jobs however the input is split into files,
and a restart over the same checkpoint neither repeats nor loses rows."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from dbfleet.operators import access, alarms, fleet
from dbfleet.operators.instances import node_transitions
from dbfleet.plans import fleet as fleet_jobs
from dbfleet.sources.logs import parse_server_logs
from dbfleet.streaming import jobs

from .conftest import data_root


def _split(spark, root, table, dest, parts=3):
    """Write ``table`` as ``parts`` files in a scrambled order, so batches see rows out of time order."""
    df = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
    df.withColumn("_b", F.pmod(F.xxhash64(*df.columns), F.lit(parts))).repartition(parts, "_b") \
        .drop("_b").write.parquet(dest)
    return df


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stream_alarms_equal_batch(spark, tmp_path):
    root = data_root("sf0.01")
    src = str(tmp_path / "src")
    sessions = _split(spark, root, "session_polls", src)
    settings = spark.read.parquet(os.path.join(root, "setting_polls.parquet"))
    got = jobs.stream_alarms(spark, root, out=str(tmp_path / "out"), source=src)
    polls = sessions.select("host", "snapshot_ts").distinct().withColumn("connect_ok", F.lit(True))
    a = alarms.active_session_alarm(sessions, polls)
    c = alarms.connection_limit_alarm(sessions, settings, polls)
    want = a.join(c, ["host", "snapshot_ts"]).select(
        "host", "snapshot_ts", "active", a.severity.alias("s1"), a.raised.alias("r1"), "sessions")
    assert _rows(got.select("host", "snapshot_ts", "active", "active_severity", "active_raised", "sessions")) == \
        _rows(want)


def test_stream_size_history_equal_batch(spark, tmp_path):
    root = data_root("odd")
    src = str(tmp_path / "src")
    dbs = _split(spark, root, "database_polls", src)
    got = jobs.stream_size_history(spark, root, out=str(tmp_path / "out"), source=src)
    assert _rows(got) == _rows(fleet.size_history_samples(dbs))


def test_stream_size_history_late_samples_and_restart(spark, tmp_path):
    root = data_root("sf0.01")
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    dbs = spark.read.parquet(os.path.join(root, "database_polls.parquet"))
    groups = dbs.withColumn("g", F.pmod(F.xxhash64("host", "snapshot_ts"), F.lit(3)))
    groups.filter("g = 0").repartition(2).write.partitionBy("g").parquet(src)
    jobs.stream_size_history(spark, root, out=out, source=src)
    first = _rows(spark.read.parquet(os.path.join(out, "history", "batch=0")))
    # the other groups arrive later and hold samples older than ones already seen
    groups.filter("g > 0").repartition(3).write.mode("append").partitionBy("g").parquet(src)
    got = jobs.stream_size_history(spark, root, out=out, source=src)
    assert _rows(got) == _rows(fleet.size_history_samples(dbs))
    # earlier batches are never rewritten: the restart only appended batches
    assert _rows(spark.read.parquet(os.path.join(out, "history", "batch=0"))) == first
    assert len([d for d in os.listdir(os.path.join(out, "marks")) if d.startswith("batch=")]) > 2


def test_stream_rule_queue_once_across_restarts(spark, tmp_path):
    root = data_root("sf0.01")
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    rules = _split(spark, root, "rule_requests", src)
    first = jobs.stream_rule_queue(spark, root, out=out, source=src)
    # the same files again under a new name: every rule was already handled
    rules.write.parquet(os.path.join(src, "replayed"))
    again = jobs.stream_rule_queue(spark, root, out=out, source=src)
    assert _rows(first) == _rows(again) == _rows(access.access_rule_queue(rules, jobs.AS_OF))
    lines = spark.read.text(os.path.join(out, "rules"))
    assert lines.count() == again.filter("line IS NOT NULL").count()


def test_stream_log_ingest_exactly_once(spark, tmp_path):
    root = data_root("odd")
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    logs = _split(spark, root, "server_logs", src)
    jobs.stream_log_ingest(spark, root, out=out, source=src)
    got = jobs.stream_log_ingest(spark, root, out=out, source=src)
    assert got.count() == got.select("line_id").distinct().count() == logs.count()
    assert _rows(got) == _rows(parse_server_logs(logs))


def test_stream_health_state_out_of_order(spark, tmp_path):
    root = data_root("sf0.1")
    src = str(tmp_path / "src")
    polls = _split(spark, root, "host_polls", src, parts=4)
    got = jobs.stream_health_state(spark, root, out=str(tmp_path / "out"), source=src)
    assert _rows(got) == _rows(node_transitions(polls.dropDuplicates(["poll_id"])))


def test_late_probes_change_later_days(spark, tmp_path):
    """Made-up probes that arrive in any order, some twice, over several runs of the stream."""
    rnd = random.Random(6)
    start = dt.datetime(2024, 3, 4)
    probes = [(k, f"h{k % 2}", start + dt.timedelta(hours=5 * (k // 2)), rnd.random() < 0.5) for k in range(160)]
    rnd.shuffle(probes)
    schema, src, out = "poll_id long, host string, snapshot_ts timestamp_ntz, connect_ok boolean", tmp_path / "src", str(tmp_path / "out")
    for k in range(4):
        spark.createDataFrame(probes[40 * k:40 * k + 45], schema).coalesce(1).write.mode("append").parquet(str(src))
        got = jobs.stream_health_state(spark, "", out=out, source=str(src))
        assert _rows(got) == _rows(node_transitions(spark.createDataFrame(probes[:40 * k + 45], schema)))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass").endswith("HDFSBackedStateStoreProvider")


def test_batches_read_no_earlier_rows(spark, tmp_path):
    """Results stay right when everything that earlier batches stored as input is gone."""
    root, src, out = data_root("sf0.01"), str(tmp_path / "src"), str(tmp_path / "out")
    sessions = spark.read.parquet(os.path.join(root, "session_polls.parquet"))
    parts = sessions.withColumn("_part", F.pmod(F.xxhash64("host", "snapshot_ts", "pid"), F.lit(2)))
    parts.filter("_part = 0").drop("_part").coalesce(1).write.parquet(src)
    jobs.stream_alarms(spark, root, out=out, source=src)
    shutil.rmtree(os.path.join(out, "counts"))
    parts.filter("_part = 1").drop("_part").coalesce(1).write.mode("append").parquet(src)
    sessions.limit(50).coalesce(1).write.mode("append").parquet(src)  # copies
    got = jobs.stream_alarms(spark, root, out=out, source=src).select("host", "snapshot_ts", "sessions")
    assert _rows(got) == _rows(sessions.groupBy("host", "snapshot_ts").agg(F.count_distinct("pid")))


def test_collector_stream_follows_hosts_whose_polls_end_early(spark, tmp_path):
    root, src = data_root("sf0.01"), str(tmp_path / "src")
    polls = spark.read.parquet(os.path.join(root, "host_polls.parquet"))
    quiet = polls.filter("in_recovery = false").agg(F.min("host")).first()[0]
    early = polls.filter((F.col("host") != quiet) | (F.col("snapshot_ts") < F.lit("2024-03-06").cast("timestamp_ntz")))
    early.orderBy("snapshot_ts").coalesce(1).write.option("maxRecordsPerFile", 1 + early.count() // 4).parquet(src)
    got = jobs.stream_collect_stats(spark, root, out=str(tmp_path / "out"), source=src)
    tables = tmp_path / "tables"
    for name in ("relation_polls", "database_polls", "setting_polls"):
        spark.read.parquet(os.path.join(root, f"{name}.parquet")).write.parquet(str(tables / f"{name}.parquet"))
    early.write.parquet(str(tables / "host_polls.parquet"))
    as_of = early.agg(F.max("snapshot_ts")).first()[0].isoformat(sep=" ")
    want = fleet_jobs.stats_collector_run(spark, str(tables), as_of, str(tmp_path / "batch"))
    assert _rows(got) == _rows(want) and got.filter(F.col("host") == quiet).count() > 0


@pytest.mark.parametrize(("job", "table"), [
    (jobs.stream_alarms, "session_polls"),
    (jobs.stream_log_ingest, "server_logs"),
    (jobs.stream_rule_queue, "rule_requests"),
    (jobs.stream_size_history, "database_polls"),
    (jobs.stream_health_state, "host_polls"),
    (jobs.stream_collect_stats, "host_polls"),
])
def test_many_files_take_few_batches(spark, tmp_path, job, table):
    root, src, out = data_root("sf0.01"), str(tmp_path / "src"), str(tmp_path / "out")
    _split(spark, root, table, src, parts=24)
    assert len(spark.read.parquet(src).inputFiles()) > 2 * jobs.BATCHES
    job(spark, root, out=out, source=src)
    assert sum(name.isdigit() for name in os.listdir(os.path.join(out, "_checkpoint", "commits"))) <= jobs.BATCHES


def test_collector_reads_the_catalog_snapshots_twice(spark, tmp_path, monkeypatch):
    """Once for the latest snapshot of every host and once for its rows, however many reports use them."""
    root, read = data_root("sf0.01"), spark.sparkContext.accumulator(0)
    table = fleet_jobs._t

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def tracked(session, folder, name):
        df = table(session, folder, name)
        return df.mapInArrow(counted, df.schema) if name == "relation_polls" else df

    monkeypatch.setattr(fleet_jobs, "_t", tracked)
    assert fleet_jobs.stats_collector_run(spark, root, out=str(tmp_path / "out")).count() > 0
    assert 0 < read.value <= 2 * table(spark, root, "relation_polls").count()


def test_node_health_keeps_its_state_in_few_partitions(spark, tmp_path):
    out, usual = tmp_path / "out", spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        jobs.stream_health_state(spark, data_root("sf0.001"), out=str(out))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    stores = [name for name in os.listdir(out / "_checkpoint" / "state" / "0") if name.isdigit()]
    assert 0 < len(stores) <= max(jobs.LEAST_PARTITIONS, spark.sparkContext.defaultParallelism)


def test_size_history_stores_samples_in_few_files(spark, tmp_path):
    out, usual = tmp_path / "out", spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        jobs.stream_size_history(spark, data_root("sf0.01"), out=str(out))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    files = [name for name in os.listdir(out / "samples" / "batch=0") if name.endswith(".parquet")]
    assert 0 < len(files) <= spark.sparkContext.defaultParallelism
