"""Jobs over logs, archives, access files and copy text against plain-Python versions.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

from dbfleet.operators import access, instances, lifecycle, logs
from dbfleet.plans import access as access_jobs
from dbfleet.plans import lifecycle as lifecycle_jobs
from dbfleet.sources import sinks
from dbfleet.sources.logs import parse_server_logs

START = dt.datetime(2024, 3, 4)


def test_error_events_of_interleaved_processes(spark):
    rnd = random.Random(1)
    levels = ["LOG", "ERROR", "FATAL", "DETAIL", "HINT", "CONTEXT", "STATEMENT", "QUERY", "WARNING"]
    lines = [(k, "h1", rnd.choice(["a.log", "b.log"]), k // 2, rnd.choice([7, 8]), rnd.choice(levels), f"text {k}") for k in range(400)]
    events, current = {}, {}
    for line_id, _, file, _, pid, level, message in lines:
        if level in ("DETAIL", "HINT", "CONTEXT", "STATEMENT", "QUERY"):
            event = events.get(current.get((file, pid)))
            if event is not None:
                event.setdefault(level, message)
        else:
            current[file, pid] = line_id
            if level in ("ERROR", "FATAL"):
                events[line_id] = {"message": message}
    raw = [(i, h, f, n, f"2024-03-04 00:00:00.000 UTC [{p}] {level}:  {m}") for i, h, f, n, p, level, m in lines]
    rnd.shuffle(raw)
    table = spark.createDataFrame([*raw, (999, "h1", "a.log", 5, "no prefix")], "line_id long, host string, log_file string, line_no int, value string")
    got = logs.log_error_events(parse_server_logs(table, keep=["log_file", "line_no"])).collect()
    assert {r.line_id: (r.message, r.detail, r.hint, r.context, r.statement) for r in got} == {
        k: (e["message"], *map(e.get, ("DETAIL", "HINT", "CONTEXT", "STATEMENT"))) for k, e in events.items()}


def test_archive_windows_of_several_timelines(spark):
    rnd = random.Random(2)
    rows = []
    for k in range(300):
        line, position = rnd.choice([1, 2, 0xFFFFFFFF]), rnd.randint(200, 420)
        name = f"{line:08X}{position // 256:08X}{position % 256:08X}"
        rows.append((k, "h1", "wal_archive", True, rnd.choice(["", "/x/", "d/"]) + rnd.choice([name, name.lower()]), START + dt.timedelta(minutes=rnd.randint(0, 900))))
    noise = ["/x/0000000100000001000001FF", "/x/000000010000000100000001.gz", "0000000100000001000000FF/", ""]
    table = spark.createDataFrame(rows + [(900 + k, "h1", "wal_archive", True, p, START) for k, p in enumerate(noise)] + [(990, "h1", "wal_archive", False, rows[0][4], START)],
                                  "job_id long, host string, kind string, ok boolean, path string, started_at timestamp_ntz")
    want = set()
    for line in (1, 2, 0xFFFFFFFF):
        times: dict[int, list] = {}
        for *_, path, at in rows:
            name = path.split("/")[-1].upper()
            if int(name[:8], 16) == line:
                times.setdefault(int(name[8:16], 16) * 256 + int(name[16:], 16), []).append(at)
        runs = []
        for p in sorted(times):
            if runs and runs[-1][-1] == p - 1:
                runs[-1].append(p)
            else:
                runs.append([p])
        for run, after in zip(runs, [*runs[1:], None]):
            name = [f"{line:08X}{p // 256:08X}{p % 256:08X}" for p in (run[0], run[-1])]
            at = [t for p in run for t in times[p]]
            want.add(("h1", line, *name, len(run), min(at), max(at), after[0] - run[-1] - 1 if after else None))
    got = lifecycle.archive_recovery_windows(table).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_role_periods_add_up(spark):
    rnd = random.Random(3)
    polls = [(k, f"h{k % 3}", START + dt.timedelta(hours=k // 6), rnd.choice([True, False, False, None])) for k in range(240)]
    table = spark.createDataFrame(rnd.sample(polls, len(polls)) + polls[:20], "poll_id long, host string, snapshot_ts timestamp_ntz, in_recovery boolean")
    got = sorted(map(tuple, instances.node_role_history(table).collect()), key=lambda r: (r[1], r[3], r[0]))
    for host in ("h0", "h1", "h2"):
        mine = [r for r in got if r[1] == host]
        assert sum(r[6] for r in mine) == 80
        for one, two in zip(mine, mine[1:]):
            assert one[2] != two[2] and one[5] == two[3] and one[4] <= two[3]
        assert mine[-1][5] is None


def test_growth_fills_days_without_polls(spark):
    polls = [("h", "app", START, 9), ("h", "app", START + dt.timedelta(hours=9), 10), ("h", "app", START + dt.timedelta(hours=9), 10),
             ("h", "app", START + dt.timedelta(days=3), 16), ("h", "postgres", START, 5)]
    table = spark.createDataFrame(polls, "host string, datname string, snapshot_ts timestamp_ntz, size_bytes long")
    got = instances.database_growth_daily(table).orderBy("day").collect()
    assert [(r.day.day, r.polls, r.size_bytes, r.growth_bytes) for r in got] == [(4, 2, 10, None), (5, 0, 10, 0), (6, 0, 10, 0), (7, 1, 16, 6)]


def test_copy_text_sets_malformed_lines_aside(spark):
    schema = spark.createDataFrame([], "id long, name string, at timestamp_ntz, day date, ok boolean, n int").schema
    rows = [(1, "tab\t, \\n, \\\n and \\", START, START.date(), True, 5), (None, None, None, None, None, None), (2, "\\N", START + dt.timedelta(microseconds=50), None, False, -1),
            (3, "", None, None, None, None), (3, "", None, None, None, None), (4, "\\\\t\r", None, None, None, None)]
    lines = sinks.copy_text_lines(spark.createDataFrame(rows, schema))
    bad = ["", "1\ta\t\\N\t\\N\t\\N", "1\ta\t\\N\t\\N\t\\N\t1\t", "x\ta\t\\N\t\\N\t\\N\t1", "1\ta\t2024-13-01 00:00:00\t\\N\t\\N\t1", "1\ta\t2024-01-01\t\\N\t\\N\t1",
           "99999999999999999999\ta\t\\N\t\\N\t\\N\t1", "1.5\ta\t\\N\t\\N\t\\N\t1", " 1\ta\t\\N\t\\N\t\\N\t1", "1\ta\t\\N\t\\N\ttrue\t1", "1\ta\t\\N\t\\N\t\\N\t3000000000", "\ta\t\\N\t\\N\t\\N\t1"]
    back, rejected = sinks.restored_copy_text(lines.unionByName(spark.createDataFrame([(b,) for b in bad], "line string")), schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, spark.createDataFrame(rows, schema).collect()))
    assert sorted(r.line for r in rejected.collect()) == sorted(bad)


def _rules(spark, root):
    rule = lambda k, cluster, status, day, address="10.0.0.1": (k, "host", "db", f"u{k}", address, "md5", day, status, "note", cluster, START)
    rows = [rule(1, "c1", "DONE", None), rule(2, "c1", " DONE ", dt.date(2024, 6, 30)), rule(3, "C1", "DONE", dt.date(2024, 7, 9)),
            rule(4, "c2", "DONE", dt.date(2024, 6, 29)), rule(5, "c1", "PROGRESS", None), rule(6, "c1", "DONE", None, "10.0.0.256")]
    spark.createDataFrame(rows, "rule_id long, rule_type string, db_name string, user_name string, ip_address string, method string, expire_date date, "
                                "status string, comment string, cluster_name string, requested_at timestamp_ntz").write.parquet(f"{root}/rule_requests.parquet")


def test_access_files_are_replaced_whole(spark, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    _rules(spark, root)

    def files(version):
        base = tmp_path / "out/files" / f"v={version}"
        return {d.name: [p.read_text() for p in d.glob("part-*")] for d in base.glob("cluster_name=*")}

    first = access_jobs.access_file_rebuild(spark, root, out=out).collect()
    assert {(r.rule_id, r.new_status) for r in first} == {(1, "DONE"), (2, "DONE"), (3, "DONE"), (4, "EXPIRED")}
    line = "host\tdb\t\tu{0}\t\t10.0.0.1/32 md5\n".format
    head = "# client access rules of {0}\n".format
    assert files(0) == {"cluster_name=c1": [head("c1") + line(1) + line(2)], "cluster_name=C1": [head("C1") + line(3)], "cluster_name=c2": [head("c2")]}
    queue = sorted(map(tuple, sinks.read_latest(spark, f"{out}/queue").collect()))
    assert [r[7] for r in queue] == ["DONE", " DONE ", "DONE", "EXPIRED", "PROGRESS", "DONE"]
    access_jobs.access_file_rebuild(spark, root, out=out)
    assert files(1) == files(0) and sorted(map(tuple, sinks.read_latest(spark, f"{out}/queue").collect())) == queue
    # a later day ends the second rule, also in its file
    access_jobs.access_file_rebuild(spark, root, as_of="2024-07-01", out=out)
    assert files(2)["cluster_name=c1"] == [head("c1") + line(1)]


def test_restored_requests_come_from_the_written_files(spark, tmp_path):
    when = START + dt.timedelta(microseconds=1500)
    row = (1, "h", "d", when, "create_user", "Üser\t1", None, "p\\N\n", "", "s", None, "me")
    schema = ("request_id long, host string, datname string, requested_at timestamp_ntz, action string, username string, rolename string, password string, "
              "privilege string, schema_name string, object_name string, requested_by string")
    spark.createDataFrame([row, row], schema).write.parquet(str(tmp_path / "in/admin_requests.parquet"))
    got = lifecycle_jobs.restore_copy_text(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert [tuple(r) for r in got.collect()] == [row, row] and list((tmp_path / "out/admin_requests").glob("requested_date=*/*.gz"))


def test_accounts_count_a_connection_once(spark):
    role = lambda ts, oid, name, until=None, login=True: ("h", ts, oid, name, login, False, until)
    late = START + dt.timedelta(hours=6)
    roles = [role(START, 1, "gone"), role(late, 2, "ann", START), role(late, 3, "bob"), role(late, 4, "group", None, False)]
    seen = [("h", START + dt.timedelta(hours=k), 5, d, u, START) for k, d, u in [(0, "b", "ann"), (1, "a", "ann"), (2, None, "ann"), (3, "a", "Ann"), (4, "a", None)]]
    got = access.account_access_review(
        spark.createDataFrame(roles, "host string, snapshot_ts timestamp_ntz, oid long, rolname string, rolcanlogin boolean, rolsuper boolean, rolvaliduntil timestamp_ntz"),
        spark.createDataFrame(seen, "host string, snapshot_ts timestamp_ntz, pid int, datname string, usename string, backend_start timestamp_ntz")).orderBy("oid").collect()
    assert [tuple(r) for r in got] == [("h", 2, "ann", False, True, START + dt.timedelta(hours=2), 1, ["a", "b"]), ("h", 3, "bob", False, False, None, 0, [])]
