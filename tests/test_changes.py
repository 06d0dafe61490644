"""Changes between snapshots, cluster incidents, restore plans and index advice on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from dbfleet.operators import lifecycle, statements

START = dt.datetime(2024, 3, 4)
at = lambda hours, minutes=0: START + dt.timedelta(hours=hours, minutes=minutes)


def test_restore_plan_takes_the_newest_usable_backup(spark):
    databases = spark.createDataFrame([("h", at(1), "old"), ("h", at(2), "app"), ("h", at(2), "crm"), ("h", at(2), "postgres"), ("h", at(9), "late")],
                                      "host string, snapshot_ts timestamp_ntz, datname string")
    job = lambda k, kind, datname, start, end, ok=True: (k, "h", datname, kind, f"/{k}", start, end, ok)
    jobs = spark.createDataFrame([job(1, "full_dump", None, at(1), at(2)), job(2, "dump", "app", at(2), at(3)), job(3, "dump", "app", at(4), None, None),
                                  job(4, "dump", "crm", at(0), at(1)), job(5, "role_dump", None, at(3), at(6)), job(6, "export", "crm", at(3), at(4))],
                                 "job_id long, host string, datname string, kind string, path string, started_at timestamp_ntz, finished_at timestamp_ntz, ok boolean")
    plan = lambda when: {(r.step, r.datname): (r.job_id, r.lost_seconds) for r in lifecycle.server_restore_plan(databases, jobs, when.isoformat(" ")).collect()}
    assert plan(at(5)) == {(1, None): (1, 14400), (2, "app"): (2, 10800), (2, "crm"): (1, 14400)}
    assert plan(at(1)) == {(1, None): (None, None), (2, "old"): (None, None)}


def test_index_advice(spark):
    texts = {"SELECT * FROM orders o WHERE o.status = $1 AND id = 5": 50.0, "UPDATE s.orders SET note = 'x' WHERE STATUS IN ($1) -- day = 3": 7.0,
             "SELECT * FROM other JOIN orders ON other.order_id = orders.id": 9.0, "SELECT status FROM orders": 99.0, "SELECT * FROM t.orders WHERE day > 1": 1.0}
    polls = spark.createDataFrame([("h", at(1), k, "d", "u", q, 1, t) for k, (q, t) in enumerate(texts.items())],
                                  "host string, snapshot_ts timestamp_ntz, queryid long, datname string, usename string, query string, calls long, total_time double")
    table = lambda oid, name, kind, columns, of=None, key=None: ("h", at(2), "d", oid, "s", name, kind, columns, 10, 5, of, key)
    catalog = spark.createDataFrame([table(1, "orders", "r", ["id", "status", "day", "note"]), table(2, "orders_pk", "i", None, 1, [1, 2]), table(3, "other", "r", ["order_id"])],
                                    "host string, snapshot_ts timestamp_ntz, datname string, oid long, schemaname string, relname string, relkind string, column_names array<string>, "
                                    "total_bytes long, n_live_tup long, indrelid long, indkey array<int>")
    got = statements.index_advice(polls, catalog).orderBy("rank").collect()
    assert [(r.relname, r.column_name, r.statements, r.total_ms) for r in got] == [("orders", "status", 2, 57.0), ("other", "order_id", 1, 9.0)]
