"""Jobs without reference SQL, checked against plain-Python versions on small inputs."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from dbfleet.analytics import windows
from dbfleet.operators import activity, fleet, instances, privacy
from dbfleet.plans import access as access_jobs
from dbfleet.sources import sinks

from .conftest import data_root

T0 = dt.datetime(2024, 3, 4)


def _greedy(times, gap=dt.timedelta(hours=1)):
    kept, last = [], None
    for t in sorted(times):
        if last is None or t - last >= gap:
            kept.append(t)
            last = t
    return kept


def test_throttle_example(spark):
    minutes = [0, 50, 70, 125, 130]
    rows = [("h", T0 + dt.timedelta(minutes=m), "app", 100) for m in minutes]
    df = spark.createDataFrame(rows, "host string, snapshot_ts timestamp_ntz, datname string, size_bytes long")
    got = sorted(r.record_date for r in fleet.size_history_samples(df).collect())
    assert got == [T0 + dt.timedelta(minutes=m) for m in (0, 70, 130)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_throttle_matches_greedy(spark, folder):
    dbs = spark.read.parquet(os.path.join(data_root(folder), "database_polls.parquet"))
    got = {(r.host, r.datname, r.record_date, r.size_bytes) for r in fleet.size_history_samples(dbs).collect()}
    raw = dbs.select("host", "snapshot_ts", "datname", "size_bytes").distinct().collect()
    by_host = defaultdict(set)
    for r in raw:
        by_host[r.host].add(r.snapshot_ts)
    accepted = {(h, t) for h, ts in by_host.items() for t in _greedy(ts)}
    want = {(r.host, r.datname, r.snapshot_ts, r.size_bytes) for r in raw
            if (r.host, r.snapshot_ts) in accepted and r.datname not in ("postgres", "powa", "template0", "template1")}
    assert got == want


def _sim_transitions(results):
    state, run, last, out = "UP", 0, None, []
    for i, ok in enumerate(results):
        run = run + 1 if ok == last else 1
        last = ok
        if state == "UP" and not ok and run == 3:
            state = "DOWN"
            out.append((i, state))
        elif state == "DOWN" and ok and run == 2:
            state = "UP"
            out.append((i, state))
    return out


def _probe_frame(spark, seqs):
    rows, pid = [], 0
    for host, seq in seqs.items():
        for i, ok in enumerate(seq):
            pid += 1
            rows.append((pid, host, T0 + dt.timedelta(hours=i), ok))
    return spark.createDataFrame(rows, "poll_id long, host string, snapshot_ts timestamp_ntz, connect_ok boolean")


def test_node_transitions_example(spark):
    seq = [False, False, True, False, False, False, True, True]
    got = sorted((r.snapshot_ts, r.state) for r in instances.node_transitions(_probe_frame(spark, {"h": seq})).collect())
    assert got == [(T0 + dt.timedelta(hours=5), "DOWN"), (T0 + dt.timedelta(hours=7), "UP")]


def test_node_transitions_random(spark):
    import random
    rnd = random.Random(7)
    seqs = {f"h{k}": [rnd.random() < 0.6 for _ in range(60)] for k in range(6)}
    got = sorted((r.host, r.snapshot_ts, r.state) for r in instances.node_transitions(_probe_frame(spark, seqs)).collect())
    want = sorted((h, T0 + dt.timedelta(hours=i), s) for h, seq in seqs.items() for i, s in _sim_transitions(seq))
    assert got == want


def test_lock_wait_chains_bfs(spark):
    # 1 -> 2 -> 3 (root), 4 -> 2, 5 <-> 6 (cycle only), 7 -> 5, 8 -> 9 and 8 -> 3, 10 -> 11 -> 12 -> 10
    edges = [(1, 2), (2, 3), (4, 2), (5, 6), (6, 5), (7, 5), (8, 9), (8, 3), (10, 11), (11, 12), (12, 10)]
    pairs = spark.createDataFrame([("h", T0, a, b) for a, b in edges],
                                  "host string, snapshot_ts timestamp_ntz, blocked_pid int, blocking_pid int")
    got = sorted((r.pid, r.root_pid, r.depth, r.in_cycle) for r in activity.lock_wait_chains(pairs).collect())
    out = defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    want = []
    for start in sorted(out):
        dist, q = {start: 0}, deque([start])
        cyc = False
        while q:
            n = q.popleft()
            for m in out[n]:
                if m == start:
                    cyc = True
                if m not in dist:
                    dist[m] = dist[n] + 1
                    q.append(m)
        roots = [(n, d) for n, d in dist.items() if n != start and not out[n]]
        if roots:
            want += [(start, n, d, cyc) for n, d in roots]
        else:
            want.append((start, None, None, True))
    assert got == sorted(want, key=lambda t: (t[0], t[1] is None, t[1]))


def test_role_closure_bfs(spark):
    root = data_root("odd")
    roles = spark.read.parquet(os.path.join(root, "role_polls.parquet"))
    got = {tuple(r) for r in access_jobs.effective_role_closure(spark, root).collect()}
    rows = roles.collect()
    scopes = defaultdict(dict)
    for r in rows:
        scopes[(r.host, r.snapshot_ts)][r.oid] = r
    want = set()
    for (host, ts), members in scopes.items():
        for oid, r in members.items():
            dist, q = {}, deque([(oid, 0)])
            while q:
                n, d = q.popleft()
                for p in members[n].member_of:
                    if p in members and p not in dist:
                        dist[p] = d + 1
                        q.append((p, d + 1))
            want |= {(host, ts, r.rolname, members[p].rolname, d) for p, d in dist.items()}
    assert got == want


def test_copy_text_round_trip(spark, tmp_path):
    root = data_root("odd")
    reqs = spark.read.parquet(os.path.join(root, "admin_requests.parquet"))
    lines = sinks.export_copy_text(reqs, str(tmp_path / "out"), "requested_at", "requested_date")
    back = sinks.parse_copy_text(lines, reqs.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, reqs.collect()), key=str)


def test_copy_text_escapes(spark):
    # made-up values exercising every escape
    df = spark.createDataFrame([(1, "a\tb\\c\nd\re", None, dt.datetime(2024, 1, 2, 3, 4, 5, 120000))],
                               "id long, s string, n string, t timestamp_ntz")
    line = sinks.copy_text_lines(df).first().line
    assert line == "1\ta\\tb\\\\c\\nd\\re\t\\N\t2024-01-02 03:04:05.12"


def test_encryption_round_trip_and_wrong_key(spark):
    key, other = os.urandom(32), os.urandom(32)
    # made-up passwords for the test
    df = spark.createDataFrame([(1, "pässwörd"), (2, "pässwörd"), (3, None)], "request_id long, password string")
    enc = privacy.encrypt_column(df, "password", key, out="cipher").persist()
    rows = {r.request_id: r for r in privacy.decrypt_column(enc, "cipher", key, out="plain").collect()}
    assert rows[1].plain == rows[2].plain == "pässwörd"
    assert rows[1].cipher != rows[2].cipher and rows[3].cipher is None
    assert all(r.p is None for r in privacy.decrypt_column(enc, "cipher", other, out="p", strict=False).collect())
    with pytest.raises(Exception):
        privacy.decrypt_column(enc.filter("cipher IS NOT NULL"), "cipher", other).collect()


def test_encryption_key_is_not_in_the_plan(spark):
    # made-up key and password
    key = b"0123456789abcdef0123456789abcdef"
    df = spark.createDataFrame([(1, "secret")], "request_id long, password string")
    plan = privacy.encrypt_column(df, "password", key)._jdf.queryExecution().toString()
    assert key.hex() not in plan.lower() and key.decode() not in plan


def test_password_reuse_window(spark):
    # made-up password history: 11 earlier passwords, then reuse of the 10th and 11th latest
    rows = [(i, "h", "u", "create_user" if i == 0 else "reset_password", f"pw{i}", T0 + dt.timedelta(days=i))
            for i in range(11)]
    rows += [(11, "h", "u", "reset_password", "pw1", T0 + dt.timedelta(days=11)),
             (12, "h", "u", "reset_password", "pw1", T0 + dt.timedelta(days=12)),
             (13, "h", "u", "reset_password", None, T0 + dt.timedelta(days=13))]
    df = spark.createDataFrame(rows, "request_id long, host string, username string, action string, "
                                     "password string, requested_at timestamp_ntz")
    got = {r.request_id: r.accepted for r in privacy.password_reuse_check(df).collect()}
    # request 11 reuses pw1, the 10th latest earlier one: rejected; request 12 repeats 11: rejected
    assert got[11] is False and got[12] is False and got[13] is False
    assert got[1] is True
    digest = privacy.password_reuse_check(df).filter("request_id = 1").first().digest
    assert digest.startswith("md5") and len(digest) == 35


def _simulate_accounts(start, requests):
    roles = {k: dict(v) for k, v in start.items()}
    refused = []
    for rid, action, user, role, at in sorted(requests, key=lambda r: (r[4], r[0])):
        if action == "create_user":
            old = roles.get(user)
            roles[user] = {"rolsuper": old["rolsuper"] if old else False, "rolcanlogin": True, "rolconnlimit": 10,
                           "rolvaliduntil": at.replace(month=at.month + 6) if at.month <= 6
                           else at.replace(year=at.year + 1, month=at.month - 6)}
        elif action == "create_role":
            roles.setdefault(role, {"rolsuper": False, "rolcanlogin": False, "rolconnlimit": -1,
                                    "rolvaliduntil": None})
        elif action == "disable_user":
            if user not in roles or roles[user]["rolsuper"]:
                refused.append(rid)
            else:
                del roles[user]
    return roles, refused


def test_rank_windows_example(spark):
    df = spark.createDataFrame([(1, "b", 700.0), (2, "b", 700.0), (3, "b", 800.0), (4, "b", 1200.0)],
                               "k long, g string, v double")
    r = {x.k: x for x in windows.rank_windows(df, "g", "v", "k").collect()}
    assert [r[k].rnk for k in (1, 2, 3, 4)] == [1, 1, 3, 4]
    assert [r[k].dense_rnk for k in (1, 2, 3, 4)] == [1, 1, 2, 3]
    assert [r[k].diff_prev for k in (1, 2, 3, 4)] == [None, 0, 100, 400]
    assert [r[k].diff_next for k in (1, 2, 3, 4)] == [0, -100, -400, None]
    assert r[1].group_avg == 850 and r[1].lowest == 700 and r[1].highest == 1200
    d = {x.k: x for x in windows.distribution_windows(df, "g", "v", "k").collect()}
    assert [d[k].pct_rank for k in (1, 2, 3, 4)] == pytest.approx([0, 0, 2 / 3, 1])
    assert [d[k].cume for k in (1, 2, 3, 4)] == [0.5, 0.5, 0.75, 1]
    assert [d[k].third_price for k in (1, 2, 3, 4)] == [None, None, 800, 800]


def _brute_windows(rows, buckets=4):
    """Plain-Python ranking: group by g, order by (v NULLs last, k)."""
    groups = defaultdict(list)
    for k, g, v in rows:
        groups[g].append((k, v))
    ranks, dists = [], []
    for g, items in groups.items():
        items.sort(key=lambda kv: (kv[1] is None, kv[1] or 0, kv[0]))
        vals = [v for _, v in items]
        n, known = len(vals), [v for v in vals if v is not None]
        avg = sum(known) / len(known) if known else None
        distinct = [v for i, v in enumerate(vals) if i == 0 or vals[i - 1] != v]
        size, extra = divmod(n, buckets)
        tiles = [b + 1 for b in range(buckets) for _ in range(size + (b < extra))]
        for i, (k, v) in enumerate(items):
            first = vals.index(v)
            last = n - 1 - vals[::-1].index(v)
            prev = vals[i - 1] if i else None
            nxt = vals[i + 1] if i < n - 1 else None
            sub = lambda a, b: None if a is None or b is None else a - b
            ranks.append((k, g, v, avg, i + 1, first + 1, distinct.index(v) + 1, vals[0], vals[-1],
                          prev, sub(v, prev), nxt, sub(v, nxt)))
            dists.append((k, g, first / (n - 1) if n > 1 else 0.0, (last + 1) / n, tiles[i],
                          vals[2] if last + 1 >= 3 else None))
    return ranks, dists


def _assert_same(got, want):
    """Same multiset of rows; floats (group means summed in any order) to a relative 1e-9."""
    order = lambda t: tuple((x is None, str(round(x, 3)) if isinstance(x, float) else str(x)) for x in t)
    got, want = sorted(map(tuple, got), key=order), sorted(map(tuple, want), key=order)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for x, y in zip(g, w):
            assert (x == pytest.approx(y, rel=1e-9)) if isinstance(y, float) else x == y, f"{g} != {w}"


def test_rank_windows_match_brute_force(spark):
    # made-up products: ties, NULL prices, a NULL brand, one-row and all-NULL groups, a repeated row
    import random
    rnd = random.Random(7)
    rows = [(i, rnd.choice(["a", "b", None]), rnd.choice([None, 1.5, 2.0, 2.0, 3.25, 7.0, 9.5])) for i in range(60)]
    rows += [(100, "solo", 4.0), (101, "nulls", None), (102, "nulls", None), (103, "a", 2.0), (103, "a", 2.0)]
    df = spark.createDataFrame(rows, "k long, g string, v double")
    want_ranks, want_dists = _brute_windows(rows)
    got_ranks = [tuple(r) for r in windows.rank_windows(df, "g", "v", "k").collect()]
    got_dists = [tuple(r) for r in windows.distribution_windows(df, "g", "v", "k").collect()]
    _assert_same(got_ranks, want_ranks)
    _assert_same(got_dists, want_dists)



def test_latest_children_ties_and_orphans(spark):
    parents = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "pk long, name string")
    kids = [(10 + i, 1, T0 + dt.timedelta(days=i)) for i in range(4)] + [(20 + i, 2, T0) for i in range(4)]
    children = spark.createDataFrame(kids, "ck long, pk long, d timestamp_ntz")
    out = windows.latest_children(parents, children, "pk", "pk", "d", 3).collect()
    per = defaultdict(list)
    for r in out:
        per[r.pk].append(r.ck)
    assert sorted(per[1]) == [11, 12, 13] and sorted(per[2]) == [20, 21, 22, 23] and per[3] == [None]


def test_overloaded_members(spark):
    items = [("t1", 1, 0), ("t2", 1, 0), ("t3", 2, 0), ("t4", 2, 0), ("t5", 3, 1), ("t6", 3, 1), ("t7", 4, 1),
             ("t8", 3, 2)]
    df = spark.createDataFrame(items, "name string, user_id long, project_id long")
    got = sorted((r.user_id, r.project_id, tuple(r.tasks)) for r in
                 windows.overloaded_members(df, "user_id", "project_id", "name").collect())
    # user 1 and 2 hold exactly half of project 0; user 3 holds 2 of 3 in project 1
    assert got == [(3, 1, ("t5", "t6")), (3, 2, ("t8",))]
