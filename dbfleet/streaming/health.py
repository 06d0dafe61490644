"""Keyed state of the node-health stream: each host's probes by day, kept in Spark's state store."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

# Keyed map state needs this store; it is set only while a query starts.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}

PROBE = np.dtype([("at", "i8"), ("id", "i8"), ("ok", "?")])
DAY = 86_400 * 10**9
MOVES = "host string, day int, snapshot_ts timestamp_ntz, state string"
Health = tuple[bool, bool, int]  # is it down, the last probe's result, and how many probes in a row had it
START: Health = (False, True, 0)


class NodeHealth(StatefulProcessor):
    """UP and DOWN transitions of one host for every day that new probes change.

    Each day keeps its probes and the health before its first one, so new probes at the end cost
    only their own day.  A late probe has its day walked again, and the days after it as long as
    their starting health differs from before.  A row without a time stands for a day without transitions.
    """

    def __init__(self, down_after: int = 3, up_after: int = 2):
        self.needed = {False: down_after, True: up_after}

    def init(self, handle) -> None:
        self.days = handle.getMapState("days", "day int", "probes binary, down boolean, last boolean, run int")
        self.latest = handle.getValueState("latest", "day int, down boolean, last boolean, run int")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows))
        probes = np.empty(len(new), PROBE)
        probes["at"] = new["snapshot_ts"].to_numpy().astype("datetime64[ns]").astype("i8")
        probes["id"], probes["ok"] = new["poll_id"], new["connect_ok"].fillna(False).astype(bool)
        day_of = probes["at"] // DAY
        last_day, *now = self.latest.get() if self.latest.exists() else (None, *START)
        todo, known, out = set(day_of.tolist()), None, []
        while todo:
            day = min(todo)
            todo.remove(day)
            late = last_day is not None and day < last_day
            if late and known is None:
                known = sorted(k for (k,) in self.days.keys())
            stored, before = np.empty(0, PROBE), tuple(now)
            if self.days.containsKey((day,)):
                data, *before = self.days.getValue((day,))
                stored, before = np.frombuffer(data, PROBE), tuple(before)
            elif late:
                before = tuple(self.days.getValue((next(k for k in known if k > day),))[1:])
            both = np.unique(np.concatenate([stored, probes[day_of == day]]))
            after, moves = self.walk(before, both)
            self.days.updateValue((day,), (both.tobytes(), *before))
            out += [(key[0], day, *move) for move in moves or [(None, None)]]
            if not late:
                last_day, now = day, after
                continue
            following = next(k for k in known if k > day)
            data, *expected = self.days.getValue((following,))
            if tuple(expected) != after:
                self.days.updateValue((following,), (data, *after))
                todo.add(following)
        self.latest.update((last_day, *now))
        moves = pd.DataFrame(out, columns=["host", "day", "snapshot_ts", "state"])
        moves["snapshot_ts"] = pd.to_datetime(moves["snapshot_ts"])
        yield moves

    def walk(self, health: Health, probes: np.ndarray) -> tuple[Health, list[tuple[pd.Timestamp, str]]]:
        """Health after a day's probes, and the transitions at them."""
        down, last, run = health
        moves = []
        for at, ok in zip(probes["at"].tolist(), probes["ok"].tolist()):
            last, run = ok, run + 1 if ok == last else 1
            if ok == down and run >= self.needed[ok]:
                down = not ok
                moves.append((pd.Timestamp(at), "DOWN" if down else "UP"))
        return (down, last, run), moves

    def close(self) -> None:
        pass
