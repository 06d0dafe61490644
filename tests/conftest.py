"""Shared fixtures: one local Spark session, the test-data folders and result comparison.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1`` and
``odd`` (a small copy of the tables with NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from dbfleet.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]

FLEET_TABLES = ["inventory_services", "inventory_items", "inventory_links", "inventory_attributes", "host_polls", "setting_polls", "database_polls", "relation_polls", "session_polls",
                "lock_polls", "statement_polls", "role_polls", "admin_requests", "rule_requests",
                "server_logs", "backup_jobs"]


def data_root(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = str(tmp_path_factory.mktemp("spark"))
    session = build_session("local[4]", "dbfleet-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": scratch,
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch + "/rdd")
    yield session
    session.stop()


def duck(sql: str, root: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB over the fleet tables under ``root`` registered as views."""
    con = duckdb.connect()
    for t in FLEET_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        # DuckDB dates reach pandas as midnight timestamps
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for _, r in df.iterrows()]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    """Same multiset of rows, column by column in the Spark result's order."""
    cols = spark_df.columns
    got = rows_of(spark_df.toPandas(), cols)
    want = rows_of(expected[cols], cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
