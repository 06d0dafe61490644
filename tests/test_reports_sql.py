"""Reports compared with their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from dbfleet.operators import  statements
from dbfleet.streaming import jobs as streaming

from .conftest import assert_same_rows, data_root, duck


def test_node_state_matches_reference_sql_with_outages(spark):
    # the smaller folders hold no failed probe; sf0.1 has outages of one to six polls
    root = data_root("sf0.1")
    assert_same_rows(streaming.stream_health_state(spark, root), duck(streaming.STREAM_HEALTH_STATE_SQL, root))
