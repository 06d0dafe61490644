"""Runnable activity, alarm, instance and statement reports over the tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dbfleet.operators import activity, alarms, instances, statements
from dbfleet.sources.fleet import read_table

REGRESSIONS_SINCE = "2024-03-10 00:00:00"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# sessions and locks

def statement_regressions(spark: SparkSession, root: str, since: str = REGRESSIONS_SINCE) -> DataFrame:
    """Each statement's mean time since ``since`` beside its mean time before."""
    return statements.statement_regressions(_t(spark, root, "statement_polls"), since)


def index_advice(spark: SparkSession, root: str) -> DataFrame:
    """Columns that costly statements filter by and no index starts with."""
    return statements.index_advice(_t(spark, root, "statement_polls"), _t(spark, root, "relation_polls"))


def node_role_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which each node stayed primary, standby or down."""
    return instances.node_role_history(_t(spark, root, "host_polls"))


def database_growth_daily(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free daily sizes of every user database."""
    return instances.database_growth_daily(_t(spark, root, "database_polls"))


def running_queries(spark: SparkSession, root: str) -> DataFrame:
    return activity.running_queries(_t(spark, root, "session_polls"))


def long_running_queries(spark: SparkSession, root: str) -> DataFrame:
    return activity.long_running_queries(_t(spark, root, "session_polls"))


def transaction_ages(spark: SparkSession, root: str) -> DataFrame:
    return activity.transaction_ages(_t(spark, root, "session_polls"))


def idle_in_transaction(spark: SparkSession, root: str) -> DataFrame:
    return activity.idle_in_transaction(_t(spark, root, "session_polls"))


def waiting_sessions(spark: SparkSession, root: str) -> DataFrame:
    return activity.waiting_sessions(_t(spark, root, "session_polls"))


def connections_by_client(spark: SparkSession, root: str) -> DataFrame:
    return activity.connections_by_client(_t(spark, root, "session_polls"))


def blocking_locks(spark: SparkSession, root: str) -> DataFrame:
    return activity.blocking_locks(_t(spark, root, "lock_polls"), _t(spark, root, "session_polls"))


def lock_waiter_count(spark: SparkSession, root: str) -> DataFrame:
    return activity.lock_waiter_count(_t(spark, root, "lock_polls"), _t(spark, root, "host_polls"))


def connection_usage(spark: SparkSession, root: str) -> DataFrame:
    return activity.connection_usage(_t(spark, root, "session_polls"), _t(spark, root, "setting_polls"),
                                     _t(spark, root, "host_polls"))


def xmin_holders(spark: SparkSession, root: str) -> DataFrame:
    return activity.xmin_holders(_t(spark, root, "session_polls"), _t(spark, root, "host_polls"))


# alarms

def active_session_alarm(spark: SparkSession, root: str) -> DataFrame:
    return alarms.active_session_alarm(_t(spark, root, "session_polls"), _t(spark, root, "host_polls"))


def connection_limit_alarm(spark: SparkSession, root: str) -> DataFrame:
    return alarms.connection_limit_alarm(_t(spark, root, "session_polls"),
                                         _t(spark, root, "setting_polls"), _t(spark, root, "host_polls"))


# instances and databases

def node_roles(spark: SparkSession, root: str) -> DataFrame:
    return instances.node_roles(_t(spark, root, "host_polls"))


def bgwriter_health(spark: SparkSession, root: str) -> DataFrame:
    return instances.bgwriter_health(_t(spark, root, "host_polls"))


def replication_lag(spark: SparkSession, root: str) -> DataFrame:
    return instances.replication_lag(_t(spark, root, "host_polls"))


def config_advice(spark: SparkSession, root: str) -> DataFrame:
    return instances.config_advice(_t(spark, root, "host_polls"), _t(spark, root, "setting_polls"))


def xid_wraparound_risk(spark: SparkSession, root: str) -> DataFrame:
    return instances.xid_wraparound_risk(_t(spark, root, "database_polls"), _t(spark, root, "host_polls"))


def cache_hit_ratio(spark: SparkSession, root: str) -> DataFrame:
    return instances.cache_hit_ratio(_t(spark, root, "database_polls"))


def database_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return instances.database_anomalies(_t(spark, root, "database_polls"))


def database_sizes(spark: SparkSession, root: str) -> DataFrame:
    return instances.database_sizes(_t(spark, root, "database_polls"))


def database_throughput(spark: SparkSession, root: str) -> DataFrame:
    return instances.database_throughput(_t(spark, root, "database_polls"))


# statements

def top_statements(spark: SparkSession, root: str) -> DataFrame:
    return statements.top_statements(_t(spark, root, "statement_polls"))


def statements_by_io(spark: SparkSession, root: str) -> DataFrame:
    return statements.statements_by_io(_t(spark, root, "statement_polls"))


def mean_statement_time(spark: SparkSession, root: str) -> DataFrame:
    return statements.mean_statement_time(_t(spark, root, "statement_polls"))


def statement_deltas(spark: SparkSession, root: str) -> DataFrame:
    return statements.statement_deltas(_t(spark, root, "statement_polls"))
