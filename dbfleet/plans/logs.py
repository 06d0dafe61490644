"""Runnable log jobs over ``<root>/server_logs.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbfleet.operators import logs
from dbfleet.session import run_dir
from dbfleet.sources import sinks
from dbfleet.sources.fleet import read_table
from dbfleet.sources.logs import ERROR_LEVELS, PARSED_COLUMNS, parse_server_logs


def _parsed(spark: SparkSession, root: str, *markers: str) -> DataFrame:
    """Parsed log lines; with ``markers``, only raw lines containing one of them are parsed.

    A report that only looks at one kind of message passes the text that kind must contain
    (for example ``'duration: '``).  The substring test on the raw line is far cheaper than
    the prefix parse, and Spark evaluates it first, right after the scan.
    """
    logs = read_table(spark, root, "server_logs")
    if markers:
        cond = None
        for m in markers:
            c = F.col("value").contains(m)
            cond = c if cond is None else cond | c
        logs = logs.filter(cond)
    return parse_server_logs(logs)


def server_log_parse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every log line split into its prefix fields; unparsed lines are flagged.

    The lines are stored in ``out``.  ``<out>/parsed=false`` is the quarantine: the raw lines
    that did not parse, with host, log_file and line_no.
    """
    out = out or run_dir(spark, "server_log_parse")
    return sinks.store_parsed_logs(read_table(spark, root, "server_logs"), out).select(*PARSED_COLUMNS)


def auth_failure_audit(spark: SparkSession, root: str) -> DataFrame:
    return logs.auth_failure_audit(_parsed(spark, root, logs.AUTH_FAILURE))


def log_error_summary(spark: SparkSession, root: str) -> DataFrame:
    return logs.log_error_summary(_parsed(spark, root, *[f"{lv}:  " for lv in ("WARNING", *ERROR_LEVELS)]))


def log_message_patterns(spark: SparkSession, root: str) -> DataFrame:
    return logs.log_message_patterns(_parsed(spark, root))


def log_error_events(spark: SparkSession, root: str) -> DataFrame:
    """Logged errors, each with the detail, hint, context and statement lines written after it."""
    return logs.log_error_events(parse_server_logs(read_table(spark, root, "server_logs"), keep=["log_file", "line_no"]))


def slow_statement_log(spark: SparkSession, root: str) -> DataFrame:
    return logs.slow_statement_log(_parsed(spark, root, "duration: "))


def ddl_policy_violations(spark: SparkSession, root: str, protected: list[str] | None = None) -> DataFrame:
    """DDL by users who may not run it, on any object or on the ``protected`` ones."""
    return logs.ddl_policy_violations(_parsed(spark, root), protected=protected)


def write_logs_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Store parsed lines by day and unparsed ones in a quarantine; summarize what was stored."""
    out = run_dir(spark, "write_logs_by_day")
    return sinks.write_logs_by_day(read_table(spark, root, "server_logs"),
                                   f"{out}/lines", f"{out}/quarantine")
