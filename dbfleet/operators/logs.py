"""Reports over parsed server log lines (see ``dbfleet.sources.logs``).

``parsed`` is the output of ``parse_server_logs``.  The log table is the largest of the
fleet and one host may write a large share of it, so every report here is a filter and
a projection followed by an aggregate with map-side partial aggregation; none of them
collects a host's lines into one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbfleet.sources.logs import ERROR_LEVELS, SERVER_LOG_PARSE_SQL

AUTH_FAILURE = 'password authentication failed for user "'

# DDL that the policy watches: verb and object kind.
DDL_VERBS = ["CREATE", "ALTER", "DROP"]
DDL_OBJECTS = ["FUNCTION", "RULE", "TRIGGER", "TABLE"]


def auth_failure_audit(parsed: DataFrame) -> DataFrame:
    """Failed password logins per host, target user and day."""
    rows = parsed.filter(F.col("parsed") & (F.col("level") == "FATAL")
                         & F.col("message").startswith(AUTH_FAILURE))
    rest = F.substring(F.col("message"), len(AUTH_FAILURE) + 1, 1 << 30)
    user = F.substring_index(rest, '"', 1)
    rows = rows.filter(F.instr(rest, '"') > 0).select(
        "host", user.alias("target_user"), F.to_date("log_time").alias("day"), "client", "log_time")
    return rows.groupBy("host", "target_user", "day").agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("client").alias("clients"),
        F.min("log_time").alias("first_seen"), F.max("log_time").alias("last_seen"))


def hour_of(ts):
    """Start of the hour of a timestamp_ntz, as timestamp_ntz (independent of session zone)."""
    return F.to_timestamp_ntz(F.date_format(ts, "yyyy-MM-dd HH:00:00"))


def log_error_summary(parsed: DataFrame) -> DataFrame:
    """Warning and error lines per host, hour and level."""
    rows = parsed.filter(F.col("parsed") & F.col("level").isin("WARNING", *ERROR_LEVELS))
    return (rows.groupBy("host", hour_of("log_time").alias("hour"), "level")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("line_id").alias("first_line_id")))


def message_pattern(message):
    """Mask quoted literals and digit runs so that similar messages share one pattern."""
    p = F.regexp_replace(message, r"'[^']*'", "?")
    p = F.regexp_replace(p, r'"[^"]*"', "?")
    return F.regexp_replace(p, r"[0-9]+", "#")


def log_message_patterns(parsed: DataFrame) -> DataFrame:
    """Message patterns per level with counts, hosts and time range."""
    rows = parsed.filter(F.col("parsed")).select(
        "level", message_pattern(F.col("message")).alias("pattern"), "host", "log_time", "line_id")
    return rows.groupBy("level", "pattern").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("host").alias("hosts"),
        F.min("log_time").alias("first_seen"), F.max("log_time").alias("last_seen"),
        F.min("line_id").alias("example_line_id"))


_SLOW = r"^duration: ([0-9]+(?:\.[0-9]+)?) ms  statement: (.*)$"


def slow_statement_log(parsed: DataFrame, threshold_ms: float = 500) -> DataFrame:
    """Statements logged with their duration, at or above the threshold.

    The message is matched once: duration and statement come out of one rewrite joined by
    a separator, since every further reference to ``message`` would repeat the prefix parse
    that produced it.
    """
    sep = "\u0001"
    both = F.regexp_replace(F.col("message"), "(?s)" + _SLOW, "\u0002$1" + sep + "$2")
    rows = parsed.filter(F.col("parsed")).select(
        "line_id", "host", "log_time", "usename", "datname", F.split(both, sep, 2).alias("_p"))
    rows = rows.filter(F.startswith(F.element_at("_p", 1), F.lit("\u0002")))
    rows = rows.select("line_id", "host", "log_time", "usename", "datname",
                       F.substr(F.element_at("_p", 1), F.lit(2)).try_cast("double").alias("duration_ms"),
                       F.element_at("_p", 2).alias("statement"))
    return rows.filter(F.col("duration_ms") >= threshold_ms).select(
        "line_id", "host", "log_time", "usename", "datname", "duration_ms",
        F.upper(F.split(F.col("statement"), " ", 2)[0]).alias("command"), "statement")


_DDL = (r"(?is)^statement: (" + "|".join(DDL_VERBS) + ") (" + "|".join(DDL_OBJECTS)
        + r")(?: (.*))?$")


def ddl_policy_violations(parsed: DataFrame, allowed_users=("postgres",), protected: list[str] | None = None) -> DataFrame:
    """Create, alter or drop of functions, rules, triggers or tables by users not allowed.

    With ``protected`` only statements on these objects count, whatever their schema: "t" also stands for
    "public.t", while "public.t" is that table alone.
    """
    msg = F.col("message")
    rows = parsed.filter(F.col("parsed") & F.lower(msg).startswith("statement: ") & msg.rlike(_DDL))
    verb = F.upper(F.regexp_extract(msg, _DDL, 1))
    kind = F.upper(F.regexp_extract(msg, _DDL, 2))
    rest = F.regexp_extract(msg, _DDL, 3)
    obj = F.split(F.split(rest, " ", 2)[0], r"\(", 2)[0]
    out = rows.select("line_id", "host", "log_time", "usename",
                      F.concat(verb, F.lit(" "), kind).alias("tag"), obj.alias("object"))
    if protected is not None:
        plain = F.lower(F.replace("object", F.lit('"'), F.lit("")))
        names = [p.lower() for p in protected]
        out = out.filter(plain.isin(*names) | F.substring_index(plain, ".", -1).isin(*names))
    return out.filter(F.col("usename").isNull() | ~F.col("usename").isin(*allowed_users))


# Levels of lines that continue the message before them, and the event's column for each kept one.
FOLLOW_UPS = {"DETAIL": "detail", "HINT": "hint", "QUERY": None, "CONTEXT": "context", "STATEMENT": "statement", "LOCATION": None}


def log_error_events(parsed: DataFrame) -> DataFrame:
    """One row per error with the detail, hint, context and statement lines that belong to it.

    ``parsed`` also has ``log_file`` and ``line_no``.  Processes write to a file in turns, so a follow-up
    line belongs to the last other line of its own process.  Work is dealt by process and file, which
    no single host or file can overload, and only errors and their follow-up lines carry their text.
    """
    level, process, line = F.col("level"), ["host", "log_file", "pid"], F.struct("line_no", "line_id")
    is_error, follows = level.isin(*ERROR_LEVELS), level.isin(*FOLLOW_UPS)
    rows = parsed.filter("parsed").select(
        *process, "line_no", "line_id", "level", F.when(~follows, F.struct("line_id", is_error.alias("error"))).alias("_own"),
        F.when(is_error | follows, F.col("message")).alias("message"),
        *[F.when(is_error, F.col(c)).alias(c) for c in ("log_time", "usename", "datname")])
    so_far = Window.partitionBy(*process).orderBy("line_no", "line_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_event", F.last("_own", ignorenulls=True).over(so_far)).filter("_event.error")
    own = F.col("_own").isNotNull()
    events = rows.groupBy(*process, F.col("_event.line_id").alias("event_id")).agg(
        *[F.max(F.when(own, F.col(c))).alias(c) for c in ("log_time", "usename", "datname", "level", "message")],
        *[F.min_by("message", F.when(level == name, line)).alias(c) for name, c in FOLLOW_UPS.items() if c])
    return events.select(F.col("event_id").alias("line_id"), "host", "log_time", "pid", "usename", "datname", "level", "message",
                         "detail", "hint", "context", "statement")


# Reference SQL (DuckDB dialect) for failed password logins and for warning and error counts.
AUTH_FAILURE_AUDIT_SQL = f"""
WITH p AS ({SERVER_LOG_PARSE_SQL}),
f AS (SELECT host, CAST(log_time AS DATE) AS day, client, log_time,
             split_part(substr(message, length('password authentication failed for user "') + 1), '"', 1) AS target_user
      FROM p WHERE parsed AND level = 'FATAL' AND starts_with(message, 'password authentication failed for user "'))
SELECT host, target_user, day, count(*) AS failures, count(DISTINCT client) AS clients,
       min(log_time) AS first_seen, max(log_time) AS last_seen
FROM f GROUP BY host, target_user, day
"""

LOG_ERROR_SUMMARY_SQL = f"""
WITH p AS ({SERVER_LOG_PARSE_SQL})
SELECT host, date_trunc('hour', log_time) AS hour, level, count(*) AS lines, min(line_id) AS first_line_id
FROM p WHERE parsed AND level IN ('WARNING', 'ERROR', 'FATAL', 'PANIC')
GROUP BY host, date_trunc('hour', log_time), level
"""

# Reference SQL (DuckDB dialect) for slow statements and for DDL by users outside the allowed list.
SLOW_STATEMENT_LOG_SQL = rf"""
WITH p AS ({SERVER_LOG_PARSE_SQL}),
s AS (SELECT *, regexp_extract(message, '(?s)^duration: ([0-9]+(?:\.[0-9]+)?) ms  statement: (.*)$', ['d', 'st']) AS m
      FROM p WHERE parsed AND regexp_matches(message, '(?s)^duration: ([0-9]+(?:\.[0-9]+)?) ms  statement: (.*)$'))
SELECT line_id, host, log_time, usename, datname, CAST(m.d AS DOUBLE) AS duration_ms,
       upper(split_part(m.st, ' ', 1)) AS command, m.st AS statement
FROM s WHERE CAST(m.d AS DOUBLE) >= 500
"""

DDL_POLICY_VIOLATIONS_SQL = rf"""
WITH p AS ({SERVER_LOG_PARSE_SQL}),
d AS (SELECT *, regexp_extract(message, '(?is)^statement: (create|alter|drop) (function|rule|trigger|table)(?: (.*))?$',
                               ['verb', 'kind', 'rest']) AS m
      FROM p WHERE parsed
        AND regexp_matches(message, '(?is)^statement: (create|alter|drop) (function|rule|trigger|table)(?: (.*))?$'))
SELECT line_id, host, log_time, usename, upper(m.verb) || ' ' || upper(m.kind) AS tag,
       split_part(split_part(m.rest, ' ', 1), '(', 1) AS object
FROM d WHERE usename IS NULL OR usename <> 'postgres'
"""


# Reference SQL (DuckDB dialect) for message patterns per level.
LOG_MESSAGE_PATTERNS_SQL = f"""
WITH p AS ({SERVER_LOG_PARSE_SQL}),
m AS (SELECT level, host, log_time, line_id,
             regexp_replace(regexp_replace(regexp_replace(message, '''[^'']*''', '?', 'g'),
                                           '"[^"]*"', '?', 'g'), '[0-9]+', '#', 'g') AS pattern
      FROM p WHERE parsed)
SELECT level, pattern, count(*) AS lines, count(DISTINCT host) AS hosts, min(log_time) AS first_seen,
       max(log_time) AS last_seen, min(line_id) AS example_line_id
FROM m GROUP BY level, pattern
"""


# Reference SQL (DuckDB dialect) for errors with their follow-up lines: each follow-up line looks up the last other line
# of its process.
LOG_ERROR_EVENTS_SQL = f"""
WITH p AS ({SERVER_LOG_PARSE_SQL}),
l AS (SELECT p.*, s.log_file, s.line_no, p.level IN ('DETAIL', 'HINT', 'QUERY', 'CONTEXT', 'STATEMENT', 'LOCATION') AS follows
      FROM p JOIN server_logs s USING (line_id) WHERE p.parsed),
o AS (SELECT *, sum(CASE WHEN follows THEN 0 ELSE 1 END) OVER (PARTITION BY host, log_file, pid ORDER BY line_no, line_id
                                                              ROWS UNBOUNDED PRECEDING) AS head FROM l),
e AS (SELECT * FROM o WHERE level IN ('ERROR', 'FATAL', 'PANIC')),
f AS (SELECT host, log_file, pid, head, level, arg_min(message, (line_no, line_id)) AS message FROM o WHERE follows GROUP BY ALL)
SELECT e.line_id, e.host, e.log_time, e.pid, e.usename, e.datname, e.level, e.message,
       max(f.message) FILTER (WHERE f.level = 'DETAIL') AS detail, max(f.message) FILTER (WHERE f.level = 'HINT') AS hint,
       max(f.message) FILTER (WHERE f.level = 'CONTEXT') AS context, max(f.message) FILTER (WHERE f.level = 'STATEMENT') AS statement
FROM e LEFT JOIN f ON f.host = e.host AND f.log_file = e.log_file AND f.pid IS NOT DISTINCT FROM e.pid AND f.head = e.head
GROUP BY ALL
"""
