"""Server log lines: splitting the line prefix into fields.

Hosts write one of three ``log_line_prefix`` formats:

* A: ``%m %h %d %u %a %p %i `` - time, client, database, user, application, pid, tag
* B: ``%m [%p] ``              - time and pid
* C: ``%m [%p] %h %d %u %i ``  - time, pid, client, database, user, tag

after which the server writes ``LEVEL:  message``.  Client, database and user never hold
spaces, the application and the command tag may, and messages may hold text like a level or a
number.  Of all ways to read a line, the one with the earliest level counts, so what follows a level is
never taken for one; then the formats in the order A, C, B; then the longest application.  A line
that no format fits is kept, flagged ``parsed = false``.

A line costs a single regular-expression pass: lookaheads read its start in each format, and the
match is rewritten into their groups joined by a separator and split once, instead of extracting every
group with a pass of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Message severities the server writes after the prefix.
LEVELS = ["DEBUG1", "DEBUG2", "DEBUG3", "DEBUG4", "DEBUG5", "INFO", "NOTICE", "WARNING", "ERROR",
          "LOG", "FATAL", "PANIC", "DETAIL", "HINT", "QUERY", "CONTEXT", "STATEMENT", "LOCATION"]

ERROR_LEVELS = ["ERROR", "FATAL", "PANIC"]

_TIME = r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}) UTC "
_AFTER_TIME = ".{28}"
_LEVEL = "(" + "|".join(LEVELS) + "):  "
_WORD = r"([^ ]*) "

# Start of a line up to its message in each format, and the fields of the groups.  Every part is as short as can be, which
# finds the earliest level.  In A the first number counts as pid for now: if no level follows it, none follows a later one.
FORMATS = {
    "A": (rf"{_WORD}{_WORD}{_WORD}(?>(.*?) (\d+) )(.*?) {_LEVEL}", ["client", "datname", "usename", "application", "pid", "command_tag", "level"]),
    "C": (rf"\[(\d+)\] {_WORD}{_WORD}{_WORD}(.*?) {_LEVEL}", ["pid", "client", "datname", "usename", "command_tag", "level"]),
    "B": (rf"\[(\d+)\] {_LEVEL}", ["pid", "level"]),
}

# An application, pid and command tag with a later number that can be the pid as well.
_LONGER_APPLICATION = r"^(.*) (\d+) (.*)$"

_SEP = "\u0001"
_MARK = "\u0002"
# How a line's own separator characters are written while it is taken apart.
_ESCAPED = [("\u0003", "\u0003c"), (_MARK, "\u0003b"), (_SEP, "\u0003a")]

PARSED_COLUMNS = ["line_id", "host", "log_time", "pid", "client", "datname", "usename",
                  "application", "command_tag", "level", "message", "parsed"]


def _line_starts() -> tuple[str, dict[str, int], int]:
    """One pattern for the start of a line in every format, and the place of each format's first group.

    Group 1 is the time; a format's first group holds all of the line before its message.
    """
    places, pattern, n = {}, f"(?s)^(?={_TIME})", 2
    for name, (start, fields) in FORMATS.items():
        places[name] = n
        pattern += f"(?=({_AFTER_TIME}{start})?)"
        n += 1 + len(fields)
    return pattern, places, n - 1


def _escaped(c):
    for plain, written in _ESCAPED:
        c = F.replace(c, F.lit(plain), F.lit(written))
    return c


def _restored(c):
    for plain, written in reversed(_ESCAPED):
        c = F.replace(c, F.lit(written), F.lit(plain))
    return c


def parse_server_logs(logs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per log line with its prefix fields; unparsed lines keep the raw text.

    ``keep`` lists further input columns to carry along (for example ``log_file`` and
    ``line_no`` for the quarantine).
    """
    keep = keep or []
    pattern, places, n_groups = _line_starts()
    # A line that starts with a time gets MARK and the groups in front, joined by SEP (groups of
    # formats that don't fit come out empty), and follows them itself.
    groups = _MARK + _SEP + _SEP.join(f"${i + 1}" for i in range(n_groups)) + _SEP
    rewritten = F.regexp_replace(_escaped(F.col("value")), F.lit(pattern), F.lit(groups))
    df = logs.select("line_id", "host", *keep, "value",
                     F.split(rewritten, _SEP, n_groups + 2).alias("_parts"))
    part = lambda k: F.element_at("_parts", k + 1)
    timed = F.element_at("_parts", 1) == _MARK
    size = {name: F.when(timed, F.nullif(F.length(part(place)), F.lit(0))) for name, place in places.items()}
    # an impossible date leaves a line unparsed
    log_time = F.when(timed, part(1).try_cast("timestamp_ntz"))
    df = df.select("*", log_time.alias("_time"), F.when(log_time.isNotNull(), F.least(*size.values())).alias("_start"))
    fmt = F.lit(None).cast("string")
    for name in reversed(FORMATS):
        fmt = F.when(F.col("_start") == size[name], name).otherwise(fmt)
    df = df.withColumn("_fmt", fmt)

    def field(f: str):
        expr = F.lit(None).cast("string")
        for name, (_, fields) in FORMATS.items():
            if f in fields:
                expr = F.when(F.col("_fmt") == name, part(places[name] + 1 + fields.index(f))).otherwise(expr)
        return expr

    # Rarely a later number can be the pid too.
    names = ["application", "pid", "command_tag"]
    joined = F.concat_ws(" ", *[field(f) for f in names])
    again = (F.col("_fmt") == "A") & field("command_tag").rlike(r"(^| )\d+ ")
    settled = {f: F.when(again, F.regexp_extract(joined, "(?s)" + _LONGER_APPLICATION, k)).otherwise(field(f)) for k, f in enumerate(names, 1)}

    def nonempty(f: str):
        return _restored(F.nullif(settled.get(f, field(f)), F.lit("")))

    parsed = F.col("_fmt").isNotNull()
    message = F.substr(part(n_groups + 1), F.col("_start") + 1)
    fields = F.struct(
        F.when(parsed, F.col("_time")).alias("log_time"),
        nonempty("pid").try_cast("int").alias("pid"),
        nonempty("client").alias("client"), nonempty("datname").alias("datname"),
        nonempty("usename").alias("usename"), nonempty("application").alias("application"),
        nonempty("command_tag").alias("command_tag"), nonempty("level").alias("level"),
        F.when(parsed, _restored(message)).otherwise(F.col("value")).alias("message"),
        parsed.alias("parsed"))
    # The fields leave through a one-row generator.  Catalyst pushes a filter down through
    # projections by substituting each column's expression, so a report filtering on
    # ``message`` or ``level`` would repeat the whole-line regex once per reference; a
    # filter on a generator's output stays above it, and the regex runs once per line.
    return df.select("line_id", "host", *keep, F.inline(F.array(fields)))


# Reference SQL (DuckDB dialect) for the parsed lines: the shortest start of the line in each format, then the fields of the
# shortest of these.
_SQL_TIME = r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}) UTC"
_SQL_LEVEL = r"(?:DEBUG[1-5]|INFO|NOTICE|WARNING|ERROR|LOG|FATAL|PANIC|DETAIL|HINT|QUERY|CONTEXT|STATEMENT|LOCATION)"

SERVER_LOG_PARSE_SQL = rf"""
WITH h AS (SELECT line_id, host, value,
                  nullif(regexp_extract(value, '(?s)^{_SQL_TIME} [^ ]* [^ ]* [^ ]* .*? \d+ .*? {_SQL_LEVEL}:  ', 0), '') AS a,
                  nullif(regexp_extract(value, '(?s)^{_SQL_TIME} \[\d+\] [^ ]* [^ ]* [^ ]* .*? {_SQL_LEVEL}:  ', 0), '') AS c,
                  nullif(regexp_extract(value, '(?s)^{_SQL_TIME} \[\d+\] {_SQL_LEVEL}:  ', 0), '') AS b
           FROM server_logs),
f AS (SELECT *, least(length(a), length(c), length(b)) AS n,
             CASE WHEN TRY_CAST(regexp_extract(value, '(?s)^{_SQL_TIME}', 1) AS TIMESTAMP) IS NULL THEN NULL
                  WHEN length(a) = n THEN 'A' WHEN length(c) = n THEN 'C' WHEN length(b) = n THEN 'B' END AS fmt FROM h),
p AS (SELECT *, CASE fmt
        WHEN 'A' THEN regexp_extract(a, '(?s)^{_SQL_TIME} ([^ ]*) ([^ ]*) ([^ ]*) (.*) (\d+) (.*) ({_SQL_LEVEL}):  $', ['t', 'client', 'db', 'usr', 'app', 'pid', 'tag', 'lvl'])
        WHEN 'C' THEN regexp_extract(c, '(?s)^{_SQL_TIME} \[(\d+)\] ([^ ]*) ([^ ]*) ([^ ]*) (.*)() ({_SQL_LEVEL}):  $', ['t', 'pid', 'client', 'db', 'usr', 'tag', 'app', 'lvl'])
        WHEN 'B' THEN regexp_extract(b, '(?s)^{_SQL_TIME} \[(\d+)\]()()()()() ({_SQL_LEVEL}):  $', ['t', 'pid', 'client', 'db', 'usr', 'tag', 'app', 'lvl']) END AS m FROM f)
SELECT line_id, host, TRY_CAST(m.t AS TIMESTAMP) AS log_time, TRY_CAST(m.pid AS INTEGER) AS pid, nullif(m.client, '') AS client, nullif(m.db, '') AS datname,
       nullif(m.usr, '') AS usename, nullif(m.app, '') AS application, nullif(m.tag, '') AS command_tag, m.lvl AS level,
       CASE WHEN fmt IS NULL THEN value ELSE substr(value, n + 1) END AS message, fmt IS NOT NULL AS parsed
FROM p
"""
