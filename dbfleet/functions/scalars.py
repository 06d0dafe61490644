"""Column expressions shared by the reports.

All of them are built from native Spark functions, so they stay inside whole-stage
code generation and run the same way inside DataFrame code and SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Schemas of the server's own catalog; "user" objects are those outside them.
SYSTEM_SCHEMAS = ["pg_catalog", "information_schema"]

# Databases every server has, plus the monitoring extension's; per-database reports skip them.
SERVICE_DATABASES = ["postgres", "powa", "template0", "template1"]

# Units of a human-readable size, in steps of 1024.
SIZE_UNITS = ["bytes", "kB", "MB", "GB", "TB"]


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_user_schema(schema: str | Column = "schemaname") -> Column:
    """True outside the system schemas and the toast schemas."""
    s = col_(schema)
    return ~s.isin(*SYSTEM_SCHEMAS) & ~s.startswith("pg_toast")


def is_user_database(datname: str | Column = "datname") -> Column:
    return ~col_(datname).isin(*SERVICE_DATABASES)


def size_pretty(num_bytes: str | Column) -> Column:
    """Readable size: the first unit whose half-up rounded value is below 10240.

    10239 -> '10239 bytes', 10240 -> '10 kB', 10485760 -> '10 MB'.  Terabytes always end
    the chain.  Integer arithmetic keeps it exact for any long.
    """
    b = col_(num_bytes).cast("long")
    expr = None
    for k in range(len(SIZE_UNITS) - 1, -1, -1):
        if k == 0:
            scaled = b
        else:
            half = 1 << (10 * k - 1)
            # half-up rounding of b / 1024^k, symmetric for negative values
            scaled = F.when(b >= 0, F.floor((b + F.lit(half)) / F.lit(1 << (10 * k)))) \
                      .otherwise(-F.floor((-b + F.lit(half)) / F.lit(1 << (10 * k))))
            scaled = scaled.cast("long")
        text = F.concat(scaled.cast("string"), F.lit(" " + SIZE_UNITS[k]))
        if expr is None:
            expr = text
        else:
            expr = F.when(F.abs(scaled) < 10240, text).otherwise(expr)
    return F.when(b.isNull(), F.lit(None).cast("string")).otherwise(expr)


def xid_age(xid: str | Column, current: str | Column) -> Column:
    """Signed 32-bit distance from a transaction id to the current one.

    Ids below 3 are the server's permanent ids and count as the maximum age.
    """
    x = col_(xid).cast("long")
    cur = col_(current).cast("long")
    age = F.pmod(cur - x + F.lit(1 << 31), F.lit(1 << 32)) - F.lit(1 << 31)
    return F.when(x < 3, F.lit((1 << 31) - 1).cast("long")).otherwise(age.cast("long"))


def relation_option(options: str | Column, key: str) -> Column:
    """Value of the first ``key=value`` entry of an option array, or NULL."""
    prefix = key + "="
    hits = F.filter(col_(options), lambda o: o.startswith(prefix))
    first = F.try_element_at(hits, F.lit(1))
    return F.substring(first, len(prefix) + 1, 1 << 30)


def qualified_name(schema: str | Column, name: str | Column) -> Column:
    """``schema.name`` with each part double-quoted unless it is a plain identifier."""
    return F.concat(quote_ident(schema), F.lit("."), quote_ident(name))


def quote_ident(ident: str | Column) -> Column:
    i = col_(ident)
    plain = i.rlike(r"^[a-z_][a-z0-9_]*\z")
    quoted = F.concat(F.lit('"'), F.replace(i, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(plain, i).otherwise(quoted)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds as a double, microsecond exact."""
    return (F.unix_micros(col_(later).cast("timestamp")) -
            F.unix_micros(col_(earlier).cast("timestamp"))) / F.lit(1_000_000.0)


def ntz_to_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a wall-clock (UTC) timestamp_ntz."""
    return F.unix_micros(F.to_utc_timestamp(col_(ts).cast("timestamp"),
                                            F.current_timezone()))


def md5_digest(password: str | Column, user: str | Column) -> Column:
    """The server's password digest: 'md5' + hex md5 of password followed by user name."""
    return F.concat(F.lit("md5"), F.md5(F.concat(col_(password), col_(user))))


def sha256_text(value: str | Column) -> Column:
    """Text form of a SHA-256 digest as the server prints bytea: '\\x' + lower-case hex."""
    return F.concat(F.lit("\\x"), F.sha2(col_(value).cast("binary"), 256))


def clean(c: str | Column) -> Column:
    """Trimmed text."""
    return F.trim(col_(c))


def clean_lower(c: str | Column) -> Column:
    return F.lower(F.trim(col_(c)))


def format_ts(c: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Timestamps as text: to the second by default, ``yyyy-MM-dd HH:mm`` to the minute,
    ``yyyyMMdd_HHmmss`` for file-name stamps."""
    return F.date_format(col_(c), pattern)


def format_count(c: str | Column, width: int = 14) -> Column:
    """A count rounded to a whole number, with thousands separators, right-aligned in ``width``."""
    return F.lpad(F.format_number(F.round(col_(c).cast("double")), 0), width, " ")


def round_half_up(c: str | Column, places: int) -> Column:
    """Half-up rounding of a double through an exact decimal, returned as double."""
    return F.round(col_(c).cast("decimal(38,10)"), places).cast("double")
