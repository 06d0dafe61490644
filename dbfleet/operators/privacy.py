"""Masking, encryption and password digests over ``admin_requests``.

Masking produces the dataset a masked role should see; it does not enforce access.
Encryption is AES-256-GCM with a caller's 32-byte key and a fresh random nonce per
value, so equal passwords give different ciphertexts.  Keys travel as data, so that neither
plans nor event logs hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbfleet.functions.scalars import md5_digest, sha256_text
from dbfleet.sources.fleet import drop_copies

# Stand-in requester names shown to masked roles, chosen by a seeded hash of the row key.
STAND_IN_NAMES = ["alder", "birch", "cedar", "elm", "fir", "hazel", "oak", "yew"]

PASSWORD_MASK = "********"


def mask_partial(c, prefix: int = 2, padding: str = "******", suffix: int = 2):
    """Keep the first ``prefix`` and last ``suffix`` characters around a fixed padding."""
    col = F.col(c) if isinstance(c, str) else c
    head = F.substring(col, 1, prefix) if prefix else F.lit("")
    tail = F.expr("''") if not suffix else F.right(col, F.lit(suffix))
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.concat(head, F.lit(padding), tail))


def stand_in_name(seed: str, key, names: list[str] = STAND_IN_NAMES):
    """A name picked by the first 8 hex digits of md5(seed ':' key), the same on every retry."""
    h = F.md5(F.concat(F.lit(seed + ":"), key.cast("string")))
    idx = F.pmod(F.conv(F.substring(h, 1, 8), 16, 10).cast("long"), F.lit(len(names)))
    return F.element_at(F.array(*[F.lit(n) for n in names]), (idx + 1).cast("int"))


def masked_view(requests: DataFrame, role: str, masked_roles=("auditor",), seed: str = "fleet") -> DataFrame:
    """Administration requests as ``role`` sees them: masked for masked roles, raw otherwise."""
    if role not in masked_roles:
        return requests
    cols = []
    for name in requests.columns:
        if name == "username":
            cols.append(mask_partial("username").alias("username"))
        elif name == "password":
            cols.append(F.when(F.col("password").isNotNull(), F.lit(PASSWORD_MASK)).alias("password"))
        elif name == "requested_by":
            cols.append(F.when(F.col("requested_by").isNotNull(),
                               stand_in_name(seed, F.col("request_id"))).alias("requested_by"))
        else:
            cols.append(F.col(name))
    return requests.select(*cols)


def _with_key(df: DataFrame, key: bytes) -> DataFrame:
    """Add the key as column ``_key`` from a broadcast one-row table.

    A literal would show up in plan texts and event logs; data doesn't.
    """
    if len(key) != 32:
        raise ValueError("key must be 32 bytes")
    return df.join(F.broadcast(df.sparkSession.createDataFrame([(bytearray(key),)], "_key binary")))


def encrypt_column(df: DataFrame, col: str, key: bytes, out: str | None = None) -> DataFrame:
    """Replace ``col`` (or add ``out``) with its AES-256-GCM ciphertext."""
    cipher = F.aes_encrypt(F.col(col).cast("binary"), F.col("_key"), F.lit("GCM"))
    return _with_key(df, key).withColumn(out or col, F.when(F.col(col).isNotNull(), cipher)).drop("_key")


def decrypt_column(df: DataFrame, col: str, key: bytes, out: str | None = None, strict: bool = True) -> DataFrame:
    """Replace ``col`` (or add ``out``) with the plain text of its ciphertext.

    A wrong key or changed value fails, or gives NULL if not strict.
    """
    fn = F.aes_decrypt if strict else F.try_aes_decrypt
    return _with_key(df, key).withColumn(out or col, fn(F.col(col), F.col("_key"), F.lit("GCM")).cast("string")).drop("_key")


def password_hash_lookup(requests: DataFrame) -> DataFrame:
    """Requests whose password digest equals the digest of a create-user password."""
    rows = drop_copies(requests.filter(F.col("password").isNotNull())
                       .select("request_id", "host", "username", "password", "action"), "admin_requests")
    hashed = rows.withColumn("digest", sha256_text("password"))
    probes = (rows.filter(F.lower(F.trim("action")) == "create_user")
              .select(sha256_text("password").alias("digest")).distinct())
    return hashed.join(probes, "digest", "left_semi").select("request_id", "host", "username", "digest")


def password_reuse_check(requests: DataFrame, n: int = 10, per_user: bool = True) -> DataFrame:
    """Reset requests rejected when the digest is among the user's ``n`` latest earlier ones."""
    from pyspark.sql import Window

    rows = drop_copies(requests.filter(F.lower(F.trim("action")).isin("create_user", "reset_password")),
                       "admin_requests")
    rows = rows.select("request_id", "host", F.trim("username").alias("username"),
                       F.lower(F.trim("action")).alias("action"), "password", "requested_at")
    rows = rows.withColumn("digest", md5_digest("password", "username"))
    part = ["host", "username"] if per_user else ["host"]
    w = Window.partitionBy(*part).orderBy("requested_at", "request_id").rowsBetween(-n, -1)
    rows = rows.withColumn("_earlier", F.collect_list("digest").over(w))
    resets = rows.filter(F.col("action") == "reset_password")
    accepted = F.col("password").isNotNull() & ~F.coalesce(F.array_contains("_earlier", F.col("digest")),
                                                           F.lit(False))
    return resets.select("request_id", "host", "username", "digest", accepted.alias("accepted"),
                         F.when(accepted, F.col("requested_at") + F.expr("INTERVAL 6 MONTH")).alias("valid_until"))


# Reference SQL (DuckDB dialect) for the digest lookup.
PASSWORD_HASH_LOOKUP_SQL = """
WITH r AS (SELECT DISTINCT request_id, host, username, password, action FROM admin_requests
           WHERE password IS NOT NULL),
p AS (SELECT DISTINCT '\\x' || sha256(password) AS digest FROM r WHERE lower(trim(action)) = 'create_user')
SELECT request_id, host, username, '\\x' || sha256(password) AS digest
FROM r WHERE '\\x' || sha256(password) IN (SELECT digest FROM p)
"""


# Reference SQL (DuckDB dialect) for the masked view seen by 'auditor' (seed 'fleet') and for
# password reuse against the last ten digests.
MASK_ADMIN_REQUESTS_SQL = """
SELECT request_id, host, datname, requested_at, action,
       CASE WHEN username IS NOT NULL THEN left(username, 2) || '******' || right(username, 2) END AS username,
       rolename, CASE WHEN password IS NOT NULL THEN '********' END AS password, privilege, schema_name, object_name,
       CASE WHEN request_id IS NOT NULL THEN
         ['alder', 'birch', 'cedar', 'elm', 'fir', 'hazel', 'oak', 'yew'][
           CAST(('0x' || substr(md5('fleet:' || CAST(request_id AS VARCHAR)), 1, 8))::UBIGINT % 8 AS INTEGER) + 1] END
       AS requested_by
FROM admin_requests
"""

PASSWORD_REUSE_CHECK_SQL = """
WITH r AS (SELECT request_id, any_value(host) AS host, any_value(requested_at) AS requested_at,
                  any_value(lower(trim(action))) AS action, any_value(trim(username)) AS username,
                  any_value(password) AS password
           FROM (SELECT DISTINCT * FROM admin_requests
                 WHERE lower(trim(action)) IN ('create_user', 'reset_password'))
           GROUP BY request_id),
d AS (SELECT *, 'md5' || md5(password || username) AS digest FROM r),
w AS (SELECT *, list(digest) OVER (PARTITION BY host, username ORDER BY requested_at, request_id
                                   ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS earlier FROM d)
SELECT request_id, host, username, digest,
       password IS NOT NULL AND NOT coalesce(list_contains(earlier, digest), false) AS accepted,
       CASE WHEN password IS NOT NULL AND NOT coalesce(list_contains(earlier, digest), false)
            THEN requested_at + INTERVAL 6 MONTH END AS valid_until
FROM w WHERE action = 'reset_password'
"""
