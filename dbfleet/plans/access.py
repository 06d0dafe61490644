"""Runnable role, privilege, access-rule, masking and account jobs over the tables under ``root``.

Jobs that change state (the rule queue, the audit table, the encrypted request copy) write
into a fresh run folder under the session's shared folder and return what they wrote, so
a rerun never sees a half-written table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbfleet.operators import access, admin, privacy
from dbfleet.operators import storage as storage_ops
from dbfleet.session import run_dir
from dbfleet.sources import sinks
from dbfleet.sources.fleet import read_table

# The time at which the batch jobs below are evaluated unless a caller passes another.
AS_OF = "2024-03-11 00:00:00"
REBUILD_DAY = "2024-06-30"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ---------------------------------------------------------------- roles and privileges

def role_privileges(spark: SparkSession, root: str, role: str | None = None) -> DataFrame:
    return access.role_privileges(_t(spark, root, "relation_polls"), _t(spark, root, "role_polls"), role)


def roles_with_grants(spark: SparkSession, root: str) -> DataFrame:
    return access.roles_with_grants(_t(spark, root, "relation_polls"), _t(spark, root, "role_polls"))


def user_roles(spark: SparkSession, root: str, user: str | None = None) -> DataFrame:
    return access.user_roles(_t(spark, root, "role_polls"), user)


def role_memberships(spark: SparkSession, root: str) -> DataFrame:
    return access.role_memberships(_t(spark, root, "role_polls"))


def effective_role_closure(spark: SparkSession, root: str) -> DataFrame:
    return access.effective_role_closure(_t(spark, root, "role_polls"))


# ---------------------------------------------------------------- client access rules

def access_rule_audit(spark: SparkSession, root: str) -> DataFrame:
    return access.access_rule_audit(_t(spark, root, "rule_requests"), _t(spark, root, "host_polls"),
                                    _t(spark, root, "database_polls"))


def audited_rules(spark: SparkSession, root: str, by: str = "database") -> DataFrame:
    return access.audited_rules(_t(spark, root, "rule_requests"), _t(spark, root, "host_polls"),
                                _t(spark, root, "database_polls"), by)


def access_rule_queue_run(spark: SparkSession, root: str, as_of: str = AS_OF,
                          out: str | None = None) -> DataFrame:
    """Validate and render pending rules, append the lines per cluster and write the queue back.

    ``out`` holds the queue state between runs: ``<out>/queue`` (versioned) and
    ``<out>/rules/cluster_name=<c>/run=<n>`` (access-file lines of run n).  A run starts from the
    newest queue version when there is one, so a rule already marked DONE is not rendered
    again.  A run that failed before it stored the queue has the number of the next one, which
    replaces its lines.
    """
    out = out or run_dir(spark, "access_rule_queue")
    queue_path = f"{out}/queue"
    rules = sinks.read_latest(spark, queue_path) or _t(spark, root, "rule_requests")
    outcomes = access.access_rule_queue(rules, as_of).persist()
    try:
        sinks.write_rule_lines(outcomes, f"{out}/rules", len(sinks.complete_versions(spark, queue_path)))
        sinks.write_version(access.updated_queue(rules, outcomes), queue_path)
        # the returned rows are the stored outcome, not a second evaluation of the queue
        return _materialise(spark, outcomes, f"{out}/outcomes/{len(sinks.complete_versions(spark, queue_path))}")
    finally:
        outcomes.unpersist()


def _materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and read it back, so callers reuse the stored rows."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def access_file_rebuild(spark: SparkSession, root: str, as_of: str = REBUILD_DAY, out: str | None = None) -> DataFrame:
    """Write complete access files of all clusters and mark expired rules in the queue; returns the rules in effect.

    ``<out>/files/v=<n>/cluster_name=<c>`` holds one file for each cluster of the queue.  All files of a
    version replace the previous ones at once, also those of clusters that no rule is left for.  ``<out>/queue`` is
    the queue, versioned as well; a later run starts from it.
    """
    out = out or run_dir(spark, "access_file_rebuild")
    queue_path = f"{out}/queue"
    queue = sinks.read_latest(spark, queue_path)
    rules = queue if queue is not None else _t(spark, root, "rule_requests")
    found = access.access_file_rules(rules, as_of)
    outcomes = _materialise(spark, found, f"{out}/outcomes/{len(sinks.complete_versions(spark, queue_path))}")
    sinks.write_access_files(outcomes, rules.select("cluster_name").distinct(), f"{out}/files")
    sinks.write_version(access.updated_queue(rules, outcomes, "EXPIRED"), queue_path)
    return outcomes


def account_access_review(spark: SparkSession, root: str) -> DataFrame:
    """Login accounts with their rights, validity and last use, so that dormant ones stand out."""
    return access.account_access_review(_t(spark, root, "role_polls"), _t(spark, root, "session_polls"))


def append_rule_requests(spark: SparkSession, root: str, requested_at: str = AS_OF,
                         out: str | None = None) -> DataFrame:
    """New queue rows for failed rules, appended to a copy of the queue; returns the new rows."""
    out = out or run_dir(spark, "append_rule_requests")
    rules = _t(spark, root, "rule_requests")
    new = _materialise(spark, admin.resubmit_failed_rules(rules, requested_at), f"{out}/new_rows")
    rules.write.mode("errorifexists").parquet(f"{out}/queue")
    new.select(*rules.columns).write.mode("append").parquet(f"{out}/queue")
    return new


# ---------------------------------------------------------------- masking and encryption

def mask_admin_requests(spark: SparkSession, root: str, role: str = "auditor") -> DataFrame:
    return privacy.masked_view(_t(spark, root, "admin_requests"), role)


def encrypt_passwords(spark: SparkSession, root: str, key: bytes | None = None,
                      out: str | None = None) -> DataFrame:
    """Encrypt every request password, store the requests with the cipher in its place, read back.

    Without ``key`` a random one is made for the run; callers that must read the stored
    copy later pass their own.
    """
    key = key or os.urandom(32)
    out = out or run_dir(spark, "encrypt_passwords")
    requests = _t(spark, root, "admin_requests")
    stored = privacy.encrypt_column(requests, "password", key)
    stored.write.mode("errorifexists").parquet(f"{out}/admin_requests")
    back = spark.read.parquet(f"{out}/admin_requests").filter(F.col("password").isNotNull())
    back = back.dropDuplicates(["request_id"])
    back = back.select("request_id", F.col("password").alias("cipher"))
    return privacy.decrypt_column(back, "cipher", key, out="decrypted")


def password_hash_lookup(spark: SparkSession, root: str) -> DataFrame:
    return privacy.password_hash_lookup(_t(spark, root, "admin_requests"))


def password_reuse_check(spark: SparkSession, root: str) -> DataFrame:
    return privacy.password_reuse_check(_t(spark, root, "admin_requests"))


# ---------------------------------------------------------------- account administration

def account_request_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Role tables after the request batch; refused disable requests go to ``<out>/refused``."""
    out = out or run_dir(spark, "account_request_batch")
    final, refused = admin.account_changes(_t(spark, root, "role_polls"), _t(spark, root, "admin_requests"))
    refused.write.mode("errorifexists").parquet(f"{out}/refused")
    return final


def admin_audit_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Audit records appended to ``<out>/audit``; returns this run's records."""
    out = out or run_dir(spark, "admin_audit")
    records = _materialise(spark, admin.audit_records(_t(spark, root, "admin_requests")), f"{out}/batch")
    records.write.mode("append").parquet(f"{out}/audit")
    return records


def grant_state_as_of(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return admin.grant_state(_t(spark, root, "admin_requests"), as_of)


def schema_role_templates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-schema role privileges; rejected requests go to ``<out>/rejected``."""
    out = out or run_dir(spark, "schema_role_templates")
    grants, rejected = admin.schema_role_grants(_t(spark, root, "admin_requests"),
                                                _t(spark, root, "relation_polls"))
    rejected.write.mode("errorifexists").parquet(f"{out}/rejected")
    return grants


def poll_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return admin.constraint_violations(_t(spark, root, "host_polls"), _t(spark, root, "database_polls"),
                                       _t(spark, root, "session_polls"), _t(spark, root, "rule_requests"))


# ---------------------------------------------------------------- SQL surface

# A relation report written purely in SQL against the registered functions.
RELATION_SURFACE_SQL = """
SELECT r.host, r.snapshot_ts, r.datname, r.schemaname, r.relname, r.relkind, r.total_bytes,
       fleet_size_pretty(r.total_bytes) AS total_pretty,
       fleet_relation_option(r.reloptions, 'fillfactor') AS fillfactor,
       fleet_relation_option(r.reloptions, 'autovacuum_vacuum_threshold') AS vacuum_threshold,
       g.privileges AS grantable_privileges
FROM relation_polls r
LEFT JOIN fleet_grantable_objects() g
  ON g.host = r.host AND g.snapshot_ts = r.snapshot_ts AND g.datname = r.datname
 AND g.schema_name = r.schemaname AND g.object_name = r.relname
"""


def register_sql_surface(spark: SparkSession, root: str) -> list[str]:
    """Register the scalar functions, the fleet tables as views and the listing table functions."""
    from dbfleet.functions import sql as fsql

    names = fsql.register_scalar_functions(spark)
    for table in ("relation_polls", "role_polls", "admin_requests"):
        _t(spark, root, table).createOrReplaceTempView(table)
    rel, roles = _t(spark, root, "relation_polls"), _t(spark, root, "role_polls")
    names += fsql.register_table_functions(spark, {
        "role_privileges": access.role_privileges(rel, roles),
        "roles_with_grants": access.roles_with_grants(rel, roles),
        "user_roles": access.user_roles(roles),
        "grantable_objects": storage_ops.grantable_objects(rel),
    })
    return names


def sql_function_surface(spark: SparkSession, root: str) -> DataFrame:
    """Every relation snapshot with readable size, options and grantable privileges, all through SQL functions."""
    register_sql_surface(spark, root)
    return spark.sql(RELATION_SURFACE_SQL)
