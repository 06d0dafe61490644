"""The package's column functions and role listings as named SQL functions.

``register_sql_functions`` creates temporary SQL functions (bodies in Spark SQL, so they
are inlined into the calling query's plan and stay inside code generation) and, given the
fleet tables, table functions over them that can be called in ``FROM``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dbfleet.functions.scalars import SIZE_UNITS


def _size_pretty_sql(arg: str = "b") -> str:
    """SQL text of ``scalars.size_pretty``: the first unit whose half-up rounded value is under 10240."""
    def scaled(k: int) -> str:
        if k == 0:
            return arg
        half, unit = 1 << (10 * k - 1), 1 << (10 * k)
        return (f"CAST(CASE WHEN {arg} >= 0 THEN floor(({arg} + {half}) / {unit}) "
                f"ELSE -floor((-{arg} + {half}) / {unit}) END AS BIGINT)")
    expr = f"concat(CAST({scaled(len(SIZE_UNITS) - 1)} AS STRING), ' {SIZE_UNITS[-1]}')"
    for k in range(len(SIZE_UNITS) - 2, -1, -1):
        expr = (f"CASE WHEN abs({scaled(k)}) < 10240 THEN concat(CAST({scaled(k)} AS STRING), ' {SIZE_UNITS[k]}') "
                f"ELSE {expr} END")
    return f"CASE WHEN {arg} IS NULL THEN CAST(NULL AS STRING) ELSE {expr} END"


SCALAR_FUNCTIONS = {
    "fleet_size_pretty": ("b BIGINT", "STRING", _size_pretty_sql("b")),
    "fleet_relation_option": (
        "options ARRAY<STRING>, opt STRING", "STRING",
        "substring(try_element_at(filter(options, o -> startswith(o, concat(opt, '='))), 1), length(opt) + 2)"),
    "fleet_xid_age": (
        "xid BIGINT, cur BIGINT", "BIGINT",
        "CASE WHEN xid < 3 THEN 2147483647 ELSE pmod(cur - xid + 2147483648, 4294967296) - 2147483648 END"),
    "fleet_mask_partial": (
        "v STRING, head INT, padding STRING, tail INT", "STRING",
        "CASE WHEN v IS NULL THEN NULL ELSE concat(CASE WHEN head > 0 THEN substring(v, 1, head) ELSE '' END, "
        "padding, CASE WHEN tail > 0 THEN right(v, tail) ELSE '' END) END"),
    "fleet_password_digest": ("password STRING, username STRING", "STRING",
                              "concat('md5', md5(concat(password, username)))"),
    "fleet_sha256_text": ("v STRING", "STRING", "concat('\\\\x', sha2(CAST(v AS BINARY), 256))"),
}


def register_scalar_functions(spark: SparkSession) -> list[str]:
    for name, (args, returns, body) in SCALAR_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS {returns} RETURN {body}")
    return list(SCALAR_FUNCTIONS)


def register_table_functions(spark: SparkSession, listings: dict[str, DataFrame]) -> list[str]:
    """Table functions over the role and privilege listings.

    ``listings`` maps ``role_privileges``, ``roles_with_grants``, ``user_roles`` and
    ``grantable_objects`` to their DataFrames; each is registered as a view and wrapped in
    a function, the first and third taking an optional role or user name (NULL = all).
    """
    for name, df in listings.items():
        df.createOrReplaceTempView(f"_fleet_{name}")

    def cols(name: str) -> str:
        return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in listings[name].schema.fields)

    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION fleet_role_privileges(role_name STRING) "
              f"RETURNS TABLE ({cols('role_privileges')}) RETURN SELECT * FROM _fleet_role_privileges "
              f"WHERE role_name IS NULL OR role = role_name")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION fleet_roles_with_grants() "
              f"RETURNS TABLE ({cols('roles_with_grants')}) RETURN SELECT * FROM _fleet_roles_with_grants")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION fleet_user_roles(user_name STRING) "
              f"RETURNS TABLE ({cols('user_roles')}) RETURN SELECT * FROM _fleet_user_roles "
              f"WHERE user_name IS NULL OR username = user_name")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION fleet_grantable_objects() "
              f"RETURNS TABLE ({cols('grantable_objects')}) RETURN SELECT * FROM _fleet_grantable_objects")
    return ["fleet_role_privileges", "fleet_roles_with_grants", "fleet_user_roles", "fleet_grantable_objects"]
