"""Roles, privileges and client access rules across the fleet.

``roles`` is ``role_polls`` (scope ``host, snapshot_ts``; ``member_of`` lists the oids of a
role's direct parents), ``relations`` is ``relation_polls`` (``relacl`` holds ACL items
``grantee=letters/grantor``), ``rules`` is the ``rule_requests`` queue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbfleet.operators.graph import reachability
from dbfleet.sources.fleet import DATABASE, INSTANCE, drop_copies

# ACL privilege letters and the privilege each one grants.
ACL_PRIVILEGES = {"a": "INSERT", "r": "SELECT", "w": "UPDATE", "d": "DELETE", "D": "TRUNCATE",
                  "x": "REFERENCES", "t": "TRIGGER"}

# Database names of an access rule that match more than one database.
WIDE_DATABASES = ["all", "samerole", "sameuser", "replication"]

LOCALHOST = "127.0.0.1"

RULE_TYPES = ["host", "hostssl", "hostnossl"]
RULE_METHODS = ["md5", "scram-sha-256"]


# ---------------------------------------------------------------- privileges


def acl_privileges(relations: DataFrame) -> DataFrame:
    """One row per (relation, grantee, grantor, privilege) decoded from the access lists."""
    rows = relations.filter(F.col("relkind").isin("r", "v", "p") & F.col("relacl").isNotNull())
    rows = drop_copies(rows.select(*DATABASE, "oid", "schemaname", "relname", "relacl"), "relation_polls")
    item = rows.select(*DATABASE, "schemaname", "relname", F.explode("relacl").alias("item"))
    pat = r"^(.*)=([^=/]*)/([^/]*)$"  # grantee, letters and grantor
    grantee = F.regexp_extract("item", pat, 1)
    letters = F.regexp_extract("item", pat, 2)
    mapping = F.create_map(*[x for k, v in ACL_PRIVILEGES.items() for x in (F.lit(k), F.lit(v))])
    dec = item.filter(F.col("item").rlike(pat)).select(
        *DATABASE, "schemaname", "relname",
        F.when(grantee == "", F.lit("PUBLIC")).otherwise(grantee).alias("grantee"),
        F.regexp_extract("item", pat, 3).alias("grantor"), F.explode(F.split(letters, "")).alias("letter"))
    return dec.select(*DATABASE, "schemaname", "relname", "grantee", "grantor",
                      F.element_at(mapping, F.col("letter")).alias("privilege")) \
        .filter(F.col("privilege").isNotNull())


def role_privileges(relations: DataFrame, roles: DataFrame, role: str | None = None) -> DataFrame:
    """Object privileges held by non-login roles, per database snapshot."""
    privs = acl_privileges(relations)
    groups = roles.filter(~F.col("rolcanlogin")).select(*INSTANCE, F.col("rolname").alias("grantee"))
    if role is not None:
        groups = groups.filter(F.col("grantee") == role)
    out = privs.join(groups.distinct(), [*INSTANCE, "grantee"]).select(
        *DATABASE, F.col("grantee").alias("role"), F.col("schemaname").alias("table_schema"),
        F.concat(F.col("schemaname"), F.lit("."), F.col("relname")).alias("object"), "privilege")
    return out.distinct()


def roles_with_grants(relations: DataFrame, roles: DataFrame) -> DataFrame:
    """Distinct non-login roles holding any table privilege, per instance snapshot."""
    p = role_privileges(relations, roles)
    return p.groupBy(*INSTANCE, F.col("role").alias("rolname")).agg(
        F.count_distinct("datname", "object", "privilege").alias("privileges"))


# ---------------------------------------------------------------- memberships


def _parents(roles: DataFrame) -> DataFrame:
    """Edges member -> direct parent, restricted to parents present in the scope."""
    edges = roles.select(*INSTANCE, F.col("oid").alias("member"), F.explode("member_of").alias("parent"))
    names = roles.select(*INSTANCE, F.col("oid").alias("parent"), F.col("rolname").alias("parent_name"))
    return edges.join(names, [*INSTANCE, "parent"])


def user_roles(roles: DataFrame, user: str | None = None) -> DataFrame:
    """Direct parent roles of every login user; one NULL row for users with none."""
    users = roles.filter(F.col("rolcanlogin"))
    if user is not None:
        users = users.filter(F.col("rolname") == user)
    u = users.select(*INSTANCE, F.col("oid").alias("member"), F.col("rolname").alias("username"))
    edges = _parents(roles).select(*INSTANCE, "member", F.col("parent_name").alias("role_name"))
    return u.join(edges, [*INSTANCE, "member"], "left").select(*INSTANCE, "username", "role_name").distinct()


def role_memberships(roles: DataFrame) -> DataFrame:
    """Every role's attributes and the sorted names of its direct parents (empty if none)."""
    attrs = ["rolsuper", "rolinherit", "rolcreaterole", "rolcreatedb", "rolcanlogin", "rolreplication",
             "rolconnlimit", "rolvaliduntil"]
    names = (_parents(roles).groupBy(*INSTANCE, "member")
             .agg(F.sort_array(F.collect_set("parent_name")).alias("member_of_names")))
    base = roles.select(*INSTANCE, F.col("oid").alias("member"), "rolname", *attrs)
    return base.join(names, [*INSTANCE, "member"], "left").select(
        *INSTANCE, "rolname", *attrs,
        F.coalesce(F.col("member_of_names"), F.array().cast("array<string>")).alias("member_of_names"))


def effective_role_closure(roles: DataFrame) -> DataFrame:
    """Every role with all roles it belongs to directly or through others, and the depth."""
    edges = _parents(roles).select(*INSTANCE, F.col("member").alias("src"), F.col("parent").alias("dst"))
    closure = reachability(edges, INSTANCE)
    names = roles.select(*INSTANCE, "oid", "rolname")
    r = names.select(*INSTANCE, F.col("oid").alias("src"), "rolname")
    g = names.select(*INSTANCE, F.col("oid").alias("dst"), F.col("rolname").alias("granted_role"))
    return closure.join(r, [*INSTANCE, "src"]).join(g, [*INSTANCE, "dst"]).select(
        *INSTANCE, "rolname", "granted_role", F.col("depth").cast("int"))


# ---------------------------------------------------------------- access rules


def rules_in_effect(rules: DataFrame, polls: DataFrame) -> DataFrame:
    """Rendered (DONE) rules, applied to every host of their cluster."""
    done = rules.filter(F.trim("status") == "DONE").select(
        "cluster_name", F.trim("db_name").alias("db_name"), F.trim("ip_address").alias("client_ip"))
    hosts = polls.select("host", "cluster_name").distinct()
    return done.join(hosts, "cluster_name").select(
        "host", "db_name", "client_ip", F.lit(32).alias("ip_mask"))


def production_hosts(polls: DataFrame) -> DataFrame:
    return (polls.filter(F.upper(F.trim("environment")) == "PRODUCTION")
            .select("host").distinct())


def audited_pairs(polls: DataFrame, databases: DataFrame) -> DataFrame:
    """Each production host with every database it has, templates aside."""
    dbs = databases.filter(~F.col("datname").isin("template0", "template1")).select("host", "datname").distinct()
    return dbs.join(production_hosts(polls), "host", "left_semi")


def trusted_clients(polls: DataFrame) -> DataFrame:
    """Distinct names and addresses of the production servers."""
    prod = polls.join(production_hosts(polls), "host", "left_semi")
    return (prod.select(F.col("host").alias("client")).union(prod.select(F.col("server_addr").alias("client")))
            .filter(F.col("client").isNotNull()).distinct())


def _untrusted(rules: DataFrame, trusted: DataFrame) -> DataFrame:
    """Rules whose mask is not 32 or whose client is not a trusted server.

    Written as a left join to a match flag: a NOT IN subquery inside an OR would plan as
    a nested loop.
    """
    t = trusted.select(F.col("client").alias("client_ip"), F.lit(True).alias("_trusted"))
    j = rules.join(t, "client_ip", "left")
    return j.filter((F.col("ip_mask") != 32) | F.col("_trusted").isNull()).drop("_trusted")


def access_rule_audit(rules: DataFrame, polls: DataFrame, databases: DataFrame) -> DataFrame:
    """Rules on production servers that admit clients outside the trusted server list."""
    eff = rules_in_effect(rules, polls).filter(
        F.col("db_name").isNotNull() & F.col("client_ip").isNotNull() & (F.col("client_ip") != LOCALHOST))
    pairs = audited_pairs(polls, databases)
    hosts = pairs.select("host").distinct()
    eff = eff.join(hosts, "host", "left_semi")
    exact = eff.join(pairs.select("host", F.col("datname").alias("db_name")), ["host", "db_name"], "left_semi")
    wide = eff.filter(F.col("db_name").isin(*WIDE_DATABASES))
    candidates = exact.unionByName(wide)
    bad = _untrusted(candidates, trusted_clients(polls)).distinct()
    return bad.select("host", "db_name", "client_ip", F.col("ip_mask").cast("int"),
                      F.concat(F.col("host"), F.lit(" : "), F.col("db_name"), F.lit(" : "),
                               F.col("client_ip"), F.lit(" : "), F.col("ip_mask").cast("string")).alias("label"))


def audited_rules(rules: DataFrame, polls: DataFrame, databases: DataFrame, by: str = "database") -> DataFrame:
    """Rules of audited production databases (``by='database'``) or failing the client test (``'host'``)."""
    eff = rules_in_effect(rules, polls).filter(F.col("db_name").isNotNull() & F.col("client_ip").isNotNull())
    pairs = audited_pairs(polls, databases)
    if by == "database":
        out = eff.join(pairs.select("host", F.col("datname").alias("db_name")), ["host", "db_name"], "left_semi")
    elif by == "host":
        eff = eff.join(pairs.select("host").distinct(), "host", "left_semi").filter(F.col("client_ip") != LOCALHOST)
        out = _untrusted(eff, trusted_clients(polls))
    else:
        raise ValueError("by must be 'database' or 'host'")
    return out.select("host", "db_name", "client_ip", F.col("ip_mask").cast("int")).distinct()


def _blank(c: str):
    return F.coalesce(F.trim(F.col(c)), F.lit(""))


def valid_ipv4(c) -> F.Column:
    """Exactly four dot-separated decimal numbers from 0 to 255."""
    octets = F.split(c, r"\.", -1)
    ok = c.rlike(r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z")
    return ok & F.forall(octets, lambda o: o.try_cast("int") <= 255)


def validate_access_rules(rules: DataFrame, status: str = "PROGRESS") -> DataFrame:
    """Rules in ``status`` (by default pending ones) with the first failing check as ``reason`` (NULL when valid)."""
    chosen = drop_copies(rules.filter(F.trim("status") == status), "rule_requests")
    t = chosen.select("rule_id", *[_blank(c).alias(c) for c in
                                    ("rule_type", "db_name", "user_name", "ip_address", "method", "comment",
                                     "cluster_name")], "expire_date")
    reason = (F.when(~F.col("rule_type").isin(*RULE_TYPES), F.lit("type"))
              .when(F.col("db_name") == "", F.lit("database"))
              .when(F.col("user_name") == "", F.lit("user"))
              .when(~valid_ipv4(F.col("ip_address")), F.lit("address"))
              .when(~F.col("method").isin(*RULE_METHODS), F.lit("method")))
    return t.withColumn("reason", reason)


def render_access_rules(checked: DataFrame, as_of: str) -> DataFrame:
    """Access-file lines for valid rules; invalid ones stay PROGRESS without a line."""
    stamp = F.date_format(F.lit(as_of).cast("timestamp_ntz"), "yyyy.MM.dd HH:mm:ss")
    line = F.concat(F.col("rule_type"), F.lit("\t"), F.col("db_name"), F.lit("\t\t"), F.col("user_name"),
                    F.lit("\t\t"), F.col("ip_address"), F.lit("/32 "), F.col("method"), F.lit("\t\t\t## "),
                    F.col("comment"), F.lit(" ->> added "), stamp)
    valid = F.col("reason").isNull()
    return checked.select("rule_id", "cluster_name", "reason",
                          F.when(valid, F.lit("DONE")).otherwise(F.lit("PROGRESS")).alias("new_status"),
                          F.when(valid, line).alias("line"))


def access_rule_queue(rules: DataFrame, as_of: str) -> DataFrame:
    return render_access_rules(validate_access_rules(rules), as_of)


def updated_queue(rules: DataFrame, outcomes: DataFrame, status: str = "DONE") -> DataFrame:
    """The queue with ``status`` written on the rules whose outcome it is (by default the rendered ones)."""
    done = outcomes.filter(F.col("new_status") == status).select("rule_id", F.lit(True).alias("_done"))
    return rules.join(done, "rule_id", "left").withColumn(
        "status", F.when(F.col("_done"), F.lit(status)).otherwise(F.col("status"))).drop("_done") \
        .select(*rules.columns)


def access_file_rules(rules: DataFrame, as_of: str) -> DataFrame:
    """Every handled rule with its access-file line, or marked EXPIRED if its last day is before ``as_of``.

    A rule without a date never expires.  Lines carry no comment or time, so rebuilding a file changes nothing.
    """
    checked = validate_access_rules(rules, "DONE").filter("reason IS NULL").drop("cluster_name")
    stored = rules.select("rule_id", "cluster_name").dropDuplicates(["rule_id"])
    expired = F.coalesce(F.col("expire_date") < F.lit(as_of).cast("date"), F.lit(False))
    line = F.concat("rule_type", F.lit("\t"), "db_name", F.lit("\t\t"), "user_name", F.lit("\t\t"), "ip_address", F.lit("/32 "), "method")
    return checked.join(stored, "rule_id").select("rule_id", "cluster_name", F.when(expired, "EXPIRED").otherwise("DONE").alias("new_status"),
                                                  F.when(~expired, line).alias("line"))


def account_access_review(roles: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every login account in its host's latest role snapshot, with what its sessions show of its use."""
    latest = roles.groupBy("host").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    accounts = drop_copies(roles.filter("rolcanlogin").select(*INSTANCE, "oid", "rolname", "rolsuper", "rolvaliduntil")
                           .join(latest, INSTANCE, "left_semi"), "role_polls")
    # A connection that many polls saw is one backend; backends are gathered before they are counted.
    backends = sessions.filter("usename IS NOT NULL").groupBy("host", F.col("usename").alias("rolname"), "pid", "backend_start").agg(
        F.max("snapshot_ts").alias("last_seen"), F.collect_set("datname").alias("databases"))
    seen = backends.groupBy("host", "rolname").agg(
        F.max("last_seen").alias("last_seen"), F.count(F.lit(1)).alias("backends"),
        F.array_distinct(F.flatten(F.collect_set("databases"))).alias("databases"))
    expired = F.coalesce(F.col("rolvaliduntil") < F.col("snapshot_ts"), F.lit(False))
    return accounts.join(seen, ["host", "rolname"], "left").select(
        "host", "oid", "rolname", "rolsuper", expired.alias("expired"), "last_seen", F.coalesce("backends", F.lit(0)).alias("backends"),
        F.array_sort(F.coalesce("databases", F.array().cast("array<string>"))).alias("databases"))


# Reference SQL (DuckDB dialect) for the role listings.

USER_ROLES_SQL = """
WITH e AS (SELECT host, snapshot_ts, rolname, unnest(member_of) AS parent FROM role_polls WHERE rolcanlogin),
n AS (SELECT DISTINCT host, snapshot_ts, oid, rolname FROM role_polls),
named AS (SELECT e.host, e.snapshot_ts, e.rolname AS username, n.rolname AS role_name
          FROM e JOIN n ON e.host = n.host AND e.snapshot_ts = n.snapshot_ts AND e.parent = n.oid),
users AS (SELECT DISTINCT host, snapshot_ts, rolname AS username FROM role_polls WHERE rolcanlogin)
SELECT DISTINCT u.host, u.snapshot_ts, u.username, named.role_name
FROM users u LEFT JOIN named ON u.host = named.host AND u.snapshot_ts = named.snapshot_ts
                             AND u.username = named.username
"""

ROLE_MEMBERSHIPS_SQL = """
WITH e AS (SELECT host, snapshot_ts, oid, unnest(member_of) AS parent FROM role_polls),
n AS (SELECT DISTINCT host, snapshot_ts, oid, rolname FROM role_polls),
names AS (SELECT e.host, e.snapshot_ts, e.oid, list_sort(list_distinct(list(n.rolname))) AS member_of_names
          FROM e JOIN n ON e.host = n.host AND e.snapshot_ts = n.snapshot_ts AND e.parent = n.oid
          GROUP BY e.host, e.snapshot_ts, e.oid)
SELECT r.host, r.snapshot_ts, r.rolname, r.rolsuper, r.rolinherit, r.rolcreaterole, r.rolcreatedb,
       r.rolcanlogin, r.rolreplication, r.rolconnlimit, r.rolvaliduntil,
       coalesce(names.member_of_names, CAST([] AS VARCHAR[])) AS member_of_names
FROM role_polls r LEFT JOIN names ON r.host = names.host AND r.snapshot_ts = names.snapshot_ts AND r.oid = names.oid
"""


# Reference SQL (DuckDB dialect) for object privileges of non-login roles decoded from access lists.
ROLE_PRIVILEGES_SQL = """
WITH items AS (SELECT host, snapshot_ts, datname, schemaname, relname, unnest(relacl) AS item
               FROM (SELECT DISTINCT * FROM relation_polls WHERE relkind IN ('r', 'v', 'p') AND relacl IS NOT NULL)),
parsed AS (SELECT *, CASE WHEN split_part(item, '=', 1) = '' THEN 'PUBLIC' ELSE split_part(item, '=', 1) END AS grantee,
                  split_part(split_part(item, '=', 2), '/', 1) AS letters FROM items),
letters AS (SELECT *, unnest(string_split(letters, '')) AS letter FROM parsed),
named AS (SELECT *, CASE letter WHEN 'a' THEN 'INSERT' WHEN 'r' THEN 'SELECT' WHEN 'w' THEN 'UPDATE'
                     WHEN 'd' THEN 'DELETE' WHEN 'D' THEN 'TRUNCATE' WHEN 'x' THEN 'REFERENCES'
                     WHEN 't' THEN 'TRIGGER' END AS privilege FROM letters),
roles AS (SELECT DISTINCT host, snapshot_ts, rolname FROM role_polls WHERE rolcanlogin = false)
SELECT DISTINCT n.host, n.snapshot_ts, n.datname, n.grantee AS role, n.schemaname AS table_schema,
       n.schemaname || '.' || n.relname AS object, n.privilege
FROM named n JOIN roles r ON r.host = n.host AND r.snapshot_ts = n.snapshot_ts AND r.rolname = n.grantee
WHERE n.privilege IS NOT NULL
"""


# Reference SQL (DuckDB dialect) for non-login roles holding table privileges.
ROLES_WITH_GRANTS_SQL = """
WITH p AS (
WITH items AS (SELECT host, snapshot_ts, datname, schemaname, relname, unnest(relacl) AS item
               FROM (SELECT DISTINCT * FROM relation_polls WHERE relkind IN ('r', 'v', 'p') AND relacl IS NOT NULL)),
parsed AS (SELECT *, CASE WHEN split_part(item, '=', 1) = '' THEN 'PUBLIC' ELSE split_part(item, '=', 1) END AS grantee,
                  split_part(split_part(item, '=', 2), '/', 1) AS letters FROM items),
letters AS (SELECT *, unnest(string_split(letters, '')) AS letter FROM parsed),
named AS (SELECT *, CASE letter WHEN 'a' THEN 'INSERT' WHEN 'r' THEN 'SELECT' WHEN 'w' THEN 'UPDATE'
                     WHEN 'd' THEN 'DELETE' WHEN 'D' THEN 'TRUNCATE' WHEN 'x' THEN 'REFERENCES'
                     WHEN 't' THEN 'TRIGGER' END AS privilege FROM letters),
roles AS (SELECT DISTINCT host, snapshot_ts, rolname FROM role_polls WHERE rolcanlogin = false)
SELECT DISTINCT n.host, n.snapshot_ts, n.datname, n.grantee AS role, n.schemaname AS table_schema,
       n.schemaname || '.' || n.relname AS object, n.privilege
FROM named n JOIN roles r ON r.host = n.host AND r.snapshot_ts = n.snapshot_ts AND r.rolname = n.grantee
WHERE n.privilege IS NOT NULL
),
d AS (SELECT DISTINCT host, snapshot_ts, role, datname, object, privilege FROM p)
SELECT host, snapshot_ts, role AS rolname, count(*) AS privileges FROM d GROUP BY host, snapshot_ts, role
"""


# Reference SQL (DuckDB dialect) for transitive role membership with shortest depths.
EFFECTIVE_ROLE_CLOSURE_SQL = """
WITH RECURSIVE ro AS (SELECT DISTINCT host, snapshot_ts, oid, rolname, member_of FROM role_polls),
e AS (SELECT DISTINCT c.host, c.snapshot_ts, c.oid AS src, p.oid AS dst
      FROM (SELECT host, snapshot_ts, oid, unnest(member_of) AS parent FROM ro) c
      JOIN ro p ON p.host = c.host AND p.snapshot_ts = c.snapshot_ts AND p.oid = c.parent),
n AS (SELECT host, snapshot_ts, count(DISTINCT oid) AS roles FROM ro GROUP BY host, snapshot_ts),
reach(host, snapshot_ts, src, dst, depth) AS (
  SELECT host, snapshot_ts, src, dst, 1 FROM e
  UNION
  SELECT r.host, r.snapshot_ts, r.src, e.dst, r.depth + 1
  FROM reach r JOIN e ON e.host = r.host AND e.snapshot_ts = r.snapshot_ts AND e.src = r.dst
  JOIN n ON n.host = r.host AND n.snapshot_ts = r.snapshot_ts
  WHERE r.depth < n.roles),
best AS (SELECT host, snapshot_ts, src, dst, min(depth) AS depth FROM reach GROUP BY host, snapshot_ts, src, dst)
SELECT b.host, b.snapshot_ts, s.rolname, g.rolname AS granted_role, CAST(b.depth AS INTEGER) AS depth
FROM best b
JOIN (SELECT DISTINCT host, snapshot_ts, oid, rolname FROM ro) s
  ON s.host = b.host AND s.snapshot_ts = b.snapshot_ts AND s.oid = b.src
JOIN (SELECT DISTINCT host, snapshot_ts, oid, rolname FROM ro) g
  ON g.host = b.host AND g.snapshot_ts = b.snapshot_ts AND g.oid = b.dst
"""


# Reference SQL (DuckDB dialect) for the access-rule audit and the rules of audited databases.
_RULE_SCOPE = """rules AS (SELECT DISTINCT h.host, trim(r.db_name) AS db_name, trim(r.ip_address) AS client_ip, 32 AS ip_mask
          FROM rule_requests r JOIN (SELECT DISTINCT host, cluster_name FROM host_polls) h
            ON h.cluster_name = r.cluster_name
          WHERE trim(r.status) = 'DONE'),
prod AS (SELECT DISTINCT host FROM host_polls WHERE upper(trim(environment)) = 'PRODUCTION'),
pairs AS (SELECT DISTINCT d.host, d.datname FROM database_polls d JOIN prod ON prod.host = d.host
          WHERE d.datname NOT IN ('template0', 'template1')),
trusted AS (SELECT host AS client FROM prod
            UNION SELECT h.server_addr FROM host_polls h JOIN prod ON prod.host = h.host WHERE h.server_addr IS NOT NULL)"""

ACCESS_RULE_AUDIT_SQL = f"""
WITH {_RULE_SCOPE}
SELECT DISTINCT r.host, r.db_name, r.client_ip, r.ip_mask,
       r.host || ' : ' || r.db_name || ' : ' || r.client_ip || ' : ' || CAST(r.ip_mask AS VARCHAR) AS label
FROM rules r
WHERE r.db_name IS NOT NULL AND r.client_ip IS NOT NULL AND r.client_ip <> '127.0.0.1'
  AND r.host IN (SELECT host FROM pairs)
  AND (r.db_name IN ('all', 'samerole', 'sameuser', 'replication')
       OR EXISTS (SELECT 1 FROM pairs p WHERE p.host = r.host AND p.datname = r.db_name))
  AND (r.ip_mask <> 32 OR r.client_ip NOT IN (SELECT client FROM trusted))
"""

AUDITED_RULES_SQL = f"""
WITH {_RULE_SCOPE}
SELECT DISTINCT r.host, r.db_name, r.client_ip, r.ip_mask
FROM rules r JOIN pairs p ON p.host = r.host AND p.datname = r.db_name
WHERE r.client_ip IS NOT NULL
"""


# Reference SQL (DuckDB dialect) for one run of the rule queue at 2024-03-11 00:00:00.
ACCESS_RULE_QUEUE_RUN_SQL = r"""
WITH q AS (SELECT DISTINCT rule_id, trim(cluster_name) AS cluster_name, coalesce(trim(rule_type), '') AS t,
                  coalesce(trim(db_name), '') AS db, coalesce(trim(user_name), '') AS usr,
                  coalesce(trim(ip_address), '') AS ip, coalesce(trim(method), '') AS m,
                  coalesce(trim(comment), '') AS cmt
           FROM rule_requests WHERE trim(status) = 'PROGRESS'),
c AS (SELECT *, regexp_extract(ip, '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', ['a', 'b', 'c', 'd']) AS o,
             regexp_matches(ip, '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$') AS shaped FROM q),
v AS (SELECT *, CASE WHEN t NOT IN ('host', 'hostssl', 'hostnossl') THEN 'type'
                     WHEN db = '' THEN 'database'
                     WHEN usr = '' THEN 'user'
                     WHEN NOT shaped OR TRY_CAST(o.a AS INTEGER) > 255 OR TRY_CAST(o.b AS INTEGER) > 255
                          OR TRY_CAST(o.c AS INTEGER) > 255 OR TRY_CAST(o.d AS INTEGER) > 255
                          OR TRY_CAST(o.a AS INTEGER) IS NULL OR TRY_CAST(o.b AS INTEGER) IS NULL
                          OR TRY_CAST(o.c AS INTEGER) IS NULL OR TRY_CAST(o.d AS INTEGER) IS NULL THEN 'address'
                     WHEN m NOT IN ('md5', 'scram-sha-256') THEN 'method' END AS reason
      FROM c)
SELECT rule_id, cluster_name, reason, CASE WHEN reason IS NULL THEN 'DONE' ELSE 'PROGRESS' END AS new_status,
       CASE WHEN reason IS NULL THEN
         t || chr(9) || db || chr(9) || chr(9) || usr || chr(9) || chr(9) || ip || '/32 ' || m
           || chr(9) || chr(9) || chr(9) || '## ' || cmt || ' ->> added 2024.03.11 00:00:00' END AS line
FROM v
"""


# Reference SQL (DuckDB dialect) for the rules that the access files hold, on 2024-06-30.
ACCESS_FILE_REBUILD_SQL = r"""
WITH t AS (SELECT rule_id, cluster_name, expire_date, trim(rule_type, ' ') AS rt, trim(db_name, ' ') AS db, trim(user_name, ' ') AS usr,
                  trim(ip_address, ' ') AS ip, trim(method, ' ') AS m FROM rule_requests WHERE trim(status, ' ') = 'DONE'),
v AS (SELECT *, coalesce(expire_date < DATE '2024-06-30', false) AS expired FROM t
      WHERE rt IN ('host', 'hostssl', 'hostnossl') AND db <> '' AND usr <> '' AND m IN ('md5', 'scram-sha-256')
        AND regexp_full_match(ip, '((25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])'))
SELECT rule_id, cluster_name, CASE WHEN expired THEN 'EXPIRED' ELSE 'DONE' END AS new_status,
       CASE WHEN NOT expired THEN rt || chr(9) || db || chr(9) || chr(9) || usr || chr(9) || chr(9) || ip || '/32 ' || m END AS line FROM v
"""


# Reference SQL (DuckDB dialect) for login accounts and their use.
ACCOUNT_ACCESS_REVIEW_SQL = """
WITH a AS (SELECT DISTINCT host, snapshot_ts, oid, rolname, rolsuper, rolvaliduntil FROM role_polls r
           WHERE rolcanlogin AND snapshot_ts = (SELECT max(snapshot_ts) FROM role_polls l WHERE l.host = r.host)),
s AS (SELECT host, usename, max(snapshot_ts) AS last_seen, count(DISTINCT (pid, backend_start)) AS backends,
             list_sort(list(DISTINCT datname) FILTER (WHERE datname IS NOT NULL)) AS databases FROM session_polls GROUP BY host, usename)
SELECT a.host, a.oid, a.rolname, a.rolsuper, coalesce(a.rolvaliduntil < a.snapshot_ts, false) AS expired, s.last_seen,
       coalesce(s.backends, 0) AS backends, coalesce(s.databases, CAST([] AS VARCHAR[])) AS databases
FROM a LEFT JOIN s ON s.host = a.host AND s.usename = a.rolname
"""
