"""Window analytics expressed with Spark's own aggregate and window functions.

Each function takes column names, so the same job runs over any table with a group, an
ordering value and a unique key.  Whole-group values (means, extremes, counts) are
aggregates joined back by group, which Spark computes with partial aggregation before
the shuffle; only the order-dependent values (positions, ranks, neighbours) use windows.

A window would sort each group inside one task, so the ranking jobs use positions: the rows
are range-sorted across all partitions (a hot group spreads over many tasks), each row takes
its global position, and ranks, neighbours and shares follow from per-price-peer and
per-group aggregates joined back by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbfleet.functions.ids import consecutive_ids


def group_mean(df: DataFrame, group: str, value: str) -> DataFrame:
    """Mean of ``value`` (NULLs ignored) and row count per ``group``; a NULL group is one group."""
    return df.groupBy(group).agg(F.avg(value).cast("double").alias("avg_price"),
                                 F.count(F.lit(1)).alias("products"))


def _position_facts(df: DataFrame, group: str, value: str, key: str, neighbours: bool) -> DataFrame:
    """Rows with their global position and the facts of their price peers and group.

    ``_pos`` is the row's place in (group, value NULLs last, key) order over all rows;
    ``_first``/``_cnt`` locate its run of equal values, ``_gstart``/``_n`` its group.
    With ``neighbours``, ``_dpos``/``_dstart`` number the distinct values and
    ``_prev_peer``/``_next_peer`` are the values of the adjacent runs in the group.
    """
    order = [F.col(group).asc_nulls_first(), F.col(value).asc_nulls_last(), F.col(key).asc_nulls_last()]
    pos = consecutive_ids(df.select(key, group, value), order, name="_pos", start=0)
    groups = pos.groupBy(group).agg(
        F.min("_pos").alias("_gstart"), F.count(F.lit(1)).alias("_n"),
        F.avg(value).cast("double").alias("group_avg"), F.min(value).alias("lowest"),
        # the last value in order (NULLs last) is NULL as soon as one value is NULL
        F.when(F.count(F.lit(1)) == F.count(value), F.max(value)).alias("highest"))
    # partial aggregation collapses a hot value before the shuffle
    peers = pos.groupBy(group, value).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    if neighbours:
        # runs are numbered in the order of their first rows, which is (group, value) order
        peers = consecutive_ids(peers, ["_first"], name="_dpos", start=0)
    g = groups.withColumnRenamed(group, "_g")
    facts = peers.join(g, peers[group].eqNullSafe(g["_g"])).drop("_g")
    # the group's third row lies in the run covering in-group offsets up to 2
    third_run = (F.col("_first") - F.col("_gstart") <= 2) & (F.col("_first") + F.col("_cnt") - F.col("_gstart") >= 3)
    per_group = [F.max(F.when(third_run, F.col(value))).alias("_third")]
    if neighbours:
        per_group.append(F.min("_dpos").alias("_dstart"))
    extra = facts.groupBy(F.col(group).alias("_g")).agg(*per_group)
    facts = facts.join(extra, facts[group].eqNullSafe(extra["_g"])).drop("_g")
    if neighbours:
        before = peers.select((F.col("_dpos") + 1).alias("_dpos"), F.col(group).alias("_pg"),
                              F.col(value).alias("_prev_peer"))
        after = peers.select((F.col("_dpos") - 1).alias("_dpos"), F.col(group).alias("_ng"),
                             F.col(value).alias("_next_peer"))
        facts = (facts.join(before, "_dpos", "left").join(after, "_dpos", "left")
                 .withColumn("_prev_peer", F.when(F.col("_pg").eqNullSafe(F.col(group)), F.col("_prev_peer")))
                 .withColumn("_next_peer", F.when(F.col("_ng").eqNullSafe(F.col(group)), F.col("_next_peer")))
                 .drop("_pg", "_ng"))
    f = facts.withColumnRenamed(group, "_fg").withColumnRenamed(value, "_fv")
    return pos.join(f, pos[group].eqNullSafe(f["_fg"]) & pos[value].eqNullSafe(f["_fv"])).drop("_fg", "_fv")


def _ntile(row_num: Column, n: Column, buckets: int) -> Column:
    """Bucket of the ``row_num``-th of ``n`` rows: the first ``n % buckets`` buckets hold one more."""
    size = F.floor(n / F.lit(buckets))
    extra = n % F.lit(buckets)
    in_big = extra * (size + 1)
    return F.when(row_num <= in_big, F.floor((row_num - 1) / (size + 1)) + 1) \
        .otherwise(extra + F.floor((row_num - 1 - in_big) / F.greatest(size, F.lit(1))) + 1)


def rank_windows(df: DataFrame, group: str, value: str, key: str) -> DataFrame:
    p = _position_facts(df, group, value, key, neighbours=True)
    prev = F.when(F.col("_pos") == F.col("_first"), F.col("_prev_peer")).otherwise(F.col(value))
    nxt = F.when(F.col("_pos") == F.col("_first") + F.col("_cnt") - 1, F.col("_next_peer")).otherwise(F.col(value))
    return p.select(
        key, group, F.col(value).cast("double").alias(value), "group_avg",
        (F.col("_pos") - F.col("_gstart") + 1).cast("int").alias("row_num"),
        (F.col("_first") - F.col("_gstart") + 1).cast("int").alias("rnk"),
        (F.col("_dpos") - F.col("_dstart") + 1).cast("int").alias("dense_rnk"),
        F.col("lowest").cast("double"), F.col("highest").cast("double"),
        prev.cast("double").alias("prev_price"), (F.col(value) - prev).cast("double").alias("diff_prev"),
        nxt.cast("double").alias("next_price"), (F.col(value) - nxt).cast("double").alias("diff_next"))


def distribution_windows(df: DataFrame, group: str, value: str, key: str, buckets: int = 4) -> DataFrame:
    p = _position_facts(df, group, value, key, neighbours=False)
    n = F.col("_n")
    rank = F.col("_first") - F.col("_gstart") + 1
    through = F.col("_first") + F.col("_cnt") - F.col("_gstart")
    return p.select(
        key, group,
        F.when(n > 1, (rank - 1) / (n - 1)).otherwise(F.lit(0.0)).cast("double").alias("pct_rank"),
        (through / n).cast("double").alias("cume"),
        _ntile(F.col("_pos") - F.col("_gstart") + 1, n, buckets).cast("int").alias("quartile"),
        F.when(through >= 3, F.col("_third")).cast("double").alias("third_price"))


def latest_children(parents: DataFrame, children: DataFrame, parent_key: str, child_parent: str,
                    date_col: str, n: int = 3) -> DataFrame:
    """Children from each parent's ``n`` latest distinct dates (ties kept), NULL dates last.

    Ranking runs over the distinct (parent, date) pairs, not over the children: a parent
    with millions of children on few dates ranks only those dates.  Parents without
    children appear once with NULL child columns.
    """
    dates = children.select(child_parent, date_col).distinct()
    w = Window.partitionBy(child_parent).orderBy(F.col(date_col).desc_nulls_last())
    top = dates.withColumn("date_rank", F.dense_rank().over(w).cast("int")).filter(F.col("date_rank") <= n)
    kept = children.join(top, [children[child_parent] == top[child_parent],
                               children[date_col].eqNullSafe(top[date_col])], "inner") \
        .select(children["*"], top["date_rank"])
    return parents.join(kept, parents[parent_key] == kept[child_parent], "left").drop(kept[child_parent])


def sorted_lists(items: DataFrame, keys: list[str], name: str, out: str = "tasks") -> DataFrame:
    """Per ``keys`` group: all ``name`` values sorted ascending (repeats kept) and their number."""
    return items.groupBy(*keys).agg(F.sort_array(F.collect_list(name)).alias(out),
                                    F.count(F.lit(1)).alias(f"n_{out}"))


def overloaded_members(items: DataFrame, member: str, group: str, name: str, out: str = "tasks") -> DataFrame:
    """Sorted lists of the members holding more than half of some group's items, all groups included."""
    per_member = items.groupBy(member, group).agg(F.count(F.lit(1)).alias("_n"))
    per_group = items.groupBy(group).agg(F.count(F.lit(1)).alias("_total"))
    j = per_member.join(per_group, per_member[group].eqNullSafe(per_group[group])).drop(per_group[group])
    heavy = j.filter(F.col("_n") * 2 > F.col("_total")).select(member).distinct()
    lists = sorted_lists(items, [member, group], name, out)
    return lists.join(heavy, lists[member].eqNullSafe(heavy[member]), "left_semi")
