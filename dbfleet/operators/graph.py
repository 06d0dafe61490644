"""Transitive closure of edge tables, scoped per snapshot.

Role membership, partition trees and lock waits are graphs held as edge rows.  The
closure is computed breadth first with semi-naive iteration: each round joins only the
newly reached pairs with the edges and drops pairs already reached, so the depth of a
pair is its shortest path length and cycles end the iteration instead of looping.  The
number of rounds is the longest shortest path, not the number of rows; every round cuts
the lineage with a reliable checkpoint in the session's shared folder.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbfleet.session import ensure_checkpoint_dir


def reachability(edges: DataFrame, scope: list[str], src: str = "src", dst: str = "dst",
                 starts: DataFrame | None = None,
                 materialised: bool = False) -> DataFrame:
    """All pairs ``(scope, src, dst, depth)`` with ``dst`` reachable from ``src``.

    ``edges`` has columns ``scope + [src, dst]``.  With ``starts`` (columns
    ``scope + [src]``) only paths beginning at those nodes are followed.  ``depth`` is
    the length of the shortest path; a node reaches itself only through a cycle.
    ``materialised`` says the caller already checkpointed distinct edges, which are then
    used as they are.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    # the edges are joined once per round: materialise them once instead of recomputing
    # whatever produced them
    e = edges.select(*scope, F.col(src).alias("_a"), F.col(dst).alias("_b"))
    if not materialised:
        e = e.distinct().checkpoint()
    first = e.select(*scope, F.col("_a").alias("_s"), F.col("_b").alias("_d"), F.lit(1).alias("depth"))
    if starts is not None:
        s = starts.select(*scope, F.col(src).alias("_s")).distinct()
        frontier = first.join(s, [*scope, "_s"], "left_semi").checkpoint()
    else:
        # every edge starts a path: the first round is the checkpointed edges themselves
        frontier = first
    # The pairs reached so far are the union of the checkpointed rounds: nothing is
    # rewritten per round, and every COMPACT_ROUNDS rounds the union is checkpointed as
    # one table to keep the plan short on deep graphs.
    rounds = [frontier]
    step = e.select(*scope, F.col("_a").alias("_d"), F.col("_b").alias("_n"))
    for depth in count(2):
        reached = _union(rounds)
        nxt = (frontier.join(step, [*scope, "_d"])
               .select(*scope, "_s", F.col("_n").alias("_d")).distinct()
               .join(reached.select(*scope, "_s", "_d"), [*scope, "_s", "_d"], "left_anti")
               .withColumn("depth", F.lit(depth))).checkpoint()
        if nxt.isEmpty():
            break
        rounds.append(nxt)
        if len(rounds) >= COMPACT_ROUNDS:
            rounds = [_union(rounds).checkpoint()]
        frontier = nxt
    return _union(rounds).select(*scope, F.col("_s").alias(src), F.col("_d").alias(dst), "depth")


COMPACT_ROUNDS = 16


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
