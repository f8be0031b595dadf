"""Iterative graph algorithms whose iteration count grows with the logarithm of the path length.

Each iteration is materialized, so query plans stay short and losing an executor recomputes at
most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bookmart.operators.joins import lookup
from bookmart.operators.union import union_all
from bookmart.scratch import materialize, workspace


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges (`node`, `other`), label each linked `node` with its `component`'s minimum node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), until each component is a star around its minimum node. Both
    steps are an aggregation and a join, so no adjacency lists are collected.
    """
    pairs_df = edges_df.where("node != other").selectExpr(
        "greatest(node, other) AS high", "least(node, other) AS low"
    )
    with workspace(edges_df.sparkSession) as store:
        pairs_df = store(pairs_df.distinct())
        while not _is_star_forest(pairs_df):
            pairs_df = store(_small_star(_large_star(pairs_df)))
        members_df = pairs_df.selectExpr(
            "explode(array(high, low)) AS node", "low AS component"
        )
        return materialize(members_df.distinct())


def resolve_chain_ends(links_df: DataFrame) -> DataFrame:
    """Given acyclic links (`node`, `next`), return each `node`'s chain `end` and the `hops` to it.

    A chain ends at a node with no outgoing link; `is_last` can flag this in advance to save work.
    Pointer jumping doubles the distance covered in each iteration, and only unresolved chains are
    rewritten. `links_df` is read in every iteration.
    """
    pointers_df = links_df.selectExpr(
        "node", "next AS `end`", "1L AS hops", "is_last AS done"
    )
    resolved_dfs = [pointers_df.where("done")]
    pending_df = pointers_df.where("NOT done")
    with workspace(links_df.sparkSession) as store:
        while not pending_df.isEmpty():
            targets_df = union_all([pending_df, *resolved_dfs]).toDF(
                "end", "_further", "_hops", "_done"
            )
            advanced_df = lookup(pending_df, targets_df, ["end"]).selectExpr(
                "node",
                "coalesce(_further, `end`) AS `end`",
                "hops + zeroifnull(_hops) AS hops",
                "coalesce(_done, true) AS done",
            )
            pointers_df = store(advanced_df)
            resolved_dfs.append(pointers_df.where("done"))
            pending_df = pointers_df.where("NOT done")
        return materialize(union_all(resolved_dfs).drop("done"))


def _large_star(pairs_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    min_neighbours_df = _min_neighbours(pairs_df).withColumnRenamed("high", "low")
    return lookup(pairs_df, min_neighbours_df, ["low"]).selectExpr(
        "high", "coalesce(_least, low) AS low"
    )


def _small_star(pairs_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined_df = lookup(pairs_df, _min_neighbours(pairs_df), ["high"])
    return joined_df.selectExpr(
        "if(low = _least, high, low) AS high", "_least AS low"
    ).distinct()


def _min_neighbours(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy("high").agg(expr("min(low) AS _least"))


def _is_star_forest(pairs_df: DataFrame) -> bool:
    """Return True if no node has two smaller neighbours, or both a smaller and a larger one."""
    endpoints_df = pairs_df.selectExpr("posexplode(array(high, low)) AS (is_low, node)")
    link_counts_df = endpoints_df.groupBy("node").agg(
        expr("count_if(is_low = 0) + max(is_low) AS ties")
    )
    return link_counts_df.where("ties > 1").count() == 0
