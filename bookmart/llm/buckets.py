"""Find the remaining similarity edges within LSH buckets of any size.

Members with the same `hub` are already in the same connected component. Members outside a bucket's
main component are outliers (`is_stray`), and only pairs that include an outlier need checking.
This takes two steps, neither of which loses an edge:

1. Large buckets are pruned. Their members differ mainly in rare shingles, so the nodes containing
   each rare shingle form a small sub-bucket. Outside its sub-buckets, an outlier can only match on
   its remaining shingles, which are usually too few to reach the threshold. This is the prefix
   filter of Chaudhuri, Ganti and Kaushik (2006), combined with a length filter on candidates.
2. The rest is partitioned into tiles of bounded size, each of which returns a spanning edge set.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest

from bookmart.llm.arrays import sizes_to_bounds, concat_ranges
from bookmart.llm.minhash import MinHash
from bookmart.operators.joins import lookup, semi_join
from bookmart.scratch import Materializer

# Approximate number of shingles per side of a tile. Each member also adds a fixed overhead.
TILE_SHINGLES = 1_000_000
_MEMBER_OVERHEAD_SHINGLES = 1_000

# Up to this bucket size, comparing members directly is cheaper than pruning them.
_LARGE_BUCKET_SIZE = 32
# A shingle is rare if a node containing it is in a bucket at least this many times the size of
# the shingle's sub-bucket.
_RARITY_FACTOR = 8

_MEMBER_COLUMNS = ["bucket", "node", "hub", "n_shingles"]


def find_missing_edges(
    members: DataFrame,
    shingle_sets_df: DataFrame,
    minhash: MinHash,
    tile_shingles: int,
    store: Materializer,
) -> DataFrame:
    """Return verified edges (`node`, `other`) that complete the components of similar members.

    `members` has one row per `bucket` and `node`, with the node's `hub` and `n_shingles`.
    `shingle_sets_df` has one row per `node`, with its `signature` and `shingles`.
    """
    members = store(_with_tile_grid(members, tile_shingles))
    pruned_df = _split_large_buckets(
        members.where(f"size > {_LARGE_BUCKET_SIZE}"), shingle_sets_df, minhash, store
    )
    members = store(
        members.where(f"size <= {_LARGE_BUCKET_SIZE}")
        .select(*_MEMBER_COLUMNS)
        .union(pruned_df)
    )
    tiles_df = lookup(
        _tiles(_with_tile_grid(members, tile_shingles)),
        shingle_sets_df,
        ["node"],
        how="inner",
    )
    return tiles_df.groupBy("bucket", "tile").applyInArrow(
        lambda tile: _find_spanning_edges(tile, minhash), "node long, other long"
    )


def _with_tile_grid(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Keep members of buckets with outliers, adding `is_stray` and the grid `height` and `width`."""
    components_df = members.groupBy("bucket", "hub").agg(
        expr(f"sum(n_shingles + {_MEMBER_OVERHEAD_SHINGLES}) AS load"),
        expr("count(*) AS nodes"),
        expr("min(n_shingles) AS smallest"),
    )
    grids_df = components_df.groupBy("bucket").agg(
        expr("max_by(hub, struct(load, hub)) AS main_hub"),
        expr("sum(nodes) AS size"),
        expr("sum(nodes) - max_by(nodes, struct(load, hub)) AS strays"),
        expr("min(smallest) AS smallest"),
        expr(
            f"least(ceil((sum(load) - max(load)) / {tile_shingles}), sum(nodes)) AS height"
        ),
        expr(f"least(ceil(sum(load) / {tile_shingles}), sum(nodes)) AS width"),
    )
    joined_df = lookup(members, grids_df.where("strays > 0"), ["bucket"], how="inner")
    return joined_df.withColumn("is_stray", expr("hub != main_hub")).drop("main_hub")


def _split_large_buckets(
    members: DataFrame,
    shingle_sets_df: DataFrame,
    minhash: MinHash,
    store: Materializer,
) -> DataFrame:
    """Return the members of selected sub-buckets, plus those that must stay in their large buckets.

    An outlier's sub-buckets are selected (`turns`) if its share of their rows (`cost`) is at most
    its share of the rows needed to tile its large buckets (`price`).
    """
    nodes_df = members.groupBy("node", "hub", "n_shingles").agg(
        expr("max(size) AS crowd"),
        expr("sum(if(is_stray, width + size * height / strays, NULL)) AS price"),
    )
    sub_buckets_df = store(
        _build_rare_shingle_buckets(store(nodes_df), shingle_sets_df, store)
    )
    use_sub_buckets = "zeroifnull(sum(cost)) <= max(price)"
    # A shingle is resolved (`n_settled`) if the outlier will be compared with every node that
    # contains it, or is already connected to them.
    resolved_count = f"if({use_sub_buckets}, sum(n_rare), sum(if(cost IS NULL, n_rare, 0))) AS n_settled"
    outliers = sub_buckets_df.where("price IS NOT NULL").groupBy("node")
    outliers = store(
        outliers.agg(expr(f"{use_sub_buckets} AS turns"), expr(resolved_count))
    )
    multi_component_df = sub_buckets_df.where("cost IS NOT NULL").select(
        *_MEMBER_COLUMNS
    )
    selected_df = semi_join(
        multi_component_df,
        semi_join(multi_component_df, outliers.where("turns"), ["node"]),
        ["bucket"],
    )
    return selected_df.union(
        _filter_unresolved_members(lookup(members, outliers, ["node"]), minhash)
    )


def _build_rare_shingle_buckets(
    nodes_df: DataFrame, shingle_sets_df: DataFrame, store: Materializer
) -> DataFrame:
    """Return one row per node and sub-bucket (`bucket`).

    `n_rare` counts the rare shingles contained in exactly that sub-bucket's nodes. `cost` is the
    number of members per outlier, and is null unless there is an outlier and multiple components.
    """
    node_shingles_df = nodes_df.join(shingle_sets_df, "node").selectExpr(
        "node", "crowd", "explode(shingles) AS shingle"
    )
    shingle_stats_df = node_shingles_df.groupBy("shingle").agg(
        expr("count(*) AS holders"),
        expr("max(crowd) AS crowd"),
        expr("min(node) AS node"),
        expr("bit_xor(xxhash64(node)) AS bucket"),
    )
    # Most rare shingles occur in a single node. Count those per node to avoid a second join.
    rare_df = store(
        shingle_stats_df.where(f"holders * {_RARITY_FACTOR} <= crowd")
        .groupBy("bucket", "node", expr("if(holders > 1, shingle, NULL) AS shingle"))
        .agg(expr("count(*) AS n_rare"))
    )
    singletons_df = rare_df.where("shingle IS NULL")
    shared_df = lookup(
        node_shingles_df.drop("crowd"), rare_df.drop("node"), ["shingle"], how="inner"
    )
    memberships_df = (
        singletons_df.unionByName(shared_df)
        .groupBy("bucket", "node")
        .agg(expr("sum(n_rare) AS n_rare"))
    )
    memberships_df = store(memberships_df.join(nodes_df, "node"))
    cost = expr(
        "if(min(hub) != max(hub), try_divide(count(*), count(price)), NULL) AS cost"
    )
    return lookup(
        memberships_df, memberships_df.groupBy("bucket").agg(cost), ["bucket"]
    )


def _filter_unresolved_members(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep outliers that could match on unresolved shingles alone, and their candidate matches."""
    num_unresolved = expr("n_shingles - zeroifnull(n_settled)")
    max_candidate_size = minhash.largest_partner(num_unresolved, col("n_shingles"))
    outliers_df = members.where("is_stray").where(
        max_candidate_size >= greatest(num_unresolved, "smallest")
    )
    size_limits_df = outliers_df.groupBy("bucket").agg(
        F.max(max_candidate_size).alias("largest")
    )
    candidates_df = lookup(
        members.where("NOT is_stray"),
        size_limits_df,
        ["bucket"],
        how="semi",
        where="n_shingles <= largest",
    )
    return outliers_df.select(*_MEMBER_COLUMNS).union(
        candidates_df.select(*_MEMBER_COLUMNS)
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Assign the members of each bucket to the tiles of its grid.

    Each member is replicated across one grid column, and each outlier also across one grid row, so
    every outlier shares at least one tile with every member.
    """
    column_tiles = "sequence(pmod(xxhash64(node), width), height * width - 1, width)"
    row_start = "pmod(xxhash64(node), height) * width"
    row_tiles = f"sequence({row_start}, {row_start} + width - 1)"
    tile_expr = f"explode(if(is_stray, array_union({column_tiles}, {row_tiles}), {column_tiles})) AS tile"
    return members.selectExpr("bucket", "node", "hub", "is_stray", tile_expr)


def _find_spanning_edges(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Compare each outlier with the members after it, skipping those already in its component."""
    tile = tile.sort_by([("is_stray", "descending"), ("node", "ascending")])
    nodes = tile["node"].to_numpy()
    components = tile["hub"].to_numpy().copy()
    signatures = (
        tile["signature"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    shingle_sets = tile["shingles"].combine_chunks()
    shingles = shingle_sets.values.to_numpy()
    offsets = shingle_sets.offsets.to_numpy().astype(np.int64)
    sizes, edges = np.diff(offsets), []
    for outlier in range(np.count_nonzero(tile["is_stray"].to_numpy())):
        candidates = outlier + np.flatnonzero(
            components[outlier:] != components[outlier]
        )
        estimates = minhash.estimate(signatures[outlier], signatures[candidates])
        candidates = candidates[estimates >= minhash.lowest_estimate]
        if not len(candidates):
            continue
        outlier_shingles = shingles[offsets[outlier] : offsets[outlier + 1]]
        candidate_shingles = shingles[
            concat_ranges(offsets[candidates], sizes[candidates])
        ]
        is_shared = (
            outlier_shingles.take(
                np.searchsorted(outlier_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        intersection_sizes = np.add.reduceat(
            is_shared, sizes_to_bounds(sizes[candidates])[:-1]
        )
        matches = candidates[
            minhash.is_similar(intersection_sizes, sizes[outlier], sizes[candidates])
        ]
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        edges += [(nodes[outlier], other) for other in nodes[matches[first_indices]]]
        components[np.isin(components, matched_components)] = components[outlier]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"])
