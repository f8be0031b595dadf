"""Cluster near-duplicate documents whose shingle sets are similar, directly or transitively.

1. Rows with identical shingle sets collapse into one node, so exact duplicates add no further cost.
2. Nodes with a matching LSH band share a bucket. Only these have their shingle sets recomputed.
3. Each bucket member is compared with the bucket's pivot, the member with the most LSH collisions.
4. Members that are still unconnected are compared with the rest of their bucket, except for pairs
   that an exact filter can prune (see `buckets`).

Each comparison estimates similarity from the b-bit signatures, then verifies it on the full sets.
Bucket sizes are not capped, and a bucket's full list of pairs is never materialized. Only the last
step can be superlinear in bucket size.
"""

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    expr,
    monotonically_increasing_id,
    size,
)

from bookmart.llm.arrays import to_list_array
from bookmart.llm.buckets import TILE_SHINGLES, find_missing_edges
from bookmart.llm.minhash import MinHash
from bookmart.llm.rows import row_key, join_documents
from bookmart.llm.text import TextBlock, apply_text_udf
from bookmart.operators.graph import connected_components
from bookmart.operators.joins import lookup
from bookmart.scratch import Materializer, materialize, workspace

# Sort key for choosing which row to keep: by `doc_id`, nulls last.
_KEEP_ORDER = "struct(isnull(key.doc_id) AS no_id, key, row)"


def find_near_duplicate_clusters(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and `kept` flag.

    `component_id` is the smallest id in the cluster, and exactly one row with that id is kept. Null
    ids sort last, and repeated rows count as duplicates. A text that is null or has no words forms
    its own cluster.
    """
    sketches, representatives = _build_clusters(docs, minhash, tile_shingles)
    return lookup(sketches, representatives, ["digest"]).selectExpr(
        "key.doc_id",
        "n_shingles",
        "if(n_shingles = 0, key.doc_id, leader.key.doc_id) AS component_id",
        "n_shingles = 0 OR row = leader.row AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Return the rows kept by `find_near_duplicate_clusters`, with all their columns.

    Rows with no words are also deduplicated if they have the same id and text.
    """
    sketches, representatives = _build_clusters(docs, minhash, tile_shingles)
    empty_doc_keys = sketches.where("n_shingles = 0").select("key")
    retained_keys = (
        representatives.select("leader.key").union(empty_doc_keys).distinct()
    )
    return join_documents(retained_keys, docs, row_key()).select("doc.*")


def _build_clusters(
    docs: DataFrame, minhash: MinHash, tile_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row sketches and the cluster representative (`leader`) for each `digest`."""
    sketches = materialize(_compute_sketches(docs, minhash))
    with workspace(docs.sparkSession) as store:
        row_number = F.row_number().over(
            Window.partitionBy("digest").orderBy(expr(_KEEP_ORDER))
        )
        deduplicated = (
            sketches.where("n_shingles > 0")
            .withColumn("place", row_number)
            .where("place = 1")
        )
        nodes = store(deduplicated.withColumn("node", col("row")))
        candidates = store(_find_candidates(docs, nodes, minhash))
        components = connected_components(
            _find_similar_edges(candidates, minhash, tile_shingles, store)
        )
        clustered = nodes.join(components, "node", "left").selectExpr(
            "digest",
            "coalesce(component, node) AS component",
            f"{_KEEP_ORDER} AS seniority",
        )
        representatives = clustered.groupBy("component").agg(
            F.min("seniority").alias("leader")
        )
        assignments = lookup(
            clustered, representatives, ["component"], match_nulls=True
        )
        return sketches, materialize(assignments.select("digest", "leader"))


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_block(block: TextBlock) -> dict:
        shingles, bounds = minhash.shingles(block)
        signatures, bands = minhash.sketch(shingles, bounds)
        row_bounds = np.arange(len(block) + 1)
        return {
            "n_shingles": np.diff(bounds),
            "digest": [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, bounds[1:-1])
            ],
            "signature": to_list_array(
                signatures.ravel(), row_bounds * signatures.shape[1]
            ),
            "bands": to_list_array(bands.ravel(), row_bounds * bands.shape[1]),
        }

    schema = "n_shingles long, digest binary, signature array<long>, bands array<long>"
    sketches = docs.select(
        row_key(),
        apply_text_udf(docs.sparkSession, sketch_block, schema).alias("sketch"),
    )
    return sketches.select(
        "key", "sketch.*", monotonically_increasing_id().alias("row")
    )


def _find_candidates(docs: DataFrame, nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return nodes that share LSH `buckets`, with their shingles and total bucket size (`reach`)."""

    def shingle_block(block: TextBlock) -> dict:
        return {"shingles": to_list_array(*minhash.shingles(block))}

    bucket_entries = nodes.selectExpr("node", "explode(bands) AS bucket")
    bucket_sizes = bucket_entries.groupBy("bucket").count().where("count > 1")
    candidates = (
        lookup(bucket_entries, bucket_sizes, ["bucket"], how="inner")
        .groupBy("node")
        .agg(expr("collect_list(bucket) AS buckets"), expr("sum(count) AS reach"))
        .join(nodes.select("node", "key", "n_shingles", "signature"), "node")
    )
    candidate_docs = join_documents(
        candidates, docs.select("doc_id", "text"), row_key()
    )
    candidate_docs = candidate_docs.select(*candidates.columns, "doc.text")
    shingle_struct = apply_text_udf(
        docs.sparkSession, shingle_block, "shingles array<long>"
    )
    return candidate_docs.withColumn("shingles", shingle_struct["shingles"]).drop(
        "key", "text"
    )


def _find_similar_edges(
    candidates: DataFrame, minhash: MinHash, tile_shingles: int, store: Materializer
) -> DataFrame:
    """Return verified edges (`node`, `other`) that connect all similar pairs in each bucket."""
    bucket_entries = candidates.selectExpr(
        "node", "n_shingles", "reach", "explode(buckets) AS bucket"
    )
    pivots = bucket_entries.groupBy("bucket").agg(
        expr("max_by(node, struct(reach, node)) AS other")
    )
    members = store(
        lookup(bucket_entries.drop("reach"), pivots, ["bucket"]).where("node != other")
    )
    candidate_pairs = store(
        _filter_by_signature(
            members.select("node", "other").distinct(), candidates, minhash
        )
    )
    pivot_components = connected_components(
        _verify_pairs(candidate_pairs, candidates, minhash)
    )

    members = members.join(pivot_components, "node", "left").selectExpr(
        "bucket", "node", "coalesce(component, node) AS hub", "n_shingles"
    )
    shingle_sets = candidates.select("node", "signature", "shingles")
    missing_edges = find_missing_edges(
        members, shingle_sets, minhash, tile_shingles, store
    )
    return pivot_components.selectExpr("node", "component AS other").union(
        missing_edges
    )


def _filter_by_signature(
    pairs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep pairs whose estimated similarity is high enough to need exact verification."""
    estimate = expr(minhash.estimate_sql("signature", "other_signature"))
    joined = _join_pair_column(pairs, candidates, "signature")
    return joined.where(estimate >= minhash.lowest_estimate).select("node", "other")


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep pairs whose exact Jaccard similarity meets the threshold."""
    intersection_size = size(array_intersect("shingles", "other_shingles")).cast("long")
    max_other_size = minhash.largest_partner(intersection_size, size("shingles"))
    joined = _join_pair_column(pairs, candidates, "shingles")
    return joined.where(size("other_shingles") <= max_other_size).select(
        "node", "other"
    )


def _join_pair_column(
    pairs: DataFrame, candidates: DataFrame, column: str
) -> DataFrame:
    """Add `column` for both sides of each pair, joining the pivot last so it is shuffled only once."""
    node_values = candidates.select("node", column)
    pivot_values = node_values.toDF("other", f"other_{column}")
    return lookup(pairs.join(node_values, "node"), pivot_values, ["other"], how="inner")
