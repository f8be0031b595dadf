"""Compression-based language identification: predict the language with the shortest code length.

Spark aggregates the byte n-gram counts of the training texts into one context tree per language
(see `ppm`). The trees are then frozen, so a text's code length depends only on that text. Each text
is encoded with line feeds as its initial context and a line feed as its terminator.

Trees are never pruned. If they are too large to hold in memory at once, they are loaded from a
materialized table one shard at a time, with one pass over the texts per shard. A shard is a group
of languages, or a range of branches of one language. A branch holds the contexts that end in the
same byte; together with the root, it is sufficient to encode any byte that follows that one.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from bookmart.llm.arrays import sizes_to_bounds, iter_batch_slices, slots
from bookmart.llm.ppm import ContextTree
from bookmart.llm.rows import row_key
from bookmart.llm.shipping import ship_package
from bookmart.llm.text import TextBlock, iter_text_blocks, apply_text_udf, text_bytes
from bookmart.operators.union import union_all
from bookmart.scratch import materialize, workspace

UNDETERMINED = "und"

# Number of code lengths cached per worker, and number summed per batch.
_MAX_CACHE_SIZE = 2**22
_STRIP = 2**19
# Code lengths are rounded to multiples of this unit so that sums are order-independent.
_FIXED_POINT_UNIT = 2.0**-28

_ALL_BRANCHES = slice(0, 256)
_PREDICTION_SCHEMA = "lang string, score double, bits double"


@dataclass(frozen=True)
class _LazyTrees(Sequence):
    """Context trees loaded on demand. `sizes` holds the node counts by language and branch."""

    nodes: DataFrame
    order: int
    languages: Sequence[str]
    sizes: np.ndarray
    max_nodes: int

    def __len__(self) -> int:
        return len(self.languages)

    def __getitem__(self, place: int) -> ContextTree:
        return self.load([self.languages[place]]).trees[0]

    def parts(self) -> Iterator["LanguageModel"]:
        for lang_slice in iter_batch_slices(
            sizes_to_bounds(self.sizes.sum(axis=1)), self.max_nodes
        ):
            for branches in iter_batch_slices(
                sizes_to_bounds(self.sizes[lang_slice].sum(axis=0)), self.max_nodes
            ):
                yield self.load(self.languages[lang_slice], branches)

    def load(
        self, languages: Sequence[str], branches: slice = _ALL_BRANCHES
    ) -> "LanguageModel":
        branch_filter = (
            f"depth = 0 OR branch BETWEEN {branches.start} AND {branches.stop - 1}"
        )
        shard_df = self.nodes.where(col("lang").isin(*languages)).where(branch_filter)
        nodes = shard_df.drop("branch").toArrow().sort_by("gram")
        trees = [
            _build_context_tree(nodes.filter(pc.equal(nodes["lang"], lang)), self.order)
            for lang in languages
        ]
        return LanguageModel(self.order, languages, trees, branches)


@dataclass(frozen=True)
class LanguageModel:
    order: int
    languages: Sequence[str]
    trees: Sequence[ContextTree]
    branches: slice = _ALL_BRANCHES

    def code_lengths(self, block: TextBlock) -> np.ndarray:
        """Return code lengths in bits by text (rows) and language (columns), within `branches`."""
        ngrams = _extract_ngrams(block, self.order)
        offsets = block.bounds
        totals = np.zeros((len(block), len(self.trees)))
        batch_size = _STRIP // len(self.trees)
        for start in range(0, len(ngrams), batch_size):
            bits = self._bits(ngrams[start : start + batch_size])
            text_start = np.searchsorted(offsets, start, "right") - 1
            text_stop = np.searchsorted(offsets, start + len(bits))
            totals[text_start:text_stop] += np.add.reduceat(
                bits, np.maximum(offsets[text_start:text_stop] - start, 0)
            )
        return totals

    def _bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code lengths of each n-gram, traversing the trees only on cache misses."""
        cached_ngrams, cached_bits = self._memory
        cache_slots = slots(ngrams, len(cached_ngrams).bit_length() - 1)
        bits = cached_bits.take(cache_slots, axis=0)
        misses = np.flatnonzero(cached_ngrams.take(cache_slots) != ngrams)
        uncached_ngrams, inverse = np.unique(ngrams[misses], return_inverse=True)
        bits[misses] = self._walk(uncached_ngrams)[inverse]
        to_cache = misses[np.unique(cache_slots[misses], return_index=True)[1]]
        cached_ngrams[cache_slots[to_cache]], cached_bits[cache_slots[to_cache]] = (
            ngrams[to_cache],
            bits[to_cache],
        )
        return bits

    def _walk(self, ngrams: np.ndarray) -> np.ndarray:
        branch = (ngrams << 8 >> 8 * self.order) & 255
        in_shard = (self.branches.start <= branch) & (branch < self.branches.stop)
        bits = np.zeros((len(ngrams), len(self.trees)))
        bits[in_shard] = np.column_stack(
            [tree.bits(ngrams[in_shard]) for tree in self.trees]
        )
        return np.rint(bits / _FIXED_POINT_UNIT) * _FIXED_POINT_UNIT

    @cached_property
    def _memory(self) -> tuple[np.ndarray, np.ndarray]:
        num_slots = 2 ** ((_MAX_CACHE_SIZE // len(self.trees)).bit_length() - 1)
        return np.full(num_slots, 2**64 - 1, np.uint64), np.zeros(
            (num_slots, len(self.trees))
        )


def train_language_model(
    docs_df: DataFrame,
    *,
    order: int = 3,
    max_nodes: int = 2_000_000,
    max_languages: int = 1_000,
) -> LanguageModel:
    """Train a model by counting contexts of up to `order` bytes in `text`, per `lang`.

    Rows with a null language or a null or empty text are ignored. `max_nodes` does not affect
    results. It limits the nodes held in memory at once, though a branch is always loaded in full.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must be 0 to 6")
    spark = docs_df.sparkSession
    ship_package(spark)
    training_df = docs_df.where("lang IS NOT NULL AND text != ''")
    training_df = training_df.select(
        col("lang").cast("string").alias("lang"), text_bytes()
    )
    counts_df = training_df.mapInArrow(
        lambda batches: _count_ngrams(batches, order), "lang string, gram long, n long"
    )
    branch = expr("shiftrightunsigned(shiftleft(gram, 8), 8 * depth) & 255")
    nodes_df = materialize(
        _with_lower_order_ngrams(counts_df, order).withColumn("branch", branch)
    )
    branch_counts_df = nodes_df.groupBy("lang", "branch").count()
    sizes_agg = expr("map_from_entries(collect_list(struct(branch, count))) AS sizes")
    language_rows = (
        branch_counts_df.groupBy("lang")
        .agg(sizes_agg)
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(language_rows) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages")
    languages = [row.lang for row in language_rows]
    sizes = np.array(
        [[row.sizes.get(byte, 0) for byte in range(256)] for row in language_rows]
    )
    trees = _LazyTrees(nodes_df, order, languages, sizes, max_nodes)
    if sizes.sum() <= max_nodes:
        return trees.load(languages)
    return LanguageModel(order, languages, trees)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `lang_pred`, posterior probability `score` and code length `bits`.

    Texts that are null or contain no letters get `und` with a score of 0 and null bits, as do all
    texts if the model has no languages. Ties are broken by language name. A sharded model is
    evaluated eagerly and scans `docs_df` once per shard.
    """
    spark = docs_df.sparkSession
    if isinstance(model.trees, _LazyTrees):
        predictions_df = _predict_in_passes(docs_df, model.trees)
    elif model.languages:
        predictions_df = docs_df.select(
            "doc_id", _predict_language(spark, spark.sparkContext.broadcast(model))
        )
    else:
        predictions_df = docs_df.select(
            "doc_id", lit(None).cast(f"struct<{_PREDICTION_SCHEMA}>").alias("best")
        )
    return predictions_df.selectExpr(
        "doc_id",
        f"coalesce(best.lang, '{UNDETERMINED}') AS lang_pred",
        "coalesce(best.score, 0D) AS score",
        "best.bits",
    )


def _predict_language(spark: SparkSession, broadcast_model: Broadcast) -> Column:
    """Build the `best` column: the model's top prediction, or null for a text without letters."""

    def predict(block: TextBlock) -> dict:
        bits = broadcast_model.value.code_lengths(block)
        min_bits = bits.min(axis=1)
        return {
            "lang": pa.array(broadcast_model.value.languages).take(bits.argmin(axis=1)),
            "score": 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            "bits": min_bits,
        }

    return when(
        col("text").rlike(r"\p{L}"), apply_text_udf(spark, predict, _PREDICTION_SCHEMA)
    ).alias("best")


def _predict_in_passes(docs_df: DataFrame, trees: _LazyTrees) -> DataFrame:
    """Merge per-shard predictions into each row's `doc_id` and `best`, without shuffling text."""
    spark = docs_df.sparkSession
    with workspace(spark) as store:
        shard_dfs = []
        for shard_index, shard in enumerate(trees.parts()):
            broadcast_model = spark.sparkContext.broadcast(shard)
            predictions_df = docs_df.select(
                row_key(),
                lit(shard_index).alias("part"),
                _predict_language(spark, broadcast_model),
            )
            shard_dfs.append(store(predictions_df))
            broadcast_model.destroy()
        candidates_df = (
            union_all(shard_dfs)
            .where("best IS NOT NULL")
            .dropDuplicates(["key", "part"])
        )
        # A language split across shards is the only candidate in each, so sum its partial bits.
        totals_df = candidates_df.groupBy("key", "best.lang").agg(
            expr("sum(best.bits) AS bits"), expr("max(best.score) AS score")
        )
        ranking_agg = expr(
            "array_sort(collect_list(struct(bits, lang, score))) AS ranked"
        )
        normalizer_expr = "aggregate(ranked, 0D, (total, w) -> total + pow(2, top.bits - w.bits) / w.score)"
        ranked_df = (
            totals_df.groupBy("key")
            .agg(ranking_agg)
            .withColumn("top", expr("ranked[0]"))
        )
        best_df = ranked_df.selectExpr(
            "key", f"struct(top.lang, 1 / {normalizer_expr} AS score, top.bits) AS best"
        )
        result_df = shard_dfs[0].select("key").join(best_df, "key", "left")
        return materialize(result_df.select("key.doc_id", "best"))


def _extract_ngrams(block: TextBlock, order: int) -> np.ndarray:
    """Return the n-gram ending at each byte of the block's data."""
    padded = TextBlock([b"\n" * order + text for text in block.texts])
    is_complete = np.ones(len(padded.data), bool)
    is_complete[padded.bounds[1:, None] - np.arange(1, order + 1)] = False
    return padded.first_bytes(slice(None), order + 1)[is_complete]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts, with one row per batch, language and n-gram."""
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            block_counts = [
                np.unique_counts(_extract_ngrams(block, order))
                for _, block in iter_text_blocks(texts)
            ]
            ngrams, counts = map(np.concatenate, zip(*block_counts))
            encoded = pa.array(ngrams.view(np.int64)).dictionary_encode()
            totals = np.bincount(encoded.indices.to_numpy(), counts).astype(np.int64)
            langs = pa.repeat(lang, len(totals))
            yield pa.record_batch(
                {"lang": langs, "gram": encoded.dictionary, "n": totals}
            )


def _with_lower_order_ngrams(counts_df: DataFrame, order: int) -> DataFrame:
    """Sum the highest-order n-gram counts and roll them up to every tree `depth`."""
    highest_order_df = counts_df.groupBy("lang", "gram").agg(expr("sum(n) AS n"))
    truncated_df = highest_order_df.selectExpr(
        "*", f"explode(sequence(0, {order})) AS depth"
    ).withColumn("gram", expr(f"shiftright(gram, 8 * ({order} - depth))"))
    return truncated_df.groupBy("lang", "depth", "gram").agg(expr("sum(n) AS n"))


def _build_context_tree(nodes: pa.Table, order: int) -> ContextTree:
    depths, ngrams, counts = (nodes[name].to_numpy() for name in ("depth", "gram", "n"))
    depth_masks = [depths == depth for depth in range(order + 1)]
    return ContextTree(
        [(ngrams[mask].view(np.uint64), counts[mask]) for mask in depth_masks]
    )
