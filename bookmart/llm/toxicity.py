"""Toxicity scoring by multiple-instance learning: sentence scores are learned from document labels.

A sentence's score is a logistic function of its cues, which are selected word and word-prefix
features. A document is toxic if any sentence is, so scores are combined with noisy-OR:

    P(document) = 1 - (1 - leak) * product(1 - P(sentence))

Training maximises the likelihood of the document labels under this model. That attributes a toxic
label to the sentences that best explain it, which also locates them. A sentence with no cues or
only weak ones scores 0, so length alone never increases a document's score.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bookmart.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_bounds,
    find_in_sorted,
    sequence_indices,
    iter_batch_slices,
    find_runs,
)
from bookmart.llm.rows import sample_labelled_docs
from bookmart.llm.shipping import ship_package
from bookmart.llm.text import (
    LINE_FEED,
    TextBlock,
    iter_text_blocks,
    apply_text_udf,
    text_bytes,
)
from bookmart.scratch import workspace

_PREFIX_BYTES = (6, 8)
# UTF-8 lead byte of U+2000 to U+2FFF, which covers dashes, quotation marks and other symbols.
_SYMBOL_LEAD_BYTE = 0xE2

# A cue must be this many times as frequent in toxic documents, and pass a G-test at p = 0.001.
_MIN_LIFT = 3
_MIN_CHI_SQUARE = 10.83

# The bias is low enough that zero-weight cues contribute almost nothing and can be pruned.
_BIAS = -6.0
_MIN_HAZARD = 0.05
_L1_PENALTY = 0.02
_STEPS = 300
_LEARNING_RATE = 0.2

# Collect up to this many hits to the driver, which avoids a Spark job per step and gives the same weights.
_LOCAL_HITS = 2_000_000
_HITS_PER_BATCH = 2**18
# Gradients are accumulated in fixed point, so results do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-30


class _CueHits(NamedTuple):
    """The spans of sentences that contain a cue, and the distinct (`sentence`, `cue`) index pairs."""

    starts: np.ndarray
    ends: np.ndarray
    sentence: np.ndarray
    cue: np.ndarray


class _BagBatch(NamedTuple):
    """A `toxic` flag per example, a `bag` index per sentence, and `sentence` and `cue` indices per hit."""

    toxic: np.ndarray
    bag: np.ndarray
    sentence: np.ndarray
    cue: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """`cues` are sorted feature hashes. `leak` is the probability that a text with no cues is toxic."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, *, label: str = "toxic", per_class: int = 10_000
) -> ToxicityModel:
    """Train on the full texts of at most `per_class` toxic and `per_class` clean documents.

    All words are counted in Spark. Each one associated with toxic documents becomes a cue, and its
    weight is fitted on all its occurrences, which are materialised in a table. Null labels are ignored.
    If either class has no examples, the model has no cues and gives every text the same score.
    """
    with workspace(docs.sparkSession) as store:
        examples = store(sample_labelled_docs(docs, labels, label, per_class))
        class_counts = {0: 0, 1: 0} | dict(examples.groupBy("label").count().collect())
        cue_table = _select_cues(examples, class_counts[1], class_counts[0]).toArrow()
        cues = np.sort(cue_table["cue"].to_numpy().view(np.uint64))
        if not len(cues):
            return ToxicityModel(
                cues,
                np.zeros(0),
                _BIAS,
                class_counts[1] / (class_counts[0] + class_counts[1] + 1),
            )
        return _fit(
            cues, store(_build_bags(examples, cues)), class_counts[1], class_counts[0]
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, toxicity `score` from 0 to 1, and flagged `sentences`.

    Sentences scoring at least `sentence_threshold` are flagged, each with its `start` and exclusive
    `end` in code points, and its `score`. An empty or null text scores the model's `leak`.
    """

    def score_block(block: TextBlock) -> dict:
        hits = _find_cues(block, model.cues)
        hazards = np.logaddexp(
            0, model.bias + np.bincount(hits.sentence, model.weights[hits.cue])
        )
        hazards[hazards < _MIN_HAZARD] = 0
        doc_hazards = np.bincount(block.text_at(hits.starts), hazards, len(block))
        probs = -np.expm1(-hazards)
        is_flagged = probs >= sentence_threshold
        spans = block.code_points_before(
            np.stack([hits.starts[is_flagged], hits.ends[is_flagged]])
        )
        flagged_sentences = pa.StructArray.from_arrays(
            [*spans, probs[is_flagged]], ["start", "end", "score"]
        )
        return {
            "score": 1 - (1 - model.leak) * np.exp(-doc_hazards),
            "sentences": to_list_array(
                flagged_sentences, block.split(hits.starts[is_flagged])
            ),
        }

    schema = (
        "score double, sentences array<struct<start: long, end: long, score: double>>"
    )
    scored_df = docs.select(
        "doc_id", apply_text_udf(docs.sparkSession, score_block, schema).alias("result")
    )
    return scored_df.select("doc_id", "result.*")


def _extract_features(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word offsets and feature values for each feature type: whole-word hashes, then prefixes."""
    block = block.lowered()
    in_word = (
        block.is_between("a", "z") | block.is_between("0", "9") | (block.data >= 0x80)
    )
    symbol_starts = np.flatnonzero(block.data[:-2] == _SYMBOL_LEAD_BYTE)
    in_word[symbol_starts[:, None] + np.arange(3)] = False
    starts, ends = find_runs(in_word)
    yield starts, block.hashes(starts, ends)
    for prefix_size in _PREFIX_BYTES:
        prefix_starts = starts[np.flatnonzero(ends - starts >= prefix_size)]
        yield prefix_starts, block.first_bytes(prefix_starts, prefix_size)


def _find_cues(block: TextBlock, cues: np.ndarray) -> _CueHits:
    """Find the cues in each sentence. Sentences end at a line feed, or at whitespace after one of `.!?`."""
    is_sentence_break = np.roll(block.is_one_of(".!?"), 1) & block.is_space()
    ends = np.flatnonzero(is_sentence_break | (block.data == LINE_FEED))
    pairs = []
    for positions, values in _extract_features(block):
        word_idx, cue_idx = find_in_sorted(values, cues)
        pairs.append(np.searchsorted(ends, positions[word_idx]) << 32 | cue_idx)
    sentence_idx, cue_idx = np.divmod(np.unique(np.concatenate(pairs)), 2**32)
    matched_sentences, sentence_idx = np.unique(sentence_idx, return_inverse=True)
    return _CueHits(
        np.append(0, ends + 1)[matched_sentences],
        ends[matched_sentences],
        sentence_idx,
        cue_idx,
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and total documents that contain each feature, per block."""
    for batch in batches:
        for rows, block in iter_text_blocks(batch["text"], 2**20):
            positions, values = zip(*_extract_features(block))
            doc_idx = np.concatenate(
                [sequence_indices(block.split(starts)) for starts in positions]
            )
            labels = batch["label"][rows].to_numpy()[doc_idx]
            features = np.concatenate(values).view(np.int64)
            occurrences = pa.table({"cue": features, "doc": doc_idx, "label": labels})
            deduplicated = occurrences.group_by(
                occurrences.column_names, False
            ).aggregate([])
            counts = deduplicated.group_by("cue", False).aggregate(
                [("label", "sum"), ("doc", "count")]
            )
            yield from counts.rename_columns(["cue", "toxic", "docs"]).to_batches()


def _select_cues(examples: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """Select the features associated with toxic documents, by lift and G-test."""
    ship_package(examples.sparkSession)
    counts_df = examples.select(text_bytes(), "label").mapInArrow(
        _count_features, "cue long, toxic long, docs long"
    )
    totals_df = counts_df.groupBy("cue").agg(
        expr("sum(toxic) AS toxic"), expr("sum(docs - toxic) AS clean")
    )
    g_statistic = " + ".join(
        f"2 * zeroifnull({observed} * ln(try_divide({observed} * {n_toxic + n_clean}D,"
        f" (toxic + clean) * {class_size})))"
        for observed, class_size in (("toxic", n_toxic), ("clean", n_clean))
    )
    return (
        totals_df.where(
            f"toxic >= 2 AND toxic * {n_clean} >= {_MIN_LIFT} * clean * {n_toxic}"
        )
        .where(f"{g_statistic} >= {_MIN_CHI_SQUARE}")
        .select("cue")
    )


def _build_bags(examples: DataFrame, cues: np.ndarray) -> DataFrame:
    """Return one row per example with a cue: its `label`, and `size` (sentence, cue) pairs in `hits`."""

    def encode_hits(block: TextBlock) -> dict:
        hits = _find_cues(block, cues)
        bounds = block.split(hits.starts[hits.sentence])
        pairs = np.column_stack([hits.sentence, hits.cue]).astype("<i4").ravel()
        return {"size": np.diff(bounds), "hits": to_binary_array(pairs, 2 * bounds)}

    hits_column = apply_text_udf(
        examples.sparkSession, encode_hits, "size long, hits binary"
    )
    hits_df = examples.select("label", hits_column.alias("found"))
    return hits_df.select("label", "found.*").where("size > 0")


def _unpack_bags(batches: Iterable[pa.RecordBatch]) -> Iterator[_BagBatch]:
    """Decode rows from `_build_bags` into arrays, in batches of whole examples."""
    for batch in batches:
        for rows in iter_batch_slices(
            sizes_to_bounds(batch["size"].to_numpy()), _HITS_PER_BATCH
        ):
            pairs = np.frombuffer(b"".join(batch["hits"][rows].to_pylist()), "<i4")
            bag_idx = sequence_indices(sizes_to_bounds(batch["size"][rows].to_numpy()))
            is_new_sentence = np.diff(bag_idx << 32 | pairs[::2], prepend=-1) != 0
            is_toxic = batch["label"][rows].to_numpy() == 1
            yield _BagBatch(
                is_toxic,
                bag_idx[is_new_sentence],
                np.cumsum(is_new_sentence) - 1,
                pairs[1::2].astype(np.int64),
            )


def _compute_gradients(
    groups: Iterable[_BagBatch], weights: np.ndarray, bias: float, leak: float
) -> np.ndarray:
    """Compute the gradient of the bag loss with respect to each weight, followed by log(leak).

    In terms of hazards, h = -ln(1 - P), noisy-OR is a sum. The loss is h for a clean document and
    -ln(1 - exp(-h)) for a toxic one.
    """
    scaled_grads = np.zeros(len(weights) + 1)
    for is_toxic, bag_idx, sentence_idx, cue_idx in groups:
        hazards = np.logaddexp(0, bias + np.bincount(sentence_idx, weights[cue_idx]))
        bag_hazards = leak + np.bincount(bag_idx, hazards)
        bag_grads = (
            np.where(is_toxic, np.exp(-bag_hazards) / np.expm1(-bag_hazards), 1)
            / _FIXED_POINT_UNIT
        )
        sentence_grads = np.rint(bag_grads[bag_idx] * -np.expm1(-hazards))
        scaled_grads[:-1] += np.bincount(
            cue_idx, sentence_grads[sentence_idx], len(weights)
        )
        scaled_grads[-1] += np.rint(bag_grads * leak).sum()
    return scaled_grads * _FIXED_POINT_UNIT


def _compute_gradients_on_spark(
    bags: DataFrame, weights: np.ndarray, bias: float, leak: float
) -> np.ndarray:
    """Run `_compute_gradients` over a materialised table. Each task returns only its partial sums."""

    def compute_partial_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        grads = _compute_gradients(_unpack_bags(batches), weights, bias, leak)
        nonzero_idx = np.flatnonzero(grads)
        yield pa.record_batch({"place": nonzero_idx, "slope": grads[nonzero_idx]})

    partial_sums = bags.mapInArrow(
        compute_partial_gradients, "place long, slope double"
    ).toArrow()
    grads = np.zeros(len(weights) + 1)
    np.add.at(grads, partial_sums["place"].to_numpy(), partial_sums["slope"].to_numpy())
    return grads


def _fit(
    cues: np.ndarray, bags: DataFrame, n_toxic: int, n_clean: int
) -> ToxicityModel:
    """Minimise the noisy-OR loss with Adam. Weights are kept non-negative and pruned by an L1 penalty."""
    n_toxic_bags, n_clean_bags, n_hits = bags.selectExpr(
        "sum(label)", "sum(1 - label)", "sum(size)"
    ).first()
    # Documents without cues only affect the leak. Add-one smoothing keeps it away from 0 and 1.
    n_toxic_no_cue = n_toxic - n_toxic_bags + 1
    n_clean_no_cue = n_clean - n_clean_bags + 1
    if n_hits <= _LOCAL_HITS:
        bag_gradient_fn = partial(
            _compute_gradients, list(_unpack_bags(bags.toArrow().to_batches()))
        )
    else:
        bag_gradient_fn = partial(_compute_gradients_on_spark, bags)

    def compute_total_gradient(
        weights: np.ndarray, bias: float, log_leak: float
    ) -> np.ndarray:
        leak = np.exp(log_leak)
        grads = bag_gradient_fn(weights, bias, leak)
        grads[:-1] += _L1_PENALTY
        grads[-1] += (n_clean_no_cue - n_toxic_no_cue / np.expm1(leak)) * leak
        return grads

    params = np.append(np.zeros(len(cues)), -3.0)
    weights = params[:-1]
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for progress in np.arange(1, _STEPS + 1) / _STEPS:
        # Start with a higher bias so the cues can compete with the leak while their weights are small.
        grads = compute_total_gradient(
            weights, _BIAS * min(0.5 + 2 * progress, 1), params[-1]
        )
        first_moment += 0.1 * (grads - first_moment)
        second_moment += 0.1 * (grads**2 - second_moment)
        params -= (
            _LEARNING_RATE
            * (1 - progress)
            * first_moment
            / (np.sqrt(second_moment) + 1)
        )
        np.maximum(weights, 0, out=weights)
    leak = float(-np.expm1(-np.exp(params[-1])))
    return ToxicityModel(cues[weights > 0], weights[weights > 0], _BIAS, leak)
