"""Quality filtering with two fixed rules and a decision list learned from labelled documents.

Text statistics are computed in a single pass. Rules are SQL predicates on ratios of those counts,
so each rejection can be traced to the rule that caused it.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, xxhash64

from bookmart.llm.arrays import (
    GOLDEN_GAMMA,
    count_true,
    find_in_sorted,
    sequence_indices,
    window_hashes,
)
from bookmart.llm.decision_list import DecisionList, learn_decision_list
from bookmart.llm.rows import sample_labelled_docs
from bookmart.llm.text import LINE_FEED, TextBlock, apply_text_udf

COUNT_COLUMNS = (
    "n_words",
    "word_chars",  # code points in words
    "n_symbols",  # occurrences of any of #*$%&|<>
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    "n_repeat_words",  # words covered by an 8-gram that occurs at least twice in the text
    "n_lines",  # non-blank lines
    "n_echoes",  # words identical to the previous word
    "n_short_words",  # words of up to three bytes
    "n_capitals",
    "n_digits",
    "n_exclamations",
)

FEATURES = {
    "words": "double(n_words)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "echo_share": "n_echoes / greatest(n_words, 1)",
    "short_word_share": "n_short_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
}

BASE_REJECT_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

_REPEAT_WINDOW = 8


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    per_class: int = 10_000,
) -> DecisionList:
    """Learn rules that reject documents labelled 0, from at most `per_class` examples per label.

    Features are computed in Spark, so the text is never collected to the driver. Null labels are
    ignored. Unless both labels are present, the decision list is empty and rejects nothing.
    """
    examples = sample_labelled_docs(docs, labels, label, per_class)
    featurized = _with_quality_features(
        examples, col("label"), xxhash64("text").alias("draw")
    )
    sample = (
        featurized.select("draw", "label", *FEATURES)
        .orderBy("draw")
        .limit(2 * per_class)
    )
    table = sample.toArrow()
    features = {name: table[name].to_numpy() for name in FEATURES}
    return learn_decision_list(features, table["label"].to_numpy() == 0)


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each row's `doc_id`, `COUNT_COLUMNS`, `base_failed`, `kept` and `rejected_by`.

    A document is kept if it matches neither `BASE_REJECT_CONDITION` nor a learned rule.
    `rejected_by` is the first learned rule that matches. An empty or null text has all counts
    equal to 0 and fails the minimum word count.
    """
    evaluated = _apply_quality_rules(docs, rules, col("doc_id"))
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rejected_by"
    )


def filter_by_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows kept by `evaluate_quality`, with all their columns. Requires no shuffle."""
    return (
        _apply_quality_rules(docs, rules, struct("*").alias("doc"))
        .where("kept")
        .select("doc.*")
    )


def count_text(block: TextBlock) -> dict[str, np.ndarray]:
    """Compute the `COUNT_COLUMNS` statistics for each text in the block."""
    starts, ends = block.words()
    word_bounds = block.split(starts)
    text_index = sequence_indices(word_bounds)
    hashes = block.hashes(starts, ends) + text_index.view(np.uint64) * GOLDEN_GAMMA
    equals_previous = np.zeros(len(hashes), bool)
    equals_previous[1:] = hashes[1:] == hashes[:-1]
    is_space_or_continuation = block.is_space() | block.continues_character()
    return {
        "n_words": np.diff(word_bounds),
        "word_chars": np.diff(block.bounds)
        - count_true(is_space_or_continuation, block.bounds),
        "n_symbols": count_true(block.is_one_of("#*$%&|<>"), block.bounds),
        "n_repeat_words": count_true(
            _in_repeated_window(hashes, text_index), word_bounds
        ),
        "n_echoes": count_true(equals_previous, word_bounds),
        "n_short_words": count_true(ends - starts <= 3, word_bounds),
        "n_capitals": count_true(block.is_between("A", "Z"), block.bounds),
        "n_digits": count_true(block.is_between("0", "9"), block.bounds),
        "n_exclamations": count_true(block.is_one_of("!"), block.bounds),
        **_count_lines(block, starts),
    }


def _in_repeated_window(hashes: np.ndarray, text_index: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated n-gram.

    Word hashes are salted per text, so n-grams can only match within the same text.
    """
    ngram_hashes = window_hashes(hashes, _REPEAT_WINDOW)
    sorted_hashes = np.sort(ngram_hashes)
    repeat_starts = find_in_sorted(
        ngram_hashes, sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )[0]
    repeat_starts = repeat_starts[
        text_index[repeat_starts] == text_index[repeat_starts + _REPEAT_WINDOW - 1]
    ]
    covered = np.zeros(len(hashes), bool)
    for offset in range(_REPEAT_WINDOW):
        covered[repeat_starts + offset] = True
    return covered


def _count_lines(block: TextBlock, word_starts: np.ndarray) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(block.data == LINE_FEED)
    has_word = np.diff(np.searchsorted(word_starts, ends), prepend=0) > 0
    starts = np.append(0, ends[:-1] + 1)[has_word]
    ends = ends[has_word]
    line_bounds = block.split(starts)
    hashes = (
        block.hashes(starts, ends)
        + sequence_indices(line_bounds).view(np.uint64) * GOLDEN_GAMMA
    )
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[np.unique(hashes, return_index=True)[1]] = False
    return {
        "n_lines": np.diff(line_bounds),
        "n_dup_lines": count_true(is_duplicate, line_bounds),
    }


def _with_quality_features(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    with_counts = docs.select(
        *passthrough_cols,
        apply_text_udf(docs.sparkSession, count_text, schema).alias("counts"),
    )
    feature_cols = {name: expr(expression) for name, expression in FEATURES.items()}
    return with_counts.select("*", "counts.*").withColumns(feature_cols)


def _apply_quality_rules(
    docs: DataFrame, rules: DecisionList, passthrough_col: Column
) -> DataFrame:
    rejection_cols = {
        "base_failed": expr(BASE_REJECT_CONDITION),
        "rejected_by": rules.first_match(),
    }
    passes_rules = expr("NOT base_failed AND rejected_by IS NULL")
    return (
        _with_quality_features(docs, passthrough_col)
        .withColumns(rejection_cols)
        .withColumn("kept", passes_rules)
    )
