"""Test generic operators against Python reference results, with a hot key and many partitions."""

from collections import defaultdict
from fractions import Fraction
from itertools import pairwise
from random import Random
from statistics import mean, variance

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from bookmart.operators import sieve
from bookmart.operators.corrections import corrections
from bookmart.operators.graph import resolve_chain_ends, connected_components
from bookmart.operators.joins import fan_out, lookup, semi_join, unmatched
from bookmart.operators.latest import latest_per_key
from bookmart.operators.regression import fit_least_squares
from bookmart.operators.repeat import repeat_rows
from bookmart.operators.sieve import BloomFilter
from bookmart.operators.timeline import (
    Timeline,
    running_max,
    running_min,
    with_global_row_number,
    total,
)
from bookmart.operators.zscore import with_clean_zscore, with_zscore
from bookmart.scratch import materialize
from tests.helpers import bag, day, create_df

pytestmark = pytest.mark.usefixtures("many_tasks")


def nulls_first_key(values):
    return [(value is not None, value) for value in values]


def generate_versioned_rows(seed: int, num_rows: int) -> list[tuple]:
    choice = Random(seed).choice
    keys = ["hot"] * 15 + [None, ""] + [f"k{i}" for i in range(28)]
    texts = [None, "", "a", "Z", "\uffff", "😀"]
    return [
        (choice(keys), choice(texts), choice([None, 1, 2, 3])) for _ in range(num_rows)
    ]


def get_latest_rows(rows) -> set[tuple]:
    return set(
        {
            r[0]: r for r in sorted(rows, key=lambda r: nulls_first_key([r[2], r[1]]))
        }.values()
    )


VERSIONS_SCHEMA = "key string, `some text` string, updated_at int"


def test_latest_per_key_deduplicates_regardless_of_input_order(spark):
    rows = generate_versioned_rows(1, 200)
    for input_rows in [rows, rows[::-1] * 2]:
        df = create_df(spark, VERSIONS_SCHEMA, input_rows).repartition(5)
        assert bag(latest_per_key(df, ["key"])) == bag(get_latest_rows(rows))


def test_corrections_retract_old_latest_rows_and_add_new_ones(spark):
    existing_rows = generate_versioned_rows(2, 40)
    incoming_rows = generate_versioned_rows(3, 40)
    old_latest = get_latest_rows(existing_rows)
    new_latest = get_latest_rows(existing_rows + incoming_rows)
    actual_df = corrections(
        create_df(spark, VERSIONS_SCHEMA, existing_rows),
        create_df(spark, VERSIONS_SCHEMA, incoming_rows),
        ["key"],
    )
    expected = [(*row, -1) for row in old_latest - new_latest] + [
        (*row, 1) for row in new_latest - old_latest
    ]
    assert bag(actual_df.select("key", "some text", "updated_at", "sign")) == bag(
        expected
    )


def test_null_join_keys_match_only_when_match_nulls_is_set(spark):
    left_df = create_df(spark, "key string", [("a",), ("",), (None,)])
    right_df = create_df(spark, "key string, value int", [("a", 1), (None, 2)])
    assert bag(lookup(left_df, right_df, ["key"])) == bag(
        [("a", 1), ("", None), (None, None)]
    )
    assert bag(semi_join(left_df, right_df, ["key"], match_nulls=True)) == bag(
        [("a",), (None,)]
    )
    assert bag(unmatched(left_df, right_df, ["key"])) == bag([("",), (None,)])


def test_skew_safe_left_join_matches_builtin_left_join(spark):
    left_df = create_df(
        spark, "key string, n int", [("hot", 1), ("k1", 2), ("lone", 3), (None, 4)]
    )
    right_df = create_df(spark, VERSIONS_SCHEMA, generate_versioned_rows(4, 90))
    assert bag(fan_out(left_df, right_df, ["key"])) == bag(
        left_df.join(right_df, "key", "left")
    )


def test_running_aggregates_span_partition_boundaries(spark):
    rows = [
        (key, position, value)
        for position, (key, _, value) in enumerate(generate_versioned_rows(5, 600))
    ]
    events_df = create_df(spark, "key string, place int, value int", rows)
    timeline = Timeline.of(events_df, ["key"], ["place"])
    result = timeline.with_earlier(
        sum=total("value"), most=running_max("value"), first=running_min("place")
    )

    expected = []
    for key, position, value in rows:
        preceding_rows = [row for row in rows[:position] if row[0] == key]
        values = [row[2] for row in preceding_rows if row[2] is not None]
        first_position = preceding_rows[0][1] if preceding_rows else None
        expected.append(
            (
                key,
                position,
                value,
                sum(values),
                max(values, default=None),
                first_position,
            )
        )
    assert bag(result.rows) == bag(expected)
    hot_key_rows = (
        result.rows.where("key = 'hot'").select(spark_partition_id(), "sum").collect()
    )
    assert len({partition_id for partition_id, _ in hot_key_rows}) > 1


def test_row_numbers_are_global_across_partitions(spark):
    values = Random(6).sample(range(10_000), 500)
    df = create_df(spark, "value int", [(value,) for value in values])
    actual_df = with_global_row_number(df, [desc("value")], "place").select(
        "place", "value"
    )
    assert bag(actual_df) == bag(enumerate(sorted(values, reverse=True), start=1))


def test_repeat_rows_handles_counts_spanning_multiple_chunks(spark):
    counts = [-1, 0, 1, 4, 5, 13]
    df = create_df(spark, "copies long", [(count,) for count in counts])
    assert bag(repeat_rows(df, "copies", piece=4)) == {(n,): n for n in counts if n > 0}


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain_nodes = Random(7).sample(range(100), 100)
    star_edges = [(500, leaf) for leaf in range(200, 300)]
    cycle_edges = [(901, 902), (902, 900), (900, 901), (900, 901), (950, 950)]
    edges_df = create_df(
        spark,
        "node int, other int",
        [*pairwise(chain_nodes), *star_edges, *cycle_edges],
    )
    components = {0: range(100), 200: [*range(200, 300), 500], 900: [900, 901, 902]}
    expected = [
        (node, min_node) for min_node, nodes in components.items() for node in nodes
    ]
    assert bag(connected_components(edges_df)) == bag(expected)


def test_resolve_chain_ends_returns_terminal_node_and_distance(spark):
    edges = [(node, node + 1, False) for node in range(70)] + [
        (100, 69, False),
        (200, 201, True),
    ]
    actual_df = resolve_chain_ends(
        create_df(spark, "node int, next int, is_last boolean", edges)
    )
    assert bag(actual_df) == bag(
        [*[(n, 70, 70 - n) for n in range(70)], (100, 70, 2), (200, 201, 1)]
    )


def make_series_df(spark, series: dict[str, list[int]]):
    rows = [
        (key, day(n).date(), count)
        for key in series
        for n, count in enumerate(series[key])
    ]
    return create_df(spark, "key string, date date, count long", rows)


def score(count: int, baseline: list[int]) -> tuple:
    """Return the expected mean, stddev, z-score and anomaly flag (computed with exact fractions)."""
    exact_values = list(map(Fraction, baseline))
    baseline_mean = mean(exact_values) if exact_values else None
    baseline_var = variance(exact_values) if len(exact_values) > 1 else None
    zscore = float(count - baseline_mean) / baseline_var**0.5 if baseline_var else 0.0
    is_anomaly = bool(baseline_var) and (count - baseline_mean) ** 2 >= 9 * baseline_var
    stats = baseline_mean, baseline_var and baseline_var**0.5, zscore
    return (
        *[x if x is None else pytest.approx(float(x), rel=1e-12) for x in stats],
        is_anomaly,
    )


def group_scores_by_key(scored_df) -> dict[str, list[tuple]]:
    scores_by_key = defaultdict(list)
    for row in scored_df.orderBy("date").collect():
        scores_by_key[row.key].append((row.ma30, row.sd30, row.zscore, row.is_anomaly))
    return scores_by_key


SERIES = {
    "surge": [10, 12] * 15 + [10, 40, 40, 11],
    "constant": [7] * 35 + [100],
    "exactly three deviations": [1, 2, 3, 5],
    "billions": [6 * 10**9 + offset for offset in [1, 2, 3, 5, 0, 4] * 8 + [90]],
    "noisy": Random(8).choices([1, 4, 5, 6, 60], [1, 9, 9, 9, 1], k=120),
}


def test_zscore_uses_preceding_30_rows_as_baseline(spark):
    actual = group_scores_by_key(
        with_zscore(make_series_df(spark, SERIES), "count", ["key"])
    )
    for key, counts in SERIES.items():
        for i, count in enumerate(counts):
            assert actual[key][i] == score(count, counts[:i][-30:])
    assert actual["exactly three deviations"][-1] == (2.0, 1.0, 3.0, True)


def test_clean_zscore_excludes_anomalies_from_later_baselines(spark):
    actual = group_scores_by_key(
        with_clean_zscore(make_series_df(spark, SERIES), "count", "key", 7)
    )
    for key, counts in SERIES.items():
        baseline = []
        for i, count in enumerate(counts):
            *stats, exceeds_threshold = score(count, baseline[-30:])
            is_anomaly = exceeds_threshold and len(baseline) >= 7
            assert actual[key][i] == (*stats, is_anomaly)
            baseline += [] if is_anomaly else [count]


def test_least_squares_matches_numpy_and_returns_null_when_rank_deficient(spark):
    rng = np.random.default_rng(9)
    x = rng.normal([1e6, 0, 5], [1, 3, 0.01], (147, 3))
    y = x @ [2, -1, 30] + rng.normal(size=len(x))
    groups = {
        "sound": np.column_stack([x, y]),
        "constant feature": np.column_stack([x[:, :2], np.full(len(x), 0.1), y]),
        "collinear": np.column_stack([x[:, 1:], 2 * x[:, 1] - x[:, 2], y]),
        "constant target": np.column_stack([x, np.full(len(x), 0.7)]),
    }
    rows = [(key, *row) for key, values in groups.items() for row in values.tolist()]
    df = create_df(
        spark, "key string, a double, b double, c double, y double", rows
    ).repartition(7)
    fits = {
        row.key: row[2:]
        for row in fit_least_squares(df, ["key"], "y", list("abc")).collect()
    }

    slopes, (residual_ss,), *_ = np.linalg.lstsq(x - x.mean(0), y - y.mean())
    expected = [
        y.mean() - x.mean(0) @ slopes,
        *slopes,
        1 - residual_ss / (len(y) * y.var()),
    ]
    assert fits["sound"] == pytest.approx(expected, rel=1e-6)
    assert fits["constant feature"] == fits["collinear"] == (None,) * 5
    assert fits["constant target"] == pytest.approx((0.7, 0, 0, 0, None), abs=1e-9)


@pytest.mark.parametrize("slots", [8, sieve.SLOTS])
def test_bloom_filter_has_no_false_negatives_and_preserves_latest_rows(
    spark, monkeypatch, slots
):
    monkeypatch.setattr(sieve, "SLOTS", slots)
    df = spark.range(1_200).selectExpr(
        "nullif(id % 1000, 0) AS key", "id % 7 AS updated_at"
    )
    members_df = df.where("key IS NULL OR key < 150")
    candidates, non_members = map(
        bag, BloomFilter.of(members_df, ["key"], materialize).split(df)
    )
    assert (
        non_members
        and bag(members_df) <= candidates
        and candidates + non_members == bag(df)
    )
    latest_df = latest_per_key(df, ["key"], store=materialize)
    assert bag(latest_df) == bag(latest_per_key(df, ["key"]))
