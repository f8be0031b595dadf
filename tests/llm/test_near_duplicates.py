import math
from collections.abc import Sequence
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import Row

from bookmart.llm import buckets, near_duplicates, queries
from bookmart.llm.definitions import NEAR_DUPLICATE_COMPONENTS_SQL
from bookmart.llm.minhash import MinHash
from tests.comparing import assert_same_rows, run_sql
from tests.helpers import bag, create_df
from tests.llm.corpus import (
    make_text_block,
    create_documents_df,
    lowered,
    edge_case_rows,
    split_words,
)


def numbered_words(name: str, start: int, stop: int) -> str:
    return " ".join(f"{name}{n}" for n in range(start, stop))


def edited(seed: int) -> str:
    """Return a fixed base text with one to three words replaced at random."""
    rng = Random(seed)
    words = numbered_words("base", 0, 120).split()
    for position in rng.sample(range(0, 120, 12), rng.randint(1, 3)):
        words[position] = f"edit{rng.randrange(2)}"
    return " ".join(words)


CHAINED_TEXTS = [
    numbered_words("chain", start, start + 100) for start in range(0, 90, 9)
]
THRESHOLD_TEXTS = [numbered_words("in", 0, 104), numbered_words("IN", 0, 84)]
BELOW_THRESHOLD_TEXTS = [numbered_words("out", 0, 104), numbered_words("out", 0, 83)]
TEXTS = [
    *CHAINED_TEXTS,
    *THRESHOLD_TEXTS,
    *BELOW_THRESHOLD_TEXTS,
    "a b\tc",
    "A  b c",
    "a b c d",
    *map(edited, range(90)),
]
ROWS = [
    *edge_case_rows(),
    *[(n, text, "aa", "b") for n, text in enumerate(reversed(TEXTS), 100)],
]


def shingles_of(text: str | None) -> set[tuple]:
    words = split_words(lowered(text))
    return set(zip(*[words[n:] for n in range(min(len(words), 5))]))


@pytest.fixture(scope="module")
def classes() -> list[list[tuple]]:
    """Brute-force clusters as lists of (row, shingle count), with the retained row first."""
    rows = sorted(ROWS, key=lambda row: math.inf if row[0] is None else row[0])
    shingles = [shingles_of(row[1]) for row in rows]
    labels = np.arange(len(rows))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            labels[labels == labels[b]] = labels[a]
    return [
        [(rows[n], len(shingles[n])) for n in np.flatnonzero(labels == c)]
        for c in set(labels)
    ]


@pytest.fixture
def tiled(monkeypatch) -> list[Row]:
    """Record each run's tiled row count (`rows`) and candidate pairs for `is_stray` rows (`pairs`)."""
    original_tiles, metrics = buckets._tiles, []

    def spy_tiles(members):
        pair_count = (
            members.where("is_stray").selectExpr("zeroifnull(sum(size))").first()[0]
        )
        metrics.append(Row(rows=original_tiles(members).count(), pairs=pair_count))
        return original_tiles(members)

    monkeypatch.setattr(buckets, "_tiles", spy_tiles)
    return metrics


def generate_near_duplicates(
    count: int, edits: Sequence[int], replacements: Sequence[str]
) -> list[str]:
    """Generate edited copies of one text, about half of them derived from an earlier copy."""
    rng = Random(count)
    original = numbered_words("kin", 0, 150).split()
    copies = [original]
    while len(copies) < count:
        words = list(rng.choice([original, rng.choice(copies)]))
        for position in rng.sample(range(len(words)), rng.choice(edits)):
            words[position] = rng.choice(replacements).format(rng.randrange(50))
        copies.append(words)
    return [" ".join(words) for words in copies]


def brute_force_components(texts: Sequence[str]) -> list[int]:
    shingles = list(map(shingles_of, texts))
    labels = np.arange(len(texts))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and 9 * len(shingles[a] & shingles[b]) >= 4 * (
            len(shingles[a]) + len(shingles[b])
        ):
            labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    return labels.tolist()


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_jaccard_estimates_correct_for_collisions_and_match_sql(spark, bits):
    minhash = MinHash(permutations=1_024, bits=bits)
    texts = [numbered_words("w", 0, 404 - removed) for removed in (0, 0, 80, 200)] + [
        "other words"
    ]
    signatures, _ = minhash.sketch(*minhash.shingles(make_text_block(texts)))
    assert signatures[0].nbytes == 1_024 * bits // 8
    estimates = minhash.estimate(signatures[0], signatures[1:])
    assert estimates == pytest.approx([1, 0.8, 0.5, 0], abs=0.09)
    pairs = create_df(
        spark, "l array<long>, r array<long>", [(signatures[0], s) for s in signatures]
    )
    sql_estimates = pairs.selectExpr(minhash.estimate_sql("l", "r")).collect()
    assert [row[0] for row in sql_estimates[1:]] == estimates.tolist()


def test_pairs_at_threshold_share_a_band_and_pass_estimate_filter():
    minhash = MinHash(threshold=0.85)
    texts = [
        numbered_words(f"{n}-", 0, size) for n in range(2_000) for size in (24, 21)
    ]
    signatures, bands = minhash.sketch(*minhash.shingles(make_text_block(texts)))
    band_matches = bands[::2] == bands[1::2]
    assert band_matches.any(axis=1).all()
    assert band_matches.mean() == pytest.approx(0.85 ** minhash.banding[1], abs=0.01)
    assert (
        minhash.estimate(signatures[::2], signatures[1::2]).min()
        >= minhash.lowest_estimate
    )


@pytest.mark.usefixtures("many_tasks")
def test_clusters_match_brute_force_when_buckets_are_tiled(spark, classes):
    actual = near_duplicates.find_near_duplicate_clusters(
        create_documents_df(spark, ROWS), tile_shingles=6_000
    )
    assert bag(actual) == bag(
        (row[0], size, members[0][0][0], position == 0)
        for members in classes
        for position, (row, size) in enumerate(members)
    )
    cluster_texts = [{row[1] for row, _ in members} for members in classes]
    assert all(
        texts in cluster_texts
        for texts in [
            set(CHAINED_TEXTS),
            set(THRESHOLD_TEXTS),
            {BELOW_THRESHOLD_TEXTS[0]},
        ]
    )


def test_large_bucket_below_threshold_avoids_pairwise_comparison(spark, tiled):
    prefix = numbered_words("shared", 0, 104)
    near_misses = [f"{prefix} {numbered_words(f'{n}-', 0, 13)}" for n in range(400)]
    copies = [f"{numbered_words('copy', 0, 200)} end{n}" for n in range(400)]
    docs = create_documents_df(spark, list(enumerate(near_misses + copies)))
    actual = near_duplicates.find_near_duplicate_clusters(docs).select(
        "doc_id", "component_id"
    )
    assert bag(actual) == bag((n, min(n, 400)) for n in range(800))
    assert [metrics.rows for metrics in tiled] == [0]


def test_unmatched_docs_in_large_bucket_are_linked_by_rare_shingles(spark, tiled):
    texts = generate_near_duplicates(1_200, edits=[1, 2, 3, 4], replacements=["new{}"])
    actual = near_duplicates.find_near_duplicate_clusters(
        create_documents_df(spark, list(enumerate(texts)))
    )
    expected = brute_force_components(texts)
    assert bag(actual.select("doc_id", "component_id")) == bag(enumerate(expected))
    assert 50 < len(set(expected)) < 600
    assert tiled[0].pairs < 0.1 * math.comb(len(texts), 2)


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("tile_shingles", [30_000, buckets.TILE_SHINGLES])
def test_candidate_pruning_preserves_matches_between_texts_of_different_sizes(
    spark, tile_shingles
):
    texts = generate_near_duplicates(
        500, edits=[1, 2, 3, 4, 5], replacements=["", "new{}", "more {} words"]
    )
    texts += [" ".join(text.split()[n % 35 :]) for n, text in enumerate(texts[:100])]
    docs = create_documents_df(spark, list(enumerate(texts)))
    actual = near_duplicates.find_near_duplicate_clusters(
        docs, tile_shingles=tile_shingles
    )
    expected = brute_force_components(texts)
    assert bag(actual.select("doc_id", "component_id")) == bag(enumerate(expected))


@pytest.mark.parametrize("threshold", [0.7, 0.8, 0.85, 1.0])
def test_size_upper_bound_matches_similarity_check(threshold):
    minhash = MinHash(threshold=threshold)
    overlap, size, other_size = np.ogrid[:150, :150, :150]
    within_bound = other_size <= minhash.largest_partner(overlap, size)
    assert (within_bound == minhash.is_similar(overlap, size, other_size)).all()


def test_deduplication_keeps_one_full_row_per_cluster(spark, classes):
    deduplicated = near_duplicates.drop_near_duplicates(
        create_documents_df(spark, ROWS)
    )
    assert bag(deduplicated) == bag(
        create_documents_df(spark, [members[0][0] for members in classes])
    )


def test_empty_input_returns_no_clusters(spark):
    assert (
        near_duplicates.find_near_duplicate_clusters(
            create_documents_df(spark, [])
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    actual = queries.near_duplicate_components(spark, data_dir).toArrow()
    assert_same_rows(actual, run_sql(data_dir, NEAR_DUPLICATE_COMPONENTS_SQL))
