import math
from collections import Counter, defaultdict

import pytest

from bookmart.llm import mixing, queries
from tests.helpers import bag, get_executed_plan, create_df
from tests.llm.corpus import create_documents_df, edge_case_rows, split_words

WEIGHTS_SCHEMA = "source string, weight double"


def expected_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(sources)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sizes.total() - sum(capped.values())
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        newly_capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def test_sampled_sizes_approximate_capped_targets(spark, data_dir, given_documents):
    mixture = queries.source_mixture(spark, data_dir)
    sizes, sampled_sizes = Counter(), Counter()
    for doc in given_documents.values():
        sizes[doc["source"]] += len(split_words(doc["text"]))
    targets = expected_targets(sizes)
    for row in mixture.collect():
        doc = given_documents[row.doc_id]
        assert (row.size, row.source_size) == (
            len(split_words(doc["text"])),
            sizes[doc["source"]],
        )
        assert row.target == pytest.approx(targets[doc["source"]])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[doc["source"]] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.01)
    assert "Python" not in get_executed_plan(mixture)


@pytest.mark.usefixtures("many_tasks")
def test_sampling_rates_follow_exponential_tilt_and_meet_targets(spark):
    rows = [(n, "w " * (1 + n % 7) ** 3, None, "abcde"[n % 5]) for n in range(200)]
    rows += [(n, "the same five words here", None, "a") for n in range(200, 400)]
    weights = create_df(
        spark, WEIGHTS_SCHEMA, [("a", 5), ("b", 0.02), ("c", 9.9), ("d", 50), ("z", 1)]
    )
    docs = create_documents_df(spark, rows)
    plan = mixing.plan_mixture(docs, weights, budget=1.4, max_copies=3).collect()
    rows_by_source = defaultdict(list)
    for row in plan:
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        target = source_rows[0].target
        assert sum(row.size * row.rate for row in source_rows) == pytest.approx(
            target, abs=0.51
        )
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            target, abs=343 / 2
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if 1e-200 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    assert [{row.copies for row in rows_by_source[name]} for name in "de"] == [{3}, {0}]
    repartitioned_plan = mixing.plan_mixture(
        docs.repartition(7), weights, budget=1.4, max_copies=3
    )
    assert bag(repartitioned_plan) == bag(plan)


def test_counts_words_in_edge_case_rows_and_sorts_null_source_last(spark):
    docs = create_documents_df(spark, edge_case_rows())
    sizes = Counter()
    for _, text, _, source in edge_case_rows():
        sizes[source] += len(split_words(text))
    plan = mixing.plan_mixture(
        docs, mixing.assign_cyclic_weights(docs, (3, 1, 2)), budget=1.5
    )
    plan = plan.collect()
    assert bag(row[:3] for row in plan) == bag(
        (doc_id, source, len(split_words(text)))
        for doc_id, text, _, source in edge_case_rows()
    )
    assert {row.source: row.target for row in plan} == pytest.approx(
        expected_targets(sizes)
    )


def test_upsampling_preserves_all_columns(spark):
    rows = [*edge_case_rows(), *[(500, "hot row", "aa", "b")] * 700]
    docs = create_documents_df(spark, rows)
    mixed = mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs, [1]), budget=5)
    assert bag(mixed) == bag(
        create_documents_df(spark, [row for row in rows if split_words(row[1])] * 2)
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    ("budget", "broadcast_bytes"), [(0.4, 0), (1.3, mixing.BROADCAST_BYTES)]
)
def test_mixture_matches_plan_when_duplicate_rows_have_different_copy_counts(
    spark, monkeypatch, budget, broadcast_bytes
):
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", broadcast_bytes)
    rows = [(n, "w " * (1 + n % 3), None, ["a", None][n % 2]) for n in range(90)]
    rows += [(500, "hot row", "aa", "a"), (None, "hot row", None, None)] * 3_000
    docs = create_documents_df(spark, rows)
    weights = mixing.assign_cyclic_weights(docs, [1])
    plan = mixing.plan_mixture(docs, weights, budget=budget).collect()
    assert len({row.copies for row in plan if row.doc_id == 500}) == 2
    assert bag(
        mixing.mix_sources(docs, weights, budget=budget).select("doc_id", "source")
    ) == bag((row.doc_id, row.source) for row in plan for _ in range(row.copies))


def test_mixing_does_not_shuffle_document_text(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents")
    mixed = mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs, [1, 2]))
    assert "Exchange" not in get_executed_plan(mixed).split()


@pytest.mark.parametrize("rows", [[], [(1, None, None, None), (2, " ", None, "a")]])
def test_input_without_words_yields_zero_copies(spark, rows):
    docs = create_documents_df(spark, rows)
    plan = mixing.plan_mixture(docs, mixing.assign_cyclic_weights(docs, [1]))
    assert bag(plan.select("doc_id", "target", "copies")) == bag(
        (row[0], 0, 0) for row in rows
    )
