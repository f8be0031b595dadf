import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from bookmart.llm import queries
from bookmart.llm.language import identify_languages, train_language_model
from tests.helpers import bag
from tests.llm.corpus import (
    make_text_block,
    create_documents_df,
    edge_case_rows,
    generate_text,
)

OTHER_SYLLABLES = "ça ré où eux ain oi".split()
TRAINING_ROWS = [(n, generate_text(n, 80), "aa") for n in range(9)]
TRAINING_ROWS += [(n, generate_text(n, 80, OTHER_SYLLABLES), "bb") for n in range(9)]
UNUSABLE_ROWS = [(1, None, "cc"), (1, "", "cc"), (None, "zzz", None)]


def context_byte_pairs(text: str, order: int):
    padded = b"\n" * order + text.encode() + b"\n"
    return [
        (padded[end - order : end], padded[end]) for end in range(order, len(padded))
    ]


def expected_bits(training_texts: list[str], text: str, order: int) -> float:
    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair for sample in training_texts for pair in context_byte_pairs(sample, order)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in context_byte_pairs(text, order):
        excluded = set()
        for byte_counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                n for symbol, n in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits += math.log2(total / (byte_counts[byte] or len(byte_counts)))
            if byte in byte_counts:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_documents_df(spark, TRAINING_ROWS + UNUSABLE_ROWS)
    )


def test_code_lengths_match_reference_implementation(model, monkeypatch):
    monkeypatch.setattr("bookmart.llm.language._STRIP", 100)
    texts = [
        generate_text(50, 60),
        "",
        generate_text(51, 40, OTHER_SYLLABLES),
        "unseen 東京 bytes",
        generate_text(50, 60),
    ]
    assert model.languages == ["aa", "bb"]
    for lang, actual in zip(
        model.languages, model.code_lengths(make_text_block(texts)).T
    ):
        training_texts = [row[1] for row in TRAINING_ROWS if row[2] == lang]
        assert actual == pytest.approx(
            [expected_bits(training_texts, text, 3) for text in texts]
        )


@pytest.mark.parametrize("max_nodes", [2, 300, 100_000])
def test_probabilities_sum_to_one_for_in_memory_and_stored_trees(spark, max_nodes):
    tree = train_language_model(
        create_documents_df(spark, TRAINING_ROWS), order=4, max_nodes=max_nodes
    ).trees[0]
    for context in [b" ran", b"zzto", b"zzzz", b"\n\n\n\n"]:
        ngrams = [
            int.from_bytes(context + bytes([byte]), "little") for byte in range(256)
        ]
        assert np.exp2(-tree.bits(np.array(ngrams, np.uint64))).sum() == pytest.approx(
            1
        )


def test_sharded_model_matches_unsharded_model(spark):
    training_docs = create_documents_df(
        spark, [*TRAINING_ROWS, *[(1, "same", lang) for lang in ("a", "x", "y")]]
    )
    rows = [
        *edge_case_rows(),
        (50, "12 + 3"),
        (51, generate_text(2, 90, OTHER_SYLLABLES)),
        (52, "same"),
    ]
    docs = create_documents_df(spark, rows)
    unsharded, sharded = (
        sorted(
            identify_languages(docs, model).collect(),
            key=lambda r: str((r.doc_id, r.bits)),
        )
        for model in (
            train_language_model(training_docs),
            train_language_model(training_docs, max_nodes=300),
        )
    )
    assert [(*row[:2], row.bits) for row in sharded] == [
        (*row[:2], row.bits) for row in unsharded
    ]
    assert [row.score for row in sharded] == pytest.approx(
        [row.score for row in unsharded]
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [
        *edge_case_rows(),
        (50, "12 + 3 😀"),
        (51, generate_text(1, 300) + generate_text(2, 9_000, OTHER_SYLLABLES)),
    ]
    predictions = identify_languages(create_documents_df(spark, rows), model).collect()
    assert bag((row.doc_id, row.lang_pred != "und") for row in predictions) == bag(
        (row[0], any(map(str.isalpha, row[1] or ""))) for row in rows
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in predictions
    )
    assert {(11, "aa"), (51, "bb")} <= {row[:2] for row in predictions}


def test_tied_languages_split_score_evenly(spark):
    docs = create_documents_df(spark, [(1, "same", "y"), (2, "same", "x")])
    assert {
        row[1:3]
        for row in identify_languages(docs, train_language_model(docs)).collect()
    } == {("x", 0.5)}


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(create_documents_df(spark, []), model).collect() == []
    empty_model = train_language_model(create_documents_df(spark, []))
    assert identify_languages(
        create_documents_df(spark, [(1, "a")]), empty_model
    ).first() == (1, "und", 0, None)


def test_held_out_accuracy_meets_threshold(spark, data_dir, given_documents):
    held_out = queries.language_predictions(spark, data_dir).where("held_out").collect()
    is_correct = [
        row.lang_pred == given_documents[row.doc_id]["lang"] for row in held_out
    ]
    assert len(is_correct) > 150
    assert np.mean(is_correct) >= 0.98
