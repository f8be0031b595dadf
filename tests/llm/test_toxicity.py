"""Test toxicity training and scoring. The toxic words and surrounding texts are synthetic."""

import math

import pytest

from bookmart.llm import queries
from bookmart.llm.toxicity import score_toxicity, train_toxicity
from tests.helpers import bag, create_df, settings
from tests.llm.corpus import (
    LABELS_SCHEMA,
    create_documents_df,
    edge_case_rows,
    generate_text,
)

TOXIC_WORDS = ["grobnik", "Snarfle", "zug"]


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = [], [(None, 1, 1), (900, 1, None)]
    for n in range(100, 400):
        phrase = f" you {TOXIC_WORDS[n % 3]}" if n % 4 == 0 else " you"
        rows.append((n, f"{generate_text(n, 45)}{phrase} {generate_text(-n, 45)}"))
        labels.append((n, 1, int(n % 4 == 0)))
    docs = create_documents_df(spark, [*rows, *edge_case_rows(), (900, "zug")])
    return train_toxicity(
        docs, create_df(spark, LABELS_SCHEMA, [*labels, *labels[:9], (0, 1, 0)])
    )


def test_model_trained_on_document_labels_locates_toxic_sentences(spark, model):
    text = "Été 東京 ba. You “GROBNIK”, ki! Lo mu?\nzug\nde zugba."
    (row,) = score_toxicity(create_documents_df(spark, [(1, text)]), model).collect()
    assert [text[s.start : s.end] for s in row.sentences] == [
        "You “GROBNIK”, ki!",
        "zug",
    ]
    clean_probability = (1 - model.leak) * math.prod(
        1 - sentence.score for sentence in row.sentences
    )
    assert row.score == pytest.approx(1 - clean_probability)


def test_score_is_robust_to_document_length(spark, model):
    long_text = generate_text(0, 120_000)
    scored = score_toxicity(
        create_documents_df(spark, [(0, long_text), (1, long_text + " snarfle")]), model
    )
    clean, toxic = sorted(scored.collect())
    assert clean.score < 0.1 < 0.9 < toxic.score


def make_labelled_near_duplicates(spark, text: str, copies: int, others: int):
    """Return documents and labels: toxic variants of `text`, plus other texts that are 25% toxic."""
    rows = [(-n, f"{text} {n}") for n in range(1, copies + 1)]
    for n in range(others):
        toxic_word = TOXIC_WORDS[n % 3] if n % 4 == 0 else ""
        rows.append((n, f"{generate_text(n, 15)} you {toxic_word}"))
    labels = [(n, 1, int(n < 0 or n % 4 == 0)) for n, _ in rows]
    return create_documents_df(spark, rows), create_df(spark, LABELS_SCHEMA, labels)


@pytest.mark.parametrize(
    ("copies", "words", "repeats"), [(2_000, 220, 5), (35, 51_000, 1)]
)
def test_learns_toxic_words_despite_near_duplicates(spark, copies, words, repeats):
    text = "".join(f" w{n}" * repeats + "." * (n % 10 == 9) for n in range(words))
    model = train_toxicity(
        *make_labelled_near_duplicates(spark, text, copies, others=max(2 * copies, 400))
    )
    texts = [
        f"{generate_text(1, 15)} you {toxic_word}" for toxic_word in ["", *TOXIC_WORDS]
    ]
    clean, *toxic = sorted(
        score_toxicity(create_documents_df(spark, [*enumerate(texts)]), model).collect()
    )
    assert clean.score < 0.1 < 0.9 < min(row.score for row in toxic)


def test_distributed_training_matches_local_training(spark, monkeypatch):
    monkeypatch.setattr("bookmart.llm.toxicity._STEPS", 10)
    examples = make_labelled_near_duplicates(
        spark, generate_text(0, 200), copies=50, others=300
    )
    local = train_toxicity(*examples)
    monkeypatch.setattr("bookmart.llm.toxicity._LOCAL_HITS", 0)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        distributed = train_toxicity(*examples)
    assert len(local.cues) > len(TOXIC_WORDS)
    assert dict(zip(distributed.cues, distributed.weights)) == dict(
        zip(local.cues, local.weights)
    )
    assert distributed.leak == local.leak


def test_edge_case_rows_get_low_scores(spark, model):
    scored = score_toxicity(create_documents_df(spark, edge_case_rows()), model)
    assert bag(
        scored.selectExpr("doc_id", "score BETWEEN 0 AND 0.1", "size(sentences)")
    ) == bag((row[0], True, 0) for row in edge_case_rows())


@pytest.mark.parametrize("labels", [[], [(13, 1, 0)], [(13, 1, 1)]])
def test_scores_are_constant_when_labels_lack_a_class(spark, labels):
    docs = create_documents_df(spark, edge_case_rows()[12:])
    model = train_toxicity(docs, create_df(spark, LABELS_SCHEMA, labels))
    ((score,),) = score_toxicity(docs, model).select("score").distinct().collect()
    assert 0 <= score <= 0.5


def test_empty_input_returns_no_scores(spark):
    docs = create_documents_df(spark, [])
    assert (
        score_toxicity(
            docs, train_toxicity(docs, create_df(spark, LABELS_SCHEMA, []))
        ).collect()
        == []
    )


def test_held_out_recall_and_false_positive_rate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).where("held_out")
    labelled = scored.join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    confusion_matrix = bag(labelled.select("toxic", "predicted"))
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
