"""Queries that run each operator on a full table of a data directory, with production settings.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic)
and `pages` (page_id, url). Large outputs are replaced by checksums in the results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from bookmart.llm import (
    exact_duplicates,
    language,
    mixing,
    near_duplicates,
    packing,
    quality,
    token_files,
    toxicity,
    urls,
)
from bookmart.llm.minhash import MinHash
from bookmart.llm.tokens import Vocabulary
from bookmart.scratch import create_scratch_folder
from bookmart.sources.files import literal_path

TOXICITY_THRESHOLD = 0.7
PACKING_VOCABULARY = Vocabulary("word_bpe_49k.json", end_id=1)
FILE_VOCABULARY = Vocabulary("byte_bpe_50k.json", end_id=2)
SOURCE_WEIGHTS = (3, 1, 2)
MIXTURE_OPTIONS = {"budget": 1.5, "max_copies": 2}
URL_RULES = (
    urls.Rule(urls.ALLOW, "org", "/"),
    urls.Rule(urls.BLOCK, "example.org", "/es/"),
    urls.Rule(urls.BLOCK, "example.org", "/en/1"),
    urls.Rule(urls.ALLOW, "com", "/fr/"),
    urls.Rule(urls.BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and flagged sentences, holding out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    is_held_out = _in_fold(1, of=3)
    model = toxicity.train_toxicity(docs, labels.where(~is_held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "sentences",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed sequences."""
    chunks_df = packing.split_documents(
        read_table(spark, data_dir, "documents"), PACKING_VOCABULARY
    )
    select_exprs = [
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
    ]
    return packing.assign_sequences(chunks_df.selectExpr(*select_exprs))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, holding out a fifth of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    predictions_df = language.identify_languages(
        docs, language.train_language_model(docs.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linking texts that share at least 85% of 5-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicate_clusters(docs, MinHash(threshold=0.85))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned quality rules."""
    docs = read_table(spark, data_dir, "documents")
    rules = quality.learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = quality.evaluate_quality(docs, rules)
    return evaluated_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from it."""
    return exact_duplicates.find_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mixture."""
    docs = read_table(spark, data_dir, "documents")
    plan_df = mixing.plan_mixture(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIXTURE_OPTIONS
    )
    size_exprs = ["size", "source_size", "target", "size * copies AS taken"]
    return plan_df.selectExpr("doc_id", *size_exprs, "rate", "copies")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by its matching rule, falling back to the trained model."""
    pages = read_table(spark, data_dir, "pages")
    model = urls.train_url_model(urls.build_seed_labels(pages, URL_RULES))
    return urls.classify_urls(pages, URL_RULES, model)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and return one row per document."""
    docs = read_table(spark, data_dir, "documents")
    folder = create_scratch_folder(spark)
    token_files.write_token_files(docs, folder, FILE_VOCABULARY)
    decoded_df = token_files.read_documents(spark, folder)
    return decoded_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def _in_fold(fold: int, *, of: int) -> Column:
    """Test fold membership by CRC32 of the id, so any tool can reproduce it. Null ids are in no fold."""
    return expr(f"crc32(binary(string(doc_id))) % {of} <=> {fold}")
