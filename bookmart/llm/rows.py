"""Helpers for joining narrow result rows back to their documents and sampling training examples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, struct, to_json, xxhash64

from bookmart.functions.names import quoted
from bookmart.operators.union import union_all


def row_key(*extra_columns: str) -> Column:
    """Build the `key` column from `doc_id` and a hash of the text and any extra columns.

    The key is never null, and it distinguishes rows with null or duplicate ids by their content.
    """
    content_hash = xxhash64("text", isnull("text"), *extra_columns)
    return struct("doc_id", content_hash.alias("content")).alias("key")


def join_documents(keyed_df: DataFrame, docs: DataFrame, key: Column) -> DataFrame:
    """Join each row of `keyed_df` to its document as a `doc` struct. `keyed_df` must be unique on `key`.

    The texts are shuffled once, and each task sends only one row per key.
    """
    non_text_columns = [quoted(name) for name in docs.columns if name.lower() != "text"]
    tie_break = xxhash64(to_json(struct(*non_text_columns))).alias("tie_break")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("tie_break"))
    # Cast the key up front: a cast in the join would prevent it from reusing the window's shuffle.
    key = key.cast(keyed_df.schema["key"].dataType).alias("key")
    nested_df = docs.select(key, tie_break, struct("*").alias("doc"))
    deduplicated_df = (
        nested_df.withColumn("place", row_number)
        .where("place = 1")
        .select("key", "doc")
    )
    return deduplicated_df.join(keyed_df, "key")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int
) -> DataFrame:
    """Sample distinct texts with their binary `label`, from at most `per_class` ids per class.

    Ids are selected by hash, so the sample is deterministic, and only sampled texts are shuffled.
    Rows with a null label or id are dropped. Conflicting labels resolve to 1.
    """
    valid_labels = labels.select(
        "doc_id", col(label).cast("int").alias("label")
    ).dropna()
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = union_all(
        labels_by_id.where(f"label = {value}")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(per_class)
        for value in (0, 1)
    )
    texts_df = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    labelled_df = texts_df.join(broadcast(sampled_labels), "doc_id")
    return labelled_df.groupBy("text").agg(F.max("label").alias("label"))
