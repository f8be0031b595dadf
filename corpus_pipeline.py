"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the
full output of the previous stage. Every stage except the last accepts any extra columns in `docs`
and preserves its schema. All stages accept empty input.

`run` returns the output of the last stage. When run as a script, this module writes each stage's
output to a directory and can resume from it after an interruption.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from bookmart.llm import exact_duplicates, mixing, near_duplicates, packing, quality
from bookmart.llm.queries import (
    MIXTURE_OPTIONS,
    PACKING_VOCABULARY,
    SOURCE_WEIGHTS,
    read_table,
)
from bookmart.scratch import materialize
from bookmart.session import build_session
from bookmart.sources.files import FileSystem, literal_path


class ChangedInputError(ValueError):
    """Raised when an output directory holds results computed from different input files."""


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or those learned from the labels in `sf_dir`.

    Null and empty texts are dropped. Duplicate rows are evaluated independently.
    """
    training_docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    return quality.filter_by_quality(
        docs, quality.learn_quality_rules(training_docs, labels)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Texts are linked at 80% overlap of five-word shingles. Texts without words are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to match the source weights. Copies keep the original id.

    Null is treated as a separate source. Texts without words are dropped.
    """
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIXTURE_OPTIONS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including copies, and assign each token chunk a position in a sequence.

    A null or empty text yields only the EOS token. `packing.assemble_sequences` joins the chunks.
    """
    return packing.pack_documents(docs, PACKING_VOCABULARY)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the output of each."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def write_corpus(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Write each stage's output, then the padded `sequences`, to subdirectories of `output_dir`.

    Writes are atomic and existing outputs are not recomputed, so an interrupted run can resume in
    any session as long as the input files are unchanged. Returns the stored outputs by name.
    """
    fs, results = FileSystem(spark), {}
    _check_input_manifest(fs, sf_dir, output_dir)

    def checkpoint_stage(
        name: str, transform: Callable[..., DataFrame], *inputs
    ) -> DataFrame:
        fs.create_once(
            f"{output_dir}/{name}",
            lambda staging_path: transform(*inputs).write.parquet(staging_path),
        )
        results[name] = spark.read.parquet(literal_path(f"{output_dir}/{name}"))
        return results[name]

    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_stage(name, stage, spark, docs, sf_dir)
    checkpoint_stage("sequences", packing.assemble_sequences, docs)
    return results


def _check_input_manifest(fs: FileSystem, sf_dir: str, output_dir: str) -> None:
    """Record input file fingerprints on the first run, and verify them on later runs."""
    manifest_path = f"{output_dir}/_input.json"
    tables = ("documents", "labels")
    fingerprints = {
        table: fs.fingerprint(f"{sf_dir}/{table}.parquet") for table in tables
    }
    if not fs.exists(manifest_path):
        fs.create_json(manifest_path, fingerprints)
    elif fs.read_json(manifest_path) != fingerprints:
        raise ChangedInputError(
            f"{output_dir} was made from other input files. Name a new folder."
        )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder, or that of a stopped run")
    args = parser.parse_args(argv)
    for name, df in write_corpus(build_session(), args.data_dir, args.output).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
