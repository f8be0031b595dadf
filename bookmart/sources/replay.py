"""Restore logged input to files so that batch loads and streams can replay the same rows."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from bookmart.functions.names import literal
from bookmart.sources.weather import JSON_OPTIONS

LINES_PER_PART = 100_000


def restore_delivery(
    lines_df: DataFrame, schema: StructType, folder: str, whole_files: bool = True
) -> None:
    """Write each logged CSV file with a header from the schema and its data lines unchanged.

    The file name goes in the partition directory name, wrapped in parentheses because Spark would
    skip or rename some bare names. By default, one task writes each file. With `whole_files=False`,
    each range of `LINES_PER_PART` line numbers becomes a separate file with its own header, so
    large files are written in parallel.
    """
    header = literal(",".join(schema.names) + "\n")
    partition_cols = ["file_name"] if whole_files else ["part", "file_name"]
    is_first_line = f"row_number() OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY line_no) = 1"
    data_lines_df = lines_df.where("line_no > 1").selectExpr(
        "'(' || file_name || ')' AS file_name",
        f"line_no DIV {LINES_PER_PART} AS part",
        "line_no",
        "line_text",
    )
    output_df = data_lines_df.selectExpr(
        *partition_cols, f"if({is_first_line}, {header}, '') || line_text AS line"
    )
    output_df.write.partitionBy(*partition_cols).option("maxRecordsPerFile", 0).text(
        folder
    )


def restore_responses(responses_df: DataFrame, folder: str) -> None:
    """Write logged weather API responses as JSON, partitioned by fetch date.

    The rebalance hint avoids small files and splits very large partitions across tasks.
    """
    output_df = responses_df.selectExpr("*", "to_date(fetched_at) AS arrival").hint(
        "rebalance", "arrival"
    )
    output_df.write.partitionBy("arrival").options(**JSON_OPTIONS).json(folder)
