"""Export tables as CSV files in the delivery format.

Each export is published atomically to `<folder>/current`. The previous export is retained in
`<folder>/_superseded`, which Spark and the load jobs ignore.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bookmart.sources import delivery
from bookmart.sources.files import FileSystem

CURRENT = "current"


class UnreadableExportError(ValueError):
    """An exported value is not representable in the delivery format, such as a year after 9999."""


def export_csv(rows: DataFrame, folder: str) -> str:
    """Publish `rows` as the current export in `folder` and return its path.

    Both `folder` and the export get a multi-line marker file, so either path can be loaded as is.
    """
    fs = FileSystem(rows.sparkSession)
    current_path = f"{folder}/{CURRENT}"

    def write(staging_path: str) -> None:
        delivery.write_delivery(rows, staging_path)
        for path in (staging_path, folder):
            fs.touch(f"{path}/{delivery.MULTI_LINE_MARKER}")

    fs.supersede(current_path, write, f"{folder}/_superseded")
    return current_path


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the current export. As in any delivery, empty strings and `NA` are read as null."""
    parsed_df = delivery.read_delivery(
        spark, [f"{folder}/{CURRENT}"], schema, multi_line=True
    )
    if (
        rejected_row := delivery.filter_rejected(parsed_df)
        .select("bad_column", "line_text")
        .first()
    ):
        raise UnreadableExportError(
            f"A row in {folder} does not load back: {rejected_row.asDict()}"
        )
    return parsed_df.select(*schema.names)
