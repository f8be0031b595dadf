"""Helpers for creating empty DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate downstream joins and unions."""
    null_row_df = spark.range(1).selectExpr(
        f"CAST(NULL AS STRUCT<{schema.toDDL()}>) AS row"
    )
    return null_row_df.select("row.*").limit(0)
