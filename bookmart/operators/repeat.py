"""Replicate rows according to a count."""

from pyspark.sql import DataFrame

COPIES_PER_CHUNK = 100_000


def repeat_rows(
    df: DataFrame, count_sql: str, piece: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row `count_sql` times, spreading large counts over tasks in chunks of `piece`."""
    return (
        df.where(f"{count_sql} > 0")
        .selectExpr("*", f"explode(sequence({count_sql}, 1, -{piece})) AS _left")
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .selectExpr("*", f"explode(sequence(1, least(_left, {piece}))) AS _copy")
        .drop("_left", "_copy")
    )
