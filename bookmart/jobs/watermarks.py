"""Track the ingestion high watermark of each source. Watermarks never move backwards."""

from collections.abc import Collection, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from bookmart.functions.predicates import all_not_null
from bookmart.functions.times import timestamp_literal
from bookmart.jobs.upsert import MergeCounts, upsert
from bookmart.operators.union import union_all
from bookmart.schemas import RAW_KEYS, WATERMARKS, raw_table_name
from bookmart.scratch import materialize
from bookmart.sources.warehouse import IdempotencyToken, Warehouse

TABLE = "ingestion_watermarks"
SOURCES = ("customers", "workers", "bookings", "weather")

_RECEIPT_SOURCE = "watermark"
_ONE_MICROSECOND = timedelta(microseconds=1)


def read_watermarks(
    warehouse: Warehouse, sources: Collection[str]
) -> dict[str, datetime | None]:
    """Return the watermark of each source, or None for sources without one."""
    watermarks_df = _merge_watermarks(warehouse).where(
        col("source_name").isin(*sources)
    )
    return dict.fromkeys(sources) | dict(watermarks_df.collect())


def record_marks(warehouse: Warehouse, watermarks_df: DataFrame) -> None:
    """Save the watermarks that are later than the stored ones, keeping one row per source."""
    warehouse.publish(
        TABLE, _merge_watermarks(warehouse, watermarks_df.select(*WATERMARKS.names))
    )


def advance_marks(warehouse: Warehouse) -> DataFrame:
    """Advance each watermark to its raw table's latest `updated_at` and report new row counts."""
    previous_watermarks = read_watermarks(warehouse, SOURCES)
    source_reports = [
        _filter_after_watermark(warehouse.read(raw_table_name(source)), watermark).agg(
            lit(source).alias("source_name"),
            timestamp_literal(watermark).alias("previous_updated_at"),
            coalesce(F.max("updated_at"), timestamp_literal(watermark)).alias(
                "last_updated_at"
            ),
            count("*").alias("rows_beyond"),
        )
        for source, watermark in previous_watermarks.items()
    ]
    other_sources_df = _merge_watermarks(warehouse).where(
        ~col("source_name").isin(*SOURCES)
    )
    default_columns = {
        "previous_updated_at": col("last_updated_at"),
        "rows_beyond": lit(0),
    }
    report_df = materialize(
        union_all([*source_reports, other_sources_df.withColumns(default_columns)])
    )
    record_marks(warehouse, report_df)
    return report_df


def load_increment(
    warehouse: Warehouse,
    source: str,
    changes_df: DataFrame,
    sequence: Sequence[str] = (),
) -> MergeCounts:
    """Upsert the changes that are newer than the source's watermark, then advance the watermark.

    The merge commits the new watermark as an idempotency token. If the job fails before the
    watermark table is updated, the next run resumes from the token, so nothing is loaded twice.
    """
    table = raw_table_name(source)
    stored_watermark = read_watermarks(warehouse, [source])[source]
    last_token = warehouse.require(table).receipts.get(_RECEIPT_SOURCE)
    token_watermark = (
        datetime.min + last_token.position * _ONE_MICROSECOND if last_token else None
    )
    watermark = max(filter(None, [stored_watermark, token_watermark]), default=None)

    incremental_df = _filter_after_watermark(changes_df, watermark)
    counts = MergeCounts()
    if max_updated_at := incremental_df.agg(F.max("updated_at")).first()[0]:
        watermark = max_updated_at
        token = IdempotencyToken(
            _RECEIPT_SOURCE, (watermark - datetime.min) // _ONE_MICROSECOND
        )
        counts = upsert(
            warehouse,
            table,
            incremental_df,
            RAW_KEYS[table],
            sequence=sequence,
            receipt=token,
        )
    if watermark != stored_watermark:
        watermark_df = warehouse.spark.range(1).select(
            lit(source), timestamp_literal(watermark)
        )
        record_marks(warehouse, watermark_df.toDF(*WATERMARKS.names))
    return counts


def _merge_watermarks(warehouse: Warehouse, *incoming_dfs: DataFrame) -> DataFrame:
    warehouse.create(TABLE, WATERMARKS)
    watermarks_df = union_all([warehouse.read(TABLE), *incoming_dfs]).where(
        all_not_null("source_name")
    )
    return watermarks_df.groupBy("source_name").agg(
        F.max("last_updated_at").alias("last_updated_at")
    )


def _filter_after_watermark(rows: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return the rows updated after the watermark.

    The watermark is a literal in the plan, so predicate pushdown skips older Parquet row groups.
    """
    if watermark is None:
        return rows.where(all_not_null("updated_at"))
    return rows.where(col("updated_at") > timestamp_literal(watermark))
