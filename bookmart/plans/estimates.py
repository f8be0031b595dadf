"""Approximate aggregations that use fixed-size, mergeable sketches instead of raw values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
    unix_date,
)
from pyspark.sql.types import StructField

from bookmart.functions.measures import DURATION_COLUMNS
from bookmart.functions.names import literal, quoted
from bookmart.functions.predicates import all_not_null
from bookmart.operators.levels import aggregate_grouping_sets
from bookmart.operators.union import union_all
from bookmart.schemas import TEXT

ROLLING_DAYS = 30
DOMINANT_SHARE = 0.0075

# 2**14 registers give distinct counts with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Relative rank error is at most 1 / accuracy. Each task emits a summary of about this size.
_PERCENTILE_ACCURACY = 2_000
# The error in frequent-item counts is at most 3.5 / _MAX_ITEMS_TRACKED of the total rows.
_MAX_ITEMS_TRACKED = 4_096
# Sketches are pre-aggregated into this many buckets so that no single task merges them all.
_MERGE_GROUPS = 512

_CUSTOMER_LEVELS = {
    "city_day": ("date", "city"),
    "city_month": ("month", "city"),
    "month": ("month",),
    "all": (),
}


def customer_sketches(fact: DataFrame) -> DataFrame:
    """Compute the booking count and an HLL sketch of customer ids per city and date."""
    return (
        fact.where(all_not_null("requested_date", "city", "customer_id"))
        .groupBy("city", col("requested_date").alias("date"))
        .agg(
            expr("count(*) AS bookings_total"),
            expr(f"{_hll_sketch_sql('customer_id')} AS customers"),
        )
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per city and day, per city and month, per month, and overall."""
    subtotals = aggregate_grouping_sets(
        sketches.withColumn("month", trunc("date", "month")),
        _CUSTOMER_LEVELS,
        F.sum("bookings_total").alias("bookings_total"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customers_approx"),
    )
    period_start = coalesce("date", "month").alias("period_start")
    return subtotals.select(
        "level_name", period_start, "city", "bookings_total", "customers_approx"
    )


def rolling_customers(sketches: DataFrame) -> DataFrame:
    """Compute rolling 30-calendar-day bookings and approximate distinct customers per city."""
    city_window = Window.partitionBy("city").orderBy(unix_date("date"))
    trailing_window = city_window.rangeBetween(1 - ROLLING_DAYS, 0)
    merged_sketch = hll_union_agg("customers").over(trailing_window)
    return sketches.select(
        "city",
        "date",
        F.sum("bookings_total").over(trailing_window).alias("bookings_30d"),
        hll_sketch_estimate(merged_sketch).alias("customers_30d_approx"),
    )


def duration_percentiles(fact: DataFrame) -> DataFrame:
    """Estimate percentiles of assignment and completion times per month and channel."""
    percentiles = (50, 90, 99)
    group_keys = ["month_start", "channel", "metric_name"]
    quantiles = percentile_approx(
        "minutes", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    summaries = (
        fact.withColumn("month_start", trunc("requested_date", "month"))
        .unpivot(
            ["month_start", "channel"], list(DURATION_COLUMNS), "metric_name", "minutes"
        )
        .where(all_not_null("month_start", "minutes"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("value_count"),
            F.min("minutes").alias("min_minutes"),
            F.max("minutes").alias("max_minutes"),
            quantiles.alias("quantiles"),
        )
    )
    percentile_columns = {
        f"p{p}_minutes": col("quantiles")[i] for i, p in enumerate(percentiles)
    }
    return summaries.withColumns(percentile_columns).drop("quantiles")


def dominant_accounts(
    versions: DataFrame, min_share: float = DOMINANT_SHARE
) -> DataFrame:
    """Find heavy hitters: customers, workers and cities with about `min_share` of rows or more.

    The table is scanned once, and only sketches are shuffled, not input rows.
    """
    key_columns = ["customer_id", "worker_id", "city"]
    sketch_size = lit(_MAX_ITEMS_TRACKED)
    partial_sketches = _group_by_partition_bucket(versions).agg(
        count("*").alias("total_rows"),
        *[
            call_function("approx_top_k_accumulate", name, sketch_size).alias(name)
            for name in key_columns
        ],
    )
    merged_sketches = (
        partial_sketches.unpivot("total_rows", key_columns, "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("total_rows").alias("total_rows"),
            call_function("approx_top_k_combine", "sketch", sketch_size).alias(
                "sketch"
            ),
        )
    )
    # At most 2 / min_share values can reach half of the threshold.
    top_k = lit(min(int(2 / min_share), _MAX_ITEMS_TRACKED))
    frequent_items = inline(call_function("approx_top_k_estimate", "sketch", top_k))
    candidates = merged_sketches.select(
        "column_name", frequent_items.alias("key_value", "rows_approx"), "total_rows"
    )
    meets_threshold = col("rows_approx") >= col("total_rows") * min_share
    return candidates.where(all_not_null("key_value") & meets_threshold)


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile row, null, blank, padded and approximate distinct counts in one scan per table."""
    return union_all(_profile_table(name, df) for name, df in tables.items())


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    def build_stats_sql(field: StructField) -> str:
        column_sql = quoted(field.name)
        text_sql = column_sql if field.dataType == TEXT else "string(NULL)"
        return f"""struct(
            {literal(field.name)} AS column_name,
            count(*) AS row_count,
            count_if({column_sql} IS NULL) AS null_count,
            count_if(trim({text_sql}) = '') AS blank_count,
            count_if(trim({text_sql}) NOT IN ('', {text_sql})) AS padded_count,
            {_hll_sketch_sql(column_sql)} AS sketch
        )"""

    summaries = expr(
        f"array({', '.join(map(build_stats_sql, df.schema))}) AS summaries"
    )
    partial_stats = _group_by_partition_bucket(df).agg(summaries).select("summaries")
    # A global aggregate over no rows adds zero counts, so an empty table still lists its columns.
    partial_stats = partial_stats.unionByName(df.limit(0).agg(summaries))
    count_columns = ["row_count", "null_count", "blank_count", "padded_count"]
    return (
        partial_stats.selectExpr(
            f"{literal(table_name)} AS table_name", "inline(summaries)"
        )
        .groupBy("table_name", "column_name")
        .agg(
            *[expr(f"sum({name}) AS {name}") for name in count_columns],
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_approx"),
        )
    )


def _hll_sketch_sql(column_sql: str) -> str:
    """Return SQL that sketches non-null values, hashed to support any type and empty strings."""
    return f"hll_sketch_agg(if({column_sql} IS NULL, NULL, xxhash64({column_sql})), {_HLL_LG_CONFIG_K})"


def _group_by_partition_bucket(df: DataFrame) -> GroupedData:
    return df.withColumn("_part", spark_partition_id() % _MERGE_GROUPS).groupBy("_part")
