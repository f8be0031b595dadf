"""Compute point-in-time mart results for each backlog batch without rebuilding the marts each time.

Bookings that appear in no batch are counted once for all runs; only the rest are tracked by
version. Each row carries an array of the runs it is visible in, which is exploded only after the
last shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    collect_list,
    desc_nulls_last,
    expr,
    flatten,
)

from bookmart.operators.joins import fan_out
from bookmart.operators.latest import latest_per_key, tie_break_columns
from bookmart.operators.merge import (
    ADDED_IN_BATCH,
    REPLACED_IN_BATCH,
    backlog_row_history,
)
from bookmart.operators.sieve import BloomFilter
from bookmart.plans import marts, staging
from bookmart.scratch import Materializer, materialize

SCORES_PER_TASK = 250_000


def anomalies_per_run(
    raw_bookings: DataFrame,
    changes: DataFrame,
    weather: DataFrame,
    batches: Sequence[int],
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return the rows that `anomalies_daily` flags as of each batch, with their `batch_no`."""
    counts = materializer(
        _booking_counts_by_run(raw_bookings, changes, batches, materializer)
    )
    weather_counts = weather.groupBy("city", "date").agg(expr("count(*) AS readings"))
    # Spark would size partitions by shuffle bytes, which do not reflect the explode on `runs`.
    (exploded_row_count,) = counts.selectExpr("zeroifnull(sum(size(runs)))").first()
    num_partitions = max(
        raw_bookings.sparkSession.sparkContext.defaultParallelism,
        exploded_row_count // SCORES_PER_TASK,
    )
    metrics = (
        fan_out(counts, weather_counts, ["city", "date"])
        .repartition(num_partitions, "city")
        .selectExpr("*", "explode(runs) AS batch_no")
        .groupBy("batch_no", "date", "city", "readings")
        .agg(expr("sum(count) AS bookings_total"))
    )
    scored = marts.anomalies_daily(metrics, "batch_no", copies="coalesce(readings, 1)")
    return scored.where("is_anomaly")


def _booking_counts_by_run(
    raw_bookings: DataFrame,
    changes: DataFrame,
    batches: Sequence[int],
    materializer: Materializer,
) -> DataFrame:
    """Return partial booking counts by date and city, each with the `runs` it applies to."""
    all_runs_sql = f"CAST(array({', '.join(map(str, batches))}) AS ARRAY<INT>)"
    group_keys = expr("to_date(requested_at) AS date"), "city"
    staged_id_sql = "trim(booking_id) AS _id"
    changed_ids_filter = BloomFilter.of(
        changes.selectExpr(staged_id_sql), ["_id"], materializer
    )
    maybe_changed, unchanged = changed_ids_filter.split(
        raw_bookings.selectExpr("*", staged_id_sql)
    )

    unchanged_requests = staging.booking_requests(unchanged, materializer)
    unchanged_counts = (
        unchanged_requests.groupBy(*group_keys)
        .count()
        .selectExpr("*", f"{all_runs_sql} AS runs")
    )

    row_history = backlog_row_history(
        maybe_changed.drop("_id"),
        changes,
        ["booking_id"],
        "updated_at",
        "batch_no",
        ["change_id"],
    )
    versions = staging.booking_versions(row_history, ADDED_IN_BATCH, REPLACED_IN_BATCH)
    validity_keys = ["booking_id", ADDED_IN_BATCH, REPLACED_IN_BATCH]
    is_absent_sql = f"run < {ADDED_IN_BATCH} OR run >= {REPLACED_IN_BATCH}"
    active_runs = expr(f"filter({all_runs_sql}, run -> ({is_absent_sql}) IS NOT TRUE)")
    higher_ranked_window = (
        Window.partitionBy("booking_id")
        .orderBy(
            *map(desc_nulls_last, tie_break_columns(versions.columns, validity_keys))
        )
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    superseded_runs = flatten(collect_list("held_in").over(higher_ranked_window))
    visible_versions = (
        latest_per_key(versions, validity_keys)
        .withColumn("held_in", active_runs)
        .withColumn("runs", array_except("held_in", superseded_runs))
    )
    return unchanged_counts.unionByName(
        visible_versions.groupBy(*group_keys, "runs").count()
    )
