"""Reports on the booking change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from bookmart.functions.predicates import all_not_null
from bookmart.functions.times import exact_seconds_between, whole_seconds_between
from bookmart.operators.joins import semi_join
from bookmart.operators.latest import latest_per_key
from bookmart.operators.timeline import Timeline, running_max
from bookmart.plans.quality import with_unknown_flag
from bookmart.plans.staging import staged_ids

LAG_LIMIT_SECONDS = {"over_1h": 3_600, "over_3d": 259_200}


def status_transitions(changes: DataFrame) -> DataFrame:
    """Count booking status transitions and compute the average time in the previous status.

    Versions are ordered by `updated_at`, not by arrival.
    """
    cleaned = _orderable_changes(changes, "lower(status) AS status")
    versions = latest_per_key(cleaned, ["booking_id", "updated_at"], ["change_id"])
    latest_version = running_max("struct(updated_at, status)")
    status_periods = (
        Timeline.of(versions.drop("change_id"), ["booking_id"], ["updated_at"])
        .with_earlier(version_before=latest_version)
        .where(
            "version_before IS NULL OR version_before.status IS DISTINCT FROM status"
        )
        .with_earlier(spell_before=latest_version)
    )
    seconds_in_status = exact_seconds_between("spell_before.updated_at", "updated_at")
    return (
        status_periods.rows.where("spell_before IS NOT NULL")
        .groupBy(
            expr("spell_before.status AS from_status"), expr("status AS to_status")
        )
        .agg(
            expr("count(*) AS transition_count"),
            expr("count(DISTINCT booking_id) AS booking_count"),
            (F.sum(seconds_in_status).cast("double") / count("*") / 60).alias(
                "avg_minutes"
            ),
        )
    )


def arrival_profile(changes: DataFrame) -> DataFrame:
    """Report arrival lag and the number of duplicate and out-of-order changes per batch.

    Each version has exactly one first arrival, so all its other arrivals count as duplicates.
    """
    arrivals = changes.select(
        "batch_no",
        whole_seconds_between("updated_at", "received_at").alias("lag"),
        all_not_null("booking_id", "updated_at").alias("is_placeable"),
    )
    versions = _orderable_changes(changes, "batch_no")
    first_arrivals = (
        versions.groupBy("booking_id", "updated_at")
        .agg(expr("min_by(batch_no, change_id) AS batch_no"))
        .selectExpr("batch_no", "true AS is_first")
    )
    out_of_order = (
        Timeline.of(versions, ["booking_id"], ["change_id"])
        .with_earlier(newest=running_max("updated_at"))
        .rows.where("newest > updated_at")
        .selectExpr("batch_no", "true AS is_overtaken")
    )
    arrival_flags = first_arrivals.unionByName(out_of_order, allowMissingColumns=True)
    combined = arrivals.unionByName(arrival_flags, allowMissingColumns=True)
    return combined.groupBy("batch_no").agg(
        expr("count(is_placeable) AS change_count"),
        expr("max(lag) AS max_lag_seconds"),
        *[
            expr(f"count_if(lag > {limit}) AS {name}")
            for name, limit in LAG_LIMIT_SECONDS.items()
        ],
        expr("count_if(is_placeable) - count(is_first) AS repeated_changes"),
        expr("count(is_overtaken) AS out_of_order_changes"),
    )


def batch_failures(
    changes: DataFrame, customers: DataFrame, workers: DataFrame
) -> DataFrame:
    """Count changes per batch with a null required field or an unknown customer or worker.

    Changes with identical null flags and foreign keys are pre-aggregated before the joins.
    """
    null_tests = {
        "null_booking_ids": "booking_id",
        "null_updated_at": "updated_at",
        "null_requested_at": "requested_at",
    }
    foreign_key_tests = {
        "unknown_customers": (customers, "customer_id"),
        "unknown_workers": (workers, "worker_id"),
    }
    test_inputs = changes.selectExpr(
        "batch_no",
        *[f"{column} IS NULL AS {test}" for test, column in null_tests.items()],
        *[f"trim({column}) AS {column}" for _, column in foreign_key_tests.values()],
    )
    flagged = test_inputs.groupBy(*test_inputs.columns).count()
    for test, (parent_df, column) in foreign_key_tests.items():
        parent_keys = semi_join(staged_ids(parent_df, column), test_inputs, [column])
        flagged = with_unknown_flag(flagged, parent_keys, column, test)
    tests = [*null_tests, *foreign_key_tests]
    return flagged.groupBy("batch_no").agg(
        expr("sum(count) AS change_count"),
        *[expr(f"sum(if({test}, count, 0)) AS {test}") for test in tests],
        expr(f"sum(if({' OR '.join(tests)}, count, 0)) AS failing_changes"),
    )


def _orderable_changes(changes: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return changes with a non-null `booking_id` and `updated_at`, with the id trimmed."""
    valid_changes = changes.where(all_not_null("booking_id", "updated_at"))
    return valid_changes.selectExpr(
        "trim(booking_id) AS booking_id", "updated_at", "change_id", *extra_exprs
    )
