"""Data quality reports: the rows behind failing data tests, and source freshness."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from bookmart.functions.names import literal
from bookmart.functions.predicates import all_not_null
from bookmart.functions.times import timestamp_literal, whole_seconds_between
from bookmart.operators.joins import lookup
from bookmart.operators.union import union_all
from bookmart.schemas import RAW_KEYS, STATUSES

WARN_AFTER = timedelta(hours=12)
ERROR_AFTER = timedelta(hours=24)

# Booking status and timestamp rules: rule name -> SQL predicate that matches violations.
TIMELINE_RULES = {
    "unknown_status": f"status IS NULL OR status NOT IN ({', '.join(map(literal, STATUSES))})",
    "assigned_before_request": "assigned_at < requested_at",
    "completed_before_assigned": "completed_at < assigned_at",
    "outcome_without_time": (
        "status = 'completed' AND completed_at IS NULL"
        " OR status = 'canceled' AND canceled_at IS NULL"
    ),
    "both_outcomes": "completed_at IS NOT NULL AND canceled_at IS NOT NULL",
}


def find_duplicate_keys(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate keys in each raw table. `distinct_rows` is 1 for exact duplicates."""

    def find_table_duplicates(name: str, df: DataFrame) -> DataFrame:
        keys = RAW_KEYS[name]
        row_counts = df.where(all_not_null(*keys)).groupBy(*df.columns).count()
        key_counts = row_counts.groupBy(*keys).agg(
            F.expr("sum(count) AS row_count"),
            F.expr("count(*) AS distinct_rows"),
            F.expr("max(updated_at) AS latest_updated_at"),
        )
        return key_counts.where("row_count > 1").selectExpr(
            f"{literal(name)} AS table_name",
            f"{keys[0]} AS key_value",
            "date AS key_date" if "date" in keys else "date(NULL) AS key_date",
            "row_count",
            "distinct_rows",
            "latest_updated_at",
        )

    return union_all(find_table_duplicates(name, df) for name, df in raw_tables.items())


def with_unknown_flag(
    df: DataFrame, parent_df: DataFrame, column: str, flag: str
) -> DataFrame:
    """Add a `flag` column that is true where `column` is non-null and not found in `parent_df`."""
    ids = parent_df.select(column).distinct().withColumn(flag, lit(False))
    return lookup(df, ids, [column]).withColumn(
        flag, coalesce(flag, all_not_null(column))
    )


def orphan_bookings(
    fact: DataFrame, customers: DataFrame, workers: DataFrame
) -> DataFrame:
    """Return one row per booking and foreign key with no matching customer or worker."""
    parents = {"customer_id": customers, "worker_id": workers}
    for column, parent_df in parents.items():
        fact = with_unknown_flag(fact, parent_df, column, f"unknown_{column}")
    stack_args = [
        f"'{column}', if(unknown_{column}, {column}, NULL)" for column in parents
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, missing_id)"
    unpivoted = fact.selectExpr("booking_id", stack_expr, "requested_date", "city")
    return unpivoted.where(all_not_null("missing_id"))


def dimension_booking_counts(
    customers: DataFrame, workers: DataFrame, fact: DataFrame
) -> DataFrame:
    """Return every row of both dimensions with its booking count, for validating a restore."""

    def count_bookings(role: str, dim_df: DataFrame, name_column: str) -> DataFrame:
        joined = dim_df.join(fact.groupBy(f"{role}_id").count(), f"{role}_id", "left")
        return joined.selectExpr(
            f"'dim_{role}' AS table_name",
            f"{role}_id AS person_id",
            f"{name_column} AS person_name",
            "city",
            "updated_at",
            "zeroifnull(count) AS bookings_total",
        )

    dimensions = [
        ("customer", customers, "full_name"),
        ("worker", workers, "worker_name"),
    ]
    return union_all(count_bookings(*dimension) for dimension in dimensions)


def timeline_violations(fact: DataFrame) -> DataFrame:
    """Return one row per booking and violated rule in `TIMELINE_RULES`."""
    checks = ", ".join(
        f"if({expr}, '{name}', NULL)" for name, expr in TIMELINE_RULES.items()
    )
    explode_expr = f"explode(array({checks})) AS rule_name"
    exploded = fact.selectExpr("booking_id", explode_expr, "city", "requested_date")
    return exploded.where(all_not_null("rule_name"))


def check_freshness(
    raw_tables: Mapping[str, DataFrame],
    checked_at: datetime,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return each table's age and freshness status. Future-dated rows never make a table fresh."""
    now = timestamp_literal(checked_at)
    table_stats = union_all(
        df.withColumn("now", now).selectExpr(
            f"{literal(name)} AS table_name",
            "max(if(updated_at <= now, updated_at, NULL)) AS last_updated_at",
            "count_if(updated_at > now) AS future_rows",
            "count_if(updated_at IS NULL) AS undated_rows",
        )
        for name, df in raw_tables.items()
    )
    age = whole_seconds_between("last_updated_at", "now")
    with_age = table_stats.withColumn("now", now).withColumn("age_seconds", age)
    return with_age.selectExpr(
        "table_name",
        "last_updated_at",
        "age_seconds",
        "future_rows",
        "undated_rows",
        f"""CASE WHEN age_seconds IS NULL THEN 'error'
                 WHEN age_seconds > {error_after.total_seconds()} THEN 'error'
                 WHEN age_seconds > {warn_after.total_seconds()} THEN 'warn'
                 ELSE 'pass'
            END AS status""",
    )
