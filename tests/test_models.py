"""Tests for staging, marts, worker history, data tests and alerts, using hand-written rows."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, input_file_name

from bookmart.jobs import build, load, snapshot
from bookmart.jobs.alert import write_alert
from bookmart.jobs.data_tests import Outcome, all_passed, run_data_tests
from bookmart.jobs.fact import merge_fact
from bookmart.jobs.repair import repair_keys
from bookmart.jobs.restate import DAILY_COUNTS_TABLE, restate_counts
from bookmart.jobs.upsert import upsert
from bookmart.plans import alerts, marts, staging
from bookmart.plans.assertions import NotNull, Relationship, Unique
from bookmart.plans.registry import BUILDABLE_MODELS, FACT_TABLE
from bookmart.queries.health import RELATIONSHIPS, relationship_tests_by_field
from bookmart.queries.inputs import DataFolder
from bookmart.schemas import BOOKINGS, CUSTOMERS, WEATHER, WORKERS
from bookmart.sources.warehouse import MissingTableError, Warehouse
from tests.awkward import generate_edge_case_tables, write_tables
from tests.comparing import run_sql
from tests.helpers import bag, day, get_executed_plan, create_df

ANOMALIES_SCHEMA = (
    "date date, city string, bookings_total long, zscore double, is_anomaly boolean"
)


def booking(
    booking_id: str | None, requested_day: float = 1, city: str = "Ash", **overrides
) -> dict:
    row = {
        "booking_id": booking_id,
        "city": city,
        "requested_at": day(requested_day),
        "updated_at": day(1),
    }
    return row | overrides


def test_staging_trims_only_spaces_and_lowercases_unicode(spark):
    rows = [
        {"customer_id": "C1", "email": "old", "updated_at": day(1)},
        {"customer_id": " C1 ", "email": " ΟΔΟΣ İ", "updated_at": day(2)},
        {"customer_id": "C1", "email": "undated"},
        {"customer_id": "\tC1"},
    ]
    staged_df = staging.customers(create_df(spark, CUSTOMERS, rows)).select(
        "customer_id", "email"
    )
    assert bag(staged_df) == bag([("C1", " ΟΔΟΣ İ".lower()), ("\tC1", None)])


def test_metrics_can_include_cancellation_rate(spark):
    rows = [
        booking(status, status=status)
        for status in ["completed", "Canceled", "pending"]
    ]
    fact_df = marts.fact_bookings(staging.bookings(create_df(spark, BOOKINGS, rows)))
    metrics_df = marts.metrics_daily(
        fact_df, create_df(spark, WEATHER, []), with_cancellation_rate=True
    )
    assert metrics_df.select("fill_rate_pct", "cancellation_rate_pct").first() == (
        33.33,
        33.33,
    )


def test_snapshot_adds_scd2_version_only_for_newer_timestamp(spark, warehouse):
    updates = [
        ("Ash", day(1)),
        ("Birch", day(5)),
        ("same time", day(5)),
        ("older", day(3)),
        None,
    ]
    for update in updates:
        rows = (
            [{"worker_id": "W1", "city": update[0], "updated_at": update[1]}]
            if update
            else []
        )
        warehouse.publish("raw_workers", create_df(spark, WORKERS, rows))
        snapshot.snapshot_workers(warehouse)
    history_df = marts.dim_worker_history(warehouse.read(snapshot.TABLE))
    assert bag(
        history_df.select("city", "valid_from", "valid_to", "is_current")
    ) == bag([("Ash", day(1), day(5), 0), ("Birch", day(5), None, 1)])


def test_snapshot_does_not_rewrite_closed_versions(spark, warehouse):
    closed_dirs = []
    for day_number in range(1, 5):
        rows = [{"worker_id": "W1", "updated_at": day(day_number)}]
        warehouse.publish("raw_workers", create_df(spark, WORKERS, rows))
        snapshot.snapshot_workers(warehouse)
        closed_dirs.append(set(warehouse.version(snapshot.TABLE).folders(["closed"])))
    assert closed_dirs[0] < closed_dirs[1] < closed_dirs[2] < closed_dirs[3]
    assert warehouse.read(snapshot.TABLE).count() == 4


def test_staging_view_reflects_later_loads_without_rebuild(spark, warehouse):
    warehouse.publish("raw_bookings", create_df(spark, BOOKINGS, [booking("B1")]))
    build.build_models(warehouse, ["stg_bookings"])
    batch_df = create_df(spark, BOOKINGS, [booking(" B2")])
    upsert(Warehouse(spark, warehouse.root), "raw_bookings", batch_df, ["booking_id"])
    assert bag(spark.table("stg_bookings").select("booking_id")) == bag(
        [("B1",), ("B2",)]
    )


def test_only_selected_models_are_built(spark, warehouse):
    warehouse.publish(
        "raw_customers", create_df(spark, CUSTOMERS, [{"customer_id": " C1"}])
    )
    build.build_models(warehouse, ["dim_customer", "stg_customers"])
    assert warehouse.tables() == ["dim_customer", "raw_customers"]
    assert bag(spark.sql("SELECT customer_id FROM stg_customers")) == bag([("C1",)])
    with pytest.raises(ValueError, match="no model named dim_nothing"):
        build.build_models(warehouse, ["dim_nothing"])


def test_model_failure_skips_only_downstream_models(warehouse):
    load.create_raw_tables(warehouse)
    with pytest.raises(build.BuildError) as exc_info:
        build.build_models(warehouse)
    assert list(exc_info.value.failed) == ["dim_worker_history"]
    assert exc_info.value.skipped == ["dim_worker_current"]
    assert warehouse.exists("anomalies_daily")


def test_models_are_registered_in_topological_order():
    model_names = list(BUILDABLE_MODELS)
    for i, model in enumerate(BUILDABLE_MODELS.values()):
        assert not set(model.inputs) & set(model_names[i:])


@pytest.mark.usefixtures("many_tasks")
def test_fact_layout_allows_data_skipping_by_date_and_city_after_merge(
    spark, warehouse
):
    for step in (1, 7):
        rows = [
            booking(f"B{n}", 1 + n * step % 2, f"city {n * step % 23}")
            for n in range(800)
        ]
        merge_fact(
            warehouse, marts.fact_bookings(create_df(spark, BOOKINGS, rows[::step]))
        )
    fact_df = warehouse.read(FACT_TABLE).withColumn("file", input_file_name())
    agg_exprs = collect_set("requested_date"), F.min("city"), F.max("city"), count("*")
    file_stats = [row[1:] for row in fact_df.groupBy("file").agg(*agg_exprs).collect()]
    assert all(len(dates) == 1 for dates, *_ in file_stats)
    scanned_counts = [
        n
        for (file_date,), min_city, max_city, n in file_stats
        if file_date == day(1).date() and min_city <= "city 5" <= max_city
    ]
    assert (
        0
        < sum(scanned_counts)
        <= 800 * 0.3
        < sum(stats[-1] for stats in file_stats)
        == 800
    )


def test_rebuild_is_idempotent_and_does_not_rewrite_unchanged_fact(spark, warehouse):
    load.create_raw_tables(warehouse)
    rows = [
        booking("B1", completed_at=day(2)),
        booking(None, 2),
        booking("B3", requested_at=None),
    ]
    warehouse.publish("raw_bookings", create_df(spark, BOOKINGS, rows))
    build_results = []
    for _ in range(3):
        build.build_models(warehouse, [FACT_TABLE, "metrics_daily"])
        build_results.append(
            (warehouse.version(FACT_TABLE), bag(warehouse.read("metrics_daily")))
        )
    assert build_results[0] == build_results[1] == build_results[2]

    rows = [booking("B1", canceled_at=day(2)), booking(None, 3), booking("B3", 2)]
    warehouse.publish("raw_bookings", create_df(spark, BOOKINGS, rows))
    build.build_models(warehouse, [FACT_TABLE])
    assert bag(warehouse.read(FACT_TABLE)) == bag(
        marts.fact_bookings(create_df(spark, BOOKINGS, rows))
    )


def test_fact_is_partitioned_by_date_and_merged_incrementally(spark, warehouse):
    rows = [booking("moves", 1), booking("stays", 2), booking("leaves raw", 3)]
    warehouse.publish("raw_bookings", create_df(spark, BOOKINGS, rows))
    build.build_models(warehouse, [FACT_TABLE])
    files_before = set(warehouse.read(FACT_TABLE).inputFiles())

    warehouse.publish("raw_bookings", create_df(spark, BOOKINGS, rows[:2]))
    changes_df = create_df(spark, BOOKINGS, [booking("moves", 4), booking("new", 5)])
    upsert(warehouse, "raw_bookings", changes_df, ["booking_id"])
    build.build_models(warehouse, [FACT_TABLE])

    fact_df = warehouse.read(FACT_TABLE)
    day_by_booking = dict(
        fact_df.select("booking_id", F.day("requested_date")).collect()
    )
    assert (day_by_booking, fact_df.count()) == (
        {"moves": 4, "stays": 2, "leaves raw": 3, "new": 5},
        4,
    )
    assert len(files_before & set(fact_df.inputFiles())) == 2
    single_day_df = fact_df.where(col("requested_date") == date(2025, 1, 2))
    assert "PartitionFilters: [isnotnull(requested_date" in get_executed_plan(
        single_day_df
    )

    build.build_models(warehouse, [FACT_TABLE], full_refresh=True)
    assert bag(warehouse.read(FACT_TABLE).select("booking_id")) == bag(
        [("moves",), ("stays",), ("new",)]
    )


def test_restate_counts_matches_full_rebuild_and_is_idempotent_per_batch(
    spark, warehouse
):
    existing_rows = [
        booking(" B1 ", 1),
        booking("B2", 2),
        booking("B3", 2, updated_at=day(9)),
    ]
    warehouse.publish("raw_bookings", create_df(spark, BOOKINGS, existing_rows))
    first_batch = [
        booking("B1", 2, updated_at=day(2), status="COMPLETED"),
        booking("B3", 7),
    ]
    second_batch = [booking("B1", 3, updated_at=day(3))]

    expected_changes = bag(
        [
            (day(1).date(), "Ash", 1, 0, 0, 0, 0, 0),
            (day(2).date(), "Ash", 2, 3, 0, 1, 0, 0),
        ]
    )
    assert (
        bag(restate_counts(warehouse, create_df(spark, BOOKINGS, first_batch), "first"))
        == expected_changes
    )
    restate_counts(warehouse, create_df(spark, BOOKINGS, second_batch), "second")
    assert (
        bag(restate_counts(warehouse, create_df(spark, BOOKINGS, first_batch), "first"))
        == expected_changes
    )
    assert bag(warehouse.read(DAILY_COUNTS_TABLE)) == bag(
        [(day(2).date(), "Ash", 2, 0, 0), (day(3).date(), "Ash", 1, 0, 0)]
    )


def test_all_data_tests_run_despite_failures(spark, warehouse):
    child_rows = [("a",), ("a",), ("a",), ("A",), ("A",), ("",), (None,), (None,)]
    warehouse.publish("children", create_df(spark, "id string", child_rows))
    warehouse.publish(
        "parents", create_df(spark, "id string", [("a",), (None,), (None,)])
    )
    tests = [
        NotNull("children", "id"),
        Unique("children", "id"),
        NotNull("missing", "id"),
        Relationship("children", "id", "parents"),
        Unique("parents", "id"),
        Relationship("parents", "id", "children"),
    ]
    results = run_data_tests(warehouse, tests)
    failure_counts = [2, 2, None, 3, 0, 0]
    assert results == [
        Outcome(*test.label, n, n == 0) for test, n in zip(tests, failure_counts)
    ]
    assert not all_passed(results)
    assert all_passed(results[-2:])


def test_relationship_can_reference_differently_named_parent_column(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = []
    for table, column, parent_table, parent_column in (
        test.link for test in RELATIONSHIPS
    ):
        parent_keys_sql = f"SELECT {parent_column} FROM {parent_table} WHERE {parent_column} IS NOT NULL"
        failure_count = run_sql(
            data_dir, f"FROM {table} WHERE {column} NOT IN ({parent_keys_sql})"
        ).num_rows
        expected.append(
            (
                table,
                column,
                parent_table,
                parent_column,
                failure_count,
                failure_count == 0,
            )
        )
    assert bag(relationship_tests_by_field(spark, data_dir)) == bag(expected)
    assert {result[-1] for result in expected} == {True, False}


@pytest.mark.usefixtures("many_tasks")
def test_repair_keys_archives_removed_rows_and_preserves_keyed_staging_rows(
    spark, tmp_path
):
    data = DataFolder(spark, write_tables(tmp_path, generate_edge_case_tables()))
    warehouse = data.warehouse("raw_bookings")
    before_df = data.table("raw_bookings")
    removed_df = repair_keys(warehouse, "raw_bookings")
    after_df = warehouse.read("raw_bookings")
    assert bag(after_df) + bag(removed_df.drop("reason")) == bag(before_df)
    assert bag(staging.bookings(after_df)) == bag(
        staging.bookings(before_df).dropna(subset="booking_id")
    )
    repaired_version = warehouse.version("raw_bookings")
    assert repair_keys(warehouse, "raw_bookings").isEmpty()
    assert warehouse.version("raw_bookings") == repaired_version


def read_outbox_payloads(outbox_dir: Path) -> list[dict]:
    part_files = sorted(outbox_dir.glob("*/part-*"))
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]


def test_alert_lists_recent_anomalies_by_descending_date_and_abs_zscore(
    spark, warehouse, tmp_path
):
    rows = [
        (date(2025, 1, 7), "too old", 1, 9.0, True),
        (date(2025, 1, 8), None, 2, 3.125, True),
        (date(2025, 1, 8), 'Ash "A"', 3, -3.125, True),
        (date(2025, 1, 8), "Birch", 40, 28.512, True),
        (date(2025, 1, 9), "usual", 5, 1.0, False),
        (date(2025, 2, 1), "ahead", 6, 3.375, True),
    ]
    expected_lines = [
        "- 2025-02-01 | ahead | bookings=6 | z=3.38",
        "- 2025-01-08 | Birch | bookings=40 | z=28.51",
        '- 2025-01-08 | Ash "A" | bookings=3 | z=-3.12',
        "- 2025-01-08 | None | bookings=2 | z=3.12",
    ]
    warehouse.publish("anomalies_daily", create_df(spark, ANOMALIES_SCHEMA, rows))
    write_alert(warehouse, str(tmp_path / "out"), date(2025, 1, 10))
    write_alert(warehouse, str(tmp_path / "out"), date(2025, 1, 10), lines_per_page=3)
    write_alert(warehouse, str(tmp_path / "out"), date(2025, 3, 1), 5, lines_per_page=3)
    messages = [
        "\n".join([alerts.ALERT_HEADER, *page])
        for page in [expected_lines, expected_lines[:3], expected_lines[3:]]
    ]
    messages.append("No anomalies in the last 5 day(s).")
    assert read_outbox_payloads(tmp_path / "out") == [
        {"text": message} for message in messages
    ]


def test_alert_raises_when_anomalies_table_is_missing(warehouse, tmp_path):
    with pytest.raises(MissingTableError, match="anomalies_daily"):
        write_alert(warehouse, str(tmp_path), date(2025, 1, 10))
