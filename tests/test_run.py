"""Test synthetic data generation, the end-to-end pipeline, crash recovery and the CLI."""

import io
import json
import shutil
from datetime import datetime, timedelta
from urllib.parse import parse_qsl

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from bookmart.cli import WEBHOOK_ENV_VAR, Exit, main
from bookmart.jobs import alert, elt, load
from bookmart.jobs.catch_up import run_catch_up
from bookmart.jobs.drill import (
    DEFAULT_CRASH_POINTS,
    CrashPoint,
    SimulatedCrash,
    FaultInjectingWarehouse,
)
from bookmart.jobs.generate import Sizes, generate_delivery
from bookmart.jobs.restore import restore_from_export
from bookmart.plans import marts, quality, staging
from bookmart.queries.inputs import DataFolder
from bookmart.queries.loads import synthetic_bookings
from bookmart.queries.models import elt_weather_outage
from bookmart.schemas import BOOKINGS, CUSTOMERS
from bookmart.sources import synthetic, weather
from bookmart.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables, write_tables
from tests.comparing import assert_same_rows, run_reference_query
from tests.helpers import bag, write_lines

NOW = datetime(2025, 7, 1)


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory) -> str:
    """Generate input data plus one booking with a null ID, which a reload would duplicate."""
    folder = tmp_path_factory.mktemp("delivery")
    generate_delivery(
        spark, str(folder), NOW, Sizes(customers=40, workers=10, bookings=600)
    )
    write_lines(
        folder / "bookings.csv" / "late.csv", ",".join(BOOKINGS.names), "," * 11
    )
    return str(folder)


@pytest.fixture(scope="module")
def finished(spark, delivery, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("finished")))
    elt.run_elt(warehouse, delivery)
    return warehouse


def command(warehouse: Warehouse, *args: str) -> int:
    return main(["--warehouse", warehouse.root, *args], warehouse.spark)


def test_generated_bookings_match_schema_and_distribution_regardless_of_partitioning(
    spark,
):
    customers = synthetic.customers(spark, 50, NOW)
    workers = synthetic.workers(spark, 20, NOW)
    bookings = synthetic.bookings(customers, workers, 4_000, NOW)
    repartitioned = synthetic.bookings(
        customers.repartition(3), workers.coalesce(1), 4_000, NOW
    )
    assert bag(bookings) == bag(repartitioned)
    assert bookings.dtypes == [
        (field.name, field.dataType.simpleString()) for field in BOOKINGS
    ]

    fact = marts.fact_bookings(bookings)
    status_pct = {
        status: count / 40 for status, count in fact.groupBy("status").count().collect()
    }
    assert status_pct == pytest.approx(synthetic.STATUS_PERCENT, abs=2.5)
    assert fact.agg(*map(count_distinct, ["customer_id", "worker_id"])).first() == (
        50,
        20,
    )
    assert quality.timeline_violations(fact).isEmpty()
    in_range = """price BETWEEN 80 AND 400 AND minutes_to_assign BETWEEN 0 AND 480
        AND minutes_to_complete BETWEEN 60 AND 480
        AND requested_date BETWEEN '2025-01-02' AND '2025-07-01'"""
    assert fact.where(f"NOT ({in_range})").isEmpty()


def test_generated_bookings_reference_existing_customers_workers_and_their_cities(
    spark, tmp_path
):
    tables = generate_edge_case_tables()
    data_dir = write_tables(tmp_path, tables)
    city_lookup = {}
    for role in ["customer", "worker"]:
        dimension = run_reference_query(data_dir, f"dim_{role}").to_pydict()
        city_lookup[role] = dict(zip(dimension[f"{role}_id"], dimension["city"]))
    bookings = synthetic_bookings(spark, data_dir).collect()
    assert (
        len({row.booking_id for row in bookings})
        == len(bookings)
        == len(tables["raw_bookings"])
    )
    for row in bookings:
        assert None not in (row.customer_id, row.worker_id)
        assert row.city in (
            city_lookup["customer"][row.customer_id],
            city_lookup["worker"][row.worker_id],
        )


def test_data_test_failures_fail_the_run_but_models_are_still_published(
    finished, delivery
):
    result = elt.run_elt(finished, delivery)
    assert [report.inserted for report in result.loads] == [40, 10, 601, 3 * 201]
    assert not result.passed
    failed_columns = {
        outcome.column_name for outcome in result.tests if not outcome.passed
    }
    assert failed_columns == {
        "booking_id",
        "updated_at",
        "requested_date",
        "date",
        "city",
    }
    assert finished.read("metrics_daily").agg(F.sum("bookings_total")).first() == (601,)


def test_rerunning_a_completed_run_is_idempotent(finished, delivery):
    versions_before = list(map(finished.version, finished.tables()))
    assert command(finished, "run", delivery) == Exit.BAD_DATA
    assert list(map(finished.version, finished.tables())) == versions_before


def test_run_resumed_after_crashes_matches_uninterrupted_run(
    spark, warehouse, finished, delivery
):
    for crash_point in DEFAULT_CRASH_POINTS:
        with pytest.raises(SimulatedCrash):
            elt.run_elt(
                FaultInjectingWarehouse(spark, warehouse.root, crash_point), delivery
            )
        assert not warehouse.exists("fact_bookings")
    elt.run_elt(Warehouse(spark.newSession(), warehouse.root), delivery)
    assert warehouse.tables() == finished.tables()
    for table in finished.tables():
        assert bag(warehouse.read(table)) == bag(finished.read(table)), table


def test_csv_files_load_exactly_once_when_weather_is_missing(
    warehouse, finished, delivery, tmp_path
):
    folder = str(tmp_path / "delivery")
    shutil.copytree(delivery, folder, ignore=shutil.ignore_patterns("weather.json"))
    assert (
        command(warehouse, "run", folder, "--retry-seconds", "0") == Exit.MISSING_INPUT
    )
    assert warehouse.read("raw_bookings").count() == 601
    assert not warehouse.exists("workers_snapshot")
    shutil.copytree(load.weather_path(delivery), load.weather_path(folder))
    elt.run_elt(warehouse, folder)
    for table in finished.tables():
        assert bag(warehouse.read(table)) == bag(finished.read(table)), table


def test_restore_preserves_rows_with_line_breaks(
    warehouse, finished, delivery, tmp_path
):
    tables = {source: finished.read(f"raw_{source}") for source in load.CSV_SOURCES}
    tables["customers"] = tables["customers"].withColumn(
        "full_name", lit('a,\n"b"\r\n')
    )
    tables["workers"] = tables["workers"].union(tables["workers"])
    shutil.copytree(load.weather_path(delivery), load.weather_path(f"{tmp_path}/copy"))
    restore_from_export(warehouse, tables, f"{tmp_path}/copy")
    for source, df in tables.items():
        assert bag(warehouse.read(f"raw_{source}")) == bag(df)
    assert bag(warehouse.read("metrics_daily")) == bag(finished.read("metrics_daily"))


def test_catch_up_recovers_from_crash_and_writes_one_payload_per_batch(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse("raw_bookings", "raw_weather")
    changes = data.table("booking_changes")
    faulty_warehouse = FaultInjectingWarehouse(
        spark, warehouse.root, CrashPoint("raw_bookings", published=True)
    )
    with pytest.raises(SimulatedCrash):
        run_catch_up(faulty_warehouse, changes, str(tmp_path))
    alerts = run_catch_up(warehouse, changes, str(tmp_path)).toArrow()

    assert_same_rows(alerts, run_reference_query(data_dir, "elt_catch_up"))
    loaded = warehouse.read("raw_bookings")
    assert_same_rows(
        loaded.toArrow(), run_reference_query(data_dir, "upsert_batches_in_order")
    )
    fact = marts.fact_bookings(staging.bookings(loaded))
    assert bag(warehouse.read("fact_bookings")) == bag(fact)
    for (batch_no,) in changes.select("batch_no").distinct().collect():
        (payload,) = tmp_path.glob(f"*/batch_no={batch_no}/part-*")
        lines = json.loads(payload.read_text())["text"].split("\n")
        assert len(lines) == 1 + alerts["batch_no"].to_pylist().count(batch_no)


def test_catch_up_processes_only_new_batches_when_backlog_grows(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    data = DataFolder(spark, data_dir)
    expected = run_reference_query(data_dir, "elt_catch_up")
    warehouse = data.warehouse("raw_bookings", "raw_weather")
    changes = data.table("booking_changes")
    repeat_alert_batch = max(
        row["batch_no"] for row in expected.to_pylist() if not row["is_new"]
    )
    initial_alerts = run_catch_up(
        warehouse, changes.where(f"batch_no < {repeat_alert_batch}"), str(tmp_path)
    )
    alerts = initial_alerts.union(run_catch_up(warehouse, changes, str(tmp_path)))

    loaded = warehouse.read("raw_bookings").toArrow()
    assert_same_rows(loaded, run_reference_query(data_dir, "upsert_batches_in_order"))
    assert_same_rows(
        alerts.drop("is_confirmed").toArrow(), expected.drop_columns("is_confirmed")
    )
    payloads = list(tmp_path.glob("*/batch_no=*/part-*"))
    assert len(payloads) == changes.select("batch_no").distinct().count()


def test_marts_match_full_refresh_after_incremental_load(spark, warehouse, tmp_path):
    for index, sizes in enumerate([Sizes(20, 8, 200), Sizes(25, 9, 260)]):
        folder = str(tmp_path / f"delivery {index}")
        generate_delivery(
            spark, folder, NOW + timedelta(days=30 * index), sizes, seed=index
        )
        result = elt.run_elt(warehouse, folder)
        assert result.passed
    bookings_report = result.loads[2]
    assert bookings_report.inserted == 60
    assert 0 < bookings_report.updated < 200
    assert warehouse.read("dim_worker_history").count() == 9 + result.loads[1].updated

    fact = marts.fact_bookings(staging.bookings(warehouse.read("raw_bookings")))
    metrics = marts.metrics_daily(fact, warehouse.read("raw_weather"))
    assert bag(warehouse.read("fact_bookings")) == bag(fact)
    assert bag(warehouse.read("metrics_daily")) == bag(metrics)


def test_failing_load_aborts_the_run_after_three_attempts(
    warehouse, delivery, monkeypatch
):
    attempts = []

    def failing_load(*args):
        attempts.append(args)
        raise OSError("storage is down")

    monkeypatch.setattr(load, "load_csvs", failing_load)
    with pytest.raises(elt.StepError, match="load_csv failed 3 times: storage is down"):
        elt.run_elt(warehouse, delivery, retry_seconds=0)
    assert (len(attempts), warehouse.tables()) == (3, [])


def test_exit_code_distinguishes_missing_input_from_failed_load(warehouse, tmp_path):
    assert command(warehouse, "load-csv", str(tmp_path)) == Exit.MISSING_INPUT
    assert command(warehouse, "alert") == Exit.MISSING_INPUT
    for source in load.CSV_SOURCES:
        write_lines(tmp_path / f"{source}.csv", ",".join(CUSTOMERS.names))
    assert command(warehouse, "load-csv", str(tmp_path)) == Exit.FAILED


def test_steps_run_individually_on_generated_data(warehouse, tmp_path):
    folder = str(tmp_path / "delivery")
    assert command(warehouse, "generate", folder, "--bookings", "50") == Exit.OK
    for step in ["load-csv", "load-weather"]:
        assert command(warehouse, step, folder) == Exit.OK, step
    for step in [
        "repair-keys",
        "snapshot",
        "build",
        "test",
        "advance-marks",
        "train",
        "score",
    ]:
        assert command(warehouse, step) == Exit.OK, step
    assert (
        command(warehouse, "stream", "csv-landing", f"{folder}/bookings.csv") == Exit.OK
    )
    assert [
        warehouse.read(t).count() for t in ["landed_bookings", "fact_bookings"]
    ] == [50, 50]


@pytest.mark.parametrize(
    ("words", "status", "printed"),
    [
        (
            [
                "sql",
                "SELECT count(*) FROM stg_bookings JOIN dim_worker USING (worker_id)",
            ],
            0,
            "600",
        ),
        (["alert", "--date", "2026-01-01"], 0, "No anomalies in the last 2 day(s)."),
        (
            ["freshness", "--now", "2025-07-02", "--error-hours", "9000"],
            0,
            "warn  raw_weather",
        ),
        (["freshness", "--now", "2026-01-01"], 3, "error raw_bookings"),
        (["test"], 3, "raw_bookings.booking_id not_null: FAIL (1)"),
    ],
)
def test_cli_exit_code_and_output_on_populated_warehouse(
    finished, capsys, words, status, printed
):
    assert command(finished, *words) == status
    assert printed in capsys.readouterr().out


def test_query_and_export_write_to_output_directories(
    spark, finished, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "result")
    assert (
        command(finished, "query", "source_freshness", data_dir, "--output", output_dir)
        == Exit.OK
    )
    assert spark.read.parquet(output_dir).count() == 4
    assert (
        command(finished, "query", "relationship_tests_by_field", data_dir)
        == Exit.BAD_DATA
    )
    assert (
        command(finished, "export", "stg_workers", str(tmp_path / "export")) == Exit.OK
    )
    assert (
        spark.read.csv(str(tmp_path / "export" / "current"), header=True).count() == 10
    )


def test_alert_is_posted_when_webhook_is_configured(finished, monkeypatch):
    requests = []
    # The URL is a placeholder and urlopen is mocked, so no request is sent.
    monkeypatch.setenv(WEBHOOK_ENV_VAR, "https://chat.invalid/hook")
    monkeypatch.setattr(
        alert, "urlopen", lambda req, timeout: requests.append(req) or io.BytesIO()
    )
    assert command(finished, "alert", "--date", "2026-01-01") == Exit.OK
    assert [
        (req.get_method(), req.full_url, json.loads(req.data)) for req in requests
    ] == [
        (
            "POST",
            "https://chat.invalid/hook",
            {"text": "No anomalies in the last 2 day(s)."},
        )
    ]


def test_weather_requests_are_logged_on_success_and_failure(spark, warehouse, tmp_path):
    rows = [
        "city,latitude,longitude,time_zone",
        "Ash,1.5,-2.25,Etc/GMT",
        "Birch,0,0,UTC",
    ]
    options = [
        "--cities",
        write_lines(tmp_path / "cities.csv", *rows),
        "--now",
        "2025-06-30",
    ]

    def fetch_bodies(folder_name: str, url: str) -> dict:
        folder = str(tmp_path / folder_name)
        assert (
            command(warehouse, "fetch-weather", folder, "--url", url, *options)
            == Exit.OK
        )
        responses = weather.read_responses(spark.read, load.weather_path(folder))
        return dict(responses.select("city", "body").collect())

    # A data URL echoes its own content, exposing the query parameters without network access.
    assert dict(parse_qsl(fetch_bodies("echo", "data:,")["Ash"].removeprefix("?"))) == {
        "latitude": "1.5",
        "longitude": "-2.25",
        "start_date": "2024-12-05",
        "end_date": "2025-06-23",
        "daily": ",".join(weather.ARCHIVE_FIELD_NAMES.values()),
        "timezone": "Etc/GMT",
    }
    assert fetch_bodies("down", (tmp_path / "nothing").as_uri()) == {
        "Ash": None,
        "Birch": None,
    }
