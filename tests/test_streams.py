"""Test that streaming results do not depend on arrival order, micro-batching or restarts."""

import json
import os
import shutil
import time
from collections import Counter
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path
from random import Random
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, expr, spark_partition_id

from bookmart.operators.corrections import corrections
from bookmart.queries.inputs import DataFolder
from bookmart.schemas import BOOKING_CHANGES, BOOKINGS, INPUT_TABLES, WEATHER_RESPONSES
from bookmart.session import cap_size_setting, clone_session
from bookmart.sources.files import literal_path
from bookmart.sources.warehouse import TableVersion, Warehouse
from bookmart.streaming import ingest, live, monitors
from bookmart.streaming.feeds import (
    SHUFFLE_PARTITIONS_SETTING,
    MAX_PARTITION_BYTES_SETTING,
    Feed,
    await_stream,
)
from tests.awkward import generate_edge_case_tables, write_tables
from tests.comparing import run_reference_query
from tests.helpers import (
    bag,
    day,
    create_df,
    make_simple_bookings,
    settings,
    write_lines,
    write_parquet,
)

TABLES = generate_edge_case_tables(seed=11)
TABLES["bookings_csv"] = [
    line for line in TABLES["bookings_csv"] if line[1][:1] in ("a", "b")
]


class StreamCase(NamedTuple):
    start: Callable
    source: str
    result: str | Callable[[Warehouse], DataFrame]


CASES = {
    "stream_csv_landing": StreamCase(
        ingest.land_bookings, "bookings_csv", ingest.LANDING_TABLE
    ),
    "stream_bookings_upsert": StreamCase(
        ingest.upsert_bookings, "booking_changes", "raw_bookings"
    ),
    "stream_weather_latest": StreamCase(
        ingest.keep_latest_weather, "weather_responses", ingest.LATEST_WEATHER
    ),
    "stream_worker_history": StreamCase(
        ingest.keep_worker_history, "worker_extracts", ingest.worker_history
    ),
    "stream_daily_metrics": StreamCase(
        live.keep_daily_metrics, "booking_changes", live.daily_metrics
    ),
    "stream_anomaly_alerts": StreamCase(
        live.keep_anomaly_alerts, "booking_changes", live.ALERTS
    ),
    "stream_assignment_breaches": StreamCase(
        live.keep_assignment_breaches, "booking_changes", live.SLA_BREACHES
    ),
    "stream_hourly_activity": StreamCase(
        monitors.count_hourly_activity, "booking_changes", monitors.HOURLY_ACTIVITY
    ),
    "stream_feed_tests": StreamCase(
        monitors.count_feed_failures, "booking_changes", monitors.FEED_FAILURES
    ),
}


class FailingWarehouse(Warehouse):
    """Warehouse that fails after each table commit, before Spark checkpoints the micro-batch."""

    def commit(self, draft: TableVersion) -> None:
        super().commit(draft)
        raise OSError("stopped on purpose")


def write_input_half(source: str, folder: Path, half: int) -> None:
    """Write a random half of a source to the folder, backdating the second file by a year."""
    rows = Random(3).sample(TABLES[source], len(TABLES[source]))[half::2]
    existing_files = set(folder.glob("*"))
    if source == "bookings_csv":
        name = sorted({line[1] for line in TABLES[source]})[half]
        write_lines(
            folder / name, *[line[3] for line in TABLES[source] if line[1] == name]
        )
    elif source == "weather_responses":
        responses = [dict(zip(WEATHER_RESPONSES.names, row)) for row in rows]
        write_lines(
            folder / f"{half}.json",
            *[json.dumps(response, default=str) for response in responses],
        )
    else:
        write_parquet(folder / f"{half}.parquet", INPUT_TABLES[source], rows)
    (new_file,) = set(folder.glob("*")) - existing_files
    os.utime(new_file, (time.time() - half * 365 * 86_400,) * 2)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("streamed"), TABLES)


@pytest.fixture(scope="module")
def interrupted(spark, data_dir, tmp_path_factory) -> Callable[[str], Warehouse]:
    """Return a function that runs a stream with injected crashes and returns its warehouse.

    The stream crashes and restarts after every table commit in its second micro-batch.
    """
    cache = {}

    def run_with_crashes(query: str) -> Warehouse:
        if query not in cache:
            start, source, _ = CASES[query]
            seed_tables = ["raw_bookings", "raw_customers", "raw_workers"]
            warehouse = cache[query] = DataFolder(spark, data_dir).warehouse(
                *seed_tables
            )
            folder = tmp_path_factory.mktemp("feed")
            write_input_half(source, folder, half=0)
            await_stream(start(warehouse, Feed(str(folder))))
            write_input_half(source, folder, half=1)
            for crash_count in range(9):
                with suppress(StreamingQueryException):
                    await_stream(
                        start(
                            FailingWarehouse(spark, warehouse.root), Feed(str(folder))
                        )
                    )
                    break
            assert 1 <= crash_count <= 3
        return cache[query]

    return run_with_crashes


def read_side_output(
    warehouse: Warehouse, folder: str, file_format: str = "json"
) -> DataFrame:
    path = literal_path(warehouse.path(folder))
    return warehouse.spark.read.load(path, file_format, recursiveFileLookup=True)


def test_invalid_records_are_quarantined_exactly_once(interrupted, data_dir):
    changes = read_side_output(
        interrupted("stream_bookings_upsert"), "quarantine", "parquet"
    )
    invalid_rows = [
        row for row in TABLES["booking_changes"] if row[3] is None or row[-1] is None
    ]
    assert bag(changes) == bag(invalid_rows)

    lines = read_side_output(interrupted("stream_csv_landing"), "quarantine")
    assert bag(lines.select("file_name", "reason", "bad_column")) == bag(
        (line["file_name"], line["reason"], line["bad_column"])
        for line in run_reference_query(data_dir, "csv_rejected_lines").to_pylist()
        if line["source_name"] == "bookings" and line["line_text"].strip(" \t")
    )

    responses = read_side_output(
        interrupted("stream_weather_latest"), "quarantine"
    ).select("outcome")
    outcomes = run_reference_query(data_dir, "weather_fetch_outcomes")[
        "outcome"
    ].to_pylist()
    assert bag(responses) == bag((outcome,) for outcome in outcomes if outcome != "ok")


def test_outbox_events_reconcile_with_current_alerts(interrupted):
    warehouse = interrupted("stream_anomaly_alerts")
    events = read_side_output(warehouse, "outbox").selectExpr(
        "date(date)", "city", "event"
    )
    raised = bag(events.where("event = 'raised'").drop("event"))
    withdrawn = bag(events.where("event = 'withdrawn'").drop("event"))
    assert withdrawn
    assert withdrawn - raised == Counter()
    assert raised - withdrawn == bag(warehouse.read(live.ALERTS).select("date", "city"))


def test_running_stream_detects_sla_breach_from_elapsed_time_alone(
    spark, warehouse, tmp_path
):
    unassigned = {"booking_id": "B1", "requested_at": day(1), "updated_at": day(1)}
    warehouse.publish("raw_bookings", create_df(spark, BOOKINGS, [unassigned]))
    (tmp_path / "feed").mkdir()
    query = live.keep_assignment_breaches(
        warehouse, Feed(f"{tmp_path}/feed", every="0 seconds")
    )

    def get_breaches_after(name: str, change: dict) -> Counter:
        write_parquet(tmp_path / name, BOOKING_CHANGES, [change])
        (tmp_path / name).rename(tmp_path / "feed" / name)
        # The first call may return after a directory listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        return bag(
            warehouse.read(live.SLA_BREACHES).select("booking_id", "waited_seconds")
        )

    try:
        assert get_breaches_after("other", {"received_at": day(2)}) == bag(
            [("B1", 86_400)]
        )
        assert get_breaches_after("older", {"received_at": day(1)}) == bag(
            [("B1", 86_400)]
        )
        within_sla = {
            "assigned_at": day(1.25),
            "updated_at": day(2),
            "received_at": day(3),
        }
        assert not get_breaches_after("assignment", unassigned | within_sla)
    finally:
        query.stop()


def test_watermark_bounds_state_without_changing_counts(warehouse, tmp_path):
    def make_change(received_day: int, updated_day: float) -> dict:
        return {
            "received_at": day(received_day),
            "booking_id": "B1",
            "updated_at": day(updated_day),
        }

    batches = [
        [make_change(1, 1)],
        [make_change(4, 4)],
        [make_change(3, 1), make_change(20, 20)],
        [make_change(21, 21)],
    ]
    feed = Feed(str(tmp_path / "feed"), state_partitions=3)
    for batch_no, changes in enumerate(batches):
        write_parquet(
            tmp_path / "feed" / f"{batch_no}.parquet", BOOKING_CHANGES, changes
        )
        query = monitors.count_hourly_activity(
            warehouse, feed, max_disorder=day(2) - day(1)
        )
        await_stream(query)
    counts = warehouse.read(monitors.HOURLY_ACTIVITY).select(
        "window_start", "update_count"
    )
    assert bag(counts) == bag((day(day_number), 1) for day_number in [1, 4, 20, 21])
    (state,) = query.lastProgress["stateOperators"]
    assert (state["numRowsTotal"], state["numShufflePartitions"]) == (4, 3)
    assert warehouse.spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == "8"


LIVE_QUERIES = [
    "stream_anomaly_alerts",
    "stream_assignment_breaches",
    "stream_daily_metrics",
]


def observe_task_ids(df: DataFrame, name: str) -> DataFrame:
    """Report each row's partition ID as a JSON array in the observed metrics under `name`."""
    tasks = expr("to_json(collect_list(task)) AS tasks")
    return df.withColumn("task", spark_partition_id()).observe(name, tasks).drop("task")


@pytest.mark.parametrize("query", LIVE_QUERIES)
def test_sort_input_is_distributed_across_tasks(
    warehouse, tmp_path, monkeypatch, query
):
    spark = warehouse.spark
    folder = str(tmp_path / "feed")
    row_count = 20_000
    bookings = make_simple_bookings(spark, row_count).coalesce(1)
    warehouse.publish("raw_bookings", bookings)
    bookings.write.option("parquet.block.row.count.limit", 1000).parquet(folder)
    split_size = spark.conf.get(MAX_PARTITION_BYTES_SETTING)

    def spy_corrections(
        existing_df: DataFrame, incoming_df: DataFrame, keys: list[str]
    ) -> DataFrame:
        existing_df = observe_task_ids(existing_df, "known")
        return corrections(existing_df, observe_task_ids(incoming_df, "arrived"), keys)

    monkeypatch.setattr(live, "corrections", spy_corrections)
    feed = Feed(folder, bytes_per_partition=warehouse.files.size(folder) // 10)
    stream = CASES[query].start(warehouse, feed)
    is_registered = spark.streams.get(stream.id) is not None
    await_stream(stream)
    for source in ("known", "arrived"):
        rows_per_task = Counter(
            json.loads(stream.recentProgress[0].observedMetrics[source].tasks)
        )
        assert (
            rows_per_task.total() == row_count
            and max(rows_per_task.values()) < row_count / 3
        )
    assert is_registered and spark.conf.get(MAX_PARTITION_BYTES_SETTING) == split_size


@pytest.mark.parametrize(
    "given, used", [("1g", 2**20), ("64KB", 2**16), ("9b", 9), ("700", 700)]
)
def test_cloned_session_inherits_config_and_caps_size_setting(spark, given, used):
    with settings(
        spark, {MAX_PARTITION_BYTES_SETTING: given, SHUFFLE_PARTITIONS_SETTING: "5"}
    ):
        clone = clone_session(
            spark, cap_size_setting(spark, MAX_PARTITION_BYTES_SETTING, 2**20)
        )
        assert spark.conf.get(MAX_PARTITION_BYTES_SETTING) == given
    assert (
        clone.conf.get(MAX_PARTITION_BYTES_SETTING),
        clone.conf.get(SHUFFLE_PARTITIONS_SETTING),
    ) == (str(used), "5")


@pytest.mark.usefixtures("many_tasks")
def test_stream_bootstraps_existing_bookings_in_bounded_partitions(
    spark, warehouse, tmp_path, monkeypatch
):
    stored_path = str(tmp_path / "stored")
    row_count = 20_000
    bookings = make_simple_bookings(spark, row_count).withColumn(
        "city", col("booking_id")
    )
    versions = bookings.union(bookings.where("hash(booking_id) > 0")).coalesce(1)
    versions.write.option("parquet.block.size", 4096).parquet(stored_path)
    warehouse.create("raw_bookings", BOOKINGS, [stored_path])
    max_partition_rows = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, *args, **options) -> None:
        if {"_slot", "booking_id"} & set(writer._df.columns):
            max_partition_rows.append(
                max(bag(writer._df.select(spark_partition_id())).values())
            )
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(Feed, "start", lambda *args, **options: None)
    (tmp_path / "feed").mkdir()
    feed = Feed(
        f"{tmp_path}/feed", bytes_per_partition=warehouse.files.size(stored_path) // 40
    )
    live.keep_daily_metrics(warehouse, feed)
    assert len(max_partition_rows) == 3 and max(max_partition_rows) < row_count / 25
    assert bag(live.daily_metrics(warehouse).select("bookings_total")) == {
        (1,): row_count
    }
