"""Tests for the physical plan properties needed to handle large and skewed data."""

import re

import pytest

from bookmart.operators.joins import fan_out, lookup, unmatched
from bookmart.plans import assertions, hindsight, marts, staging
from bookmart.queries import anomalies, reports
from bookmart.queries.inputs import DataFolder
from bookmart.schemas import WEATHER
from bookmart.scratch import materialize
from tests.helpers import (
    day,
    get_executed_plan,
    create_df,
    make_simple_bookings,
    settings,
    shuffled_rows,
)

# Lower the AQE thresholds so that a few thousand rows count as a skewed partition.
LOW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def data(spark, data_dir) -> DataFolder:
    return DataFolder(spark, data_dir)


@pytest.fixture(autouse=True)
def whole_scan_descriptions(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def find_table_scans(plan: str, table: str) -> list[str]:
    return re.findall(rf"FileScan parquet .*{table}\.parquet.*", plan)


def test_staging_partially_deduplicates_before_its_only_shuffle(data):
    plan = get_executed_plan(staging.bookings(data.table("raw_bookings")))
    _, before_shuffle = plan.split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


@pytest.mark.parametrize(
    "join",
    [
        lookup,
        unmatched,
        lambda skewed_df, aggregated_df, keys: fan_out(aggregated_df, skewed_df, keys),
    ],
    ids=["lookup", "unmatched", "fan_out"],
)
def test_aqe_splits_skewed_partition_when_joining_unmaterialized_aggregate(spark, join):
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS v"
    )
    aggregated_df = (
        spark.range(5_000).selectExpr("id div 2 AS key").groupBy("key").count()
    )
    with settings(spark, LOW_THRESHOLD_CONF):
        assert "skew=true" in get_executed_plan(join(skewed_df, aggregated_df, ["key"]))


@pytest.mark.parametrize(
    "model", [lambda metrics_df: metrics_df, marts.anomalies_daily]
)
def test_daily_models_scan_bookings_once(data, model):
    plan = get_executed_plan(model(marts.metrics_daily(data.fact(), data.weather())))
    assert len(find_table_scans(plan, "raw_bookings")) == 1
    assert not re.search("SinglePartition|Python|Cartesian|NestedLoop", plan)


def test_anomaly_episodes_prunes_unused_timestamp_columns(spark, data_dir):
    (scan,) = find_table_scans(
        get_executed_plan(anomalies.anomaly_episodes(spark, data_dir)), "raw_bookings"
    )
    assert not re.search("assigned_at|completed_at|canceled_at", scan)


def test_fetch_window_filter_is_pushed_down_to_weather_scan(spark, data_dir):
    (scan,) = find_table_scans(
        get_executed_plan(reports.weather_window_gaps(spark, data_dir)), "raw_weather"
    )
    assert "GreaterThanOrEqual(date,2024-12-05)" in scan
    assert "ReadSchema: struct<city:string,date:date>" in scan


def test_data_tests_scan_one_column_each_and_push_down_filters(data):
    plan = get_executed_plan(assertions.outcomes(assertions.SOURCE_TESTS, data.table))
    assert all(
        re.search(r"struct<\w+:\w+>", scan)
        for scan in find_table_scans(plan, r"raw_\w+")
    )
    assert "PushedFilters: [IsNull(updated_at)]" in plan


def test_anomalies_per_run_avoids_shuffling_all_bookings_or_per_run_copies(spark):
    raw_df = make_simple_bookings(spark, 4_001)
    changes_df = raw_df.where("city = 'city 0'").selectExpr(
        "* EXCEPT (requested_at)",
        f"TIMESTAMP_NTZ '{day(9)}' AS requested_at",
        "1 AS batch_no",
        "1L AS change_id",
    )
    changes_df = changes_df.withColumn("booking_id", changes_df.booking_id.substr(2, 9))
    with shuffled_rows("booking_id", "city") as shuffle_row_counts:
        anomalies_df = hindsight.anomalies_per_run(
            raw_df, changes_df, create_df(spark, WEATHER, []), range(1, 61)
        )
        assert materialize(anomalies_df).count() == 60
    assert 0 < sum(shuffle_row_counts) < 1_000
