"""Tests for CSV and weather loads, watermarks and exports. All test records are synthetic."""

import io
import json
import re
from datetime import date
from pathlib import Path
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import count, count_distinct

from bookmart.jobs import export, fetch, load, watermarks
from bookmart.jobs.load import LoadReport
from bookmart.jobs.upsert import MergeCounts
from bookmart.plans.weather import archive_requests
from bookmart.queries.inputs import DataFolder
from bookmart.schemas import (
    BOOKINGS,
    CSV_LINES,
    CUSTOMERS,
    SERVICE_CITIES,
    WATERMARKS,
    WEATHER_RESPONSES,
    WORKERS,
)
from bookmart.sources import delivery, replay, weather
from bookmart.sources.files import FileSystem, literal_path
from tests.helpers import (
    make_archive_body,
    bag,
    day,
    create_df,
    settings,
    write_lines,
    write_parquet,
)

HEADER = ",".join(CUSTOMERS.names)
TIMESTAMP_FIELDS = "2025-01-01 00:00:00,2025-01-02 00:00:00"


def read_quarantine(warehouse, source: str):
    quarantine_dir = literal_path(warehouse.path("quarantine", source))
    return warehouse.spark.read.json(quarantine_dir, recursiveFileLookup=True)


def make_api_response(city: str, body: str | None, status: int = 200) -> str:
    fetched_at = day(9).isoformat()
    return json.dumps(
        {"city": city, "fetched_at": fetched_at, "http_status": status, "body": body}
    )


def test_load_csv_loads_valid_lines_and_quarantines_invalid_lines(warehouse, tmp_path):
    invalid_lines = {
        "C3,short": ("field_count", None),
        f"C4,a,b,c,d,{TIMESTAMP_FIELDS},extra": ("field_count", None),
        "C5,a,b,c,d,2025-01-01 00:00:00,01/02/2025": ("bad_value", "updated_at"),
        '"C6","a",b,c,d,,never': ("bad_value", "updated_at"),
        HEADER: ("bad_value", "created_at"),
        "\x0b": ("field_count", None),
        "," * 1_100_000: ("field_count", None),
    }
    valid_lines = [
        f' C1,"Ada ""A"", jr\\",NA,007,,{TIMESTAMP_FIELDS}',
        "",
        " \t",
        "#2,,,,,,\r",
    ]
    path = write_lines(
        tmp_path / "in [1].csv", "\ufeff" + HEADER, *valid_lines, *invalid_lines
    )

    assert load.load_csv(warehouse, "customers", path) == LoadReport(
        "customers", 9, 7, 2, 0
    )
    assert bag(warehouse.read("raw_customers")) == bag(
        [
            (" C1", 'Ada "A", jr\\', None, "007", None, day(1), day(2)),
            ("#2", *[None] * 6),
        ]
    )
    quarantine_df = read_quarantine(warehouse, "customers")
    actual_df = quarantine_df.select("file_name", "line_text", "reason", "bad_column")
    assert bag(actual_df) == bag(
        ("in [1].csv", line, *error) for line, error in invalid_lines.items()
    )


def test_load_csv_is_idempotent(warehouse, tmp_path):
    path = write_lines(
        tmp_path / "customers.csv", HEADER, f",no id,,,,{TIMESTAMP_FIELDS}", "bad"
    )
    load.load_csv(warehouse, "customers", path)
    assert load.load_csv(warehouse, "customers", path) == LoadReport(
        "customers", 0, 0, 0, 0
    )
    assert warehouse.read("raw_customers").count() == 1
    assert read_quarantine(warehouse, "customers").count() == 1


def test_late_arriving_file_is_loaded_without_reprocessing_earlier_files(
    warehouse, tmp_path
):
    input_dir = tmp_path / "customers.csv"
    quoted_header = '"' + HEADER.replace(",", '","') + '"'
    file_contents = [
        [HEADER, "bad"],
        [HEADER, f",early,,,,{TIMESTAMP_FIELDS}"],
        [quoted_header, ",late,,,,,"],
    ]
    for i, lines in enumerate(file_contents):
        write_lines(input_dir / f"part {i}%.csv", *lines)
        assert load.load_csv(warehouse, "customers", str(input_dir)).records == 1
    assert bag(warehouse.read("raw_customers").select("full_name")) == bag(
        [("early",), ("late",)]
    )
    assert read_quarantine(warehouse, "customers").count() == 1
    assert len(warehouse.version("raw_customers").receipts) == 1


def test_file_split_across_partitions_skips_only_first_header(spark, tmp_path):
    path = write_lines(
        tmp_path / "customers.csv", *[HEADER, f"C1,,,,,{TIMESTAMP_FIELDS}"] * 20
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        validated_df = delivery.read_delivery(spark, [path], CUSTOMERS)
    assert bag(validated_df.select("reason")) == {(None,): 20, ("bad_value",): 19}


def test_header_only_csv_leaves_table_version_unchanged(warehouse, tmp_path):
    load.create_raw_tables(warehouse)
    version_before = warehouse.version("raw_customers")
    load.load_csv(
        warehouse, "customers", write_lines(tmp_path / "customers.csv", HEADER)
    )
    assert warehouse.version("raw_customers") == version_before


def test_all_missing_inputs_are_reported_before_any_write(warehouse, tmp_path):
    write_lines(tmp_path / "workers.csv", ",".join(WORKERS.names))
    (tmp_path / "bookings.csv").mkdir()
    with pytest.raises(load.MissingInputError, match="customers.csv, .*bookings.csv"):
        load.load_csvs(warehouse, load.csv_paths(str(tmp_path)))
    assert warehouse.tables() == []


def test_header_mismatch_fails_load_and_preserves_earlier_tables(warehouse, tmp_path):
    write_lines(tmp_path / "customers.csv", HEADER, f"C1,,,,,{TIMESTAMP_FIELDS}")
    write_lines(
        tmp_path / "workers.csv",
        ",".join(reversed(WORKERS.names)),
        f"{TIMESTAMP_FIELDS},,,,,W1",
    )
    write_lines(tmp_path / "bookings.csv", ",".join(BOOKINGS.names), "B1" + "," * 11)
    with pytest.raises(Exception, match="header does not conform"):
        load.load_csvs(warehouse, load.csv_paths(str(tmp_path)))
    row_counts = [
        warehouse.read(f"raw_{source}").count() for source in load.CSV_SOURCES
    ]
    assert row_counts == [1, 0, 0]


def test_restore_delivery_preserves_contents_and_special_file_names(spark, tmp_path):
    customer_ids = ["plain", "\x00", "\x1f\x1e", "\ufeff", "\u2028", "\uffff", "#"]
    lines = [HEADER, *[f"{key},,,,,," for key in customer_ids], "", " \t"]
    file_names = ["a/b =%.csv", "", "(x)._COPYING_"]
    output_dir = tmp_path / "files"
    log_rows = [
        (0, name, line_no, line)
        for name in file_names
        for line_no, line in enumerate(lines, 1)
    ]
    replay.restore_delivery(
        create_df(spark, CSV_LINES, log_rows), CUSTOMERS, str(output_dir)
    )
    file_contents = [
        part_file.read_bytes().decode() for part_file in output_dir.glob("*/part-*")
    ]
    assert file_contents == ["\n".join(lines) + "\n"] * len(file_names)
    records_df = delivery.read_delivery(spark, [str(output_dir)], CUSTOMERS)
    actual_df = records_df.select(delivery.file_name(), "customer_id", "reason")
    assert bag(actual_df) == bag(
        (name, key, None) for name in file_names for key in customer_ids
    )


@pytest.mark.usefixtures("many_tasks")
def test_large_restored_file_is_split_across_tasks_unless_whole_files_is_set(
    spark, tmp_path
):
    lines = [f"C{i},,,,,," for i in range(250_000)]
    log_rows = [
        (0, "a.csv", line_no, line) for line_no, line in enumerate([HEADER, *lines], 1)
    ]
    write_parquet(tmp_path / "customers_csv.parquet", CSV_LINES, log_rows)
    data = DataFolder(spark, str(tmp_path))

    delivery_dir = data.delivery("customers")
    records_df = delivery.read_delivery(spark, [delivery_dir], CUSTOMERS)
    path_rows = records_df.select("file_path").distinct().collect()
    task_ids = {Path(row.file_path).name.split("-")[1] for row in path_rows}
    assert len(task_ids) > 1
    counts_df = records_df.groupBy(delivery.file_name(), "reason").agg(
        count("*"), count_distinct("customer_id")
    )
    assert counts_df.collect() == [("a.csv", None, len(lines), len(lines))]

    whole_files_df = FileSystem(spark).listing(
        data.delivery("customers", whole_files=True)
    )
    assert [file.length for file in whole_files_df.collect()] == [
        len("\n".join([HEADER, *lines, ""]))
    ]


def test_load_weather_quarantines_invalid_responses_and_loads_valid_ones(
    warehouse, tmp_path
):
    valid_body = make_archive_body(["2025-01-01", "soon"], [1.5, None])
    responses = [
        make_api_response("Ash", valid_body),
        make_api_response("Birch", valid_body, 429),
        make_api_response("Cedar", valid_body[:-5]),
        "{cut",
    ]
    report = load.load_weather(
        warehouse, write_lines(tmp_path / "weather.json", *responses)
    )
    assert report == LoadReport("weather", records=4, rejected=3, inserted=2, updated=0)
    assert bag(warehouse.read("raw_weather")) == bag(
        [("Ash", date(2025, 1, 1), *[1.5] * 4, day(9)), ("Ash", *[None] * 5, day(9))]
    )
    outcomes_df = read_quarantine(warehouse, "weather").select("city", "outcome")
    assert bag(outcomes_df) == bag(
        [("Birch", "failed"), ("Cedar", "malformed"), (None, "failed")]
    )


def test_fetch_weather_continues_after_http_error_or_timeout(
    spark, warehouse, tmp_path, monkeypatch
):
    body = make_archive_body(["2025-01-01"], [2]).encode()

    def fake_urlopen(url: str, timeout: float):
        if "latitude=1.0" in url:
            raise HTTPError(url, 503, "busy", None, None)
        if "latitude=2.0" in url:
            raise TimeoutError
        return addinfourl(io.BytesIO(body), {}, url, 200)

    monkeypatch.setattr(fetch, "urlopen", fake_urlopen)
    cities = [
        (city, latitude, 0, "UTC")
        for latitude, city in enumerate(["Ash", "Birch", "Cedar"])
    ]
    requests_df = archive_requests(
        create_df(spark, SERVICE_CITIES, cities), day(9).date()
    )
    fetch.fetch_weather(
        requests_df, "https://archive.invalid", f"{tmp_path}/calls", day(9), 1
    )
    load.load_weather(warehouse, f"{tmp_path}/calls")
    assert bag(warehouse.read("raw_weather")) == bag(
        [("Ash", day(1).date(), 2, 2, 2, 2, day(9))]
    )
    failed_df = read_quarantine(warehouse, "weather").select("city", "http_status")
    assert bag(failed_df) == bag([("Birch", 503), ("Cedar", None)])


def test_load_weather_with_no_readings_fails_without_writing(warehouse, tmp_path):
    path = write_lines(
        tmp_path / "weather.json", make_api_response("Ash", make_archive_body([], []))
    )
    with pytest.raises(load.NoWeatherError):
        load.load_weather(warehouse, path)
    assert not warehouse.files.exists(warehouse.root)


def test_parse_responses_classifies_outcomes(spark):
    dates = ["2025-01-01", "2025-01-02"]
    valid_body = make_archive_body(dates, [1, 2.5])
    non_numeric_values = [[1, "2"], ["NaN", 1], ["", 1], [True, 1], [[1], 2], [{}, 2]]
    bodies = {
        "ok": [
            valid_body,
            f" \n{valid_body}\t",
            make_archive_body([{"a": 1}, None], [None, 1e3], other="text"),
        ],
        "malformed": [
            None,
            "",
            "null",
            "3",
            f"[{valid_body}]",
            valid_body + valid_body,
            valid_body.replace('"', "'"),
        ],
        "no_data": [
            "{}",
            '{"daily": []}',
            '{"daily": null}',
            valid_body.replace("daily", "Daily"),
        ],
        "incomplete": [
            make_archive_body(dates, [1, 2], **{measure: invalid_values})
            for measure in ["temperature_2m_max", "windspeed_10m_max"]
            for invalid_values in [[1], None, {}, *non_numeric_values]
        ],
    }
    bodies["malformed"] += [
        valid_body.replace("2.5", "NaN"),
        valid_body.replace("2.5", "2.5,"),
        valid_body + "]",
    ]
    cases = [(outcome, body) for outcome in bodies for body in bodies[outcome]]
    rows = [
        (response_id, "Ash", day(1), 200, body)
        for response_id, (_, body) in enumerate(cases)
    ]
    parsed_df = weather.parse_responses(
        create_df(spark, WEATHER_RESPONSES, rows)
    ).orderBy("response_id")
    assert [
        (row.outcome, cases[row.response_id][1]) for row in parsed_df.collect()
    ] == cases


def test_incremental_load_recovers_from_failure_between_merge_and_watermark(
    spark, warehouse, monkeypatch
):
    load.create_raw_tables(warehouse)
    watermarks.record_marks(
        warehouse, create_df(spark, WATERMARKS, [("bookings", day(2))])
    )
    rows = [("at the mark", day(2)), ("B1", day(3)), (None, day(4)), ("undated", None)]
    changes_df = create_df(spark, "booking_id string, updated_at timestamp_ntz", rows)

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(watermarks, "record_marks", None)
        watermarks.load_increment(warehouse, "bookings", changes_df)
    assert watermarks.read_watermarks(warehouse, ["bookings"]) == {"bookings": day(2)}

    assert watermarks.load_increment(warehouse, "bookings", changes_df) == MergeCounts()
    assert watermarks.read_watermarks(warehouse, ["bookings"]) == {"bookings": day(4)}
    assert bag(warehouse.read("raw_bookings").select(*changes_df.columns)) == bag(
        rows[1:3]
    )


def test_watermarks_never_move_backwards(spark, warehouse):
    load.create_raw_tables(warehouse)
    for table, schema in {"raw_customers": CUSTOMERS, "raw_workers": WORKERS}.items():
        warehouse.publish(table, create_df(spark, schema, [{"updated_at": day(5)}]))
    initial_watermarks = [
        ("customers", day(9)),
        ("workers", day(1)),
        ("retired", day(2)),
    ]
    watermarks.record_marks(warehouse, create_df(spark, WATERMARKS, initial_watermarks))
    watermarks.advance_marks(warehouse)
    assert dict(warehouse.read(watermarks.TABLE).collect()) == {
        "customers": day(9),
        "workers": day(5),
        "retired": day(2),
        "bookings": None,
        "weather": None,
    }


def test_export_overwrites_previous_export_and_round_trips(spark, warehouse, tmp_path):
    values = [
        'a,"b"',
        '"',
        '""',
        "\\",
        '\\"',
        "two\nlines",
        "cr\rlf\r\n",
        "\n",
        " pad ",
        "\t",
    ]
    values += ["#", "007", "null", "東京😀", "\ufeff", "\x00", "x" * 100_000]
    rows = [(*[value] * 5, day(1 + 1e-9), None) for value in values] + [(None,) * 7]
    export_dir = str(tmp_path / "export")
    previous_path = export.export_csv(
        create_df(spark, CUSTOMERS, [{"customer_id": "earlier"}]), export_dir
    )
    current_path = export.export_csv(
        create_df(spark, CUSTOMERS, [*rows, ("", "NA")]), export_dir
    )
    assert bag(export.read_export(spark, export_dir, CUSTOMERS)) == bag(
        [*rows, (None,) * 7]
    )
    assert {
        part_file.read_bytes().split(b"\n")[0]
        for part_file in Path(current_path).glob("*.csv")
    } == {HEADER.encode()}
    assert current_path == previous_path
    load.load_csv(warehouse, "customers", export_dir)
    assert bag(warehouse.read("raw_customers")) == bag([*rows, (None,) * 7])


def test_read_export_raises_on_unparseable_row(spark, tmp_path):
    df = spark.sql(
        "SELECT 'C1' AS id, timestamp_ntz '+10000-01-01 00:00:00' AS created_at"
    )
    export.export_csv(df, str(tmp_path))
    with pytest.raises(export.UnreadableExportError, match="created_at"):
        export.read_export(spark, str(tmp_path), df.schema)


def test_load_csv_supports_multiline_records_when_enabled(warehouse, tmp_path):
    path = write_lines(
        tmp_path / "in.csv", HEADER, 'C1,"two', 'lines",,,,,', " \t", "", "short,"
    )
    assert load.load_csv(warehouse, "customers", path, multi_line=True)[1:] == (
        2,
        1,
        1,
        0,
    )
    assert warehouse.read("raw_customers").first().full_name == "two\nlines"


def test_failed_export_preserves_previous_export(spark, tmp_path):
    df = create_df(spark, "n long, share double, day date", [(1, 1e-7, day(1).date())])
    export.export_csv(df, str(tmp_path))
    with pytest.raises(PySparkException):
        export.export_csv(
            spark.range(9).selectExpr("1 div (id - 8) AS n"), str(tmp_path)
        )
    assert bag(export.read_export(spark, str(tmp_path), df.schema)) == bag(df)


def test_multiline_validation_codegen_stays_within_jit_method_size_limit(
    spark, tmp_path, capsys
):
    invalid_record = 'B1,NA,,"two\nlines, ""quoted""",,,cheap,,,,,'
    path = write_lines(
        tmp_path / "in.csv", ",".join(BOOKINGS.names), invalid_record, "," * 11
    )
    validated_df = delivery.read_delivery(
        spark, [path], BOOKINGS, lambda df: df, multi_line=True
    )
    assert bag(validated_df.select("bad_column", "line_text")) == bag(
        [("price", invalid_record), (None, None)]
    )
    validated_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM interprets methods larger than 8,000 bytes instead of JIT-compiling them.
    assert max(map(int, method_sizes)) <= 8_000
