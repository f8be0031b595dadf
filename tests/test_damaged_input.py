"""Fuzz the readers with corrupted synthetic input and compare them with strict Python parsers."""

import csv
import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from bookmart.jobs.export import export_csv, read_export
from bookmart.jobs.load import LoadReport, load_csv
from bookmart.schemas import (
    BOOKINGS,
    CSV_LINES,
    CUSTOMERS,
    MONEY,
    TIMESTAMP,
    WEATHER_RESPONSES,
)
from bookmart.sources import delivery, weather
from tests.helpers import make_archive_body, bag, day, create_df, write_lines

FUZZ_FRAGMENTS = [
    *"[]{}\",:\\ 0-.e'x\t\x00",
    "",
    "",
    "null",
    "true",
    "NaN",
    "[]",
    "{}",
    '"a"',
    '"a":1,',
]
VALID_QUOTING_PATTERN = re.compile(r'(?:(?:"(?:[^"]|"")*"|[^",]*),)+')


def corrupt_text(text: str, rng: Random) -> str:
    for _ in range(rng.randint(1, 2)):
        start = rng.randrange(len(text) + 1)
        text = (
            text[:start]
            + rng.choice(FUZZ_FRAGMENTS)
            + text[start + rng.choice([0, 1, 1, 3, 9]) :]
        )
    return text


def reference_parse_outcome(body: str) -> str:
    try:
        payload = json.loads(body, parse_constant=int)
    except ValueError:
        return "malformed"
    if not isinstance(payload, dict):
        return "malformed"
    daily = payload.get("daily")
    dates = daily.get("time") if isinstance(daily, dict) else None
    if not isinstance(dates, list) or not dates:
        return "no_data"
    for values in map(daily.get, weather.ARCHIVE_FIELD_NAMES.values()):
        if not isinstance(values, list) or len(values) != len(dates):
            return "incomplete"
        if not all(value is None or type(value) in (int, float) for value in values):
            return "incomplete"
    return "ok"


def test_weather_outcomes_match_reference_parser(spark):
    rng = Random(1)
    valid_body = make_archive_body(
        ["2025-01-01", None], [10.5, None], other=[1, {"a": "b"}]
    )
    bodies = [corrupt_text(valid_body, rng) for _ in range(20_000)]
    rows = [
        (response_id, "Ash", day(1), 200, body)
        for response_id, body in enumerate(bodies)
    ]
    parsed = weather.parse_responses(create_df(spark, WEATHER_RESPONSES, rows))
    actual = [(bodies[row.response_id], row.outcome) for row in parsed.collect()]
    assert {outcome for _, outcome in actual} == {
        "ok",
        "malformed",
        "no_data",
        "incomplete",
    }
    assert [
        (body, outcome)
        for body, outcome in actual
        if outcome != reference_parse_outcome(body)
    ] == []


def reference_parse_value(text: str, data_type):
    """Parse `text` as `data_type`, raising ValueError if it is invalid."""
    if text in ("", "NA"):
        return None
    if data_type == TIMESTAMP:
        if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", text):
            raise ValueError(text)
        return datetime.fromisoformat(text)
    if data_type == MONEY:
        if set(text) - set("+-.0123456789") or abs(float(text)) >= 99_999_999.995:
            raise ValueError(text)
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return text


def reference_parse_record(line: str) -> tuple[list | None, str | None, str | None]:
    """Parse a CSV line into (values, reject reason, invalid column); values is None if rejected."""
    (raw_values,) = csv.reader([line])
    if len(raw_values) != len(BOOKINGS):
        return None, "field_count", None
    values = []
    for text, field in zip(raw_values, BOOKINGS):
        try:
            values.append(reference_parse_value(text, field.dataType))
        except ValueError:
            return None, "bad_value", field.name
    return values, None, None


def test_csv_records_match_reference_parser(spark, tmp_path):
    rng = Random(2)
    valid_line = 'B1," a ""b"", c\\",NA,"",\\,x y,99999999.125,'
    valid_line += '2024-02-29 23:59:59.5,,,,"2025-10-10 10:10:10"'
    lines = [corrupt_text(valid_line, rng) for _ in range(20_000)]
    expected = {
        line: reference_parse_record(line)
        for line in lines
        if VALID_QUOTING_PATTERN.fullmatch(f"{line},")
    }

    path = write_lines(tmp_path / "bookings.csv", ",".join(BOOKINGS.names), *expected)
    accepted = delivery.filter_accepted(delivery.read_delivery(spark, [path], BOOKINGS))
    assert bag(accepted.select(*BOOKINGS.names)) == bag(
        v for v, _, _ in expected.values() if v
    )

    lines_df = create_df(
        spark, CSV_LINES, [(0, "bookings.csv", 2, line) for line in expected]
    )
    rejected = delivery.rejected_lines(lines_df, BOOKINGS).select(
        "line_text", "reason", "bad_column"
    )
    assert bag(rejected) == bag(
        (line, *error) for line, (v, *error) in expected.items() if not v
    )


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    rng = Random(3)

    def random_text() -> str | None:
        chars = rng.choices('\r\n",\\ \t#\x00﻿￿a', k=rng.randrange(5))
        return "".join(chars) or None

    rows = [(*[random_text() for _ in range(5)], None, day(1)) for _ in range(5_000)]
    export_csv(create_df(spark, CUSTOMERS, rows).repartition(100), str(tmp_path))
    assert bag(read_export(spark, str(tmp_path), CUSTOMERS)) == bag(rows)


def test_malformed_line_does_not_fail_load_or_consume_next_line(
    spark, warehouse, tmp_path
):
    malformed_lines = [
        '"never closed,,,,,,',
        'a"b,"c"d,,,,,,,,',
        "," * 30_000,
        '"' * 1_001,
        "x" * 10**6,
    ]
    lines = [
        line
        for n, bad_line in enumerate(malformed_lines)
        for line in [bad_line, f"C{n},,,,,,"]
    ]
    path = write_lines(tmp_path / "customers.csv", ",".join(CUSTOMERS.names), *lines)
    assert load_csv(warehouse, "customers", path) == LoadReport(
        "customers", 10, 5, 5, 0
    )
    lines_df = create_df(
        spark, CSV_LINES, [(0, "customers.csv", 2, line) for line in lines]
    )
    assert delivery.rejected_lines(lines_df, CUSTOMERS).count() == 5
