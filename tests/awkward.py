"""A small edge-case dataset with nulls, ties, duplicates, skewed keys and unusual values.

All data is synthetic, including the names, contact details and malformed lines.
"""

import csv
import io
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from bookmart.schemas import INPUT_TABLES, RAW_TABLES
from tests.helpers import make_archive_body, write_parquet

CITIES = ["Ash", "Birch", "ash", "Ash ", "", "Čedar, 東", None]
NAMES = [
    'Ada "A", jr',
    "back\\",
    " pad ",
    "NA",
    "",
    "#1",
    "\t",
    "😀",
    "\uffff",
    "x" * 5_000,
    None,
]
CHANNELS = ["app", "web", "call_center", "App", "", None]
STATUSES = ["completed", "canceled"] * 4 + [
    "pending",
    "COMPLETED",
    "Canceled",
    " completed",
    None,
]
PRICES = [*map(Decimal, ["80", "120.55", "399.99", "0", "-5.01", "99999999.99"]), None]
MEASURES = [0.0, 0.99, 1.0, 9.99, 10.0, -3.5, 41.2, float("nan"), float("inf"), None]
EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 11, 2, 1, 30, 0, 1),
    datetime(2025, 7, 1),
    datetime(2060, 2, 29, 12),
    None,
    None,
]
FILE_NAMES = ["a.csv", "b c+%20.csv", "_hidden.csv", "ü/é=[1].csv", "", "x._COPYING_"]
INVALID_TIMESTAMPS = ["2025-02-30 00:00:00", "2025-01-01T00:00:00", "2025-01-01"]
INVALID_FIELDS = [*INVALID_TIMESTAMPS, "yes", "1e2", "99999999.995"]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    factory = _RowFactory(seed)
    return {
        "raw_customers": factory.repeated(factory.customer, 150),
        "raw_workers": factory.repeated(factory.worker, 60),
        "raw_bookings": factory.repeated(factory.booking, 2_000),
        "raw_weather": factory.repeated(factory.weather, 400),
        "customers_csv": factory.lines("raw_customers", factory.customer, 90),
        "workers_csv": factory.lines("raw_workers", factory.worker, 60),
        "bookings_csv": factory.lines("raw_bookings", factory.booking, 400),
        "weather_responses": [
            (response_id, *factory.response()) for response_id in range(60)
        ],
        "booking_changes": list(factory.changes(900)),
        "worker_extracts": [
            (factory.choice([-1, 2, 9]), *factory.worker()) for _ in range(200)
        ],
        "service_cities": [
            (city, 1.5, -2.5, "UTC") for city in ["Ash", "Birch", "Nowhere"]
        ],
        "ingestion_watermarks": [
            ("bookings", datetime(2025, 6, 10)),
            ("bookings", datetime(2025, 5, 1)),
            ("Bookings", datetime(2030, 1, 1)),
            ("workers", None),
            (None, datetime(2025, 1, 1)),
        ],
    }


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each input table as three Parquet files. Tables not in `tables` are written empty."""
    for name, schema in INPUT_TABLES.items():
        for part in range(3):
            path = data_dir / f"{name}.parquet" / f"part {part}.parquet"
            write_parquet(path, schema, tables.get(name, [])[part::3])
    return str(data_dir)


class _RowFactory(Random):
    def repeated(self, make_row, count: int) -> list[tuple]:
        rows = [make_row() for _ in range(count)]
        return rows + self.sample(rows, count // 10)

    def key(self, prefix: str, cardinality: int) -> str | None:
        """Return a random id, skewed so that a third of all ids are the same hot key."""
        valid_id = f"{prefix}{self.randrange(cardinality)}"
        dirty_id = self.choice(
            [None, None, "", " ", f" {valid_id} ", f"\t{valid_id}", valid_id.lower()]
        )
        return self.choices([f"{prefix}0", valid_id, dirty_id], [33, 57, 10])[0]

    def city(self) -> str | None:
        return self.choices(CITIES, [12, 6, 1, 1, 1, 1, 2])[0]

    def moment(self) -> datetime | None:
        """Return a timestamp, usually from a small May-June set skewed to the last two days."""
        if self.random() < 0.08:
            return self.choice(EDGE_CASE_TIMESTAMPS)
        days = self.choice([0, 1]) if self.random() < 0.15 else self.randrange(55)
        return datetime(2025, 6, 30) + timedelta(
            days=-days, hours=self.choice([0, 8, 16])
        )

    def after(self, start: datetime | None) -> datetime | None:
        seconds = self.choice(
            [None, 0, 59.999999, 60, -61, 3_600, 28_800, 28_800.000001, 86_400]
        )
        return (
            None
            if start is None or seconds is None
            else start + timedelta(seconds=seconds)
        )

    def customer(self) -> tuple:
        suffix = self.randrange(40)
        email = self.choice(
            [f"p{suffix}@x.test", f" P{suffix}@X.test", "É@x.test", " ", None]
        )
        phone = self.choice([f"0{self.randrange(40)}", "000", "", None])
        name = self.choice(NAMES)
        return (
            self.key("C", 120),
            name,
            email,
            phone,
            self.city(),
            self.moment(),
            self.moment(),
        )

    def worker(self) -> tuple:
        worker_type = self.choice(["live_in", "live_out", "LIVE_IN", None])
        active = self.choice([True, True, False, None])
        name = self.choice(NAMES)
        return (
            self.key("W", 30),
            name,
            worker_type,
            self.city(),
            active,
            self.moment(),
            self.moment(),
        )

    def booking(self, ids: int = 3_000) -> tuple:
        requested_at = self.moment()
        assigned_at = self.after(requested_at)
        return (
            *(self.key("B", ids), self.key("C", 150), self.key("W", 40), self.city()),
            *(self.choice(CHANNELS), self.choice(STATUSES), self.choice(PRICES)),
            *(
                requested_at,
                assigned_at,
                self.after(assigned_at),
                self.after(requested_at),
                self.moment(),
            ),
        )

    def weather(self) -> tuple:
        city = self.city()
        weather_date = date(2025, 6, 30) - timedelta(days=self.randrange(70))
        key = self.choices(
            [("Ash", date(2025, 6, 3)), (city, weather_date), (city, None)], [33, 64, 3]
        )[0]
        return *key, *self.choices(MEASURES, k=4), self.moment()

    def changes(self, count: int):
        for change_id in self.sample(range(-5, 5 * count), count):
            booking = self.booking(ids=300)
            lag = timedelta(
                seconds=self.choice([-1.5, 0, 3_600.5, 3_601, 259_200, 259_200.5, 4e5])
            )
            received_at = min(
                (booking[-1] or datetime(2025, 6, 1)) + lag, datetime(2025, 7, 1)
            )
            yield change_id, self.choice([-3, 1, 2, 7]), received_at, *booking

    def response(self) -> tuple:
        days = [f"2025-06-{self.randrange(1, 31):02d}" for _ in range(5)]
        days.append(self.choice(["2025-06-31", "2025-6-1", None, days[0], 20250601]))
        values = self.choices([0, 1.5, -2, 12.25, None], k=len(days))
        valid_body = make_archive_body(days, values)
        invalid_bodies = [
            None,
            "",
            "<html>",
            valid_body[:-9],
            valid_body + "x",
            f"[{valid_body}]",
            "null",
            "{}",
            '{"daily": 1}',
        ]
        invalid_bodies += [
            make_archive_body([], []),
            make_archive_body("2025-06-01", values),
        ]
        for invalid_values in [
            values[1:],
            None,
            [*values[1:], "1"],
            [*values[1:], [1]],
            3,
        ]:
            invalid_bodies.append(
                make_archive_body(days, values, precipitation_sum=invalid_values)
            )
        status = self.choices([200, 429, None], [10, 1, 1])[0]
        fetched_at = datetime(
            2025, 6, self.choice([1, 15, 30]), 8, 0, 0, self.choice([0, 123_456])
        )
        return (
            self.city() or "Ash",
            fetched_at,
            status,
            self.choice([valid_body, self.choice(invalid_bodies)]),
        )

    def lines(self, table: str, make_row, count: int) -> list[tuple]:
        header = ",".join(RAW_TABLES[table].names)
        lines_by_file = {name: [header] for name in FILE_NAMES}
        for values in self.repeated(make_row, count):
            fields = [
                self.choice(["", "NA"]) if value is None else str(value)
                for value in values
            ]
            if self.random() < 0.15:
                fields[self.randrange(len(fields))] = self.choice(INVALID_FIELDS)
            buffer = io.StringIO()
            quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
            malformed_line = self.choice(
                ["", " \t", "\x0b", header, buffer.getvalue() + ",", "one,two", "#"]
            )
            lines_by_file[self.choice(FILE_NAMES)] += self.choices(
                [buffer.getvalue(), malformed_line], [9, 1]
            )
        numbered_lines = [
            (name, *line)
            for name in lines_by_file
            for line in enumerate(lines_by_file[name], start=1)
        ]
        return [(line_id, *line) for line_id, line in enumerate(numbered_lines)]
