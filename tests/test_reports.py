"""Test report queries against small, hand-computed cases covering ties, nulls and boundaries."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from bookmart.queries.catalog import all_queries
from tests.awkward import write_tables
from tests.helpers import bag, day

TICK = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
COMPLETED = {"status": "completed"}


@pytest.fixture
def check(spark, tmp_path):
    """Return a function that runs a query and asserts its rows, rounding doubles to six places."""

    def round_floats(rows):
        return bag(
            [round(v, 6) if isinstance(v, float) else v for v in row] for row in rows
        )

    def assert_query_result(query: str, expected: list[tuple], **tables) -> None:
        actual = all_queries()[query](spark, write_tables(tmp_path, tables)).collect()
        assert round_floats(actual) == round_floats(expected)

    return assert_query_result


def date_of_day(day_number: int) -> date:
    return day(day_number).date()


def bookings(*rows: dict) -> list[dict]:
    """Build bookings with IDs B0, B1, ..., requested in Ash on day 1 unless overridden."""
    defaults = {"city": "Ash", "requested_at": day(1), "updated_at": day(1)}
    return [
        {"booking_id": f"B{index}", **defaults, **row} for index, row in enumerate(rows)
    ]


def make_daily_bookings(counts: list[int], **values) -> list[dict]:
    return [
        {"requested_at": day(n), **values}
        for n, c in enumerate(counts, 1)
        for _ in range(c)
    ]


def changes(*rows: tuple) -> list[dict]:
    """Build change records with sequential IDs from (booking_id, updated_at[, overrides])."""
    return [
        {
            "change_id": n,
            "batch_no": 1,
            "received_at": day(9),
            "booking_id": key,
            "updated_at": ts,
        }
        | dict(*overrides)
        for n, (key, ts, *overrides) in enumerate(rows)
    ]


EXTRACTS = [
    (1, "W1", "Ann", "live_in", "Ash", True, None, day(2)),
    (2, "W1", "ignored", "live_in", "Ash", True, None, day(2)),
    (3, "W1", "Ann", "live_out", None, False, None, day(4)),
    (1, " W2", "Bo", "live_out", "Ash", True, None, day(2) + TICK),
    (2, " W2", "Bo", "live_out", "Ash", True, None, day(5)),
    (1, "W3", "Cy", "live_in", "Ash", None, None, day(1)),
]


def test_upsert_dry_run_compares_each_change_with_existing_rows_only(check):
    versions = [
        ("A", day(2)),
        ("A", day(4)),
        ("A", None),
        ("B", None),
        ("C", day(2)),
        (None, None),
    ]
    incoming = [
        ("A", day(2)),
        ("A", day(4)),
        ("A", day(2) - TICK),
        ("A", None),
        ("B", day(9)),
    ]
    incoming += [("C", day(2)), (" C", day(9)), (None, day(9))]
    expected = [
        (0, "A", 3, 1, "update", True),
        (1, "A", 3, 2, "update", True),
        (2, "A", 3, 0, "stale", False),
        (3, "A", 3, 0, "blocked", False),
        (4, "B", 1, 0, "blocked", False),
        (5, "C", 1, 1, "update", False),
        (6, " C", 0, 0, "insert", False),
        (7, None, 0, 0, "insert", False),
    ]
    existing = [{"booking_id": key, "updated_at": ts} for key, ts in versions]
    check(
        "upsert_dry_run",
        expected,
        raw_bookings=existing,
        booking_changes=changes(*incoming),
    )


def test_duplicate_keys_match_exactly_and_exclude_nulls(check):
    ids = [
        ("C1", day(1)),
        ("C1", day(1)),
        ("C1", day(3)),
        (" C1", day(9)),
        *[(None, None)] * 2,
    ]
    check(
        "duplicate_source_keys",
        [
            ("raw_customers", "C1", None, 3, 2, day(3)),
            ("raw_weather", "Ash", date_of_day(1), 2, 1, None),
        ],
        raw_customers=[{"customer_id": key, "updated_at": ts} for key, ts in ids],
        raw_weather=[("Ash", date_of_day(1)), ("Ash", None)] * 2
        + [("ash", date_of_day(1))],
    )


def test_orphans_are_latest_bookings_with_unmatched_trimmed_foreign_keys(check):
    rows = bookings(
        {"customer_id": " C1 ", "worker_id": None},
        {"customer_id": "c1", "worker_id": " "},
        {"booking_id": "B0", "customer_id": "superseded", "updated_at": None},
    )
    check(
        "orphan_bookings",
        [
            ("B1", "customer_id", "c1", date_of_day(1), "Ash"),
            ("B1", "worker_id", "", date_of_day(1), "Ash"),
        ],
        raw_bookings=rows,
        raw_customers=[("C1 ",), (None,)],
    )


def test_booking_details_join_latest_dimension_rows_and_never_match_null_keys(check):
    matched_booking = ("B0", "C1", "W1", "Ash", None, None, None, date_of_day(1))
    check(
        "booking_details",
        [
            (
                *matched_booking,
                "New",
                "a@x.test",
                "Birch",
                "Ann",
                "live_in",
                "Cedar",
                False,
            ),
            ("B1", None, None, "Ash", None, None, None, date_of_day(1), *[None] * 7),
        ],
        raw_bookings=bookings({"customer_id": "C1", "worker_id": " W1"}, {}),
        raw_customers=[
            ("C1", "Old", None, None, None, None, day(1)),
            (" C1", "New", "A@x.test", None, "Birch", None, day(2)),
            (None, "Nobody"),
        ],
        raw_workers=[("W1", "Ann", "live_in", "Cedar", False), (None, "Nobody")],
    )


def test_daily_kpis_round_half_up_and_count_minute_boundaries(check):
    timestamps = {"requested_at": day(1) + 59 * SECOND, "assigned_at": day(1) + MINUTE}
    rows = [
        COMPLETED
        | timestamps
        | {"price": Decimal("-2.5"), "completed_at": day(1) - TICK}
    ]
    rows += [{"status": "Canceled", "price": 7, "assigned_at": day(1) + 59 * SECOND}]
    rows += [{}] * 30 + [{"channel": "app", "status": " completed", "price": 9}]
    expected = [
        (date_of_day(1), "Ash", None, 32, 1, 1, 3.13, 3.13, 0.5, -2.0, Decimal("-2.5")),
        (date_of_day(1), "Ash", "app", 1, 0, 0, 0.0, 0.0, None, None, 0),
    ]
    check("kpis_daily_city_channel", expected, raw_bookings=bookings(*rows))


def test_subtotals_distinguish_data_nulls_and_count_distinct_customers(check):
    rows = bookings(
        COMPLETED | {"customer_id": "C1", "price": 5},
        {"customer_id": "C1 ", "city": None},
    )
    ash = (1, 1, 0, 1, 100.0, 5)
    null_city = (1, 0, 0, 1, 0.0, 0)
    total = (2, 1, 0, 1, 50.0, 5)
    expected = [("all", None, None, None, *total)]
    for level in ("month", "month_channel"):
        expected.append((level, date_of_day(1), None, None, *total))
    for level in ("month_city", "month_city_channel"):
        expected += [
            (level, date_of_day(1), "Ash", None, *ash),
            (level, date_of_day(1), None, None, *null_city),
        ]
    check("kpi_monthly_subtotals", expected, raw_bookings=rows)


def test_weeks_start_on_monday_and_empty_weeks_count_as_zero(check):
    rows = [
        COMPLETED | {"requested_at": day(6) - TICK, "price": 3},
        {"city": "Birch"},
        {"city": None},
    ]
    rows += [
        {"requested_at": day(6)},
        COMPLETED | {"requested_at": day(12), "price": 4},
    ]
    rows += [{"requested_at": day(20)}]
    expected = [
        ("Ash", date_of_day(-1), 1, 3, 0, None, 3, 1),
        ("Birch", date_of_day(-1), 1, 0, 0, None, 0, 1),
        ("Ash", date_of_day(6), 2, 4, 1, 100.0, 7, 1),
        ("Ash", date_of_day(20), 1, 0, 0, None, 7, 1),
    ]
    check("weekly_city_trends", expected, raw_bookings=bookings(*rows))


def test_percentiles_use_nearest_rank(check):
    waits = [-1, 0, 0, 0, 5, 6, 7, 480, 481, 900]
    rows = [{"assigned_at": day(1) + wait * MINUTE} for wait in waits] + [
        {},
        {"city": None},
    ]
    expected = [
        ("Ash", None, 11, 10, 5, 481, 900, 80.0),
        (None, None, 1, 0, *[None] * 4),
    ]
    check("assignment_time_percentiles", expected, raw_bookings=bookings(*rows))


def test_booking_closes_at_first_terminal_event_but_not_before_request(check):
    rows = [{}, {"completed_at": day(5), "canceled_at": day(3)}, {"requested_at": None}]
    rows += [{"requested_at": day(2), "completed_at": day(1)}]
    expected = [
        ("Ash", date_of_day(1), 2, 0, 2),
        ("Ash", date_of_day(2), 1, 1, 2),
        ("Ash", date_of_day(3), 0, 1, 1),
    ]
    check("open_backlog_daily", expected, raw_bookings=bookings(*rows))


def test_tied_workers_share_a_rank(check):
    job = COMPLETED | {
        "assigned_at": day(1),
        "completed_at": day(1) + 10 * MINUTE,
        "price": 8,
    }
    rows = [job | {"worker_id": "W1", "city": "Birch"}, COMPLETED | {"worker_id": "W2"}]
    rows += [{"worker_id": "W2", "status": "canceled"}] * 2 + [job]
    workers = [
        {"worker_id": key, "city": "Ash"} for key in ["W1", "W2", "W3", None]
    ] + [("W4",)]
    expected = [
        ("W1", "Ash", None, 1, 1, 0, 100.0, 8, 10.0, 1),
        ("W2", "Ash", None, 3, 1, 2, 33.33, 0, None, 1),
        ("W3", "Ash", None, 0, 0, 0, None, 0, None, 3),
        ("W4", None, None, 0, 0, 0, None, 0, None, 1),
    ]
    check(
        "worker_scorecard", expected, raw_bookings=bookings(*rows), raw_workers=workers
    )


def test_adjacent_jobs_merge_into_one_interval_without_counting_as_overlap(check):
    spans = [
        (day(1), day(2)),
        (day(2), day(3)),
        *[(day(3) + TICK, day(4))] * 2,
        (day(5), day(5)),
    ]
    rows = [
        COMPLETED | {"worker_id": "W1", "assigned_at": a, "completed_at": b}
        for a, b in spans
    ]
    expected = [("W1", day(1), day(3), 2, 1), ("W1", day(3) + TICK, day(4), 2, 2)]
    check("worker_busy_spells", expected, raw_bookings=bookings(*rows))


def test_worker_version_validity_includes_start_and_excludes_end(check):
    assignments = [
        ("W1", day(2) - TICK),
        ("W1", day(4) - TICK),
        ("W1", day(4)),
        (" W2", day(9)),
    ]
    expected = [
        ("B0", "W1", day(2) - TICK, None, None, None, None),
        ("B1", "W1", day(4) - TICK, day(2), "live_in", "Ash", True),
        ("B2", "W1", day(4), day(4), "live_out", None, False),
        ("B3", "W2", day(9), None, None, None, None),
    ]
    rows = bookings(*[{"worker_id": key, "assigned_at": ts} for key, ts in assignments])
    check(
        "bookings_with_worker_version",
        expected,
        raw_bookings=rows,
        worker_extracts=EXTRACTS,
    )


def test_worker_supply_is_counted_as_of_midnight(check):
    expected = [
        (date_of_day(1), "Ash", 1, 0, 0, None),
        (date_of_day(2), "Ash", 1, 1, 1, 1.0),
        (date_of_day(3), "Ash", 3, 2, 1, 1.5),
        (date_of_day(4), "Ash", 1, 1, 0, 1.0),
    ]
    rows = bookings(*make_daily_bookings([1, 1, 3, 1]))
    check("worker_supply_daily", expected, raw_bookings=rows, worker_extracts=EXTRACTS)


def test_change_log_lists_only_changed_columns(check):
    expected = [
        ("W1", day(4), "worker_type", "live_in", "live_out"),
        ("W1", day(4), "city", "Ash", None),
        ("W1", day(4), "is_active", "true", "false"),
    ]
    check("worker_change_log", expected, worker_extracts=EXTRACTS)


def test_transition_duration_is_measured_between_status_start_times(check):
    versions = [
        ("A", 3, "canceled"),
        ("A", 0, "Pending"),
        (" A", 1, "pending"),
        ("A", 3, None),
    ]
    versions += [
        ("A", 4, "pending"),
        ("A", 4.5, None),
        ("B", 0, "pending"),
        (None, 0, "x"),
    ]
    feed = changes(
        *[(key, day(1) + offset * MINUTE, {"status": s}) for key, offset, s in versions]
    )
    expected = [("pending", None, 2, 1, 1.75), (None, "pending", 1, 1, 1.0)]
    check("booking_status_transitions", expected, booking_changes=feed)


def test_arrival_lag_rounds_down_and_previous_change_lookup_spans_batches(check):
    hour_ago = day(9) - 3_600 * SECOND
    batch_2 = {"batch_no": 2}
    feed = [
        ("A", hour_ago - SECOND + TICK),
        ("A", day(6)),
        (None, hour_ago - SECOND),
        (None, hour_ago),
    ]
    feed += [
        (" A", day(6), batch_2),
        ("B", day(6) - SECOND, batch_2),
        ("A", None, {"batch_no": 3}),
    ]
    expected = [
        (1, 4, 259_200, 2, 0, 0, 1),
        (2, 2, 259_201, 2, 1, 1, 1),
        (3, 1, None, 0, 0, 0, 0),
    ]
    check("late_arrival_profile", expected, booking_changes=changes(*feed))


def test_most_frequent_channel_ignores_nulls_and_breaks_ties_by_code_point(check):
    rows = [
        COMPLETED | {"channel": "app", "price": 5},
        {"channel": "Web", "city": "ash"},
    ]
    rows += [{"status": "canceled", "price": 9, "city": None}, {"requested_at": day(3)}]
    check(
        "customer_lifetime_summary",
        [
            ("C1", "Birch", 4, 1, 1, 5, day(1), day(3), 2, "Web"),
            ("C2", None, 0, 0, 0, 0, None, None, 0, None),
        ],
        raw_bookings=bookings(
            *[row | {"customer_id": "C1"} for row in rows], COMPLETED
        ),
        raw_customers=[{"customer_id": "C1", "city": "Birch"}, ("C2",), (None,)],
    )


def test_cohort_is_assigned_from_first_booking_ordered_by_time_and_id(check):
    activity = [
        ("C1", 31, "web"),
        ("C1", 31, "app"),
        ("C1", 60, "app"),
        ("C2", 1, "web"),
    ]
    activity += [("C3", 32, None), (None, 1, "web")]
    rows = [
        {"customer_id": key, "requested_at": day(n), "channel": channel}
        for key, n, channel in activity
    ]
    expected = [
        (date_of_day(1), "web", 0, 2, 2, 3, 100.0),
        (date_of_day(1), "web", 2, 2, 1, 1, 50.0),
        (date_of_day(32), None, 0, 1, 1, 1, 100.0),
    ]
    check("customer_cohort_retention", expected, raw_bookings=bookings(*rows))


def test_rain_bands_start_at_one_and_ten_millimetres(check):
    rain = [(1, 0.99, day(2)), (1, 50.0, day(1)), (2, 1.0, None), (3, 10.0, None)]
    rain.append((4, math.nan, None))
    expected = [
        ("Ash", "dry", 1, 2, 1, 2.0, 50.0, 1.0),
        ("Ash", "light", 1, 3, 0, 3.0, 0.0, 1.5),
        ("Ash", "heavy", 1, 1, 0, 1.0, 0.0, 0.5),
        ("Ash", "unknown", 2, 3, 0, 1.5, 0.0, 0.75),
        ("Birch", "unknown", 1, 1, 0, 1.0, 0.0, None),
    ]
    check(
        "weather_impact_by_rain",
        expected,
        raw_bookings=bookings(
            *make_daily_bookings([1, 3, 1, 1, 2]),
            {"status": "canceled"},
            {"city": "Birch"},
        ),
        raw_weather=[
            ("Ash", date_of_day(n), None, None, mm, None, ts) for n, mm, ts in rain
        ],
    )


def test_empty_day_exactly_three_stddevs_below_mean_is_an_anomaly(check):
    rows = bookings(
        *make_daily_bookings([2, 3, 4, 0, 2]),
        *make_daily_bookings([2, 2, 9], city="Birch"),
    )
    check(
        "anomalies_calendar_days",
        [(date_of_day(4), "Ash", 0, 3.0, 1.0, -3.0, "drop")],
        raw_bookings=rows,
    )


def test_anomalies_are_detected_per_channel_and_metric(check):
    rows = make_daily_bookings([1, 2, 3, 0, 5], channel="app") + make_daily_bookings(
        [0, 1, 2, 4], status="canceled"
    )
    expected = [
        (date_of_day(5), "Ash", "app", "bookings_total", 5, 2.0, 1.0, 3.0),
        (date_of_day(4), "Ash", None, "bookings_canceled", 4, 1.0, 1.0, 3.0),
    ]
    check(
        "anomalies_by_channel",
        expected,
        raw_bookings=bookings(*rows, *make_daily_bookings([4, 3, 2])),
    )


def test_channel_contributions_sum_to_deviation_from_baseline(check):
    rows = make_daily_bookings([1, 1, 1, 4], channel="app") + make_daily_bookings(
        [0, 1, 2], channel="web"
    )
    rows += make_daily_bookings([0, 0, 0, 1])
    expected = [
        (date_of_day(4), "Ash", "app", 4, 1.0, 3.0, 3.0),
        (date_of_day(4), "Ash", "web", 0, 1.0, -1.0, 3.0),
        (date_of_day(4), "Ash", None, 1, 0.0, 1.0, 3.0),
    ]
    check("anomaly_channel_contributions", expected, raw_bookings=bookings(*rows))


def test_strict_upsert_validates_each_batch_against_state_after_applied_batches(check):
    first = [
        ("A", day(1)),
        ("A", day(3)),
        ("new", day(1)),
        ("new", day(2)),
        (None, day(1)),
    ]
    second = [
        ("new", day(1)),
        ("new", day(1)),
        ("new", None),
        ("A", day(2)),
        ("lost", day(1)),
    ]
    third = [
        ("new", day(2)),
        ("A", day(2)),
        ("A", day(2)),
        ("lost", day(1)),
        ("lost", day(1)),
    ]
    batches = enumerate([first, second, third])
    feed = [
        (*row, {"batch_no": batch_no}) for batch_no, rows in batches for row in rows
    ]
    expected = [
        (0, None, "applied", 0, 1, 5),
        (1, "new", "refused", 2, 0, 5),
        (2, None, "applied", 0, 2, 7),
    ]
    existing = [{"booking_id": key, "updated_at": day(2)} for key in ("A", None)]
    check(
        "upsert_strict", expected, raw_bookings=existing, booking_changes=changes(*feed)
    )


def test_strict_upsert_returns_no_rows_for_empty_input(check):
    check("upsert_strict", [])
