"""Synthetic booking data with known effects for the models to learn, mixed with edge-case rows."""

from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np

from bookmart.schemas import CHANNELS, WORKER_TYPES
from tests.awkward import generate_edge_case_tables

DAILY_BOOKINGS = {"Ash": 45, "Birch": 25}
FETCHED_AT = datetime(2025, 7, 1)


def make_tables_with_known_effects() -> dict[str, list]:
    """Generate raw tables with known effects on demand, cancellation risk and job duration.

    Rain and Saturdays raise demand. Channel, wait time and rain raise cancellation risk.
    Price and worker type determine job duration.
    """
    rng = np.random.default_rng(3)
    tables = generate_edge_case_tables()
    bookings = tables["raw_bookings"][:250]
    weather = tables["raw_weather"][:30]
    workers = [
        {"worker_id": f"P{n}", "worker_type": WORKER_TYPES[n % 2]} for n in range(20)
    ]

    def make_booking(city: str, day_start: datetime, rain: float) -> dict:
        channel_index = rng.integers(3)
        worker_index = rng.integers(len(workers))
        wait_minutes = int(rng.integers(480))
        price = int(rng.integers(80, 400))
        cancel_odds = np.exp(
            -3 + 0.7 * channel_index + wait_minutes / 300 + 0.6 * (rain > 0)
        )
        duration_minutes = 0.8 * price + 60 * (worker_index % 2) + rng.normal(0, 20)
        outcome = (
            "canceled"
            if rng.random() < cancel_odds / (1 + cancel_odds)
            else "completed"
        )
        status = "pending" if rng.random() < 0.1 else outcome
        assigned_at = day_start + timedelta(hours=9, minutes=wait_minutes)
        completed_at = assigned_at + timedelta(minutes=duration_minutes)
        return {
            "booking_id": f"P{len(bookings)}",
            "customer_id": f"P{int(3_000 * rng.random() ** 2)}",
            "worker_id": f"P{worker_index}",
            "city": city,
            "channel": CHANNELS[channel_index],
            "status": status,
            "price": Decimal(price),
            "requested_at": day_start + timedelta(hours=9),
            "assigned_at": assigned_at,
            "completed_at": completed_at if status == "completed" else None,
        }

    for city, baseline in DAILY_BOOKINGS.items():
        for day_start in [datetime(2025, 1, 1) + timedelta(days=n) for n in range(181)]:
            rain = float(rng.choice([0, 0, 0, 4, 15]))
            max_temp = rng.uniform(15, 35)
            wind_speed = rng.uniform(5, 40)
            weather.append(
                (
                    city,
                    day_start.date(),
                    max_temp,
                    max_temp - 9,
                    rain,
                    wind_speed,
                    FETCHED_AT,
                )
            )
            mean_bookings = (
                baseline
                * (1.4 if rain else 1)
                * (1.5 if day_start.weekday() == 5 else 1)
            )
            for _ in range(rng.poisson(mean_bookings)):
                bookings.append(make_booking(city, day_start, rain))

    tables["raw_workers"] += workers
    return tables | {"raw_bookings": bookings, "raw_weather": weather}
