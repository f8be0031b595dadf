"""Generate a delivery of synthetic data for running the pipeline end to end."""

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from bookmart.jobs.load import csv_paths, weather_path
from bookmart.plans.weather import fetch_window
from bookmart.sources import synthetic
from bookmart.sources.delivery import write_delivery
from bookmart.sources.files import FileSystem
from bookmart.sources.weather import write_responses


class Sizes(NamedTuple):
    customers: int = 500
    workers: int = 200
    bookings: int = 5_000


def generate_delivery(
    spark: SparkSession,
    folder: str,
    now: datetime,
    sizes: Sizes = Sizes(),
    seed: int = synthetic.SEED,
) -> None:
    """Write synthetic customers, workers, bookings and weather, skipping any that already exist.

    This allows real weather data to be fetched first and makes an interrupted job safe to rerun.
    """
    fs = FileSystem(spark)
    customers = synthetic.customers(spark, sizes.customers, now, seed=seed)
    workers = synthetic.workers(spark, sizes.workers, now, seed=seed)
    bookings = synthetic.bookings(customers, workers, sizes.bookings, now, seed)
    tables = {"customers": customers, "workers": workers, "bookings": bookings}
    for source, path in csv_paths(folder).items():
        fs.create_once(path, partial(write_delivery, tables[source]))
    responses = synthetic.weather_responses(
        spark, fetch_window(now.date()), now, seed=seed
    )
    fs.create_once(weather_path(folder), partial(write_responses, responses))
