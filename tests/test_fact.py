"""Test how many times a fact table build shuffles full booking rows."""

import pytest
from pyspark.sql.functions import expr

from bookmart.jobs.build import build_models
from bookmart.plans import marts
from bookmart.plans.registry import FACT_TABLE
from tests.helpers import bag, make_simple_bookings, shuffled_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_initial_build_shuffles_single_version_bookings_once(spark, warehouse):
    bookings = make_simple_bookings(spark, 2_000)
    warehouse.publish("raw_bookings", bookings.union(bookings.where("city = 'city 1'")))
    with shuffled_rows("price") as counts:
        build_models(warehouse, [FACT_TABLE])
    assert 2_000 <= sum(counts) < 2_200
    assert bag(warehouse.read(FACT_TABLE)) == bag(marts.fact_bookings(bookings))


def test_rebuild_shuffles_unchanged_bookings_once(spark, warehouse):
    bookings = make_simple_bookings(spark, 2_000)
    warehouse.publish("raw_bookings", bookings)
    build_models(warehouse, [FACT_TABLE])
    updated_bookings = bookings.withColumn("city", expr("nullif(city, 'city 1')"))
    warehouse.publish("raw_bookings", updated_bookings)
    with shuffled_rows("price") as counts:
        build_models(warehouse, [FACT_TABLE])
    assert 2_000 <= sum(counts) < 2_200
    assert bag(warehouse.read(FACT_TABLE)) == bag(marts.fact_bookings(updated_bookings))
