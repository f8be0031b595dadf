"""Fault injection helpers that simulate worker loss in a local Spark session."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from tests.comparing import assert_same_rows


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Repeatedly report the only worker as lost to the scheduler, discarding all shuffle output.

    Each job is disrupted at most once so that Spark never exhausts its retries.
    """
    context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    host = context.env().blockManager().blockManagerId().host()

    def inject_failures() -> set[int]:
        disrupted_jobs = set()
        while not stop_event.wait(0.02):
            active_jobs = set(context.statusTracker().getActiveJobIds())
            if active_jobs and active_jobs.isdisjoint(disrupted_jobs):
                context.dagScheduler().workerRemoved("worker", host, "Lost for a test")
                disrupted_jobs |= active_jobs
        return disrupted_jobs

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result(), "No job was hit"


def assert_recovers_from_failures(
    query: Callable[[SparkSession, str], DataFrame], spark: SparkSession, data_dir: str
) -> None:
    with losing_shuffle_output(spark):
        recovered = query(spark, data_dir).toArrow()
    assert_same_rows(recovered, query(spark, data_dir).toArrow())
