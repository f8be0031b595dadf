"""Crash recovery drill: inject failures around table commits and resume the ELT run."""

from collections.abc import Sequence
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import SparkSession

from bookmart.jobs.elt import RunResult, run_elt
from bookmart.sources.warehouse import TableVersion, Warehouse


class CrashPoint(NamedTuple):
    """A crash in the next write to `table`: after the commit if `published`, else just before."""

    table: str
    published: bool


DEFAULT_CRASH_POINTS = (
    CrashPoint("raw_bookings", published=True),
    CrashPoint("fact_bookings", published=False),
)


class SimulatedCrash(BaseException):
    """Simulates a killed process: retries do not catch it, and no further state is recorded."""


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that raises `SimulatedCrash` at the configured crash point."""

    def __init__(self, spark: SparkSession, root: str, crash_point: CrashPoint):
        super().__init__(spark, root)
        self._stop = crash_point

    def commit(self, version: TableVersion) -> None:
        should_crash = version.table == self._stop.table and bool(version.paths)
        if not should_crash or self._stop.published:
            super().commit(version)
        if should_crash:
            raise SimulatedCrash(self._stop)


def run_with_crashes(
    spark: SparkSession,
    root: str,
    delivery: str,
    crash_points: Sequence[CrashPoint] = DEFAULT_CRASH_POINTS,
) -> RunResult:
    """Run the ELT once per crash point, then to completion, resuming only from persisted state."""
    for crash_point in crash_points:
        with suppress(SimulatedCrash):
            run_elt(
                FaultInjectingWarehouse(spark, root, crash_point),
                delivery,
                retry_seconds=0,
            )
    return run_elt(Warehouse(spark, root), delivery, retry_seconds=0)
