"""End-to-end ELT pipeline: load a delivery, snapshot worker history, build and test the models.

The run ID is a fingerprint of the delivery's files. Each completed step checkpoints its result
under `<warehouse>/_runs/<run_id>/`, so a rerun from any session resumes where the run stopped.
An interrupted step is safe to repeat because every table tracks the inputs it has processed.
If the weather data is missing, the CSV files are still loaded and a later run finishes the rest.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from bookmart.jobs import load
from bookmart.jobs.build import build_models
from bookmart.jobs.data_tests import Outcome, all_passed, run_data_tests
from bookmart.jobs.snapshot import snapshot_workers
from bookmart.sources.warehouse import Warehouse

# Retry counts for failed steps, and the delay before retrying a load.
LOAD_RETRIES = 2
MODEL_RETRIES = 1
LOAD_RETRY_SECONDS = 60

log = logging.getLogger(__name__)


class StepError(RuntimeError):
    """A `step` exhausted its retries. Subsequent steps were not started."""

    def __init__(self, step: str, attempts: int, error: Exception):
        super().__init__(f"Step {step} failed {attempts} times: {error}")
        self.step = step


@dataclass(frozen=True)
class RunResult:
    """Load reports and test results. Failing tests fail the run, but the models stay published."""

    loads: list[load.LoadReport]
    tests: list[Outcome]

    @property
    def passed(self) -> bool:
        return all_passed(self.tests)


def run_elt(
    warehouse: Warehouse,
    delivery: str,
    retry_seconds: float = LOAD_RETRY_SECONDS,
    multi_line: bool = False,
) -> RunResult:
    """Run or resume the pipeline for a delivery folder. See `load_csv` for `multi_line`."""
    csvs = load.csv_paths(delivery)
    weather = load.weather_path(delivery)
    load.require_inputs(warehouse, csvs.values())
    run_id = f"run-{warehouse.files.fingerprint(delivery)}"

    def run_step(name: str, func: Callable, retries: int, delay: float = 0):
        checkpoint_path = warehouse.path("_runs", run_id, f"{name}.json")
        if warehouse.files.exists(checkpoint_path):
            log.info("Step %s finished earlier", name)
        else:
            warehouse.files.create_json(
                checkpoint_path, _run_with_retries(name, func, retries, delay)
            )
        return warehouse.files.read_json(checkpoint_path)

    retry_args = (LOAD_RETRIES, retry_seconds)
    loads = run_step(
        "load_csv", lambda: load.load_csvs(warehouse, csvs, multi_line), *retry_args
    )
    loads.append(
        run_step(
            "load_weather", lambda: load.load_weather(warehouse, weather), *retry_args
        )
    )
    run_step("snapshot", lambda: snapshot_workers(warehouse), MODEL_RETRIES)
    run_step("build", lambda: build_models(warehouse), MODEL_RETRIES)
    tests = run_step("test", lambda: run_data_tests(warehouse), MODEL_RETRIES)
    result = RunResult(
        list(map(load.LoadReport._make, loads)), list(map(Outcome._make, tests))
    )
    if not result.passed:
        log.warning(
            "The run failed its data tests. See %s", warehouse.path("_runs", run_id)
        )
    return result


def _run_with_retries[T](
    name: str, func: Callable[[], T], retries: int, delay: float
) -> T:
    for _ in range(retries):
        try:
            return func()
        except Exception as error:
            log.warning(
                "Step %s failed and is tried again in %s s: %s", name, delay, error
            )
            time.sleep(delay)
    try:
        return func()
    except Exception as error:
        raise StepError(name, retries + 1, error) from error
