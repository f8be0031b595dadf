"""Build the staging views, marts and reports in `plans.registry` from the raw tables."""

import logging
from collections.abc import Collection
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame

from bookmart.jobs.fact import refresh_fact, replace_fact
from bookmart.operators.union import union_all
from bookmart.plans.registry import BUILDABLE_MODELS, MODELS
from bookmart.scratch import workspace
from bookmart.session import submit
from bookmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class BuildError(RuntimeError):
    """One or more models failed to build. Models that do not depend on them were still built."""

    def __init__(self, failed: dict[str, Exception], skipped: list[str]):
        reasons = "; ".join(f"{name}: {error}" for name, error in failed.items())
        super().__init__(
            f"Could not build {reasons}. Skipped: {', '.join(skipped) or 'none'}"
        )
        self.failed = failed
        self.skipped = skipped


def build_models(
    warehouse: Warehouse,
    names: Collection[str] = tuple(MODELS),
    full_refresh: bool = False,
) -> None:
    """Build the named models concurrently, starting each once its dependencies have finished.

    Dependencies not in `names` are read as stored. Builds are idempotent, so an interrupted build
    is safe to rerun. `full_refresh` overwrites the fact table instead of merging into it, which
    is required after a schema change.
    """
    if unknown := set(names) - BUILDABLE_MODELS.keys():
        raise ValueError(f"There is no model named {', '.join(sorted(unknown))}")
    futures: dict[str, Future[bool]] = {}
    failed: dict[str, Exception] = {}

    def try_build(name: str) -> bool:
        if not all(
            futures[dep].result()
            for dep in BUILDABLE_MODELS[name].inputs
            if dep in futures
        ):
            log.warning("Skipped %s", name)
            return False
        try:
            _build_model(warehouse, name, full_refresh)
        except Exception as error:
            log.error("Could not build %s: %s", name, error)
            failed[name] = error
        return name not in failed

    with ThreadPoolExecutor(len(BUILDABLE_MODELS)) as pool:
        for name in BUILDABLE_MODELS:
            if name in names:
                futures[name] = submit(pool, warehouse.spark, try_build, name)
    if unbuilt := [name for name, future in futures.items() if not future.result()]:
        skipped = [name for name in unbuilt if name not in failed]
        raise BuildError(failed, skipped) from failed[unbuilt[0]]


def read_model(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a stored table, or a staging view over the current version of its raw table."""
    if name in MODELS and MODELS[name].kind == "view":
        return _plan_model(warehouse, name)
    return warehouse.read(name)


def register_views(warehouse: Warehouse) -> None:
    """Register every stored table and staging model as a view for use in `spark.sql`.

    The views reflect later writes made by this session.
    """
    names = warehouse.tables()
    for name, model in MODELS.items():
        if model.kind == "view" and set(model.inputs) <= set(names):
            names.append(name)
    for name in names:
        _register_view(warehouse, name)


def model_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the kind and row count of each model."""
    return union_all(
        read_model(warehouse, name).selectExpr(
            f"'{name}' AS model_name",
            f"'{model.kind}' AS kind",
            "count(*) AS row_count",
        )
        for name, model in MODELS.items()
    )


def _build_model(warehouse: Warehouse, name: str, full_refresh: bool) -> None:
    match BUILDABLE_MODELS[name].kind:
        case "view":
            _register_view(warehouse, name)
        case "table":
            warehouse.publish(name, _plan_model(warehouse, name))
        case "incremental":
            model = BUILDABLE_MODELS[name]
            write = replace_fact if full_refresh else refresh_fact
            with workspace(warehouse.spark) as store:
                staging_dfs = [
                    _plan_model(warehouse, view, store=store) for view in model.inputs
                ]
                write(warehouse, model.plan(*staging_dfs))
    log.info("Built %s", name)


def _register_view(warehouse: Warehouse, name: str) -> None:
    is_view = name in MODELS and MODELS[name].kind == "view"
    tables = MODELS[name].inputs if is_view else [name]
    warehouse.expose(name, tables, partial(read_model, name=name))


def _plan_model(warehouse: Warehouse, name: str, **options) -> DataFrame:
    model = BUILDABLE_MODELS[name]
    return model.plan(
        *[read_model(warehouse, source) for source in model.inputs], **options
    )
