"""SparkSession setup for the CLI and helpers for running concurrent jobs in one session."""

import re
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import Executor, Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    STATE_STORE_SETTING: ROCKSDB_STATE_STORE_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    # Listing a few hundred partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # A single micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every `Column` call can cost more than a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset under spark-submit.

    The library also works with an externally created session. It preserves that session's config
    and requires only adaptive query execution (enabled by default) to handle skewed join keys.
    """
    builder = SparkSession.builder.appName("bookmart").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of `spark` plus `overrides`, leaving `spark` unchanged."""
    new_session = spark.newSession()
    conf_diff = dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
    # A builder can leave Spark core configs, such as the checkpoint directory, in a running session.
    new_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    for key, value in {**conf_diff, **overrides}.items():
        new_session.conf.set(key, value)
    return new_session


def cap_size_setting(spark: SparkSession, key: str, max_bytes: int) -> dict[str, str]:
    """Return a config override that caps a byte-size setting, such as "128m", at `max_bytes`."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", spark.conf.get(key).lower()).groups()
    return {key: str(min(max_bytes, int(number) * 1024 ** "bkmgtp".index(unit or "b")))}


def transfer_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a DataFrame to `spark`. File splits still follow the original session's config."""
    view_name = f"rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def submit[T](
    pool: Executor, spark: SparkSession, func: Callable[..., T], *args
) -> Future[T]:
    """Run `func` in the pool under the caller's job group and tags, so it can be canceled."""
    return pool.submit(inheritable_thread_target(spark)(func), *args)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently and raise if any of them fails."""
    with ThreadPoolExecutor(len(actions)) as pool:
        for future in [submit(pool, spark, action) for action in actions]:
            future.result()
