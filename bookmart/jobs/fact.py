"""Write the booking fact table, partitioned by date and clustered by city for data skipping."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bookmart.functions.names import quoted
from bookmart.jobs.upsert import upsert
from bookmart.operators.joins import semi_join, unmatched
from bookmart.operators.sieve import BloomFilter
from bookmart.plans.registry import FACT_TABLE
from bookmart.scratch import workspace
from bookmart.sources.warehouse import TableLayout, Warehouse

# booking_id is the last clustering column so that a skewed city-day can be split across files.
LAYOUT = TableLayout(partition_by="requested_date", cluster_by=("city", "booking_id"))

_MERGE_KEYS = ["booking_id"]


def replace_fact(warehouse: Warehouse, rows: DataFrame) -> None:
    warehouse.publish(FACT_TABLE, rows, LAYOUT)


def merge_fact(warehouse: Warehouse, rows: DataFrame) -> None:
    """Create the fact table or upsert into it, overwriting matches even with older versions.

    No rows are deleted. A null ID never matches, so its row is inserted again on every merge.
    """
    if not warehouse.exists(FACT_TABLE):
        replace_fact(warehouse, rows)
        return
    with workspace(warehouse.spark) as store:
        upsert(warehouse, FACT_TABLE, store(rows), _MERGE_KEYS, version=None)


def refresh_fact(warehouse: Warehouse, rows: DataFrame) -> None:
    """Upsert the full staging dataset like `merge_fact`, but with null-safe ID matching.

    Changes are detected using only IDs and row hashes. Only date partitions that hold the old or
    new version of a changed booking are rewritten, and their unchanged rows are shuffled just
    once, to apply the table layout.
    """
    if not warehouse.exists(FACT_TABLE):
        replace_fact(warehouse, rows)
        return
    base = warehouse.require(FACT_TABLE)
    target_df = warehouse.read(base)
    # xxhash64 skips nulls, so add null flags to detect a value moving to an adjacent column.
    hash_inputs = ", ".join(
        f"{name}, isnull({name})" for name in map(quoted, target_df.columns)
    )
    row_hash = expr(f"xxhash64({hash_inputs}) AS _digest")
    target_hashes = target_df.select(*_MERGE_KEYS, row_hash).toDF(
        "_known_id", "_known_digest"
    )
    is_unchanged = expr("_digest = _known_digest AND booking_id <=> _known_id")
    with workspace(warehouse.spark) as store:
        changed_ids = store(
            rows.select(*_MERGE_KEYS, row_hash)
            .join(target_hashes, is_unchanged, "anti")
            .select(*_MERGE_KEYS)
        )
        bloom_filter = BloomFilter.of(changed_ids, _MERGE_KEYS, store)

        def filter_changed(df: DataFrame) -> DataFrame:
            return semi_join(
                bloom_filter.split(df)[0], changed_ids, _MERGE_KEYS, match_nulls=True
            )

        changed_df = store(filter_changed(rows))
        affected_df = filter_changed(target_df).unionByName(changed_df)
        if dates := affected_df.select(base.layout.partition()).distinct().collect():
            partition_dirs = base.folders({name for (name,) in dates})
            candidates_df, unaffected_df = bloom_filter.split(
                warehouse.read(base, partition_dirs)
            )
            unchanged_df = unaffected_df.unionByName(
                unmatched(candidates_df, changed_ids, _MERGE_KEYS, match_nulls=True)
            )
            warehouse.change(base, unchanged_df.unionByName(changed_df), partition_dirs)
