from random import Random

import pytest

from bookmart.jobs import upsert as upsert_job
from bookmart.jobs.upsert import (
    AmbiguousMergeError,
    MergeCounts,
    upsert,
    upsert_backlog,
)
from bookmart.operators.merge import (
    ADDED_IN_BATCH,
    REPLACED_IN_BATCH,
    backlog_row_history,
)
from bookmart.sources.warehouse import TableLayout, IdempotencyToken
from tests.helpers import bag, day, create_df, settings, shuffled_rows

TABLE_SCHEMA = "id string, `the value` int, extra string, updated_at timestamp_ntz"
BATCH_SCHEMA = "id string, `the value` int, updated_at timestamp_ntz"
STORED_ROWS = [
    ("newer", 1, "x", day(1)),
    ("older", 1, "x", day(5)),
    ("equal", 1, "x", day(1)),
    ("undated", 1, "x", None),
    ("twice", 1, "x", day(1)),
    ("twice", 1, "y", day(9)),
    ("absent", 1, "x", day(1)),
    (None, 1, "x", day(1)),
]


@pytest.fixture
def merged(spark, warehouse):
    """Seed a table with `STORED_ROWS` and return a function that upserts rows into it.

    The function returns the merge counts and the rows inserted or changed since seeding.
    """
    warehouse.publish("things", create_df(spark, TABLE_SCHEMA, STORED_ROWS))

    def run_upsert(rows, schema=BATCH_SCHEMA, keys=("id",), **options):
        counts = upsert(
            warehouse, "things", create_df(spark, schema, rows), keys, **options
        )
        return counts, bag(warehouse.read("things")) - bag(STORED_ROWS)

    return run_upsert


def test_updates_only_when_source_version_is_equal_or_newer(merged, warehouse):
    key_versions = [
        ("newer", day(2)),
        ("older", day(4)),
        ("equal", day(1)),
        ("undated", day(9)),
    ]
    key_versions += [
        ("twice", day(5)),
        ("absent", None),
        ("new", day(1)),
        (None, day(1)),
    ]
    counts, changed_rows = merged([(key, 2, version) for key, version in key_versions])
    assert counts == MergeCounts(inserted=2, updated=3)
    assert changed_rows == bag(
        [
            ("newer", 2, "x", day(2)),
            ("equal", 2, "x", day(1)),
            ("twice", 2, "x", day(5)),
            ("new", 2, None, day(1)),
            (None, 2, None, day(1)),
        ]
    )
    assert warehouse.read("things").count() == len(STORED_ROWS) + 2


@pytest.mark.parametrize(("keep_repeats", "values"), [(False, [3]), (True, [2, 3, 3])])
def test_deduplicates_new_keys_unless_keep_repeats_is_set(merged, keep_repeats, values):
    _, changed_rows = merged(
        [("new", value, day(1)) for value in [2, 3, 3]], keep_repeats=keep_repeats
    )
    assert changed_rows == bag(("new", value, None, day(1)) for value in values)


def test_always_updates_matched_rows_without_version_column(merged):
    _, changed_rows = merged([("older", None, day(1))], version=None)
    assert changed_rows == bag([("older", None, "x", day(1))])
    _, changed_rows = merged([("undated", 7)], "id string, `the value` int")
    assert ("undated", 7, "x", None) in changed_rows


def test_batch_with_only_key_columns_is_insert_only(merged):
    counts, changed_rows = merged([("newer",), ("new",), ("new",)], "id string")
    assert (counts, changed_rows) == (
        MergeCounts(inserted=1),
        bag([("new", None, None, None)]),
    )


def test_resolves_columns_by_case_insensitive_name_and_casts_values(merged):
    schema = "UPDATED_AT string, Id string, `The Value` long"
    _, changed_rows = merged([("2025-01-02 00:00:00", "newer", 2)], schema, keys=["ID"])
    assert changed_rows == bag([("newer", 2, "x", day(2))])


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        ("id string, colour string", "no column named colour"),
        ("extra string", "lacks the key id"),
    ],
)
def test_rejects_batch_with_incompatible_schema(merged, schema, complaint):
    with pytest.raises(ValueError, match=complaint):
        merged([], schema)


def test_empty_or_stale_batch_is_noop(merged, warehouse):
    version_before = warehouse.version("things")
    assert upsert(warehouse, "things", None, ["id"]) == MergeCounts()
    assert merged([])[0] == merged([("older", 2, day(1))])[0] == MergeCounts()
    assert warehouse.version("things") == version_before


def test_strict_upsert_rejects_ambiguous_updates(merged):
    with pytest.raises(AmbiguousMergeError, match="newer"):
        merged([("newer", 2, day(2)), ("newer", 3, day(3))], strict=True)
    counts, _ = merged([("older", 2, day(2)), ("older", 3, day(6))], strict=True)
    assert counts == MergeCounts(updated=1)


def test_idempotency_token_prevents_reinserting_null_keys(merged):
    first_result = merged([(None, 2, day(1))], receipt=IdempotencyToken("delivery"))
    assert merged([(None, 2, day(1))], receipt=IdempotencyToken("delivery")) == (
        MergeCounts(),
        first_result[1],
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("broadcast_bytes", [0, upsert_job.BROADCAST_BYTES])
def test_rewrites_only_affected_partitions(
    spark, warehouse, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(upsert_job, "BROADCAST_BYTES", broadcast_bytes)
    target_df = spark.range(50).selectExpr("id", "id AS place", "5 AS updated_at")
    warehouse.publish("things", target_df, TableLayout("place DIV 10"))
    version_before = warehouse.version("things")
    batch_df = create_df(
        spark, target_df.schema, [(1, 25, 6), (15, 35, 4), (99, 45, 1)]
    )
    assert upsert(warehouse, "things", batch_df, ["id"]) == MergeCounts(
        inserted=1, updated=1
    )
    version_after = warehouse.version("things")
    assert sorted(
        set(version_before.paths) & set(version_after.paths)
    ) == version_before.folders(["1", "3"])
    assert bag(warehouse.read(version_after)) == bag(
        target_df.where("id != 1").union(batch_df.where("id != 15"))
    )


def test_table_version_lists_one_path_per_partition_regardless_of_file_count(
    spark, warehouse
):
    target_df = spark.range(60).selectExpr("id", "5 AS updated_at")
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        warehouse.publish("things", target_df, TableLayout("id % 2"))
        for key in (1, 2, 77):
            upsert(
                warehouse,
                "things",
                create_df(spark, target_df.schema, [(key, 6)]),
                ["id"],
            )
    assert len(warehouse.read("things").inputFiles()) == 31
    assert len(warehouse.version("things").paths) == 2


def reference_upsert(target_rows: list[tuple], batch_rows: list[tuple]) -> list[tuple]:
    """Compute the expected upsert result in plain Python.

    Rows are (key, version, number). The highest number breaks version ties within the batch.
    """
    sorted_rows = sorted(batch_rows, key=lambda row: (row[1] or 0, row[2]))
    latest_by_key = {row[0]: row for row in sorted_rows if row[0] is not None}

    def apply_update(row: tuple) -> tuple:
        source_row = latest_by_key.get(row[0])
        return (
            source_row
            if source_row and source_row[1] and row[1] and source_row[1] >= row[1]
            else row
        )

    existing_keys = {row[0] for row in target_rows}
    inserted_rows = [
        row for key, row in latest_by_key.items() if key not in existing_keys
    ]
    return [
        *map(apply_update, target_rows),
        *inserted_rows,
        *[row for row in batch_rows if row[0] is None],
    ]


@pytest.mark.usefixtures("many_tasks")
def test_backlog_upsert_matches_sequential_batch_upserts(spark, warehouse, monkeypatch):
    monkeypatch.setattr(upsert_job, "BROADCAST_BYTES", 0)
    choice = Random(1).choice

    def make_random_row(number: int, num_keys: int) -> tuple:
        key = choice([0, choice([None, *range(num_keys)]), choice(range(num_keys))])
        return key, choice([None, 1, 2, 3]), number

    schema = "key int, updated_at int, number int"
    expected = [make_random_row(number, num_keys=40) for number in range(90)]
    batches = [
        [make_random_row(100 * b + n, num_keys=90) for n in range(100)]
        for b in [3, 1, 2]
    ]
    for table in ["at_once", "one_by_one"]:
        warehouse.publish(table, create_df(spark, schema, expected))

    backlog_rows = [
        (*row, batch_id, row[2])
        for batch_id, batch in enumerate(batches)
        for row in batch
    ]
    backlog_df = create_df(spark, f"{schema}, batch int, change int", backlog_rows)
    target_df = warehouse.read("at_once")
    history_df = backlog_row_history(
        target_df, backlog_df, ["key"], "updated_at", "batch", ["change"]
    )
    for batch_id, batch in enumerate(batches):
        expected = reference_upsert(expected, batch)
        upsert(warehouse, "one_by_one", create_df(spark, schema, batch), ["key"])
        snapshot_df = history_df.where(
            f"({ADDED_IN_BATCH} > {batch_id} OR {REPLACED_IN_BATCH} <= {batch_id}) IS NOT TRUE"
        )
        assert bag(snapshot_df.select(*target_df.columns)) == bag(set(expected))
    upsert_backlog(
        warehouse, "at_once", backlog_df, ["key"], batch="batch", sequence=["change"]
    )
    assert bag(warehouse.read("one_by_one")) == bag(expected)
    assert bag(warehouse.read("at_once")) == bag(expected)


@pytest.mark.usefixtures("many_tasks")
def test_large_merge_shuffles_only_rows_matching_batch_keys(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(upsert_job, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(upsert_job, "SIEVE_BYTES", 0)
    schema = "key int, updated_at int, number int"
    target_rows = [(n % 2_990 or None, 2, n) for n in range(3_000)]
    batch_rows = [(key, 1 + n % 3, -n) for n, key in enumerate([None, *range(-5, 25)])]
    warehouse.publish("things", create_df(spark, schema, target_rows))
    with shuffled_rows("key") as shuffle_counts:
        upsert(warehouse, "things", create_df(spark, schema, batch_rows), ["key"])
    assert 0 < sum(shuffle_counts) < 500
    assert bag(warehouse.read("things")) == bag(
        reference_upsert(target_rows, batch_rows)
    )
