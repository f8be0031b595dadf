import shutil

import pytest
from pyspark.errors import PySparkException

from bookmart.jobs.rewrite import add_totals
from bookmart.scratch import CHECKPOINT_DIR_SETTING, materialize, workspace
from bookmart.sources.warehouse import (
    TableLayout,
    MissingTableError,
    IdempotencyToken,
    Warehouse,
    partition_by_period,
)
from tests.helpers import bag, day, create_df, settings


def test_new_session_discovers_tables_from_warehouse_root(spark, warehouse):
    warehouse.publish("numbers", spark.range(3))
    warehouse.append(
        "numbers", spark.range(3, 4), IdempotencyToken("feed", 5, note="remember")
    )
    reopened_warehouse = Warehouse(spark.newSession(), warehouse.root)
    assert reopened_warehouse.tables() == ["numbers"]
    assert bag(reopened_warehouse.read("numbers")) == bag(spark.range(4))
    assert reopened_warehouse.version("numbers").note("feed") == "remember"


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(MissingTableError, match="nothing"):
        warehouse.read("nothing")


def test_failed_write_is_not_visible_to_readers(spark, warehouse):
    warehouse.publish("numbers", spark.range(3))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS id"
    )
    with pytest.raises(PySparkException):
        warehouse.publish("numbers", failing_df)
    assert bag(warehouse.read("numbers")) == bag(spark.range(3))


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    warehouse.publish("numbers", spark.range(3))
    snapshot_df = warehouse.read("numbers")
    warehouse.publish("numbers", snapshot_df.selectExpr("id + 10 AS id"))
    assert bag(snapshot_df) == bag(spark.range(3))
    assert bag(warehouse.read("numbers")) == bag(spark.range(10, 13))


def test_rejects_commit_based_on_stale_version(spark, warehouse):
    warehouse.publish("numbers", spark.range(1))
    stale_version = warehouse.version("numbers")
    Warehouse(spark, warehouse.root).append("numbers", spark.range(1, 2))
    with pytest.raises(FileExistsError):
        warehouse.change(stale_version, spark.range(5, 6))
    assert bag(warehouse.read("numbers")) == bag(spark.range(2))


def test_idempotency_token_skips_same_and_earlier_positions(spark, warehouse):
    warehouse.create("numbers", spark.range(0).schema)
    for position in [1, 1, 0, 2]:
        warehouse.append(
            "numbers",
            spark.range(position, position + 1),
            IdempotencyToken("feed", position),
        )
    assert bag(warehouse.read("numbers")) == bag([(1,), (2,)])
    assert len(warehouse.version("numbers").paths) == 1


@pytest.mark.parametrize(
    "layout", [TableLayout("date", ["name"]), partition_by_period("date", "month")]
)
def test_partitioning_preserves_rows_and_column_order(spark, warehouse, layout):
    rows = [(day(1).date(), "a"), (None, "b"), (day(32).date(), "c")]
    dated_df = create_df(spark, "date date, name string", rows)
    warehouse.publish("dated", dated_df, layout)
    for appended_df in (dated_df, dated_df.limit(0)):
        warehouse.change(warehouse.version("dated"), appended_df)
    reopened_warehouse = Warehouse(spark, warehouse.root)
    assert bag(reopened_warehouse.read("dated")) == bag(rows * 2)
    for row in dated_df.select("*", layout.partition()).collect():
        assert bag(
            reopened_warehouse.read(
                "dated", reopened_warehouse.version("dated").folders(row[2:])
            )
        ) == {row[:2]: 2}


def test_first_write_repartitions_external_data_to_table_layout(
    spark, warehouse, tmp_path
):
    external_df = spark.range(6).selectExpr("id AS key", "1L AS n")
    external_df.write.parquet(f"{tmp_path}/given")
    warehouse.create(
        "sums", external_df.schema, [f"{tmp_path}/given"], TableLayout("key % 3")
    )
    add_totals(warehouse, "sums", external_df.where("key = 0"), ["key"])
    assert len(warehouse.version("sums").paths) == 3
    assert bag(warehouse.read("sums")) == bag(
        [(0, 2), *[(key, 1) for key in range(1, 6)]]
    )


def test_copied_warehouse_reads_only_its_own_files(spark, tmp_path):
    original_warehouse = Warehouse(spark, str(tmp_path / "original"))
    original_warehouse.publish("numbers", spark.range(3))
    original_warehouse.create(
        "borrower", spark.range(0).schema, original_warehouse.version("numbers").paths
    )
    copied_warehouse = Warehouse(
        spark, str(shutil.copytree(tmp_path / "original", tmp_path / "copy"))
    )
    assert bag(copied_warehouse.read("borrower")) == bag(spark.range(3))
    assert all(
        "/copy/" in file for file in copied_warehouse.read("borrower").inputFiles()
    )


def test_add_totals_rewrites_only_affected_partitions(spark, warehouse):
    totals_df = spark.range(8).selectExpr("nullif(id, 0) AS key", "1L AS n")
    warehouse.publish("sums", totals_df, TableLayout("key DIV 2"))
    version_before = warehouse.version("sums")
    increments_df = create_df(
        spark, "key long, n long", [(None, 4), (1, -1), (50, 2), (50, 1)]
    )
    add_totals(warehouse, "sums", increments_df, ["key"])
    expected = [(None, 5), *[(key, 1) for key in range(2, 8)], (50, 3)]
    assert bag(warehouse.read("sums")) == bag(expected)
    unchanged_paths = set(version_before.paths) & set(warehouse.version("sums").paths)
    assert sorted(unchanged_paths) == version_before.folders(["1", "2", "3"])


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark, tmp_path):
    (tmp_path / "someone else's").touch()
    session = spark.newSession()
    with settings(
        session, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        session.conf.set(CHECKPOINT_DIR_SETTING, str(tmp_path))
    with workspace(session) as checkpoint:
        assert all(
            tmp_path.as_uri() in path
            for path in checkpoint(session.range(3)).inputFiles()
        )
    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]
    assert all(
        tmp_path.as_uri() in path for path in materialize(session.range(3)).inputFiles()
    )


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, tmp_path):
    warehouse = Warehouse(spark.newSession(), str(tmp_path))
    warehouse.publish("zstd", warehouse.spark.range(3))
    warehouse.spark.conf.set("spark.sql.parquet.compression.codec", "snappy")
    warehouse.publish("snappy", warehouse.spark.range(3))
    for codec in ("zstd", "snappy"):
        assert {file.split(".")[-2] for file in warehouse.read(codec).inputFiles()} == {
            codec
        }
