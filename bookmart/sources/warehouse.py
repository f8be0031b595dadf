"""Versioned Parquet tables with atomic commits.

Plain Parquet cannot be overwritten safely while it is being read. Each change is therefore written
to a new directory, then committed with a numbered manifest that lists every partition's path:

    <root>/<table>/write=<id>/<column>=<partition>/part-....parquet
    <root>/<table>/_versions/00000007.json

A failed write is never committed, so readers never see it. A commit replaces whole partitions and
carries the others forward. Data files are never modified or deleted. Each table expects one writer
at a time; a conflicting commit fails instead of overwriting the concurrent change.
"""

import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from threading import Lock
from typing import NamedTuple, Self
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType

from bookmart.functions.names import quoted
from bookmart.sources.files import FileSystem, literal_path
from bookmart.sources.frames import empty_frame

PARTITION_COLUMN = "partition_key"

_WRITE_ID_COLUMN = "write"
_APPENDED = "appended"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_PATH_PATTERN = re.compile(rf"/{_WRITE_ID_COLUMN}=\w+/[^/=]+=([^/]*)$")

# Replaced files are never deleted, so use zstd to save storage unless the session sets a codec.
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_CODEC = "zstd"


class MissingTableError(LookupError):
    """Raised when a job requires a table that does not exist yet."""


class IdempotencyToken(NamedTuple):
    """Identifies an input, or an offset in one. Committed with a write so it is applied only once.

    `note` holds optional job metadata to store in the same commit.
    """

    source: str
    position: int = 0
    note: str | None = None


class TableLayout(NamedTuple):
    """Partitioning and clustering of a table, which let reads and updates skip most of its data.

    `partition_by` is a column or SQL expression, with one directory per value. Without it, the
    table is a single partition. Rows are range-partitioned into files and sorted by `cluster_by`;
    only clustering requires a shuffle.
    """

    partition_by: str | None = None
    cluster_by: Sequence[str] = ()

    def partition(self) -> Column:
        """Return each row's partition value, aliased as `PARTITION_COLUMN`."""
        value_sql = f"nullif(string({self.partition_by or 'NULL'}), '')"
        return expr(f"coalesce({value_sql}, '{_NULL_PARTITION}') AS {PARTITION_COLUMN}")


def partition_by_period(column: str, period: str) -> TableLayout:
    """Return a layout partitioned by the week, month or year of a date or timestamp column."""
    return TableLayout(f"trunc(to_date({quoted(column)}), '{period}')")


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table's metadata. Version 0 means the table does not exist yet."""

    table: str
    number: int = 0
    schema: StructType | None = None
    layout: TableLayout = TableLayout()
    paths: Sequence[str] = ()
    receipts: Mapping[str, IdempotencyToken] = field(default_factory=dict)

    def has(self, receipt: IdempotencyToken | None) -> bool:
        """Return True if the token's position, or a later one from its source, is committed."""
        committed = self.receipts.get(receipt.source) if receipt else None
        return committed is not None and committed.position >= receipt.position

    def note(self, source: str) -> str | None:
        return self.receipts[source].note if source in self.receipts else None

    def with_receipt(self, receipt: IdempotencyToken | None) -> Self:
        new_tokens = {receipt.source: receipt} if receipt else {}
        return replace(self, receipts={**self.receipts, **new_tokens})

    def folders(self, partitions: Collection[str]) -> list[str]:
        """Prune the paths to the given partitions. External paths may hold any, so are retained."""
        path_matches = [
            (path, _PARTITION_PATH_PATTERN.search(path)) for path in self.paths
        ]
        return [
            path
            for path, match in path_matches
            if not match or unquote(match[1]) in partitions
        ]


class _View(NamedTuple):
    folders: Collection[str]
    plan: Callable[["Warehouse"], DataFrame]


_views: WeakKeyDictionary[SparkSession, dict[str, _View]] = WeakKeyDictionary()


class Warehouse:
    """The tables under one root directory. A new session can discover them without a metastore."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystem(spark)
        self.root = self.files.qualified(root)
        self._newest: dict[str, TableVersion] = {}
        self._scans: dict[str, tuple[TableVersion, DataFrame]] = {}
        self._listing = Lock()

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def tables(self) -> list[str]:
        return [name for name in self.files.names(self.root) if self.exists(name)]

    def exists(self, table: str) -> bool:
        return self.version(table).number > 0

    def version(self, table: str) -> TableVersion:
        """Return the latest committed version of a table."""
        cached = self._newest.get(table) or TableVersion(table)
        number = cached.number or self.files.newest_number(
            self.path(table, "_versions")
        )
        while self.files.exists(self._version_path(table, number + 1)):
            number += 1
        if number != cached.number:
            manifest = self.files.read_json(self._version_path(table, number))
            cached = self._newest[table] = TableVersion(
                table,
                number,
                StructType.fromJson(manifest["schema"]),
                TableLayout(**manifest["layout"]),
                [
                    path if ":/" in path else self.path(path)
                    for path in manifest["paths"]
                ],
                {
                    token.source: token
                    for token in map(IdempotencyToken._make, manifest["receipts"])
                },
            )
        return cached

    def require(self, table: str) -> TableVersion:
        """Return the latest version, or raise `MissingTableError` if the table does not exist."""
        version = self.version(table)
        if not version.number:
            raise MissingTableError(f"Table {table} does not exist under {self.root}")
        return version

    def read(
        self, table: str | TableVersion, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a snapshot of a table, or of some of its directories. Later commits are not visible.

        Listing many files is slow, so readers of the same version share a cached file listing.
        """
        version = self.require(table) if isinstance(table, str) else table
        if folders is not None and folders != version.paths:
            return self._scan(version, folders)
        with self._listing:
            cached_version, df = self._scans.get(version.table, (None, None))
            if cached_version != version:
                df = self._scan(version, version.paths)
                self._scans[version.table] = version, df
            return df

    def expose(
        self,
        name: str,
        tables: Collection[str],
        build_view: Callable[[Self], DataFrame],
    ) -> None:
        """Register a temp view that is refreshed whenever this session commits to its tables."""
        _views.setdefault(self.spark, {})[name] = _View(
            set(map(self.path, tables)), build_view
        )
        build_view(self).createOrReplaceTempView(name)

    def create(
        self,
        table: str,
        schema: StructType,
        paths: Sequence[str] = (),
        layout: TableLayout = TableLayout(),
    ) -> None:
        """Create a table if it does not exist.

        It starts empty or references the Parquet data at `paths`, which is not copied and must not
        change. The first update then rewrites those rows in the table's layout.
        """
        if not self.exists(table):
            self.commit(
                TableVersion(
                    table, 0, schema, layout, list(map(self.files.qualified, paths))
                )
            )

    def publish(
        self,
        table: str,
        rows: DataFrame,
        layout: TableLayout = TableLayout(),
        receipt: IdempotencyToken | None = None,
    ) -> None:
        """Create or overwrite the table."""
        base_version = replace(self.version(table), schema=rows.schema, layout=layout)
        self.change(base_version, rows, base_version.paths, receipt)

    def change(
        self,
        base_version: TableVersion,
        rows: DataFrame,
        replaced_paths: Collection[str] = (),
        receipt: IdempotencyToken | None = None,
    ) -> None:
        """Commit `rows` in place of `replaced_paths`, unless the token is already committed."""
        if not base_version.has(receipt):
            paths = [
                *sorted(set(base_version.paths).difference(replaced_paths)),
                *self._write(base_version, rows),
            ]
            self.commit(replace(base_version, paths=paths).with_receipt(receipt))

    def append(
        self, table: str, rows: DataFrame, receipt: IdempotencyToken | None = None
    ) -> None:
        """Append rows to an unpartitioned table. All appends share one parent directory."""
        base_version = self.require(table)
        if base_version.layout.partition_by:
            raise ValueError(
                f"Table {table} has partitions, and takes new rows by a merge"
            )
        if not base_version.has(receipt):
            prefix = self.path(table, f"{_APPENDED}=")
            other_paths = [
                path for path in base_version.paths if not path.startswith(prefix)
            ]
            (append_dir,) = set(base_version.paths).difference(other_paths) or [
                f"{prefix}{base_version.number}"
            ]
            batch_name = (
                f"{receipt.source}-{receipt.position:08d}"
                if receipt
                else uuid.uuid4().hex
            )
            rows = rows.selectExpr(*map(quoted, base_version.schema.names))
            self.files.create_once(f"{append_dir}/{batch_name}", rows.write.parquet)
            self.commit(
                replace(base_version, paths=[*other_paths, append_dir]).with_receipt(
                    receipt
                )
            )

    def keep(self, folder: str, rows: DataFrame, **write_options) -> DataFrame:
        """Write rows to a warehouse directory, unless an earlier attempt did, and read them back."""
        self.files.create_once(
            self.path(folder), rows.write.options(**write_options).parquet
        )
        return self.spark.read.schema(rows.schema).parquet(
            literal_path(self.path(folder))
        )

    def commit(self, draft: TableVersion) -> None:
        """Commit a draft as version `draft.number + 1`. Fails if that version already exists."""
        version = replace(
            draft, number=draft.number + 1, schema=draft.schema.toNullable()
        )
        manifest = {
            "schema": version.schema.jsonValue(),
            "layout": version.layout._asdict(),
            "paths": [path.removeprefix(f"{self.root}/") for path in version.paths],
            "receipts": list(version.receipts.values()),
        }
        self.files.create_json(
            self._version_path(version.table, version.number), manifest
        )
        self._newest[version.table] = version
        for name, view in dict(_views.get(self.spark, {})).items():
            if self.path(version.table) in view.folders:
                view.plan(self).createOrReplaceTempView(name)

    def _write(self, base_version: TableVersion, rows: DataFrame) -> list[str]:
        """Write rows in the table's layout and return the paths of the written partitions."""
        write_dir = self.path(
            base_version.table, f"{_WRITE_ID_COLUMN}={uuid.uuid4().hex}"
        )
        rows = rows.selectExpr(*map(quoted, base_version.schema.names))
        partition_by, cluster_by = base_version.layout
        if partition_by and partition_by not in rows.columns:
            rows, partition_by = (
                rows.select("*", base_version.layout.partition()),
                PARTITION_COLUMN,
            )
        if cluster_by:
            sort_cols = [name for name in (partition_by, *cluster_by) if name]
            rows = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        codec = self.spark.conf.get(_CODEC_SETTING, _CODEC)
        rows.write.parquet(write_dir, partitionBy=partition_by, compression=codec)
        if not partition_by:
            return [write_dir]
        return [f"{write_dir}/{name}" for name in self.files.names(write_dir)]

    def _scan(self, version: TableVersion, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, version.schema)
        reader = self.spark.read.schema(version.schema).option(
            "recursiveFileLookup", True
        )
        if version.layout.partition_by in version.schema.names:
            read_schema = StructType(
                [*version.schema, StructField(_WRITE_ID_COLUMN, StringType())]
            )
            reader = self.spark.read.schema(read_schema).option(
                "basePath", self.path(version.table)
            )
        df = reader.parquet(*map(literal_path, folders))
        return df.selectExpr(*map(quoted, version.schema.names))

    def _version_path(self, table: str, number: int) -> str:
        return self.path(table, "_versions", f"{number:08d}.json")
