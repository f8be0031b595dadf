"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def literal_path(path: str) -> str:
    """Escape a path so that Spark readers do not interpret it as a glob pattern."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


class FileSystem:
    """Hadoop FileSystem wrapper that uses the session's storage config and credentials."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def locate(self, path: str):
        """Return the Hadoop `FileSystem` and `Path` objects for a path."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's direct children, excluding hidden ones Spark skips."""
        fs, hadoop_path = self.locate(folder)
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def listing(self, path: str) -> DataFrame:
        """List the `path`, `length` and `modified` time of each file Spark would read under a path."""
        files_df = self._spark.read.load(
            literal_path(path), "binaryFile", recursiveFileLookup=True
        )
        return files_df.selectExpr(
            "path", "length", "unix_micros(modificationTime) AS modified"
        )

    def has_arrived(self, path: str) -> bool:
        """Return whether the path is a file, or a folder with data files or a `_SUCCESS` marker."""
        return self.exists(path) and (
            self.exists(f"{path}/_SUCCESS") or len(self.listing(path).inputFiles()) > 0
        )

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or under a path, or 0 if there are none."""
        fs, hadoop_path = self.locate(path)
        return (
            fs.getContentSummary(hadoop_path).getLength()
            if fs.exists(hadoop_path)
            else 0
        )

    def fingerprint(self, path: str) -> str:
        """Hash the paths, sizes and modification times of the files, without reading their contents."""
        digest = "hex(zeroifnull(bit_xor(xxhash64(path, length, modified))))"
        return self.listing(path).selectExpr(digest).first()[0]

    def touch(self, path: str) -> None:
        """Create an empty file if it does not exist."""
        fs, hadoop_path = self.locate(path)
        fs.createNewFile(hadoop_path)

    def read_json(self, path: str):
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, path: str, content) -> None:
        """Atomically create a small JSON file using `create`."""

        def write_json(temp_path: str) -> None:
            fs, hadoop_path = self.locate(temp_path)
            stream = fs.create(hadoop_path, False)
            try:
                stream.write(bytearray(json.dumps(content).encode()))
            finally:
                stream.close()

        self.create(path, write_json)

    def create(self, path: str, write: Callable[[str], None]) -> None:
        """Atomically create a file or folder. Never overwrites an existing path.

        `write` receives a hidden temporary path next to the target, which is then renamed into place.
        """
        fs, hadoop_path = self.locate(path)
        temp_path = self._path(hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}")
        try:
            write(temp_path.toString())
            if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
                raise FileExistsError(path)
        finally:
            fs.delete(temp_path, True)

    def create_once(self, path: str, write: Callable[[str], None]) -> None:
        """Call `create` unless the path already exists, so that retries are idempotent."""
        if not self.exists(path):
            self.create(path, write)

    def supersede(
        self, path: str, write: Callable[[str], None], archive_dir: str
    ) -> None:
        """Like `create`, but move existing data to `archive_dir` once its replacement is written."""
        fs, hadoop_path = self.locate(path)

        def write_and_archive(temp_path: str) -> None:
            write(temp_path)
            if fs.exists(hadoop_path):
                archive_path = self._path(
                    f"{archive_dir}/{self.newest_number(archive_dir) + 1:08d}"
                )
                fs.mkdirs(archive_path.getParent())
                fs.rename(hadoop_path, archive_path)

        self.create(path, write_and_archive)

    def create_edition(self, folder: str, write: Callable[[str], None]) -> str:
        """Atomically create the next numbered version in `folder`, superseding earlier versions."""
        path = f"{folder}/{self.newest_number(folder) + 1:08d}"
        self.create(path, write)
        return path

    def newest_edition(self, folder: str) -> str:
        """Return the path of the latest version written by `create_edition`."""
        version = self.newest_number(folder)
        if not version:
            raise FileNotFoundError(f"Nothing has been published in {folder}")
        return f"{folder}/{version:08d}"

    def newest_number(self, folder: str) -> int:
        """Return the highest numeric file or folder name in `folder`, or 0 if there is none."""
        stems = (name.partition(".")[0] for name in self.names(folder))
        return max((int(stem) for stem in stems if stem.isdecimal()), default=0)
