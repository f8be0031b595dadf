"""Distribute the package to executors that do not have it installed."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

import bookmart
from bookmart.scratch import create_scratch_folder
from bookmart.sources.files import FileSystem

_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package sources to all current and future executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(bookmart.__file__).parent
    with _lock:
        # If the package is not a directory, it came from an archive that spark-submit already shipped.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_path = f"{create_scratch_folder(spark)}/bookmart-sources.zip"
        fs, hadoop_path = FileSystem(spark).locate(zip_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(zip_buffer.getvalue()))
        finally:
            stream.close()
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)
