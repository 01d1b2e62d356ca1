"""Session setup for operators that run in the executors' Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import forecourt
from forecourt.sources.files import create_file, qualify_path
from forecourt.sources.scratch import create_application_folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Buffers grow by doubling, so leave headroom below 8 MiB for the last row of a batch.
BATCH_BYTES = 6 << 20

_ARCHIVE_NAME = "forecourt-workers.zip"
_ship_lock = threading.Lock()


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def _ship_library(spark: SparkSession) -> None:
    """Distribute the package source to the executors via shared storage, once per application.

    This is a no-op if the package was submitted as an archive, as the executors already have it.
    """
    package_dir = Path(forecourt.__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        if package_dir.is_dir() and not any(
            _ARCHIVE_NAME in uri for uri in sc.listFiles
        ):
            path = qualify_path(
                spark, f"{create_application_folder(spark)}/{_ARCHIVE_NAME}"
            )
            create_file(spark, path, _zip_package(package_dir))
            sc.addPyFile(path)


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable in Python workers and cap the Arrow batch size.

    A task holds two copies of each batch off-heap and a third in Python, which at Spark's default
    batch size uses much of a small executor's memory overhead. The cap stays set for the session
    because plans are evaluated lazily. An existing session setting is not overridden.
    """
    _ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
