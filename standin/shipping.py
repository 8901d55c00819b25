"""Make this package importable by Python workers on executors."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from standin.sources.files import Location
from standin.sources.scratch import application_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipped_contexts_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to current and future executors, once per application."""
    with _shipped_contexts_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        archive = Location(
            spark, f"{application_folder(spark)}/standin-{uuid4().hex}.zip"
        )
        archive.write_bytes(_zip_package(Path(__file__).resolve().parent))
        spark.sparkContext.addPyFile(archive.uri())
        _shipped_contexts.add(spark.sparkContext)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    return buffer.getvalue()
