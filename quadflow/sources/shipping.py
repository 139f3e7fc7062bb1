"""Distribute the package to the executors for the few steps that run Python code on them."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

import quadflow
from quadflow.sources import files
from quadflow.sources.scratch import shared_folder

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()
_SHIPPING_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package into the shared directory and register it with `addPyFile`, once per application."""
    with _SHIPPING_LOCK:
        if spark.sparkContext in _SHIPPED_CONTEXTS:
            return
        package_dir = Path(quadflow.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        path = (
            files.TransientFolder(spark, f"{shared_folder(spark)}/quadflow/code").path
            + "/quadflow-package.zip"
        )
        files.create(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _SHIPPED_CONTEXTS.add(spark.sparkContext)
