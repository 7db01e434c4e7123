"""Distribute this package to the Python workers, where most corpus operators run."""

import io
import threading
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from reprobe.sources import files
from reprobe.sources.workspace import shared_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_to = weakref.WeakSet()
_lock = threading.Lock()


def distribute_package() -> None:
    """Zip the package and add it once per SparkContext, unless it was submitted as an archive."""
    spark = SparkSession.active()
    with _lock:
        if spark.sparkContext in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        path = f"{shared_folder(spark)}/code-{uuid.uuid4().hex}.zip"
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_to.add(spark.sparkContext)
