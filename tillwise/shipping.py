"""Distribute this package to Spark executors."""

import io
import uuid
import zipfile
from collections.abc import Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from tillwise.sources.files import Folder
from tillwise.sources.scratch import new_scratch_path


@cache
def ship_package(spark: SparkSession) -> None:
    """Zip the package and send it to the executors, so it only needs to be installed on the driver."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, module in _iter_modules(resources.files(__package__), __package__):
            archive.writestr(name, module.read_bytes())
    folder = Folder(spark, new_scratch_path(spark))
    name = f"{__package__}-{uuid.uuid4().hex}.zip"
    folder.write_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{name}")


def _iter_modules(folder: Traversable, path: str) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
