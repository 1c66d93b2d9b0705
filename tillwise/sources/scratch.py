"""Working space in the folder that all machines share, named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import is_local
from tillwise.sources.files import Folder

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Keyed by application ID and shared folder, because each streaming micro-batch has its own session object.
_app_folders: dict[tuple[str, str], str] = {}


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table that survives executor loss, and read it back.

    Unlike a checkpoint, the table gives the optimizer size statistics and supports column pruning. It is
    deleted by :func:`release` or when the application exits.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            parent, _, name = path.rpartition("/")
            Folder(df.sparkSession, parent).remove(name)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder. Its contents are deleted when the application exits."""
    return f"{_get_app_folder(spark, get_checkpoint_folder(spark))}/{uuid.uuid4().hex}"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If unset, fall back to a temporary folder in local mode only."""
    context = spark.sparkContext
    configured = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured:
        return configured.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every machine of the cluster can reach"
        )
    context.setCheckpointDir(
        _get_app_folder(spark, Path(tempfile.gettempdir()).as_uri())
    )
    return context.getCheckpointDir()


def _get_app_folder(spark: SparkSession, shared_folder: str) -> str:
    key = spark.sparkContext.applicationId, shared_folder
    if key not in _app_folders:
        name = f"tillwise-{uuid.uuid4().hex}"
        Folder(spark, shared_folder).make_until_exit(name)
        _app_folders[key] = f"{shared_folder}/{name}"
    return _app_folders[key]
