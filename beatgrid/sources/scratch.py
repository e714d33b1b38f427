"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from beatgrid.sources.files import Folder, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The session's own folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    with _shared_folder_lock:
        if sc.getCheckpointDir() is None:
            configured_path = spark.conf.get(SHARED_FOLDER_SETTING, None)
            if not configured_path and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
                )
            sc.setCheckpointDir(configured_path or _create_local_temp_folder())
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a uniquely named subfolder of the shared folder."""
    return Folder(spark, get_shared_folder(spark)).reserve(prefix)


def resolve_output_folder(spark: SparkSession, path: str | None, prefix: str) -> str:
    """Return the given output path, falling back to a new scratch folder."""
    return str(path).rstrip("/") if path else new_scratch_folder(spark, prefix).path


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_and_measure(
    frame: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame, computing the named aggregates and a `rows` count in the same pass."""
    observation = Observation()
    metrics = [
        F.expr(f"{aggregate} AS `{name}`")
        for name, aggregate in {"rows": "count(1)", **aggregates}.items()
    ]
    return checkpoint(frame.observe(observation, *metrics)), observation.get


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Stage a large DataFrame as Parquet until the block exits. Parquet is much cheaper to scan than a checkpoint."""
    folder = new_scratch_folder(frame.sparkSession, "staging")
    try:
        frame.write.parquet(folder.path)
        yield frame.sparkSession.read.schema(frame.schema).parquet(folder.path)
    finally:
        folder.discard()


def _create_local_temp_folder() -> str:
    """Create a temporary folder for local mode that is deleted on process exit."""
    folder = tempfile.mkdtemp(prefix="beatgrid-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
