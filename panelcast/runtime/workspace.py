"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

What is written there outlives any executor, so a lost machine costs only its running tasks.
"""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from panelcast.runtime.folders import Folder

log = logging.getLogger(__name__)

_scratch_folders: dict[str, str] = {}


@cache
def _create_local_root() -> str:
    return tempfile.mkdtemp(prefix="panelcast-")


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temp folder only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _create_local_root()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the application's scratch folder, which is deleted on exit."""
    root = get_shared_root(spark)
    if root not in _scratch_folders:
        folder = Folder(spark, f"{root}/panelcast-scratch-{uuid4().hex}")
        folder.create_temporary()
        _scratch_folders[root] = folder.path
    return f"{_scratch_folders[root]}/{name}-{uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> Folder:
    """Return a job's output folder: ``output_dir`` if set, or a new persistent shared folder."""
    if output_dir is not None and not str(output_dir).strip("/ "):
        raise ValueError(f"{output_dir!r} is no folder to save results in")
    path = (
        output_dir
        or f"{get_shared_root(spark)}/panelcast-output/{job_name}-{uuid4().hex}"
    )
    log.info("%s saves to %s", job_name, path)
    return Folder(spark, path)


def stage(frame: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Materialize ``frame`` as a Parquet table and read it back.

    This enables column pruning and lets the planner choose between a broadcast and a shuffle
    join based on the table's actual size.
    """
    path = new_scratch_path(frame.sparkSession, name)
    frame.write.parquet(path, partitionBy=partition_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` in row format, which is cheaper than ``stage`` for large arrays."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(new_scratch_path(frame.sparkSession, "checkpoints"))
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` until the context exits; lost partitions are recomputed from lineage."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
