"""Scratch storage for intermediate results that must survive executor loss.

Results may contain unmasked personal data, so secure ``spark.checkpoint.dir`` like the table.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from veilhouse.sources import files

_CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list] = ContextVar("scratch_folders")


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {_CHECKPOINT_DIR} to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder under ``spark.checkpoint.dir``.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    folder = f"{_get_shared_root(spark)}/veilhouse-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.locate(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _scoped_folders.get([]).append((fs, hadoop_path))
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they do not accumulate in long runs."""
    created_folders = []
    reset_token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(reset_token)
        for fs, hadoop_path in created_folders:
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def materialize(rows: DataFrame, label: str = "step") -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back.

    This truncates the lineage and gives the planner accurate size statistics for later joins.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, label)
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_measuring(rows: DataFrame, *measures: Column) -> tuple:
    """Materialize ``rows`` and aggregate ``measures`` in one pass. Return ``(df, *values)``."""
    observation = Observation()
    metrics = [
        measure.alias(f"measure_{index}") for index, measure in enumerate(measures)
    ]
    return materialize(rows.observe(observation, *metrics)), *observation.get.values()


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    return materialize_measuring(rows, count("*"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
