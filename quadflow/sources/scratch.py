"""Materialize intermediate results in the cluster's shared directory, configured by `spark.checkpoint.dir`.

A materialized table truncates the lineage, survives executor loss, and gives the planner an actual size, not an estimate.
"""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from quadflow.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_FOLDERS: WeakKeyDictionary[DataFrame, files.TransientFolder] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Falls back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quadflow-"))
    return sc.getCheckpointDir()


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, for jobs without an explicit output path."""
    return f"{shared_folder(spark)}/quadflow/output/{uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> str:
    """Create a shared scratch directory that is deleted when the enclosing `scratch_scope` or the application exits."""
    return _create_folder(spark).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so that they do not accumulate in a long-running service."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write the rows to a `new_scratch_folder` and read them back, so that they are computed only once.

    Pass `spark` to choose the session that reads them: micro-batches use a cloned session that may have AQE disabled.
    """
    spark = spark or rows.sparkSession
    folder = _create_folder(spark)
    rows.write.mode("append").options(**files.PARQUET_OPTIONS).parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _FOLDERS[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _FOLDERS.pop(df, None):
            folder.release()


def materialize_measured(
    rows: DataFrame, spark: SparkSession | None = None, **measures: Column
) -> tuple[DataFrame, Row]:
    """Like `materialize`, but also return aggregate metrics computed in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *[measure.alias(name) for name, measure in measures.items()]
    )
    return materialize(observed_df, spark), Row(**observation.get)


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count."""
    materialized_df, metrics = materialize_measured(rows, size=F.count("*"))
    return materialized_df, metrics.size


@contextmanager
def materialized(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize rows for one block. Unlike with `persisted`, the data stays compressed and is re-split on read."""
    materialized_df = materialize(rows, spark)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows for reuse across actions. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_folder(spark: SparkSession) -> files.TransientFolder:
    folder = files.TransientFolder(spark, f"{shared_folder(spark)}/quadflow/scratch")
    if scope := _SCOPE.get():
        scope.callback(folder.release)
    return folder
