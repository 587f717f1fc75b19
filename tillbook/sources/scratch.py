"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results are written there when they are reused or at the end of a loop iteration. This truncates
their lineage and lets them survive executor loss.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from tillbook.sources.folder import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_roots: dict[tuple[str, str], str] = {}
_roots_lock = threading.RLock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to the system temp directory."""
    directory = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if directory:
        return directory
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory."""
    return f"{_scope.get() or _application_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit. Required for long-running streams."""
    temp_dir = TemporaryFolder(spark, _application_root(spark))
    token = _scope.set(temp_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        temp_dir.discard()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, using the `spark` session if given.

    Downstream steps can then prune columns and plan joins with accurate size statistics.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute the named aggregates over the written data."""
    materialized_df = materialize(rows)
    return materialized_df, dict(
        zip(metrics, materialized_df.agg(*metrics.values()).collect()[0])
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and get its row count from the Parquet footers."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.count()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint, preserving the partitions and the row order within them."""
    spark = rows.sparkSession
    with _roots_lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(_application_root(spark))
    return rows.checkpoint()


def _application_root(spark: SparkSession) -> str:
    cache_key = (spark.sparkContext.applicationId, get_checkpoint_dir(spark))
    with _roots_lock:
        if cache_key not in _roots:
            _roots[cache_key] = TemporaryFolder(spark, get_checkpoint_dir(spark)).path
        return _roots[cache_key]
