"""Shared temporary storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.session import is_local, scoped_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single machine may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def materialize_preserving_partitioning(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserve partitioning and sort order so downstream steps can avoid a shuffle."""
    # Disable AQE because an adaptive plan does not expose its output partitioning or ordering.
    with scoped_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": False}):
        return materialize(rows.select("*"))


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if the row count is at most ``max_rows``. Assumes narrow rows."""
    rows = materialize(rows)
    return F.broadcast(rows) if rows.count() <= max_rows else rows


def store(rows: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so downstream reads of wide rows benefit from column pruning."""
    temp_path = new_temp_path(rows.sparkSession, prefix)
    rows.write.parquet(temp_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(temp_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    with scoped_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
