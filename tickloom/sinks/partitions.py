"""Partitioned write helpers that overwrite only the recomputed output on a rerun.

Stale output that Spark's writer does not overwrite is archived to ``_superseded`` in the same output folder.
Readers ignore that folder, and cleanup is left to the owner of the output.
"""

import datetime
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tickloom import files
from tickloom.session import core_count, scoped_settings
from tickloom.workspace import materialize

SUPERSEDED_FOLDER = "_superseded"

# Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def dynamic_overwrite_writer(df: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``df``."""
    return (
        df.write.partitionBy(*partition_by)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )


def save_parquet(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    with scoped_settings(spark, PARQUET_SETTINGS):
        writer.parquet(path)


def rebalance_for_write(df: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance by the partition columns before writing. Spark coalesces small partitions and splits large ones."""
    return df.hint("rebalance", *partition_by)


def limit_listing_parallelism(spark: SparkSession):
    """Return a context manager that caps listing tasks at the core count. By default Spark uses one per folder."""
    return scoped_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": core_count(spark)},
    )


def write_by_date(
    df: DataFrame,
    path: str,
    date_col: str = "trade_date",
    sort_by: Sequence[str] = (),
    redone: Collection[datetime.date] = (),
) -> DataFrame:
    """Write ``df`` partitioned by ``date_col`` and return the full table.

    Dates present in ``df`` are overwritten. Reprocessed dates (``redone``) that no longer have rows are archived.
    """
    spark, stale_dates = df.sparkSession, set(redone)
    if stale_dates:
        df = materialize(df)
        stale_dates -= set(df.agg(F.collect_set(date_col)).first()[0])
    save_parquet(
        spark,
        dynamic_overwrite_writer(
            rebalance_for_write(df, date_col).sortWithinPartitions(date_col, *sort_by),
            date_col,
        ),
        path,
    )
    archive_entries(spark, path, (f"{date_col}={day}" for day in stale_dates))
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def get_reprocessed_dates(
    input_df: DataFrame, date_col: Column, path: str
) -> list[datetime.date]:
    """Return the distinct input dates if output exists at ``path``. On a first run, skip the scan and return ``[]``."""
    return (
        input_df.agg(F.collect_set(date_col)).first()[0]
        if files.exists(input_df.sparkSession, path)
        else []
    )


def archive_entries(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Move the named entries of ``folder`` to ``_superseded``, skipping any that do not exist."""
    archive_dir = f"{folder}/{SUPERSEDED_FOLDER}/{uuid.uuid4().hex[:12]}"
    for name in names:
        if files.exists(spark, f"{folder}/{name}"):
            files.make_folder(spark, archive_dir)
            files.move(spark, f"{folder}/{name}", f"{archive_dir}/{name}")


def overwrite_folder(
    spark: SparkSession,
    folder: str,
    write_fn: Callable[[str], None],
    prefixes: tuple[str, ...],
) -> None:
    """Populate ``folder`` using ``write_fn`` and archive existing entries that match ``prefixes``.

    ``write_fn`` receives a path that does not exist yet. Existing entries stay in place until the write completes.
    """
    if not files.exists(spark, folder):
        write_fn(folder)
        return
    staging_dir = f"{folder}/_draft-{uuid.uuid4().hex[:12]}"
    files.register_owned_path(spark, staging_dir)
    write_fn(staging_dir)
    archive_entries(
        spark,
        folder,
        [
            name
            for name in files.list_folder(spark, folder)
            if name.startswith(prefixes)
        ],
    )
    for name in files.list_folder(spark, staging_dir):
        files.move(spark, f"{staging_dir}/{name}", f"{folder}/{name}")
    files.remove_if_owned(spark, staging_dir)
