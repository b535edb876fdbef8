"""Read folders with too many files for Spark to list at once, on any supported file system.

Spark's readers hold the full file index on the driver. To bound memory use, subfolders and files are read in groups,
and each group is staged as Parquet before the next one is listed.
"""

import gc
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from tickloom import files
from tickloom.session import scoped_settings
from tickloom.sources.mounted import (
    HIDDEN_FILE_PATTERN,
    FILE_OPEN_COST_BYTES,
    default_task_count,
)
from tickloom.workspace import new_temp_path

MAX_LISTED_FILES_SETTING = "spark.tickloom.listedFiles"
_DEFAULT_MAX_LISTED_FILES = 50_000


def exceeds_listing_limit(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder with more files than fit in one group."""
    return files.is_folder(spark, path) and files.file_count(spark, path) > _group_size(
        spark
    )


def read_in_groups(
    spark: SparkSession,
    folder: str,
    read_fn: Callable[[list[str]], DataFrame],
    schema: str,
) -> DataFrame:
    """Read all non-hidden files in ``folder`` in groups. ``read_fn`` must read a list of paths recursively."""
    staging_dir = new_temp_path(spark, "file_groups")
    reader = spark.read.schema(schema)
    files.make_folder(spark, staging_dir)
    columns = reader.parquet(staging_dir).columns
    settings = {
        # Keep the session from caching the file listings of completed groups.
        "spark.sql.hive.filesourcePartitionFileCacheSize": 0,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": default_task_count(
            spark
        ),
        "spark.sql.files.openCostInBytes": FILE_OPEN_COST_BYTES,
    }
    with scoped_settings(spark, settings):
        for paths in _iter_path_groups(spark, folder, _group_size(spark)):
            read_fn(paths).select(columns).write.parquet(staging_dir, mode="append")
            # The JVM retains a group's file listing while Python holds handles to its plans, which form reference cycles.
            gc.collect()
    return reader.parquet(staging_dir)


def _group_size(spark: SparkSession) -> int:
    return int(
        spark.conf.get(MAX_LISTED_FILES_SETTING, None) or _DEFAULT_MAX_LISTED_FILES
    )


def _iter_path_groups(
    spark: SparkSession, folder: str, max_files: int
) -> Iterator[list[str]]:
    """Yield path groups of at most ``max_files`` files each, covering every non-hidden file exactly once."""

    def iter_path_counts(prefix: str) -> Iterator[tuple[str, int]]:
        for child, is_folder in files.children(spark, f"{folder}/{prefix}"):
            if HIDDEN_FILE_PATTERN.search(child):
                continue
            relative_path = prefix + child
            file_count = (
                files.file_count(spark, f"{folder}/{relative_path}") if is_folder else 1
            )
            if is_folder and file_count > max_files:
                yield from iter_path_counts(f"{relative_path}/")
            elif file_count:
                yield f"{folder}/{files.escape_glob(relative_path)}", file_count

    group, group_file_count = [], 0
    for path, file_count in iter_path_counts(""):
        if group and group_file_count + file_count > max_files:
            yield group
            group, group_file_count = [], 0
        group.append(path)
        group_file_count += file_count
    if group:
        yield group
