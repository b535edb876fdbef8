"""Distributed listing and reading of text files in a mounted folder.

Spark's built-in readers keep an entry for every file on the driver, which runs out of memory with millions of small
files. This module keeps the file listing in a DataFrame instead.
"""

import logging
import os
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom import files
from tickloom.session import core_count, shuffle_partitions, split_bytes
from tickloom.sources.text_files import COMPRESSED_SUFFIXES, read_split_lines
from tickloom.workspace import new_temp_path, store

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
FILE_OPEN_COST_BYTES = 4096
_BATCH_ROWS = 10_000
_BATCH_BYTES = 4 * 2**20
# File names that Spark's readers ignore.
HIDDEN_FILE_PATTERN = re.compile(r"\A\.|\A_[^=]*\Z|\._COPYING_\Z")

_ENTRIES_SCHEMA = pa.schema({"file_name": pa.string(), "is_folder": pa.bool_()})
_LISTING_SCHEMA = pa.schema(
    {"file_name": pa.string(), "size": pa.int64(), "modified_ms": pa.int64()}
)
_LINE_COUNTS_SCHEMA = pa.schema(
    {"file_name": pa.string(), "end": pa.int64(), "lines": pa.int64()}
)
_LINES_SCHEMA = pa.schema(
    {
        "value": pa.binary(),
        "file_name": pa.string(),
        "line_no": pa.int32(),
        "modified_ms": pa.int64(),
    }
)


def is_mounted_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder that Python workers can open through the local file system."""
    return files.get_scheme(spark, path) == "file" and os.path.isdir(
        files.get_absolute_path(spark, path)
    )


def read_folder(spark: SparkSession, folder: str, numbered: bool) -> DataFrame:
    """Recursively read all files currently in a folder. See :func:`read_lines` for the output columns."""
    listing_df = store(
        stat_files(
            file_names(spark, folder, new_temp_path(spark, "file_names")), folder
        ),
        "listing",
    )
    (total_bytes,) = listing_df.agg(F.sum(read_cost_bytes(split_bytes(spark)))).first()
    num_tasks = max(core_count(spark), (total_bytes or 0) // split_bytes(spark))
    root = files.get_absolute_path(spark, folder)
    splits_df = plan_splits(listing_df, split_bytes(spark))
    if numbered:
        splits_df = _add_line_offsets(splits_df, root)
    return read_lines(splits_df.repartition(num_tasks).withColumn("root", F.lit(root)))


def file_names(spark: SparkSession, folder: str, temp_dir: str) -> DataFrame:
    """List non-hidden files as ``file_name``, relative to ``folder``, staging each directory level in ``temp_dir``."""
    root = files.get_absolute_path(spark, folder)

    def list_entries(parent: str) -> Iterator[tuple]:
        with os.scandir(os.path.join(root, parent)) as children:
            for child in children:
                if not HIDDEN_FILE_PATTERN.search(child.name):
                    yield os.path.join(parent, child.name), child.is_dir()

    reader = spark.read.schema(from_arrow_schema(_ENTRIES_SCHEMA))
    level_paths = []
    parents_df = spark.range(1, numPartitions=1).select(F.lit("").alias("file_name"))
    while True:
        level_paths.append(f"{temp_dir}/{len(level_paths)}")
        _flat_map_rows(parents_df, list_entries, _ENTRIES_SCHEMA).write.parquet(
            level_paths[-1]
        )
        subfolders_df = (
            reader.parquet(level_paths[-1]).where("is_folder").select("file_name")
        )
        if subfolders_df.isEmpty():
            return (
                reader.parquet(*level_paths)
                .where(~F.col("is_folder"))
                .select("file_name")
            )
        parents_df = subfolders_df.repartition(default_task_count(spark))


def stat_files(names_df: DataFrame, folder: str) -> DataFrame:
    """Return ``file_name, size, modified_ms`` for each of the named files that still exists."""
    root = files.get_absolute_path(names_df.sparkSession, folder)

    def stat_file(name: str) -> Iterator[tuple]:
        with _ignore_missing_file(root):
            file_stat = os.stat(f"{root}/{name}")
            yield name, file_stat.st_size, file_stat.st_mtime_ns // 1_000_000

    return _flat_map_rows(
        names_df.repartition(default_task_count(names_df.sparkSession)),
        stat_file,
        _LISTING_SCHEMA,
    )


def plan_splits(listing_df: DataFrame, split_size: int) -> DataFrame:
    """Split uncompressed files into byte ranges with ``start, end, size``. A file's last split has a null ``end``."""
    is_compressed = F.regexp_extract(F.lower("file_name"), r"\.\w+\z", 0).isin(
        *COMPRESSED_SUFFIXES
    )
    last_byte = F.when(is_compressed, 0).otherwise(
        F.greatest(F.col("size") - 1, F.lit(0))
    )
    starts_df = listing_df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_byte, F.lit(split_size)))
    )
    end = F.when(F.col("start") + split_size <= last_byte, F.col("start") + split_size)
    return starts_df.withColumns(
        {"end": end, "size": F.coalesce(end, "size") - F.col("start")}
    )


def read_lines(splits_df: DataFrame) -> DataFrame:
    """Return ``file_name, line_no, value`` and ``_metadata.file_modification_time`` for each line in the splits.

    The ``root`` column holds each split's folder. ``line_no`` is null unless the splits have a line offset in the
    ``before`` column. Streaming reads skip deleted files; otherwise a query could never recover from a file that
    made it fail.
    """
    error_handler = _ignore_missing_file if splits_df.isStreaming else nullcontext

    def read_split(
        root: str,
        name: str,
        modified_ms: int,
        start: int,
        end: int | None,
        line_offset: int | None,
    ) -> Iterator[tuple]:
        with error_handler(root):
            for line_no, line in enumerate(
                read_split_lines(f"{root}/{name}", start, end), 1
            ):
                yield line, name, (
                    None if line_offset is None else line_offset + line_no
                ), modified_ms

    offset_col = (
        F.col("before") if "before" in splits_df.columns else F.lit(None).cast("long")
    )
    read_args_df = splits_df.select(
        "root", "file_name", "modified_ms", "start", "end", offset_col.alias("before")
    )
    metadata = F.struct(
        F.timestamp_millis("modified_ms").alias("file_modification_time")
    )
    return _flat_map_rows(read_args_df, read_split, _LINES_SCHEMA).select(
        "file_name",
        "line_no",
        F.col("value").cast("string"),
        metadata.alias("_metadata"),
    )


def read_cost_bytes(target_bytes: int) -> Column:
    """Estimate a file's read cost for dividing work: its size plus an open cost capped at ``target_bytes``."""
    return F.col("size") + min(FILE_OPEN_COST_BYTES, target_bytes)


def default_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use when the file count is not yet known."""
    return max(shuffle_partitions(spark), core_count(spark))


def _add_line_offsets(splits_df: DataFrame, root: str) -> DataFrame:
    """Add a ``before`` column with the number of lines in the preceding splits of the same file."""

    def count_lines(name: str, start: int, end: int) -> Iterator[tuple]:
        yield name, end, sum(1 for _ in read_split_lines(f"{root}/{name}", start, end))

    non_final_df = splits_df.where(F.col("end").isNotNull()).select(
        "file_name", "start", "end"
    )
    counts_df = _flat_map_rows(
        non_final_df.repartition(default_task_count(splits_df.sparkSession)),
        count_lines,
        _LINE_COUNTS_SCHEMA,
    )
    running_total = F.sum("lines").over(Window.partitionBy("file_name").orderBy("end"))
    offsets_df = counts_df.select(
        "file_name", F.col("end").alias("start"), running_total.alias("before")
    )
    return splits_df.join(offsets_df, ["file_name", "start"], "left").fillna(
        {"before": 0}
    )


@contextmanager
def _ignore_missing_file(root: str) -> Iterator[None]:
    """Log and skip a file that was removed after listing. Re-raise if the task cannot see the root folder either."""
    try:
        yield
    except FileNotFoundError as error:
        if not os.path.isdir(root):
            raise
        logging.getLogger(__name__).warning("%s is no longer there", error.filename)


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterator[tuple]], schema: pa.Schema
) -> DataFrame:
    """Flat-map ``func`` over each row's values. The widest output column must come first, as it sizes the batches."""

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*rows)), schema=schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for values in zip(*batch.to_pydict().values()):
                for row in func(*values):
                    buffer.append(row)
                    buffer_bytes += len(row[0])
                    if len(buffer) == _BATCH_ROWS or buffer_bytes >= _BATCH_BYTES:
                        yield to_record_batch(buffer)
                        buffer, buffer_bytes = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))
