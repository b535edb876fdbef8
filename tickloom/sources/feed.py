"""Readers for the quote feed, a landing folder where collectors write JSON Lines files."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.errors import (
    PySparkException,
    SparkRuntimeException,
    StreamingQueryException,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom import files
from tickloom.sources.crowded import exceeds_listing_limit, read_in_groups
from tickloom.sources.file_log import log_new_files, stream_lines
from tickloom.sources.mounted import is_mounted_folder, read_folder
from tickloom.sources.tables import FEED_LINES, file_stream
from tickloom.workspace import materialize

TEXT = "text"
RECORDED = "recorded"
LAYOUTS = (TEXT, RECORDED)

_LINES_SCHEMA = "file_name string, line_no int, value string, _metadata struct<file_modification_time: timestamp>"
_LINE_BREAK = r"\r\n|\r|\n"
_UNNUMBERED_ORIGIN = re.compile(
    r"file_name=(.*?), line_no=null(?=, quote_no=\d+, line_hash=(-?\d+))"
)


def read_feed(
    spark: SparkSession,
    folder: str,
    layout: str = TEXT,
    streaming: bool = False,
    numbered: bool = True,
    batch_bytes: int | None = None,
    file_log: str | None = None,
) -> DataFrame:
    """Read a feed folder recursively as ``file_name, line_no, arrived_at, line_text``.

    The ``text`` layout contains the raw collector files. The ``recorded`` layout stores the same lines as
    Parquet with those four columns, which preserves arrival times when a feed is archived or copied.
    Files and subfolders whose names start with ``_`` or ``.`` are ignored, so in-progress writes can be hidden.

    Text files of any size are split across tasks. If ``numbered`` is false, ``line_no`` is null, and
    :func:`naming_lines` can recover the number of a line that fails a job. Line numbering requires a second pass in
    batch mode and whole-file reads in streaming mode. Text streams read about ``batch_bytes`` per micro-batch, in
    arrival order.

    In batch mode, mounted folders are listed on the executors, so they can contain any number of files. This also
    applies to unnumbered text streams with a ``file_log`` folder, which pick up new files once :func:`log_new_files`
    has logged them. Batch reads of other folders that exceed the listing limit read and stage the files in groups.
    """
    if layout == RECORDED:
        return FEED_LINES.load(spark, folder, streaming)
    if layout != TEXT:
        raise ValueError(
            f"unknown feed layout {layout!r}; choose from {', '.join(LAYOUTS)}"
        )
    if file_log:
        if numbered or not streaming:
            raise ValueError("only an unnumbered stream keeps a file log")
        log_new_files(spark, folder, file_log, batch_bytes)
        lines_df = stream_lines(spark, file_log, batch_bytes)
    elif not streaming and is_mounted_folder(spark, folder):
        lines_df = read_folder(spark, folder, numbered)
    else:
        read_fn = partial(
            _read_with_spark, spark, folder, streaming, numbered, batch_bytes
        )
        use_groups = not streaming and exceeds_listing_limit(spark, folder)
        lines_df = (
            read_in_groups(spark, folder, read_fn, _LINES_SCHEMA)
            if use_groups
            else read_fn(folder)
        )
    return lines_df.select(
        "file_name",
        "line_no",
        arrival_time().alias("arrived_at"),
        F.col("value").alias("line_text"),
    )


def arrival_time() -> Column:
    """Return the source file's modification time, which feed jobs use instead of the quote timestamps."""
    return F.col("_metadata.file_modification_time")


@contextmanager
def naming_lines(spark: SparkSession, folder: str) -> Iterator[None]:
    """Add the line number to errors caused by an unnumbered line in ``folder``, rereading only the affected file."""
    try:
        yield
    except PySparkException as error:
        if not (match := _UNNUMBERED_ORIGIN.search(str(error))):
            raise
        file_name, line_hash = match.groups()
        lines_df = _add_line_numbers(
            spark.read.text(f"{folder}/{files.escape_glob(file_name)}")
        )
        (line_no,) = (
            lines_df.filter(F.xxhash64("value") == int(line_hash))
            .agg(F.min("line_no"))
            .first()
        )
        error_cls = (
            StreamingQueryException
            if isinstance(error, StreamingQueryException)
            else SparkRuntimeException
        )
        raise error_cls(
            str(error).replace(match[0], f"file_name={file_name}, line_no={line_no}")
        ) from error


def _read_with_spark(
    spark: SparkSession,
    folder: str,
    streaming: bool,
    numbered: bool,
    batch_bytes: int | None,
    paths: str | list[str],
) -> DataFrame:
    """Read lines from ``paths`` in ``folder``. Spark's reader supports any file system but holds the listing in memory."""
    reader = file_stream(spark, batch_bytes) if streaming else spark.read
    text_df = reader.text(
        paths, wholetext=numbered and streaming, recursiveFileLookup=True
    )
    file_name = _relative_file_name(files.get_absolute_path(spark, folder))
    metadata_cols = [
        file_name.alias("file_name"),
        F.struct("_metadata.file_modification_time").alias("_metadata"),
    ]
    if not numbered:
        return text_df.select(
            *metadata_cols, F.lit(None).cast("int").alias("line_no"), "value"
        )
    if not streaming:
        return _add_line_numbers(text_df, *metadata_cols)
    line_array = F.split(
        F.regexp_replace("value", rf"(?:{_LINE_BREAK})\z", ""), _LINE_BREAK
    )
    lines_df = text_df.filter(F.col("value") != "").select(
        *metadata_cols, F.posexplode(line_array).alias("position", "value")
    )
    return lines_df.withColumn("line_no", F.col("position") + 1)


def _add_line_numbers(text_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Add ``line_no``. Each split is read sequentially by one task, so row IDs are consecutive within a split."""
    split_keys = ["file_path", "file_block_start"]
    row_id = F.monotonically_increasing_id().alias("row")
    lines_df = materialize(
        text_df.select(
            *extra_cols, "value", *(f"_metadata.{key}" for key in split_keys), row_id
        )
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    ) - F.col("lines")
    split_stats_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.min("row").alias("first_row")
    )
    offsets_df = split_stats_df.select(
        *split_keys, (lines_before - F.col("first_row") + 1).alias("shift")
    )
    return lines_df.join(offsets_df, split_keys).withColumn(
        "line_no", (F.col("row") + F.col("shift")).cast("int")
    )


def _relative_file_name(folder: str) -> Column:
    # The path is a URI, so a plus sign is literal and must not be decoded as a space.
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return F.regexp_replace(
        path, rf"\A[^/]*(?://[^/]*)?{re.escape(folder.rstrip('/'))}/", ""
    )
