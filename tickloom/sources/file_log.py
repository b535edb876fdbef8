"""Stream a mounted folder through a file log, to avoid tracking new or previously seen files in memory.

The log is a Parquet table of file splits. Each part file references roughly the same amount of text, and the
stream consumes the parts in arrival order. The text itself is read from the source folder and is not copied.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom import files
from tickloom.session import split_bytes
from tickloom.sources import mounted
from tickloom.sources.tables import file_stream

_SCHEMA = (
    "root string, file_name string, modified_ms long, start long, end long, size long"
)
# Small parts spread even a modest backlog across all cores.
_PART_BYTES = 16 * 2**20
# Parts are ordered by modification time, which writers cannot set on object stores.
_SCHEMES = ("file", "hdfs")


def supports_file_log(spark: SparkSession, folder: str, log_dir: str) -> bool:
    """Return whether the files in ``folder`` can be tracked by a file log at ``log_dir``."""
    return (
        mounted.is_mounted_folder(spark, folder)
        and files.get_scheme(spark, log_dir) in _SCHEMES
    )


def stream_lines(
    spark: SparkSession, log_dir: str, batch_bytes: int | None
) -> DataFrame:
    """Stream unnumbered lines from existing and newly logged files, about ``batch_bytes`` per micro-batch."""
    reader = file_stream(spark).schema(_SCHEMA)
    if batch_bytes:
        reader = reader.option(
            "maxFilesPerTrigger",
            min(batch_bytes // _part_bytes(spark, batch_bytes), 2**31 - 1),
        )
    return mounted.read_lines(reader.parquet(log_dir, recursiveFileLookup=True))


def log_new_files(
    spark: SparkSession, folder: str, log_dir: str, batch_bytes: int | None
) -> None:
    """Atomically add all untracked files in ``folder`` to the log, regardless of their age."""
    reader = spark.read.schema(_SCHEMA)
    root = F.lit(files.get_absolute_path(spark, folder))
    part_count = max(map(int, files.list_folder(spark, log_dir)), default=0)
    staging_dir = f"{log_dir}/_draft-{uuid.uuid4().hex}"
    files.register_owned_path(spark, staging_dir)
    try:
        names_df = mounted.file_names(spark, folder, f"{staging_dir}/names")
        logged_df = reader.parquet(log_dir, recursiveFileLookup=True).filter(
            F.col("root") == root
        )
        # Force a sort-merge join: file names compress so well that millions could fall under the broadcast threshold.
        new_files_df = mounted.stat_files(
            names_df.join(logged_df.hint("merge"), "file_name", "left_anti"), folder
        )
        mounted.plan_splits(new_files_df, _part_bytes(spark)).withColumn(
            "root", root
        ).write.parquet(f"{staging_dir}/splits")
        splits_df = reader.parquet(f"{staging_dir}/splits")
        if not splits_df.isEmpty():
            parts_df = _assign_parts(
                splits_df, _part_bytes(spark, batch_bytes)
            ).repartition(mounted.default_task_count(spark), "part")
            parts_df.write.partitionBy("part").parquet(f"{staging_dir}/parts")
            _commit_parts(spark, staging_dir, log_dir, part_count)
    finally:
        files.remove_if_owned(spark, staging_dir)


def _part_bytes(spark: SparkSession, batch_bytes: int | None = None) -> int:
    return min(_PART_BYTES, split_bytes(spark), batch_bytes or _PART_BYTES)


def _assign_parts(splits_df: DataFrame, part_bytes: int) -> DataFrame:
    """Assign ``part`` numbers in arrival order. Order within a second is arbitrary, as no window closes mid-second."""

    def sum_preceding_bytes(window: WindowSpec) -> Column:
        return F.sum("bytes").over(window) - F.col("bytes")

    arrivals_df = splits_df.withColumn("second", F.floor(F.col("modified_ms") / 1000))
    per_second_df = arrivals_df.groupBy("second").agg(
        F.sum(mounted.read_cost_bytes(part_bytes)).alias("bytes")
    )
    per_second_df = per_second_df.withColumn("day", F.floor(F.col("second") / 86_400))
    per_day_df = per_second_df.groupBy("day").agg(F.sum("bytes").alias("bytes"))
    per_day_df = per_day_df.select(
        "day", sum_preceding_bytes(Window.orderBy("day")).alias("before_day")
    )
    offset = F.col("before_day") + sum_preceding_bytes(
        Window.partitionBy("day").orderBy("second")
    )
    offsets_df = per_second_df.join(F.broadcast(per_day_df), "day").select(
        "second", "bytes", offset.alias("offset")
    )
    position = F.col("offset") + F.pmod(
        F.xxhash64("file_name", "start"), F.col("bytes")
    )
    return arrivals_df.join(offsets_df, "second").select(
        *splits_df.columns, F.floor(position / part_bytes).alias("part")
    )


def _commit_parts(
    spark: SparkSession, staging_dir: str, log_dir: str, part_count: int
) -> None:
    """Atomically move the staged parts into the log, under the last part's sequence number.

    Each part's modification time is set from its sequence number to preserve ordering.
    """
    ready_dir = f"{staging_dir}/ready"
    sequence_no = part_count
    files.make_folder(spark, ready_dir)
    for part in sorted(
        files.list_folder(spark, f"{staging_dir}/parts"),
        key=lambda name: int(name.removeprefix("part=")),
    ):
        for name in files.list_folder(spark, f"{staging_dir}/parts/{part}"):
            sequence_no += 1
            files.move(
                spark,
                f"{staging_dir}/parts/{part}/{name}",
                f"{ready_dir}/{sequence_no}",
            )
            files.set_modified_time(
                spark, f"{ready_dir}/{sequence_no}", sequence_no * 1000
            )
    # Most polls add a single part. Committing it without a subfolder keeps large logs fast to list.
    files.move(
        spark,
        ready_dir if sequence_no > part_count + 1 else f"{ready_dir}/{sequence_no}",
        f"{log_dir}/{sequence_no}",
    )
