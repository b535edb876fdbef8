"""Replay a historical table through a streaming job, to backfill it or to see what it would have reported."""

from collections.abc import Callable, Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import files
from tickloom.session import core_count, shuffle_partitions
from tickloom.sinks.partitions import save_parquet
from tickloom.sources.tables import Table
from tickloom.streaming.run import Mode, Run, StreamJob
from tickloom.workspace import new_temp_path

# Replaying a long history in more increments keeps fewer windows open at a time.
MIN_INCREMENTS_SETTING = "spark.tickloom.minIncrements"

# Small row groups let all cores read an increment in parallel, even if few tasks wrote it.
_ROW_GROUP_BYTES = 8 * 2**20
_BYTES_PER_STATE_PARTITION = 16 * 2**20


def replay(
    spark: SparkSession,
    table: Table,
    data_dir: str,
    start_job: Callable[..., StreamJob],
    increments: int = 1,
    **options: object,
) -> DataFrame:
    """Stream a whole table through ``start_job(stream, output, run, **options)`` and return the job's output."""
    output = new_temp_path(spark, start_job.__name__)
    for input_path, run in replay_table(spark, table, data_dir, increments):
        job = start_job(
            table.load(spark, input_path, streaming=True), output, run, **options
        ).wait()
    return job.read()


def replay_table(
    spark: SparkSession, table: Table, data_dir: str, increments: int = 1
) -> Iterator[tuple[str, Run]]:
    """Stage a table as stream input in arrival order, in at least ``increments`` batches if its timestamps allow.

    After each batch, yield the input path and the run config to restart the job with. The last config finishes the job.
    """
    path = table.path(data_dir)
    increments = max(increments, int(spark.conf.get(MIN_INCREMENTS_SETTING, "1")))
    boundaries_us = (
        arrival_boundaries_us(spark, table, data_dir, increments)[:-1]
        if increments > 1
        else []
    )
    last_run = _build_replay_config(
        spark, files.get_size_bytes(spark, path) // (len(boundaries_us) + 1)
    )
    if not boundaries_us:
        yield path, last_run
        return

    temp_dir = new_temp_path(spark, "replay")
    increment = F.size(
        F.filter(
            F.lit(boundaries_us),
            lambda boundary: boundary < F.unix_micros(table.arrival),
        )
    )
    increments_df = table.read(spark, data_dir).withColumn("increment", increment)
    writer = increments_df.write.partitionBy("increment").option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    save_parquet(spark, writer, f"{temp_dir}/held")
    files.make_folder(spark, f"{temp_dir}/inbox")
    for index in range(len(boundaries_us) + 1):
        files.move(
            spark, f"{temp_dir}/held/increment={index}", f"{temp_dir}/inbox/{index}"
        )
        yield f"{temp_dir}/inbox", (
            last_run
            if index == len(boundaries_us)
            else replace(last_run, mode=Mode.CATCH_UP)
        )


def arrival_boundaries_us(
    spark: SparkSession, table: Table, data_dir: str, parts: int
) -> list[int]:
    """Return sorted upper bounds (epoch microseconds) of up to ``parts`` arrival ranges with similar row counts."""
    percentiles = [(index + 1) / parts for index in range(parts)]
    (boundaries,) = (
        table.read(spark, data_dir)
        .agg(F.percentile_approx(F.unix_micros(table.arrival), percentiles))
        .first()
    )
    return sorted(set(boundaries or []))


def _build_replay_config(spark: SparkSession, increment_bytes: int) -> Run:
    """Build a run config that trusts the recorded timestamps.

    The state partition count is scaled to the data, since each partition writes a file per increment.
    """
    num_partitions = min(
        shuffle_partitions(spark),
        max(core_count(spark), increment_bytes // _BYTES_PER_STATE_PARTITION),
    )
    return Run(Mode.FINISH, state_partitions=num_partitions, max_lead_seconds=None)
