"""Run configuration, watermark handling and entry points for Structured Streaming jobs."""

import json
import logging
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom import files
from tickloom.functions.clock import (
    MAX_TIMESTAMP_MS,
    SECOND_MS,
    Windows,
    first_window_end_ms,
)
from tickloom.session import SHUFFLE_PARTITIONS_SETTING, scoped_settings
from tickloom.sinks.increment_log import IncrementLog
from tickloom.sinks.partitions import PARQUET_SETTINGS
from tickloom.workspace import cached

LATE = "late"
AHEAD = "ahead"

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
}
# Only a run in FINISH mode advances the watermark past this threshold.
_FINAL_WATERMARK_THRESHOLD_MS = MAX_TIMESTAMP_MS // 2

_log = logging.getLogger(__name__)

BatchWriter = Callable[[DataFrame, int], object]


class Mode(StrEnum):
    """Execution mode of a streaming job. A job can be restarted in a different mode.

    ``LIVE`` polls for new input until stopped. ``CATCH_UP`` processes the available input and stops, leaving the last
    windows open. ``FINISH`` does the same and then permanently closes every window, after which the job rejects input.
    """

    LIVE = "live"
    CATCH_UP = "catch-up"
    FINISH = "finish"


@dataclass(frozen=True)
class Run:
    """Trigger, watermark and state settings for a streaming job.

    ``wait_seconds`` is the watermark delay: a window closes once an input timestamp is that far past its end. With
    ``wall_clock``, processing time also advances the watermark, which is only suitable for real-time input. Rows dated
    more than ``max_lead_seconds`` in the future would close windows early and are quarantined; None disables the check.

    ``state_partitions`` overrides the session's shuffle partitions and cannot change after a job's first run.
    """

    mode: Mode = Mode.LIVE
    poll_seconds: int = 60
    wait_seconds: int = 60
    wall_clock: bool = False
    state_partitions: int | None = None
    max_lead_seconds: int | None = 60
    max_batch_bytes: int | None = 16 * 2**30

    @property
    def batch_bytes(self) -> int | None:
        """Micro-batch size limit. None if windows close regardless of input, as the backlog must be read at once."""
        return (
            None
            if self.wall_clock or self.mode == Mode.FINISH
            else self.max_batch_bytes
        )

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, output: str
    ) -> StreamingQuery:
        """Start ``writer`` with the configured trigger and a checkpoint location under ``output``.

        The state store defaults to RocksDB. State store and Parquet settings already on the session take precedence.
        """
        if self.mode == Mode.LIVE:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        defaults = PARQUET_SETTINGS | _STATE_SETTINGS
        settings = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        if self.state_partitions:
            settings[SHUFFLE_PARTITIONS_SETTING] = self.state_partitions
        with scoped_settings(spark, settings):
            return writer.option(
                "checkpointLocation", job_metadata_folder(output, "checkpoint")
            ).start()


LIVE = Run()


@dataclass(frozen=True)
class Clock:
    """Watermark definition for the input stream ``rows``, based on the timestamp column named by ``time``.

    ``closes_ms`` is the watermark value at which a row becomes late for at least one of its windows.
    """

    run: Run
    rows: DataFrame
    time: str
    closes_ms: Column

    @classmethod
    def of_windows(
        cls, run: Run, df: DataFrame, time_col: str, windows: Windows
    ) -> "Clock":
        return cls(run, df, time_col, first_window_end_ms(time_col, windows))

    def timed(self) -> DataFrame:
        """Return the input with a watermark that can advance even while the source is idle."""
        return drop_heartbeats(self.with_beats())

    def with_beats(self) -> DataFrame:
        """Like :meth:`timed`, but keep each micro-batch's heartbeat row (``is_beat``), which advances the watermark."""
        reader = self.rows.sparkSession.readStream.format("rate-micro-batch").options(
            rowsPerBatch=1, numPartitions=1
        )
        heartbeats_df = reader.load().select(
            self._beat_time().alias(self.time), F.lit(True).alias("is_beat")
        )
        combined_df = self.rows.filter(~self.is_ahead()).unionByName(
            heartbeats_df, allowMissingColumns=True
        )
        watermarked_df = combined_df.withWatermark(
            self.time, f"{self.run.wait_seconds} seconds"
        )
        # Besides reporting the latest timestamp, observe blocks predicate pushdown past the watermark.
        return watermarked_df.observe("clock", F.max(self.time).alias("latest"))

    def is_ahead(self) -> Column:
        if self.run.max_lead_seconds is None:
            return F.lit(False)
        return (
            F.unix_millis(self.time)
            > F.unix_millis(F.current_timestamp())
            + self.run.max_lead_seconds * SECOND_MS
        )

    def _beat_time(self) -> Column:
        if self.run.mode == Mode.FINISH:
            return F.timestamp_millis(F.lit(MAX_TIMESTAMP_MS))
        return (
            F.current_timestamp()
            if self.run.wall_clock
            else F.timestamp_millis(F.lit(0))
        )


@dataclass(frozen=True)
class StreamJob:
    """Handle to a started job. ``read()`` returns its output so far, and ``explaining()`` may add context to errors."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    explaining: Callable[[], AbstractContextManager] = nullcontext

    def wait(self) -> "StreamJob":
        """Block until the query terminates, and raise its exception if it failed."""
        with self.explaining():
            self.query.awaitTermination()
        return self


def drop_heartbeats(df: DataFrame) -> DataFrame:
    return df.filter(F.col("is_beat").isNull()).drop("is_beat")


def job_metadata_folder(output: str, name: str) -> str:
    """Return a path for job metadata that is ignored when reading ``output``."""
    return f"{output}/_job/{name}"


def late_or_early_input_log(spark: SparkSession, output: str) -> IncrementLog:
    """Return the log of input rows excluded from at least one window, with a ``reason`` of ``late`` or ``ahead``."""
    return IncrementLog(spark, job_metadata_folder(output, "untimely"))


def run_stream(
    df: DataFrame, output: str, run: Run, write_batch: BatchWriter
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its batch ID. The last batch is replayed after a failure."""
    return run.start(
        df.sparkSession,
        df.writeStream.outputMode("append").foreachBatch(write_batch),
        output,
    )


def run_windowed_stream(
    results_df: DataFrame, clock: Clock, output: str, write_batch: BatchWriter
) -> StreamingQuery:
    """Like :func:`run_stream` for closed windows. Late and future-dated rows go to :func:`late_or_early_input_log`.

    Spark's aggregations silently drop late rows, so the input is unioned with the results and checked against the
    same watermark. Input that arrives after a ``FINISH`` run raises an error.
    """
    spark = results_df.sparkSession
    reason = F.col("reason")
    quarantine_log = late_or_early_input_log(spark, output)
    quarantine_log.declare(clock.rows.withColumn("reason", F.lit(LATE)).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        watermark_ms = _late_event_watermark_ms(spark, output, batch_id)
        is_late = F.col("closes_ms") <= watermark_ms
        classified_df = batch_df.withColumn(
            "reason", F.when(F.col("is_ahead"), AHEAD).when(is_late, LATE)
        )
        with cached(
            classified_df.filter(reason.isNotNull() | F.col("result").isNotNull())
        ) as output_df:
            quarantined_df = output_df.filter(reason.isNotNull()).select(
                "input.*", reason
            )
            if count := quarantined_df.count():
                if watermark_ms > _FINAL_WATERMARK_THRESHOLD_MS:
                    raise RuntimeError(
                        f"the job in {output} is finished and cannot take {count} new rows"
                    )
                quarantine_log.append(batch_id, quarantined_df)
                _log.warning(
                    "%d rows were late or dated ahead, and are kept in %s",
                    count,
                    quarantine_log.path,
                )
            write_batch(output_df.filter(reason.isNull()).select("result.*"), batch_id)

    input_df = clock.rows.select(
        F.struct("*").alias("input"),
        clock.is_ahead().alias("is_ahead"),
        clock.closes_ms.alias("closes_ms"),
    )
    combined_df = results_df.select(F.struct("*").alias("result")).unionByName(
        input_df, allowMissingColumns=True
    )
    return run_stream(combined_df, output, clock.run, process_batch)


def append_windows(
    results_df: DataFrame,
    clock: Clock,
    output: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Append the results of closed windows to a log in ``output``, exactly once.

    ``transform`` is applied to each micro-batch. All rows of a closed window are emitted in the same micro-batch.
    """
    log = IncrementLog(results_df.sparkSession, output)
    query = run_windowed_stream(
        results_df,
        clock,
        output,
        lambda df, batch_id: log.append(batch_id, transform(df)),
    )
    return StreamJob(query, log.read)


def _late_event_watermark_ms(spark: SparkSession, output: str, batch_id: int) -> int:
    """Return the watermark Spark uses to drop a batch's late rows, read from the previous batch's offset log entry."""
    if batch_id == 0:
        return 0
    offset_entry = files.read_text(
        spark, f"{job_metadata_folder(output, 'checkpoint')}/offsets/{batch_id - 1}"
    )
    return json.loads(offset_entry.splitlines()[1])["batchWatermarkMs"]
