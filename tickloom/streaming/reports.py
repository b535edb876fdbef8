"""Stream the quote feed and publish one of the four analyses as text reports."""

import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import files
from tickloom.catalog import get_analysis
from tickloom.functions.clock import TEN_MINUTE_WINDOWS, Windows
from tickloom.operators.quotes import FAIL
from tickloom.sinks.increment_log import IncrementLog
from tickloom.sources.feed import TEXT, naming_lines, read_feed
from tickloom.sources.file_log import supports_file_log, log_new_files
from tickloom.streaming.run import (
    LIVE,
    Clock,
    Mode,
    Run,
    StreamJob,
    job_metadata_folder,
    run_windowed_stream,
)


def watch_feed(
    spark: SparkSession,
    analysis: str,
    input_folder: str,
    output_folder: str,
    run: Run = LIVE,
    *,
    layout: str = TEXT,
    on_error: str = FAIL,
    windows: Windows = TEN_MINUTE_WINDOWS,
    signed_single_loss: bool = False,
    from_launch: bool = False,
) -> StreamJob:
    """Run one analysis on existing and new files in a feed folder, reporting each window as it closes.

    ``from_launch`` skips files that arrived before the job was first started with that option. The launch time
    persists across restarts, so files that arrive while the job is down are still processed.

    Reports are named by window end, so rewriting one after a failure is idempotent. The job also stores the results
    as typed rows, which its ``read()`` returns.

    If the first run uses catch-up or finish mode on a mounted folder of text files, the job tracks them in a file
    log, which scales to any number of files. If it is then restarted in live mode, each micro-batch reads the files
    discovered by the previous one.
    """
    selected_analysis = get_analysis(analysis, signed_single_loss)
    file_log_path = (
        _resolve_file_log_path(spark, input_folder, output_folder, run)
        if layout == TEXT
        else None
    )
    feed_df = read_feed(
        spark,
        input_folder,
        layout,
        streaming=True,
        numbered=False,
        batch_bytes=run.batch_bytes,
        file_log=file_log_path,
    )
    if from_launch:
        feed_df = feed_df.filter(
            F.col("arrived_at")
            >= F.timestamp_seconds(F.lit(_launch_seconds(spark, output_folder)))
        )
    clock = Clock.of_windows(run, feed_df, "arrived_at", windows)
    results_log = IncrementLog(spark, job_metadata_folder(output_folder, "results"))

    def publish_reports(closed_windows_df: DataFrame, batch_id: int) -> None:
        if not closed_windows_df.isEmpty():
            results_log.append(batch_id, selected_analysis.conclude(closed_windows_df))
            selected_analysis.write_reports(closed_windows_df, output_folder)
        if file_log_path and run.mode == Mode.LIVE:
            log_new_files(
                closed_windows_df.sparkSession,
                input_folder,
                file_log_path,
                run.batch_bytes,
            )

    measures_df = selected_analysis.measure(clock.timed(), windows, on_error)
    results_log.declare(selected_analysis.conclude(measures_df).schema)
    query = run_windowed_stream(measures_df, clock, output_folder, publish_reports)
    return StreamJob(
        query, results_log.read, partial(naming_lines, spark, input_folder)
    )


def _resolve_file_log_path(
    spark: SparkSession, input_folder: str, output_folder: str, run: Run
) -> str | None:
    """Return the job's file log path, or None if it uses none. A checkpoint is tied to its original source type."""
    log_path = job_metadata_folder(output_folder, "files")
    if files.exists(spark, log_path):
        return log_path
    is_first_run = not files.exists(
        spark, job_metadata_folder(output_folder, "checkpoint")
    )
    return (
        log_path
        if is_first_run
        and run.mode != Mode.LIVE
        and supports_file_log(spark, input_folder, log_path)
        else None
    )


def _launch_seconds(spark: SparkSession, output_folder: str) -> int:
    launch_path = job_metadata_folder(output_folder, "launch")
    if not files.exists(spark, launch_path):
        files.write_text_atomically(spark, launch_path, str(int(time.time())))
    return int(files.read_text(spark, launch_path))
