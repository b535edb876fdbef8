"""Publish all four analyses on a wall-clock schedule.

A bulletin is written at every slide interval, even if no quotes arrived, so a missing one means the job is down.
"""

import time
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickloom.catalog import ANALYSES, RULES
from tickloom.functions.clock import (
    SECOND_MS,
    TEN_MINUTE_WINDOWS,
    Windows,
    output_id,
    sliding_window,
)
from tickloom.operators.quotes import FAIL, parse_per_rule
from tickloom.operators.totals import measures_for_fields
from tickloom.sinks.increment_log import IncrementLog
from tickloom.sinks.reports import write_reports
from tickloom.sources.feed import TEXT, naming_lines, read_feed
from tickloom.streaming.run import (
    Clock,
    Run,
    StreamJob,
    job_metadata_folder,
    run_windowed_stream,
    drop_heartbeats,
)

WALL_CLOCK_RUN = Run(wall_clock=True)
NO_QUOTES_MESSAGE = "No usable quotes"


def watch_by_wall_clock(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run: Run = WALL_CLOCK_RUN,
    *,
    launched_at_seconds: int | None = None,
    layout: str = TEXT,
    on_error: str = FAIL,
    windows: Windows = TEN_MINUTE_WINDOWS,
) -> StreamJob:
    """Publish bulletins for files that arrive at or after the launch time (epoch seconds, defaulting to now).

    Slide intervals are aligned to the launch time. A bulletin is named ``fired_at_ms=<time>`` and has a line
    ``<analysis>: <report line>`` for each result. Passing the launch time of an earlier run resumes that run.
    The job's ``read()`` returns the line count per analysis for each bulletin.
    """
    launch_seconds = (
        int(time.time()) if launched_at_seconds is None else launched_at_seconds
    )
    windows = replace(
        windows,
        offset_seconds=(launch_seconds - windows.length_seconds)
        % windows.slide_seconds,
    )
    state_dir = job_metadata_folder(output_folder, f"launch-{launch_seconds}")
    measures_log = IncrementLog(spark, f"{state_dir}/measures")
    bulletin_log = IncrementLog(spark, f"{state_dir}/bulletins")
    line_counts = {
        f"{name}_lines": F.count_if(F.col("analysis") == name) for name in ANALYSES
    }
    bulletin_log.declare(
        StructType(
            [StructField(name, LongType()) for name in ("fired_at_ms", *line_counts)]
        )
    )

    def publish_bulletins(closed_windows_df: DataFrame, batch_id: int) -> None:
        if (measures_df := measures_log.append(batch_id, closed_windows_df)) is None:
            return
        previous_df = measures_log.newest(before=batch_id)
        since_ms = (
            launch_seconds * SECOND_MS
            if previous_df is None
            else _last_window_end_ms(previous_df)
        )
        schedule_df = spark.range(
            since_ms + windows.slide_ms,
            _last_window_end_ms(measures_df) + 1,
            windows.slide_ms,
        )
        results_df = schedule_df.toDF("fired_at_ms").join(
            _build_analysis_results(measures_df), "fired_at_ms", "left"
        )
        line = F.coalesce(
            F.concat("analysis", F.lit(": "), "line"), F.lit(NO_QUOTES_MESSAGE)
        )
        write_reports(
            results_df.withColumn("line", line), output_folder, named_by="fired_at_ms"
        )
        counts_df = results_df.groupBy("fired_at_ms").agg(
            *(count.alias(name) for name, count in line_counts.items())
        )
        bulletin_log.append(batch_id, counts_df)

    feed_df = read_feed(
        spark,
        input_folder,
        layout,
        streaming=True,
        numbered=False,
        batch_bytes=run.batch_bytes,
    )
    since_launch = F.col("arrived_at") >= F.timestamp_seconds(F.lit(launch_seconds))
    clock = Clock.of_windows(run, feed_df.filter(since_launch), "arrived_at", windows)
    query = run_windowed_stream(
        _aggregate_measures(clock.with_beats().filter(since_launch), windows, on_error),
        clock,
        state_dir,
        publish_bulletins,
    )
    return StreamJob(
        query, bulletin_log.read, partial(naming_lines, spark, input_folder)
    )


def _aggregate_measures(
    feed_df: DataFrame, windows: Windows, on_error: str
) -> DataFrame:
    """Compute the measures for all analyses in a single aggregation.

    Every input row, including heartbeats, is also grouped under a null ``rule`` so windows without quotes still close.
    """
    ticks_df = parse_per_rule(drop_heartbeats(feed_df), RULES, on_error)
    combined_df = ticks_df.unionByName(
        feed_df.select(F.col("arrived_at").alias("ts")), allowMissingColumns=True
    )
    return combined_df.groupBy(sliding_window("ts", windows), "rule", "symbol").agg(
        *measures_for_fields(ticks_df.columns)
    )


def _build_analysis_results(measures_df: DataFrame) -> DataFrame:
    result_dfs = (
        analysis.report_lines(measures_df.filter(F.col("rule") == name)).withColumn(
            "analysis", F.lit(name)
        )
        for name, analysis in ANALYSES.items()
    )
    return reduce(DataFrame.unionByName, result_dfs).withColumnRenamed(
        "window_end_ms", "fired_at_ms"
    )


def _last_window_end_ms(measures_df: DataFrame) -> int:
    return measures_df.agg(F.max(output_id())).first()[0]
