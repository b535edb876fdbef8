"""Jobs that run over the recorded ``feed_lines`` feed and drop malformed input."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.batch import reports as batch_reports
from tickloom.catalog import ANALYSES
from tickloom.functions.clock import Windows
from tickloom.operators.quotes import DROP
from tickloom.sinks.reports import read_reports
from tickloom.sources.feed import RECORDED
from tickloom.sources.tables import FEED_LINES
from tickloom.streaming import windowed
from tickloom.streaming.bulletins import watch_by_wall_clock
from tickloom.streaming.replay import replay_table, replay
from tickloom.streaming.reports import watch_feed
from tickloom.workspace import new_temp_path


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a report of each symbol's average close, writing one text file per window.

    Averaging over ten minutes of arrival time smooths out individual polls. Resent quotes are not deduplicated.
    """
    return _run_feed_analysis(spark, data_dir, "moving_average").drop("tick_count")


def max_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a one-line report of the symbol whose average close most exceeds its average open.

    This identifies each window's top gainer. If no symbol gained, the report says so instead.
    """
    return _run_feed_analysis(spark, data_dir, "max_profit")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a report of each symbol's relative strength index (RSI), from 0 to 100.

    High values suggest a symbol is overbought and low values oversold. RSI requires both a rising and a falling bar.
    """
    return _run_feed_analysis(spark, data_dir, "rsi").drop("loss_count")


def highest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a one-line report of the symbol with the highest trading volume.

    This identifies each window's most active symbol. Prices are not read, so quotes with invalid prices still count.
    """
    return _run_feed_analysis(spark, data_dir, "highest_volume")


def rsi_signed_single_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the RSI report using the legacy calculation, for comparison with archived results.

    If a window has exactly one falling bar, its loss stays negative, so RSI can fall outside the range 0 to 100.
    """
    return _run_feed_analysis(spark, data_dir, "rsi", signed_single_loss=True)


def replay_feed_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write text reports for all four analyses of a completed feed and return their line counts.

    Use this to regenerate reports after an outage or a correction. It needs no streaming state.
    """

    def generate_reports(analysis: str) -> DataFrame:
        feed_path = FEED_LINES.path(data_dir)
        output_path = new_temp_path(spark, analysis)
        batch_reports.replay_feed_folder(
            spark, analysis, feed_path, output_path, layout=RECORDED, on_error=DROP
        )
        return read_reports(spark, output_path).withColumn("analysis", F.lit(analysis))

    lines = reduce(DataFrame.unionByName, map(generate_reports, ANALYSES))
    return lines.groupBy("analysis", "window_end_ms").agg(
        F.count("*").alias("line_count")
    )


def wall_clock_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a combined report for every five minutes since the first file and return the line counts.

    Empty intervals also get a report, so consumers can distinguish an idle market from a stopped job.
    """
    (start_seconds,) = (
        FEED_LINES.read(spark, data_dir)
        .agg(F.unix_seconds(F.min("arrived_at")))
        .first()
    )
    output_path = new_temp_path(spark, "bulletins")
    for input_path, run in replay_table(spark, FEED_LINES, data_dir):
        job = watch_by_wall_clock(
            spark,
            input_path,
            output_path,
            run,
            launched_at_seconds=start_seconds,
            layout=RECORDED,
            on_error=DROP,
        )
        job.wait()
    return job.read()


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise checkpoint recovery by computing volume totals across two restarts.

    The second run finishes the feed and the third finds no new data. Totals must match an uninterrupted run.
    """
    output_path = new_temp_path(spark, "volumes")
    for input_path, run in replay_table(spark, FEED_LINES, data_dir, increments=2):
        lines = FEED_LINES.load(spark, input_path, streaming=True)
        windowed.feed_volumes(lines, output_path, run, on_error=DROP).wait()
    return (
        windowed.feed_volumes(lines, output_path, run, on_error=DROP)
        .wait()
        .read()
        .drop("window_start_ms")
    )


def rank_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by trading volume in each window of the streaming feed.

    This is the full ranking behind the highest-volume report. A window is written only once it is complete.
    """
    return replay(spark, FEED_LINES, data_dir, windowed.volume_ranking, on_error=DROP)


def short_window_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream volume per symbol over four-minute windows that slide every two minutes.

    These detect volume spikes sooner than the default windows.
    """
    short_windows = Windows(length_seconds=240, slide_seconds=120)
    return replay(
        spark,
        FEED_LINES,
        data_dir,
        windowed.feed_volumes,
        windows=short_windows,
        on_error=DROP,
    ).drop("quote_count")


def _run_feed_analysis(
    spark: SparkSession, data_dir: str, analysis: str, **options: bool
) -> DataFrame:
    output_path = new_temp_path(spark, analysis)
    for input_path, run in replay_table(spark, FEED_LINES, data_dir):
        job = watch_feed(
            spark,
            analysis,
            input_path,
            output_path,
            run,
            layout=RECORDED,
            on_error=DROP,
            **options
        ).wait()
    return job.read()
