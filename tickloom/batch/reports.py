"""Batch reports and exports over bounded input."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import files
from tickloom.catalog import get_analysis
from tickloom.functions.clock import TEN_MINUTE_WINDOWS, Windows, utc_date
from tickloom.functions.text import format_tick_line
from tickloom.operators.quotes import FAIL, find_invalid_lines
from tickloom.sinks.partitions import (
    get_reprocessed_dates,
    overwrite_folder,
    write_by_date,
)
from tickloom.sinks.reports import archive_stale_reports
from tickloom.sources.feed import TEXT, naming_lines, read_feed
from tickloom.workspace import cached


def replay_feed_folder(
    spark: SparkSession,
    analysis: str,
    input_folder: str,
    output_folder: str,
    *,
    layout: str = TEXT,
    on_error: str = FAIL,
    windows: Windows = TEN_MINUTE_WINDOWS,
    signed_single_loss: bool = False,
) -> None:
    """Write the reports that streaming the feed folder would have produced. A rerun replaces all previous reports."""
    analysis_spec = get_analysis(analysis, signed_single_loss)
    measures = analysis_spec.measure(
        read_feed(spark, input_folder, layout, numbered=False), windows, on_error
    )
    is_rerun = files.exists(spark, output_folder)
    with naming_lines(spark, input_folder), cached(measures):
        analysis_spec.write_reports(measures, output_folder)
        if is_rerun:
            archive_stale_reports(analysis_spec.conclude(measures), output_folder)


def quarantine_bad_input(lines: DataFrame, path: str) -> DataFrame:
    """Quarantine each fully or partly invalid line with its raw text and ``faults``, and return the table."""
    arrival_date = utc_date("arrived_at")
    invalid_lines = find_invalid_lines(lines).withColumn("arrival_date", arrival_date)
    return write_by_date(
        invalid_lines,
        path,
        "arrival_date",
        redone=get_reprocessed_dates(lines, arrival_date, path),
    )


def export_tick_lines(ticks: DataFrame, folder: str) -> DataFrame:
    """Write each tick as a line of UTF-8 text, overwriting any previous export. Return the lines with ``tick_id``."""
    lines = ticks.select("tick_id", format_tick_line().alias("line_text"))
    overwrite_folder(
        ticks.sparkSession,
        folder,
        lines.select("line_text").write.text,
        prefixes=("part-",),
    )
    return lines
