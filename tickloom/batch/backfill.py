"""Backfill windowed results from the tick history into tables partitioned by the window's UTC start date."""

import datetime
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    DAY_MS,
    TEN_MINUTE_WINDOWS,
    Windows,
    sliding_window,
    utc_date,
    window_date,
)
from tickloom.operators import totals
from tickloom.sinks.partitions import get_reprocessed_dates, write_by_date


def backfill(
    ticks: DataFrame,
    transform: Callable[[DataFrame, Windows], DataFrame],
    path: str,
    dates: Collection[datetime.date] = (),
    windows: Windows = TEN_MINUTE_WINDOWS,
) -> DataFrame:
    """Write the results of ``transform`` for the given dates, or for all ticks by default, and return the table.

    Other partitions are unchanged. A reprocessed date that no longer has any results is cleared.
    """
    if dates:
        # The last windows of a date extend past midnight into the next date.
        start_ts = _timestamp_from_date(min(dates), 0)
        end_ts = _timestamp_from_date(max(dates), DAY_MS + windows.length_ms)
        ticks = ticks.filter((F.col("ts") >= start_ts) & (F.col("ts") < end_ts))
    results = transform(ticks, windows).withColumn("trade_date", window_date(windows))
    results = results.filter(F.col("trade_date").isin(*dates)) if dates else results
    return write_by_date(
        results, path, redone=dates or _get_affected_dates(ticks, path, windows)
    )


def write_and_join_gains_losses(
    ticks: DataFrame, folder: str, windows: Windows = TEN_MINUTE_WINDOWS
) -> DataFrame:
    """Write the ``gains`` and ``losses`` tables under ``folder``, then join them and return the relative strengths."""

    def write_table(df: DataFrame, table_name: str) -> DataFrame:
        dated_df = df.withColumn("trade_date", utc_date("window.start"))
        return write_by_date(
            dated_df, f"{folder}/{table_name}", redone=affected_dates
        ).drop("trade_date")

    affected_dates = _get_affected_dates(ticks, folder, windows)
    gains = write_table(totals.total_gains(ticks, windows), "gains")
    losses = write_table(totals.total_losses(ticks, windows), "losses")
    return totals.with_window_end(totals.join_gains_losses(gains, losses))


def _get_affected_dates(
    ticks: DataFrame, path: str, windows: Windows
) -> list[datetime.date]:
    """Return the dates to overwrite: the start date of every window that contains a tick, even an invalid one."""
    return get_reprocessed_dates(
        ticks.select(sliding_window("ts", windows)), utc_date("window.start"), path
    )


def _timestamp_from_date(date: datetime.date, offset_ms: int) -> Column:
    return F.timestamp_millis(
        F.unix_date(F.lit(date)).cast("long") * DAY_MS + offset_ms
    )
