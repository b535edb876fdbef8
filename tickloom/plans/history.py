"""Event-time windowed analyses over the stored tick history."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.batch.backfill import backfill, write_and_join_gains_losses
from tickloom.batch.reports import export_tick_lines
from tickloom.functions.clock import Windows
from tickloom.operators import analyses, market, ranking, ticks
from tickloom.operators.totals import with_window_end, window_profits
from tickloom.sources.tables import TICKS
from tickloom.workspace import new_temp_path


def moving_average_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the average close and tick count per window and symbol.

    The table is partitioned by date, so a single day can be reprocessed after late or corrected data.
    """
    return _backfill(spark, data_dir, analyses.moving_average)


def max_profit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the most profitable symbol per window.

    The symbol is null if none gained. Downstream jobs can read this table instead of the text reports.
    """
    return _backfill(spark, data_dir, analyses.max_profit).drop("message")


def rsi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the RSI per window and symbol.

    Only symbols with both a gain and a loss in the window are included.
    """
    return _backfill(spark, data_dir, analyses.rsi).drop("loss_count")


def highest_volume_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the highest-volume symbol per window.

    Volumes are used as received, including zero and negative values.
    """
    return _backfill(spark, data_dir, analyses.highest_volume).drop("message")


def window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a wide table of average close, volume, profit and RSI per window and symbol.

    Two flags mark each window's profit and volume leaders, so dashboards need no joins.
    """
    return _backfill(spark, data_dir, market.window_summary)


def rank_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by profit in each historical window.

    This shows how close the runners-up were. Symbols that did not gain have zero profit and rank last.
    """
    return with_window_end(
        ranking.rank_by_profit(window_profits(TICKS.read(spark, data_dir)))
    )


def join_gains_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write separate gains and losses tables, then join them to compute relative strength.

    Each table is useful on its own because it also includes symbols that moved in only one direction.
    """
    return write_and_join_gains_losses(
        TICKS.read(spark, data_dir), new_temp_path(spark, "moves")
    )


def bar_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's close minus its open and label it gain, loss or flat.

    These changes are the input to the RSI calculation.
    """
    return ticks.bar_change(TICKS.read(spark, data_dir)).select(
        "tick_id", "symbol", "ts", "price_change", "direction"
    )


def tick_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all ticks as plain text for tools that cannot read Parquet.

    The line format is ``symbol,volume,high,low,close,open``, without quoting.
    """
    return export_tick_lines(
        TICKS.read(spark, data_dir), new_temp_path(spark, "tick_lines")
    )


def _backfill(
    spark: SparkSession,
    data_dir: str,
    compute: Callable[[DataFrame, Windows], DataFrame],
) -> DataFrame:
    return backfill(
        TICKS.read(spark, data_dir), compute, new_temp_path(spark, compute.__name__)
    ).drop("trade_date")
