"""Approximate distinct counts, quantiles and heavy hitters, each with a known error bound."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import sketches
from tickloom.sinks.partitions import write_by_date
from tickloom.sources.tables import TICKS
from tickloom.streaming import boards, windowed
from tickloom.streaming.replay import replay
from tickloom.workspace import new_temp_path


def approx_bar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbol-minutes loaded, per day and in total.

    A 16 KB sketch is stored per day, so any date range can be queried without scanning ticks.
    """
    daily_sketches = sketches.bar_sketches(TICKS.read(spark, data_dir))
    return sketches.estimate_bar_coverage(
        write_by_date(daily_sketches, new_temp_path(spark, "bar_sketches"), "load_date")
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each symbol's single-bar returns using a sketch.

    The tail quantiles are a starting point for risk limits and alert thresholds.
    """
    return sketches.return_quantiles(TICKS.read(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tick arrival delay per hour: the median, two upper percentiles and the maximum.

    Rising delays warn that windows will start dropping late ticks.
    """
    return replay(spark, TICKS, data_dir, windowed.delay_quantiles)


def approx_volume_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily heavy hitters by volume over the tick stream, using 400 counters per day.

    State size is independent of the number of symbols.
    """
    return replay(
        spark,
        TICKS.only("symbol", "volume"),
        data_dir,
        boards.volume_leaders,
        increments=2,
    )
