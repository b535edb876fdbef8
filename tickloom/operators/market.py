"""Market-wide analytics built on aggregates per window and symbol.

Each starts with a single aggregation over the ticks. Downstream window functions see at most one row per symbol and
window, so a heavily traded symbol or a burst of trading does not skew their partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    DAY_MS,
    TEN_MINUTE_WINDOWS,
    Windows,
    utc_date,
    window_date,
)
from tickloom.functions.indicators import rsi_from_totals
from tickloom.functions.numbers import round_for_comparison
from tickloom.operators.analyses import highest_volume
from tickloom.operators.ranking import top_ranked, place
from tickloom.operators.ticks import usable
from tickloom.operators.totals import with_window_end, total_volume, window_measures

UNKNOWN = "unknown"
WILDCARD = "*"

_REQUIRED_BAR_FIELDS = ("open", "close", "volume")


def window_summary(
    ticks: DataFrame, windows: Windows = TEN_MINUTE_WINDOWS
) -> DataFrame:
    """Compute all four analyses per window and symbol, flagging each window's profit and volume leaders."""
    profit = F.col("profit")
    summary = window_measures(ticks, _REQUIRED_BAR_FIELDS, windows).select(
        "window",
        "symbol",
        "tick_count",
        "avg_close",
        "total_volume",
        "profit",
        rsi_from_totals(F.col("total_gain"), F.col("total_loss")).alias("rsi"),
        ((place(round_for_comparison(profit)) == 1) & (profit > 0)).alias(
            "profit_leader"
        ),
        (place(F.col("total_volume")) == 1).alias("volume_leader"),
    )
    return with_window_end(summary)


def leader_streaks(
    ticks: DataFrame, windows: Windows = TEN_MINUTE_WINDOWS
) -> DataFrame:
    """Find streaks of consecutive windows in which the same symbol had the highest volume."""
    # Gaps and islands: window end and win count advance together within a streak, so their difference identifies it.
    win_count = (
        F.row_number()
        .over(Window.partitionBy("symbol").orderBy("window_end_ms"))
        .cast("long")
    )
    return (
        highest_volume(ticks, windows)
        .withColumn("run", F.col("window_end_ms") - win_count * windows.slide_ms)
        .groupBy("symbol", "run")
        .agg(
            F.min("window_end_ms").alias("first_end_ms"),
            F.max("window_end_ms").alias("last_end_ms"),
            F.count("*").alias("window_count"),
        )
        .select("first_end_ms", "last_end_ms", "symbol", "window_count")
    )


def daily_leaderboard(
    ticks: DataFrame, listings: DataFrame, windows: Windows = TEN_MINUTE_WINDOWS
) -> DataFrame:
    """Count the windows per day in which each symbol ranked first by profit, by volume and by both."""
    most_profitable = top_ranked(round_for_comparison("profit"), "profit")
    winners = with_window_end(
        window_measures(ticks, _REQUIRED_BAR_FIELDS, windows)
        .groupBy("window")
        .agg(
            F.when(most_profitable["profit"] > 0, most_profitable["symbol"]).alias(
                "by_profit"
            ),
            top_ranked(F.col("total_volume"))["symbol"].alias("by_volume"),
        )
    )
    is_profit_leader = F.col("symbol") == F.col("by_profit")
    is_volume_leader = F.col("symbol") == F.col("by_volume")
    win_counts = (
        winners.withColumn(
            "symbol", F.explode(F.array_distinct(F.array("by_profit", "by_volume")))
        )
        .filter(F.col("symbol").isNotNull())
        .groupBy(window_date(windows).alias("trade_date"), "symbol")
        .agg(
            F.count_if(is_profit_leader).alias("profit_wins"),
            F.count_if(is_volume_leader).alias("volume_wins"),
            F.count_if(is_profit_leader & is_volume_leader).alias("double_wins"),
        )
    )
    enriched = win_counts.join(
        listings.select("symbol", "company_name"), "symbol", "left"
    )
    return enriched.select(
        "trade_date",
        "symbol",
        "company_name",
        "profit_wins",
        "volume_wins",
        "double_wins",
    )


def market_breadth(
    ticks: DataFrame, windows: Windows = TEN_MINUTE_WINDOWS
) -> DataFrame:
    """Compute advancing and declining symbol counts and volumes per window, with the intraday advance-decline line."""
    change = F.col("move")

    def sum_volume_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("total_volume")).otherwise(0.0))

    breadth = (
        with_window_end(window_measures(ticks, _REQUIRED_BAR_FIELDS, windows))
        .withColumn(
            "move", round_for_comparison(F.col("avg_close") - F.col("avg_open"))
        )
        .groupBy("window_end_ms")
        .agg(
            F.count_if(change > 0).alias("advancing"),
            F.count_if(change < 0).alias("declining"),
            F.count_if(change == 0).alias("unchanged"),
            sum_volume_if(change > 0).alias("up_volume"),
            sum_volume_if(change < 0).alias("down_volume"),
        )
    )
    intraday_window = Window.partitionBy(window_date(windows)).orderBy("window_end_ms")
    return breadth.withColumn(
        "breadth_line",
        F.sum(F.col("advancing") - F.col("declining")).over(intraday_window),
    )


def sector_rollup(ticks: DataFrame, listings: DataFrame) -> DataFrame:
    """Roll up daily volume and turnover to the industry, sector and market levels."""
    daily_totals = (
        usable(ticks, finite=["close", "volume"])
        .groupBy(utc_date("ts").alias("trade_date"), "symbol")
        .agg(
            F.sum("volume").alias("volume"),
            F.sum(F.col("close") * F.col("volume")).alias("turnover"),
        )
    )
    group_cols = ["trade_date", "sector", "industry"]
    all_sectors = F.grouping("sector") == 1
    all_industries = F.grouping("industry") == 1
    grain = (
        F.when(all_sectors, "market")
        .when(all_industries, "sector")
        .otherwise("industry")
    )
    rollup = (
        with_sector(daily_totals, listings)
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            grain.alias("grain"),
            F.count("*").alias("symbol_count"),
            F.sum("volume").alias("total_volume"),
            F.sum("turnover").alias("turnover"),
        )
    )
    labelled = rollup.fillna(WILDCARD, ["sector", "industry"])
    return labelled.select(
        "trade_date",
        "grain",
        "sector",
        "industry",
        "symbol_count",
        "total_volume",
        "turnover",
    )


def sector_leaders(volumes: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each sector's highest-volume symbol and total volume, given total volumes per window and symbol."""
    sectors = (
        with_sector(volumes, listings)
        .groupBy("window", "sector")
        .agg(
            top_ranked(F.col("total_volume"), "total_volume").alias("top"),
            F.sum("total_volume").alias("sector_volume"),
        )
    )
    return with_window_end(
        sectors.select(
            "window", "sector", "top.symbol", "top.total_volume", "sector_volume"
        )
    )


def with_sector(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Add each symbol's ``sector`` and ``industry``, defaulting to ``unknown`` when missing from ``listings``."""
    sector_lookup = listings.select("symbol", "sector", "industry")
    return df.join(sector_lookup, "symbol", "left").fillna(
        UNKNOWN, ["sector", "industry"]
    )


def relative_volume(
    ticks: DataFrame, windows: Windows = TEN_MINUTE_WINDOWS, days: int = 7
) -> DataFrame:
    """Compare each window's volume with the symbol's mean at the same time of day over the preceding ``days``."""
    volumes = with_window_end(total_volume(ticks.filter(F.col("volume") >= 0), windows))
    time_of_day_window = Window.partitionBy(
        "symbol", F.pmod("window_end_ms", F.lit(DAY_MS))
    ).orderBy("window_end_ms")
    baseline_volume = F.avg("total_volume").over(
        time_of_day_window.rangeBetween(-days * DAY_MS, -DAY_MS)
    )
    with_baseline = volumes.select(
        "window_end_ms", "symbol", "total_volume", baseline_volume.alias("usual_volume")
    )
    return with_baseline.withColumn(
        "volume_ratio", F.try_divide("total_volume", "usual_volume")
    )
