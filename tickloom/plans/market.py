"""Market, sector and watchlist reports."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import market, portfolios, watchlists
from tickloom.sources.tables import LISTINGS, SHARE_SPLITS, TICKS, WATCHLIST_ENTRIES


def leader_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive windows with the same highest-volume symbol.

    Streaks distinguish sustained interest in a symbol from a single large trade.
    """
    return market.leader_streaks(TICKS.read(spark, data_dir))


def daily_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows per day in which each company ranked first by profit and by volume.

    Summarizes hundreds of per-window reports in a daily leaderboard.
    """
    return market.daily_leaderboard(
        TICKS.read(spark, data_dir), LISTINGS.read(spark, data_dir)
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute advancing and declining counts and volume per window, plus the intraday advance-decline line.

    Shows whether a move is market-wide or driven by a few symbols.
    """
    return market.market_breadth(TICKS.read(spark, data_dir))


def sector_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily volume and turnover to industry, sector and market level.

    Unclassified symbols are grouped under ``unknown`` so that totals reconcile across levels.
    """
    return market.sector_rollup(
        TICKS.read(spark, data_dir), LISTINGS.read(spark, data_dir)
    )


def sector_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted five-minute price index for each sector, with a base value of 100.

    Share splits and constituent additions do not move the index, so sectors are comparable over any period.
    """
    return portfolios.sector_price_index(
        *(table.read(spark, data_dir) for table in (TICKS, LISTINGS, SHARE_SPLITS))
    )


def relative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each window's volume to the symbol's baseline for that time of day.

    The baseline is the preceding week's average, which accounts for volume peaks at the open and close.
    """
    return market.relative_volume(TICKS.read(spark, data_dir))


def watchlist_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows in which each symbol led its watchlist by profit, with its best profit among them.

    A symbol is ranked only in windows that end while it is on the watchlist.
    """
    return watchlists.watchlist_winners(
        TICKS.read(spark, data_dir), WATCHLIST_ENTRIES.read(spark, data_dir)
    )


def watchlist_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each watchlist entry's price when added with its price when removed, or its latest price if active.

    The price ratio measures the entry's performance. Prices are not split-adjusted.
    """
    return watchlists.watchlist_performance(
        TICKS.read(spark, data_dir), WATCHLIST_ENTRIES.read(spark, data_dir)
    )


def watchlist_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical 95% value at risk (VaR) and expected shortfall for each current watchlist.

    VaR is the smallest of the worst 5% of hourly losses, and expected shortfall is their mean.
    """
    return portfolios.watchlist_value_at_risk(
        TICKS.read(spark, data_dir), WATCHLIST_ENTRIES.read(spark, data_dir)
    )
