"""Equal-weighted portfolio analytics: sector price indices and watchlist value at risk."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import HOUR_MS, period_start_ms, slot_date, slot_end_ms
from tickloom.operators.lanes import plan_salts
from tickloom.operators.ticks import earliest, latest, usable
from tickloom.workspace import materialize

BASE_INDEX_LEVEL = 100


def sector_price_index(
    ticks: DataFrame, listings: DataFrame, share_splits: DataFrame
) -> DataFrame:
    """Compute each sector's chain-linked ``index_level`` (base 100) for every five-minute slot in which it trades.

    Each step is the geometric mean of the constituents' split-adjusted price ratios. A symbol becomes a constituent
    after its first slot and is treated as unchanged when it has no ticks, so only slots with ticks are processed.
    """
    closes = (
        usable(ticks, positive=["close"])
        .groupBy("symbol", slot_end_ms())
        .agg(latest("close").alias("close"))
    )
    split = F.struct(
        "ex_date", F.log(F.col("new_shares") / F.col("old_shares")).alias("log_ratio")
    )
    valid_splits = share_splits.distinct().filter(
        (F.col("new_shares") > 0) & (F.col("old_shares") > 0)
    )
    splits = valid_splits.groupBy("symbol").agg(F.collect_list(split).alias("splits"))

    current = F.struct(slot_date().alias("date"), F.log("close").alias("log_close"))
    previous = F.col("before")
    effective_splits = F.filter(
        "splits", lambda s: (s.ex_date > previous.date) & (s.ex_date <= current.date)
    )
    split_adjustment = F.zeroifnull(
        F.aggregate(effective_splits.log_ratio, F.lit(0.0), lambda acc, x: acc + x)
    )
    sector_returns = (
        closes.join(listings.select("symbol", "sector").dropna(), "symbol")
        .join(splits, "symbol", "left")
        .withColumn(
            "before",
            F.lag(current).over(Window.partitionBy("symbol").orderBy("slot_end_ms")),
        )
        .groupBy("sector", "slot_end_ms")
        .agg(
            F.sum(current.log_close - previous.log_close + split_adjustment).alias(
                "log_ratios"
            ),
            F.count_if(previous.isNull()).alias("joining"),
        )
    )
    sector_window = Window.partitionBy("sector").orderBy("slot_end_ms")
    log_growth = F.zeroifnull(
        F.sum(F.try_divide("log_ratios", "member_count")).over(sector_window)
    )
    with_counts = sector_returns.withColumn(
        "member_count", F.sum("joining").over(sector_window) - F.col("joining")
    )
    return with_counts.select(
        "sector",
        "slot_end_ms",
        "member_count",
        (BASE_INDEX_LEVEL * F.exp(log_growth)).alias("index_level"),
    )


def watchlist_value_at_risk(
    ticks: DataFrame, entries: DataFrame, one_in: int = 20
) -> DataFrame:
    """Compute historical hourly value at risk and expected shortfall for each watchlist's current members.

    The tail is the worst ``1 / one_in`` of the hours in which any member traded. ``value_at_risk`` is the smallest tail
    loss and ``expected_shortfall`` is the mean tail loss. A member with no ticks in an hour has a zero return, and
    symbols that never traded are excluded. Watchlists with identical members are deduplicated and computed once.
    """
    by_hour = usable(ticks, positive=["open", "close"]).groupBy(
        "symbol", period_start_ms("ts", HOUR_MS).alias("hour")
    )
    returns = materialize(
        by_hour.agg((latest("close") / earliest("open") - 1).alias("return"))
    )
    active_entries = entries.filter(F.col("removed_at").isNull()).join(
        returns.select("symbol").distinct(), "symbol"
    )
    basket_hash = F.struct(
        *(F.xxhash64(F.lit(half), "members").alias(half) for half in ("high", "low"))
    )
    watchlists = active_entries.groupBy("watchlist_id").agg(
        F.sort_array(F.collect_set("symbol")).alias("members")
    )
    watchlists = materialize(watchlists.withColumn("basket", basket_hash))
    member_count = F.size("members").cast("long").alias("member_count")
    members = materialize(
        watchlists.select(
            "basket", member_count, F.explode("members").alias("symbol")
        ).distinct()
    )

    basket_window = Window.partitionBy("basket")
    risk_metrics = (
        plan_salts(members, ["symbol"])
        .join(members, returns, "basket")
        .groupBy("basket", "member_count", "hour")
        .agg((0 - F.sum("return") / F.col("member_count")).alias("loss"))
        .withColumn("scenario_count", F.count("*").over(basket_window))
        .withColumn("place", F.row_number().over(basket_window.orderBy(F.desc("loss"))))
        .filter(F.col("place") <= F.ceil(F.col("scenario_count") / one_in))
        .groupBy("basket", "member_count", "scenario_count")
        .agg(
            F.min("loss").alias("value_at_risk"),
            F.avg("loss").alias("expected_shortfall"),
        )
    )
    watchlist_baskets = watchlists.select("watchlist_id", "basket")
    return (
        plan_salts(watchlist_baskets, ["basket"])
        .join(watchlist_baskets, risk_metrics, "watchlist_id")
        .drop("basket")
    )
