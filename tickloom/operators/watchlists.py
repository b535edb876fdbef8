"""Analyses of user-defined watchlists.

An entry is active during ``[added_at, removed_at)``. A null ``removed_at`` makes the interval open-ended.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import MAX_TIMESTAMP_MS, TEN_MINUTE_WINDOWS, Windows
from tickloom.functions.numbers import is_finite
from tickloom.operators.first_passage import find_first_passages
from tickloom.operators.lanes import plan_salts
from tickloom.operators.ranking import rank_by_profit
from tickloom.operators.series import segment_series, max_of
from tickloom.operators.ticks import usable
from tickloom.operators.totals import window_profits
from tickloom.session import shuffle_partitions, skewed_task_count
from tickloom.workspace import materialize

# Windows are grouped into blocks of 2**6, so a symbol's watchlist membership fits in one 64-bit mask per block.
_BLOCK_BITS = 6
_LAST_BIT = 2**_BLOCK_BITS - 1

_TICK, _ADDED, _REMOVED = range(3)


def watchlist_winners(
    ticks: DataFrame, entries: DataFrame, windows: Windows = TEN_MINUTE_WINDOWS
) -> DataFrame:
    """Count the windows in which each symbol was a watchlist's most profitable member, with its best profit in them.

    Watchlists with identical membership throughout a block of windows share a basket, which is evaluated only once.
    """
    gains = materialize(_ranked_gains(ticks, windows))
    baskets = materialize(
        _build_baskets(entries, gains.agg(F.collect_set("block")).scalar(), windows)
    )
    members = baskets.select("basket", "block", F.posexplode("members")).select(
        "basket", "block", "pos", "col.*"
    )
    salt_plan = plan_salts(entries, ["symbol"])
    # Hint a sort-merge join: members compress so well that Spark would underestimate their size and broadcast them.
    # After the join a basket has one row per symbol, so even a very large watchlist fits in one task.
    wins = (
        salt_plan.deal(members.distinct(), "basket")
        .join(salt_plan.copy(gains).hint("merge"), ["symbol", "block", "lane"])
        .repartition(skewed_task_count(ticks.sparkSession), "basket")
        .select("basket", "pos", "mask", F.inline("gains"))
        .filter(F.bit_get("mask", "bit") == 1)
        .groupBy("basket", "bit")
        .agg(
            F.min_by("pos", "profit_rank").alias("pos"),
            F.min_by("profit", "profit_rank").alias("profit"),
        )
        .groupBy("basket", "pos")
        .agg(F.count("*").alias("wins"), F.max("profit").alias("best_profit"))
    )
    return (
        baskets.join(wins.hint("merge"), "basket")
        .groupBy("watchlist_id", F.col("members")[F.col("pos")].symbol.alias("symbol"))
        .agg(F.sum("wins").alias("wins"), F.max("best_profit").alias("best_profit"))
    )


def watchlist_performance(ticks: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each entry's close as of ``added_at`` and ``removed_at`` (the latest if still active), and their ratio.

    This is an as-of join: add and remove events are unioned with the symbol's ticks and the close is forward-filled.
    """
    closes = usable(ticks, positive=["close"]).select(
        "symbol",
        "ts",
        F.lit(_TICK).alias("event"),
        F.col("tick_id").alias("id"),
        "close",
    )
    end_ts = F.coalesce("removed_at", F.timestamp_millis(F.lit(MAX_TIMESTAMP_MS)))
    entry_events = entries.select(
        "symbol",
        F.col("entry_id").alias("id"),
        "watchlist_id",
        F.explode(
            F.create_map(F.lit(_ADDED), "added_at", F.lit(_REMOVED), end_ts)
        ).alias("event", "ts"),
    )
    events = closes.unionByName(entry_events, allowMissingColumns=True)
    series = segment_series(
        events, ["symbol"], ["close", "watchlist_id"], order=["ts", "event", "id"]
    )
    event = F.col("event")
    filled_events = series.running(
        last_tick=max_of(F.when(event == _TICK, F.struct("ts", "id", "close")))
    )

    def close_at(event_type: int) -> Column:
        return F.max(F.when(event == event_type, F.col("last_tick.close")))

    return (
        filled_events.filter(event != _TICK)
        .groupBy(F.col("id").alias("entry_id"), "watchlist_id", "symbol")
        .agg(
            close_at(_ADDED).alias("start_close"), close_at(_REMOVED).alias("end_close")
        )
        .withColumn("price_ratio", F.col("end_close") / F.col("start_close"))
    )


def target_hits(ticks: DataFrame, entries: DataFrame) -> DataFrame:
    """Find the first tick received while each entry is active that closes at or above its target price, if any."""
    closes = usable(ticks, finite=["close"], present=["symbol"]).withColumn(
        "at_us", F.unix_micros("received_at")
    )
    targets = entries.filter(is_finite("target_price")).select(
        "entry_id",
        "watchlist_id",
        "symbol",
        F.unix_micros("added_at").alias("since_us"),
        F.unix_micros("removed_at").alias("until_us"),
        F.col("target_price").alias("level"),
    )
    active_hits = find_first_passages(closes, targets).filter(
        F.col("until_us").isNull() | (F.col("at_us") < F.col("until_us"))
    )
    received_at = F.timestamp_micros("at_us").alias("received_at")
    return active_hits.select(
        "entry_id", "watchlist_id", "symbol", "tick_id", received_at, "close"
    )


def entry_blocks(
    entries: DataFrame, blocks: Column, windows: Windows = TEN_MINUTE_WINDOWS
) -> DataFrame:
    """Explode each entry into one row per overlapping ``block`` in ``blocks``, with a ``mask`` of its active windows."""
    first = F.col("first_window")
    last = F.col("last_window")
    end_ts = F.coalesce("removed_at", F.timestamp_millis(F.lit(MAX_TIMESTAMP_MS)))
    window_bounds = {
        "first_window": _first_window_from(F.col("added_at"), windows),
        "last_window": _first_window_from(end_ts, windows) - 1,
    }
    active_blocks = F.filter(
        "blocks",
        lambda block: block.between(
            *(F.shiftright(bound, _BLOCK_BITS) for bound in (first, last))
        ),
    )
    block_start = F.shiftleft("block", _BLOCK_BITS)
    bit_bounds = {
        "first_bit": F.greatest(first - block_start, F.lit(0)),
        "last_bit": F.least(last - block_start, F.lit(_LAST_BIT)),
    }
    mask = F.expr(
        f"shiftleft(-1L, int(first_bit)) & shiftrightunsigned(-1L, {_LAST_BIT} - int(last_bit))"
    )
    return (
        entries.withColumns({**window_bounds, "blocks": blocks})
        .filter(first <= last)
        .withColumn("block", F.explode(active_blocks))
        .withColumns(bit_bounds)
        .select(*entries.columns, "block", mask.alias("mask"))
    )


def _first_window_from(ts: Column, windows: Windows) -> Column:
    """Return the index of the first window that ends at or after ``ts``."""
    slide_us = F.lit(windows.slide_ms * 1000)
    elapsed_us = F.unix_micros(ts) - (windows.offset_ms + windows.length_ms) * 1000
    return F.rint((elapsed_us + F.pmod(-elapsed_us, slide_us)) / slide_us).cast("long")


def _ranked_gains(ticks: DataFrame, windows: Windows) -> DataFrame:
    """Collect profitable windows into a ``gains`` array per symbol and block, each with its ``bit`` position."""
    window_index = _first_window_from(F.col("window.end"), windows)
    gain = F.struct(
        window_index.bitwiseAND(_LAST_BIT).cast("int").alias("bit"),
        "profit_rank",
        "profit",
    )
    return (
        rank_by_profit(window_profits(ticks, windows).filter(F.col("profit") > 0))
        .groupBy("symbol", F.shiftright(window_index, _BLOCK_BITS).alias("block"))
        .agg(F.collect_list(gain).alias("gains"))
    )


def _build_baskets(entries: DataFrame, blocks: Column, windows: Windows) -> DataFrame:
    """Return sorted ``members`` per watchlist and block, with a 128-bit ``basket`` hash for deduplication.

    Each member is a ``symbol`` and a ``mask`` of the windows that ended while any of its entries was active.
    """
    members = F.sort_array(F.collect_list(F.struct("symbol", "mask")))
    basket_hash = F.struct(
        *(
            F.xxhash64(F.lit(half), "block", "members").alias(half)
            for half in ("high", "low")
        )
    )
    return (
        entry_blocks(
            entries.repartition(shuffle_partitions(entries.sparkSession), "entry_id"),
            blocks,
            windows,
        )
        .groupBy("watchlist_id", "block", "symbol")
        .agg(F.bit_or("mask").alias("mask"))
        .groupBy("watchlist_id", "block")
        .agg(members.alias("members"))
        .withColumn("basket", basket_hash)
    )
