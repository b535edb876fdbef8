"""Tick validation, deduplication and ordering, and per-bar price changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.indicators import price_change
from tickloom.functions.numbers import is_finite

TICK_ORDER = ("ts", "tick_id")


def usable(
    ticks: DataFrame,
    finite: Sequence[str] = (),
    positive: Sequence[str] = (),
    present: Sequence[str] = ("symbol", "ts"),
) -> DataFrame:
    """Filter to ticks that pass the given column checks.

    Columns in ``finite`` must be finite, those in ``positive`` finite and positive, and those in ``present`` non-null.
    """
    is_valid = F.lit(True)
    for name in present:
        is_valid &= F.col(name).isNotNull()
    for name in (*finite, *positive):
        is_valid &= is_finite(name)
    for name in positive:
        is_valid &= F.col(name) > 0
    return ticks.filter(is_valid)


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Drop redelivered ticks, which are exact duplicate rows with the same ``tick_id``."""
    # Including the only string column in the key lets Spark use a hash aggregate instead of a sort aggregate.
    return ticks.dropDuplicates(["tick_id", "symbol"])


def tick_order() -> Column:
    """Return a numeric sort key for ``(ts, tick_id)``. Unlike a struct, it does not force a sort aggregate."""
    return F.expr(f"CAST(unix_micros(ts) AS DECIMAL(18)) * {2**64}BD + tick_id")


def earliest(column: str) -> Column:
    """Return an aggregate that takes ``column`` from each group's first tick, ordered by ``(ts, tick_id)``."""
    return F.min_by(column, tick_order())


def latest(column: str) -> Column:
    """Return an aggregate that takes ``column`` from each group's last tick, ordered by ``(ts, tick_id)``."""
    return F.max_by(column, tick_order())


def select_measure(ticks: DataFrame, *measures: str) -> DataFrame:
    """Select ``symbol``, ``ts`` and ``measures`` from ticks where all of those measures are finite."""
    return usable(ticks, finite=measures).select("symbol", "ts", *measures)


def bar_change(ticks: DataFrame) -> DataFrame:
    """Add each bar's ``price_change`` from open to close and its ``direction``: gain, loss or flat."""
    change = price_change()
    direction = F.when(change > 0, "gain").when(change < 0, "loss").otherwise("flat")
    bars = usable(ticks, finite=["open", "close"], present=[])
    return bars.withColumns({"price_change": change, "direction": direction})


def gain_bars(ticks: DataFrame) -> DataFrame:
    """Return the bars that closed above their open."""
    return bar_change(ticks).filter(F.col("price_change") > 0)


def loss_bars(ticks: DataFrame) -> DataFrame:
    """Return the bars that closed below their open."""
    return bar_change(ticks).filter(F.col("price_change") < 0)
