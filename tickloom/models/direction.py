"""Predict whether a symbol will have a positive return in the next five minutes."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import SLOT_MS, slot_date, slot_end_ms
from tickloom.functions.indicators import price_change
from tickloom.functions.numbers import clip, round_for_comparison, finite_or_null
from tickloom.models.supervised import Learner, even_odds, positive_probability
from tickloom.operators.ticks import deduplicate_ticks, usable

# Slot returns are clipped to this magnitude so that one bad print cannot dominate a symbol's scale.
_MAX_MOVE = 0.01

DIRECTION_LEARNER = Learner(
    features=(
        "side",
        "move",
        "recent_move",
        "strength",
        "rise_rate",
        "flat_rate",
        "volume_surprise",
        "market_side",
    ),
    estimator=lambda: LogisticRegression(
        family="binomial", weightCol="weight", regParam=0.01, tol=1e-5
    ),
    estimate=positive_probability,
    untrained=even_odds,
)


def direction_examples(ticks: DataFrame) -> DataFrame:
    """Build features in the range [-1, 1] for each symbol and slot with ticks.

    ``label`` indicates whether the next slot's return is positive, and is null if that slot has no ticks.
    """
    slots = (
        deduplicate_ticks(usable(ticks, positive=["open", "close"]))
        .groupBy("symbol", slot_end_ms())
        .agg(
            F.signum(round_for_comparison(F.avg("close") - F.avg("open"))).alias(
                "sign"
            ),
            clip(F.avg("close") / F.avg("open") - 1, -_MAX_MOVE, _MAX_MOVE).alias(
                "slot_return"
            ),
            F.try_divide(F.sum(price_change()), F.sum(F.abs(price_change()))).alias(
                "balance"
            ),
            F.log1p(
                F.sum(F.greatest(finite_or_null(F.col("volume")), F.lit(0.0)))
            ).alias("log_volume"),
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy("slot_end_ms")
    short_window = symbol_window.rowsBetween(-3, -1)
    long_window = symbol_window.rowsBetween(-23, Window.currentRow)
    expanding_window = symbol_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sign = F.col("sign")
    scale = F.avg(F.abs("slot_return")).over(long_window)
    features = {
        "side": sign,
        "move": F.tanh(F.try_divide("slot_return", 2 * scale)),
        "recent_move": F.tanh(
            F.try_divide(F.avg("slot_return").over(short_window), scale)
        ),
        "strength": F.col("balance"),
        "rise_rate": F.avg((sign > 0).cast("double")).over(expanding_window),
        "flat_rate": F.avg((sign == 0).cast("double")).over(expanding_window),
        "volume_surprise": F.tanh(
            F.col("log_volume") - F.avg("log_volume").over(long_window)
        ),
        "market_side": F.avg(sign).over(Window.partitionBy("slot_end_ms")),
    }
    return slots.select(
        "symbol",
        "slot_end_ms",
        slot_date().alias("trade_date"),
        (F.max(sign).over(symbol_window.rangeBetween(SLOT_MS, SLOT_MS)) > 0)
        .cast("int")
        .alias("label"),
        *(
            F.nanvl(F.zeroifnull(value), F.lit(0.0)).alias(name)
            for name, value in features.items()
        ),
    )


def predict_next_direction(ticks: DataFrame, model_path: str) -> DataFrame:
    """Train and save the model, and return the last day's ``label`` and predicted ``probability`` for each slot."""
    scored = DIRECTION_LEARNER.hold_out_last_day(direction_examples(ticks), model_path)
    return scored.select(
        "symbol", "slot_end_ms", "label", F.col("estimate").alias("probability")
    )
