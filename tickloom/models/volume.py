"""Forecast a symbol's traded volume for the next five minutes, on a log scale."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import SLOT_MS, slot_date, slot_end_ms
from tickloom.functions.numbers import clip
from tickloom.models.supervised import Learner
from tickloom.operators.ticks import deduplicate_ticks, usable

# Cap the log volume so that exponentiating it cannot overflow a double.
_MAX_LOG_VOLUME = 700.0

VOLUME_LEARNER = Learner(
    features=(
        "log_volume",
        "log_ticks",
        "recent_volume",
        "hour_volume",
        "hour_ticks",
        "usual_volume",
        "quiet_tail",
        "pause",
    ),
    estimator=lambda: LinearRegression(
        solver="normal", weightCol="weight", regParam=1e-4
    ),
    estimate=lambda: F.col("prediction"),
    untrained=lambda: F.col("log_volume"),
)


def volume_examples(ticks: DataFrame) -> DataFrame:
    """Build features for each symbol and slot with ticks.

    ``label`` is ln(1 + ``next_volume``), and is null if the next slot has no ticks.
    """
    slots = (
        deduplicate_ticks(usable(ticks, finite=["volume"]).filter(F.col("volume") >= 0))
        .groupBy("symbol", slot_end_ms())
        .agg(
            F.sum("volume").alias("volume"),
            F.log(F.count("*")).alias("log_ticks"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn("log_volume", F.log1p("volume"))
    )
    symbol_window = Window.partitionBy("symbol").orderBy("slot_end_ms")
    recent_window = symbol_window.rowsBetween(-2, Window.currentRow)
    hour_window = symbol_window.rowsBetween(-11, Window.currentRow)
    expanding_window = symbol_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slot_end = F.col("slot_end_ms")
    examples = slots.select(
        "symbol",
        "slot_end_ms",
        slot_date().alias("trade_date"),
        F.max("volume")
        .over(symbol_window.rangeBetween(SLOT_MS, SLOT_MS))
        .alias("next_volume"),
        "log_volume",
        "log_ticks",
        F.avg("log_volume").over(recent_window).alias("recent_volume"),
        F.avg("log_volume").over(hour_window).alias("hour_volume"),
        F.avg("log_ticks").over(hour_window).alias("hour_ticks"),
        F.avg("log_volume").over(expanding_window).alias("usual_volume"),
        ((slot_end - F.unix_millis("last_ts")) / SLOT_MS).alias("quiet_tail"),
        F.zeroifnull(
            F.log((slot_end - F.lag(slot_end).over(symbol_window)) / SLOT_MS)
        ).alias("pause"),
    )
    return examples.withColumn("label", F.log1p("next_volume"))


def forecast_volume(ticks: DataFrame, model_path: str) -> DataFrame:
    """Train and save the model, and return the last day's ``next_volume`` and ``predicted_volume`` for each slot."""
    scored = VOLUME_LEARNER.hold_out_last_day(volume_examples(ticks), model_path)
    predicted = F.expm1(clip(F.col("estimate"), 0.0, _MAX_LOG_VOLUME))
    return scored.select(
        "symbol", "slot_end_ms", "next_volume", predicted.alias("predicted_volume")
    )
