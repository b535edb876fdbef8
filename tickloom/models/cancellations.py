"""Predict how likely the source is to cancel a tick, based on anomalies in previously cancelled ticks."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import slot_end_ms, utc_date
from tickloom.functions.numbers import finite_or_null
from tickloom.functions.wire import BAR_FIELDS, PRICE_FIELDS
from tickloom.models.supervised import Learner, even_odds, positive_probability
from tickloom.operators.lanes import plan_salts
from tickloom.operators.revisions import CANCEL
from tickloom.operators.ticks import deduplicate_ticks, usable

# Each measure is a ratio, encoded as one binary feature per threshold. The model learns a weight for each threshold.
_FEATURE_THRESHOLDS = {
    "wick": (1.02, 1.05, 1.2),
    "jump": (1.2, 3, 7),
    "surge": (10, 30, 100),
}
_DEFECT_FLAGS = ("swapped", "non_positive_price", "negative_volume", "incomplete")
_LOOKBACK_SLOTS = 7

CANCELLATION_LEARNER = Learner(
    features=(
        *_DEFECT_FLAGS,
        *(
            f"{measure}_{i}"
            for measure, thresholds in _FEATURE_THRESHOLDS.items()
            for i in range(len(thresholds))
        ),
    ),
    estimator=lambda: LogisticRegression(
        family="binomial", weightCol="weight", regParam=1e-3, tol=1e-5
    ),
    estimate=positive_probability,
    untrained=even_odds,
    discrete=True,
)


def tick_symptoms(ticks: DataFrame) -> DataFrame:
    """Build anomaly features for each tick with a ``ts``, from its own values and its symbol's preceding slots."""
    valid_ticks = usable(ticks, present=["ts"]).select(
        "tick_id",
        "symbol",
        slot_end_ms(),
        utc_date("ts").alias("trade_date"),
        *(finite_or_null(F.col(name)).alias(name) for name in BAR_FIELDS),
    )
    bars = deduplicate_ticks(valid_ticks)
    join_keys = ["symbol", "slot_end_ms"]
    salt_plan = plan_salts(valid_ticks, join_keys)
    joined = salt_plan.deal(bars, "tick_id").join(
        salt_plan.copy(_baseline_levels(bars)), [*join_keys, "lane"], "left"
    )
    return joined.select("tick_id", "trade_date", *_feature_columns())


def score_cancelled_ticks(
    ticks: DataFrame, revisions: DataFrame, model_path: str
) -> DataFrame:
    """Train and save the model, and return the ``label`` and ``score`` for each tick on the last day."""
    cancelled = (
        revisions.filter(F.col("kind") == CANCEL)
        .select("tick_id", F.lit(1).alias("label"))
        .distinct()
    )
    examples = (
        tick_symptoms(ticks).join(cancelled, "tick_id", "left").fillna({"label": 0})
    )
    scored = CANCELLATION_LEARNER.hold_out_last_day(examples, model_path)
    return scored.select("tick_id", "label", F.col("estimate").alias("score"))


def _feature_columns() -> list[Column]:
    """Build the feature columns from a tick's finite values and its symbol's baseline levels."""
    defect_flags = [
        F.col("high") < F.col("low"),
        F.least(*PRICE_FIELDS) <= 0,
        F.col("volume") < 0,
        F.greatest(*(F.col(name).isNull() for name in ("symbol", *BAR_FIELDS))),
    ]
    body_top = F.greatest("open", "close")
    body_bottom = F.least("open", "close")
    ratios = {
        "wick": F.greatest(
            F.try_divide("high", body_top), F.try_divide(body_bottom, "low")
        ),
        "jump": F.exp(
            F.greatest(
                *(
                    F.abs(F.log(name) - F.col("usual_log_price"))
                    for name in ("open", "close")
                )
            )
        ),
        "surge": F.exp(F.log1p("volume") - F.col("usual_log_volume")),
    }
    flags = [
        *defect_flags,
        *(
            ratios[name] > threshold
            for name, thresholds in _FEATURE_THRESHOLDS.items()
            for threshold in thresholds
        ),
    ]
    return [
        flag.eqNullSafe(True).alias(name)
        for name, flag in zip(CANCELLATION_LEARNER.features, flags, strict=True)
    ]


def _baseline_levels(bars: DataFrame) -> DataFrame:
    """Compute the rolling median log price and log volume over the preceding slots, per symbol and slot."""
    lookback_window = (
        Window.partitionBy("symbol")
        .orderBy("slot_end_ms")
        .rowsBetween(-_LOOKBACK_SLOTS, -1)
    )

    def rolling_median(name: str) -> Column:
        sorted_values = F.sort_array(F.collect_list(name).over(lookback_window))
        return F.get(sorted_values, F.shiftright(F.size(sorted_values), 1)).alias(
            f"usual_{name}"
        )

    slots = bars.groupBy("symbol", "slot_end_ms").agg(
        F.avg(F.log("close")).alias("log_price"),
        F.avg(F.log("volume")).alias("log_volume"),
    )
    return slots.select(
        "symbol",
        "slot_end_ms",
        rolling_median("log_price"),
        rolling_median("log_volume"),
    )
