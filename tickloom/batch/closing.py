"""End-of-day job that reconciles tick counts and publishes official daily prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_date
from tickloom.operators.revisions import corrected_values, consolidate_revisions
from tickloom.operators.tick_quality import validity_violations
from tickloom.operators.ticks import TICK_ORDER
from tickloom.sinks.partitions import write_by_date
from tickloom.workspace import store

ACCEPTED, REJECTED, CANCELLED = OUTCOMES = ("accepted", "rejected", "cancelled")


def validate_ticks(
    ticks: DataFrame, revisions: DataFrame, listings: DataFrame
) -> DataFrame:
    """Deduplicate and correct ticks, adding ``is_listed``, ``outcome`` and the first matching rejection ``reason``."""
    listed_symbols = listings.select("symbol", F.lit(True).alias("is_listed"))
    violations = validity_violations() | {"unlisted_symbol": ~F.col("is_listed")}
    reason = F.coalesce(
        *(F.when(is_violated, rule) for rule, is_violated in violations.items())
    )
    outcome = (
        F.when(F.col("cancelled"), CANCELLED)
        .when(F.col("reason").isNull(), ACCEPTED)
        .otherwise(REJECTED)
    )
    # Deduplicate on tick_id alone so that the join with the revisions can reuse the same shuffle.
    return (
        ticks.dropDuplicates(["tick_id"])
        .join(consolidate_revisions(revisions), "tick_id", "left")
        .join(listed_symbols, "symbol", "left")
        .fillna({"is_listed": False})
        .withColumns(corrected_values())
        .withColumn("reason", reason)
        .select(*ticks.columns, "is_listed", "reason", outcome.alias("outcome"))
    )


def publish_daily_prices(
    ticks: DataFrame, revisions: DataFrame, listings: DataFrame, folder: str
) -> DataFrame:
    """Write rejected ticks to ``quarantine`` and daily prices per listed symbol to ``prices``, and return the prices.

    Prices are published only if outcome counts sum to the distinct tick count. A rerun overwrites the affected dates.
    """
    date_columns = {"trade_date": utc_date("ts"), "load_date": utc_date("received_at")}
    validated_df = store(
        validate_ticks(ticks, revisions, listings).withColumns(date_columns),
        "judged-ticks",
    )
    outcome = F.col("outcome")
    count_exprs = [
        F.count_if(outcome == name).alias(f"{name}_ticks") for name in OUTCOMES
    ]
    trade_dates, load_dates, *counts = validated_df.agg(
        *map(F.collect_set, date_columns), *count_exprs
    ).first()

    rejected_df = validated_df.filter(outcome == REJECTED).select(
        *ticks.columns, "reason", "load_date"
    )
    write_by_date(rejected_df, f"{folder}/quarantine", "load_date", redone=load_dates)
    if sum(counts) != (input_count := ticks.select("tick_id").distinct().count()):
        raise ArithmeticError(
            f"{input_count} ticks were read, but their outcomes are {dict(zip(OUTCOMES, counts))}"
        )

    def when_accepted(value: Column) -> Column:
        return F.when(outcome == ACCEPTED, value)

    sort_key = when_accepted(F.struct(*TICK_ORDER))
    prices = (
        validated_df.filter(F.col("is_listed") & F.col("ts").isNotNull())
        .groupBy("trade_date", "symbol")
        .agg(
            F.min_by("open", sort_key).alias("open"),
            F.max(when_accepted(F.col("high"))).alias("high"),
            F.min(when_accepted(F.col("low"))).alias("low"),
            F.max_by("close", sort_key).alias("close"),
            F.sum(when_accepted(F.col("volume"))).alias("volume"),
            *count_exprs,
        )
    )
    return write_by_date(prices, f"{folder}/prices", redone=trade_dates)
