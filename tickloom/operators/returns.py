"""Five-minute returns, used to compare symbols with each other and with the market."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import slot_end_ms
from tickloom.functions.indicators import bar_return
from tickloom.functions.numbers import clip
from tickloom.operators.ticks import deduplicate_ticks, usable

# Returns with a population standard deviation at or below this threshold are treated as constant.
FLAT_DEVIATION = 1e-9


def slot_returns(ticks: DataFrame) -> DataFrame:
    """Compute ``slot_return``, the mean bar return per symbol and non-empty five-minute slot."""
    bars = deduplicate_ticks(usable(ticks, positive=["open", "close"]))
    return bars.groupBy("symbol", slot_end_ms()).agg(
        F.avg(bar_return()).alias("slot_return")
    )


def return_histories(ticks: DataFrame) -> DataFrame:
    """Return one row per symbol, with ``slot_count, mean, deviation`` and the arrays ``slots`` and ``returns``.

    Row size scales with the date range (at most 288 values per day), not with the number of ticks.
    """
    history = F.sort_array(F.collect_list(F.struct("slot_end_ms", "slot_return")))
    histories = (
        slot_returns(ticks)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("slot_count"),
            F.avg("slot_return").alias("mean"),
            F.stddev_pop("slot_return").alias("deviation"),
            history.alias("history"),
        )
    )
    array_cols = {
        "slots": F.col("history.slot_end_ms"),
        "returns": F.col("history.slot_return"),
    }
    return histories.withColumns(array_cols).drop("history")


def return_matrix(
    histories: pa.Table | pa.RecordBatch, slots: np.ndarray
) -> np.ndarray:
    """Build a matrix with one row per history and one column per entry of the sorted ``slots``. Gaps are NaN."""
    row_indices = np.repeat(
        np.arange(len(histories)), histories["slot_count"].to_numpy()
    )
    col_indices = np.searchsorted(slots, pc.list_flatten(histories["slots"]).to_numpy())
    matrix = np.full((len(histories), len(slots)), np.nan)
    matrix[row_indices, col_indices] = pc.list_flatten(histories["returns"]).to_numpy()
    return matrix


def market_beta(ticks: DataFrame, min_slots: int = 20) -> DataFrame:
    """Compute each symbol's beta (least-squares slope) and correlation against the equal-weighted market return."""
    symbol_return = F.col("slot_return")
    market_return = F.col("market_return")
    moments = (
        slot_returns(ticks)
        .withColumn(
            "market_return",
            F.avg(symbol_return).over(Window.partitionBy("slot_end_ms")),
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("slot_count"),
            F.covar_pop(symbol_return, market_return).alias("covariance"),
            F.stddev_pop(symbol_return).alias("own_deviation"),
            F.stddev_pop(market_return).alias("market_deviation"),
        )
    )
    covariance, symbol_stddev, market_stddev = map(
        F.col, ["covariance", "own_deviation", "market_deviation"]
    )
    has_variance = (symbol_stddev > FLAT_DEVIATION) & (market_stddev > FLAT_DEVIATION)
    return moments.filter((F.col("slot_count") >= min_slots) & has_variance).select(
        "symbol",
        "slot_count",
        (covariance / (market_stddev * market_stddev)).alias("beta"),
        clip(covariance / (symbol_stddev * market_stddev), -1.0, 1.0).alias(
            "correlation"
        ),
    )
