"""DuckDB reference queries for the windowed analyses over the tick history."""

from tickloom.plans.common_sql import (
    GAIN,
    LOSS,
    PROFIT,
    gains_losses_sql,
    number_text,
    profits_sql,
    ticks_sql,
    top_profits_sql,
    top_volumes_sql,
    windowed_sql,
)

_BARS = ticks_sql("open", "close")

MOVING_AVERAGE_HISTORY = f"""
SELECT window_end_ms, symbol, count(*) AS tick_count, avg(close) AS avg_close
FROM {windowed_sql(ticks_sql("close"))} GROUP BY ALL
"""

MAX_PROFIT_HISTORY = f"SELECT * FROM {top_profits_sql(_BARS)}"

RSI_HISTORY = f"SELECT window_end_ms, symbol, rsi FROM {gains_losses_sql(_BARS)}"

HIGHEST_VOLUME_HISTORY = f"SELECT window_end_ms, symbol, total_volume FROM {top_volumes_sql(ticks_sql('volume'))}"

WINDOW_SUMMARY = f"""
SELECT *,
    profit > 0 AND row_number() OVER (PARTITION BY window_end_ms ORDER BY round(profit, 9) DESC, symbol) = 1
        AS profit_leader,
    row_number() OVER (PARTITION BY window_end_ms ORDER BY total_volume DESC, symbol) = 1 AS volume_leader
FROM (
    SELECT window_end_ms, symbol, count(*) AS tick_count, avg(close) AS avg_close, sum(volume) AS total_volume,
        {PROFIT} AS profit, 100 * {GAIN} / ({GAIN} + {LOSS}) AS rsi
    FROM {windowed_sql(ticks_sql("open", "close", "volume"))} GROUP BY window_end_ms, symbol
)
"""

RANK_BY_PROFIT = f"""
SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY round(profit, 9) DESC, symbol)::INTEGER AS profit_rank
FROM {profits_sql(_BARS)}
"""

JOIN_GAINS_LOSSES = f"SELECT * EXCLUDE (rsi) FROM {gains_losses_sql(_BARS)}"

BAR_CHANGE = """
SELECT tick_id, symbol, ts, close - open AS price_change,
    CASE WHEN close > open THEN 'gain' WHEN close < open THEN 'loss' ELSE 'flat' END AS direction
FROM ticks WHERE isfinite(open) AND isfinite(close)
"""

_PRINTED_FIELDS = [
    "symbol",
    *map(number_text, ["volume", "high", "low", "close", "open"]),
]

TICK_LINE = f"""
SELECT tick_id, concat_ws(',', {", ".join(f"coalesce({field}, 'null')" for field in _PRINTED_FIELDS)}) AS line_text
FROM ticks
"""
