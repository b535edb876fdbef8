"""DuckDB reference queries for the feed jobs."""

from tickloom.plans.common_sql import (
    gains_losses_sql,
    filtered_quotes_sql,
    top_profits_sql,
    top_volumes_sql,
    volumes_sql,
    windowed_sql,
)

_CLOSES = filtered_quotes_sql("close", also="sound")
_BARS = filtered_quotes_sql("open", "close", also="sound")
_VOLUMES = filtered_quotes_sql("volume")

MOVING_AVERAGE = f"SELECT window_end_ms, symbol, avg(close) AS avg_close FROM {windowed_sql(_CLOSES)} GROUP BY ALL"

# The message contains a full-precision floating-point mean, so it is omitted here and checked against the profit.
MOST_PROFITABLE_SYMBOLS = f"SELECT * FROM {top_profits_sql(_BARS)}"

RSI = f"SELECT window_end_ms, symbol, rsi FROM {gains_losses_sql(_BARS)}"

HIGHEST_VOLUME = f"SELECT window_end_ms, symbol, total_volume, message FROM {top_volumes_sql(_VOLUMES)}"

RSI_SIGNED_SINGLE_LOSS = f"""
SELECT window_end_ms, symbol, loss_count,
    CASE WHEN round(total_gain + loss, 9) = 0 THEN '-Infinity'::DOUBLE
         ELSE 100 - 100 / (1 + (total_gain / 10) / (loss / 10)) END AS rsi
FROM (SELECT *, if(loss_count = 1, -total_loss, total_loss) AS loss FROM {gains_losses_sql(_BARS)})
"""

REPLAY_FEED_FOLDER = f"""
SELECT analysis, window_end_ms, count(*) AS line_count FROM (
    SELECT 'moving_average' AS analysis, window_end_ms FROM ({MOVING_AVERAGE})
    UNION ALL SELECT 'max_profit', window_end_ms FROM ({MOST_PROFITABLE_SYMBOLS})
    UNION ALL SELECT 'rsi', window_end_ms FROM ({RSI})
    UNION ALL SELECT 'highest_volume', window_end_ms FROM ({HIGHEST_VOLUME})
) GROUP BY ALL
"""

RESUME_AFTER_STOP = f"SELECT window_end_ms, symbol, tick_count AS quote_count, total_volume FROM {volumes_sql(_VOLUMES)}"

RANK_BY_VOLUME = f"""
SELECT window_end_ms, symbol, total_volume,
    row_number() OVER (PARTITION BY window_end_ms ORDER BY total_volume DESC, symbol)::INTEGER AS volume_rank
FROM {volumes_sql(_VOLUMES)}
"""

SHORT_WINDOW_VOLUME = f"""
SELECT window_end_ms - 240000 AS window_start_ms, window_end_ms, symbol, sum(volume) AS total_volume
FROM {windowed_sql(_VOLUMES, slide_ms=120_000)} GROUP BY ALL
"""
