"""DuckDB queries for the individual stages of the four analyses."""

from tickloom.plans.common_sql import (
    FEED_QUOTES,
    gains_losses_sql,
    number_text,
    profits_sql,
    filtered_quotes_sql,
    ticks_sql,
    top_volumes_sql,
    volumes_sql,
    windowed_sql,
)
from tickloom.plans.history_sql import BAR_CHANGE
from tickloom.plans.loading_sql import INGEST_FEED_TICKS, MERGE_PRICE_TOTALS

_BARS = ticks_sql("open", "close")
_VOLUME_PAIR = f"'(' || symbol || ',' || {number_text('total_volume')} || ')'"

EXPLODE_QUOTES = f"SELECT file_name, line_no, quote_no, symbol, quote ->> '$.timestamp' AS sent_time FROM {FEED_QUOTES}"

PARSE_TICKS = INGEST_FEED_TICKS

PARSE_VOLUMES = f"SELECT file_name, line_no, quote_no, symbol, ts, bar_time, volume FROM {filtered_quotes_sql('volume')}"

SELECT_MEASURE = f"SELECT symbol, ts, close FROM {ticks_sql('close')}"

GAIN_BARS = f"SELECT * EXCLUDE (direction) FROM ({BAR_CHANGE}) WHERE direction = 'gain'"

LOSS_BARS = f"SELECT * EXCLUDE (direction) FROM ({BAR_CHANGE}) WHERE direction = 'loss'"

SLIDING_WINDOW = f"""
SELECT tick_id, ts, to_timestamp(window_end_ms // 1000 - 600) AS window_start,
    to_timestamp(window_end_ms // 1000) AS window_end
FROM {windowed_sql("ticks")} WHERE ts IS NOT NULL
"""

OUTPUT_ID = f"SELECT window_end_ms, count(*) AS line_count FROM {windowed_sql('feed_lines', 'arrived_at')} GROUP BY ALL"

PRICE_TOTALS = MERGE_PRICE_TOTALS

AVERAGE_PRICE = f"""
SELECT window_end_ms, symbol, count(*) AS tick_count, avg(open) AS avg_open
FROM {windowed_sql(ticks_sql("open"))} GROUP BY ALL
"""

TOTAL_VOLUME = f"SELECT * FROM {volumes_sql(ticks_sql('volume'))}"

TOTAL_GAINS = f"""
SELECT window_end_ms, symbol, count(*) AS gain_count, sum(close - open) AS total_gain
FROM {windowed_sql(_BARS)} WHERE close > open GROUP BY ALL
"""

TOTAL_LOSSES = f"""
SELECT window_end_ms, symbol, count(*) AS loss_count, sum(open - close) AS total_loss
FROM {windowed_sql(_BARS)} WHERE close < open GROUP BY ALL
"""

NET_PROFIT = f"SELECT * FROM {profits_sql(_BARS)}"

RELATIVE_STRENGTH = (
    f"SELECT window_end_ms, symbol, relative_strength FROM {gains_losses_sql(_BARS)}"
)

RSI_FROM_STRENGTH = f"SELECT window_end_ms, symbol, relative_strength, rsi FROM {gains_losses_sql(_BARS)}"

TOP_PER_WINDOW = f"SELECT window_end_ms, symbol, total_volume, tick_count FROM {top_volumes_sql(ticks_sql('volume'))}"

VOLUME_MESSAGE = (
    f"SELECT window_end_ms, message FROM {top_volumes_sql(ticks_sql('volume'))}"
)

PAIR_LINE = f"SELECT window_end_ms, {_VOLUME_PAIR} AS line FROM {volumes_sql(ticks_sql('volume'))}"

_ESCAPED_LINE = r"replace(replace(line, chr(10), '\n'), chr(13), '\r') AS line"

WRITE_WINDOW_PAIRS = f"""
SELECT window_end_ms, {_ESCAPED_LINE} FROM (SELECT *, {_VOLUME_PAIR} AS line FROM {volumes_sql(filtered_quotes_sql("volume"))})
"""

WRITE_WINDOW_REPORT = f"""
SELECT window_end_ms, {_ESCAPED_LINE} FROM (SELECT *, message AS line FROM {top_volumes_sql(filtered_quotes_sql("volume"))})
"""
