"""DuckDB reference queries for the streaming jobs' output after all input has been processed."""

from tickloom.plans.common_sql import (
    TOPIC_QUOTES,
    utc_date_sql,
    gains_losses_sql,
    filtered_quotes_sql,
    ticks_sql,
    volumes_sql,
    windowed_sql,
)

JOIN_CLOSE_OPEN = f"""
SELECT *, if(round(avg_close - avg_open, 9) > 0, avg_close - avg_open, 0) AS net_profit FROM (
    SELECT window_end_ms, symbol,
        avg(close) FILTER (isfinite(close)) AS avg_close, avg(open) FILTER (isfinite(open)) AS avg_open
    FROM {windowed_sql("ticks", "received_at")} WHERE symbol IS NOT NULL GROUP BY ALL
) WHERE avg_close IS NOT NULL AND avg_open IS NOT NULL
"""

STREAM_EVENT_TIME_AVERAGE = f"""
SELECT window_end_ms, symbol, count(*) AS tick_count, avg(close) AS avg_close
FROM {windowed_sql(ticks_sql("close"))} WHERE epoch_us(received_at) < (window_end_ms + 60000) * 1000 GROUP BY ALL
"""

STREAM_QUOTE_SESSIONS = """
WITH marked AS (
    SELECT symbol, received_at,
        coalesce(epoch_us(received_at) - lag(epoch_us(received_at)) OVER arrivals > 900000000, true) AS starts
    FROM (SELECT DISTINCT * FROM ticks WHERE symbol IS NOT NULL)
    WINDOW arrivals AS (PARTITION BY symbol ORDER BY received_at)
)
SELECT symbol, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS tick_count
FROM (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY symbol ORDER BY received_at) AS stretch FROM marked)
GROUP BY symbol, stretch
"""

STREAM_SECTOR_LEADERS = f"""
SELECT window_end_ms, coalesce(sector, 'unknown') AS sector, first(symbol ORDER BY total_volume DESC, symbol) AS symbol,
    max(total_volume) AS total_volume, sum(total_volume) AS sector_volume
FROM {volumes_sql(filtered_quotes_sql("volume", source=TOPIC_QUOTES))} LEFT JOIN listings USING (symbol) GROUP BY 1, 2
"""

STREAM_DISTINCT_BAR_VOLUME = f"""
WITH bars AS (
    SELECT symbol, bar_time, max(volume) AS largest, count(*) AS quotes, sum(volume) AS quoted
    FROM {filtered_quotes_sql("bar_time", "volume")} GROUP BY ALL
)
SELECT window_end_ms, symbol, count(*) AS bar_count, sum(largest) AS bar_volume,
    sum(quotes)::BIGINT AS quote_count, sum(quoted) AS quoted_volume
FROM {windowed_sql("bars", "bar_time")} GROUP BY ALL
"""

STREAM_LATEST_QUOTES = f"""
SELECT symbol, tick_id, ts, close, max(close) OVER one_day AS day_high, min(close) OVER one_day AS day_low
FROM {ticks_sql("close", once=True)} WINDOW one_day AS (PARTITION BY symbol, {utc_date_sql("ts")})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, tick_id DESC) = 1
"""

STREAM_RSI_ALERTS = f"""
SELECT *, lag(rsi_zone, 1, 'neutral') OVER (PARTITION BY symbol ORDER BY window_end_ms) AS previous_zone FROM (
    SELECT window_end_ms, symbol, rsi,
        CASE WHEN round(rsi, 6) > 70 THEN 'overbought' WHEN round(rsi, 6) < 30 THEN 'oversold' ELSE 'neutral' END
            AS rsi_zone
    FROM {gains_losses_sql(filtered_quotes_sql("open", "close"))}
) QUALIFY previous_zone <> rsi_zone
"""

STREAM_TARGET_ALERTS = """
SELECT entry_id, watchlist_id, symbol, tick_id, received_at, close
FROM watchlist_entries JOIN ticks USING (symbol)
WHERE isfinite(target_price) AND isfinite(close) AND close >= target_price
    AND received_at >= added_at AND (removed_at IS NULL OR received_at < removed_at)
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY received_at, tick_id) = 1
"""
