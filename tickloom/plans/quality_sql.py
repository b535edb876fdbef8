"""DuckDB reference queries for the data quality reports."""

from tickloom.plans.common_sql import (
    FEED_QUOTES,
    SLOT_END,
    TOPIC_QUOTES,
    utc_date_sql,
    parsed_lines_sql,
    filtered_quotes_sql,
    ticks_sql,
)

_ANALYSES = ["moving_average", "max_profit", "rsi", "highest_volume"]

STRICT_FEED_CHECK = f"""
WITH passes AS (
    SELECT file_name, line_no,
        bool_and(symbol IS NOT NULL AND sound AND close IS NOT NULL) AS with_close,
        bool_and(symbol IS NOT NULL AND sound AND close IS NOT NULL AND open IS NOT NULL) AS with_both,
        bool_and(symbol IS NOT NULL AND volume IS NOT NULL) AS with_volume
    FROM {FEED_QUOTES} GROUP BY ALL
), verdicts AS (
    SELECT arrived_at, file_name, line_no,
        unnest({_ANALYSES}) AS analysis,
        NOT coalesce(unnest([with_close, with_both, with_both, with_volume]), readable) AS fails
    FROM {parsed_lines_sql("feed_lines")} LEFT JOIN passes USING (file_name, line_no)
)
SELECT analysis, count(line_no) AS total_lines, count(*) FILTER (fails) AS failing_lines,
    first(file_name ORDER BY arrived_at, file_name, line_no) FILTER (fails) AS first_file_name,
    first(line_no ORDER BY arrived_at, file_name, line_no) FILTER (fails) AS first_line_no
FROM unnest({_ANALYSES}) AS names(analysis) LEFT JOIN verdicts USING (analysis) GROUP BY analysis
"""

FEED_HEALTH_REPORT = f"""
WITH counted AS (
    SELECT file_name, line_no, count(*) FILTER (is_object) AS quotes,
        count(*) FILTER (epoch_us(arrived_at) - epoch_us(bar_time) > 600000000) AS stale
    FROM {FEED_QUOTES} GROUP BY ALL
), lines AS (
    SELECT split_part(file_name, '/', 1) AS collector, {utc_date_sql("arrived_at")} AS arrival_date,
        file_name, readable, quotes, stale,
        epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (PARTITION BY collector, arrival_date ORDER BY arrived_at)
            AS gap_us
    FROM {parsed_lines_sql("feed_lines")} LEFT JOIN counted USING (file_name, line_no)
)
SELECT collector, arrival_date, count(DISTINCT file_name) AS file_count, count(*) AS line_count,
    count(*) FILTER (NOT readable) AS bad_lines, coalesce(sum(quotes), 0)::BIGINT AS quote_count,
    coalesce(sum(stale), 0)::BIGINT AS stale_quotes, max(nullif(gap_us, 0)) / 1e6 AS longest_gap_seconds
FROM lines GROUP BY ALL
"""

WIRE_KEY_PROFILE = f"""
WITH quotes AS {FEED_QUOTES}, seen AS (
    SELECT 'quote' AS scope, unnest(list_distinct(json_keys(quote))) AS key_name, arrived_at FROM quotes WHERE is_object
    UNION ALL
    SELECT 'priceData', unnest(list_distinct(json_keys(quote, '$.priceData'))), arrived_at FROM quotes WHERE has_prices
)
SELECT scope, key_name, count(*) AS quote_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
    CASE scope WHEN 'quote' THEN key_name IN ('symbol', 'timestamp', 'priceData')
               ELSE key_name IN ('open', 'high', 'low', 'close', 'volume') END AS expected
FROM seen GROUP BY scope, key_name
"""

_DEDUPLICATE_QUOTES = (
    "QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY ts, close) = 1"
)

RECONCILE_FEED_TOPIC = f"""
WITH feed AS (SELECT * FROM {filtered_quotes_sql("bar_time", "close")} {_DEDUPLICATE_QUOTES}),
    topic AS (SELECT * FROM {filtered_quotes_sql("bar_time", "close", source=TOPIC_QUOTES)} {_DEDUPLICATE_QUOTES})
SELECT symbol, bar_time, feed.close AS feed_close, topic.close AS topic_close,
    CASE WHEN topic.close IS NULL THEN 'feed_only' WHEN feed.close IS NULL THEN 'topic_only'
         WHEN feed.close = topic.close THEN 'same' ELSE 'different' END AS status,
    epoch_us(topic.ts) - epoch_us(feed.ts) AS topic_lag_us
FROM feed FULL JOIN topic USING (symbol, bar_time)
"""

LATE_TICK_IMPACT = f"""
SELECT wait_seconds, count(*) FILTER (missed = 0) AS missed_none, count(*) FILTER (missed = 1) AS missed_one,
    count(*) FILTER (missed = 2) AS missed_both
FROM (
    SELECT wait_seconds, epoch_us(received_at) - ({SLOT_END} + wait_seconds * 1000) * 1000 AS overdue_us,
        (overdue_us >= 0)::INTEGER + (overdue_us >= 300000000)::INTEGER AS missed
    FROM unnest([0, 60, 300, 900, 3600]) AS waits(wait_seconds) LEFT JOIN ticks ON ts IS NOT NULL
) GROUP BY ALL
"""

TICK_QUALITY_REPORT = f"""
SELECT {utc_date_sql("received_at")} AS load_date, count(*) AS row_count, count(*) - count(DISTINCT tick_id) AS redelivered,
    count(*) FILTER (symbol IS NULL OR ts IS NULL) AS missing_key,
    count(*) FILTER (present < 5) AS missing_value,
    count(*) FILTER (finite < present) AS non_finite,
    count(*) FILTER (finite = 5 AND (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0)) AS non_positive_price,
    count(*) FILTER (finite = 5 AND volume < 0) AS negative_volume,
    count(*) FILTER (finite = 5 AND (open > high OR close > high OR open < low OR close < low)) AS out_of_range
FROM (
    SELECT *, list_count([open, high, low, close, volume]) AS present,
        len(list_filter([open, high, low, close, volume], lambda value: isfinite(value))) AS finite
    FROM ticks
) GROUP BY ALL
"""

UNLISTED_SYMBOLS = """
SELECT ticks.symbol, count(*) AS tick_count, min(received_at) AS first_seen, max(received_at) AS last_seen,
    listings.symbol AS suggested_symbol
FROM ticks LEFT JOIN listings
    ON listings.symbol = translate(trim(ticks.symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE ticks.symbol NOT IN (SELECT symbol FROM listings) GROUP BY ALL
"""

PRICE_OUTLIERS = f"""
SELECT tick_id, symbol, ts, close, median(close) OVER (PARTITION BY symbol, {utc_date_sql("ts")}) AS median_close
FROM {ticks_sql("close", once=True)}
QUALIFY median_close > 0 AND round(close / median_close, 9) NOT BETWEEN 0.8 AND 1.2
"""
