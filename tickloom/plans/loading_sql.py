"""DuckDB reference queries for the output of the loading jobs."""

from tickloom.functions.wire import BAR_FIELDS
from tickloom.plans.common_sql import (
    FEED_QUOTES,
    TOPIC_QUOTES,
    utc_date_sql,
    parsed_lines_sql,
    filtered_quotes_sql,
    ticks_sql,
    windowed_sql,
)

_TICK_COLUMNS = "quote_no, symbol, ts, bar_time, open, high, low, close, volume"
_IS_CANCELLED = "tick_id IN (SELECT tick_id FROM tick_revisions WHERE kind = 'cancel')"
_LATEST_NON_NULL_VALUES = ", ".join(
    f"last({name} ORDER BY revised_at, revision_id) FILTER ({name} IS NOT NULL) AS new_{name}"
    for name in BAR_FIELDS
)
_CORRECTIONS = f"""(
    SELECT tick_id, count(*) AS correction_count, {_LATEST_NON_NULL_VALUES} FROM tick_revisions WHERE kind = 'correct' GROUP BY ALL
)"""

INGEST_FEED_TICKS = f"SELECT file_name, line_no, {_TICK_COLUMNS} FROM {filtered_quotes_sql(also='has_prices AND sound')}"

INGEST_TOPIC_TICKS = f"SELECT message_id, {_TICK_COLUMNS} FROM {filtered_quotes_sql(also='has_prices AND sound', source=TOPIC_QUOTES)}"

QUARANTINE_BAD_INPUT = f"""
SELECT file_name, line_no, 0 AS quote_no, if(trim(line_text, ' ') = '', 'blank_line', 'bad_line') AS reason
FROM {parsed_lines_sql("feed_lines")} WHERE NOT readable
UNION ALL
SELECT file_name, line_no, quote_no,
    CASE WHEN NOT is_object THEN 'null_quote' WHEN symbol IS NULL THEN 'no_symbol'
         WHEN NOT has_prices THEN 'no_price_data' WHEN NOT sound THEN 'bad_number' END AS reason
FROM {FEED_QUOTES} WHERE reason IS NOT NULL
"""

UPSERT_LATEST_BARS = f"""
SELECT symbol, bar_time, open, high, low, close, volume, arrived_at,
    count(*) OVER (PARTITION BY symbol, bar_time) AS quote_count
FROM {filtered_quotes_sql("bar_time", *BAR_FIELDS)}
QUALIFY row_number() OVER (
    PARTITION BY symbol, bar_time ORDER BY arrived_at DESC, file_name DESC, line_no DESC, quote_no DESC
) = 1
"""

MERGE_TICK_REVISIONS = f"""
SELECT tick_id, symbol, ts, {", ".join(f"coalesce(new_{name}, {name}) AS {name}" for name in BAR_FIELDS)},
    coalesce(correction_count, 0) AS correction_count
FROM (SELECT DISTINCT * FROM ticks) LEFT JOIN {_CORRECTIONS} USING (tick_id)
WHERE NOT {_IS_CANCELLED}
"""

RESTATE_REVISED_WINDOWS = f"""
WITH revised AS (
    SELECT *, {_IS_CANCELLED} AS cancelled, coalesce(new_close, close) AS final_close
    FROM {ticks_sql()} LEFT JOIN {_CORRECTIONS} USING (tick_id)
)
SELECT window_end_ms, symbol,
    avg(close) FILTER (isfinite(close)) AS old_avg_close,
    avg(final_close) FILTER (isfinite(final_close) AND NOT cancelled) AS new_avg_close
FROM {windowed_sql("revised")} GROUP BY ALL HAVING bool_or(cancelled OR new_close IS NOT NULL)
"""

MERGE_PRICE_TOTALS = f"""
SELECT window_end_ms, symbol, count(*) AS tick_count,
    sum(open) AS sum_open, sum(close) AS sum_close, sum(volume) AS total_volume
FROM {windowed_sql(ticks_sql("open", "close", "volume"))} GROUP BY ALL
"""

COMPACT_TICK_ARCHIVE = f"""
SELECT {utc_date_sql("ts")} AS trade_date, count(*) AS rows_read, count(DISTINCT tick_id) AS rows_stored,
    count(DISTINCT symbol) AS symbol_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM ticks WHERE ts IS NOT NULL GROUP BY ALL
"""

_BAR_COLUMNS = ", ".join(BAR_FIELDS)

TICK_VERSION_HISTORY = f"""
WITH delivered AS (
    SELECT DISTINCT * FROM ticks
), events AS (
    SELECT tick_id, symbol, ts, {_BAR_COLUMNS}, received_at AS valid_from, 'tick' AS kind, 0 AS place FROM delivered
    UNION ALL
    SELECT tick_id, symbol, ts, {_BAR_COLUMNS}, greatest(revised_at, received_at), kind,
        row_number() OVER (PARTITION BY tick_id ORDER BY revised_at, revision_id)
    FROM tick_revisions JOIN (SELECT tick_id, symbol, ts, received_at FROM delivered) USING (tick_id)
    WHERE kind IN ('cancel', 'correct')
)
SELECT tick_id, (place + 1)::INTEGER AS version_no, symbol, ts,
    {", ".join(f"last_value({name} IGNORE NULLS) OVER so_far AS {name}" for name in BAR_FIELDS)},
    valid_from, lead(valid_from) OVER so_far AS valid_to
FROM events WINDOW so_far AS (PARTITION BY tick_id ORDER BY place)
QUALIFY NOT bool_or(kind = 'cancel') OVER so_far
"""

END_OF_DAY_PRICES = f"""
WITH corrected AS (
    SELECT tick_id, symbol, ts, {", ".join(f"coalesce(new_{name}, {name}) AS {name}" for name in BAR_FIELDS)},
        {_IS_CANCELLED} AS cancelled
    FROM {ticks_sql(also="symbol IN (SELECT symbol FROM listings)", once=True)}
    LEFT JOIN {_CORRECTIONS} USING (tick_id)
), judged AS (
    SELECT *, NOT cancelled AND coalesce(
        {" AND ".join(f"isfinite({name})" for name in BAR_FIELDS)} AND volume >= 0 AND low > 0
            AND open BETWEEN low AND high AND close BETWEEN low AND high, false
    ) AS accepted
    FROM corrected
)
SELECT {utc_date_sql("ts")} AS trade_date, symbol, first(open ORDER BY ts, tick_id) FILTER (accepted) AS open,
    max(high) FILTER (accepted) AS high, min(low) FILTER (accepted) AS low,
    last(close ORDER BY ts, tick_id) FILTER (accepted) AS close, sum(volume) FILTER (accepted) AS volume,
    count(*) FILTER (accepted) AS accepted_ticks, count(*) FILTER (NOT accepted AND NOT cancelled) AS rejected_ticks,
    count(*) FILTER (cancelled) AS cancelled_ticks
FROM judged GROUP BY ALL
"""
