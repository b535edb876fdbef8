"""DuckDB reference queries for the indicators. The two recursive indicators are tested against plain loops instead."""

from tickloom.functions.wire import BAR_FIELDS
from tickloom.plans.common_sql import SLOT_END, utc_date_sql, ticks_sql

_CLOSES = ticks_sql("close", once=True)
_POSITIVE_CLOSES = f"(SELECT *, {utc_date_sql('ts')} AS trade_date FROM {ticks_sql('close', also='close > 0', once=True)})"
_HISTORY_WINDOW = "WINDOW history AS (PARTITION BY symbol ORDER BY ts, tick_id)"
_DAY_WINDOW = "WINDOW one_day AS (PARTITION BY symbol, trade_date ORDER BY ts, tick_id)"

CANDLES = f"""
SELECT span_minutes, symbol, epoch_us(ts) // (span_minutes::BIGINT * 60000000) * span_minutes * 60000 AS start_ms,
    first(open ORDER BY ts, tick_id) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY ts, tick_id) AS close, sum(volume) AS volume, count(*) AS tick_count
FROM {ticks_sql(*BAR_FIELDS, once=True)}, unnest([5, 60, 1440]) AS spans(span_minutes) GROUP BY ALL
"""

FILLED_CLOSES = f"""
WITH traded AS (
    SELECT symbol, {utc_date_sql("ts")} AS trade_date, {SLOT_END} AS traded_end_ms, last(close ORDER BY ts, tick_id) AS close
    FROM {_CLOSES} GROUP BY ALL
), grid AS (
    SELECT symbol, unnest(generate_series(min(traded_end_ms), max(traded_end_ms), 300000)) AS slot_end_ms
    FROM traded GROUP BY symbol, trade_date
)
SELECT grid.symbol, slot_end_ms, close, ((slot_end_ms - traded_end_ms) // 300000)::INTEGER AS idle_slots
FROM grid ASOF JOIN traded ON grid.symbol = traded.symbol AND slot_end_ms >= traded_end_ms
"""

SPLIT_ADJUSTED_DAILY = f"""
WITH days AS (
    SELECT symbol, {utc_date_sql("ts")} AS trade_date, last(close ORDER BY ts, tick_id) AS close, sum(volume) AS volume
    FROM {ticks_sql("close", "volume", once=True)} GROUP BY ALL
), splits AS (
    SELECT DISTINCT * FROM share_splits
    WHERE new_shares > 0 AND old_shares > 0 AND ex_date <= (SELECT max(trade_date) FROM days)
)
SELECT symbol, trade_date, split_factor,
    close * split_factor AS adjusted_close, volume / split_factor AS adjusted_volume
FROM (
    SELECT *, coalesce(
        (SELECT product(old_shares / new_shares) FROM splits
         WHERE splits.symbol = days.symbol AND ex_date > trade_date),
        1
    ) AS split_factor
    FROM days
)
"""

AVERAGE_CROSSOVERS = f"""
WITH averages AS (
    SELECT symbol, {SLOT_END} + age * 300000 AS slot_end_ms,
        avg(close) FILTER (age < 2) AS fast_avg, avg(close) AS slow_avg
    FROM {ticks_sql("close")}, range(12) AS slots(age) GROUP BY 1, 2 HAVING min(age) = 0
), sided AS (
    SELECT *, if(fast_avg > slow_avg, 'up', 'down') AS direction FROM averages WHERE round(fast_avg - slow_avg, 9) <> 0
)
SELECT * FROM sided QUALIFY lag(direction) OVER (PARTITION BY symbol ORDER BY slot_end_ms) <> direction
"""

ROLLING_BANDS = f"""
SELECT tick_id, symbol, ts, avg(close) OVER recent AS avg_close,
    avg(close) OVER recent - 2 * stddev_pop(close) OVER recent AS lower_band,
    avg(close) OVER recent + 2 * stddev_pop(close) OVER recent AS upper_band
FROM {_CLOSES} WINDOW recent AS (PARTITION BY symbol ORDER BY ts, tick_id ROWS 19 PRECEDING)
QUALIFY count(*) OVER recent = 20
"""

SESSION_VWAP = f"""
SELECT tick_id, symbol, ts, sum(volume) OVER one_day AS day_volume,
    sum(close * volume) OVER one_day / sum(volume) OVER one_day AS vwap
FROM {_POSITIVE_CLOSES} WHERE isfinite(volume) AND volume > 0 {_DAY_WINDOW}
"""

ON_BALANCE_VOLUME = f"""
SELECT tick_id, symbol, ts, sum(contribution) OVER history AS balance_volume
FROM (
    SELECT *, coalesce(sign(close - lag(close) OVER history), 0) * volume AS contribution
    FROM {ticks_sql("close", "volume", once=True)} {_HISTORY_WINDOW}
) {_HISTORY_WINDOW}
"""

BEST_SINGLE_TRADE = f"""
WITH closes AS {_POSITIVE_CLOSES}, best AS (
    SELECT symbol, trade_date, sell.close - buy.close AS profit,
        buy.tick_id AS buy_tick_id, sell.tick_id AS sell_tick_id
    FROM closes AS buy JOIN closes AS sell USING (symbol, trade_date)
    WHERE (buy.ts, buy.tick_id) < (sell.ts, sell.tick_id) AND round(profit, 9) > 0
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY round(profit, 9) DESC, sell.ts, sell.tick_id, buy.ts, buy.tick_id
    ) = 1
)
SELECT symbol, trade_date, coalesce(profit, 0) AS profit, buy_tick_id, sell_tick_id
FROM (SELECT DISTINCT symbol, trade_date FROM closes) LEFT JOIN best USING (symbol, trade_date)
"""

BEST_THREE_TRADES = f"""
WITH one AS (SELECT *, close + max(-close) OVER history AS sold_1 FROM {_POSITIVE_CLOSES} {_HISTORY_WINDOW}),
    bought_2 AS (SELECT *, max(sold_1) OVER history - close AS cash_2 FROM one {_HISTORY_WINDOW}),
    two AS (SELECT *, close + max(cash_2) OVER history AS sold_2 FROM bought_2 {_HISTORY_WINDOW}),
    bought_3 AS (SELECT *, max(sold_2) OVER history - close AS cash_3 FROM two {_HISTORY_WINDOW}),
    three AS (SELECT *, close + max(cash_3) OVER history AS sold_3 FROM bought_3 {_HISTORY_WINDOW})
SELECT symbol, max(sold_1) AS profit_1, max(sold_2) AS profit_2, max(sold_3) AS profit_3 FROM three GROUP BY symbol
"""

DAILY_RISK = f"""
SELECT symbol, trade_date, count(*) AS tick_count, sqrt(coalesce(sum(ln(close / previous) ** 2), 0)) AS volatility,
    max(1 - close / peak) AS max_drawdown
FROM (SELECT *, lag(close) OVER one_day AS previous, max(close) OVER one_day AS peak FROM {_POSITIVE_CLOSES} {_DAY_WINDOW})
GROUP BY ALL
"""
