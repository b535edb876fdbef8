"""DuckDB reference queries for the backtests and cross-symbol correlation analyses."""

from tickloom.plans.common_sql import (
    GAIN,
    LOSS,
    SLOT_END,
    WINDOW_DATE,
    utc_date_sql,
    ticks_sql,
    top_profits_sql,
    windowed_sql,
)

_POSITIVE_PRICE_FILTER = "open > 0 AND close > 0"
_POSITIVE_PRICE_TICKS = ticks_sql("open", "close", also=_POSITIVE_PRICE_FILTER)
_RETURNS = f"""(
    SELECT symbol, {SLOT_END} AS slot, avg(close / open - 1) AS own
    FROM {ticks_sql("open", "close", also=_POSITIVE_PRICE_FILTER, once=True)} GROUP BY ALL
)"""
_CORRELATIONS = f"""(
    WITH returns AS {_RETURNS}
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS slot_count, corr(a.own, b.own) AS correlation
    FROM returns AS a JOIN returns AS b ON a.slot = b.slot AND a.symbol < b.symbol
    GROUP BY ALL HAVING stddev_pop(a.own) > 1e-9 AND stddev_pop(b.own) > 1e-9
)"""

FOLLOW_LEADER_BACKTEST = f"""
WITH held AS (
    SELECT {SLOT_END} - 300000 AS window_end_ms, symbol,
        first(close ORDER BY ts, tick_id) AS buy_price, last(close ORDER BY ts, tick_id) AS sell_price
    FROM {_POSITIVE_PRICE_TICKS} GROUP BY ALL
), trades AS (
    SELECT window_end_ms, symbol, buy_price, sell_price, coalesce(sell_price / buy_price, 1) AS trade_ratio
    FROM {top_profits_sql(_POSITIVE_PRICE_TICKS)} LEFT JOIN held USING (window_end_ms, symbol) WHERE profit > 0
)
SELECT *, product(trade_ratio) OVER (PARTITION BY {WINDOW_DATE} ORDER BY window_end_ms) AS day_growth FROM trades
"""

RSI_OUTCOME_STUDY = f"""
WITH readings AS (
    SELECT window_end_ms, symbol, round(100 * {GAIN} / ({GAIN} + {LOSS}), 6) AS rsi,
        round(avg(close) - avg(open), 9) AS move
    FROM {windowed_sql(ticks_sql("open", "close"))} GROUP BY window_end_ms, symbol
)
SELECT least(floor(earlier.rsi / 10) * 10, 90)::INTEGER AS rsi_band, count(*) AS case_count,
    count(*) FILTER (later.move > 0) AS rose, count(*) FILTER (later.move < 0) AS fell, rose / case_count AS rise_share
FROM readings AS earlier JOIN readings AS later
    ON later.symbol = earlier.symbol AND later.window_end_ms = earlier.window_end_ms + 600000
WHERE earlier.rsi IS NOT NULL GROUP BY 1
"""

WALK_FORWARD_TUNING = f"""
WITH bars AS (
    SELECT *, {SLOT_END} AS slot
    FROM {ticks_sql("open", "close", also=_POSITIVE_PRICE_FILTER, once=True)}
), readings AS (
    SELECT symbol, slot + age * 300000 AS slot, window_minutes, max({utc_date_sql("ts")}) AS trade_date,
        round(100 * {GAIN} / ({GAIN} + {LOSS}), 6) AS rsi
    FROM bars, unnest([10, 20, 30, 60]) AS lengths(window_minutes), range(12) AS ages(age)
    WHERE age * 5 < window_minutes GROUP BY 1, 2, 3 HAVING min(age) = 0
), upcoming AS (
    SELECT symbol, slot - 300000 AS slot, avg(close / open - 1) AS next_return FROM bars GROUP BY 1, 2
), days AS (
    SELECT trade_date, window_minutes, threshold, style, count(side) AS test_trades,
        coalesce(sum(side * if(style = 'momentum', 1, -1) * next_return), 0) AS test_return
    FROM (
        SELECT *, CASE WHEN rsi > threshold THEN 1 WHEN rsi < 100 - threshold THEN -1 END AS side
        FROM readings JOIN upcoming USING (symbol, slot),
            unnest([55, 60, 70, 80, 90]) AS thresholds(threshold), unnest(['momentum', 'reversal']) AS styles(style)
    ) GROUP BY ALL
), trained AS (
    SELECT trade_date, window_minutes, threshold, style, sum(test_trades) OVER past::BIGINT AS train_trades,
        sum(test_return) OVER past AS train_return, test_trades, test_return
    FROM days WINDOW past AS (
        PARTITION BY window_minutes, threshold, style ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
    )
)
SELECT * FROM trained WHERE train_trades > 0
QUALIFY row_number() OVER (
    PARTITION BY trade_date ORDER BY round(train_return / sqrt(train_trades), 12) DESC, window_minutes, threshold, style
) = 1
"""

MARKET_BETA = f"""
SELECT symbol, count(*) AS slot_count, regr_slope(own, market) AS beta, corr(own, market) AS correlation
FROM (SELECT *, avg(own) OVER (PARTITION BY slot) AS market FROM {_RETURNS})
GROUP BY symbol HAVING count(*) >= 20 AND stddev_pop(own) > 1e-9 AND stddev_pop(market) > 1e-9
"""

INDUSTRY_CORRELATIONS = f"""
SELECT symbol_a, symbol_b, a.industry, slot_count, correlation
FROM {_CORRELATIONS} JOIN listings AS a ON a.symbol = symbol_a JOIN listings AS b ON b.symbol = symbol_b
WHERE a.industry = b.industry AND slot_count >= 20
"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT unnest([symbol_a, symbol_b]) AS one, unnest([symbol_b, symbol_a]) AS other
    FROM {_CORRELATIONS} WHERE slot_count >= 50 AND round(correlation, 9) >= 0.4
), reach(symbol, reached) AS (
    SELECT DISTINCT symbol, symbol FROM {_POSITIVE_PRICE_TICKS}
    UNION SELECT symbol, other FROM reach JOIN links ON one = reached
)
SELECT symbol, min(reached) AS group_symbol, count(*) AS group_size FROM reach GROUP BY symbol
"""
