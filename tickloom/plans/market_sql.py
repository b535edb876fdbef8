"""DuckDB reference queries for the market and watchlist reports."""

from tickloom.plans.common_sql import (
    SLOT_END,
    WINDOW_DATE,
    utc_date_sql,
    profits_sql,
    ticks_sql,
    volumes_sql,
    windowed_sql,
)
from tickloom.plans.history_sql import HIGHEST_VOLUME_HISTORY, WINDOW_SUMMARY

LEADER_STREAKS = f"""
WITH marked AS (
    SELECT *, lag(symbol) OVER in_time IS DISTINCT FROM symbol
        OR lag(window_end_ms) OVER in_time <> window_end_ms - 300000 AS starts
    FROM ({HIGHEST_VOLUME_HISTORY}) WINDOW in_time AS (ORDER BY window_end_ms)
)
SELECT min(window_end_ms) AS first_end_ms, max(window_end_ms) AS last_end_ms, symbol, count(*) AS window_count
FROM (SELECT *, sum(starts::INTEGER) OVER (ORDER BY window_end_ms) AS run FROM marked) GROUP BY run, symbol
"""

DAILY_LEADERBOARD = f"""
SELECT {WINDOW_DATE} AS trade_date, symbol, company_name,
    count(*) FILTER (profit_leader) AS profit_wins, count(*) FILTER (volume_leader) AS volume_wins,
    count(*) FILTER (profit_leader AND volume_leader) AS double_wins
FROM ({WINDOW_SUMMARY}) LEFT JOIN listings USING (symbol) WHERE profit_leader OR volume_leader GROUP BY ALL
"""

MARKET_BREADTH = f"""
WITH moves AS (
    SELECT window_end_ms, round(avg(close) - avg(open), 9) AS move, sum(volume) AS volume
    FROM {windowed_sql(ticks_sql("open", "close", "volume"))} GROUP BY window_end_ms, symbol
), breadth AS (
    SELECT window_end_ms, count(*) FILTER (move > 0) AS advancing, count(*) FILTER (move < 0) AS declining,
        count(*) FILTER (move = 0) AS unchanged, coalesce(sum(volume) FILTER (move > 0), 0) AS up_volume,
        coalesce(sum(volume) FILTER (move < 0), 0) AS down_volume
    FROM moves GROUP BY ALL
)
SELECT *, sum(advancing - declining) OVER (PARTITION BY {WINDOW_DATE} ORDER BY window_end_ms)::BIGINT AS breadth_line
FROM breadth
"""

SECTOR_ROLLUP = f"""
WITH classed AS (
    SELECT {utc_date_sql("ts")} AS trade_date, symbol, close, volume,
        coalesce(sector, 'unknown') AS sector, coalesce(industry, 'unknown') AS industry
    FROM {ticks_sql("close", "volume")} LEFT JOIN listings USING (symbol)
)
SELECT trade_date, grain, sector, industry,
    count(DISTINCT symbol) AS symbol_count, sum(volume) AS total_volume, sum(close * volume) AS turnover
FROM (
    SELECT *, 'industry' AS grain FROM classed
    UNION ALL SELECT * REPLACE ('*' AS industry), 'sector' FROM classed
    UNION ALL SELECT * REPLACE ('*' AS sector, '*' AS industry), 'market' FROM classed
) GROUP BY ALL
"""

RELATIVE_VOLUME = f"""
WITH volumes AS {volumes_sql(ticks_sql("volume", also="volume >= 0"))}, usual AS (
    SELECT window_end_ms + days * 86400000 AS window_end_ms, symbol, avg(total_volume) AS usual_volume
    FROM volumes, range(1, 8) AS later(days) GROUP BY 1, 2
)
SELECT window_end_ms, symbol, total_volume, usual_volume, total_volume / nullif(usual_volume, 0) AS volume_ratio
FROM volumes LEFT JOIN usual USING (window_end_ms, symbol)
"""

WATCHLIST_WINNERS = f"""
SELECT watchlist_id, symbol, count(*) AS wins, max(profit) AS best_profit FROM (
    SELECT watchlist_id, symbol, profit
    FROM watchlist_entries JOIN {profits_sql(ticks_sql("open", "close"))} USING (symbol)
    WHERE profit > 0 AND epoch_us(added_at) <= window_end_ms * 1000
        AND (removed_at IS NULL OR epoch_us(removed_at) > window_end_ms * 1000)
    QUALIFY row_number() OVER (PARTITION BY watchlist_id, window_end_ms ORDER BY round(profit, 9) DESC, symbol) = 1
) GROUP BY ALL
"""

WATCHLIST_PERFORMANCE = f"""
SELECT entry_id, watchlist_id, symbol,
    arg_max(close, (ts, tick_id)) FILTER (ts <= added_at) AS start_close,
    arg_max(close, (ts, tick_id)) FILTER (ts <= removed_at OR removed_at IS NULL) AS end_close,
    end_close / start_close AS price_ratio
FROM watchlist_entries LEFT JOIN {ticks_sql("close", also="close > 0")} USING (symbol)
GROUP BY entry_id, watchlist_id, symbol
"""

SECTOR_PRICE_INDEX = f"""
WITH prices AS (
    SELECT sector, symbol, {SLOT_END} AS slot_end_ms, {utc_date_sql("ts")} AS day, last(close ORDER BY ts, tick_id) AS price
    FROM {ticks_sql("close", also="close > 0")} JOIN listings USING (symbol) WHERE sector IS NOT NULL GROUP BY ALL
), moves AS (
    SELECT *, price / lag(price) OVER in_time AS ratio, lag(day) OVER in_time AS day_before
    FROM prices WINDOW in_time AS (PARTITION BY symbol ORDER BY slot_end_ms)
), steps AS (
    SELECT sector, slot_end_ms, product(ratio * (
        SELECT coalesce(product(new_shares / old_shares), 1) FROM (SELECT DISTINCT * FROM share_splits) AS splits
        WHERE splits.symbol = moves.symbol AND new_shares > 0 AND old_shares > 0
            AND ex_date > day_before AND ex_date <= day
    )) AS ratios
    FROM moves GROUP BY sector, slot_end_ms
), counted AS (
    SELECT sector, slot_end_ms, ratios, count(*) FILTER (joined_ms < slot_end_ms) AS member_count
    FROM steps JOIN (SELECT sector, symbol, min(slot_end_ms) AS joined_ms FROM prices GROUP BY ALL) USING (sector)
    GROUP BY ALL
)
SELECT sector, slot_end_ms, member_count,
    100 * product(coalesce(ratios ** (1 / member_count), 1)) OVER so_far AS index_level
FROM counted WINDOW so_far AS (PARTITION BY sector ORDER BY slot_end_ms)
"""

WATCHLIST_VALUE_AT_RISK = f"""
WITH hours AS (
    SELECT symbol, epoch_us(ts) // 3600000000 AS hour,
        last(close ORDER BY ts, tick_id) / first(open ORDER BY ts, tick_id) - 1 AS move
    FROM {ticks_sql("open", "close", also="open > 0 AND close > 0")} GROUP BY ALL
), members AS (
    SELECT watchlist_id, symbol, count(*) OVER (PARTITION BY watchlist_id) AS member_count FROM watchlist_entries
    WHERE removed_at IS NULL AND symbol IN (SELECT symbol FROM hours) GROUP BY watchlist_id, symbol
), scenarios AS (
    SELECT watchlist_id, member_count, hour, -sum(move) / member_count AS loss
    FROM members JOIN hours USING (symbol) GROUP BY watchlist_id, member_count, hour
), tails AS (
    SELECT watchlist_id, member_count, count(*) AS scenario_count,
        list(loss ORDER BY loss DESC)[:(count(*) + 19) // 20] AS worst
    FROM scenarios GROUP BY watchlist_id, member_count
)
SELECT * EXCLUDE (worst), worst[-1] AS value_at_risk, list_avg(worst) AS expected_shortfall FROM tails
"""
