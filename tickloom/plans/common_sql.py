"""Shared SQL fragments for the DuckDB reference queries, written for clarity rather than performance."""

from tickloom.functions.wire import BAR_FIELDS

PROFIT = "CASE WHEN round(avg(close) - avg(open), 9) > 0 THEN avg(close) - avg(open) ELSE 0 END"
GAIN = "sum(close - open) FILTER (close > open)"
LOSS = "sum(open - close) FILTER (close < open)"
SLOT_END = "(epoch_us(ts) // 300000000 + 1) * 300000"
WINDOW_DATE = "(DATE '1970-01-01' + ((window_end_ms - 600000) // 86400000)::INTEGER)"


def utc_date_sql(ts_expr: str) -> str:
    return f"(DATE '1970-01-01' + (epoch_us({ts_expr}) // 86400000000)::INTEGER)"


def ticks_sql(*finite: str, also: str = "true", once: bool = False) -> str:
    """Build a subquery for ticks with a symbol, a timestamp and the given finite fields. ``once`` deduplicates them."""
    predicate = " AND ".join(
        [
            "symbol IS NOT NULL",
            "ts IS NOT NULL",
            *(f"isfinite({name})" for name in finite),
            also,
        ]
    )
    return f"(SELECT {'DISTINCT ' if once else ''}* FROM ticks WHERE {predicate})"


def windowed_sql(relation: str, ts_expr: str = "ts", slide_ms: int = 300_000) -> str:
    """Build a subquery that assigns each row to its two overlapping windows, identified by ``window_end_ms``."""
    return f"""(
        SELECT timed.*, (epoch_us({ts_expr}) // {slide_ms * 1000} + step) * {slide_ms} AS window_end_ms
        FROM {relation} AS timed, unnest([1, 2]) AS steps(step)
    )"""


def number_text(value: str) -> str:
    """Build SQL to format a double with minimal digits, using scientific notation below 0.001 and from 10^7 up."""
    digits = f"trim(replace(split_part(abs({value})::VARCHAR, 'e', 1), '.', ''), '0')"
    exponent = f"split_part(printf('%.14e', {value}), 'e', 2)::INTEGER"
    return f"""CASE
        WHEN isnan({value}) THEN 'NaN'
        WHEN isinf({value}) THEN if({value} < 0, '-Infinity', 'Infinity')
        WHEN {value} = 0 OR (abs({value}) >= 0.001 AND abs({value}) < 1e7) THEN {value}::VARCHAR
        ELSE if({value} < 0, '-', '') || {digits}[1] || '.' || coalesce(nullif({digits}[2:], ''), '0')
            || 'E' || {exponent}
    END"""


def parsed_lines_sql(lines: str) -> str:
    """Build a subquery that parses each line into JSON ``elements`` and flags valid lines as ``readable``."""
    return f"""(
        SELECT *, coalesce(
            len(list_filter(elements, lambda e: coalesce(json_type(e), 'NULL') NOT IN ('OBJECT', 'NULL'))) = 0, false
        ) AS readable
        FROM (
            SELECT *, CASE WHEN json_type(try_cast(line_text AS JSON)) = 'ARRAY'
                           THEN json_extract(try_cast(line_text AS JSON), '$[*]') END AS elements
            FROM {lines}
        )
    )"""


def parsed_quotes_sql(lines: str) -> str:
    """Build a subquery that unnests valid lines into quotes. Bar fields that are not finite numbers become null.

    ``sound`` is false if any bar field is present but does not parse as a finite number.
    """
    timestamp_pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    decimal_pattern = (
        r"^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[dDfF]? *$"
    )
    raw_fields = {name: f"(quote ->> '$.priceData.{name}')" for name in BAR_FIELDS}
    parsed = {
        name: f"try_cast(regexp_extract({text}, '{decimal_pattern}', 1) AS DOUBLE)"
        for name, text in raw_fields.items()
    }
    numeric_cols = ", ".join(
        f"if(isfinite({number}), {number}, NULL) AS {name}"
        for name, number in parsed.items()
    )
    is_valid = " AND ".join(
        f"({text} IS NULL OR {name} IS NOT NULL)" for name, text in raw_fields.items()
    )
    return f"""(
        SELECT *, {is_valid} AS sound
        FROM (
            SELECT *, arrived_at AS ts, quote ->> '$.symbol' AS symbol,
                coalesce(json_type(quote) = 'OBJECT', false) AS is_object,
                coalesce(json_type(quote, '$.priceData') = 'OBJECT', false) AS has_prices,
                CASE WHEN regexp_full_match(quote ->> '$.timestamp', '{timestamp_pattern}')
                     THEN try_strptime((quote ->> '$.timestamp') || '+00', '%Y-%m-%d %H:%M:%S%z') END AS bar_time,
                {numeric_cols}
            FROM (
                SELECT * EXCLUDE (line_text, elements),
                    unnest(elements) AS quote, generate_subscripts(elements, 1)::INTEGER AS quote_no
                FROM {parsed_lines_sql(lines)} WHERE readable
            )
        )
    )"""


FEED_QUOTES = parsed_quotes_sql("feed_lines")
TOPIC_QUOTES = parsed_quotes_sql(
    "(SELECT DISTINCT message_id, published_at AS arrived_at, try(decode(payload)) AS line_text FROM topic_messages)"
)


def filtered_quotes_sql(
    *required_cols: str, also: str = "true", source: str = FEED_QUOTES
) -> str:
    """Build a subquery for quotes where ``symbol`` and ``required_cols`` are non-null."""
    predicate = " AND ".join(
        [*(f"{name} IS NOT NULL" for name in ("symbol", *required_cols)), also]
    )
    return f"(SELECT * FROM {source} WHERE {predicate})"


def profits_sql(relation: str) -> str:
    return f"(SELECT window_end_ms, symbol, {PROFIT} AS profit FROM {windowed_sql(relation)} GROUP BY window_end_ms, symbol)"


def volumes_sql(relation: str) -> str:
    return f"""(
        SELECT window_end_ms, symbol, count(*) AS tick_count, sum(volume) AS total_volume
        FROM {windowed_sql(relation)} GROUP BY ALL
    )"""


def top_profits_sql(relation: str) -> str:
    return f"""(
        SELECT window_end_ms, CASE WHEN profit > 0 THEN symbol END AS symbol, profit FROM {profits_sql(relation)} AS profits
        QUALIFY row_number() OVER (PARTITION BY window_end_ms ORDER BY round(profit, 9) DESC, profits.symbol) = 1
    )"""


def top_volumes_sql(relation: str) -> str:
    return f"""(
        SELECT *, 'Stock: -> ' || symbol || ' , Highest Trading Volume: -> ' || {number_text("total_volume")} AS message
        FROM {volumes_sql(relation)}
        QUALIFY row_number() OVER (PARTITION BY window_end_ms ORDER BY total_volume DESC, symbol) = 1
    )"""


def gains_losses_sql(relation: str) -> str:
    """Build a subquery for gains, losses and RSI per window and symbol, keeping groups with both a gain and a loss."""
    return f"""(
        SELECT window_end_ms, symbol,
            count(*) FILTER (close > open) AS gain_count, {GAIN} AS total_gain,
            count(*) FILTER (close < open) AS loss_count, {LOSS} AS total_loss,
            (total_gain / 10) / (total_loss / 10) AS relative_strength,
            100 - 100 / (1 + relative_strength) AS rsi
        FROM {windowed_sql(relation)} GROUP BY window_end_ms, symbol HAVING gain_count > 0 AND loss_count > 0
    )"""
