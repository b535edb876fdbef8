"""Column expressions that format output lines for reports and exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.numbers import format_double

# Report formats and the field order of an exported tick. Downstream consumers depend on the exact output.
PAIR_FORMAT = "(%s,%s)"
PROFIT_FORMAT = "Stock: -> %s , Profit: -> %s"
NO_PROFIT_FORMAT = "No profitable stock found during last %s"
VOLUME_FORMAT = "Stock: -> %s , Highest Trading Volume: -> %s"
TICK_LINE_NUMERIC_FIELDS = ("volume", "high", "low", "close", "open")


def format_pair_line(symbol: Column, value: Column) -> Column:
    return F.format_string(PAIR_FORMAT, symbol, format_double(value))


def format_profit_message(
    symbol: Column, profit: Column, window_seconds: Column
) -> Column:
    message = F.format_string(PROFIT_FORMAT, symbol, format_double(profit))
    return F.when(profit > 0, message).otherwise(
        F.format_string(NO_PROFIT_FORMAT, format_duration(window_seconds))
    )


def format_volume_message(symbol: Column, total_volume: Column) -> Column:
    return F.format_string(VOLUME_FORMAT, symbol, format_double(total_volume))


def format_duration(seconds: Column) -> Column:
    """Format a duration as text, such as ``10 minutes`` or ``90 seconds``."""
    minutes_text = F.format_string("%d minutes", (seconds / 60).cast("long"))
    return F.when((seconds > 60) & (seconds % 60 == 0), minutes_text).otherwise(
        F.format_string("%d seconds", seconds)
    )


def format_tick_line() -> Column:
    """Format a tick as an unquoted CSV line, writing nulls as ``null``."""
    fields = [
        F.col("symbol"),
        *(format_double(F.col(name)) for name in TICK_LINE_NUMERIC_FIELDS),
    ]
    return F.array_join(F.array(*fields), ",", "null")
