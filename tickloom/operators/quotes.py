"""Parse raw lines into typed ticks, in batch or streaming mode.

The input has ``line_text`` and ``arrived_at``. All other columns are treated as lineage columns and passed through.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import wire
from tickloom.functions.wire import BAR_FIELDS, INGEST_RULE, VOLUME_ONLY_RULE, QuoteRule

FAIL = "fail"
DROP = "drop"
ERROR_MODES = (FAIL, DROP)


def with_quotes(lines: DataFrame, fields: Sequence[str] = BAR_FIELDS) -> DataFrame:
    """Add ``quotes``, the line's parsed array restricted to ``fields``, or null if the line is malformed."""
    return lines.withColumn(
        "quotes", wire.parse_quote_array(F.col("line_text"), wire.quote_schema(fields))
    )


def explode_quotes(lines: DataFrame, fields: Sequence[str] = BAR_FIELDS) -> DataFrame:
    """Explode each line into one row per quote, with a 1-based ``quote_no`` and the raw ``quote``.

    A malformed line produces a single row, with ``quote_no`` 0 and the error reason in ``line_fault``.
    """
    passthrough_cols = [name for name in lines.columns if name != "line_text"]
    line_error = wire.line_fault(F.col("line_text"), F.col("quotes"))
    validated = with_quotes(lines, fields).select(
        *passthrough_cols, "quotes", line_error.alias("line_fault")
    )
    elements = F.posexplode(F.coalesce("quotes", F.array(F.lit(None)))).alias(
        "position", "quote"
    )
    quote_no = F.when(F.col("line_fault").isNull(), F.col("position") + 1).otherwise(0)
    exploded = validated.select(*passthrough_cols, "line_fault", elements)
    return exploded.select(
        *passthrough_cols, quote_no.alias("quote_no"), "quote", "line_fault"
    )


def validate_quotes(lines: DataFrame, rules: Mapping[str, QuoteRule]) -> DataFrame:
    """Explode quotes, parse their fields as doubles and add an error column named after each rule (null if valid)."""
    quote = F.col("quote")
    fields = [
        name
        for name in BAR_FIELDS
        if any(name in rule.fields for rule in rules.values())
    ]
    numeric_cols = {name: F.col(name) for name in fields}
    errors = {
        rule: F.coalesce("line_fault", wire.find_quote_error(quote, numeric_cols, rule))
        for rule in set(rules.values())
    }
    parsed = explode_quotes(lines, fields).withColumns(
        wire.parse_quote_numbers(quote, fields)
    )
    return parsed.withColumns({name: errors[rule] for name, rule in rules.items()})


def parse_ticks(
    lines: DataFrame, rule: QuoteRule = INGEST_RULE, on_error: str = FAIL
) -> DataFrame:
    """Return one tick per valid quote: lineage columns, ``quote_no, symbol, ts, bar_time`` and the fields of ``rule``.

    ``ts`` is the line's arrival time and ``bar_time`` is the quote's timestamp. An invalid line or quote fails the job
    with an error that includes its lineage, unless ``on_error`` is ``"drop"``.
    """
    lineage_cols = _lineage_columns(lines)
    tick = F.struct(
        "quote.symbol",
        wire.parse_timestamp(F.col("quote.timestamp")).alias("bar_time"),
        *rule.fields,
    )
    # Use a generator instead of a filter so later predicates cannot be pushed below it and mask errors in "fail" mode.
    valid_tick = F.inline(
        _value_if_valid(F.array(tick), "fault", lineage_cols, on_error)
    )
    ticks = validate_quotes(_with_line_hash(lines), {"fault": rule}).select(
        *lineage_cols, F.col("arrived_at").alias("ts"), valid_tick
    )
    return ticks.select(*lineage_cols, "symbol", "ts", "bar_time", *rule.fields)


def parse_volumes(lines: DataFrame, on_error: str = FAIL) -> DataFrame:
    """Parse volume-only ticks. Prices are not validated, so malformed prices are ignored."""
    return parse_ticks(lines, VOLUME_ONLY_RULE, on_error)


def parse_per_rule(
    lines: DataFrame, rules: Mapping[str, QuoteRule], on_error: str = FAIL
) -> DataFrame:
    """Parse lines once for several jobs, emitting each tick once per rule it passes, with the rule name in ``rule``."""
    fields = sorted({name for rule in rules.values() for name in rule.needs})
    ticks = {
        name: F.struct(F.lit(name).alias("rule"), "quote.symbol", *fields)
        for name in rules
    }
    valid_ticks = F.array(
        *(
            _value_if_valid(tick, name, _lineage_columns(lines), on_error)
            for name, tick in ticks.items()
        )
    )
    exploded = validate_quotes(_with_line_hash(lines), rules).select(
        F.col("arrived_at").alias("ts"), F.inline(valid_ticks)
    )
    return exploded.filter(F.col("rule").isNotNull())


def find_invalid_lines(lines: DataFrame, rule: QuoteRule = INGEST_RULE) -> DataFrame:
    """Return one row per line with any validation error, adding ``faults``, an array of ``(quote_no, reason)``."""
    validated = with_quotes(lines).withColumn(
        "found", wire.find_line_errors(F.col("line_text"), F.col("quotes"), rule)
    )
    # Avoid filtering on the errors: predicate pushdown would cause the lines to be parsed again.
    return validated.select(
        *lines.columns,
        F.explode(F.when(F.size("found") > 0, F.array("found"))).alias("faults"),
    )


def _with_line_hash(lines: DataFrame) -> DataFrame:
    """Add ``line_hash`` so that error messages can identify lines that have no line number."""
    return lines.withColumn("line_hash", F.xxhash64("line_text"))


def _lineage_columns(lines: DataFrame) -> list[str]:
    return [
        *(name for name in lines.columns if name not in ("line_text", "arrived_at")),
        "quote_no",
    ]


def _value_if_valid(
    value: Column, error_col: str, lineage_cols: list[str], on_error: str
) -> Column:
    """Return ``value`` where ``error_col`` is null. Other rows yield null in "drop" mode and raise in "fail" mode."""
    if on_error not in ERROR_MODES:
        raise ValueError(
            f"unknown error mode {on_error!r}; choose from {', '.join(ERROR_MODES)}"
        )
    valid_value = F.when(F.col(error_col).isNull(), value)
    if on_error == DROP:
        return valid_value
    context_cols = [*lineage_cols, "line_hash"]
    message_template = "bad input (%s) at " + ", ".join(
        f"{name}=%s" for name in context_cols
    )
    return valid_value.otherwise(
        F.raise_error(F.format_string(message_template, error_col, *context_cols))
    )
