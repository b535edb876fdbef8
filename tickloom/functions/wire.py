"""Parse and validate the wire format: one JSON array of quotes per line, each a one-minute bar for one symbol.

    [{"symbol": "ABC", "timestamp": "2024-02-22 13:31:00",
      "priceData": {"open": "41.10", "high": "41.35", "low": "41.02", "close": "41.27", "volume": "1812"}}]

Keys are case-sensitive, unknown keys are ignored and a JSON null is treated as a missing key.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_finite

PRICE_FIELDS = ("open", "high", "low", "close")
BAR_FIELDS = (*PRICE_FIELDS, "volume")
QUOTE_KEYS = ("symbol", "timestamp", "priceData")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


@dataclass(frozen=True)
class QuoteRule:
    """A job's validation rule for quotes. A symbol and a ``priceData`` object are always required.

    Fields in ``needs`` are required and must be finite numbers. Fields in ``checks`` are validated only when present.
    """

    needs: tuple[str, ...] = ()
    checks: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        unknown_fields = {*self.needs, *self.checks} - set(BAR_FIELDS)
        if unknown_fields:
            raise ValueError(
                f"a quote has no field {', '.join(sorted(unknown_fields))}"
            )

    @property
    def fields(self) -> tuple[str, ...]:
        return tuple(
            name for name in BAR_FIELDS if name in self.needs or name in self.checks
        )


INGEST_RULE = QuoteRule(checks=BAR_FIELDS)
VOLUME_ONLY_RULE = QuoteRule(needs=("volume",))


def quote_schema(fields: Iterable[str] = BAR_FIELDS) -> str:
    """Return the quote schema for ``fields``. Numbers are read as strings, as feeds send them quoted or unquoted."""
    fields_ddl = ", ".join(f"{name}: string" for name in fields)
    return f"struct<symbol: string, timestamp: string, priceData: struct<{fields_ddl}>>"


def parse_quote_array(line: Column, element_schema: str = quote_schema()) -> Column:
    """Parse a line into an array, returning null unless the entire line is one JSON array of objects and nulls."""
    # from_json accepts a bare object and ignores trailing text. Wrapping the line in an outer array rejects both.
    wrapped = F.concat(F.lit("["), line, F.lit(",null]"))
    parsed = F.from_json(
        wrapped, f"array<array<{element_schema}>>", _STRICT_JSON_OPTIONS
    )
    return F.get(
        F.transform(
            F.array(parsed), lambda outer: F.when(F.size(outer) == 2, F.get(outer, 0))
        ),
        0,
    )


def line_fault(line: Column, quotes: Column) -> Column:
    """Return the error code if ``line`` failed to parse into ``quotes``, otherwise null."""
    return F.when(
        quotes.isNull(), F.when(F.trim(line) == "", "blank_line").otherwise("bad_line")
    )


def parse_number(text: Column) -> Column:
    """Parse decimal text as a double, or null if invalid. Allows an exponent, surrounding spaces and a d or f suffix."""
    is_hex = text.contains("x") | text.contains("X")
    return F.when(~is_hex, text.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, returning null for other formats and invalid dates."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp_ltz"),
    )


def parse_quote_numbers(quote: Column, fields: Iterable[str]) -> dict[str, Column]:
    return {name: parse_number(quote["priceData"][name]) for name in fields}


def find_quote_error(
    quote: Column, numbers: Mapping[str, Column], rule: QuoteRule
) -> Column:
    """Validate ``quote`` and its parsed ``numbers`` against ``rule``. Return the first error code, or null if valid."""
    price_data = quote["priceData"]
    error = (
        F.when(quote.isNull(), "null_quote")
        .when(quote["symbol"].isNull(), "no_symbol")
        .when(price_data.isNull(), "no_price_data")
    )
    for name in rule.fields:
        error = error.when(
            price_data[name].isNotNull() & ~is_finite(numbers[name]).eqNullSafe(True),
            "bad_number",
        )
    for name in rule.needs:
        error = error.when(price_data[name].isNull(), f"no_{name}")
    return error


def find_line_errors(line: Column, quotes: Column, rule: QuoteRule) -> Column:
    """Return a line's errors as an array of ``(quote_no, reason)``. An unparseable line has one, with ``quote_no`` 0."""

    def error_struct(quote_no: Column, reason: Column) -> Column:
        return F.struct(quote_no.alias("quote_no"), reason.alias("reason"))

    def validate_quote(quote: Column, index: Column) -> Column:
        return error_struct(
            index + 1,
            find_quote_error(quote, parse_quote_numbers(quote, rule.fields), rule),
        )

    quote_errors = F.filter(
        F.transform(quotes, validate_quote), lambda result: result["reason"].isNotNull()
    )
    return F.coalesce(
        quote_errors, F.array(error_struct(F.lit(0), line_fault(line, quotes)))
    )
