"""Data quality checks on the raw feed and topic: validation failures, collector health and schema drift."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import wire
from tickloom.functions.clock import seconds_between, utc_date
from tickloom.functions.wire import QuoteRule
from tickloom.operators.quotes import DROP, validate_quotes, parse_ticks, with_quotes
from tickloom.operators.series import segment_series

_COLLECTOR_DAY_KEY = ["collector", "arrival_date"]


def strict_feed_check(lines: DataFrame, rules: Mapping[str, QuoteRule]) -> DataFrame:
    """Count the lines that would fail each analysis's rule in strict mode, and identify the first failing line."""
    line_key = ["arrived_at", "file_name", "line_no"]
    errors = (
        validate_quotes(lines, rules)
        .groupBy(*line_key)
        .agg(*(F.count(analysis).alias(analysis) for analysis in rules))
    )
    # Count lines separately, because a line with an empty array produces no quote rows.
    total_lines = lines.groupBy().count().scalar()

    def summarize_failures(analysis: str) -> Column:
        failing_line = F.when(F.col(analysis) > 0, F.struct(*line_key))
        return F.struct(
            F.lit(analysis).alias("analysis"),
            F.count(failing_line).alias("failing_lines"),
            F.min(failing_line)["file_name"].alias("first_file_name"),
            F.min(failing_line)["line_no"].alias("first_line_no"),
        )

    summary = errors.agg(
        F.array(*map(summarize_failures, rules)).alias("verdicts")
    ).select(F.inline("verdicts"))
    return summary.select(
        "analysis", total_lines.alias("total_lines"), *summary.columns[1:]
    )


def feed_health_report(lines: DataFrame, stale_after_seconds: int = 600) -> DataFrame:
    """Report delivery counts, malformed lines, stale quotes and the longest arrival gap per collector and day."""
    collector = F.substring_index("file_name", "/", 1)
    lines = lines.withColumns(
        {"collector": collector, "arrival_date": utc_date("arrived_at")}
    )

    def is_stale(quote: Column) -> Column:
        return (
            seconds_between(wire.parse_timestamp(quote["timestamp"]), "arrived_at")
            > stale_after_seconds
        )

    line_stats = with_quotes(lines).select(
        *_COLLECTOR_DAY_KEY,
        "file_name",
        F.array_size(F.array_compact("quotes")).alias("quotes_sent"),
        F.array_size(F.filter("quotes", is_stale)).alias("quotes_stale"),
    )
    daily_stats = line_stats.groupBy(*_COLLECTOR_DAY_KEY).agg(
        F.count_distinct("file_name").alias("file_count"),
        F.count("*").alias("line_count"),
        F.count_if(F.col("quotes_sent").isNull()).alias("bad_lines"),
        F.zeroifnull(F.sum("quotes_sent")).alias("quote_count"),
        F.zeroifnull(F.sum("quotes_stale")).alias("stale_quotes"),
    )
    arrivals = segment_series(
        lines, _COLLECTOR_DAY_KEY, order=["arrived_at"], previous=["arrived_at"]
    ).rows
    longest_gap = F.max(seconds_between("previous_arrived_at", "arrived_at")).alias(
        "longest_gap_seconds"
    )
    return daily_stats.join(
        arrivals.groupBy(*_COLLECTOR_DAY_KEY).agg(longest_gap), _COLLECTOR_DAY_KEY
    )


def wire_key_profile(lines: DataFrame) -> DataFrame:
    """Profile each quote and ``priceData`` key: frequency, first and last seen, and whether the parser expects it."""

    def extract_keys(scope: str, objects: Column) -> Column:
        key_names = F.transform(
            F.array_compact(objects), lambda obj: F.array_distinct(F.map_keys(obj))
        )
        return F.struct(
            F.lit(scope).alias("scope"), F.flatten(key_names).alias("key_names")
        )

    line = F.col("line_text")
    quotes = wire.parse_quote_array(line, "map<string, string>")
    price_data = F.transform(
        wire.parse_quote_array(line, "struct<priceData: map<string, string>>"),
        lambda q: q["priceData"],
    )
    expected_keys = F.when(
        F.col("scope") == "quote", F.lit(list(wire.QUOTE_KEYS))
    ).otherwise(F.lit(list(wire.BAR_FIELDS)))
    return (
        lines.select(
            "arrived_at",
            F.inline(
                F.array(
                    extract_keys("quote", quotes), extract_keys("priceData", price_data)
                )
            ),
        )
        .select("arrived_at", "scope", F.explode("key_names").alias("key_name"))
        .groupBy("scope", "key_name")
        .agg(
            F.count("*").alias("quote_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .withColumn("expected", F.array_contains(expected_keys, F.col("key_name")))
    )


def reconcile_feed_topic(feed_lines: DataFrame, topic_lines: DataFrame) -> DataFrame:
    """Compare the first close from each source for every bar in either, reporting match status and topic lag."""

    def parse_closes(lines: DataFrame, source: str) -> DataFrame:
        ticks = parse_ticks(
            lines.select("arrived_at", "line_text"), QuoteRule(needs=("close",)), DROP
        )
        return ticks.dropna(subset="bar_time").select(
            "symbol", "bar_time", F.struct("ts", "close").alias(source)
        )

    closes = parse_closes(feed_lines, "feed").unionByName(
        parse_closes(topic_lines, "topic"), allowMissingColumns=True
    )
    first_feed = F.min("feed")
    first_topic = F.min("topic")
    status = (
        F.when(first_topic.isNull(), "feed_only")
        .when(first_feed.isNull(), "topic_only")
        .when(first_feed["close"] == first_topic["close"], "same")
        .otherwise("different")
    )
    return closes.groupBy("symbol", "bar_time").agg(
        first_feed["close"].alias("feed_close"),
        first_topic["close"].alias("topic_close"),
        status.alias("status"),
        (F.unix_micros(first_topic["ts"]) - F.unix_micros(first_feed["ts"])).alias(
            "topic_lag_us"
        ),
    )
