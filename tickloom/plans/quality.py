"""Data quality reports for the feed, the topic and the tick history."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.catalog import RULES
from tickloom.operators import feed_quality, tick_quality
from tickloom.sources.tables import FEED_LINES, LISTINGS, TICKS, TOPIC_MESSAGES
from tickloom.sources.topic import decode_topic_messages


def strict_feed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run strict parsing and report the failure count and first failing line for each analysis.

    Run this before configuring jobs to fail on invalid input instead of dropping it.
    """
    return feed_quality.strict_feed_check(FEED_LINES.read(spark, data_dir), RULES)


def feed_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily metrics per collector: file count, malformed lines, stale quotes and longest arrival gap.

    Identifies the collector responsible for missing or invalid input.
    """
    return feed_quality.feed_health_report(FEED_LINES.read(spark, data_dir))


def wire_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys in the feed, including when each was first and last seen.

    The parser ignores unknown keys, so schema drift such as a renamed field would otherwise go unnoticed.
    """
    return feed_quality.wire_key_profile(FEED_LINES.read(spark, data_dir))


def reconcile_feed_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bars between the feed and the topic, comparing presence, close price and arrival time.

    Use this to validate a migration from one source to the other.
    """
    messages = TOPIC_MESSAGES.read(spark, data_dir)
    return feed_quality.reconcile_feed_topic(
        FEED_LINES.read(spark, data_dir), decode_topic_messages(messages)
    )


def late_tick_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks that would miss their windows for allowed lateness values from zero to one hour.

    Quantifies the trade-off: allowing more lateness drops fewer ticks but delays every report.
    """
    return tick_quality.late_tick_impact(TICKS.read(spark, data_dir))


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete and invalid ticks per day.

    A spike in any metric indicates an upstream change or failure.
    """
    return tick_quality.tick_quality_report(TICKS.read(spark, data_dir))


def unlisted_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols with ticks but no listing, suggesting a match where trimming and uppercasing yields one.

    Ticks with a misspelled symbol are not attributed to the correct symbol in any other result.
    """
    return tick_quality.unlisted_symbols(
        TICKS.read(spark, data_dir), LISTINGS.read(spark, data_dir)
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks whose close deviates by more than 20% from the symbol's daily median.

    A single outlier can skew a window's mean, whereas the median is robust to it.
    """
    return tick_quality.price_outliers(TICKS.read(spark, data_dir))
