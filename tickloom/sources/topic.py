"""Quotes from a publish/subscribe topic, in which each message contains one feed line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def decode_topic_messages(messages_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Decode messages into ``message_id, arrived_at, line_text`` for the feed parser, keeping ``passthrough_cols``.

    ``line_text`` is null where the payload is missing or is not valid UTF-8.
    """
    return messages_df.select(
        "message_id",
        F.col("published_at").alias("arrived_at"),
        F.try_validate_utf8(F.col("payload").cast("string")).alias("line_text"),
        *passthrough_cols,
    )
