"""Ingest the feed and the topic into typed tick tables, partitioned by UTC arrival date."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import utc_date
from tickloom.operators.quotes import DROP, FAIL, find_invalid_lines, parse_ticks
from tickloom.sinks.increment_log import IncrementLog
from tickloom.sources.topic import decode_topic_messages
from tickloom.streaming.ledger import DeduplicationLedger
from tickloom.streaming.run import LIVE, Run, StreamJob, job_metadata_folder, run_stream

_DATE = "arrival_date"


def ingest_feed_ticks(
    lines: DataFrame, output: str, run: Run = LIVE, on_error: str = FAIL
) -> StreamJob:
    """Append every quote in the feed, with its source location, to the table ``output`` exactly once."""
    spark = lines.sparkSession
    ticks_df = parse_ticks(lines, on_error=on_error).withColumn(_DATE, utc_date("ts"))
    query = run.start(
        spark,
        ticks_df.writeStream.format("parquet")
        .partitionBy(_DATE)
        .option("path", output),
        output,
    )
    return StreamJob(
        query, lambda: spark.read.schema(ticks_df.schema).parquet(output).drop(_DATE)
    )


def ingest_topic_ticks(messages: DataFrame, output: str, run: Run = LIVE) -> StreamJob:
    """Append each message's quotes to ``output/ticks``, deduplicating redeliveries however late they arrive.

    Messages that cannot be fully parsed are also written, with their raw payload, to :func:`topic_quarantine`.
    """
    spark = messages.sparkSession
    tick_log = IncrementLog(spark, f"{output}/ticks")
    quarantine_log = topic_quarantine(spark, output)
    ledger = DeduplicationLedger(
        spark, job_metadata_folder(output, "delivered"), "message_id", "published_at"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ledger.first_deliveries(batch_id, batch_df) as new_df:
            quotes_df = parse_ticks(decode_topic_messages(new_df), on_error=DROP)
            tick_log.append(
                batch_id, quotes_df.withColumn(_DATE, utc_date("ts")), _DATE
            )
            quarantine_log.append(
                batch_id,
                find_invalid_lines(decode_topic_messages(new_df, "payload")).drop(
                    "line_text"
                ),
            )

    query = run_stream(
        messages.select("message_id", "published_at", "payload"),
        output,
        run,
        write_batch,
    )
    return StreamJob(query, lambda: tick_log.read().drop(_DATE))


def topic_quarantine(spark: SparkSession, output: str) -> IncrementLog:
    """Return the quarantine log of the topic job writing to ``output``: ``message_id, arrived_at, payload, faults``."""
    return IncrementLog(spark, f"{output}/quarantine")
