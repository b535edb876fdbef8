"""Tests that no input is lost: old files, late and future-dated lines, finished jobs, backlogs and large files."""

import datetime
import json
import os

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from tests.building import (
    at,
    write_feed_file,
    epoch_ms_at,
    quote,
    read_reports,
    tick,
    write_table,
)
from tests.comparing import assert_rows_equal
from tests.test_feed_reports import read_reported_volumes
from tickloom.batch.reports import replay_feed_folder
from tickloom.cli import main
from tickloom.session import scoped_settings
from tickloom.sources.feed import read_feed
from tickloom.sources.tables import FEED_LINES, TICKS, TOPIC_MESSAGES
from tickloom.streaming import boards, ingest, windowed
from tickloom.streaming.replay import replay_table
from tickloom.streaming.reports import watch_feed
from tickloom.streaming.run import Mode, Run, late_or_early_input_log


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return str(tmp_path / "feed")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def make_complete_bar(symbol):
    return [quote(symbol, open=1, high=1, low=1, close=1, volume=1)]


def write_volume_file(feed, name, arrived_at, volume):
    write_feed_file(feed, name, arrived_at, [quote("A", volume=volume)])


def read_quarantined_files(spark, output):
    return late_or_early_input_log(spark, output).read().select("file_name", "reason")


@pytest.mark.parametrize(
    "start", [ingest.ingest_feed_ticks, boards.latest_bars, boards.distinct_bar_volume]
)
def test_ingests_text_file_one_month_older_than_latest(spark, feed, output, start):
    for symbol, days in {"NEW": 30, "OLD": 0}.items():
        write_feed_file(
            feed, f"{symbol}.json", at(days=days), make_complete_bar(symbol)
        )
        job = start(
            read_feed(spark, feed, streaming=True), output, Run(Mode.CATCH_UP)
        ).wait()
    assert_rows_equal(job.read().select("symbol").distinct(), [("NEW",), ("OLD",)])


@pytest.mark.parametrize(
    ("start", "table"),
    [(boards.latest_quotes, TICKS), (ingest.ingest_topic_ticks, TOPIC_MESSAGES)],
)
def test_ingests_parquet_file_one_month_older_than_latest(
    spark, feed, output, start, table
):
    for symbol, days in {"NEW": 30, "OLD": 0}.items():
        message = {
            "message_id": days,
            "published_at": at(),
            "payload": json.dumps(make_complete_bar(symbol)).encode(),
        }
        write_table(feed, table, [tick(days, symbol, at(), 1.0) | message], name=symbol)
        os.utime(f"{feed}/{symbol}.parquet", (at(days=days).timestamp(),) * 2)
        job = start(
            table.load(spark, feed, streaming=True), output, Run(Mode.CATCH_UP)
        ).wait()
    assert_rows_equal(job.read().select("symbol"), [("NEW",), ("OLD",)])


def test_late_lines_are_quarantined_and_future_timestamps_do_not_close_windows(
    spark, feed, output
):
    next_year = datetime.datetime.now(datetime.UTC) + datetime.timedelta(days=365)
    batches = [
        {"first": (at(1), 1), "wrong clock": (next_year, 5), "second": (at(6), 10)}
    ]
    batches += [
        {"straggler": (at(2), 100), "on time": (at(5), 1000), "third": (at(11), 0)}
    ]
    for batch in batches:
        for name, arrival in batch.items():
            write_volume_file(feed, name, *arrival)
        watch_feed(
            spark, "highest_volume", feed, output, Run(Mode.CATCH_UP, wait_seconds=0)
        ).wait()
    assert read_reported_volumes(output) == {epoch_ms_at(5): 1, epoch_ms_at(10): 1111}
    assert_rows_equal(
        read_quarantined_files(spark, output),
        [("wrong clock", "ahead"), ("straggler", "late")],
    )


def test_tick_arriving_after_its_windows_close_is_quarantined(spark, feed, output):
    ticks_by_file = {
        "a": [tick(1, "A", at(30), 1.0)],
        "b": [tick(2, "A", at(1), 1.0), tick(3, "A", at(29), 1.0)],
    }
    for name, ticks in ticks_by_file.items():
        write_table(feed, TICKS, ticks, name=name)
        windowed.event_time_average(
            TICKS.load(spark, feed, streaming=True), output, Run(Mode.CATCH_UP)
        ).wait()
    assert_rows_equal(
        late_or_early_input_log(spark, output).read().select("tick_id", "reason"),
        [(2, "late")],
    )


def test_finished_job_allows_empty_restart_but_rejects_new_input(spark, feed, output):
    write_volume_file(feed, "1.json", at(1), 1)
    for _ in range(2):
        watch_feed(spark, "highest_volume", feed, output, Run(Mode.FINISH)).wait()
    write_volume_file(feed, "2.json", at(60), 1)
    with pytest.raises(
        StreamingQueryException, match="is finished and cannot take 1 new rows"
    ):
        watch_feed(spark, "highest_volume", feed, output, Run(Mode.CATCH_UP)).wait()
    assert read_reported_volumes(output) == {epoch_ms_at(5): 1, epoch_ms_at(10): 1}


def test_backlog_is_processed_in_bounded_batches_without_making_rows_late(
    spark, feed, output
):
    for name, minute in {"z": 1, "y": 21, "x": 41}.items():
        write_volume_file(feed, name, at(minute), minute)
    job = watch_feed(
        spark, "highest_volume", feed, output, Run(Mode.CATCH_UP, max_batch_bytes=1)
    ).wait()
    assert sum(progress.numInputRows > 1 for progress in job.query.recentProgress) == 3
    assert read_reported_volumes(output) == {
        epoch_ms_at(5): 1,
        epoch_ms_at(10): 1,
        epoch_ms_at(25): 21,
        epoch_ms_at(30): 21,
    }
    assert read_quarantined_files(spark, output).isEmpty()


def test_analysis_starts_from_launch_time_and_preserves_it_on_restart(
    spark, feed, output
):
    command = ["watch", "moving_average", feed, output, "--from-launch", "--mode"]
    write_feed_file(
        feed, "old.json", at(), "a made-up broken line from before the launch"
    )
    main([*command, "catch-up"])
    write_feed_file(
        feed, "new.json", datetime.datetime.now(datetime.UTC), make_complete_bar("NEW")
    )
    main([*command, "finish"])
    assert list(read_reports(output).values()) == [["(NEW,1.0)"]] * 2


def test_large_file_is_split_across_partitions_and_errors_report_line_number(
    spark, feed, output
):
    lines = [json.dumps(make_complete_bar(f"S{index}")) for index in range(400)]
    write_feed_file(
        feed, "c/[big].json", at(1), *lines[:333], "a made-up error page", *lines[333:]
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        assert (
            read_feed(spark, feed, numbered=False)
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 5
        )
        numbered_lines = (
            read_feed(spark, feed).filter("line_no != 334").orderBy("line_no")
        )
        assert [row.line_text for row in numbered_lines.collect()] == lines
        with pytest.raises(
            PySparkException, match=r"file_name=c/\[big\].json, line_no=334"
        ):
            replay_feed_folder(spark, "rsi", feed, output)
        with pytest.raises(
            StreamingQueryException, match=r"file_name=c/\[big\].json, line_no=334"
        ):
            watch_feed(spark, "rsi", feed, output, Run(Mode.CATCH_UP)).wait()


def test_replay_uses_rocksdb_state_store_even_for_small_input(
    spark, odd_market, output
):
    ((input_dir, run_config),) = replay_table(spark, FEED_LINES, odd_market)
    job = windowed.feed_volumes(
        FEED_LINES.load(spark, input_dir, streaming=True),
        output,
        run_config,
        on_error="drop",
    ).wait()
    assert "rocksdbPutCount" in job.query.lastProgress.stateOperators[0].customMetrics
