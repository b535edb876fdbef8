"""Tests that streaming results are unaffected by incremental input, failures and restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tests.building import at, epoch_ms_at, tick, write_table
from tests.comparing import assert_matches_sql, assert_rows_equal
from tickloom.plans import feed_sql, live_sql, loading_sql
from tickloom.session import scoped_settings
from tickloom.sources.tables import (
    FEED_LINES,
    LISTINGS,
    TICKS,
    TOPIC_MESSAGES,
    WATCHLIST_ENTRIES,
)
from tickloom.streaming import alerts, boards, ingest, windowed
from tickloom.streaming.replay import MIN_INCREMENTS_SETTING, replay_table
from tickloom.streaming.run import Mode, Run

JOBS = [
    (ingest.ingest_feed_ticks, FEED_LINES, {}, loading_sql.INGEST_FEED_TICKS),
    (ingest.ingest_topic_ticks, TOPIC_MESSAGES, {}, loading_sql.INGEST_TOPIC_TICKS),
    (boards.latest_bars, FEED_LINES, {}, loading_sql.UPSERT_LATEST_BARS),
    (windowed.volume_ranking, FEED_LINES, {}, feed_sql.RANK_BY_VOLUME),
    (alerts.rsi_alerts, FEED_LINES, {}, live_sql.STREAM_RSI_ALERTS),
    (
        alerts.target_alerts,
        TICKS,
        {"entries": WATCHLIST_ENTRIES},
        live_sql.STREAM_TARGET_ALERTS,
    ),
    (windowed.close_open_profits, TICKS, {}, live_sql.JOIN_CLOSE_OPEN),
    (boards.quote_sessions, TICKS, {}, live_sql.STREAM_QUOTE_SESSIONS),
    (
        windowed.sector_leaders,
        TOPIC_MESSAGES,
        {"listings": LISTINGS},
        live_sql.STREAM_SECTOR_LEADERS,
    ),
]


@pytest.fixture
def second_increment_fails_once(monkeypatch):
    """Fail once after the second micro-batch is written but before Spark commits it, so it is replayed on restart."""
    failures = [OSError("lost the connection")]
    original_foreach_batch = DataStreamWriter.foreachBatch

    def flaky_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1 and failures:
                raise failures.pop()

        return original_foreach_batch(writer, write_then_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", flaky_foreach_batch)


@pytest.fixture
def restart_with(spark, tmp_path):
    """Write rows to a new file in the input directory and run a job on that directory, reusing the same output path."""

    def restart(start_job, table, rows, mode=Mode.CATCH_UP):
        write_table(
            tmp_path / "in", table, rows, name=str(len(list(tmp_path.glob("in/*"))))
        )
        stream_df = table.load(spark, str(tmp_path / "in"), streaming=True)
        return start_job(stream_df, str(tmp_path / "out"), Run(mode)).wait().read()

    return restart


@pytest.mark.parametrize(
    ("start", "table", "side_tables", "sql"),
    JOBS,
    ids=[job[0].__name__ for job in JOBS],
)
def test_job_is_idempotent_across_restarts_and_batch_retries(
    spark,
    odd_market,
    tmp_path,
    second_increment_fails_once,
    start,
    table,
    side_tables,
    sql,
):
    options = {
        name: side_table.read(spark, odd_market)
        for name, side_table in side_tables.items()
    }
    if table is FEED_LINES:
        options["on_error"] = "drop"
    for input_dir, run_config in replay_table(spark, table, odd_market, increments=2):
        stream_df = table.load(spark, input_dir, streaming=True)
        try:
            job = start(stream_df, str(tmp_path), run_config, **options).wait()
        except StreamingQueryException as error:
            assert "lost the connection" in str(error)
            job = start(stream_df, str(tmp_path), run_config, **options).wait()
    assert_matches_sql(job.read(), odd_market, sql)


def test_replay_delivers_all_rows_in_arrival_order(spark, odd_market):
    with scoped_settings(spark, {MIN_INCREMENTS_SETTING: 4}):
        snapshots = [
            (TICKS.load(spark, input_dir), run_config.mode)
            for input_dir, run_config in replay_table(spark, TICKS, odd_market)
        ]
    assert [mode for _, mode in snapshots] == [Mode.CATCH_UP] * 3 + [Mode.FINISH]
    ticks = TICKS.read(spark, odd_market)
    arrival_us = F.unix_micros("received_at")
    for snapshot, _ in snapshots[:-1]:
        assert_rows_equal(
            snapshot,
            ticks.filter(arrival_us <= snapshot.agg(F.max(arrival_us)).first()[0]),
        )
    assert_rows_equal(snapshots[-1][0], ticks)


def test_redelivered_messages_are_deduplicated_regardless_of_delay(
    spark, tmp_path, restart_with
):
    def make_message(message_id, days, payload=b'[{"symbol": "A", "priceData": {}}]'):
        return {
            "message_id": message_id,
            "published_at": at(days=days),
            "payload": payload,
        }

    # The second payload is synthetic and deliberately not valid UTF-8.
    initial_messages = [
        make_message(1, 0),
        make_message(2, 0, b"\xff\x81"),
        make_message(3, 0, None),
    ]
    restart_with(
        ingest.ingest_topic_ticks,
        TOPIC_MESSAGES,
        [*initial_messages, make_message(4, 400)],
    )
    ingested = restart_with(
        ingest.ingest_topic_ticks,
        TOPIC_MESSAGES,
        [*initial_messages, make_message(5, 0)],
    )
    assert_rows_equal(ingested.select("message_id"), [(1,), (4,), (5,)])
    quarantine = ingest.topic_quarantine(spark, str(tmp_path / "out")).read()
    assert_rows_equal(
        quarantine.select("message_id", "payload"), [(2, b"\xff\x81"), (3, None)]
    )


def test_event_time_windows_close_on_arrival_time_not_quote_time(
    spark, tmp_path, restart_with
):
    future_tick = tick(2, "B", at(600), 1.0, received_at=at(2))
    first_batch = [
        tick(1, "A", at(1), 10.0),
        future_tick,
        tick(3, "A", at(2), 20.0, received_at=at(6)),
    ]
    assert_rows_equal(
        restart_with(windowed.event_time_average, TICKS, first_batch),
        [(epoch_ms_at(5), "A", 1, 10.0)],
    )

    on_time_tick = tick(4, "A", at(3), 60.0, received_at=at(11, microseconds=-1))
    late_tick = tick(5, "A", at(4), 1e6, received_at=at(11))
    assert_rows_equal(
        restart_with(
            windowed.event_time_average, TICKS, [on_time_tick, late_tick], Mode.FINISH
        ),
        [
            (epoch_ms_at(5), "A", 1, 10.0),
            (epoch_ms_at(10), "A", 3, 30.0),
            (epoch_ms_at(605), "B", 1, 1.0),
            (epoch_ms_at(610), "B", 1, 1.0),
        ],
    )
    assert_rows_equal(
        windowed.late_ticks(spark, str(tmp_path / "out"))
        .read()
        .select("tick_id", "close"),
        [(5, 1e6)],
    )


def test_gap_equal_to_limit_continues_session_across_restart(restart_with):
    first_batch = [tick(1, "A", at(0), 1.0), tick(2, "B", at(15), 1.0)]
    open_sessions = restart_with(boards.quote_sessions, TICKS, first_batch)
    assert_rows_equal(
        open_sessions.select("symbol", "tick_count"), [("A", 1), ("B", 1)]
    )
    second_batch = [
        first_batch[1],
        tick(3, "A", at(15), 1.0),
        tick(4, "A", at(30, microseconds=1), 1.0),
    ]
    sessions = restart_with(boards.quote_sessions, TICKS, second_batch, Mode.FINISH)
    actual = sessions.select("symbol", F.unix_millis("first_at"), "tick_count")
    assert_rows_equal(
        actual,
        [
            ("A", epoch_ms_at(0), 2),
            ("A", epoch_ms_at(30), 1),
            ("B", epoch_ms_at(15), 1),
        ],
    )


def test_late_tick_updates_daily_range_but_not_latest_price(restart_with):
    restart_with(boards.latest_quotes, TICKS, [tick(5, "A", at(60, days=1), 10.0)])
    late_ticks = [
        tick(4, "A", at(60, days=1), 12.0),
        tick(9, "A", at(0, days=1), 7.0),
        tick(7, "A", at(-1, days=1), 99.0),
    ]
    assert_rows_equal(
        restart_with(boards.latest_quotes, TICKS, late_ticks).drop("ts"),
        [("A", 5, 10.0, 12.0, 7.0)],
    )
