"""End-to-end tests from feed files to text reports: contents, late data, restarts and wall-clock triggers."""

import time

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import at, write_feed_file, epoch_ms_at, quote, read_reports
from tests.comparing import assert_rows_equal
from tickloom.batch.reports import replay_feed_folder
from tickloom.catalog import Analysis
from tickloom.functions.clock import Windows
from tickloom.streaming.bulletins import watch_by_wall_clock
from tickloom.streaming.reports import watch_feed
from tickloom.streaming.run import Mode, Run

EXPECTED_REPORTS = {
    "moving_average": {
        epoch_ms_at(5): ["(ACME,11.0)", "(BOLT,4.5)"],
        epoch_ms_at(10): ["(ACME,10.0)", "(BOLT,4.75)"],
        epoch_ms_at(15): ["(ACME,8.0)", "(BOLT,5.0)"],
    },
    "max_profit": {
        epoch_ms_at(5): ["Stock: -> ACME , Profit: -> 1.0"],
        epoch_ms_at(10): ["Stock: -> BOLT , Profit: -> 0.25"],
        epoch_ms_at(15): ["No profitable stock found during last 10 minutes"],
    },
    "rsi": {epoch_ms_at(5): ["(ACME,75.0)"], epoch_ms_at(10): ["(ACME,50.0)"]},
    "highest_volume": {
        epoch_ms_at(5): ["Stock: -> ACME , Highest Trading Volume: -> 700.0"],
        epoch_ms_at(10): ["Stock: -> BOLT , Highest Trading Volume: -> 1.25007E7"],
        epoch_ms_at(15): ["Stock: -> BOLT , Highest Trading Volume: -> 1.25E7"],
    },
}


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return str(tmp_path / "feed")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "missing" / "reports")


def write_three_feed_files(feed):
    write_feed_file(
        feed,
        "a/1.json",
        at(1),
        [make_bar("ACME", 10, 13, 300), make_bar("BOLT", 4, 4.5, 700)],
    )
    write_feed_file(feed, "a/2.json", at(4), [make_bar("ACME", 10, 9, 400)], [])
    write_feed_file(
        feed,
        "b/3.json",
        at(5),
        [make_bar("ACME", 10, 8, 0)],
        [make_bar("BOLT", 5, 5, 12_500_000)],
    )


def make_bar(symbol, open_price, close_price, volume):
    return quote(
        symbol, open=f"{open_price:.4f}", close=f"{close_price:.4f}", volume=str(volume)
    )


def read_reported_volumes(output):
    return {
        end_ms: float(line.rsplit(" ", 1)[1])
        for end_ms, (line,) in read_reports(output).items()
    }


@pytest.mark.parametrize("analysis", EXPECTED_REPORTS)
def test_batch_reports_match_expected_and_are_overwritten_on_rerun(
    spark, feed, output, analysis
):
    write_three_feed_files(feed)
    for _ in range(2):
        replay_feed_folder(spark, analysis, feed, output)
        assert read_reports(output) == EXPECTED_REPORTS[analysis]


def test_replaying_corrected_feed_removes_stale_reports(spark, feed, output):
    write_three_feed_files(feed)
    replay_feed_folder(spark, "rsi", feed, output)
    write_feed_file(feed, "a/2.json", at(4), [])
    replay_feed_folder(spark, "rsi", feed, output)
    assert read_reports(output) == {epoch_ms_at(10): ["(ACME,60.0)"]}


def test_failure_after_write_does_not_lose_or_duplicate_reports(
    spark, feed, output, monkeypatch
):
    def write_and_fail(analysis, measures, folder):
        original_write_reports(analysis, measures, folder)
        raise OSError("lost the connection")

    write_three_feed_files(feed)
    original_write_reports = Analysis.write_reports
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the connection"
    ):
        patch.setattr(Analysis, "write_reports", write_and_fail)
        watch_feed(spark, "moving_average", feed, output, Run(Mode.FINISH)).wait()
    job = watch_feed(spark, "moving_average", feed, output, Run(Mode.FINISH)).wait()
    assert read_reports(output) == EXPECTED_REPORTS["moving_average"]
    assert job.read().count() == 6


def test_late_file_contributes_only_to_open_windows(spark, feed, output):
    def restart(mode, volume_by_minute):
        for minute, volume in volume_by_minute.items():
            write_feed_file(
                feed, f"{minute}.json", at(minute), [quote("A", volume=volume)]
            )
        watch_feed(
            spark, "highest_volume", feed, output, Run(mode, wait_seconds=0)
        ).wait()
        return read_reported_volumes(output)

    assert restart(Mode.CATCH_UP, {1: 1, 6: 10}) == {epoch_ms_at(5): 1}
    assert restart(Mode.CATCH_UP, {2: 100, 11: 1000}) == {
        epoch_ms_at(5): 1,
        epoch_ms_at(10): 111,
    }
    assert restart(Mode.FINISH, {3: 10_000}) == {
        epoch_ms_at(5): 1,
        epoch_ms_at(10): 111,
        epoch_ms_at(15): 1010,
        epoch_ms_at(20): 1000,
    }


def test_lines_without_valid_quotes_still_advance_watermark(spark, feed, output):
    write_feed_file(feed, "1.json", at(1), [quote("A", volume=1)])
    write_feed_file(feed, "2.json", at(6), "a made-up error page")
    watch_feed(
        spark, "highest_volume", feed, output, Run(Mode.CATCH_UP), on_error="drop"
    ).wait()
    assert read_reported_volumes(output) == {epoch_ms_at(5): 1}


def test_malformed_input_fails_job_by_default(spark, feed, output):
    write_feed_file(feed, "c/broken.json", at(1), [], "a made-up error page")
    with pytest.raises(
        StreamingQueryException, match="file_name=c/broken.json, line_no=2"
    ):
        watch_feed(spark, "rsi", feed, output, Run(Mode.FINISH)).wait()


def test_bulletins_start_at_launch_and_continue_across_idle_periods_and_restarts(
    spark, feed, output
):
    def restart(mode):
        return watch_by_wall_clock(
            spark, feed, output, Run(mode), launched_at_seconds=epoch_ms_at(2) // 1000
        ).wait()

    write_three_feed_files(feed)
    write_feed_file(feed, "b/4.json", at(14), [])
    restart(Mode.CATCH_UP)
    assert set(read_reports(output)) == {epoch_ms_at(7), epoch_ms_at(12)}

    write_feed_file(
        feed, "b/5.json", at(33), [make_bar("ACME", 1, 2, 5), make_bar("ACME", 2, 1, 5)]
    )
    line_counts = restart(Mode.FINISH).read()
    expected_counts = {
        7: (2, 1, 0, 1),
        12: (2, 1, 0, 1),
        37: (1, 1, 1, 1),
        42: (1, 1, 1, 1),
    }
    assert_rows_equal(
        line_counts,
        [
            (epoch_ms_at(minute), *expected_counts.get(minute, (0, 0, 0, 0)))
            for minute in range(7, 43, 5)
        ],
    )
    assert read_reports(output)[epoch_ms_at(27)] == ["No usable quotes"]
    assert read_reports(output)[epoch_ms_at(7)] == [
        "highest_volume: Stock: -> BOLT , Highest Trading Volume: -> 1.25E7",
        "max_profit: No profitable stock found during last 10 minutes",
        "moving_average: (ACME,8.5)",
        "moving_average: (BOLT,5.0)",
    ]


def test_live_job_triggers_on_wall_clock_without_input(spark, feed, output):
    run_config = Run(poll_seconds=1, wait_seconds=0, wall_clock=True)
    job = watch_by_wall_clock(spark, feed, output, run_config, windows=Windows(2, 1))
    try:
        deadline = time.monotonic() + 120
        while (
            job.query.isActive
            and len(read_reports(output)) < 3
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        assert job.query.isActive
    finally:
        job.query.stop()
    window_ends_ms = sorted(read_reports(output))
    assert (
        len(window_ends_ms) >= 3
        and window_ends_ms[0] % 1000 == 0
        and abs(window_ends_ms[0] / 1000 - time.time()) < 130
    )
