"""Tests that the cost per poll stays bounded in long-running streaming jobs."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import at, make_df, quote, tick, make_ticks_df
from tests.comparing import assert_rows_equal
from tests.test_tables import make_amounts_df, summed
from tickloom import files
from tickloom.sinks.increment_log import IncrementLog
from tickloom.sinks.merge_table import RETAINED_VERSIONS, MergeTable
from tickloom.sources.tables import FEED_LINES, WATCHLIST_ENTRIES
from tickloom.streaming import alerts, boards

NUM_POLLS = 32


@pytest.fixture
def poll(monkeypatch):
    """Run a job on one micro-batch with a given batch ID, avoiding the overhead of starting a stream."""

    def run_batch(start_job, batch_df, output, batch_id, **options):
        for module in (alerts, boards):
            monkeypatch.setattr(
                module,
                "run_stream",
                lambda batch, output, run, store: store(batch, batch_id),
            )
        return start_job(batch_df, str(output), **options)

    return run_batch


def one_bar(spark, minute):
    bar = quote(
        "A", f"{at(minute):%Y-%m-%d %H:%M:%S}", open=1, high=1, low=1, close=1, volume=1
    )
    line = {
        "file_name": str(minute),
        "line_no": 1,
        "arrived_at": at(minute),
        "line_text": json.dumps([bar]),
    }
    return make_df(spark, FEED_LINES, [line])


def one_tick(spark, minute):
    return make_ticks_df(spark, [tick(minute, "A", at(minute), float(minute))])


@pytest.mark.parametrize(
    ("start", "input_of", "counted", "total"),
    [
        (boards.latest_bars, one_bar, "quote_count", NUM_POLLS),
        (boards.distinct_bar_volume, one_bar, "bar_count", 2 * NUM_POLLS),
        (boards.quote_sessions, one_tick, "tick_count", NUM_POLLS),
    ],
)
def test_board_writes_and_retention_are_bounded_per_poll(
    spark, tmp_path, poll, start, input_of, counted, total
):
    def count_rows(pattern):
        return sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob(f"data/{pattern}/*/*.parquet")
        )

    for minute in range(NUM_POLLS):
        job = poll(start, input_of(spark, minute), tmp_path, minute)
        assert (
            1 <= count_rows(f"{minute}-*") <= 15
            and count_rows("*") <= minute + 15 * RETAINED_VERSIONS
        )
    assert (
        len(list(tmp_path.glob("commits/*.json")))
        == RETAINED_VERSIONS
        >= len(list(tmp_path.glob("data/*"))) - 2
    )
    assert sum(row[counted] for row in job.read().collect()) == total


def test_target_alerts_reread_only_recent_increments(
    spark, tmp_path, poll, monkeypatch
):
    def read_spy(log, increments):
        read_counts.append(len(increments))
        return original_read(log, increments)

    read_counts, original_read = [], IncrementLog.of
    monkeypatch.setattr(IncrementLog, "of", read_spy)
    monkeypatch.setattr(alerts, "POLLS_PER_COMPACTION", 3)
    entry_rows = [
        {
            "entry_id": n,
            "watchlist_id": 1,
            "symbol": "A",
            "added_at": at(),
            "target_price": n,
        }
        for n in range(9)
    ]
    for minute in sorted([*range(8), 3, 4]):
        entries = make_df(spark, WATCHLIST_ENTRIES, entry_rows)
        job = poll(
            alerts.target_alerts,
            one_tick(spark, minute),
            tmp_path,
            minute,
            entries=entries,
        )
    assert max(read_counts) == 3
    assert_rows_equal(
        job.read().select("entry_id", "tick_id"), [(n, n) for n in range(8)]
    )


def test_cleanup_removes_only_versions_written_by_current_process(
    spark, tmp_path, monkeypatch
):
    table = MergeTable(spark, str(tmp_path), versions_kept=1)
    table.accumulate(0, make_amounts_df(spark, 0, 1), summed)
    monkeypatch.setattr(files, "_own_paths", set())
    for batch_id in (1, 2, 3):
        table.accumulate(batch_id, make_amounts_df(spark, 0, 1), summed)
    assert sorted(folder.name[0] for folder in tmp_path.glob("data/*")) == ["0", "3"]
    assert [
        Path(folder).parent.name[0] for folder in table.superseded_folders(keep=1)
    ] == ["0"]
    assert_rows_equal(table.read(), [(0, 4)])
