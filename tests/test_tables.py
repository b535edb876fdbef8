"""Tests for persisted tables: idempotent reruns, merges, and preservation of unaffected data."""

import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.building import (
    at,
    make_df,
    make_feed_lines_df,
    epoch_ms_at,
    read_reports,
    tick,
    make_ticks_df,
)
from tests.comparing import assert_rows_equal, to_sorted_rows
from tickloom.batch.archive import compact_tick_archive
from tickloom.batch.backfill import backfill, write_and_join_gains_losses
from tickloom.batch.closing import publish_daily_prices
from tickloom.batch.merges import (
    PriceTotals,
    PublishedAverages,
    TickHistory,
    TickVersions,
)
from tickloom.batch.reports import export_tick_lines, quarantine_bad_input
from tickloom.operators import revisions
from tickloom.operators.analyses import moving_average, rsi
from tickloom.session import SHUFFLE_PARTITIONS_SETTING, core_count, scoped_settings
from tickloom.sinks.increment_log import IncrementLog
from tickloom.sinks.merge_table import MergeTable
from tickloom.sinks.reports import write_reports
from tickloom.sources.tables import LISTINGS, TICK_REVISIONS


def notices(spark, *rows):
    revision_rows = [
        {"revision_id": revision_id, "revised_at": at(days=5), **row}
        for revision_id, row in enumerate(rows)
    ]
    return make_df(spark, TICK_REVISIONS, revision_rows)


def summed(rows):
    return rows.groupBy("id").agg(F.sum("amount").alias("amount"))


def make_amounts_df(spark, start, stop):
    return spark.range(start, stop).withColumn("amount", F.lit(1))


def test_backfill_overwrites_only_requested_date_and_keeps_midnight_windows_complete(
    spark, tmp_path
):
    def make_scaled_ticks(factor):
        return make_ticks_df(
            spark,
            [tick(1, "A", at(-2), 1.0 * factor), tick(2, "A", at(2), 3.0 * factor)],
        )

    backfill(make_scaled_ticks(1), moving_average, str(tmp_path))
    result_df = backfill(
        make_scaled_ticks(10), moving_average, str(tmp_path), dates=[at(-2).date()]
    )
    assert_rows_equal(
        result_df.select("window_end_ms", "avg_close"),
        [(epoch_ms_at(0), 10.0), (epoch_ms_at(5), 20.0), (epoch_ms_at(10), 3.0)],
    )
    assert {path.name for path in tmp_path.glob("trade_date=*")} == {
        "trade_date=2023-12-31",
        "trade_date=2024-01-01",
    }


@pytest.mark.parametrize(
    "dates", [[at().date()], []], ids=["named", "taken from the ticks"]
)
def test_backfill_clears_date_without_results_and_preserves_other_partitions(
    spark, tmp_path, dates
):
    rows = [
        tick(2 * day + n, "A", at(60, days=day), 1.0 + 2 * n, open=2.0)
        for day in range(2)
        for n in range(2)
    ]
    assert backfill(make_ticks_df(spark, rows), rsi, str(tmp_path)).count() == 4
    other_partition_mtimes = {
        path: path.stat().st_mtime_ns
        for path in tmp_path.glob("trade_date=2024-01-02/*")
    }

    result_df = backfill(make_ticks_df(spark, rows[1:2]), rsi, str(tmp_path), dates)
    assert_rows_equal(result_df.select("trade_date"), [(at(days=1).date(),)] * 2)
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("trade_date=*/*")
    } == other_partition_mtimes
    assert [path.name for path in tmp_path.glob("_superseded/*/*")] == [
        "trade_date=2024-01-01"
    ]


def test_rerun_with_valid_input_clears_quarantine_partition(spark, tmp_path):
    assert (
        quarantine_bad_input(
            make_feed_lines_df(spark, ["a made-up error page"]), str(tmp_path)
        ).count()
        == 1
    )
    assert quarantine_bad_input(
        make_feed_lines_df(spark, ["[]"]), str(tmp_path)
    ).isEmpty()


def test_export_overwrites_previous_export_and_preserves_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for symbol in ("OLD", "NEW"):
        export_tick_lines(
            make_ticks_df(spark, [tick(1, symbol, at(), 1.0)]), str(tmp_path)
        )
    assert (
        "".join(path.read_text() for path in tmp_path.glob("part-*"))
        == "NEW,100.0,1.0,1.0,1.0,1.0\n"
    )
    assert (tmp_path / "notes.txt").exists() and not list(tmp_path.glob("_draft*"))


def test_gains_and_losses_tables_keep_unmatched_symbols(spark, tmp_path):
    ticks = make_ticks_df(
        spark,
        [tick(1, "UP", at(), 2.0, open=1.0), tick(2, "DOWN", at(), 1.0, open=2.0)],
    )
    assert write_and_join_gains_losses(ticks, str(tmp_path)).isEmpty()
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/gains").select("symbol", "total_gain"),
        [("UP", 1.0)] * 2,
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/losses").select("symbol", "total_loss"),
        [("DOWN", 1.0)] * 2,
    )


def test_archive_deduplicates_ticks_and_preserves_values(spark, tmp_path):
    equal_quotes = [tick(1, "A", at(), -0.0), tick(2, "A", at(), -0.0)]
    rows = [*equal_quotes, tick(3, None, at(days=1), math.nan), tick(4, "A", None, 1.0)]
    ticks = make_ticks_df(spark, rows * 2)
    for _ in range(2):
        compact_tick_archive(ticks, str(tmp_path))
    dated_df, undated_df = (
        spark.read.parquet(f"{tmp_path}/{name}").select(ticks.columns)
        for name in ("dated", "undated")
    )
    assert repr(to_sorted_rows(dated_df) + to_sorted_rows(undated_df)) == repr(
        to_sorted_rows(make_ticks_df(spark, rows))
    )
    assert len(list(tmp_path.glob("dated/*/*.parquet"))) == 2


def test_exported_lines_are_utf8_without_a_header(spark, tmp_path):
    export_tick_lines(
        make_ticks_df(spark, [tick(1, "Ａ,é", at(), 5e-4, volume=1e7)]),
        str(tmp_path / "lines"),
    )
    output_bytes = b"".join(path.read_bytes() for path in tmp_path.glob("lines/part-*"))
    assert output_bytes.decode() == "Ａ,é,1.0E7,5.0E-4,5.0E-4,5.0E-4,5.0E-4\n"


def test_reports_are_written_in_parallel_after_small_shuffle(spark, tmp_path):
    with scoped_settings(spark, {SHUFFLE_PARTITIONS_SETTING: core_count(spark)}):
        counts = (
            spark.range(1000)
            .groupBy((F.col("id") % 100).alias("window_end_ms"))
            .count()
        )
        write_reports(
            counts.withColumn("line", F.col("count").cast("string")), str(tmp_path)
        )
    assert read_reports(tmp_path) == dict.fromkeys(range(100), ["10"])
    assert len({path.name for path in tmp_path.glob("*/part-*")}) >= min(
        core_count(spark), 4
    )


def test_revisions_apply_idempotently_and_incrementally(spark, tmp_path):
    history = TickHistory(spark, str(tmp_path))
    history.add(
        make_ticks_df(
            spark,
            [
                tick(1, "A", at(), 1.0),
                tick(2, "A", at(days=1), 2.0),
                tick(3, "A", None, 3.0),
            ],
        )
    )
    revision_rows = [
        {"tick_id": 1, "kind": "correct", "close": 5.0},
        {"tick_id": 2, "kind": "cancel"},
    ]
    for _ in range(2):
        history.revise(notices(spark, *revision_rows))
        assert_rows_equal(
            history.table.read().select("tick_id", "close", "correction_count"),
            [(1, 5.0, 1), (3, 3.0, 0)],
        )

    history.add(
        make_ticks_df(
            spark,
            [
                tick(1, "A", at(), 1.0),
                tick(2, "A", at(days=1), 2.0),
                tick(4, "A", at(), 4.0),
            ],
        )
    )
    revision_rows += [
        {"tick_id": 1, "kind": "correct", "open": 6.0},
        {"tick_id": 3, "kind": "cancel"},
    ]
    history.revise(notices(spark, *revision_rows))
    result_df = history.table.read().select(
        "tick_id", "open", "close", "correction_count"
    )
    assert_rows_equal(result_df, [(1, 6.0, 5.0, 2), (4, 4.0, 4.0, 0)])


@pytest.mark.parametrize(
    "order", ["ticks newer older", "newer ticks older", "older newer ticks"]
)
def test_history_is_independent_of_load_order_and_does_not_reinsert_cancelled_ticks(
    spark, tmp_path, order
):
    def make_correction(revision_id, days, **values):
        return {
            "revision_id": revision_id,
            "tick_id": 1,
            "kind": "correct",
            "revised_at": at(days=days),
            **values,
        }

    history = TickHistory(spark, str(tmp_path))
    loads = {
        "ticks": (
            history.add,
            make_ticks_df(spark, [tick(1, "A", at(), 1.0), tick(2, "A", at(), 2.0)]),
        ),
        "newer": (
            history.revise,
            notices(
                spark,
                {"tick_id": 2, "kind": "cancel"},
                make_correction(7, 9, close=9.0),
            ),
        ),
        "older": (
            history.revise,
            notices(spark, make_correction(8, 3, open=3.0, close=3.0)),
        ),
    }
    for load, df in map(loads.get, [*order.split(), "older", "ticks"]):
        load(df)
    assert_rows_equal(
        history.table.read().select("tick_id", "open", "close", "correction_count"),
        [(1, 3.0, 9.0, 2)],
    )


@pytest.mark.parametrize(
    "broadcast_rows", [1000, 0], ids=["few revisions", "too many to broadcast"]
)
def test_restate_updates_inserts_and_deletes_only_affected_averages(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(revisions, "MAX_BROADCAST_ROWS", broadcast_rows)
    closes = {"FIXED": 1.0, "GONE": 2.0, "FOUND": math.nan, "KEPT": 4.0}
    rows = [
        tick(tick_id, symbol, at(60), close)
        for tick_id, (symbol, close) in enumerate(closes.items())
    ]
    ticks = make_ticks_df(spark, [*rows, tick(9, "LATER", at(60, days=1), 5.0)])
    averages = PublishedAverages(spark, str(tmp_path))
    averages.publish(ticks)
    original_files = set(averages.table.read().inputFiles())

    corrections = [
        {"tick_id": tick_id, "kind": "correct", "close": 7.0} for tick_id in (0, 2)
    ]
    averages.restate(
        ticks, notices(spark, *corrections, {"tick_id": 1, "kind": "cancel"})
    )
    result_df = averages.table.read()
    assert_rows_equal(
        result_df.drop("window_end_ms"),
        [("FIXED", 7.0), ("FOUND", 7.0), ("KEPT", 4.0), ("LATER", 5.0)] * 2,
    )
    assert [
        Path(path).parent.name for path in original_files & set(result_df.inputFiles())
    ] == ["part=2024-01-02"]


def test_tick_versions_are_independent_of_revision_arrival_order(spark, tmp_path):
    def make_revision(revision_id, kind, minute, close=None):
        return {
            "revision_id": revision_id,
            "tick_id": 1,
            "kind": kind,
            "revised_at": at(minute),
            "close": close,
        }

    history = TickVersions(spark, str(tmp_path))
    ticks = make_ticks_df(spark, [tick(1, "A", at(10), 1.0)])
    history.revise(
        notices(
            spark, make_revision(1, "correct", 40, 4.0), make_revision(2, "correct", 20)
        )
    )
    history.add(ticks)
    history.revise(
        notices(
            spark,
            make_revision(3, "cancel", 30),
            make_revision(4, "correct", 5, 2.0),
            make_revision(2, "correct", 20),
        )
    )
    history.add(ticks)
    versions = history.table.read().select(
        "version_no", "close", *map(F.unix_millis, ("valid_from", "valid_to"))
    )
    assert_rows_equal(
        versions,
        [
            (1, 1.0, epoch_ms_at(10), epoch_ms_at(10)),
            (2, 2.0, epoch_ms_at(10), epoch_ms_at(20)),
            (3, 2.0, epoch_ms_at(20), epoch_ms_at(30)),
        ],
    )
    assert_rows_equal(history.as_known_at(at(20)).select("version_no"), [(3,)])


def test_publish_daily_prices_quarantines_rejects_overwrites_on_rerun_and_reconciles_counts(
    spark, tmp_path
):
    rows = [
        tick(1, "A", at(), -1.0),
        tick(2, "A", None, 1.0),
        tick(3, "?", at(), 1.0),
        tick(4, "A", at(), 4.0),
    ]
    ticks = make_ticks_df(spark, rows * 2)
    listings = make_df(spark, LISTINGS, [{"symbol": "A"}])
    prices = publish_daily_prices(ticks, notices(spark), listings, str(tmp_path))
    assert_rows_equal(
        prices.drop("trade_date"), [("A", 4.0, 4.0, 4.0, 4.0, 100.0, 1, 1, 0)]
    )
    reasons = spark.read.parquet(f"{tmp_path}/quarantine").select("tick_id", "reason")
    assert_rows_equal(
        reasons, [(1, "non_positive_price"), (2, "missing_key"), (3, "unlisted_symbol")]
    )

    prices = publish_daily_prices(
        ticks, notices(spark, {"tick_id": 4, "kind": "cancel"}), listings, str(tmp_path)
    )
    with pytest.raises(ArithmeticError, match="4 ticks were read"):
        publish_daily_prices(
            ticks, notices(spark), listings.union(listings), str(tmp_path)
        )
    assert_rows_equal(
        prices.drop("trade_date"), [("A", None, None, None, None, None, 0, 1, 1)]
    )


def test_price_totals_include_late_ticks_and_load_idempotently(spark, tmp_path):
    ticks = make_ticks_df(
        spark,
        [tick(1, "A", at(60), 1.0), tick(2, "A", at(61), 2.0, received_at=at(days=2))],
    )
    for minutes in (60, 60, 3000, 60, 3000):
        totals = PriceTotals(spark, str(tmp_path))
        totals.load(ticks, received_until_us=epoch_ms_at(minutes) * 1000)
    assert_rows_equal(
        totals.table.read(),
        [(epoch_ms_at(end), "A", 2, 3.0, 3.0, 200.0) for end in (65, 70)],
    )


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), F.col("id") % 3)
    table.accumulate(0, make_amounts_df(spark, 0, 3), summed)
    failing_expr = F.raise_error("disk full").cast("long")
    with pytest.raises(Exception, match="disk full"):
        table.merge(
            1,
            make_amounts_df(spark, 2, 4),
            lambda stored, _: stored.withColumn("amount", failing_expr),
        )
    assert table.last_increment() == 0

    table.accumulate(1, make_amounts_df(spark, 2, 4), summed)
    assert_rows_equal(table.read(), [(0, 1), (1, 1), (2, 2), (3, 1)])
    assert_rows_equal(table.read(as_of=0), [(0, 1), (1, 1), (2, 1)])
    assert [Path(folder).name for folder in table.superseded_folders(keep=1)] == [
        "part=0",
        "part=2",
    ]


def test_increment_log_appends_idempotently_and_is_readable_when_empty(spark, tmp_path):
    log = IncrementLog(spark, str(tmp_path))
    assert log.append(0, make_amounts_df(spark, 0, 0)) is None
    assert log.read().columns == ["id", "amount"] and log.newest(before=9) is None
    for increment in (1, 2, 2):
        log.append(increment, make_amounts_df(spark, increment, increment + 1))
    assert_rows_equal(log.read(), [(1, 1), (2, 1)])
    assert_rows_equal(log.read(before=2), [(1, 1)])
    assert_rows_equal(log.newest(before=9), [(2, 1)])
