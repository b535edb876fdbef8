"""Hand-computed test cases for the boundaries, ties, gaps and duplicates that each job's definition depends on."""

import json
import math

import pytest
from pyspark.sql import functions as F

from tests.building import at, epoch_ms_at, quote, tick, write_table
from tests.comparing import assert_rows_equal
from tickloom.plans import all_plans
from tickloom.sources.tables import ALL_TABLES

MINUTES_PER_DAY = 24 * 60
MONDAY, TUESDAY, WEDNESDAY = (at(days=days).date() for days in range(3))


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given rows to a data directory and runs the named job on it."""

    def run_job(name, **tables):
        for table in ALL_TABLES:
            write_table(tmp_path, table, tables.get(table.name, []))
        return all_plans()[name](spark, str(tmp_path))

    return run_job


def make_ticks_from_closes(*rows):
    """Build ticks with IDs starting at 0 from ``(symbol, minute, close[, volume])`` tuples."""
    return [
        tick(n, row[0], at(row[1]), row[2], volume=[*row, 100.0][3])
        for n, row in enumerate(rows)
    ]


def bars(*rows):
    """Build ticks with IDs starting at 0 from ``(symbol, minute, open, close[, volume])`` tuples."""
    return [
        tick(n, row[0], at(row[1]), row[3], open=row[2], volume=[*row, 100.0][4])
        for n, row in enumerate(rows)
    ]


def entries(*rows):
    """Build watchlist entries with IDs starting at 0 from ``(watchlist_id, symbol, minute added, minute removed or None)``."""
    return [
        {
            "entry_id": n,
            "watchlist_id": watchlist_id,
            "symbol": symbol,
            "added_at": at(start),
            "removed_at": end and at(end),
        }
        for n, (watchlist_id, symbol, start, end) in enumerate(rows)
    ]


def lines(*rows):
    """Build feed lines from ``(file name, minute, quotes or raw text)`` tuples."""
    line_texts = [
        content if isinstance(content, str) else json.dumps(content)
        for _, _, content in rows
    ]
    return [
        {
            "file_name": name,
            "line_no": n + 1,
            "arrived_at": at(minute),
            "line_text": line_texts[n],
        }
        for n, (name, minute, _) in enumerate(rows)
    ]


def test_closes_are_forward_filled_within_a_day_only(run):
    ticks = make_ticks_from_closes(
        ("A", 0, 1.0),
        ("A", 0, 2.0),
        ("A", 7, math.nan),
        ("A", 15, 3.0),
        ("A", MINUTES_PER_DAY + 6, 4.0),
    )
    expected = [
        (epoch_ms_at(5), 2.0, 0),
        (epoch_ms_at(10), 2.0, 1),
        (epoch_ms_at(15), 2.0, 2),
        (epoch_ms_at(20), 3.0, 0),
        (epoch_ms_at(MINUTES_PER_DAY + 10), 4.0, 0),
    ]
    assert_rows_equal(run("filled_closes", ticks=ticks).drop("symbol"), expected)


def test_split_adjustment_uses_ex_date_and_ignores_duplicate_and_future_splits(run):
    split_terms = [
        (TUESDAY, 2, 1),
        (TUESDAY, 2, 1),
        (TUESDAY, 5, 1),
        (TUESDAY, None, None),
        (WEDNESDAY, 7, 1),
    ]
    splits = [
        dict(zip(("symbol", "ex_date", "new_shares", "old_shares"), ("A", *terms)))
        for terms in split_terms
    ]
    ticks = make_ticks_from_closes(
        ("A", 1, 90.0, 1.0), ("A", 2, 100.0, 2.0), ("A", MINUTES_PER_DAY, 11.0, 40.0)
    )
    actual = run("split_adjusted_daily", ticks=ticks + ticks[:1], share_splits=splits)
    assert_rows_equal(
        actual, [("A", MONDAY, 0.1, 10.0, 30.0), ("A", TUESDAY, 1.0, 11.0, 40.0)]
    )


def test_crossovers_skip_slots_with_equal_averages(run):
    ticks = make_ticks_from_closes(
        ("A", 0, 10.0),
        ("A", 20, 14.0),
        ("A", 200, 8.0),
        ("A", 220, 4.0),
        ("A", 240, 12.0),
    )
    expected = [
        ("A", epoch_ms_at(225), 4.0, 6.0, "down"),
        ("A", epoch_ms_at(245), 12.0, 8.0, "up"),
    ]
    assert_rows_equal(run("average_crossovers", ticks=ticks), expected)


def test_rolling_bands_require_twenty_distinct_ticks_and_span_days(run, short_segments):
    ticks = make_ticks_from_closes(
        *(("A", 100 * n, 9.0 + 2 * (n % 2)) for n in range(21)),
        *(("B", n, 1.0) for n in range(19))
    )
    actual = run("rolling_bands", ticks=ticks * 2).drop("ts")
    assert_rows_equal(actual, [(19, "A", 10.0, 8.0, 12.0), (20, "A", 10.0, 8.0, 12.0)])


def test_vwap_skips_zero_volume_bars_and_resets_at_midnight(run):
    ticks = make_ticks_from_closes(
        ("A", 1, 10.0, 1.0),
        ("A", 1, 20.0, 3.0),
        ("A", 2, 99.0, 0.0),
        ("A", MINUTES_PER_DAY, 5.0, 2.0),
    )
    actual = run("session_vwap", ticks=ticks + ticks[:1]).select(
        "tick_id", "day_volume", "vwap"
    )
    assert_rows_equal(actual, [(0, 1.0, 10.0), (1, 4.0, 17.5), (3, 2.0, 5.0)])


def test_on_balance_volume_ignores_unchanged_closes_and_accepts_negative_volumes(run):
    ticks = make_ticks_from_closes(
        ("A", 0, 5.0, 1.0),
        ("A", 1, 6.0, 10.0),
        ("A", 1, 6.0, 7.0),
        ("A", MINUTES_PER_DAY, 4.0, -3.0),
    )
    actual = run("on_balance_volume", ticks=ticks * 2).select(
        "tick_id", "balance_volume"
    )
    assert_rows_equal(actual, [(0, 0.0), (1, 10.0), (2, 10.0), (3, 13.0)])


def test_daily_risk_measures_drawdown_from_intraday_running_peak(run):
    ticks = make_ticks_from_closes(
        ("A", 0, 1.0),
        ("A", 1, 4.0),
        ("A", 2, 0.0),
        ("A", 3, 2.0),
        ("A", 4, 8.0),
        ("A", MINUTES_PER_DAY, 1.0),
    )
    expected = [("A", MONDAY, 4, 3 * math.log(2), 0.5), ("A", TUESDAY, 1, 0.0, 0.0)]
    assert_rows_equal(run("daily_risk", ticks=ticks), expected)


def test_window_summary_breaks_ties_by_smallest_symbol_and_may_have_no_profit_leader(
    run,
):
    ticks = bars(
        ("B", 61, 1.0, 2.0, 8.0),
        ("A", 61, 1.0, 4.0, 4.0),
        ("A", 62, 3.0, 2.0, 4.0),
        ("C", 65, 2.0, 1.0, 0.0),
    )
    assert_rows_equal(
        run("window_summary", ticks=ticks).filter(
            F.col("window_end_ms") != epoch_ms_at(70)
        ),
        [
            (epoch_ms_at(65), "A", 2, 3.0, 8.0, 1.0, 75.0, True, True),
            (epoch_ms_at(65), "B", 1, 2.0, 8.0, 1.0, None, False, False),
            (epoch_ms_at(75), "C", 1, 1.0, 0.0, 0.0, None, False, True),
        ],
    )


def test_leader_streak_spans_midnight_but_ends_at_empty_window(run):
    ticks = make_ticks_from_closes(
        ("A", -3, 1.0), ("A", 7, 1.0), ("A", 20, 1.0), ("B", 25, 1.0)
    )
    expected = [
        (epoch_ms_at(0), epoch_ms_at(15), "A", 4),
        (epoch_ms_at(25), epoch_ms_at(30), "A", 2),
        (epoch_ms_at(35), epoch_ms_at(35), "B", 1),
    ]
    assert_rows_equal(run("leader_streaks", ticks=ticks), expected)


def test_leaderboard_attributes_wins_to_window_start_date(run):
    ticks = bars(
        ("A", MINUTES_PER_DAY + 1, 1.0, 2.0, 5.0),
        ("B", MINUTES_PER_DAY + 6, 2.0, 1.0, 6.0),
    )
    actual = run(
        "daily_leaderboard",
        ticks=ticks,
        listings=[{"symbol": "A", "company_name": "Acme"}],
    )
    assert_rows_equal(
        actual,
        [
            (MONDAY, "A", "Acme", 1, 1, 1),
            (TUESDAY, "A", "Acme", 1, 0, 0),
            (TUESDAY, "B", None, 0, 2, 0),
        ],
    )


def test_market_breadth_treats_rounding_error_as_unchanged_and_resets_daily(run):
    ticks = bars(
        ("UP", 1, 1.0, 2.0, 5.0),
        ("FLAT", 1, 0.3, 0.1 + 0.2),
        ("DOWN", 6, 2.0, 1.0, 7.0),
    )
    expected = [
        (epoch_ms_at(5), 1, 0, 1, 5.0, 0.0, 1),
        (epoch_ms_at(10), 1, 1, 1, 5.0, 7.0, 0),
        (epoch_ms_at(15), 0, 1, 0, 0.0, 7.0, -1),
    ]
    assert_rows_equal(run("market_breadth", ticks=ticks), expected)


def test_sector_rollup_groups_missing_listings_as_unknown(run):
    ticks = make_ticks_from_closes(("A", 1, 2.0, 10.0), ("a", 1, 3.0, 1.0))
    assert_rows_equal(
        run(
            "sector_rollup",
            ticks=ticks + ticks[:1],
            listings=[{"symbol": "A", "sector": "Tools"}],
        ).drop("trade_date"),
        [
            ("industry", "Tools", "unknown", 1, 20.0, 40.0),
            ("industry", "unknown", "unknown", 1, 1.0, 3.0),
            ("sector", "Tools", "*", 1, 20.0, 40.0),
            ("sector", "unknown", "*", 1, 1.0, 3.0),
            ("market", "*", "*", 2, 21.0, 43.0),
        ],
    )


def test_relative_volume_baseline_looks_back_exactly_seven_days(run):
    ticks = make_ticks_from_closes(
        *(
            ("A", day * MINUTES_PER_DAY + 61, 1.0, volume)
            for day, volume in {0: 0.0, 1: 8.0, 7: 2.0, 8: 10.0}.items()
        )
    )
    actual = run("relative_volume", ticks=ticks).drop("window_end_ms", "symbol")
    assert_rows_equal(
        actual,
        [(0.0, None, None), (8.0, 0.0, None), (2.0, 4.0, 0.5), (10.0, 5.0, 2.0)] * 2,
    )


def test_watchlist_winners_use_membership_at_window_end_and_match_for_identical_lists(
    run,
):
    ticks = bars(
        ("A", 61, 1.0, 2.0),
        ("B", 61, 1.0, 2.0),
        ("C", 61, 1.0, 9.0),
        ("D", 61, 2.0, 1.0),
    )
    identical_watchlists = [
        (watchlist_id, symbol, 0, None) for watchlist_id in (1, 2) for symbol in "BAA"
    ]
    watchlist_entries = entries(
        *identical_watchlists,
        (3, "B", 65, None),
        (3, "C", 0, 70),
        (4, "D", 0, None),
        (4, "C", 71, None)
    )
    expected = [(1, "A", 2, 1.0), (2, "A", 2, 1.0), (3, "C", 1, 8.0), (3, "B", 1, 1.0)]
    assert_rows_equal(
        run("watchlist_winners", ticks=ticks, watchlist_entries=watchlist_entries),
        expected,
    )


def test_watchlist_performance_includes_ticks_at_exact_add_and_remove_times(run):
    ticks = make_ticks_from_closes(
        ("A", 10, 1.0), ("A", 10, 2.0), ("A", 20, 3.0), ("A", 30, 8.0), ("A", 40, -1.0)
    )
    watchlist_entries = entries((1, "A", 10, 20), (1, "A", 9, None), (1, "B", 0, None))
    actual = run(
        "watchlist_performance", ticks=ticks, watchlist_entries=watchlist_entries
    ).drop("watchlist_id", "symbol")
    assert_rows_equal(
        actual, [(0, 2.0, 3.0, 1.5), (1, None, 8.0, None), (2, None, None, None)]
    )


def test_backtest_holds_leader_for_five_minutes_from_window_end(run):
    ticks = bars(
        ("A", 61, 1.0, 2.0),
        ("A", 65, 4.0, 4.0),
        ("A", 69, 6.0, 6.0),
        ("B", 70, 9.0, 9.0),
    )
    expected = [
        (epoch_ms_at(65), "A", 4.0, 6.0, 1.5, 1.5),
        (epoch_ms_at(70), "A", None, None, 1.0, 1.5),
    ]
    assert_rows_equal(run("follow_leader_backtest", ticks=ticks), expected)


def test_rsi_on_band_boundary_falls_in_upper_band(run):
    signal_bars = [
        (symbol, 61, 10.0, close) for symbol in "AB" for close in (17.0, 7.0)
    ]
    ticks = bars(*signal_bars, ("A", 71, 1.0, 2.0), ("A", 76, 2.0, 1.0))
    assert_rows_equal(run("rsi_outcome_study", ticks=ticks), [(70, 2, 1, 0, 0.5)])


def test_walk_forward_tuning_records_full_loss_from_test_day_crash(run):
    signals = [
        ("A", day + 61, 100.0, close)
        for day in (0, MINUTES_PER_DAY)
        for close in (101.0, 99.99)
    ]
    outcomes = [
        ("A", 66, 100.0, 102.0),
        ("A", MINUTES_PER_DAY + 66, 100.0, 101.0),
        ("A", MINUTES_PER_DAY + 67, 100.0, 70.0),
    ]
    actual = run("walk_forward_tuning", ticks=bars(*signals, *outcomes))
    assert_rows_equal(actual, [(TUESDAY, 10, 55, "momentum", 1, 0.02, 1, -0.145)])


def test_market_beta_benchmark_includes_the_symbol_itself(run):
    scales = {"WILD": 0.05, "MILD": 0.01, "FLAT": 0.0}
    rows = [
        (symbol, 5 * n, 1.0, 1 + scale * (-1) ** n)
        for symbol, scale in scales.items()
        for n in range(20)
    ]
    short_history_rows = [
        ("THIN", MINUTES_PER_DAY + 5 * n, 1.0, 1.0 + n) for n in range(19)
    ]
    assert_rows_equal(
        run("market_beta", ticks=bars(*rows, *short_history_rows)),
        [("WILD", 20, 2.5, 1.0), ("MILD", 20, 0.5, 1.0)],
    )


def test_close_exactly_twenty_percent_from_median_is_not_an_outlier(
    run, short_segments
):
    prices = [-1.0, 7.99, 8.0, 9.0, 9.5, 10.5, 11.0, 11.5, 12.0, 12.01]
    ticks = make_ticks_from_closes(
        *(("A", 1, price) for price in prices),
        ("B", 1, -5.0),
        ("B", 2, 1.0),
        ("A", MINUTES_PER_DAY, 500.0)
    )
    actual = run("price_outliers", ticks=ticks + ticks[:1] * 5).select(
        "close", "median_close"
    )
    assert_rows_equal(actual, [(-1.0, 10.0), (7.99, 10.0), (12.01, 10.0)])


def test_tick_received_exactly_at_deadline_is_late(run):
    ticks = [
        tick(minute, None, at(1), 1.0, received_at=at(minute)) for minute in (4, 6, 15)
    ]
    ticks.append(tick(0, "A", None, 1.0))
    expected = [
        (0, 1, 1, 1),
        (60, 1, 1, 1),
        (300, 2, 0, 1),
        (900, 3, 0, 0),
        (3600, 3, 0, 0),
    ]
    assert_rows_equal(run("late_tick_impact", ticks=ticks), expected)


def test_range_checks_apply_only_to_ticks_with_finite_ohlcv(run):
    incomplete = tick(1, None, at(), -1.0, open=None, high=math.inf, volume=-1.0)
    out_of_range = tick(2, "A", at(), 0.0, open=1.0, volume=-1.0)
    ticks = [incomplete, incomplete, out_of_range, tick(3, "A", at(), 1.0, volume=0.0)]
    assert_rows_equal(
        run("tick_quality_report", ticks=ticks), [(MONDAY, 4, 1, 2, 2, 2, 1, 1, 1)]
    )


def test_symbol_normalization_covers_only_spaces_and_ascii_case(run):
    ticks = make_ticks_from_closes(
        *((symbol, 1, 1.0) for symbol in ("AÉ", " aÉ ", " aÉ ", "aé", "\tAÉ", "", None))
    )
    actual = run("unlisted_symbols", ticks=ticks, listings=[{"symbol": "AÉ"}]).drop(
        "first_seen", "last_seen"
    )
    assert_rows_equal(
        actual, [(" aÉ ", 2, "AÉ"), ("aé", 1, None), ("\tAÉ", 1, None), ("", 1, None)]
    )


def test_quote_is_stale_only_after_more_than_ten_minutes(run):
    feed = lines(
        ("c/1", 10, [quote("A"), None, {}]),
        ("c/1", 10, "{}"),
        ("c/x/2", 10.025, [quote("A")]),
        ("C", 0, []),
    )
    expected = [("c", MONDAY, 2, 3, 1, 3, 1, 1.5), ("C", MONDAY, 1, 1, 0, 0, 0, None)]
    assert_rows_equal(run("feed_health_report", feed_lines=feed), expected)


def test_reconciliation_compares_earliest_quotes_and_breaks_ties_by_lowest_close(run):
    earliest_quotes = [
        quote("SAME", close="2.50"),
        quote("SAME", close=3),
        quote("OFF", close=1),
        quote("FEED", close=1),
    ]
    payload = json.dumps(
        [quote("SAME", close=2.5), quote("OFF", close=0.5), quote("TOPIC", close=1)]
    ).encode()
    messages = [
        {
            "message_id": 1,
            "shard": 0,
            "published_at": at(1, microseconds=-7),
            "payload": payload,
        }
    ] * 2
    feed = lines(("c/1", 1, earliest_quotes), ("c/2", 2, [quote("OFF", close=0.5)]))
    assert_rows_equal(
        run("reconcile_feed_topic", feed_lines=feed, topic_messages=messages).drop(
            "bar_time"
        ),
        [
            ("SAME", 2.5, 2.5, "same", -7),
            ("OFF", 1.0, 0.5, "different", -7),
            ("FEED", 1.0, None, "feed_only", None),
            ("TOPIC", None, 1.0, "topic_only", None),
        ],
    )


def test_sector_index_is_unaffected_by_splits_and_new_constituents(run):
    ticks = make_ticks_from_closes(
        ("A", 1, 100.0),
        ("B", 6, 7.0),
        ("A", MINUTES_PER_DAY + 1, 50.0),
        ("B", MINUTES_PER_DAY + 6, 28.0),
        ("LOOSE", 1, 1.0),
    )
    listings = [
        {"symbol": "A", "sector": "Tools"},
        {"symbol": "B", "sector": "Tools"},
        {"symbol": "LOOSE"},
    ]
    splits = [{"symbol": "A", "ex_date": TUESDAY, "new_shares": 2, "old_shares": 1}] * 2
    actual = run(
        "sector_price_index", ticks=ticks, listings=listings, share_splits=splits
    ).drop("sector")
    assert_rows_equal(
        actual,
        [
            (epoch_ms_at(5), 0, 100.0),
            (epoch_ms_at(10), 1, 100.0),
            (epoch_ms_at(MINUTES_PER_DAY + 5), 2, 100.0),
            (epoch_ms_at(MINUTES_PER_DAY + 10), 2, 200.0),
        ],
    )


def test_value_at_risk_tail_includes_second_loss_at_twenty_one_hours(run):
    ticks = bars(
        *(("A", 60 * hour, 100.0, 100.0 - hour) for hour in range(20)),
        ("B", 60 * 20, 100.0, 50.0)
    )
    watchlist_entries = entries(
        *((1, symbol, 0, None) for symbol in ("A", "A", "B", "NEVER")),
        (2, "A", 0, None),
        (2, "B", 0, 5)
    )
    actual = run(
        "watchlist_value_at_risk", ticks=ticks, watchlist_entries=watchlist_entries
    )
    assert_rows_equal(actual, [(1, 2, 21, 0.095, 0.1725), (2, 1, 20, 0.19, 0.19)])
