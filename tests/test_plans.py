"""Tests that compare each built-in job expressible in SQL with its reference query."""

import re
from pathlib import Path

import pytest

from tests.building import write_table
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    to_sorted_rows,
    run_sql,
    get_sql_by_plan,
)
from tickloom.plans import all_plans, feed, feed_sql, history, stages
from tickloom.sources.tables import ALL_TABLES

SQL_BY_PLAN = get_sql_by_plan()
SAMPLE_TABLE_PLANS = [
    "parse_ticks",
    "window_summary",
    "candles",
    "rolling_bands",
    "on_balance_volume",
    "price_outliers",
    "watchlist_winners",
    "industry_correlations",
    "comovement_groups",
]
EMPTY_TABLE_PLANS = [
    "write_window_pairs",
    "moving_average_history",
    "merge_price_totals",
    "strict_feed_check",
    "late_tick_impact",
    "stream_rsi_alerts",
    "comovement_groups",
]


@pytest.mark.parametrize("name", SQL_BY_PLAN)
def test_plan_matches_sql_on_edge_cases(spark, odd_market, short_segments, name):
    assert_matches_sql(
        all_plans()[name](spark, odd_market), odd_market, SQL_BY_PLAN[name]
    )


@pytest.mark.parametrize("name", SAMPLE_TABLE_PLANS)
def test_plan_matches_sql_on_sample_tables(spark, sample_market, name):
    assert_matches_sql(
        all_plans()[name](spark, sample_market), sample_market, SQL_BY_PLAN[name]
    )


@pytest.mark.parametrize("name", EMPTY_TABLE_PLANS)
def test_plan_matches_sql_on_empty_tables(spark, tmp_path, name):
    for table in ALL_TABLES:
        write_table(tmp_path, table, [])
    assert_rows_equal(
        all_plans()[name](spark, str(tmp_path)), run_sql(tmp_path, SQL_BY_PLAN[name])
    )


def test_streaming_profit_reports_contain_most_profitable_symbols(spark, odd_market):
    top_symbols = feed.max_profit(spark, odd_market)
    assert_matches_sql(
        top_symbols.drop("message"), odd_market, feed_sql.MOST_PROFITABLE_SYMBOLS
    )
    assert all(
        parse_profit_message(message) == (symbol, profit)
        for _, symbol, profit, message in to_sorted_rows(top_symbols)
    )


def test_parsed_profit_messages_match_backfill(spark, odd_market):
    messages = dict(to_sorted_rows(stages.profit_message(spark, odd_market)))
    top_symbols = to_sorted_rows(history.max_profit_history(spark, odd_market))
    assert len(messages) == len(top_symbols)
    for end_ms, symbol, profit in top_symbols:
        assert parse_profit_message(messages[end_ms]) == (symbol, pytest.approx(profit))


def test_every_plan_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert [
        name
        for name, plan in all_plans().items()
        if not plan.__doc__ or f"`{name}`" not in job_docs
    ] == []


def parse_profit_message(message):
    if message == "No profitable stock found during last 10 minutes":
        return None, 0.0
    symbol, profit = re.fullmatch(
        "Stock: -> (.*) , Profit: -> (.*)", message, re.DOTALL
    ).groups()
    return symbol, float(profit)
