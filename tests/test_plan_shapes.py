"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import functions as F

from tests.building import at, tick, make_ticks_df
from tickloom.catalog import ANALYSES
from tickloom.functions.clock import TEN_MINUTE_WINDOWS
from tickloom.operators.quotes import DROP, find_invalid_lines
from tickloom.operators.segments import SEGMENT_ROWS_SETTING
from tickloom.operators.series import segment_series
from tickloom.operators.ticks import earliest, latest
from tickloom.plans import all_plans
from tickloom.session import scoped_settings
from tickloom.sources.tables import FEED_LINES, TICKS

EXPECTED_SHUFFLE_COUNTS = {
    "moving_average": 1,
    "max_profit": 2,
    "rsi": 1,
    "highest_volume": 2,
}
RECURRENCE_PLANS = ("exponential_averages", "smoothed_rsi")
NATIVE_ONLY_PLANS = [
    name
    for name, plan in all_plans().items()
    if plan.__module__.endswith(("quality", "market", "indicators"))
    and name not in RECURRENCE_PLANS
]


@pytest.fixture
def explained(spark, capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield explain


def get_plan_nodes(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(("name", "shuffles"), EXPECTED_SHUFFLE_COUNTS.items())
def test_analysis_uses_single_pruned_scan_and_no_join(
    spark, odd_market, explained, name, shuffles
):
    analysis = ANALYSES[name]
    plan = explained(
        analysis.over_ticks(TICKS.read(spark, odd_market), TEN_MINUTE_WINDOWS)
    )
    assert (
        get_plan_nodes(plan).count("Scan") == 1
        and get_plan_nodes(plan).count("Exchange") == shuffles
        and "Join" not in plan
    )
    assert (
        f"struct<symbol:string,ts:timestamp,{','.join(f'{field}:double' for field in analysis.rule.needs)}>"
        in plan
    )
    assert (
        re.search(r"PushedFilters: .*IsNotNull\(symbol\)", plan) and "partial_" in plan
    )


def test_each_line_is_parsed_once(spark, odd_market, explained):
    lines = FEED_LINES.read(spark, odd_market)
    for df in (
        ANALYSES["max_profit"].measure(lines, TEN_MINUTE_WINDOWS, DROP),
        find_invalid_lines(lines),
    ):
        assert explained(df).count("from_json(") == 1


@pytest.mark.parametrize("name", NATIVE_ONLY_PLANS)
def test_plan_has_no_python_udfs_or_cross_joins(
    spark, odd_market, short_segments, explained, name
):
    nodes = get_plan_nodes(explained(all_plans()[name](spark, odd_market)))
    assert nodes and not [
        node
        for node in nodes
        if re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", node)
    ]


@pytest.mark.parametrize(
    ("segment_rows", "distinct_ticks"),
    [(10**6, 30_000), (1000, 30_000), (1000, 20_000)],
    ids=["uncut", "cut", "a third are copies of one tick"],
)
def test_series_is_shuffled_once_even_with_many_duplicates(
    spark, explained, segment_rows, distinct_ticks
):
    ticks = spark.range(30_000).select(
        F.least("id", F.lit(distinct_ticks)).alias("tick_id")
    )
    ticks = ticks.withColumns(
        {
            "symbol": (F.col("tick_id") % 2).cast("string"),
            "ts": F.timestamp_seconds("tick_id"),
        }
    )
    with scoped_settings(spark, {SEGMENT_ROWS_SETTING: segment_rows}):
        assert (
            get_plan_nodes(explained(segment_series(ticks, ["symbol"]).rows)).count(
                "Exchange"
            )
            == 1
        )


@pytest.fixture
def all_plans_of(spark, odd_market, explained, monkeypatch):
    """Capture the physical plans of a job's checkpoints and final result, excluding its sampling pass."""

    def capture_plans(name):
        def checkpoint_spy(df):
            plans.append(explained(df))
            return original_checkpoint(df)

        plans = []
        original_checkpoint = type(spark.range(0)).checkpoint
        monkeypatch.setattr(type(spark.range(0)), "checkpoint", checkpoint_spy)
        with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            final_plan = explained(all_plans()[name](spark, odd_market))
        return "\n".join([*plans, final_plan])

    return capture_plans


@pytest.mark.parametrize(
    "name", ["price_outliers", "best_single_trade", "session_vwap", *RECURRENCE_PLANS]
)
def test_segmented_series_are_scanned_shuffled_and_smoothed_once(
    short_segments, all_plans_of, name
):
    plans = all_plans_of(name)
    tick_shuffles = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: \[.*\btick_id#", plans, re.MULTILINE
    )
    assert (
        len(tick_shuffles)
        == 1
        == len(re.findall(r"^\(\d+\) Scan parquet", plans, re.MULTILINE))
    )
    assert get_plan_nodes(plans).count("FlatMapGroupsInArrow") == (
        name in RECURRENCE_PLANS
    )


def test_first_and_last_ticks_are_found_without_sorting(spark, odd_market, explained):
    assert "Sort" not in explained(all_plans()["candles"](spark, odd_market))
    tick_ids = [-(2**63), 2**63 - 1]
    ticks = make_ticks_df(
        spark,
        [
            tick(n, "A", at(microseconds=offset_us), offset_us + n / 2**65)
            for n in tick_ids
            for offset_us in (0, 1)
        ],
    )
    assert ticks.agg(earliest("close"), latest("close")).first() == (-0.25, 1.25)
