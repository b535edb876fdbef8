"""Tests for first-passage search, connected components, correlations and the market factor against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.building import at, make_df, epoch_ms_at, tick, make_ticks_df
from tests.comparing import assert_matches_sql, assert_rows_equal
from tickloom.operators import correlation
from tickloom.operators.components import connected_components
from tickloom.operators.factor import market_factor_loadings
from tickloom.operators.first_passage import first_at_least
from tickloom.operators.lanes import plan_salts
from tickloom.operators.returns import slot_returns
from tickloom.operators.watchlists import entry_blocks
from tickloom.plans import research, research_sql
from tickloom.sources.tables import LISTINGS, TICKS, WATCHLIST_ENTRIES


def make_ticks_from_returns(spark, returns):
    """Build one tick per symbol and slot with the given return. A NaN return leaves the slot without a valid tick."""
    bars = [
        (symbol, at(5 * slot), value)
        for symbol, values in returns.items()
        for slot, value in enumerate(values)
    ]
    rows = [
        tick(n, symbol, ts, 100 * (1 + value), open=100.0)
        for n, (symbol, ts, value) in enumerate(bars)
    ]
    return make_ticks_df(spark, rows)


def reference_pca_loadings(ticks):
    returns = (
        slot_returns(ticks)
        .toPandas()
        .pivot(index="slot_end_ms", columns="symbol", values="slot_return")
    )
    returns = returns.loc[:, (returns.count() >= 50) & (returns.std(ddof=0) > 1e-9)]
    z_scores = ((returns - returns.mean()) / returns.std(ddof=0)).fillna(0).to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(z_scores.T @ z_scores)
    loadings = eigenvectors[:, -1] * np.sign(max(eigenvectors[:, -1], key=abs))
    return [
        (symbol, loading, eigenvalues[-1] / eigenvalues.sum())
        for symbol, loading in zip(returns.columns, loadings)
    ]


@pytest.mark.parametrize("size", [1, 2, 7, 8, 9, 100])
def test_first_at_least_matches_linear_scan(size):
    rng = np.random.default_rng(size)
    values = rng.integers(0, 20, size).astype(float)
    thresholds = rng.integers(0, 22, 300).astype(float)
    starts = rng.integers(0, size + 1, 300)
    for start, threshold, actual in zip(
        starts, thresholds, first_at_least(values, starts, thresholds), strict=True
    ):
        assert actual == next(
            (index for index in range(start, size) if values[index] >= threshold), size
        )


def test_connected_components_on_long_chains_stars_and_cycles(spark):
    nodes = random.Random(0).sample(range(400), 400)
    chain = nodes[:200]
    star = nodes[200:390]
    ring = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
        (999, 999),
    ]
    actual = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges, *edges[:5])), ["one", "other"]))
    )
    assert_rows_equal(
        actual,
        [
            (node, min(group))
            for group in (chain, star, ring)
            for node in group
            if node != min(group)
        ],
    )


def test_salting_high_degree_nodes_preserves_edges(spark, short_segments):
    stars = {0: range(1, 60), 150: range(100, 200), 299: range(240, 299)}
    edges = [
        *((hub, leaf) for hub, leaves in stars.items() for leaf in leaves),
        (199, 298),
    ]
    actual = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["one", "other"]))
    )
    merged_nodes = [*range(101, 200), *range(240, 300)]
    assert_rows_equal(
        actual,
        [*((node, 0) for node in stars[0]), *((node, 100) for node in merged_nodes)],
    )


def test_duplicate_rows_are_salted_by_partition_and_joined_once(spark):
    df = spark.range(3000, numPartitions=20).selectExpr("if(id % 3 = 0, 0, id) AS key")
    salt_plan = plan_salts(df, ["key"], lane_rows=50)
    assert (
        salt_plan.deal(df).groupBy("key", "lane").count().agg(F.max("count")).first()[0]
        <= 250
    )
    assert_rows_equal(
        salt_plan.join(df, df.distinct()), [tuple(row) for row in df.collect()]
    )


def test_results_do_not_depend_on_tile_size(spark, odd_market, monkeypatch):
    monkeypatch.setattr(correlation, "MAX_BLOCK_SYMBOLS", 1)
    monkeypatch.setattr(correlation, "SLICE_SLOTS", 7)
    pairs = research.industry_correlations(spark, odd_market)
    assert_matches_sql(pairs, odd_market, research_sql.INDUSTRY_CORRELATIONS)
    assert_matches_sql(
        research.comovement_groups(spark, odd_market),
        odd_market,
        research_sql.COMOVEMENT_GROUPS,
    )


def test_replication_factor_depends_on_industry_size_not_history_length(
    spark, monkeypatch
):
    def count_shuffled_returns(num_slots):
        ticks = make_ticks_from_returns(
            spark,
            {
                symbol: [0.01] * num_slots
                for symbol in ("A1", "A2", "A3", "A4", "B1", "B2")
            },
        )
        slices = correlation._return_slices(ticks).withColumn(
            "family", F.substring("symbol", 1, 1)
        )
        return dict(
            correlation._replicate_to_tiles(slices, 1)
            .groupBy("family")
            .agg(F.sum(F.size("returns")))
            .collect()
        )

    monkeypatch.setattr(correlation, "MAX_BLOCK_SYMBOLS", 2)
    monkeypatch.setattr(correlation, "SLICE_SLOTS", 16)
    assert count_shuffled_returns(50) == {
        "A": 400,
        "B": 100,
    } and count_shuffled_returns(100) == {"A": 800, "B": 200}


def test_watchlist_entry_expands_only_to_blocks_in_its_active_interval(spark):
    intervals = {
        1: (at(1), at(3)),
        2: (at(days=1), at(5, days=1)),
        3: (at(days=200), None),
    }
    rows = [
        {"entry_id": n, "added_at": added_at, "removed_at": removed_at}
        for n, (added_at, removed_at) in intervals.items()
    ]
    first_block = F.lit(epoch_ms_at(0) // 300_000 // 64)
    blocks = entry_blocks(
        make_df(spark, WATCHLIST_ENTRIES, rows),
        F.sequence(first_block, first_block + 902),
    )
    assert_rows_equal(blocks.groupBy("entry_id").count(), [(2, 1), (3, 3)])


def test_comovement_groups_link_uncorrelated_symbols_transitively(spark, monkeypatch):
    monkeypatch.setattr(correlation, "MAX_BLOCK_SYMBOLS", 2)
    shocks = np.random.default_rng(0).normal(0, 0.01, (10, 1000))
    returns = {f"S{i}": shocks[i] + shocks[i + 1] for i in range(8)}
    returns |= {"ALONE": shocks[9], "THIN": [0.1]}
    groups = correlation.comovement_groups(make_ticks_from_returns(spark, returns))
    assert_rows_equal(
        groups,
        [
            *((f"S{i}", "S0", 8) for i in range(8)),
            ("ALONE", "ALONE", 1),
            ("THIN", "THIN", 1),
        ],
    )


def test_outlier_outside_overlapping_slots_causes_no_precision_loss(spark):
    noise = np.random.default_rng(0).normal(0, 1e-7, 30)
    returns = {
        "A": [*noise, np.nan],
        "FLAT": [*np.full(30, 0.013), 900.0],
        "TWIN": [*noise, 900.0],
    }
    listings = make_df(
        spark, LISTINGS, [{"symbol": symbol, "industry": "Saws"} for symbol in returns]
    )
    actual = correlation.industry_correlations(
        make_ticks_from_returns(spark, returns), listings
    ).drop("industry")
    assert_rows_equal(actual, [("A", "TWIN", 30, 1.0), ("FLAT", "TWIN", 31, 1.0)])


def test_factor_matches_dense_pca_on_edge_cases(spark, odd_market):
    ticks = TICKS.read(spark, odd_market)
    assert_rows_equal(market_factor_loadings(ticks), reference_pca_loadings(ticks))


def test_factor_converges_without_dominant_component(spark):
    rng = np.random.default_rng(0)
    noise = np.where(
        rng.random((90, 120)) < 0.2, np.nan, rng.normal(0, 0.01, (90, 120))
    )
    ticks = make_ticks_from_returns(
        spark, {f"S{i}": values for i, values in enumerate(noise)}
    )
    assert_rows_equal(market_factor_loadings(ticks), reference_pca_loadings(ticks))


def test_loading_sign_ties_are_broken_by_smallest_symbol(spark):
    returns = np.random.default_rng(0).normal(0, 0.01, 60)
    loadings = market_factor_loadings(
        make_ticks_from_returns(spark, {"B": returns, "A": -returns})
    )
    assert_rows_equal(loadings, [("A", 0.5**0.5, 1.0), ("B", -(0.5**0.5), 1.0)])
