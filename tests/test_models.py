"""Tests for model holdout accuracy, look-ahead leakage, persistence and edge cases."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.building import at, make_df, epoch_ms_at, tick, make_ticks_df
from tests.comparing import assert_rows_equal, to_sorted_rows, run_sql
from tests.odd_market import SESSION_START_MINUTES
from tickloom.functions.wire import BAR_FIELDS
from tickloom.models import cancellations, direction, profiles, regimes, volume
from tickloom.plans import research
from tickloom.plans.common_sql import SLOT_END, utc_date_sql, ticks_sql, windowed_sql
from tickloom.sources.tables import TICK_REVISIONS, TICKS

VALID_PRICE_TICKS_SQL = ticks_sql(
    "open", "close", also="open > 0 AND close > 0", once=True
)
VALID_VOLUME_TICKS_SQL = ticks_sql("volume", also="volume >= 0", once=True)


def compute_auc(scored, score_col):
    ranks = scored[score_col].rank()
    is_positive = scored["label"] == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def get_last_day_slots(market, source_sql, baseline_expr, outcome_expr):
    """Return the last day's slots that have a next slot, with their ``baseline_expr`` and its ``outcome_expr``."""
    sql = f"""
        WITH slots AS (
            SELECT symbol, {SLOT_END} AS slot_end_ms, {baseline_expr} AS own, {outcome_expr} AS outcome FROM {source_sql} GROUP BY ALL
        )
        SELECT a.symbol, a.slot_end_ms, a.own, b.outcome
        FROM slots AS a JOIN slots AS b ON a.symbol = b.symbol AND a.slot_end_ms + 300000 = b.slot_end_ms
        QUALIFY rank() OVER (ORDER BY (a.slot_end_ms - 300000) // 86400000 DESC) = 1
    """
    return run_sql(market, sql).to_pandas()


def score_directions(spark, market, model_path):
    ground_truth = get_last_day_slots(
        market,
        VALID_PRICE_TICKS_SQL,
        "avg(close) / avg(open)",
        "round(avg(close) - avg(open), 9) > 0",
    )
    ticks = TICKS.read(spark, market)
    scored = (
        direction.predict_next_direction(ticks, model_path)
        .toPandas()
        .merge(ground_truth, how="outer")
    )
    assert (scored["label"] == scored["outcome"]).all() and scored[
        "probability"
    ].between(0, 1).all()
    return scored


def score_volumes(spark, market):
    ground_truth = get_last_day_slots(
        market, VALID_VOLUME_TICKS_SQL, "sum(volume)", "sum(volume)"
    )
    scored = (
        research.forecast_volume(spark, market)
        .toPandas()
        .merge(ground_truth, how="outer")
    )
    assert (scored["next_volume"] == scored["outcome"]).all()
    assert scored["predicted_volume"].between(0, np.inf, inclusive="left").all()
    return scored


def score_cancellations(spark, market):
    finite_cols_sql = ", ".join(
        f"if(isfinite({name}), {name}, NULL) AS {name}" for name in BAR_FIELDS
    )
    sql = f"""
        SELECT DISTINCT tick_id, tick_id IN (SELECT tick_id FROM tick_revisions WHERE kind = 'cancel') AS cancelled,
            coalesce(high < low OR least(open, high, low, close) <= 0 OR volume < 0, false) AS suspect
        FROM (SELECT tick_id, ts, {finite_cols_sql} FROM ticks) WHERE {utc_date_sql("ts")} = (SELECT {utc_date_sql("max(ts)")} FROM ticks)
    """
    ground_truth = run_sql(market, sql).to_pandas()
    scored = (
        research.score_cancelled_ticks(spark, market)
        .toPandas()
        .merge(ground_truth, how="outer")
    )
    assert (scored["label"] == scored["cancelled"]).all() and scored["score"].between(
        0, 1
    ).all()
    assert scored["tick_id"].is_unique
    return scored


def test_direction_auc_is_near_momentum_baseline_and_model_reloads(
    spark, sample_market, tmp_path
):
    scored = score_directions(spark, sample_market, str(tmp_path / "model"))
    assert compute_auc(scored, "probability") >= compute_auc(scored, "own") - 0.03

    examples = direction.direction_examples(TICKS.read(spark, sample_market)).drop(
        "label"
    )
    rescored = scored.merge(
        direction.DIRECTION_LEARNER.score(examples, str(tmp_path / "model")).toPandas()
    )
    assert len(rescored) == len(scored) and np.allclose(
        rescored["estimate"], rescored["probability"]
    )


def test_volume_forecast_beats_naive_baseline(spark, sample_market):
    log_volumes = np.log1p(
        score_volumes(spark, sample_market)[["predicted_volume", "own", "outcome"]]
    )
    mae = log_volumes.sub(log_volumes["outcome"], axis=0).abs().mean()
    assert mae["predicted_volume"] <= 0.98 * mae["own"]


def test_cancellation_auc_is_at_least_validation_rule_baseline(spark, sample_market):
    scored = score_cancellations(spark, sample_market)
    assert compute_auc(scored, "score") >= compute_auc(scored, "suspect")


def test_supervised_models_score_every_example_on_edge_cases(
    spark, odd_market, short_segments, tmp_path
):
    assert len(score_directions(spark, odd_market, str(tmp_path / "model")))
    assert len(score_volumes(spark, odd_market))
    assert len(score_cancellations(spark, odd_market))


@pytest.mark.parametrize(
    "examples_of",
    [direction.direction_examples, volume.volume_examples, cancellations.tick_symptoms],
)
def test_features_have_no_lookahead_leakage(spark, odd_market, examples_of):
    ticks = TICKS.read(spark, odd_market)
    early_features = examples_of(
        ticks.where(F.unix_millis("ts") < epoch_ms_at(SESSION_START_MINUTES[1] + 60))
    ).drop("label", "next_volume")
    join_keys = [
        name
        for name in ("tick_id", "symbol", "slot_end_ms")
        if name in early_features.columns
    ]
    assert_rows_equal(
        examples_of(ticks)
        .join(early_features, join_keys, "left_semi")
        .select(early_features.columns),
        early_features,
    )


@pytest.mark.parametrize("days", [1, 2], ids=["nothing to train on", "only one label"])
def test_models_return_scores_with_insufficient_history(spark, tmp_path, days):
    rows = [
        tick(100 * day + slot, "A", at(5 * slot, days=day), 10.0)
        for day in range(days)
        for slot in range(5)
    ]
    ticks = make_ticks_df(spark, rows)
    revisions = make_df(spark, TICK_REVISIONS, [])
    for scored, expected_count in [
        (direction.predict_next_direction(ticks, str(tmp_path / "direction")), 4),
        (
            cancellations.score_cancelled_ticks(
                ticks, revisions, str(tmp_path / "cancellations")
            ),
            5,
        ),
    ]:
        assert [0 <= row[-1] <= 0.5 for row in to_sorted_rows(scored)] == [
            True
        ] * expected_count
    assert_rows_equal(
        volume.forecast_volume(ticks, str(tmp_path / "volume")).select(
            "predicted_volume"
        ),
        [(100.0,)] * 4,
    )


@pytest.mark.parametrize("market", ["odd_market", "sample_market"])
def test_symbols_are_assigned_to_nearest_centroid(spark, request, market):
    market = request.getfixturevalue(market)
    sql = f"""
        SELECT symbol, epoch_us(ts) // 3600000000 % 24 AS hour, volume FROM {VALID_VOLUME_TICKS_SQL} WHERE volume > 0
        QUALIFY count(*) OVER (PARTITION BY symbol) >= 50
    """
    hourly_volume = (
        run_sql(market, sql)
        .to_pandas()
        .pivot_table("volume", "symbol", "hour", aggfunc="sum", fill_value=0)
    )
    volume_fractions = hourly_volume.div(hourly_volume.sum(axis=1), axis=0)
    actual = (
        research.cluster_volume_profiles(spark, market)
        .toPandas()
        .set_index("symbol")
        .sort_index()
    )
    assert actual["peak_hour"].to_dict() == hourly_volume.idxmax(axis=1).to_dict()
    assert set(actual["cluster_no"]) == {0, 1, 2, 3}

    centroids = volume_fractions.groupby(actual["cluster_no"]).mean().to_numpy()
    distances = np.linalg.norm(volume_fractions.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        actual["distance"],
        distances[np.arange(len(actual)), actual["cluster_no"]],
        atol=1e-3,
    )
    assert np.allclose(actual["distance"], distances.min(axis=1), atol=1e-3)


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_cluster_count_matches_distinct_profile_count(spark, kinds):
    hours = [0] * 30 + list(range(kinds))
    ticks = make_ticks_df(
        spark,
        [
            tick(tick_id, str(tick_id), at(hours=hour), 1.0)
            for tick_id, hour in enumerate(hours)
        ],
    )
    actual = to_sorted_rows(profiles.cluster_volume_profiles(ticks, min_ticks=1))
    assert {cluster for _, _, cluster, _ in actual} == set(range(kinds))
    assert max(distance for *_, distance in actual) < 1e-9


def test_recovers_simulated_regimes(spark):
    rng = np.random.default_rng(0)
    minutes = np.arange(2400)
    is_turbulent = minutes // 200 % 3 == 2
    rows = []
    for symbol, calm_volatility in {"A": 0.001, "B": 0.01}.items():
        returns = rng.normal(
            0, np.where(is_turbulent, 3 * calm_volatility, calm_volatility)
        )
        returns[50] = 9.0
        rows += [
            tick(len(rows) + n, symbol, at(n), 100 * (1 + value), open=100.0)
            for n, value in enumerate(returns)
        ]

    actual = regimes.volatility_regimes(make_ticks_df(spark, rows)).toPandas()
    window_midpoints = ((actual["window_end_ms"] - epoch_ms_at(5)) // 60_000).clip(
        0, minutes[-1]
    )
    assert (
        (actual["regime"] == "turbulent") == is_turbulent[window_midpoints]
    ).mean() > 0.95
    fitted_volatilities = actual.groupby("symbol")[
        ["calm_volatility", "turbulent_volatility"]
    ].first()
    assert np.allclose(fitted_volatilities, [[0.001, 0.003], [0.01, 0.03]], rtol=0.1)


def test_price_crash_is_turbulent_and_labels_converge(spark):
    returns = np.random.default_rng(0).normal(0, 0.001, 600)
    returns[302] = -0.3
    ticks = make_ticks_df(
        spark,
        [
            tick(n, "A", at(n), 100 * (1 + value), open=100.0)
            for n, value in enumerate(returns)
        ],
    )
    actual = regimes.volatility_regimes(ticks)
    high_confidence = actual.where(F.col("turbulent_probability") > 0.9).select(
        "window_end_ms", "regime"
    )
    assert_rows_equal(
        high_confidence,
        [(epoch_ms_at(305), "turbulent"), (epoch_ms_at(310), "turbulent")],
    )
    assert actual.first().calm_volatility == pytest.approx(0.001, rel=0.1)
    low_tolerance_result = regimes.volatility_regimes(ticks, tolerance=1e-11)
    assert_rows_equal(
        low_tolerance_result.select("window_end_ms", "regime"),
        actual.select("window_end_ms", "regime"),
    )
    with pytest.raises(PythonException, match="did not settle"):
        regimes.volatility_regimes(ticks, max_iterations=2).collect()


def test_model_can_be_retrained_to_same_path(spark, odd_market, tmp_path):
    examples = direction.direction_examples(TICKS.read(spark, odd_market)).dropna()
    for train_df in (examples, examples.withColumn("label", 1 - F.col("label"))):
        model = direction.DIRECTION_LEARNER.train(train_df, str(tmp_path / "model"))
    reloaded_scores, in_memory_scores = (
        direction.DIRECTION_LEARNER.score(examples, model_or_path)
        for model_or_path in (str(tmp_path / "model"), model)
    )
    assert_rows_equal(reloaded_scores, in_memory_scores)


def test_fallback_estimates_emit_warning(spark, tmp_path):
    with pytest.warns(UserWarning, match="no earlier date to train on"):
        volume.forecast_volume(
            make_ticks_df(spark, [tick(1, "A", at(), 1.0)]), str(tmp_path / "model")
        )


def test_every_window_has_a_regime_on_edge_cases(spark, odd_market):
    actual = research.volatility_regimes(spark, odd_market)
    is_valid = F.col("turbulent_probability").between(0, 1) & (
        F.col("calm_volatility") <= F.col("turbulent_volatility")
    )
    expected = run_sql(
        odd_market,
        f"SELECT DISTINCT window_end_ms, symbol, true FROM {windowed_sql(VALID_PRICE_TICKS_SQL)}",
    )
    assert_rows_equal(actual.select("window_end_ms", "symbol", is_valid), expected)
    flat_regimes_sql = f"""
        SELECT window_end_ms, if(bool_and(open = close), 'calm', 'turbulent') FROM {windowed_sql(VALID_PRICE_TICKS_SQL)}
        WHERE symbol = 'FLAT' GROUP BY 1
    """
    flat_regimes = actual.where(F.col("symbol") == "FLAT").select(
        "window_end_ms", "regime"
    )
    assert_rows_equal(flat_regimes, run_sql(odd_market, flat_regimes_sql))
