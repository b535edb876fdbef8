"""Detect calm and turbulent volatility regimes with a two-state hidden Markov model of each symbol's bar returns.

Each state emits zero-mean normal returns with its own variance. The turbulent state also has a heavy-tailed Cauchy
mixture component for shocks, so a crash or a bad print marks its window as turbulent without distorting the fitted
parameters. Variances and transition probabilities are fitted per symbol by expectation-maximization (EM) until
convergence, treating each day as an independent chain.
Labels use smoothed probabilities, so a window's state also depends on later windows of the same day.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.functions.clock import DAY_MS, TEN_MINUTE_WINDOWS, Windows
from tickloom.functions.indicators import bar_return
from tickloom.operators.ticks import deduplicate_ticks, usable
from tickloom.operators.totals import with_window_end, aggregate_per_window

SHOCK_PROBABILITY = 0.01
# A minimum turbulent-to-calm variance ratio prevents label switching for symbols with constant volatility.
MIN_VARIANCE_RATIO = 2

# These bounds prevent floating-point overflow and underflow.
_SMALLEST_VARIANCE = 1e-18
_LARGEST_SQUARE = 1e250
_CERTAIN = 50
_FIT_SCHEMA = pa.schema(
    {
        "window_end_ms": pa.int64(),
        "symbol": pa.string(),
        "turbulent_probability": pa.float64(),
        "calm_volatility": pa.float64(),
        "turbulent_volatility": pa.float64(),
    }
)


class _Observations(NamedTuple):
    """Per-window observations concatenated across symbols. ``owner`` holds each window's symbol index."""

    owner: np.ndarray
    bars: np.ndarray
    squares: np.ndarray
    shock: np.ndarray
    continued: np.ndarray
    steps: list[np.ndarray]


def volatility_regimes(
    ticks: DataFrame,
    windows: Windows = TEN_MINUTE_WINDOWS,
    tolerance: float = 1e-8,
    max_iterations: int = 50_000,
) -> DataFrame:
    """Label each symbol and window with its ``regime`` (calm or turbulent) and ``turbulent_probability``.

    Each row also has the symbol's two fitted volatilities, as standard deviations of bar returns. Spark aggregates
    the ticks to two sufficient statistics per window before fitting. A symbol converges when no parameter's relative
    change exceeds ``tolerance``. The job fails if any symbol does not converge within ``max_iterations``.
    """

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _fit_symbols(batch, windows, tolerance, max_iterations)
            for batch in batches
            if len(batch)
        )

    bars = deduplicate_ticks(usable(ticks, positive=["open", "close"]))
    stats = aggregate_per_window(
        bars,
        windows,
        F.count("*").alias("bars"),
        F.sum(bar_return() ** 2).alias("squares"),
    )
    history = F.sort_array(F.collect_list(F.struct("window_end_ms", "bars", "squares")))
    histories = with_window_end(stats).groupBy("symbol").agg(history.alias("history"))
    fitted = histories.mapInArrow(fit_batches, from_arrow_schema(_FIT_SCHEMA))
    regime = F.when(F.col("turbulent_probability") > 0.5, "turbulent").otherwise("calm")
    return fitted.select(
        "window_end_ms", "symbol", regime.alias("regime"), *fitted.columns[2:]
    )


def _fit_symbols(
    batch: pa.RecordBatch, windows: Windows, tolerance: float, max_iterations: int
) -> pa.RecordBatch:
    """Fit all symbols in a batch at once, freezing each on convergence so its result is independent of the others."""
    symbol_idx = pc.list_parent_indices(batch["history"]).to_numpy()
    history = batch["history"].flatten()
    end_ms = history.field("window_end_ms").to_numpy()
    # Overlapping windows share bars, so downweight each window to avoid double counting.
    overlap_weight = windows.slide_ms / windows.length_ms
    n_bars = overlap_weight * history.field("bars").to_numpy()
    sum_sq = overlap_weight * history.field("squares").to_numpy().clip(
        max=_LARGEST_SQUARE
    )
    day = (end_ms - windows.length_ms) // DAY_MS
    has_next = np.append((np.diff(symbol_idx) == 0) & (np.diff(day) == 0), False)

    median_var = (
        pd.Series(sum_sq / n_bars)
        .where(sum_sq > 0)
        .groupby(symbol_idx)
        .median()
        .fillna(0)
        .to_numpy()
    )
    median_var = np.maximum(median_var, _SMALLEST_VARIANCE)
    shock_loglik = _cauchy_logpdf(n_bars, sum_sq, median_var[symbol_idx])
    params = np.array(
        [
            median_var,
            median_var * 4,
            np.full(len(batch), 0.05),
            np.full(len(batch), 0.85),
        ]
    )
    posterior = np.empty(len(symbol_idx))
    active = np.ones(len(batch), dtype=bool)
    observations = None
    for _ in range(max_iterations):
        if observations is None:
            rows = np.flatnonzero(active[symbol_idx])
            columns = (
                column[rows]
                for column in (symbol_idx, n_bars, sum_sq, shock_loglik, has_next)
            )
            observations = _Observations(*columns, _chain_step_indices(has_next[rows]))
        posterior[rows], new_params = _em_step(observations, params, median_var)
        unconverged = active & (np.abs(new_params / params - 1) > tolerance).any(axis=0)
        params = np.where(active, new_params, params)
        if not unconverged.any():
            fitted = [
                end_ms,
                batch["symbol"].take(symbol_idx),
                posterior,
                *np.sqrt(params[:2, symbol_idx]),
            ]
            return pa.record_batch(fitted, schema=_FIT_SCHEMA)
        observations = observations if np.array_equal(unconverged, active) else None
        active = unconverged
    symbols = batch["symbol"].filter(active).to_pylist()
    raise ArithmeticError(
        f"the regimes of {symbols} did not settle in {max_iterations} iterations"
    )


def _em_step(
    observations: _Observations, params: np.ndarray, prior_var: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one EM iteration and return each window's turbulent probability and each symbol's updated parameters."""
    symbol_idx, n_bars, sum_sq, shock_loglik, has_next, step_indices = observations
    calm_var, turbulent_var, p_enter, p_stay = params[:, symbol_idx]
    normal_loglik = _normal_logpdf(n_bars, sum_sq, turbulent_var) + math.log(
        1 - SHOCK_PROBABILITY
    )
    mixture_loglik = np.logaddexp(
        normal_loglik, shock_loglik + math.log(SHOCK_PROBABILITY)
    )
    log_ratio = mixture_loglik - _normal_logpdf(n_bars, sum_sq, calm_var)
    posterior, joint = _forward_backward(
        np.exp(log_ratio.clip(-_CERTAIN, _CERTAIN)), p_enter, p_stay, step_indices
    )
    posterior = np.where(log_ratio > _CERTAIN, 1.0, posterior.clip(0, 1))

    def sum_by_symbol(values: np.ndarray) -> np.ndarray:
        return np.bincount(symbol_idx, values, len(prior_var))

    # Pseudocounts (one bar at the prior variance, a few transitions) keep thinly traded symbols' estimates defined.
    weights = (1 - posterior, posterior * np.exp(normal_loglik - mixture_loglik))
    sums = np.array([sum_by_symbol(weight * sum_sq) + prior_var for weight in weights])
    counts = np.array([sum_by_symbol(weight * n_bars) + 1 for weight in weights])
    calm_var, turbulent_var = sums / counts
    calm_var = np.minimum(
        calm_var, (sums[0] + sums[1] / MIN_VARIANCE_RATIO) / counts.sum(axis=0)
    )
    p_enter = (sum_by_symbol(np.roll(posterior, -1) * has_next - joint) + 1) / (
        sum_by_symbol((1 - posterior) * has_next) + 20
    )
    p_stay = (sum_by_symbol(joint) + 4) / (sum_by_symbol(posterior * has_next) + 5)
    return posterior, np.array(
        [
            calm_var,
            np.maximum(turbulent_var, MIN_VARIANCE_RATIO * calm_var),
            p_enter,
            p_stay,
        ]
    )


def _normal_logpdf(
    n_bars: np.ndarray, sum_sq: np.ndarray, variance: np.ndarray
) -> np.ndarray:
    return -(n_bars * np.log(2 * np.pi * variance) + sum_sq / variance) / 2


def _cauchy_logpdf(
    n_bars: np.ndarray, sum_sq: np.ndarray, scale_sq: np.ndarray
) -> np.ndarray:
    """Compute the multivariate Cauchy log density of a window's returns, given the squared scale ``scale_sq``."""
    power = (n_bars + 1) / 2
    return (
        np.vectorize(math.lgamma)(power)
        - power * np.log(np.pi * (1 + sum_sq / scale_sq))
        - n_bars * np.log(scale_sq) / 2
    )


def _chain_step_indices(has_next: np.ndarray) -> list[np.ndarray]:
    """Group row indices by time step: every chain's first window, then every chain's second, and so on."""
    step_indices = [np.flatnonzero(~np.roll(has_next, 1))]
    while (active := has_next[step_indices[-1]]).any():
        step_indices.append(step_indices[-1][active] + 1)
    return step_indices


def _forward_backward(
    likelihood_ratio: np.ndarray,
    p_enter: np.ndarray,
    p_stay: np.ndarray,
    step_indices: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior that each window is turbulent, and the joint posterior that both it and the next are."""
    prior = p_enter / (p_enter + 1 - p_stay)
    posterior = np.empty_like(prior)
    joint = np.zeros_like(prior)
    for step, idx in enumerate(step_indices):
        if step:
            prior[idx] = (
                posterior[idx - 1] * p_stay[idx]
                + (1 - posterior[idx - 1]) * p_enter[idx]
            )
        weighted = prior[idx] * likelihood_ratio[idx]
        posterior[idx] = weighted / (weighted + 1 - prior[idx])
    for idx in reversed(step_indices[1:]):
        joint[idx - 1] = posterior[idx - 1] * p_stay[idx] * posterior[idx] / prior[idx]
        posterior[idx - 1] = joint[idx - 1] + posterior[idx - 1] * (1 - p_stay[idx]) * (
            1 - posterior[idx]
        ) / (1 - prior[idx])
    return posterior, joint
