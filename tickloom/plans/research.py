"""Backtests, cross-symbol correlation analyses and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import cancellations, direction, profiles, regimes, volume
from tickloom.operators import backtests, correlation, factor, returns
from tickloom.sources.tables import LISTINGS, TICK_REVISIONS, TICKS
from tickloom.workspace import new_temp_path


def follow_leader_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding the previous window's most profitable symbol for five minutes, compounding within each day.

    Evaluates the profit report as a trading signal. Transaction costs are ignored.
    """
    return backtests.follow_leader_backtest(TICKS.read(spark, data_dir))


def rsi_outcome_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the next window's price direction by RSI band.

    Shows whether high RSI values were followed by further gains or by reversals.
    """
    return backtests.rsi_outcome_study(TICKS.read(spark, data_dir))


def walk_forward_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, select the RSI strategy that performed best on prior days and report its out-of-sample return.

    Tuning on past data and evaluating on the next day avoids look-ahead bias.
    """
    return backtests.walk_forward_tuning(TICKS.read(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta and correlation against five-minute market returns.

    A beta above one means that the symbol amplifies the market's moves.
    """
    return returns.market_beta(TICKS.read(spark, data_dir))


def industry_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of five-minute returns between symbols in the same industry.

    Highly correlated pairs are candidates for hedging.
    """
    return correlation.industry_correlations(
        TICKS.read(spark, data_dir), LISTINGS.read(spark, data_dir)
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components linked by strong return correlations.

    The groups reflect observed market structure, which may differ from the listed sectors.
    """
    return correlation.comovement_groups(TICKS.read(spark, data_dir))


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-symbol loadings and explained variance for the first principal component of returns.

    High explained variance means that symbols move together and diversification offers little benefit.
    """
    return factor.market_factor_loadings(TICKS.read(spark, data_dir))


def predict_next_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier to predict a price gain in the next five minutes and evaluate it on the last day.

    The model is saved for scoring future ticks.
    """
    return direction.predict_next_direction(
        TICKS.read(spark, data_dir), new_temp_path(spark, "direction_model")
    )


def forecast_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to forecast volume for the next five minutes and evaluate it on the last day.

    The forecast indicates how large an order can be without moving the price. The model is saved.
    """
    return volume.forecast_volume(
        TICKS.read(spark, data_dir), new_temp_path(spark, "volume_model")
    )


def score_cancelled_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier to predict tick cancellations and evaluate it on the last day.

    High-risk ticks can then be withheld before their cancellations arrive. The model is saved.
    """
    ticks = TICKS.read(spark, data_dir)
    revisions = TICK_REVISIONS.read(spark, data_dir)
    return cancellations.score_cancelled_ticks(
        ticks, revisions, new_temp_path(spark, "cancellation_model")
    )


def cluster_volume_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each symbol to one of four clusters based on its intraday volume profile.

    A symbol's cluster suggests the hours in which it is most liquid.
    """
    return profiles.cluster_volume_profiles(TICKS.read(spark, data_dir))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each symbol's windows into low- and high-volatility regimes relative to its own history.

    Thresholds can then be tuned and backtests evaluated separately for each regime.
    """
    return regimes.volatility_regimes(TICKS.read(spark, data_dir))
