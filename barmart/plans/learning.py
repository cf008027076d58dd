"""Queries for model training and scoring on bar data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barmart.models import (
    bad_prints,
    direction,
    factors,
    regimes,
    segments,
    volatility,
    volume,
)
from barmart.plans import inputs
from barmart.scratch import new_scratch_folder
from barmart.sources.tables import read_table
from barmart.sources.versioned import publish

HOLDOUT_START_DATE = date(2024, 7, 1)


def volume_forecast(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return the forecast, actual and previous volume for each holdout bar."""
    return volume.train_volume_forecast(
        inputs.bars(spark, data_dir), held_out_from, new_scratch_folder(spark, "model")
    )[0]


def direction_classifier(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the probability that each holdout bar closes higher, using five lagged returns."""
    bars = inputs.bars(spark, data_dir)
    return direction.train_direction_classifier(
        bars, held_out_from, new_scratch_folder(spark, "model")
    )[0]


def bad_print_classifier(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the probability that each holdout bar's initially delivered close is later corrected."""
    deliveries = inputs.deliveries(spark, data_dir)
    return bad_prints.train_bad_print_classifier(
        deliveries, held_out_from, new_scratch_folder(spark, "model")
    )[0]


def volatility_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress return magnitude on its trailing daily, weekly and monthly values for each sector."""
    return volatility.fit_sector_regressions(
        inputs.bars(spark, data_dir), read_table(spark, data_dir, "listings")
    )


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per ticker and forecast next-day volatility."""
    return volatility.fit_garch(inputs.bars(spark, data_dir))


def ticker_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into six segments by volatility, volume and price level."""
    return segments.segment_tickers(
        inputs.bars(spark, data_dir), new_scratch_folder(spark, "model")
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three common return factors by date and publish each ticker's loadings."""
    factor_values, loadings = factors.compute_return_factors(
        inputs.bars(spark, data_dir)
    )
    publish(loadings, new_scratch_folder(spark, "loadings"))
    return factor_values


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each ticker's trading days as calm or stressed using a hidden Markov model fitted to all returns."""
    return regimes.detect_market_regimes(
        inputs.bars(spark, data_dir), new_scratch_folder(spark, "model")
    )
