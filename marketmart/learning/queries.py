"""Queries that fit a model on a data directory, store it in a temporary warehouse and apply it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketmart.datasets import OUTPUT_SERIES
from marketmart.learning.anomalies import score_bars
from marketmart.learning.clusters import cluster_risk_profiles
from marketmart.learning.direction import score_direction
from marketmart.learning.factors import fit_factor_loadings
from marketmart.learning.next_reading import forecast_readings
from marketmart.learning.nowcast import compute_nowcast
from marketmart.learning.regimes import label_regimes
from marketmart.learning.sectors import infer_sectors
from marketmart.learning.volatility import forecast_volatility
from marketmart.models.companies import current_companies
from marketmart.models.staging import read_bars, read_priced_bars, read_readings
from marketmart.sources.inputs import read_input
from marketmart.sources.warehouse import Warehouse

FIRST_SCORED_BAR_DATE = date(2026, 1, 1)
FIRST_SCORED_READING_DATE = date(2025, 7, 1)


def next_bar_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sample probabilities that a symbol's next close is higher."""
    priced = read_priced_bars(spark, data_dir)
    return score_direction(Warehouse.temporary(spark), priced, FIRST_SCORED_BAR_DATE)


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sample forecasts of volatility over the next 20 bars."""
    priced = read_priced_bars(spark, data_dir)
    return forecast_volatility(
        Warehouse.temporary(spark), priced, FIRST_SCORED_BAR_DATE
    )


def econ_next_reading_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sample, one-step-ahead forecasts for every macro series."""
    readings = read_readings(spark, data_dir)
    return forecast_readings(
        Warehouse.temporary(spark), readings, FIRST_SCORED_READING_DATE
    )


def infer_company_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's listed sector and the sector predicted from its prices."""
    companies = current_companies(read_input(spark, data_dir, "company_lists"))
    return infer_sectors(
        Warehouse.temporary(spark), read_priced_bars(spark, data_dir), companies
    )


def risk_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into six clusters by volatility and liquidity."""
    return cluster_risk_profiles(
        Warehouse.temporary(spark), read_priced_bars(spark, data_dir, volume=True)
    )


def statistical_return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's loadings on the top three common return factors."""
    return fit_factor_loadings(
        Warehouse.temporary(spark), read_priced_bars(spark, data_dir)
    )


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trading day as calm or stressed."""
    econ = read_input(spark, data_dir, "econ_indicators")
    return label_regimes(
        Warehouse.temporary(spark), read_priced_bars(spark, data_dir), econ
    )


def output_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily point-in-time estimates of the current quarter's output."""
    econ = read_input(spark, data_dir, "econ_indicators")
    return compute_nowcast(Warehouse.temporary(spark), econ, OUTPUT_SERIES)


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each bar for price and volume behaviour that is anomalous for its symbol."""
    return score_bars(
        Warehouse.temporary(spark), read_bars(spark, data_dir, volume=True)
    )
