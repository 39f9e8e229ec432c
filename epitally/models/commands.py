"""Path-based entry points to train models and apply saved ones, for schedulers and the CLI."""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from epitally.models import curves, forecasts
from epitally.models.linear import LinearModel
from epitally.sources.files import join_path, write_note
from epitally.sources.inputs import Source, open_table
from epitally.sources.schemas import COUNTRY_DAILY, COUNTY_DAILY, COUNTY_PROFILE

CASE_MODEL = "case_model.json"
SURGE_MODEL = "surge_model.json"
MEAN_SHAPES = "mean_shapes"

_REPORTS = COUNTY_DAILY.needing("county_id", "report_date")
_PROFILES = COUNTY_PROFILE.needing("population")


def _save_backtest(
    spark: SparkSession, backtest: forecasts.Backtest, model_path: str
) -> None:
    """Save the model and write its holdout metrics to a JSON file alongside it."""
    backtest.model.save(spark, model_path)
    write_note(
        spark,
        f"{model_path.removesuffix('.json')}_scores.json",
        json.dumps(backtest.scores),
    )


def train_case_forecast(
    spark: SparkSession, county_daily: Source, cutoff: str, models: str
) -> DataFrame:
    """Train a case model on weeks before the ISO date ``cutoff``, save it, and predict the rest."""
    reports = open_table(spark, county_daily, _REPORTS)
    backtest = forecasts.backtest_case_forecast(reports, date.fromisoformat(cutoff))
    _save_backtest(spark, backtest, join_path(models, CASE_MODEL))
    return backtest.predictions


def train_surge_warning(
    spark: SparkSession,
    county_daily: Source,
    county_profile: Source,
    cutoff: str,
    models: str,
) -> DataFrame:
    """Train a surge model on weeks before the ISO date ``cutoff``, save it, and predict the rest."""
    reports = open_table(spark, county_daily, _REPORTS)
    profiles = open_table(spark, county_profile, _PROFILES)
    backtest = forecasts.backtest_surge_warning(
        reports, profiles, date.fromisoformat(cutoff)
    )
    _save_backtest(spark, backtest, join_path(models, SURGE_MODEL))
    return backtest.predictions


def forecast_coming_week(
    spark: SparkSession, county_daily: Source, county_profile: Source, models: str
) -> DataFrame:
    """Forecast the first incomplete week for each county with the saved case and surge models."""
    return forecasts.coming_week_outlook(
        open_table(spark, county_daily, _REPORTS),
        open_table(spark, county_profile, _PROFILES),
        LinearModel.load(spark, join_path(models, CASE_MODEL)),
        LinearModel.load(spark, join_path(models, SURGE_MODEL)),
    )


def cluster_curves(
    spark: SparkSession, country_daily: Source, models: str
) -> DataFrame:
    """Cluster countries by the shape of their epidemic curve and save the cluster centroids."""
    reports = open_table(spark, country_daily, COUNTRY_DAILY.needing("new_cases"))
    return curves.curve_clusters(reports, join_path(models, MEAN_SHAPES))
