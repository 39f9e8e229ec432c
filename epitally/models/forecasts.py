"""Forecast each county's next week: its new cases, and whether it will reach high incidence.

Both models share features computed as of the end of a week, with no leakage from later rows.
They are trained on the weeks before a cutoff date and evaluated on the weeks from that date on.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    exp,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    unix_date,
    when,
    zeroifnull,
)

from epitally.functions.dates import week_start
from epitally.models.linear import LinearModel, fit_log_odds, fit_median
from epitally.operators.latest import latest_date
from epitally.trends.counties import (
    HIGH_INCIDENCE_PEOPLE_PER_CASE,
    is_high_incidence,
    get_populated_counties,
    previous_week_value,
)
from epitally.workspace import checkpoint

log = logging.getLogger(__name__)

CASE_FEATURES = (
    "cases_1",
    "cases_2",
    "cases_3",
    "cases_4",
    "median_cases",
    "total_so_far",
    "rise_within_week",
    "rise_since_thursday",
    "missed_days",
    "missed_days_before",
    "fell_back",
    "cases_if_fell_back",
    "stalled",
    "cases_before_stall",
)
SURGE_FEATURES = (*CASE_FEATURES, "people", "cases_when_high")


@dataclass(frozen=True)
class Backtest:
    """A fitted ``model``, its ``predictions`` for held-out weeks, and its ``scores`` on them."""

    model: LinearModel
    predictions: DataFrame
    scores: dict[str, float | None]


def _build_features() -> dict[str, Column]:
    """Build features with log-transformed counts. A missing lag is filled from the next week."""
    lags = [log1p("cases")]
    for weeks_back in (1, 2, 3):
        lags.append(coalesce(log1p(f"cases_back_{weeks_back}"), lags[-1]))
    # If a week ends below its maximum total, that maximum was an outlier or was revised down.
    has_decrease = zeroifnull((col("sunday") < col("level")).cast("double"))
    has_no_cases = (col("cases") == 0).cast("double")
    return {
        **{f"cases_{lag}": value for lag, value in enumerate(lags, start=1)},
        "median_cases": sum(lags[:3]) - greatest(*lags[:3]) - least(*lags[:3]),
        "total_so_far": log1p(greatest("level", lit(0))),
        "rise_within_week": log1p(col("level") - col("lowest")),
        "rise_since_thursday": log1p(col("level") - coalesce("by_thursday", "lowest")),
        "missed_days": 6.0 - col("last_weekday"),
        "missed_days_before": 6.0 - col("last_weekday_before"),
        "fell_back": has_decrease,
        "cases_if_fell_back": has_decrease * lags[0],
        "stalled": has_no_cases,
        "cases_before_stall": has_no_cases * lags[1],
    }


def build_weekly_examples(county_daily: DataFrame) -> DataFrame:
    """Build one feature row per county and ``week_start`` for which ``previous_cases`` is known.

    ``week_cases`` is null for weeks that are incomplete or have no report.
    """
    weekday = F.weekday("report_date")
    confirmed = col("confirmed")
    weekly = (
        county_daily.dropna(subset=["confirmed"])
        .groupBy("county_id", week_start("report_date").alias("week_start"))
        .agg(
            F.max(confirmed).alias("level"),
            F.min(confirmed).alias("lowest"),
            F.max(when(weekday <= 3, confirmed)).alias("by_thursday"),
            F.max(when(weekday == 6, confirmed)).alias("sunday"),
            F.max(weekday).alias("last_weekday"),
        )
        .filter(date_add("week_start", 6) <= latest_date(county_daily))
        .withColumn("rise", col("level") - previous_week_value("level"))
        .withColumn("last_weekday_before", previous_week_value("last_weekday"))
        .dropna(subset=["rise"])
        .withColumn("cases", greatest("rise", lit(0)))
    )
    county_window = Window.partitionBy("county_id").orderBy(unix_date("week_start"))

    def cases_at(week_offset: int) -> Column:
        return F.max("cases").over(
            county_window.rangeBetween(7 * week_offset, 7 * week_offset)
        )

    label_and_lags = {
        "week_cases": cases_at(1),
        **{f"cases_back_{n}": cases_at(-n) for n in (1, 2, 3)},
    }
    return weekly.withColumns(label_and_lags).select(
        "county_id",
        date_add("week_start", 7).alias("week_start"),
        col("cases").alias("previous_cases"),
        "week_cases",
        *(value.alias(name) for name, value in _build_features().items()),
    )


def predicted_cases(model: LinearModel) -> Column:
    """Return the predicted weekly case count for a row of ``build_weekly_examples``."""
    return greatest(expm1(model.score()), lit(0.0)).alias("predicted_cases")


def fit_case_model(examples: DataFrame) -> LinearModel:
    """Fit log weekly cases. If labels are absent or constant, predict the previous week's count."""
    labelled = examples.dropna(subset=["week_cases"])
    min_cases, max_cases = labelled.agg(
        F.min("week_cases"), F.max("week_cases")
    ).first()
    if min_cases == max_cases:
        return LinearModel(0.0, {"cases_1": 1.0})
    return fit_median(labelled, CASE_FEATURES, log1p("week_cases"))


def backtest_case_forecast(county_daily: DataFrame, cutoff: date) -> Backtest:
    """Train on weeks before ``cutoff``; evaluate on the rest against a previous-week baseline."""
    examples = checkpoint(
        build_weekly_examples(county_daily).dropna(subset=["week_cases"])
    )
    model = fit_case_model(examples.filter(col("week_start") < cutoff))
    predictions = examples.filter(col("week_start") >= cutoff).select(
        "county_id",
        "week_start",
        "previous_cases",
        "week_cases",
        predicted_cases(model),
    )

    def mean_absolute_log_error(prediction_col: str) -> Column:
        return avg(F.abs(log1p(prediction_col) - log1p("week_cases")))

    errors = predictions.agg(
        mean_absolute_log_error("predicted_cases").alias("model_error"),
        mean_absolute_log_error("previous_cases").alias("repeat_error"),
    )
    scores = errors.first().asDict()
    log.info("case forecast, mean absolute log error: %s", scores)
    return Backtest(model, predictions, scores)


def build_surge_examples(examples: DataFrame, county_profile: DataFrame) -> DataFrame:
    """Keep examples whose prior week was below high incidence; add ``surged`` and size features."""
    threshold = ceil(col("population") / HIGH_INCIDENCE_PEOPLE_PER_CASE)
    return (
        examples.join(get_populated_counties(county_profile), "county_id")
        .filter(~is_high_incidence("previous_cases"))
        .withColumns(
            {
                "surged": is_high_incidence(),
                "people": log1p("population"),
                "cases_when_high": log1p(threshold),
            }
        )
    )


def surge_probability(model: LinearModel) -> Column:
    """Return the predicted probability of high incidence for a row of ``build_surge_examples``."""
    return (1 / (1 + exp(-model.score()))).alias("surge_probability")


def fit_surge_model(surge_examples: DataFrame) -> LinearModel:
    """Fit the log-odds of a surge. If either class is missing, return an intercept-only model."""
    labelled = surge_examples.dropna(subset=["surged"])
    num_surges, num_examples = labelled.agg(count_if("surged"), count("*")).first()
    if num_surges in (0, num_examples):
        return LinearModel(
            math.log((num_surges + 1) / (num_examples - num_surges + 1)), {}
        )
    return fit_log_odds(labelled, SURGE_FEATURES, col("surged"))


def backtest_surge_warning(
    county_daily: DataFrame, county_profile: DataFrame, cutoff: date
) -> Backtest:
    """Train a surge classifier on weeks before ``cutoff`` and evaluate its ROC AUC on the rest."""
    examples = build_weekly_examples(county_daily).dropna(subset=["week_cases"])
    surge_examples = checkpoint(build_surge_examples(examples, county_profile))
    model = fit_surge_model(surge_examples.filter(col("week_start") < cutoff))
    predictions = surge_examples.filter(col("week_start") >= cutoff).select(
        "county_id", "week_start", "surged", surge_probability(model)
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="surge_probability")
    labelled = predictions.withColumn("label", col("surged").cast("double"))
    scores = {"roc_area": None if labelled.isEmpty() else evaluator.evaluate(labelled)}
    log.info("surge warning: %s", scores)
    return Backtest(model, predictions, scores)


def coming_week_outlook(
    county_daily: DataFrame,
    county_profile: DataFrame,
    case_model: LinearModel | None = None,
    surge_model: LinearModel | None = None,
) -> DataFrame:
    """Forecast cases and surges for the first incomplete week, fitting any model not provided.

    ``surge_probability`` is null for counties already at high incidence or with unknown population.
    """
    examples = checkpoint(build_weekly_examples(county_daily))
    surge_examples = build_surge_examples(examples, county_profile)
    case_model = case_model or fit_case_model(examples)
    surge_model = surge_model or fit_surge_model(checkpoint(surge_examples))
    is_forecast_week = date_add("week_start", 6) > latest_date(county_daily)
    cases = examples.filter(is_forecast_week).select(
        "county_id", "week_start", "previous_cases", predicted_cases(case_model)
    )
    surges = surge_examples.filter(is_forecast_week).select(
        "county_id", surge_probability(surge_model)
    )
    return cases.join(surges, "county_id", "left")
