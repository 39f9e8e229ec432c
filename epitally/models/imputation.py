"""Impute missing death totals in the country profile."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    isnull,
    least,
    lit,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from epitally.operators.joins import join_null_safe, lookup_join
from epitally.workspace import checkpoint

log = logging.getLogger(__name__)

# Countries whose population is a multiple of this are held out as the test set.
HOLD_OUT_EVERY = 5

# Prior weights, in number of countries, for shrinking a group's mean towards its parent's.
CONTINENT_PRIOR = 1.0
REGION_PRIOR = 20.0


def _shrink_mean(prior_mean: Column, prior_weight: float) -> Column:
    return (col("log_sum") + prior_weight * prior_mean) / (col("known") + prior_weight)


def _estimate_regional_fatality(countries: DataFrame) -> DataFrame:
    """Estimate the geometric mean fatality rate per continent and WHO region.

    Region means are shrunk towards the continent mean, and continent means towards the global one.
    """
    log_fatality = F.log((col("total_deaths") + 0.5) / col("total_cases"))
    log_fatality = when(col("row_use") == "train", log_fatality)
    regions = checkpoint(
        countries.groupBy("continent", "who_region").agg(
            zeroifnull(F.sum(log_fatality)).alias("log_sum"),
            count(log_fatality).alias("known"),
        )
    )
    global_mean = regions.agg(try_divide(F.sum("log_sum"), F.sum("known"))).scalar()
    continents = (
        regions.groupBy("continent")
        .agg(F.sum("log_sum").alias("log_sum"), F.sum("known").alias("known"))
        .select(
            "continent",
            _shrink_mean(global_mean, CONTINENT_PRIOR).alias("continent_mean"),
        )
    )
    fatality = zeroifnull(exp(_shrink_mean(col("continent_mean"), REGION_PRIOR)))
    return join_null_safe(regions, continents, ["continent"]).select(
        "continent", "who_region", least(fatality, lit(1.0)).alias("fatality")
    )


def estimate_deaths(country_profile: DataFrame) -> DataFrame:
    """Add ``estimated_deaths`` and ``row_use`` to countries with positive population and cases.

    ``row_use`` is ``missing`` if the death total is null or negative, otherwise ``test`` or
    ``train``. Countries are weighted equally, since the largest few would dominate a pooled rate.
    """
    row_use = (
        when(isnull("total_deaths") | (col("total_deaths") < 0), "missing")
        .when(col("population") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    countries = country_profile.filter(
        (col("population") > 0) & (col("total_cases") > 0)
    )
    countries = countries.withColumn("row_use", row_use)
    fatality_rates = checkpoint(_estimate_regional_fatality(countries))
    return (
        lookup_join(
            countries, fatality_rates, ["continent", "who_region"], null_safe=True
        )
        .withColumn("estimated_deaths", col("total_cases") * col("fatality"))
        .drop("fatality")
    )


def held_out_errors(estimates: DataFrame) -> dict[str, float | None]:
    """Return the test set mean absolute log error of the model and of a pooled-rate baseline."""
    train_df = estimates.filter(col("row_use") == "train")
    pooled_rate = train_df.agg(
        try_divide(F.sum("total_deaths"), F.sum("total_cases"))
    ).scalar()
    test_df = estimates.filter(col("row_use") == "test").withColumn(
        "pooled", pooled_rate
    )

    def mean_absolute_log_error(prediction: Column) -> Column:
        return avg(F.abs(log1p(prediction) - log1p("total_deaths")))

    errors = test_df.agg(
        mean_absolute_log_error(col("estimated_deaths")).alias("model_error"),
        mean_absolute_log_error(col("total_cases") * col("pooled")).alias(
            "pooled_error"
        ),
    )
    return errors.first().asDict()


def missing_deaths_imputation(country_profile: DataFrame) -> DataFrame:
    """Return each country's reported and estimated deaths, and log the held-out errors."""
    estimates = estimate_deaths(country_profile)
    log.info("death estimates, mean absolute log error: %s", held_out_errors(estimates))
    return estimates.select("country", "row_use", "total_deaths", "estimated_deaths")
