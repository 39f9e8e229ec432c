"""Run each job on the tables in a data directory, publishing to a scratch directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epitally.jobs import (
    profile_join,
)
from epitally.operators.skew import record_counts
from epitally.sources.csv_files import write_csv
from epitally.sources.files import join_path
from epitally.sources.lines import restore_files
from epitally.sources.parquet import fan_out
from epitally.sources.schemas import (
    COUNTRY_DAILY,
    COUNTRY_LATEST,
    COUNTRY_PROFILE,
    COUNTY_DAILY,
    GLOBAL_DAILY,
    SNAPSHOT_LINES,
)
from epitally.workspace import make_scratch_folder, run_concurrently

# Gzip files aren't splittable across tasks, so exports are limited to this many rows per file.
_ROWS_PER_EXPORT = 500_000


def profile_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each country report to its full profile, choosing the join strategy by table size."""
    panel_df = COUNTRY_DAILY.load(spark, data_dir)
    profile_df = COUNTRY_PROFILE.load(spark, data_dir)
    return profile_join.run(
        spark, panel_df, profile_df, make_scratch_folder(spark, "analytics")
    ).result
