"""Read and publish Parquet datasets."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from epitally.sources import files
from epitally.workspace import cached, run_concurrently

# Parquet falls back from dictionary encoding unless values repeat within a column's first page.
# Each place name occurs only once per day, so pages must be large enough to hold several days.
_COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.page.row.count.limit": 1_000_000,
    "parquet.page.size": 16 * 1024**2,
    "parquet.dictionary.page.size": 16 * 1024**2,
}


def read_dataset(spark: SparkSession, location: str) -> DataFrame:
    """Read a dataset using its stored schema."""
    return spark.read.parquet(location)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def read_if_present(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a dataset with the given schema, or return an empty DataFrame if it doesn't exist."""
    empty_df = create_empty_df(spark, schema)
    if not files.exists(spark, location):
        return empty_df
    return spark.read.schema(schema).parquet(location).select(*empty_df.columns)


def _validate_overwrite_target(spark: SparkSession, location: str) -> None:
    for name in files.list_names(spark, location):
        if not name.startswith(("part-", "_", ".")) and "=" not in name:
            raise FileExistsError(
                f"{location} holds {name}, so it isn't a dataset to be replaced"
            )


def replace_dataset(
    rows: DataFrame, location: str, partition_by: str | None = None, **options
) -> DataFrame:
    """Overwrite the dataset at ``location`` with ``rows`` and read it back.

    With ``partition_by``, the output is partitioned and rebalanced on that column alone, so a small
    partition gets one file and a skewed one is split across tasks. A folder that doesn't look like
    Spark output raises ``FileExistsError``, since the path is probably a mistake.
    ``options`` are passed to Spark's Parquet writer.
    """
    _validate_overwrite_target(rows.sparkSession, location)
    if partition_by is None:
        writer = rows.write
    else:
        writer = rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
    writer.mode("overwrite").options(
        **options, partitionOverwriteMode="static"
    ).parquet(location)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(location)
        .select(*rows.columns)
    )


def publish(
    spark: SparkSession,
    folder: str,
    datasets: Mapping[str, DataFrame | Callable[[], DataFrame]],
    partition_by: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the named datasets under ``folder`` concurrently and read them back.

    Pass a dataset as a callable if building it triggers Spark jobs, as a global ranking does, so
    that those jobs overlap with the other writes.
    """

    def write_dataset(name: str) -> DataFrame:
        dataset = datasets[name]
        df = dataset if isinstance(dataset, DataFrame) else dataset()
        partition_col = (partition_by or {}).get(name)
        return replace_dataset(
            df, files.join_path(folder, name), partition_col, **_COMPACT_WRITE_OPTIONS
        )

    return run_concurrently(
        spark, {name: partial(write_dataset, name) for name in datasets}
    )


def fan_out(
    rows: DataFrame,
    folder: str,
    reports: Mapping[str, Callable[[DataFrame], DataFrame]],
    partition_by: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Cache ``rows``, ``publish`` several reports built from them, then release the cache."""
    with cached(rows) as cached_df:
        datasets = {
            name: partial(build_report, cached_df)
            for name, build_report in reports.items()
        }
        return publish(rows.sparkSession, folder, datasets, partition_by)
