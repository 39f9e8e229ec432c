"""Queries that run a data folder's tables through each reader and writer via a scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.sources import csv_files, files, parquet
from epitally.sources.inputs import conform_to_schema
from epitally.sources.lines import restore_files
from epitally.sources.schemas import (
    COUNTRY_DAILY,
    COUNTRY_LATEST,
    COUNTRY_PROFILE,
    COUNTY_DAILY,
    SNAPSHOT_LINES,
    Table,
)
from epitally.workspace import make_scratch_folder


def _restore_snapshot_files(spark: SparkSession, data_dir: str) -> str:
    location = files.join_path(make_scratch_folder(spark, "snapshots"), "raw")
    return restore_files(SNAPSHOT_LINES.load(spark, data_dir), location)


def _export_csv(spark: SparkSession, data_dir: str, table: Table) -> str:
    location = files.join_path(make_scratch_folder(spark, "export"), table.name)
    csv_files.write_csv(table.load(spark, data_dir), location, table)
    return location


def snapshot_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw snapshot files by column position, without type conversion."""
    return csv_files.read_by_position(
        spark, _restore_snapshot_files(spark, data_dir), COUNTRY_LATEST
    )


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw snapshot files with their declared types; malformed fields become null."""
    return csv_files.read_typed(
        spark, _restore_snapshot_files(spark, data_dir), COUNTRY_LATEST
    )


def csv_scan_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a CSV export of the country profile as strings, mapping headers to column names."""
    location = _export_csv(spark, data_dir, COUNTRY_PROFILE)
    raw_df = csv_files.read_as_text(spark, location)
    return raw_df.toDF(
        *(
            csv_files.header_to_column_name(header, COUNTRY_PROFILE)
            for header in raw_df.columns
        )
    )


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a CSV export of the country profile, widening inferred types to the declared schema."""
    location = _export_csv(spark, data_dir, COUNTRY_PROFILE)
    inferred_df = csv_files.read_inferred(spark, location, COUNTRY_PROFILE)
    return conform_to_schema(inferred_df, COUNTRY_PROFILE)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the county records using their stored schema."""
    return parquet.read_dataset(spark, COUNTY_DAILY.location(data_dir))


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the country snapshot to Parquet and read it back."""
    location = files.join_path(
        make_scratch_folder(spark, "dataset"), COUNTRY_LATEST.name
    )
    return parquet.replace_dataset(COUNTRY_LATEST.load(spark, data_dir), location)


def partitioned_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily country table to Parquet, partitioned by date, and read it back."""
    location = files.join_path(
        make_scratch_folder(spark, "dataset"), COUNTRY_DAILY.name
    )
    return parquet.replace_dataset(
        COUNTRY_DAILY.load(spark, data_dir), location, "report_date"
    )
