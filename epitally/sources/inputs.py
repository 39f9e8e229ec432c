"""Load a job's input from a DataFrame, a Parquet dataset or raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from epitally.sources import csv_files, files
from epitally.sources.lines import LINE_COLUMNS, read_lines
from epitally.sources.parquet import create_empty_df, read_dataset
from epitally.sources.schemas import Table

Source = DataFrame | str


class MissingInputError(ValueError):
    """Raised when an input or one of its required columns is missing."""


def is_empty_dataset(spark: SparkSession, location: str) -> bool:
    """Check for a ``_SUCCESS`` marker with no data files, as left by an empty Spark write."""
    has_success_marker = files.exists(spark, files.join_path(location, "_SUCCESS"))
    return has_success_marker and files.first_data_file(spark, location) is None


def is_parquet(spark: SparkSession, location: str) -> bool:
    """Return whether the data files at ``location`` are Parquet. Fails if there are none."""
    name = files.first_data_file(spark, location)
    if name is None:
        raise MissingInputError(f"no files at {location}")
    return name.endswith(".parquet")


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast ``df`` to the table's schema. Missing optional columns become null; extras are kept."""
    input_cols = df.columns
    missing_cols = [
        field.name
        for field in table.fields
        if field.needed and field.name not in input_cols
    ]
    if missing_cols:
        raise MissingInputError(
            f"{table.name} lacks the columns {', '.join(missing_cols)}"
        )
    schema_cols = [
        (col(field.name) if field.name in input_cols else lit(None))
        .cast(field.data_type)
        .alias(field.name)
        for field in table.fields
    ]
    return df.select(
        *schema_cols, *(name for name in input_cols if name not in table.columns)
    )


def open_table(
    spark: SparkSession, source: Source, table: Table, **csv_options
) -> DataFrame:
    """Load ``table`` from a DataFrame, or from a path to Parquet or CSV files with headers."""
    if isinstance(source, DataFrame):
        return conform_to_schema(source, table)
    if is_empty_dataset(spark, source):
        return create_empty_df(spark, table.ddl)
    if is_parquet(spark, source):
        return conform_to_schema(read_dataset(spark, source), table)
    return conform_to_schema(
        csv_files.read_by_header(spark, source, table, **csv_options), table
    )


def open_lines(
    spark: SparkSession, source: Source, numbered: bool = True, with_ids: bool = False
) -> DataFrame:
    """Load lines from a DataFrame, or from a path to a line archive or text files.

    ``with_ids`` includes the archive's ``line_id`` column, defaulting to 0 if the source has none.
    """
    if isinstance(source, DataFrame):
        lines, columns = source, LINE_COLUMNS
    elif not is_empty_dataset(spark, source) and is_parquet(spark, source):
        lines = read_dataset(spark, source)
        columns = LINE_COLUMNS
    else:
        lines = read_lines(spark, source, numbered)
        columns = lines.columns
    if not with_ids:
        return lines.select(*columns)
    line_id = col("line_id") if "line_id" in lines.columns else lit(0)
    return lines.select(*columns, line_id.cast("long").alias("line_id"))
