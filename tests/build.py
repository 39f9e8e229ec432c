"""Build small input tables from literal rows."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epitally.sources.schemas import Table


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(offset)


def hour(offset: float) -> datetime:
    """Return the timestamp ``offset`` hours after 00:00 UTC on day 0."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(hours=offset)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and literal rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def table(
    spark: SparkSession, schema: Table, columns: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a full table from a subset of its columns. Arrival order defaults to row order."""
    records = (
        {"report_id": i, "received_at": hour(0), **dict(zip(columns.split(), row))}
        for i, row in enumerate(rows)
    )
    return create_df(
        spark, schema.ddl, (tuple(map(row.get, schema.columns)) for row in records)
    )


def lines(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """Create a DataFrame with one row per line, numbered from 1 within each file."""
    rows = (
        (name, line_no, text)
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    )
    return create_df(spark, "file_name string, line_no bigint, line_text string", rows)
