"""Read and write CSV files with headers. Keyword ``options`` are passed to Spark's CSV source."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, count_if, lit, regexp_count, some

from epitally.functions.text import (
    csv_fields,
    field_at,
    is_blank,
    is_well_quoted,
    has_unclosed_quote,
    parse,
)
from epitally.sources.lines import drop_first_lines, read_lines
from epitally.sources.schemas import Table

# RFC 4180: embedded quotes are escaped by doubling, and whitespace is part of the field.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# A null sentinel that never occurs in text keeps quoted empty strings distinct from missing values.
_NULL_MARKER = "\uffff"


class BrokenRecordError(ValueError):
    """Raised when an unclosed quote makes a CSV file's record boundaries ambiguous."""


def _build_reader(spark: SparkSession, options: dict):
    defaults = {**_DIALECT, "nullValue": _NULL_MARKER, "recursiveFileLookup": True}
    return spark.read.options(**{**defaults, **options})


def _find_multiline_files(
    spark: SparkSession, location: str, options: dict
) -> tuple[list[str], dict]:
    """Return the files with multiline quoted values and the options needed to read them.

    Multiline files aren't splittable, so they are detected up front by scanning for lines with an
    odd number of quotes. The scan is skipped if the caller sets ``multiLine`` or custom quoting.
    """
    if options.keys() & {"multiLine", "quote", "escape"}:
        return [], options
    line, quote = col("line_text"), lit('"')
    has_odd_quotes = line.contains(quote) & (regexp_count(line, quote) % 2 == 1)
    by_file = (
        read_lines(spark, location, numbered=False)
        .filter(has_odd_quotes)
        .groupBy("file_name")
    )
    quotes_balanced = 2 * count_if(is_well_quoted(concat(quote, line))) >= count("*")
    quote_stats = by_file.agg(
        quotes_balanced, some(has_unclosed_quote(line)).alias("opens")
    )
    balanced_by_file = {
        name: is_balanced
        for name, is_balanced, _ in quote_stats.filter("opens").collect()
    }
    if not balanced_by_file:
        return [], options
    if malformed_files := sorted(
        name for name in balanced_by_file if not balanced_by_file[name]
    ):
        raise BrokenRecordError(f"unbalanced quotes in {', '.join(malformed_files)}")
    header = (
        spark.read.text(location, lineSep="\n", recursiveFileLookup=True).first().value
    )
    line_sep_option = {} if header.endswith("\r") else {"lineSep": "\n"}
    return list(balanced_by_file), {"multiLine": True, **line_sep_option, **options}


def _read_with_schema(
    spark: SparkSession, location: str, get_type: Callable[[str], str], options: dict
) -> DataFrame:
    """Read CSV with column types from ``get_type``, using multiline mode only where needed."""
    headers = _build_reader(spark, options).csv(location).columns
    schema = ", ".join(
        f"`{header.replace('`', '``')}` {get_type(header)}" for header in headers
    )
    multiline_files, multiline_options = _find_multiline_files(spark, location, options)
    single_line_df = _build_reader(spark, options).schema(schema).csv(location)
    if not multiline_files:
        return single_line_df
    is_multiline = col("_metadata.file_path").isin(multiline_files)
    multiline_df = _build_reader(spark, multiline_options).schema(schema).csv(location)
    return single_line_df.filter(~is_multiline).union(multiline_df.filter(is_multiline))


def header_to_column_name(header: str, table: Table | None = None) -> str:
    """Map a header to its column name in ``table``, falling back to its snake_case form."""
    for field in table.fields if table else ():
        if field.header and field.header.lower() == header.lower():
            return field.name
    return re.sub(r"\W+", "_", header).strip("_").lower()


def read_as_text(spark: SparkSession, location: str, **options) -> DataFrame:
    """Read every column as a raw string, keeping the original header names."""
    return _read_with_schema(spark, location, lambda header: "string", options)


def read_by_position(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read each line as a row of strings, skipping blank lines and each file's first line.

    Fields map to the table's columns by position. Empty and missing fields become null, and extra
    fields are dropped. Lines are split manually because Spark's CSV source skips lines containing
    only control characters and fails on lines with too many fields.
    """
    lines = drop_first_lines(read_lines(spark, location, numbered=False))
    line = col("line_text")
    records = lines.filter(~is_blank(line)).select(csv_fields(line).alias("fields"))
    return records.select(
        *(field_at("fields", i).alias(name) for i, name in enumerate(table.columns))
    )


def read_typed(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read by position and strictly parse to the table's types. Invalid values become null."""
    return read_by_position(spark, location, table).select(
        *(
            parse(col(field.name), field.data_type).alias(field.name)
            for field in table.fields
        )
    )


def read_inferred(
    spark: SparkSession, location: str, table: Table | None = None, **options
) -> DataFrame:
    """Read CSV with schema inference, which requires parsing the files twice."""
    _, read_options = _find_multiline_files(spark, location, options)
    df = _build_reader(spark, {"inferSchema": True, **read_options}).csv(location)
    return df.toDF(*(header_to_column_name(header, table) for header in df.columns))


def read_by_header(
    spark: SparkSession, location: str, table: Table, **options
) -> DataFrame:
    """Read the table's columns by header name, in any order. Extra columns are read as strings.

    All files must have the same header; the read fails on a mismatch.
    """
    types = {field.name: field.data_type for field in table.fields}
    df = _read_with_schema(
        spark,
        location,
        lambda header: types.get(header_to_column_name(header, table), "string"),
        {"enforceSchema": False, **options},
    )
    return df.toDF(*(header_to_column_name(header, table) for header in df.columns))


def write_csv(
    df: DataFrame, location: str, table: Table | None = None, **options
) -> None:
    """Write CSV files to a new directory, using the source header names if ``table`` is given."""
    headers = (
        {field.name: field.header for field in table.fields if field.header}
        if table
        else {}
    )
    renamed_df = df.toDF(*(headers.get(name, name) for name in df.columns))
    renamed_df.write.options(
        **_DIALECT, timestampFormat=_TIMESTAMP_FORMAT, **options
    ).csv(location)
