"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: str | Column = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def words(text: str | Column = "text") -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(text_or_empty(text), lit(WORD), 0)


def uniform(*cols: str | Column) -> Column:
    """Hash ``cols`` to a pseudorandom number in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / lit(float(1 << 53))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing any columns with the same names.

    The struct is wrapped in ``explode`` to block predicate pushdown, so later filters on its
    fields reuse the computed values instead of evaluating the expression again.
    """
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, explode(array(struct_col)))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
