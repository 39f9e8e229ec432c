"""Validate raw CSV snapshots line by line before staging."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnull,
    least,
    size,
    when,
)

from epitally.functions.rates import exact_sum
from epitally.functions.text import (
    csv_fields,
    field_at,
    is_blank,
    is_well_quoted,
    parse,
)
from epitally.operators.joins import lookup_join
from epitally.plans.snapshot import CORE_COUNTS
from epitally.sources.inputs import Source, open_lines
from epitally.sources.lines import LINE_COLUMNS, LINE_KEY, filter_record_lines
from epitally.sources.parquet import replace_dataset
from epitally.sources.schemas import COUNTRY_LATEST
from epitally.workspace import checkpoint, ensure_parallelism


def split_snapshot_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-blank lines into ``country`` and the core counts, both typed and raw (``*_text``).

    ``sound`` flags lines with valid quoting and exactly 15 fields; other lines parse to nulls.
    """
    line = col("line_text")
    split_df = lines_df.filter(~is_blank(line)).withColumn("fields", csv_fields(line))
    split_df = split_df.withColumn(
        "sound", is_well_quoted(line) & (size("fields") == len(COUNTRY_LATEST.fields))
    )
    raw_fields = {
        name: when(col("sound"), field_at("fields", COUNTRY_LATEST.columns.index(name)))
        for name in ("country", *CORE_COUNTS)
    }
    return split_df.select(
        *LINE_COLUMNS,
        "sound",
        raw_fields["country"].alias("country"),
        *(raw_fields[name].alias(f"{name}_text") for name in CORE_COUNTS),
    ).withColumns({name: parse(col(f"{name}_text"), "bigint") for name in CORE_COUNTS})


def find_invalid_lines(lines_df: DataFrame) -> DataFrame:
    """Return record lines that fail validation, with all failed rule names in ``broken_rules``."""
    records_df = checkpoint(
        split_snapshot_lines(ensure_parallelism(filter_record_lines(lines_df)))
    )
    key_cols = ["file_name", "country"]
    duplicates_df = (
        records_df.dropna(subset=["country"])
        .groupBy(*key_cols)
        .agg(F.min("line_no").alias("first_line"), F.count("*").alias("lines"))
        .filter(col("lines") > 1)
    )
    presence_flags = [col(f"{name}_text").isNotNull() for name in CORE_COUNTS]
    counts = [col(name) for name in CORE_COUNTS]
    rules = {
        "malformed": ~col("sound"),
        "no_country": col("sound") & isnull("country"),
        "repeated_country": col("line_no") > col("first_line"),
        "missing_count": col("sound")
        & reduce(or_, (~present for present in presence_flags)),
        "bad_count": reduce(
            or_,
            (
                present & count.isNull()
                for present, count in zip(presence_flags, counts)
            ),
        ),
        "negative_count": least(*counts) < 0,
        "unbalanced": col("confirmed") != exact_sum("deaths", "recovered", "active"),
    }
    violations = array_compact(
        array(*(when(cond, name) for name, cond in rules.items()))
    )
    return (
        lookup_join(records_df, checkpoint(duplicates_df), key_cols, "left")
        .select(*LINE_COLUMNS, violations.alias("broken_rules"))
        .filter(size("broken_rules") > 0)
    )


def validate_snapshots(
    spark: SparkSession, snapshots: Source, quarantine: str
) -> DataFrame:
    """Overwrite the quarantine with invalid lines and return one row per line and failed rule."""
    invalid_df = replace_dataset(
        find_invalid_lines(open_lines(spark, snapshots)), quarantine
    )
    return invalid_df.select(*LINE_KEY, explode("broken_rules").alias("rule_name"))
