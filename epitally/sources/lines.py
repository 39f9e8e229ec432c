"""Convert raw files to and from rows of ``file_name``, ``line_no`` and ``line_text``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_first,
    col,
    concat_ws,
    count,
    explode,
    expr,
    md5,
    min_by,
    monotonically_increasing_id,
)

from epitally.operators.joins import lookup_join
from epitally.operators.skew import max_group_rows
from epitally.workspace import checkpoint, get_shuffle_partitions

LINE_KEY = ("file_name", "line_no")
LINE_COLUMNS = (*LINE_KEY, "line_text")


def add_line_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file path and input split offset to each line of a batch or streaming text source."""
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Assign 1-based line numbers per file to ``add_line_metadata`` output still in read order.

    Large files stay split across tasks: lines are numbered within each input split, then offset
    by the line counts of the preceding splits.
    """
    split_keys = ["file_name", "split_start"]
    lines = checkpoint(raw_lines.withColumn("serial", monotonically_increasing_id()))
    splits = lines.groupBy(*split_keys).agg(
        F.min("serial").alias("first"), count("*").alias("size")
    )
    running_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = splits.select(
        *split_keys, (running_count - col("size") - col("first") + 1).alias("shift")
    )
    line_no = col("serial") + col("shift")
    return lines.join(offsets, split_keys).select(
        "file_name", line_no.alias("line_no"), "line_text"
    )


def read_lines(spark: SparkSession, location: str, numbered: bool = True) -> DataFrame:
    """Read every line of the text files at ``location``. ``file_name`` is the file's full path.

    Numbering checkpoints the lines, so pass ``numbered=False`` if you only need to find headers.
    """
    raw_lines = add_line_metadata(spark.read.text(location, recursiveFileLookup=True))
    return number_lines(raw_lines) if numbered else raw_lines


def get_file_headers(lines: DataFrame) -> DataFrame:
    """Return each ``file_name`` and its first line as ``header``. Lines need not be numbered."""
    if "line_no" in lines.columns:
        leading_lines = lines.filter(col("line_no") == 1)
    else:
        first_splits = lines.filter(col("split_start") == 0)
        leading_lines = first_splits.withColumn(
            "line_no", monotonically_increasing_id()
        )
    return leading_lines.groupBy("file_name").agg(
        min_by("line_text", "line_no").alias("header")
    )


def filter_record_lines(
    lines: DataFrame, headers: DataFrame | None = None
) -> DataFrame:
    """Drop lines that equal their file's header, and attach any extra columns from ``headers``."""
    headers = checkpoint(get_file_headers(lines) if headers is None else headers)
    with_headers = lookup_join(lines, headers, ["file_name"], "left")
    return with_headers.filter(~col("line_text").eqNullSafe(col("header"))).drop(
        "header"
    )


def drop_first_lines(lines: DataFrame) -> DataFrame:
    """Return ``line_text`` without each file's first line, keeping any later duplicates of it."""
    with_headers = lookup_join(
        lines, checkpoint(get_file_headers(lines)), ["file_name"], "left"
    )
    is_header = col("line_text").eqNullSafe(col("header"))
    header_counts = (
        with_headers.filter(is_header).groupBy("file_name", "line_text").count()
    )
    duplicate_headers = header_counts.select(
        explode(array_repeat("line_text", col("count").cast("int") - 1))
    )
    return with_headers.filter(~is_header).select("line_text").union(duplicate_headers)


def restore_files(lines: DataFrame, location: str, **options) -> str:
    """Write archived lines to a new directory of text files with headers, and return its path.

    Large files are written in parts by multiple tasks, and every part starts with the file's
    header. Parts are named by hash because the original name may be invalid on the target file
    system. ``options`` are passed to Spark's text writer.
    """
    lines_per_part = max_group_rows(lines.sparkSession)
    partitioned_lines = lines.select(
        *LINE_COLUMNS, expr(f"line_no div {lines_per_part}").alias("part")
    )
    headers = partitioned_lines.select("file_name", "part").distinct()
    headers = headers.join(get_file_headers(lines), "file_name", "left").fillna(
        "(no header)", "header"
    )
    (
        partitioned_lines.filter(col("line_no") != 1)
        .unionByName(
            headers.withColumnRenamed("header", "line_text"), allowMissingColumns=True
        )
        .withColumn("part", concat_ws("-", md5("file_name"), "part"))
        .repartition(get_shuffle_partitions(lines.sparkSession), "part")
        .sortWithinPartitions("part", asc_nulls_first("line_no"))
        .select("part", "line_text")
        .write.partitionBy("part")
        .options(**options, maxRecordsPerFile=0)
        .text(location)
    )
    return location
