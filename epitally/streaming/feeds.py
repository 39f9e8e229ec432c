"""File stream sources and helpers for replaying stored tables through a streaming job."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import DataStreamReader

from epitally.sources import files
from epitally.sources.lines import add_line_metadata
from epitally.sources.schemas import Table
from epitally.streaming.base import StreamJob
from epitally.workspace import make_scratch_folder, run_concurrently

MIN_BATCHES = 3
MAX_BATCH_BYTES = 64 * 1024**3


def _build_reader(spark: SparkSession, options: dict) -> DataStreamReader:
    # By default, Spark ignores files modified more than a week before the newest file.
    return spark.readStream.options(**{"maxFileAge": "36500d", **options})


def watch_table(
    spark: SparkSession, input_dir: str, table: Table, **options
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the table's declared schema."""
    return _build_reader(spark, options).schema(table.ddl).parquet(input_dir)


def watch_text(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Stream text files from ``input_dir`` and apply ``add_line_metadata``."""
    return add_line_metadata(_build_reader(spark, options).text(input_dir))


def _filter_by_arrival(
    df: DataFrame, order: str, after: object, until: object
) -> DataFrame:
    df = df if after is None else df.filter(col(order) > after)
    return df if until is None else df.filter(col(order) <= until)


def replay(
    job: StreamJob,
    feeds: Sequence[tuple[DataFrame, str]],
    deliveries: int = MIN_BATCHES,
) -> DataFrame:
    """Replay stored rows through ``job`` in arrival order and return its result.

    Each feed is a DataFrame and its ordering column. All feeds are split into batches at the
    quantiles of the first feed. Batches are moved to the input directories one at a time, and the
    job resumes from its checkpoint for each, so they cannot be processed out of order.
    """
    spark = job.spark
    scratch_dir = make_scratch_folder(spark, "replay")
    first_df, first_order = feeds[0]
    fractions = [i / deliveries for i in range(deliveries)]
    quantiles = percentile_approx(first_order, fractions, 30 * deliveries)
    quantiles = first_df.agg(quantiles).toArrow()[0][0]
    boundaries = (quantiles.as_py() or [])[1:]
    intervals = list(zip([None, *boundaries], [*boundaries, None]))

    def get_path(subdir: str, feed_id: int, batch_id: int | str) -> str:
        return files.join_path(scratch_dir, subdir, str(feed_id), str(batch_id))

    batches = {
        get_path("outbox", feed_id, batch_id): _filter_by_arrival(df, order, *interval)
        for feed_id, (df, order) in enumerate(feeds)
        for batch_id, interval in enumerate(intervals)
    }
    run_concurrently(
        spark, {path: partial(df.write.parquet, path) for path, df in batches.items()}
    )

    for batch_id in range(len(intervals)):
        streams = []
        for feed_id, (df, _) in enumerate(feeds):
            files.move(
                spark,
                get_path("outbox", feed_id, batch_id),
                get_path("inbox", feed_id, batch_id),
            )
            streams.append(
                spark.readStream.schema(df.schema).parquet(
                    get_path("inbox", feed_id, "*")
                )
            )
        job.catch_up(*streams)
    return job.result()


def backfill(
    job: StreamJob, data_dir: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the input tables in ``data_dir`` through ``job`` and return its result.

    Uses at least ``MIN_BATCHES`` batches, each limited to roughly ``batch_bytes`` of files.
    Tables with enough files are streamed in place, unless the job requires ordered input.
    """
    tables = {table: table.load(job.spark, data_dir) for table in job.inputs}
    total_bytes = sum(
        files.size(job.spark, table.location(data_dir)) for table in tables
    )
    num_batches = max(MIN_BATCHES, math.ceil(total_bytes / batch_bytes))
    file_counts = {table: len(df.inputFiles()) for table, df in tables.items()}
    if job.needs_order or min(file_counts.values()) < num_batches:
        return replay(
            job, [(df, table.arrival) for table, df in tables.items()], num_batches
        )
    streams = (
        watch_table(
            job.spark,
            table.location(data_dir),
            table,
            maxFilesPerTrigger=math.ceil(num_files / num_batches),
        )
        for table, num_files in file_counts.items()
    )
    job.catch_up(*streams)
    return job.result()
