"""Range-partition records into size-balanced shards, using splitters from size-weighted samples.

Records are sorted by a *position*: their key, then a hash that breaks ties within a key.
Splitters divide that order into many small ranges, and a shard is a run of consecutive ranges. Each
task sorts a bounded partition of a shard, so a shard may be far larger than one task could hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from epitally.llm.arrays import lengths_to_offsets, row_numbers, run_offsets
from epitally.llm.columns import text_or_empty, uniform, unique_column_name
from epitally.workspace import checkpoint, get_shuffle_partitions

_RANGES_PER_SHARD = 128
_MAX_PLANNED_RANGES = 250_000
_SAMPLES_PER_RANGE = 12
_OVERFULL_FACTOR = 3

_POSITION = np.dtype([("key", np.int64), ("tie", np.int64)])
_LONG = np.iinfo(np.int64)


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (zero for null), plus one for a separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def _to_position_array(structs: pa.Array | pa.ChunkedArray) -> np.ndarray:
    positions = np.empty(len(structs), _POSITION)
    positions["key"], positions["tie"] = (
        field.to_numpy() for field in structs.flatten()
    )
    return positions


def _lookup_range(
    position: Column, splitters: np.ndarray, **attributes: np.ndarray
) -> Column:
    """Return a struct with the ``number`` and ``attributes`` of the range containing a position."""
    attributes = {"number": np.arange(len(splitters) + 1), **attributes}

    def lookup_attributes(positions: pa.Array) -> pa.Array:
        range_ids = np.searchsorted(
            splitters, _to_position_array(positions), side="right"
        )
        fields = [values[range_ids].astype(np.int64) for values in attributes.values()]
        return pa.StructArray.from_arrays(fields, list(attributes))

    return arrow_udf(
        lookup_attributes, ", ".join(f"{name} long" for name in attributes)
    )(position)


def _compute_range_stats(positions_df: DataFrame, splitters: np.ndarray) -> np.ndarray:
    """Compute the exact ``rows``, ``size`` and ``first`` and ``last`` position of every range."""
    range_id = (
        _lookup_range(col("position"), splitters)["number"]
        if len(splitters)
        else lit(0)
    )
    by_range = positions_df.withColumn("number", range_id).groupBy("number")
    by_range = by_range.agg(
        count("*").alias("rows"),
        F.sum("size").alias("size"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
    ).toArrow()
    schema = [
        ("rows", np.int64),
        ("size", np.int64),
        ("first", _POSITION),
        ("last", _POSITION),
    ]
    stats = np.zeros(len(splitters) + 1, schema)
    range_ids = by_range["number"].to_numpy()
    for name, dtype in schema:
        stats[name][range_ids] = (
            _to_position_array(by_range[name]) if dtype is _POSITION else by_range[name]
        )
    return stats


def _sample_quantiles(
    positions_df: DataFrame, range_size: float, draw: int
) -> np.ndarray:
    """Return positions about ``range_size`` apart, estimated from a size-weighted sample."""
    step = range_size / _SAMPLES_PER_RANGE
    sample = positions_df.filter(uniform("position", lit(draw)) * step < col("size"))
    sample = sample.distinct().toArrow()
    positions = _to_position_array(sample["position"])
    order = np.lexsort([positions["tie"], positions["key"]])
    sample_weights = np.maximum(sample["size"].to_numpy(), step)[order]
    return positions[order][run_offsets(np.cumsum(sample_weights) // range_size)[:-1]]


def _choose_splitters(
    positions_df: DataFrame, num_shards: int, tolerance: float, task_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Start from a single range of all records and split overfull ranges until none remain."""
    splitters = np.empty(0, _POSITION)
    stats = _compute_range_stats(positions_df, splitters)
    total = stats["size"].sum()
    key_limit = max(
        min(tolerance * total / num_shards, task_size), total / _MAX_PLANNED_RANGES
    )
    range_size = min(
        total / num_shards / _RANGES_PER_SHARD, key_limit / _OVERFULL_FACTOR
    )
    range_size = max(range_size, total / _MAX_PLANNED_RANGES / _OVERFULL_FACTOR)
    while True:
        is_single_key = stats["first"]["key"] == stats["last"]["key"]
        limit = np.where(is_single_key, key_limit, _OVERFULL_FACTOR * range_size)
        overfull = (stats["size"] > limit) & (stats["first"] != stats["last"])
        if not overfull.any():
            return splitters, stats
        overfull_df = positions_df
        if not overfull.all():
            range_info = _lookup_range(col("position"), splitters, overfull=overfull)
            overfull_df = positions_df.filter(range_info["overfull"] == 1)
        quantiles = _sample_quantiles(overfull_df, range_size, draw=len(splitters))
        new_splitters = np.concatenate([quantiles, stats["last"][overfull]])
        # Split within a key only once it has its own range; until then, snap to key boundaries.
        snap_to_key = ~is_single_key[
            np.searchsorted(splitters, new_splitters, side="right")
        ]
        new_splitters["tie"][snap_to_key] = _LONG.min
        key_upper_bounds = new_splitters[snap_to_key & (len(splitters) > 0)]
        key_upper_bounds["tie"] = _LONG.max
        splitters = np.unique(
            np.concatenate([splitters, new_splitters, key_upper_bounds])
        )
        stats = _compute_range_stats(positions_df, splitters)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    size: Column | None = None,
    tolerance: float = 0.04,
    task_size: int = 512 << 20,
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (consecutive from 0 in each shard, in key order).

    ``key`` is an integer, by default a hash of the text, so that identical texts are co-located.
    ``size`` defaults to ``text_size``. A shard's size differs from the mean by at most a fraction
    ``tolerance``, or by the largest record. Records with the same key share a shard unless their
    total size exceeds that tolerance or ``task_size``, the most that one task should sort.

    Null keys sort first, and a null or non-positive size counts as 1. Rows with the same key,
    ``doc_id`` and text count as one record and get consecutive slots. Empty input returns no rows.
    Other columns pass through; existing ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key = (
        xxhash64("text") if key is None else coalesce(key.cast("long"), lit(_LONG.min))
    )
    size = text_size() if size is None else greatest(size.cast("long"), lit(1))
    position = struct(key.alias("key"), xxhash64("doc_id", "text").alias("tie"))
    positions_df = checkpoint(
        docs.select(position.alias("position"), size.alias("size"))
    )
    splitters, stats = _choose_splitters(positions_df, num_shards, tolerance, task_size)

    # Assign each range to a shard by its midpoint, and to a partition by its start offset.
    offsets = lengths_to_offsets(stats["size"])
    midpoints = (offsets[:-1] + offsets[1:]) / 2 / max(offsets[-1], 1)
    shard = np.minimum(midpoints * num_shards, num_shards - 1).astype(np.int64)
    partition_size = max(
        min(task_size, offsets[-1] // get_shuffle_partitions(docs.sparkSession)), 1
    )
    partition_offsets = run_offsets(
        shard, (offsets[:-1] - offsets[np.searchsorted(shard, shard)]) // partition_size
    )
    partition = row_numbers(partition_offsets)
    row_offsets = lengths_to_offsets(stats["rows"])
    first_slot = (
        row_offsets[partition_offsets[partition]]
        - row_offsets[np.searchsorted(shard, shard)]
    )

    range_col = unique_column_name(docs, "range")
    partition_col = unique_column_name(docs, "part")
    range_info = _lookup_range(
        position, splitters, shard=shard, part=partition, slot=first_slot
    )
    assigned_df = docs.withColumn(range_col, range_info).withColumn(
        partition_col, col(range_col)["part"].cast("int")
    )
    rank = row_number().over(Window.partitionBy(partition_col).orderBy(position))
    shard_cols = {
        "shard": col(range_col)["shard"].cast("int"),
        "slot": col(range_col)["slot"] + rank - 1,
    }
    return (
        assigned_df.repartitionById(len(partition_offsets) - 1, partition_col)
        .withColumns(shard_cols)
        .drop(range_col, partition_col)
    )


def write_shards(
    docs: DataFrame, output_dir: str, num_shards: int, **options
) -> DataFrame:
    """Assign shards, write Parquet partitioned by ``shard`` to a new folder, and read it back."""
    sharded_df = assign_shards(docs, num_shards, **options)
    sharded_df.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)
