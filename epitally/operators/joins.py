"""Joins that check table size before broadcasting and spread skewed keys across tasks."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from epitally.operators.skew import (
    MAX_LISTED_GROUPS,
    find_hot_groups,
    is_in_groups,
    estimate_tasks_per_group,
)
from epitally.workspace import checkpoint, get_shuffle_partitions

# Dimension rows for hot keys are broadcast up to this size even if the session disables broadcasts.
HOT_LOOKUP_BYTES = 64 * 1024

_FIELD_BYTES = 8
_BLOOM_LANES = 256
_KEYS_PER_MASK = 4
_MAX_MASKS = 2**21
_VARIABLE_SIZE_TYPES = ("string", "binary", "array", "map", "struct")


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _estimate_size_bytes(table: DataFrame) -> int:
    """Estimate size from row count and field lengths, as compressed file sizes are unreliable."""
    variable_sizes = [
        zeroifnull(octet_length(col(name).cast("string")))
        for name, dtype in table.dtypes
        if dtype.startswith(_VARIABLE_SIZE_TYPES)
    ]
    row_bytes = sum(
        variable_sizes, lit(_FIELD_BYTES * (len(table.columns) + 1)).cast("long")
    )
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def choose_join_strategy(dimension: DataFrame) -> str:
    """Choose the cheapest join by comparing the dimension's size with the broadcast threshold.

    Returns ``broadcast`` if the whole dimension fits, ``shuffle_hash`` (which avoids sorting the
    facts) if one shuffle partition of it fits, and ``merge`` otherwise.
    """
    threshold = _get_broadcast_threshold(dimension.sparkSession)
    if threshold <= 0:
        return "merge"
    size_bytes = _estimate_size_bytes(dimension)
    if size_bytes <= threshold:
        return "broadcast"
    return (
        "shuffle_hash"
        if size_bytes <= threshold * get_shuffle_partitions(dimension.sparkSession)
        else "merge"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    renamed = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in renamed.items()
    ]
    return left.join(right.withColumnsRenamed(renamed), conditions, how).drop(
        *renamed.values()
    )


def _quote_identifier(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))


def _salt_skewed_keys(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` to spread hot-key facts across tasks, replicating dimension rows per salt.

    Hot keys are joined as a regular table, so there is no limit on their number. That join uses a
    fixed number of salt buckets, since joining on the unsalted key would be just as skewed.
    """
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    task_counts = checkpoint(estimate_tasks_per_group(facts, keys)).toDF(
        "_group", "_tasks"
    )
    hashable_cols = [
        _quote_identifier(name) for name, dtype in facts.dtypes if "map<" not in dtype
    ]
    row_hash = xxhash64(*hashable_cols)
    num_salts = least(coalesce("_tasks", lit(1)), lit(num_partitions))
    replicated_counts = task_counts.withColumn(
        "_lane", explode(sequence(lit(0), lit(_BLOOM_LANES - 1)))
    )
    facts = facts.withColumns(
        {"_group": xxhash64(*keys), "_lane": pmod(row_hash, _BLOOM_LANES)}
    )
    facts = facts.join(replicated_counts, ["_group", "_lane"], "left")
    dimension = dimension.withColumn("_group", xxhash64(*keys)).join(
        task_counts, "_group", "left"
    )
    salts = explode(sequence(lit(0).cast("long"), num_salts - 1))
    return (
        facts.withColumn("_salt", pmod(row_hash, num_salts)).drop(
            "_group", "_lane", "_tasks"
        ),
        dimension.withColumn("_salt", salts).drop("_group", "_tasks"),
    )


def _apply_bloom_filter(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most unmatched fact rows with a Bloom filter, without shuffling the facts.

    Each dimension key sets three bits in one of a bounded number of broadcast bitmasks. Matching
    rows are never dropped; too many keys only raise the false positive rate.
    """
    num_masks = min(_MAX_MASKS, dimension.count() // _KEYS_PER_MASK + 1)
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", one, position) for position in positions
    )
    bits = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    mask_idx = shiftrightunsigned(key_hash, 18) % num_masks
    masks = dimension.groupBy(mask_idx.alias("_number")).agg(
        bit_or(bits).alias("_mask")
    )
    all_bits_set = (mask_idx == col("_number")) & (
        bits.bitwiseAND(col("_mask")) == bits
    )
    return facts.join(broadcast(checkpoint(masks)), all_bits_set, "left_semi")


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    strategy: str | None = None,
    selective: bool = False,
) -> DataFrame:
    """Join facts to a ``dimension`` that has one row, or a small bounded number, per join key.

    A dimension with a small estimated size is broadcast to avoid shuffling the facts. Otherwise,
    or when ``strategy`` specifies a shuffle join (``merge`` or ``shuffle_hash``), both sides are
    shuffled, except for hot keys, which use a separate broadcast join. Hot keys are salted instead
    if their dimension rows are too large to broadcast or there are too many keys to collect.

    Set ``selective`` when an inner join will drop most facts. A Bloom filter then removes nearly
    all unmatched rows before the shuffle.
    """
    if strategy not in (None, "merge", "shuffle_hash"):
        raise ValueError(f"unknown join strategy {strategy!r}")
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or a left join, not {how!r}")
    output_cols = [
        *facts.columns,
        *(name for name in dimension.columns if name not in keys),
    ]

    def join(left: DataFrame, right: DataFrame, *salt_cols: str) -> DataFrame:
        equi_join = join_null_safe if null_safe else DataFrame.join
        return equi_join(left, right, [*keys, *salt_cols], how).select(
            *map(_quote_identifier, output_cols)
        )

    strategy = strategy or choose_join_strategy(dimension)
    if strategy == "broadcast":
        return join(facts, broadcast(dimension))
    hinted_dimension = dimension.hint(strategy)
    # Hot keys are identified by hash, so the key types must match on both sides.
    key_types_match = facts.select(*keys).dtypes == dimension.select(*keys).dtypes
    if selective and key_types_match and how == "inner":
        facts = _apply_bloom_filter(facts, dimension, keys)
    hot_groups = find_hot_groups(facts, keys) if key_types_match else []
    if not hot_groups:
        return join(facts, hinted_dimension)
    is_hot = is_in_groups(keys, hot_groups)
    threshold = max(_get_broadcast_threshold(facts.sparkSession), HOT_LOOKUP_BYTES)
    if (
        len(hot_groups) == MAX_LISTED_GROUPS
        or _estimate_size_bytes(dimension.filter(is_hot)) > threshold
    ):
        salted_facts, salted_dimension = _salt_skewed_keys(facts, dimension, keys)
        return join(salted_facts, salted_dimension.hint(strategy), "_salt")
    hot_joined = join(facts.filter(is_hot), broadcast(dimension.filter(is_hot)))
    return join(facts.filter(~is_hot), hinted_dimension).unionByName(hot_joined)
