"""Find the counties within a given distance of each other using a grid-based spatial join.

Centroids are converted to 3D Cartesian points, avoiding special cases at the antimeridian and the
poles, and bucketed into cubic cells. Each county is compared with those in the eight cells around
it. A dense cell is never expanded into pairs: it is matched as one block if fully in range, pruned
if fully out of range, and otherwise split recursively into octants.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    explode,
    isnull,
    lit,
    radians,
    sequence,
    sin,
)

from epitally.operators.joins import lookup_join
from epitally.sources.parquet import create_empty_df
from epitally.workspace import checkpoint

EARTH_RADIUS_KM = 6371.0
NEIGHBOUR_KM = 15.0
DENSE_CELL_THRESHOLD = 64

# A block is keyed by its cell's depth and its lowest county id; depth 0 is a single county.
BLOCK_KEY = ["block_depth", "block_id"]

_AXES = ("x", "y", "z")
_CELL_KEY = ["cell", "part"]
_REGION_KM = 500.0


@dataclass(frozen=True)
class Neighbourhoods:
    """Each geolocated county's neighbourhood, including itself, as a set of disjoint blocks.

    ``members`` maps multi-county blocks to their counties. ``reach`` maps each county to the blocks
    in range and to its ``region``, a locality key that nearby counties usually share.
    """

    members: DataFrame
    reach: DataFrame

    def gather(
        self,
        counties: DataFrame,
        date_col: str,
        agg_func: Callable[[str], Column],
        **values: Column,
    ) -> DataFrame:
        """Aggregate ``values`` per block and date, and join the results to every county in range.

        ``counties`` must have one row per county and ``date_col``, so single-county blocks need no
        aggregation. Grouping by date bounds the rows per block regardless of the block's size.
        """
        county_values = counties.select(
            "county_id", date_col, *(expr.alias(name) for name, expr in values.items())
        )
        singleton_blocks = county_values.select(
            *_block_key_columns(0, "county_id"), date_col, *values
        )
        dense_blocks = (
            county_values.join(self.members, "county_id")
            .groupBy(*BLOCK_KEY, date_col)
            .agg(*map(agg_func, values))
        )
        return lookup_join(
            self.reach, singleton_blocks.union(checkpoint(dense_blocks)), BLOCK_KEY
        ).drop(*BLOCK_KEY)


def _to_cartesian(county_profile: DataFrame) -> DataFrame:
    """Convert centroids to geocentric x, y, z in km, dropping null, invalid and (0, 0) points."""
    lat, lon = col("lat"), col("lon")
    is_valid = lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))
    xy_radius = cos(radians(lat)) * EARTH_RADIUS_KM
    return county_profile.filter(is_valid).select(
        "county_id",
        (xy_radius * cos(radians(lon))).alias("x"),
        (xy_radius * sin(radians(lon))).alias("y"),
        (sin(radians(lat)) * EARTH_RADIUS_KM).alias("z"),
    )


def _squared_length(expr_template: str) -> Column:
    """Return the sum of squares of an SQL expression, substituting each axis for ``{a}``."""
    return F.expr(
        " + ".join(f"pow({expr_template.format(a=axis)}, 2)" for axis in _AXES)
    )


def _grid_cell_id(cell_size: float, offsets: tuple[float, ...] = (0, 0, 0)) -> Column:
    """Return the id of the cell containing a point shifted by ``offsets`` times ``cell_size``."""
    cell_indices = ", ".join(
        f"floor({axis} / {cell_size}D + {offset}D)"
        for axis, offset in zip(_AXES, offsets)
    )
    return F.expr(f"xxhash64({cell_indices})")


def _block_key_columns(depth: int, id_col: str) -> list[Column]:
    return [lit(depth).alias("block_depth"), col(id_col).alias("block_id")]


def _find_dense_cells(points: DataFrame, dense_threshold: int) -> DataFrame:
    """Return the size, lowest id and bounding box of cells above ``dense_threshold`` counties."""
    cells = points.groupBy(*_CELL_KEY).agg(
        F.count("*").alias("size"),
        F.min("county_id").alias("lowest_id"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )
    return checkpoint(cells.filter(col("size") > dense_threshold))


def find_neighbourhoods(
    county_profile: DataFrame,
    radius_km: float = NEIGHBOUR_KM,
    dense_threshold: int = DENSE_CELL_THRESHOLD,
) -> Neighbourhoods:
    """Find the counties within ``radius_km`` of each county, by great-circle distance."""
    chord_squared = (
        2 * EARTH_RADIUS_KM * math.sin(radius_km / EARTH_RADIUS_KM / 2)
    ) ** 2
    region = _grid_cell_id(_REGION_KM).alias("region")

    def join_within_radius(probes: DataFrame, indexed_points: DataFrame) -> DataFrame:
        candidates = indexed_points.select(
            *_CELL_KEY,
            *(col(name).alias(f"other_{name}") for name in ("county_id", *_AXES)),
        )
        in_range = _squared_length("{a} - other_{a}") <= chord_squared
        pairs = lookup_join(probes, candidates, _CELL_KEY).filter(in_range)
        return pairs.select(
            "county_id", region, *_block_key_columns(0, "other_county_id")
        )

    points = _to_cartesian(county_profile).withColumn("part", lit(0))
    nearby_cells = array(
        *(
            _grid_cell_id(2 * radius_km, offsets)
            for offsets in product((-0.5, 0.5), repeat=3)
        )
    )
    indexed_points = points.withColumn("cell", _grid_cell_id(2 * radius_km))
    probes = points.withColumn("cell", explode(nearby_cells))
    member_dfs = [
        create_empty_df(
            points.sparkSession, "county_id bigint, block_depth int, block_id bigint"
        )
    ]
    reach_dfs = []

    is_sparse = isnull("size")
    diagonal_squared = _squared_length("high_{a} - low_{a}")
    min_dist_squared = _squared_length("greatest(low_{a} - {a}, {a} - high_{a}, 0)")
    max_dist_squared = _squared_length("greatest({a} - low_{a}, high_{a} - {a})")
    # A block's counties must also be mutual neighbours, so that one can represent the block.
    is_block_match = (max_dist_squared <= chord_squared) & (
        diagonal_squared <= chord_squared
    )
    octant = sum(
        F.expr(f"if({axis} - low_{axis} > high_{axis} - {axis}, {2**bit}, 0)")
        for bit, axis in enumerate(_AXES)
    )
    next_level_cols = ["county_id", *_AXES, col("lowest_id").alias("cell")]

    for depth in count(1):
        dense_cells = _find_dense_cells(indexed_points, dense_threshold)
        if dense_cells.isEmpty():
            reach_dfs.append(join_within_radius(probes, indexed_points))
            break
        indexed_points = lookup_join(indexed_points, dense_cells, _CELL_KEY, "left")
        probes = lookup_join(probes, dense_cells, _CELL_KEY, "left")
        block_key_cols = _block_key_columns(depth, "lowest_id")
        member_dfs.append(
            indexed_points.filter(~is_sparse).select("county_id", *block_key_cols)
        )
        reach_dfs.append(
            join_within_radius(
                probes.filter(is_sparse), indexed_points.filter(is_sparse)
            )
        )
        reach_dfs.append(
            probes.filter(is_block_match).select("county_id", region, *block_key_cols)
        )
        pending_probes = probes.filter(
            ~is_sparse & ~is_block_match & (min_dist_squared <= chord_squared)
        )
        pending_probes = checkpoint(pending_probes.select(*next_level_cols))
        if pending_probes.isEmpty():
            break
        probes = pending_probes.withColumn("part", explode(sequence(lit(0), lit(7))))
        indexed_points = checkpoint(
            indexed_points.filter(diagonal_squared > 0).select(
                *next_level_cols, octant.alias("part")
            )
        )
    return Neighbourhoods(
        reduce(DataFrame.union, member_dfs), reduce(DataFrame.union, reach_dfs)
    )
