"""Compare countries by the shape of their weekly new-case curves."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    array_repeat,
    avg,
    col,
    collect_list,
    count,
    element_at,
    explode,
    from_json,
    lit,
    map_from_arrays,
    map_from_entries,
    map_keys,
    posexplode,
    size,
    sqrt,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from epitally.functions.dates import week_start
from epitally.operators.latest import build_daily_series
from epitally.operators.nearest import nearest_neighbours
from epitally.sources.parquet import replace_dataset
from epitally.workspace import checkpoint, run_concurrently

Centroids = list[list[float]]

# Clustering has converged once at most this fraction of countries is closer to another centroid.
CONVERGENCE_FRACTION = 0.002
_SHAPE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class WeeklyCurves:
    """Rows of ``country``, ``total_cases``, ``positive_weeks`` and a ``curve`` of weekly values."""

    rows: DataFrame
    weeks: list[date]


def weekly_curves(country_daily: DataFrame) -> WeeklyCurves:
    """Sum positive new cases by country and week, over all weeks in which any country had cases."""
    series = build_daily_series(country_daily, "country", "new_cases").filter(
        col("new_cases") > 0
    )
    weekly_cases = series.groupBy(
        "country", week_start("report_date").alias("week")
    ).agg(F.sum("new_cases").alias("cases"))
    countries = checkpoint(
        weekly_cases.groupBy("country").agg(
            F.sum("cases").alias("total_cases"),
            count("*").alias("positive_weeks"),
            map_from_entries(collect_list(struct("week", "cases"))).alias("by_week"),
        )
    )
    distinct_weeks = countries.select(explode(map_keys("by_week"))).distinct()
    weeks = sorted(week for (week,) in distinct_weeks.collect())
    curve = transform(
        lit(weeks).cast("array<date>"),
        lambda week: zeroifnull(col("by_week")[week]) * 1.0,
    )
    return WeeklyCurves(countries.withColumn("curve", curve).drop("by_week"), weeks)


def _l2_norm(vector: Column | str) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def similar_country_curves(country_daily: DataFrame, k: int = 5) -> DataFrame:
    """Return each country's ``k`` nearest neighbours by cosine similarity of their curves."""
    curves = weekly_curves(country_daily).rows.withColumn("length", _l2_norm("curve"))
    # Repeat the norm in an array so the optimizer does not recompute it for every week.
    norms = array_repeat("length", size("curve"))
    unit_vector = zip_with("curve", norms, lambda cases, norm: cases / norm)
    vectors = curves.select(col("country").alias("name"), unit_vector.alias("vector"))
    return nearest_neighbours(vectors, k).toDF(
        "country", "sort_position", "peer_country", "similarity"
    )


def _centroids_literal(centroids: Centroids) -> Column:
    return from_json(lit(str(centroids)), "array<array<double>>")


def _centroid_distances(centroids: Centroids) -> Column:
    return transform(
        _centroids_literal(centroids),
        lambda centroid: _l2_norm(zip_with("shape", centroid, lambda a, b: a - b)),
    )


def _assign_clusters(
    shapes: DataFrame, centroids: Centroids, output_col: str
) -> DataFrame:
    nearest = array_position("distances", array_min("distances")).cast("int")
    return shapes.withColumn("distances", _centroid_distances(centroids)).withColumn(
        output_col, nearest
    )


def _choose_initial_centroids(shapes: DataFrame, k: int, num_starts: int) -> Centroids:
    """Return the centroids of the lowest-cost run, since k-means finds only local optima."""
    points = shapes.select(array_to_vector("shape").alias("features"))
    fit_tasks = {
        str(seed): partial(KMeans(k=k, seed=seed, maxIter=100, tol=1e-5).fit, points)
        for seed in range(num_starts)
    }
    models = run_concurrently(shapes.sparkSession, fit_tasks).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _refine_clusters(
    shapes: DataFrame, centroids: Centroids, k: int
) -> tuple[DataFrame, Centroids]:
    """Run k-means iterations to convergence, reseeding empty clusters with the farthest point."""
    while True:
        sorted_centroids = sorted(centroids, key=lambda c: (c.index(max(c)), c))
        clusters = _assign_clusters(shapes, sorted_centroids, "cluster_no")
        cluster_stats = clusters.groupBy("cluster_no").agg(
            Summarizer.mean(array_to_vector("shape")).alias("mean"),
            F.max(struct(array_min("distances"), "shape")).alias("outlier"),
        )
        cluster_stats = sorted(
            cluster_stats.collect(), key=lambda cluster: cluster.cluster_no
        )
        centroids = [cluster.mean.toArray().tolist() for cluster in cluster_stats]
        distance, outlier = max(
            (cluster.outlier for cluster in cluster_stats), default=(0, None)
        )
        if len(centroids) < k and distance > _SHAPE_TOLERANCE:
            centroids.append(outlier)
        elif len(centroids) == len(sorted_centroids):
            clusters = _assign_clusters(clusters, centroids, "nearest")
            reassigned = (col("nearest") != col("cluster_no")).cast("double")
            if (clusters.agg(avg(reassigned)).first()[0] or 0) <= CONVERGENCE_FRACTION:
                return clusters, centroids


def _mean_shapes(
    spark: SparkSession, centroids: Centroids, weeks: list[date]
) -> DataFrame:
    clusters = spark.range(1, numPartitions=1).select(
        posexplode(_centroids_literal(centroids))
    )
    by_week = map_from_arrays(lit(weeks).cast("array<date>"), "col")
    cluster_no = (col("pos") + 1).alias("cluster_no")
    return clusters.select(cluster_no, explode(by_week).alias("week_start", "share"))


def curve_clusters(
    country_daily: DataFrame,
    shapes_location: str,
    k: int = 5,
    min_weeks: int = 8,
    num_starts: int = 3,
) -> DataFrame:
    """Group countries into ``k`` clusters by each week's share of their total cases.

    Clusters are numbered in order of peak week. Their centroids are written to
    ``shapes_location`` as ``cluster_no``, ``week_start`` and ``share``.
    """
    curves = weekly_curves(country_daily)
    shape = transform("curve", lambda cases: cases / col("total_cases")).alias("shape")
    shapes = curves.rows.filter(col("positive_weeks") >= min_weeks)
    shapes = checkpoint(shapes.select("country", "total_cases", shape))
    clusters, centroids = _refine_clusters(
        shapes,
        [] if shapes.isEmpty() else _choose_initial_centroids(shapes, k, num_starts),
        k,
    )

    replace_dataset(
        _mean_shapes(shapes.sparkSession, centroids, curves.weeks), shapes_location
    )
    centroid_distance = element_at("distances", col("cluster_no")).alias(
        "centre_distance"
    )
    return clusters.select("country", "total_cases", "cluster_no", centroid_distance)
