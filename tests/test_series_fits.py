"""Tests for time series fits and curve comparisons against brute-force reference results."""

from functools import cache

import numpy as np
import pytest

from epitally.models import curves, queries
from epitally.models.series_fits import clip_spikes, never_falling
from epitally.sources.schemas import COUNTRY_DAILY
from tests.brute_force import current_values, weekly_new_cases
from tests.build import day, table


def test_monotone_fit_pools_adjacent_violators():
    assert never_falling(np.array([10, 30, 20, 40])).tolist() == [10, 25, 25, 40]
    assert never_falling(np.array([5])).tolist() == [5]


def test_monotone_fit_matches_max_min_formula(spark, awkward_tables):
    actual = queries.monotone_series_fit(spark, awkward_tables).toPandas()
    actual = actual.sort_values(["county_id", "report_date"], ignore_index=True)
    daily = current_values(awkward_tables, "county_daily", "county_id", "confirmed")
    assert actual.iloc[:, :3].values.tolist() == daily.values.tolist()
    for _, county in actual.groupby("county_id"):
        cumsum = np.concatenate([[0], county.confirmed.cumsum()])
        size = len(county)
        expected = [
            max(
                min(
                    (cumsum[end] - cumsum[start]) / (end - start)
                    for end in range(i + 1, size + 1)
                )
                for start in range(i + 1)
            )
            for i in range(size)
        ]
        np.testing.assert_allclose(county.fitted_confirmed, expected)


def test_clipping_detects_spike_masked_by_larger_spike():
    (actual,) = clip_spikes(np.array([3] * 12 + [40, 5000]))
    assert list(actual.values()) == [2, 2, 12, 3.0, 3]


def test_change_points_minimize_segmentation_cost(spark, awkward_tables, tiny_tables):
    def segment_cost(values):
        return ((values - values.mean()) ** 2).sum() + 5

    def min_segmentation_cost(values):
        @cache
        def min_cost(end):
            costs = (
                min_cost(start) + segment_cost(values[start:end])
                for start in range(7, end - 6)
            )
            return min([segment_cost(values[:end]), *costs])

        return min_cost(len(values))

    for data_dir in (awkward_tables, tiny_tables):
        actual = (
            queries.trend_change_points(spark, data_dir)
            .toPandas()
            .sort_values("segment_no")
        )
        daily = current_values(data_dir, "country_daily", "country", "new_cases").query(
            "value >= 0"
        )
        assert set(actual.country) == set(daily.country)
        for country, series in daily.groupby("country"):
            segments = actual[actual.country == country]
            segment_labels = np.repeat(
                segments.segment_no.values, segments.day_count.values
            )
            groups = series.groupby(segment_labels)
            assert list(segments.first_date) == list(groups.report_date.first())
            assert list(segments.last_date) == list(groups.report_date.last())
            assert segments.day_count.min() >= min(7, len(series))
            np.testing.assert_allclose(segments.mean_new_cases, groups.value.mean())
            total_cost = sum(
                segment_cost(np.log1p(group.values)) for _, group in groups.value
            )
            assert total_cost == pytest.approx(
                min_segmentation_cost(np.log1p(series.value.values))
            )


def test_similar_curves_match_exact_top_five(spark, awkward_tables, small_tables):
    for data_dir in (awkward_tables, small_tables):
        weekly_cases = weekly_new_cases(data_dir)
        unit_vectors = weekly_cases.div(np.linalg.norm(weekly_cases, axis=1), axis=0)
        cosine_similarities = unit_vectors @ unit_vectors.T
        actual = queries.similar_country_curves(spark, data_dir).collect()
        assert len(actual) == 5 * len(weekly_cases)
        for country, rank, peer, similarity in actual:
            peer_similarities = cosine_similarities[country].drop(country)
            assert similarity == pytest.approx(peer_similarities[peer], abs=1e-12)
            assert similarity == pytest.approx(
                np.sort(peer_similarities)[-rank], abs=1e-12
            )


def test_similar_curves_have_full_recall_with_many_countries(spark):
    rng = np.random.default_rng(7)
    weeks = np.arange(20)
    peaks, amplitudes = rng.uniform(0, 20, (2, 3, 5000, 1))
    cases = rng.poisson(
        (amplitudes * 30 * np.exp(-((weeks - peaks) ** 2) / 8)).sum(axis=0) + 5
    )
    rows = [
        (str(i), day(7 * week), int(count))
        for (i, week), count in np.ndenumerate(cases)
    ]
    reports_df = table(spark, COUNTRY_DAILY, "country report_date new_cases", rows)
    actual = curves.similar_country_curves(reports_df).toPandas()

    unit_vectors = cases / np.linalg.norm(cases, axis=1, keepdims=True)
    fifth_best = np.partition(unit_vectors @ unit_vectors.T, -6, axis=1)[:, -6]
    assert len(actual) == 5 * len(cases)
    assert (actual.similarity >= fifth_best[actual.country.astype(int)] - 1e-9).all()


def test_clusters_are_compact_and_centroids_are_saved(spark, small_tables, tmp_path):
    reports_df = COUNTRY_DAILY.load(spark, small_tables)
    actual = (
        curves.curve_clusters(reports_df, str(tmp_path)).toPandas().set_index("country")
    )
    weekly_cases = weekly_new_cases(small_tables)
    weekly_cases = weekly_cases[(weekly_cases > 0).sum(axis=1) >= 8]
    assert actual.total_cases.to_dict() == weekly_cases.sum(axis=1).to_dict()

    actual = actual.loc[weekly_cases.index]
    shares = weekly_cases.div(actual.total_cases, axis=0)
    centroids = shares.groupby(actual.cluster_no).mean()
    distances = np.linalg.norm(shares.values[:, None] - centroids.values, axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (distances.argmin(axis=1) + 1 == actual.cluster_no).mean() >= 0.99
    assigned_distances = distances[np.arange(len(actual)), actual.cluster_no - 1]
    np.testing.assert_allclose(actual.centre_distance, assigned_distances)
    assert (assigned_distances**2).sum() <= 0.45 * (
        (shares - shares.mean()) ** 2
    ).values.sum()
    saved_centroids = spark.read.parquet(str(tmp_path)).toPandas()
    saved_centroids = saved_centroids.pivot(
        index="cluster_no", columns="week_start", values="share"
    )
    np.testing.assert_allclose(saved_centroids, centroids, atol=1e-12)


@pytest.mark.parametrize("shapes", [2, 5])
def test_rare_curve_shapes_get_own_clusters_in_imbalanced_data(spark, tmp_path, shapes):
    rows = [
        (str(country), day(7 * week), 1 + (country == week and country < shapes - 1))
        for country in range(150)
        for week in range(8)
    ]
    rows.append((None, day(0), 5))
    reports_df = table(spark, COUNTRY_DAILY, "country report_date new_cases", rows)
    actual = curves.curve_clusters(reports_df, str(tmp_path)).toPandas()
    assert (len(actual), actual.cluster_no.nunique()) == (150, shapes)
    assert actual.centre_distance.max() < 1e-12
