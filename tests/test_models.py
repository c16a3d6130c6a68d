"""Evaluate models against simple baselines on held-out data and check for data leakage."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    to_records,
    collect_rows,
    run_sql,
    write_store,
)
from tunetally.expected import read_sql
from tunetally.models.clustering import artist_communities, cluster_customers
from tunetally.models.forecast import forecast_country_revenue, forecast_store_revenue
from tunetally.models.recommendations import (
    CATEGORY_WEIGHTS,
    recommend_tracks,
    recommendation_hit_rates,
)
from tunetally.models.repeat_purchase import predict_repeat_purchase
from tunetally.models.track_genre import predict_track_genre
from tunetally.schema import STORE_TABLES
from tunetally.sources.store import Store

PURCHASES_SQL = """
    SELECT DISTINCT customer_id, track_id, genre_id, artist_id, invoice_date >= '2026-07-01' AS is_later
    FROM invoice_lines JOIN invoices USING (invoice_id) JOIN tracks USING (track_id) LEFT JOIN albums USING (album_id)
    WHERE quantity > 0 AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
"""


def transform_store_table(spark, store_path, table, transform):
    """Return all store tables, with ``transform`` applied to ``table``."""
    store = Store(spark, store_path)
    return {
        name: transform(store[name]) if name == table else store[name]
        for name in STORE_TABLES
    }


def without_invoices_from(spark, store_path, cutoff):
    return transform_store_table(
        spark,
        store_path,
        "invoices",
        lambda df: df.where(F.col("invoice_date").cast("date") < cutoff),
    )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_clusters_are_converged_ordered_and_no_worse_than_fixed_segments(
    spark, any_store
):
    result = cluster_customers(spark, any_store)
    profiles_sql = read_sql("reports", "buyer_profiles")
    expected_sql = f"SELECT * REPLACE (total_revenue::DOUBLE AS total_revenue) FROM ({profiles_sql})"
    assert_matches_sql(result.drop("cluster_id"), expected_sql, any_store)
    buyers = result.toPandas()
    if buyers.empty:
        return
    features = [
        np.log1p(buyers.total_revenue.clip(lower=0)),
        np.log(buyers.purchase_count),
        buyers.recency_days,
    ]
    points = pd.concat(features, axis=1)
    points = ((points - points.mean()) / points.std(ddof=0)).fillna(0)

    def sum_squared_errors(labels):
        return ((points - points.groupby(labels).transform("mean")) ** 2).sum().sum()

    centroids = points.groupby(buyers.cluster_id).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3]
    assert (distances.argmin(axis=1) + 1 == buyers.cluster_id).mean() >= 0.995
    assert sum_squared_errors(buyers.cluster_id) <= sum_squared_errors(
        np.digitize(buyers.total_revenue, [20, 40])
    )
    assert buyers.groupby("cluster_id").total_revenue.mean().is_monotonic_increasing


@pytest.mark.parametrize(
    ("totals", "clusters"),
    [
        (["1.00", "2.00", "3.00"], [1, 2, 3]),
        (["0.10"] * 3, [1, 1, 1]),
        (["0.10", "0.10", "0.70"], [1, 1, 2]),
    ],
)
def test_cluster_count_is_limited_by_distinct_points(spark, tmp_path, totals, clusters):
    rows = [(n, n, "2025-01-01 00:00:00", total) for n, total in enumerate(totals)]
    store = write_store(
        tmp_path,
        invoices=to_records("invoice_id customer_id invoice_date total", *rows),
    )
    assert [
        row.cluster_id
        for row in cluster_customers(spark, store).orderBy("customer_id").collect()
    ] == clusters


def test_planted_communities_are_detected_despite_catch_all_playlist_and_hub_artist(
    spark, tmp_path, as_if_large
):
    rng = random.Random(3)
    communities = [range(start, start + 12) for start in (100, 200, 300)]
    artists = [1, 2, *[artist for community in communities for artist in community]]
    entries = [(0, artist) for artist in artists if artist != 2]
    for playlist in range(1, 151):
        entries += [
            (playlist, artist)
            for artist in [1, *rng.sample(communities[playlist % 3], 8)]
        ]
    store = write_store(
        tmp_path,
        artists=[{"artist_id": artist} for artist in artists],
        albums=[{"album_id": artist, "artist_id": artist} for artist in artists],
        tracks=[{"track_id": artist, "album_id": artist} for artist in artists],
        playlist_tracks=to_records(
            "playlist_id track_id", *entries, *entries[:9], (5, 404)
        ),
    )
    by_artist = {
        row.artist_id: row for row in artist_communities(spark, store).collect()
    }
    label_sets = [
        {by_artist[artist].community_id for artist in community}
        for community in communities
    ]
    assert [len(labels) for labels in label_sets] == [1, 1, 1] and len(
        set.union(*label_sets)
    ) == 3
    assert (
        by_artist[2].community_id,
        by_artist[2].community_size,
        by_artist[2].loyalty,
    ) == (2, 1, None)
    assert by_artist[1].loyalty < 0.5 < by_artist[100].loyalty


def test_each_artist_is_in_one_community_labelled_by_min_artist_id(spark, any_store):
    artists = artist_communities(spark, any_store).toPandas()
    assert sorted(zip(artists.artist_id)) == run_sql(
        "SELECT artist_id FROM artists ORDER BY 1", any_store
    )
    communities = artists.groupby("community_id").artist_id
    assert (communities.transform("min") == artists.community_id).all()
    assert (communities.transform("size") == artists.community_size).all()


def test_recommendations_match_brute_force_top_k(spark, any_store):
    owned = defaultdict(set)
    track_categories = {}
    buyer_counts = Counter()
    category_totals = Counter()
    for customer, track, genre, artist, is_holdout in run_sql(PURCHASES_SQL, any_store):
        if not is_holdout:
            categories = [("store", 0), ("genre_id", genre), ("artist_id", artist)]
            track_categories[track] = [
                category for category in categories if category[1] is not None
            ]
            owned[customer].add(track)
            buyer_counts[track] += 1
            category_totals.update(track_categories[track])

    recommendations = defaultdict(list)
    for customer, rank, track, score in sorted(
        collect_rows(recommend_tracks(spark, any_store))
    ):
        recommendations[customer].append((rank, track, score))
    assert all(
        len(recommendations[customer]) == min(10, len(buyer_counts) - len(tracks))
        for customer, tracks in owned.items()
    )
    assert recommendations.keys() == owned.keys()

    customers_by_track_count = sorted(
        owned, key=lambda customer: len(owned[customer]), reverse=True
    )
    for customer in customers_by_track_count[:10] + customers_by_track_count[10::25]:
        affinity = Counter(
            category
            for track in owned[customer]
            for category in track_categories[track]
        )
        scores = {
            track: max(
                affinity[c]
                * (CATEGORY_WEIGHTS[c[0]] * buyer_counts[track] / category_totals[c])
                for c in track_categories[track]
            )
            for track in buyer_counts.keys() - owned[customer]
        }
        top_tracks = sorted(scores, key=lambda track: (-scores[track], track))[:10]
        assert_same_rows(
            recommendations[customer],
            [(rank, track, scores[track]) for rank, track in enumerate(top_tracks, 1)],
        )


def test_hits_are_counted_on_holdout_purchases(spark, sample_store):
    holdout = {
        (customer, track)
        for customer, track, *_, is_holdout in run_sql(PURCHASES_SQL, sample_store)
        if is_holdout
    }
    recommendations = collect_rows(
        recommend_tracks(spark, sample_store).select("customer_id", "track_id")
    )
    rates = {
        row.method: row
        for row in recommendation_hit_rates(spark, sample_store).collect()
    }
    assert (rates["personal"].offer_count, rates["personal"].hit_count) == (
        len(recommendations),
        len(holdout & set(recommendations)),
    )
    assert rates["personal"].hit_count > rates["best_sellers"].hit_count >= 100


def test_personalized_recommendations_beat_best_sellers_at_earlier_cutoff(
    spark, sample_store
):
    hits = dict(
        collect_rows(
            recommendation_hit_rates(spark, sample_store, "2025-01-01").select(
                "method", "hit_count"
            )
        )
    )
    assert hits["personal"] > hits["best_sellers"]


def test_validation_hit_rates_exclude_holdout_invoices(spark, sample_store):
    truncated_store = without_invoices_from(spark, sample_store, "2026-07-01")
    rates = recommendation_hit_rates(
        spark, sample_store, "2026-01-01", until="2026-07-01"
    )
    assert_same_rows(
        collect_rows(rates),
        collect_rows(recommendation_hit_rates(spark, truncated_store, "2026-01-01")),
    )


def test_recommendations_ignore_holdout_invoices(spark, sample_store):
    truncated_store = without_invoices_from(spark, sample_store, "2026-07-01")
    assert_same_rows(
        collect_rows(recommend_tracks(spark, truncated_store)),
        collect_rows(recommend_tracks(spark, sample_store)),
    )


def test_repeat_purchase_features_and_labels_match_sql(spark, any_store):
    expected_sql = f"""
        SELECT customer_id, count(*) FILTER (invoice_date < '2026-07-01') AS purchase_count,
               (DATE '2026-07-01' - max(invoice_date::DATE) FILTER (invoice_date < '2026-07-01'))::INTEGER
                   AS recency_days,
               bool_or(invoice_date >= '2026-07-01' AND invoice_date < '2027-01-01') AS bought_again
        FROM ({read_sql("reports", "dated_purchases")}) GROUP BY 1 HAVING purchase_count > 0
    """
    result = predict_repeat_purchase(spark, any_store)
    assert_matches_sql(
        result.where(F.col("probability").between(0, 1)).drop("probability"),
        expected_sql,
        any_store,
    )


def test_repeat_purchase_beats_recency_and_constant_baselines(spark, sample_store):
    buyers = predict_repeat_purchase(spark, sample_store).toPandas()
    labels = buyers.bought_again
    assert area_under_curve(buyers.probability, labels) > area_under_curve(
        -buyers.recency_days, labels
    )
    assert ((buyers.probability - labels) ** 2).mean() < labels.var(ddof=0)


def test_repeat_purchase_ignores_holdout_invoices(spark, sample_store):
    with_holdout, without_holdout = (
        dict(
            collect_rows(
                predict_repeat_purchase(spark, source).select(
                    "customer_id", "probability"
                )
            )
        )
        for source in (
            sample_store,
            without_invoices_from(spark, sample_store, "2026-07-01"),
        )
    )
    assert without_holdout == pytest.approx(with_holdout, abs=1e-9)


def test_genre_predictions_match_leave_one_out_vote(spark, any_store):
    catalogue_sql = """
        SELECT track_id, genres.genre_id, album_id, artist_id,
               nullif(lower(trim(regexp_split_to_array(composer, '[,/&]')[1], ' ')), ''), 0
        FROM tracks LEFT JOIN albums USING (album_id) LEFT JOIN genres ON genres.genre_id = tracks.genre_id
    """
    tracks = run_sql(catalogue_sql, any_store)
    label_counts = defaultdict(Counter)
    expected = []
    for _, label, *features in tracks:
        for group in enumerate(features):
            if label is not None and group[1] is not None:
                label_counts[group][label] += 1
    for track, label, *features in tracks:
        votes = next(
            filter(
                None,
                (
                    label_counts[group] - Counter([label])
                    for group in enumerate(features)
                ),
            )
        )
        prediction = min(votes, key=lambda genre: (-votes[genre], genre))
        expected.append(
            (track, label, prediction, votes[prediction] / (votes.total() + 1))
        )
    assert_same_rows(collect_rows(predict_track_genre(spark, any_store)), expected)


def test_held_out_genre_accuracy_exceeds_eighty_percent(spark, sample_store):
    labelled = predict_track_genre(spark, sample_store).dropna().toPandas()
    assert (labelled.known_genre_id == labelled.predicted_genre_id).mean() > 0.8


def test_sole_labelled_track_gets_no_prediction(spark, tmp_path):
    store = write_store(
        tmp_path,
        tracks=to_records("track_id genre_id", (1, 5), (2, None)),
        genres=[{"genre_id": 5}],
    )
    assert_same_rows(
        collect_rows(predict_track_genre(spark, store)),
        [(1, 5, None, None), (2, None, 5, 0.5)],
    )


def test_actuals_match_sql_and_forecasts_are_finite_and_non_negative(spark, any_store):
    expected_sql = f"""
        SELECT billing_country, make_date(2026, m, 1) AS month_start,
               coalesce(sum(total) FILTER (date_trunc('month', invoice_date) = make_date(2026, m, 1)), 0)::DOUBLE
                   AS actual_revenue,
               coalesce(sum(total) FILTER (date_trunc('month', invoice_date) = make_date(2025, m, 1)), 0)::DOUBLE
                   AS last_year_revenue
        FROM (SELECT *, unnest(range(1, 13)) AS m FROM ({read_sql("reports", "distinct_invoices")}))
        GROUP BY 1, m HAVING min(invoice_date) < '2026-01-01'
    """
    result = forecast_country_revenue(spark, any_store)
    assert_matches_sql(result.drop("forecast_revenue"), expected_sql, any_store)
    assert all(0 <= row.forecast_revenue < math.inf for row in result.collect())


@pytest.mark.parametrize("year", [2024, 2025, 2026])
def test_forecast_beats_seasonal_naive_baseline(spark, sample_store, year):
    forecast = forecast_country_revenue(spark, sample_store, year).toPandas()
    errors = (
        forecast[["forecast_revenue", "last_year_revenue"]]
        .sub(forecast.actual_revenue, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_revenue < errors.last_year_revenue


@pytest.mark.parametrize("closed", [[8], [7, 8], [2], [1]])
def test_forecast_beats_seasonal_naive_baseline_with_annual_closures(
    spark, sample_store, closed
):
    store = transform_store_table(
        spark,
        sample_store,
        "invoices",
        lambda df: df.where(~F.month("invoice_date").isin(closed)),
    )
    forecast = forecast_country_revenue(spark, store).toPandas()
    errors = (
        forecast[["forecast_revenue", "last_year_revenue"]]
        .sub(forecast.actual_revenue, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_revenue < errors.last_year_revenue


def test_forecast_preserves_seasonality_with_one_missing_month():
    history = np.array([[10.0] * 11 + [30.0]] * 4)
    history[2, 1] = 0
    forecast = forecast_store_revenue(history)
    assert (
        np.delete(forecast, 1) == pytest.approx([10] * 10 + [30])
        and 7 < forecast[1] < 10
    )


def test_forecast_captures_per_country_seasonality(spark, tmp_path):
    def total(year, month, country):
        return (
            f"{(year - 2010) * (30 if (month <= 6) == (country == 'North') else 10)}.00"
        )

    months = [
        (y, m, country)
        for y in range(2022, 2027)
        for m in range(1, 13)
        for country in ("North", "South")
    ]
    rows = [
        (n, f"{y}-{m:02}-15 00:00:00", country, total(y, m, country))
        for n, (y, m, country) in enumerate(months)
    ]
    store = write_store(
        tmp_path,
        invoices=to_records("invoice_id invoice_date billing_country total", *rows),
    )
    result = forecast_country_revenue(spark, store).toPandas()
    assert list(result.forecast_revenue) == pytest.approx(
        list(result.actual_revenue), rel=0.03
    )


def test_forecast_ignores_target_year_invoices(spark, sample_store):
    with_holdout, without_holdout = (
        collect_rows(forecast_country_revenue(spark, source).drop("actual_revenue"))
        for source in (
            sample_store,
            without_invoices_from(spark, sample_store, "2026-01-01"),
        )
    )
    assert_same_rows(without_holdout, with_holdout)


def test_store_forecast_preserves_stable_seasonality_and_handles_short_history():
    monthly_revenue = np.array([10.0] * 11 + [30.0])
    assert forecast_store_revenue(np.array([monthly_revenue] * 3)) == pytest.approx(
        monthly_revenue
    )
    assert forecast_store_revenue(
        np.array([[0.0] * 12, [0.0] * 12, [0.0] * 10 + [4, 6]])
    ) == pytest.approx([5] * 12)
    assert forecast_store_revenue(np.zeros((3, 12))) == pytest.approx([0] * 12)
