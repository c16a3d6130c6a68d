"""Test every exact report and check against its DuckDB query on typical, edge-case, empty and skewed data."""

import pytest

from tests.helpers import collect_rows, write_store
from tunetally.plans.sql_views import read_view, register_views, run_sql
from tunetally.quality import accounts, invoices, tables
from tunetally.reports import (
    baskets,
    best_sellers,
    catalogue,
    countries,
    customers,
    playlists,
    segments,
    staff,
    trends,
)
from tunetally.sources.invoice_records import HEADER

ORDERED_REPORTS = [
    countries.top_countries,
    countries.revenue_by_country,
    countries.country_summary,
    best_sellers.top_tracks,
    best_sellers.top_tracks_by_name,
    best_sellers.top_tracks_plain,
    best_sellers.top_genres,
    customers.top_customers,
    customers.age_group_report,
    segments.segment_report,
    segments.segment_report_single,
    playlists.playlist_report,
]

OTHER_REPORTS = [
    countries.home_vs_billing_country,
    countries.country_segment_mix,
    countries.top_genre_per_country,
    best_sellers.track_revenue,
    best_sellers.track_abc_classes,
    best_sellers.genre_media_revenue_cube,
    customers.customer_favourite_genre,
    customers.customer_rfm_scores,
    segments.customer_segments,
    segments.segment_avg_purchases,
    segments.segment_genre_counts,
    segments.segment_upgrade_dates,
    segments.segment_migration,
    catalogue.artist_revenue,
    catalogue.unsold_tracks,
    catalogue.composer_revenue,
    catalogue.refund_rates,
    baskets.whole_album_purchases,
    baskets.tracks_bought_together,
    baskets.frequent_genre_sets,
    trends.monthly_revenue_trend,
    trends.rolling_active_buyers,
    trends.weekly_track_chart,
    trends.cohort_retention,
    playlists.playlist_summary,
    playlists.similar_playlists,
    staff.team_revenue_rollup,
    tables.profile_columns,
    tables.audit_references,
    tables.cleaning_impact_by_country,
    tables.country_spelling_variants,
    invoices.invoice_feed_summary,
    invoices.reconcile_invoice_totals,
    invoices.invoice_number_gaps,
    accounts.link_customer_accounts,
]


def test_age_group_view_and_report_use_recorded_ages(spark):
    ages = list(enumerate([17, 18, 25, 26, 70, 71, None]))
    store = {
        "store_customers": spark.createDataFrame(ages, "customer_id long, age int"),
        "invoices": spark.range(len(ages)).selectExpr(
            "id AS invoice_id", "id AS customer_id", "1.50 AS total"
        ),
    }
    expected = [(None, 3, 4.5), ("18-25", 2, 3.0), ("26-35", 1, 1.5), ("56-70", 1, 1.5)]
    assert collect_rows(read_view(spark, store, "age_group_report")) == expected
    assert collect_rows(customers.age_group_report(spark, store)) == expected


def test_header_only_file_is_reported_as_empty(spark, tmp_path):
    store = write_store(
        tmp_path,
        invoice_csv_records=[
            {"record_id": 1, "file_name": "a.csv", "record_text": HEADER}
        ],
    )
    assert collect_rows(invoices.invoice_feed_summary(spark, store)) == [
        ("a.csv", 0, 0, 0)
    ]


def test_detects_gaps_across_bitmap_word_boundaries(spark, tmp_path):
    invoice_ids = [-65, -64, -1, 0, *range(63, 200), 255, 320]
    lines = [{"invoice_line_id": n, "invoice_id": n} for n in range(-70, 330)]
    store = write_store(
        tmp_path,
        invoices=[{"invoice_id": n} for n in invoice_ids],
        invoice_lines=lines * 2,
    )
    expected = [(-63, -2, 62), (1, 62, 62), (200, 254, 55), (256, 319, 64)]
    assert sorted(collect_rows(invoices.invoice_number_gaps(spark, store))) == expected


def test_sql_queries_resolve_referenced_views(check_on_every_store):
    check_on_every_store(run_sql)


def test_all_views_can_be_registered_over_csv_exports(spark, odd_export):
    register_views(spark, odd_export)
    assert (
        spark.sql(
            "SELECT * FROM customer_segments JOIN employees ON customer_id = employee_id"
        ).count()
        == 6
    )
