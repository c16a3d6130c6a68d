"""Boundary tests for report rules, with hand-computed expected rows. All sales and names are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from tests.helpers import assert_same_rows, to_records, collect_rows, write_store
from tunetally.plans.invoice_feed import invoice_version_history
from tunetally.reports.best_sellers import track_abc_classes
from tunetally.reports.catalogue import composer_revenue
from tunetally.reports.customers import customer_rfm_scores
from tunetally.reports.segments import segment_upgrade_dates
from tunetally.reports.trends import weekly_track_chart


def lines(*sales: tuple) -> list[dict]:
    """Build an invoice line per (invoice_id, track_id, unit_price, quantity), plus a duplicate of the first."""
    rows = [(line_id, *sale) for line_id, sale in enumerate(sales)]
    return to_records(
        "invoice_line_id invoice_id track_id unit_price quantity", *rows, rows[0]
    )


def invoices(*purchases: tuple) -> list[dict]:
    """Build an invoice per (customer_id, day of January 2026, total), plus a duplicate of the first."""
    rows = [
        (invoice_id, customer_id, january(day), total)
        for invoice_id, (customer_id, day, total) in enumerate(purchases)
    ]
    return to_records("invoice_id customer_id invoice_date total", *rows, rows[0])


def january(day: int) -> datetime:
    return datetime(2026, 1, day)


def test_abc_class_changes_when_preceding_cumulative_share_equals_threshold(
    spark, tmp_path
):
    line_rows = lines(
        (1, 2, "40.00", 1),
        (1, 1, "20.00", 2),
        (1, 3, "15.00", 1),
        (1, 4, "5.00", 1),
        (1, 5, "9.00", 0),
    )
    assert_same_rows(
        collect_rows(
            track_abc_classes(spark, write_store(tmp_path, invoice_lines=line_rows))
        ),
        [
            (1, 40.0, 1, 0.4, "A"),
            (2, 40.0, 2, 0.8, "A"),
            (3, 15.0, 3, 0.95, "B"),
            (4, 5.0, 4, 1.0, "C"),
        ],
    )


def test_rfm_scores_count_only_strictly_lower_ranked_customers(spark, tmp_path):
    invoice_rows = invoices(
        (1, 1, "5.00"),
        (2, 1, "5.00"),
        (3, 2, None),
        (4, 3, "1.00"),
        (4, 9, "5.00"),
        (5, 9, "-1.00"),
    )
    assert_same_rows(
        collect_rows(
            customer_rfm_scores(spark, write_store(tmp_path, invoices=invoice_rows))
        ),
        [
            (1, 8, 1, 5.0, 1, 1, 3),
            (2, 8, 1, 5.0, 1, 1, 3),
            (3, 7, 1, 0.0, 3, 1, 2),
            (4, 0, 2, 6.0, 4, 5, 5),
            (5, 0, 1, -1.0, 4, 1, 1),
        ],
    )


def test_segment_upgrades_at_exact_threshold_and_never_reverts(spark, tmp_path):
    upgrade_purchases = [
        (1, 1, "19.99"),
        (1, 2, "0.01"),
        (1, 3, None),
        (1, 4, "20.00"),
        (1, 4, "-40.00"),
    ]
    store = write_store(
        tmp_path,
        invoices=invoices(
            *upgrade_purchases, (2, 5, "40.00"), (3, 6, "-0.01"), (3, 6, "20.00")
        ),
    )
    assert_same_rows(
        collect_rows(segment_upgrade_dates(spark, store)),
        [
            (1, january(1), january(2), january(4), 4),
            (2, january(5), january(5), january(5), 1),
            (3, january(6), None, None, None),
        ],
    )


def test_invoice_version_is_created_only_when_a_value_changes(spark, tmp_path):
    updates = [
        (1, 2, "5.0"),
        (3, 3, "7"),
        (2, 3, "6"),
        (4, 4, "7.00"),
        (5, 5, "many"),
        (6, 6, "5"),
    ]
    csv_records = [
        (record_id, january(day), f"0.0,1,2026-01-01 00:00:00,,,,,,{total}")
        for record_id, day, total in updates
    ]
    csv_records = to_records("record_id received_at record_text", *csv_records)
    store = write_store(
        tmp_path, invoices=invoices((1, 1, "5.00")), invoice_csv_records=csv_records
    )
    assert_same_rows(
        collect_rows(
            invoice_version_history(spark, store).select(
                "version_no", "total", "valid_from", "valid_to"
            )
        ),
        [
            (1, Decimal(5), None, january(3)),
            (2, Decimal(6), january(3), january(3)),
            (3, Decimal(7), january(3), january(6)),
            (4, Decimal(5), january(6), None),
        ],
    )


def test_composer_share_rounds_half_cents_away_from_zero(spark, tmp_path):
    tracks = to_records(
        "track_id composer",
        (1, " Ann / ANN & Bo,"),
        (2, "Bo,Cy"),
        (3, "Cy"),
        (4, " / "),
        (5, None),
    )
    line_rows = lines(
        (1, 1, "0.05", 1), (1, 2, "0.01", -1), (1, 4, "9.00", 1), (1, 5, "9.00", 1)
    )
    assert_same_rows(
        collect_rows(
            composer_revenue(
                spark, write_store(tmp_path, tracks=tracks, invoice_lines=line_rows)
            )
        ),
        [("ann", 1, 0.05, 0.03), ("bo", 2, 0.04, 0.02), ("cy", 2, -0.01, -0.01)],
    )


def test_chart_week_ends_on_sunday_and_previous_rank_is_null_after_a_gap(
    spark, tmp_path
):
    timestamps = ["2026-01-04 23:59:59", "2026-01-05 00:00:00", "2026-01-19 00:00:00"]
    tied_sales = [(0, track_id, "1.00", 1) for track_id in range(1, 12)]
    line_rows = lines(
        *tied_sales, (1, 11, "3.00", 1), (1, 10, "2.00", 1), (2, 10, "1.00", 1)
    )
    store = write_store(
        tmp_path,
        invoices=to_records("invoice_id invoice_date", *enumerate(timestamps)),
        invoice_lines=line_rows,
    )
    assert_same_rows(
        collect_rows(weekly_track_chart(spark, store)),
        [
            *[
                (date(2025, 12, 29), track_id, track_id, 1.0, None, 1)
                for track_id in range(1, 11)
            ],
            (date(2026, 1, 5), 1, 11, 3.0, None, 1),
            (date(2026, 1, 5), 2, 10, 2.0, 10, 2),
            (date(2026, 1, 19), 1, 10, 1.0, None, 3),
        ],
    )
