"""Compare sketch estimates with exact results, including at cardinalities above the sketch capacity."""

import bisect
from collections import defaultdict
from itertools import combinations

import pytest

from tests.helpers import collect_rows, run_sql, write_store
from tunetally.expected import read_sql
from tunetally.reports import estimates
from tunetally.sources.parquet_files import write_parquet
from tunetally.sources.store import Store


@pytest.fixture(scope="module")
def crowded_store(spark, tmp_path_factory):
    """Build a store with 200,000 buyers in two countries, each buying one or two of three genres."""
    store_path = write_store(
        tmp_path_factory.mktemp("crowded"),
        tracks=[{"track_id": n, "genre_id": n} for n in range(3)],
        genres=[{"genre_id": n} for n in range(3)],
    )
    tables = {
        "store_customers": "id AS customer_id, string(id % 2) AS country",
        "invoices": """id AS invoice_id, id % 200000 AS customer_id, string(id % 2) AS billing_country,
            make_timestamp_ntz(2024 + int(id % 3), 1, 1, 0, 0, 0) AS invoice_date,
            (hash(id) / 1e6)::DECIMAL(18, 2) AS total""",
        "invoice_lines": """id AS invoice_id, 1 AS quantity,
            bigint(pmod(hash(id), if(id % 5 = 0, 50000, 3))) AS track_id""",
    }
    for table, columns in tables.items():
        write_parquet(
            spark.sql(f"SELECT {columns} FROM range(300000)"),
            f"{store_path}/{table}.parquet",
        )
    return store_path


@pytest.fixture(params=["sample", "odd", "empty", "skewed", "crowded"])
def store(request):
    return request.getfixturevalue(f"{request.param}_store")


def test_buyers_by_country_are_within_three_percent(spark, store):
    cube_sql = """
        SELECT ['country_year', 'country', 'year', 'all'][grouping(billing_country, sale_year) + 1],
               billing_country, sale_year, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, year(invoice_date) AS sale_year FROM invoices)
        WHERE customer_id IS NOT NULL AND sale_year IS NOT NULL
        GROUP BY CUBE (billing_country, sale_year) HAVING count(*) > 0
    """
    actual = {
        row[:4]: row[4]
        for row in collect_rows(estimates.approx_buyers_by_country(spark, store))
    }
    assert actual == pytest.approx(
        {row[:4]: row[4] for row in run_sql(cube_sql, store)}, rel=0.03
    )


def test_buyer_estimates_ignore_duplicates_and_row_order(spark, crowded_store):
    invoices = Store(spark, crowded_store)["invoices"]
    baseline, shuffled = (
        set(
            collect_rows(
                estimates.approx_buyers_by_country(spark, {"invoices": df}).drop(
                    "invoice_rows"
                )
            )
        )
        for df in (invoices, invoices.union(invoices).repartition(3))
    )
    assert baseline == shuffled


def test_spend_quantiles_are_observed_values_within_rank_tolerance(spark, store):
    spend_sql = f"""
        SELECT country, sum(total)::DOUBLE AS spend
        FROM ({read_sql("reports", "home_countries")})
        JOIN ({read_sql("reports", "distinct_invoices")}) USING (customer_id)
        GROUP BY country, customer_id HAVING spend IS NOT NULL ORDER BY spend
    """
    spends = defaultdict(list)
    for country, spend in run_sql(spend_sql, store):
        spends[country].append(spend)
    actual = collect_rows(estimates.approx_spend_quantiles(spark, store))
    assert sorted(row[:2] for row in actual) == [
        (name, p) for name in sorted(spends) for p in (10, 25, 50, 75, 90, 99)
    ]
    for country, percentile, count, spend in actual:
        low_rank = bisect.bisect_left(spends[country], spend)
        high_rank = bisect.bisect_right(spends[country], spend)
        assert count == len(spends[country]) and low_rank < high_rank
        assert (
            100 * low_rank / count <= percentile + 0.2
            and 100 * high_rank / count >= percentile - 0.2
        )


def test_best_sellers_are_tracks_meeting_share_threshold(spark, store):
    exact_sql = """
        SELECT track_id, count(*), sum(count(*)) OVER () AS all_lines FROM invoice_lines WHERE track_id IS NOT NULL
        GROUP BY 1 QUALIFY 500 * count(*) >= all_lines
    """
    assert sorted(collect_rows(estimates.approx_best_sellers(spark, store))) == sorted(
        run_sql(exact_sql, store)
    )


@pytest.mark.parametrize("partitions", [1, 100])
def test_tracks_at_share_threshold_are_found_regardless_of_row_distribution(
    spark, partitions
):
    track = "CASE WHEN id % 500 = 7 THEN -1 WHEN id < 1002 THEN -2 WHEN id >= 498998 THEN -3 WHEN id < 2003 THEN -4 END"
    lines = spark.range(500_000, numPartitions=partitions).selectExpr(
        f"coalesce({track}, id) AS track_id"
    )
    result = estimates.approx_best_sellers(spark, {"invoice_lines": lines})
    assert sorted(collect_rows(result)) == [
        (track_id, 1000, 500_000) for track_id in (-3, -2, -1)
    ]


def test_audience_overlap_error_is_within_three_percent_of_union_size(spark, store):
    audiences = defaultdict(set)
    for genre, customer in run_sql(read_sql("reports", "genre_buyers"), store):
        audiences[genre].add(customer)
    actual = sorted(collect_rows(estimates.approx_genre_audience_overlap(spark, store)))
    assert [row[:2] for row in actual] == list(combinations(sorted(audiences), 2))
    for genre_a, genre_b, union, overlap in actual:
        exact_union = len(audiences[genre_a] | audiences[genre_b])
        assert abs(union - exact_union) <= 0.03 * exact_union
        assert (
            abs(overlap - len(audiences[genre_a] & audiences[genre_b]))
            <= 0.03 * exact_union
            and 0 <= overlap <= union
        )
