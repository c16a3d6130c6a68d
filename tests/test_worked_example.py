"""End-to-end CLI tests on a small SQLite store with PascalCase names and hand-computed expected results."""

import sqlite3
from contextlib import closing

import pytest

from tests.helpers import collect_rows
from tunetally import cli
from tunetally.functions.labels import SpendBands
from tunetally.sources.csv_files import read_csv

# All customers and sales are synthetic test data.
STORE_SQL = """
    CREATE TABLE Customer (CustomerId INTEGER, FirstName TEXT, LastName TEXT, Country TEXT, Age INTEGER);
    INSERT INTO Customer VALUES (1, 'Ana', 'Silva', 'Brazil', 25), (2, 'Bo', 'CHEN', 'Canada', 26),
        (3, 'Cy', NULL, NULL, 70), (4, 'Di', 'Novak', 'Canada', 18);
    CREATE TABLE Invoice (InvoiceId INTEGER, CustomerId INTEGER, BillingCountry TEXT, Total NUMERIC(10,2));
    INSERT INTO Invoice VALUES (1, 1, 'Brazil', 19.99), (2, 2, 'Canada', 10), (3, 2, 'France', 10), (4, 3, NULL, 40),
        (5, 9, 'France', 5);
    CREATE TABLE InvoiceLine (InvoiceId INTEGER, TrackId INTEGER, UnitPrice NUMERIC(10,2), Quantity INTEGER);
    INSERT INTO InvoiceLine VALUES (1, 10, 1, 3), (1, 12, 4, 1), (2, 11, 1, 2), (3, 11, 0.5, 1), (4, 13, 6, 1);
    CREATE TABLE Track (TrackId INTEGER, Name TEXT, AlbumId INTEGER, GenreId INTEGER, Composer TEXT);
    INSERT INTO Track VALUES (10, 'Intro', 100, 1, 'X'), (11, 'Intro', 100, 1, NULL), (12, 'Blue', 101, 2, 'Y'),
        (13, 'Loose', NULL, 2, NULL), (14, 'Unsold', 101, 2, NULL);
    CREATE TABLE Album (AlbumId INTEGER, ArtistId INTEGER);
    INSERT INTO Album VALUES (100, 1), (101, 2);
    CREATE TABLE Artist (ArtistId INTEGER, Name TEXT);
    INSERT INTO Artist VALUES (1, 'A'), (2, 'B');
    CREATE TABLE Genre (GenreId INTEGER, Name TEXT);
    INSERT INTO Genre VALUES (1, 'Rock'), (2, 'Jazz');
    CREATE TABLE Playlist (PlaylistId INTEGER, Name TEXT);
    INSERT INTO Playlist VALUES (1, 'Mix'), (2, 'Mix'), (3, 'Empty');
    CREATE TABLE PlaylistTrack (PlaylistId INTEGER, TrackId INTEGER);
    INSERT INTO PlaylistTrack VALUES (1, 10), (1, 10), (1, 14), (2, 10);
    CREATE TABLE MediaType (MediaTypeId INTEGER, Name TEXT);
    CREATE TABLE Employee (EmployeeId INTEGER, LastName TEXT);
"""

EXPECTED_RESULTS = {
    "top_countries": [("Canada", 2), ("Brazil", 1), ("Unknown", 1)],
    "revenue_by_country": [
        (None, 40),
        ("Brazil", 19.99),
        ("France", 15),
        ("Canada", 10),
    ],
    "top_tracks": [("Blue", "B", 4), ("Intro", "A", 3), ("Intro", "A", 2.5)],
    "top_tracks_by_name": [("Intro", "A", 5.5), ("Blue", "B", 4)],
    "top_tracks_plain": [
        (13, 6, "Loose"),
        (12, 4, "Blue"),
        (10, 3, "Intro"),
        (11, 2.5, "Intro"),
    ],
    "playlist_report": [
        (1, "Mix", "Intro", "X", 3),
        (2, "Mix", "Intro", "X", 3),
        (1, "Mix", "Unsold", None, 0),
    ],
    "top_customers": [(None, 40), ("Bo CHEN", 20), ("Ana Silva", 19.99)],
    "top_genres": [("Jazz", 10), ("Rock", 5.5)],
    "segment_report": [
        ("High", 1, "Jazz"),
        ("Low", 1, "Jazz"),
        ("Low", 1, "Rock"),
        ("Medium", 2, "Rock"),
    ],
    "segment_report_single": [
        ("High", 1, "Jazz"),
        ("Low", 1, "Jazz"),
        ("Medium", 2, "Rock"),
    ],
    "country_summary": [("Brazil", 1, 19.99), ("Canada", 1, 20), ("Unknown", 1, 40)],
    "age_group_report": [("18-25", 1, 19.99), ("26-35", 2, 20), ("56-70", 1, 40)],
}


@pytest.fixture(scope="module")
def database(tmp_path_factory):
    path = tmp_path_factory.mktemp("worked") / "store.db"
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(STORE_SQL)
    return f"sqlite:{path}"


@pytest.fixture(scope="module")
def export(spark, database, tmp_path_factory):
    export_dir = str(tmp_path_factory.mktemp("worked_export"))
    cli.main(["export_database_to_csv", database, "--output", export_dir])
    return export_dir


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_hand_computed_results(spark, export, name):
    assert collect_rows(cli.find_jobs()[name](spark, export)) == EXPECTED_RESULTS[name]


def test_full_pipeline_runs_from_source_to_results_database(
    spark, database, tmp_path, capsys
):
    cli.main(
        [
            "run_all_reports",
            database,
            "--output",
            str(tmp_path),
            "--results",
            f"sqlite:{tmp_path}/results.db",
        ]
    )
    assert "84.99" in capsys.readouterr().out
    with closing(sqlite3.connect(tmp_path / "results.db")) as connection:
        assert (
            connection.execute("SELECT * FROM top10_countries ORDER BY 1").fetchall()
            == EXPECTED_RESULTS["country_summary"]
        )


def test_cleaning_supports_pascal_case_option(spark, export, tmp_path):
    cli.main(
        ["clean_csv_directory", export, "--output", str(tmp_path), "--pascal-case"]
    )
    customers_df = read_csv(spark, f"{tmp_path}/Customer.csv").select(
        "LastName", "Country"
    )
    assert collect_rows(customers_df) == [
        (None, "Unknown"),
        ("Chen", "Canada"),
        ("Novak", "Canada"),
        ("Silva", "Brazil"),
    ]


def test_cli_passes_options_to_job_and_saves_result(spark, export, tmp_path):
    cli.main(["top_genres", export, "--k", "1", "--save", f"{tmp_path}/best.csv"])
    assert collect_rows(read_csv(spark, f"{tmp_path}/best.csv")) == [("Jazz", "10.0")]
    argv = [
        "stream_customer_segments",
        "arrivals",
        "--bands",
        "5,9.5",
        "--every",
        "1 minute",
    ]
    options = cli.build_parser().parse_args(argv)
    assert (options.bands, options.pace.interval) == (SpendBands(5, 9.5), "1 minute")


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["top_genres", str(tmp_path)])
    assert "No table invoice_lines" in capsys.readouterr().err
