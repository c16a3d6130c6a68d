"""Edge-case and skewed store datasets for tests. All names, addresses and malformed records are synthetic."""

import random
from datetime import datetime, timedelta

from tests.helpers import to_records

MAX_ID = 2**63 - 1
MIN_ID = -(2**63)
HEADER = (
    "invoice_id,customer_id,invoice_date,billing_address,billing_city,billing_state,billing_country,"
    "billing_postal_code,total"
)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build small tables with nulls, empty strings, duplicates, ties, orphaned foreign keys, cycles and extreme IDs."""
    customers = to_records(
        "customer_id first_name last_name company address country postal_code phone email support_rep_id",
        (
            1,
            "ANA",
            "o'VENTOR",
            None,
            '12 "Quay", rear\nFloor 2',
            "Brevia",
            "0171",
            "555-010-2030",
            " A@x.example",
            2,
        ),
        (
            2,
            "bo ",
            "van der mirsol",
            "",
            "back\\slash",
            "Corland",
            "0171",
            "(555) 010 2030",
            None,
            3,
        ),
        (3, "Cy", None, "Own Works", "", None, None, "n/a", "", None),
        (
            4,
            "ána",
            "O'Ventor",
            None,
            None,
            "corland ",
            "0171",
            "n/a",
            "a@X.example ",
            6,
        ),
        (5, "", "Émile", None, "NA", "", "", "12345", "no-at-sign", 99),
        (6, "Ana", "O'ventor", None, None, "Unknown", "0171", "12345", "no-at-sign", 8),
        (MAX_ID, "Жан", "ズオフ", None, None, "Brevia", "K1 2B", None, None, 5),
    )
    invoices = to_records(
        "invoice_id customer_id invoice_date billing_address billing_country total",
        (MIN_ID, 9, "2022-03-13 02:30:00", None, "Farside", "5.00"),
        (1, 1, "2022-01-02 23:59:59", '12 "Quay", rear\nFloor 2', "Brevia", "19.99"),
        (2, 2, "2022-01-03 00:00:00", "", "Corland", "10.00"),
        (3, 2, "2022-01-03 00:30:00", None, "Farside", "10.00"),
        (4, 3, "2023-01-09 08:00:00", None, None, "40.00"),
        (5, 3, "2023-01-09 08:00:00", None, "", "-25.00"),
        (9, None, "2024-02-29 12:00:00", None, "Brevia", "7.50"),
        (10, 4, None, None, "Nulland", None),
        (11, 2, "2023-01-20 10:00:00", None, "Corland", "0.00"),
        (13, 1, "2026-07-01 00:00:00", None, "Brevia", "0.01"),
        (14, 6, "2025-06-30 23:00:00", None, "Corland", None),
        (MAX_ID, MAX_ID, "2026-12-31 23:59:59", None, "Brevia", "9999999999999.99"),
    )
    lines = to_records(
        "invoice_line_id invoice_id track_id unit_price quantity",
        (1, 1, 10, "1.00", 3),
        (2, 1, 12, "4.00", 1),
        (3, 2, 11, "1.00", 2),
        (4, 3, 11, "0.50", 1),
        (5, 4, 13, "6.00", 1),
        (6, 5, 13, "6.05", -1),
        (7, 7, 10, "1.00", 1),
        (8, None, 15, None, 1),
        (9, 9, None, "2.00", 1),
        (10, 10, 404, "3.00", None),
        (11, 2, 10, "0.00", 0),
        (12, 1, 11, "1.50", 1),
        (13, 1, 11, None, 4),
        (14, 13, 16, "0.01", 1),
        (15, -5, 16, "0.99", 1),
        (MAX_ID, MAX_ID, MAX_ID, "9999999999.99", 2_000_000_000),
    )
    tracks = to_records(
        "track_id track_name album_id media_type_id genre_id composer duration_ms unit_price",
        (10, "Intro", 100, 1, 1, "X Y / x y & Zed,", 1000, "1.00"),
        (11, "Intro", 100, 1, 1, None, None, "1.29"),
        (12, 'Blue, "live"\r\n ', 101, None, 2, "Zed", 5_000_000_000, None),
        (13, "Loose\\", None, 2, 3, " Å, b ", 10, "6.00"),
        (14, "", 101, 9, 2, " , ", 20, "0.99"),
        (15, None, 102, 1, None, "", 30, "0.99"),
        (16, "NA", 404, 1, 4, "b", 40, "0.99"),
        (17, "#unsold", 103, 1, 404, "Solo", 50, "0.99"),
        (MAX_ID, "é" * 3000, 104, 1, 5, "Zed&Å&b", 60, "0.99"),
    )
    playlist_tracks = [
        (1, 10),
        (1, 10),
        (1, 14),
        (2, 14),
        (2, 10),
        (2, 404),
        (404, 10),
        (4, 404),
        (5, 17),
    ]
    playlist_tracks += [
        (playlist_id, track_id)
        for playlist_id in (6, 7, MAX_ID)
        for track_id in (10, 11, 12, 13, 15)
    ] + [(7, 16)]
    # Synthetic CSV records: valid ones first, then one for each kind of malformed input.
    record_texts = [
        HEADER,
        '1,1,2022-01-02 23:59:59,"12 ""Quay"", rear\nFloor 2",,,Brevia,,19.99',
        "2.0,2.0,2022-01-03 00:00:00,,,,Corland,,10",
        "3,2,2024-05-05 05:05:05,,,,Brevia,0171,2.5",
        '3,2,2024-06-06 06:06:06,,,,"",0171,-2.5',
        "3,2,2024-06-06 06:06:06,,,,,0171,-2.50",
        "50,,,,,,,,",
        "51,7,2026-01-01 00:00:00, padded ,,,Newland,,1.00",
        "4,3,,,,,,,40.00",
        None,
        "",
        " ",
        '52,7,2026-01-01 00:00:00,5" disc,,,X,,1.00',
        '53,7,2026-01-01 00:00:00,"open,,,X,,1.00',
        '54,7,2026-01-01 00:00:00,"shut"x,,,X,,1.00',
        "55,7,2026-01-01 00:00:00,,,,X,,1.00\n",
        "56,7,2026-01-01 00:00:00,,,,X,,1.00,",
        "57,7",
        ",7,2026-01-01 00:00:00,,,,X,,1.00",
        " 58,7,2026-01-01 00:00:00,,,,X,,1.00",
        "1234567890123456789,7,2026-01-01 00:00:00,,,,X,,1.00",
        "59,7.5,2026-02-30 00:00:00,,,,X,,1.001",
        "60,7,2026-01-01 24:00:00,,,,X,,1.00",
        "61,7,2026-1-1 00:00:00,,,,X,,1.00",
        '"62","7","2026-03-08 02:30:00",,,,X,,1e3',
        "٦٣,7,2026-01-01 00:00:00,,,,X,,1.00",
    ]
    csv_records = [
        (n, "b.csv", "2026-11-01 10:00:00", text) for n, text in enumerate(record_texts)
    ]
    csv_records += [
        (
            100,
            "a.csv",
            "2026-10-01 10:00:00",
            "3,2,2023-03-03 03:03:03,,,,Oldland,,3.00",
        )
    ]
    return {
        "store_customers": customers + customers[:1] * 2,
        "invoices": invoices + invoices[2:3],
        "invoice_lines": lines + lines[:2] + lines[6:7],
        "tracks": tracks,
        "albums": to_records(
            "album_id album_title artist_id",
            *[
                (100, "One", 1),
                (101, None, 2),
                (102, "", 3),
                (103, "Lost", 404),
                (104, "Big", 4),
                (105, "Bare", None),
            ],
        ),
        "artists": to_records(
            "artist_id artist_name",
            (1, "A"),
            (2, "A"),
            (3, ""),
            (4, None),
            (5, "No Albums"),
        ),
        "genres": to_records(
            "genre_id genre_name",
            (1, "Rock"),
            (2, "Jazz"),
            (3, "Jazz"),
            (4, ""),
            (5, None),
            (6, "x"),
        ),
        "media_types": to_records(
            "media_type_id media_type_name", (1, "Plain, lossy"), (2, None)
        ),
        "playlists": to_records(
            "playlist_id playlist_name",
            *[
                (1, "Mix"),
                (2, "Mix"),
                (3, "Empty"),
                (4, "Gone"),
                (5, ""),
                (6, None),
                (7, "🎵"),
                (MAX_ID, "ｚ"),
            ],
        ),
        "playlist_tracks": to_records("playlist_id track_id", *playlist_tracks),
        "employees": to_records(
            "employee_id last_name reports_to hire_date",
            *[
                (1, "HEAD", None, "2012-01-26 00:00:00"),
                (2, "b", 1, None),
                (3, None, 2, None),
                (4, "", 404, None),
            ],
            *[
                (5, "e", 5, None),
                (6, "f", 7, None),
                (7, "g", 6, None),
                (8, "h", 7, None),
                (9, "i", 4, None),
            ],
        ),
        "invoice_csv_records": to_records(
            "record_id file_name received_at record_text", *csv_records
        ),
    }


def make_skewed_tables(size: int = 15_000) -> dict[str, list[dict]]:
    """Build tables with a hot key in every foreign key column and one heavily duplicated row in the large tables."""
    rng = random.Random(7)
    n_customers = size // 3
    n_tracks = size // 2
    n_albums = size // 20
    n_playlists = size // 10

    def skewed_key(n_keys: int):
        rand = rng.random()
        return (
            1
            if rand < 0.4
            else None if rand < 0.42 else rng.randint(1, n_keys + n_keys // 50)
        )

    def random_amount() -> str:
        return f"{rng.randint(-200, 1500) / 100:.2f}"

    def random_timestamp() -> str:
        return str(
            datetime(2023, 1, 1)
            + timedelta(minutes=10 * rng.randrange(6 * 24 * 365 * 4))
        )

    def random_word() -> str:
        return "".join(rng.choices("abcdé", k=rng.randint(3, 6)))

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rows[5:6] * (len(rows) // 3)
        rng.shuffle(rows)
        return rows

    def make_table(columns: str, n_rows: int, make_row) -> list[dict]:
        return to_records(columns, *[make_row(n) for n in range(1, n_rows + 1)])

    def make_csv_record(n: int) -> tuple:
        text = f"{skewed_key(size) or ''},1,2026-0{rng.randint(1, 2)}-01 00:00:00,,,,c1,,{rng.randint(1, 2)}"
        return n, f"{n % 3}.csv", f"2026-10-0{1 + n % 3} 00:00:00", text

    def make_customer(n: int) -> tuple:
        contact = f"{skewed_key(size)}@x.example", f"555{rng.randrange(size):06}"
        return (
            n,
            random_word(),
            random_word(),
            f"c{skewed_key(30)}",
            f"0{skewed_key(900)}",
            *contact,
            skewed_key(40),
        )

    customers = make_table(
        "customer_id first_name last_name country postal_code email phone support_rep_id",
        n_customers,
        make_customer,
    )
    invoices = make_table(
        "invoice_id customer_id invoice_date billing_country total",
        size,
        lambda n: (
            n,
            skewed_key(n_customers),
            random_timestamp(),
            f"c{skewed_key(30)}",
            random_amount(),
        ),
    )
    return {
        "store_customers": add_duplicates(customers),
        "invoices": add_duplicates(
            [
                row
                for row in invoices
                if row["invoice_id"] % 97 > 2 or row["invoice_id"] == 1
            ]
        ),
        "invoice_lines": add_duplicates(
            make_table(
                "invoice_line_id invoice_id track_id unit_price quantity",
                2 * size,
                lambda n: (
                    n,
                    skewed_key(size // 2),
                    skewed_key(rng.choice([40, n_tracks])),
                    random_amount(),
                    rng.choice([1, 1, 1, 2, -1]),
                ),
            )
        ),
        "tracks": make_table(
            "track_id track_name album_id media_type_id genre_id composer duration_ms unit_price",
            n_tracks,
            lambda n: (
                n,
                random_word(),
                skewed_key(n_albums),
                skewed_key(3),
                skewed_key(8),
                f"w{skewed_key(99)}/w{skewed_key(99)}",
                n,
                random_amount(),
            ),
        ),
        "albums": make_table(
            "album_id album_title artist_id",
            n_albums,
            lambda n: (n, random_word(), skewed_key(200)),
        ),
        "artists": make_table(
            "artist_id artist_name", 200, lambda n: (n, random_word())
        ),
        "genres": make_table("genre_id genre_name", 8, lambda n: (n, random_word())),
        "media_types": make_table(
            "media_type_id media_type_name", 3, lambda n: (n, random_word())
        ),
        "playlists": make_table(
            "playlist_id playlist_name",
            n_playlists,
            lambda n: (n, f"p{skewed_key(50)}"),
        ),
        "playlist_tracks": make_table(
            "playlist_id track_id",
            size,
            lambda n: (skewed_key(n_playlists) or 2, skewed_key(n_tracks) or 2),
        ),
        "employees": make_table(
            "employee_id reports_to",
            40,
            lambda n: (n, rng.randint(1, n - 1) if n > 1 else None),
        ),
        "invoice_csv_records": make_table(
            "record_id file_name received_at record_text", size // 2, make_csv_record
        ),
    }
