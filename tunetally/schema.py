"""Schemas, primary keys and foreign keys of the store's tables."""

from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
MONEY = DecimalType(18, 2)
TIME = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_CONTACT_COLUMNS = dict.fromkeys(
    [
        "address",
        "city",
        "state_code",
        "country",
        "postal_code",
        "phone",
        "fax",
        "email",
    ],
    TEXT,
)

SCHEMAS = {
    "store_customers": columns(
        customer_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        company=TEXT,
        **_CONTACT_COLUMNS,
        support_rep_id=ID,
    ),
    "invoices": columns(
        invoice_id=ID,
        customer_id=ID,
        invoice_date=TIME,
        billing_address=TEXT,
        billing_city=TEXT,
        billing_state=TEXT,
        billing_country=TEXT,
        billing_postal_code=TEXT,
        total=MONEY,
    ),
    "invoice_lines": columns(
        invoice_line_id=ID,
        invoice_id=ID,
        track_id=ID,
        unit_price=MONEY,
        quantity=IntegerType(),
    ),
    "tracks": columns(
        track_id=ID,
        track_name=TEXT,
        album_id=ID,
        media_type_id=ID,
        genre_id=ID,
        composer=TEXT,
        duration_ms=LongType(),
        size_bytes=LongType(),
        unit_price=MONEY,
    ),
    "albums": columns(album_id=ID, album_title=TEXT, artist_id=ID),
    "artists": columns(artist_id=ID, artist_name=TEXT),
    "genres": columns(genre_id=ID, genre_name=TEXT),
    "media_types": columns(media_type_id=ID, media_type_name=TEXT),
    "playlists": columns(playlist_id=ID, playlist_name=TEXT),
    "playlist_tracks": columns(playlist_id=ID, track_id=ID),
    "employees": columns(
        employee_id=ID,
        last_name=TEXT,
        first_name=TEXT,
        job_title=TEXT,
        reports_to=ID,
        birth_date=TIME,
        hire_date=TIME,
        **_CONTACT_COLUMNS,
    ),
    "invoice_csv_records": columns(
        record_id=ID, file_name=TEXT, received_at=TIME, record_text=TEXT
    ),
}

# Tables in the store's database. Raw invoice records are excluded because they are ingested from files.
STORE_TABLES = tuple(name for name in SCHEMAS if name != "invoice_csv_records")


def key_columns(table: str) -> list[str]:
    """Return the primary key columns. Exports may contain duplicates, but rows with the same key are identical."""
    column_names = SCHEMAS[table].fieldNames()
    return column_names if table == "playlist_tracks" else column_names[:1]


class ForeignKey(NamedTuple):
    """A column that references a parent table's key. It is not enforced, so values may be null or orphaned."""

    table: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("invoices", "customer_id", "store_customers"),
    ForeignKey("invoice_lines", "invoice_id", "invoices"),
    ForeignKey("invoice_lines", "track_id", "tracks"),
    ForeignKey("tracks", "album_id", "albums"),
    ForeignKey("tracks", "genre_id", "genres"),
    ForeignKey("tracks", "media_type_id", "media_types"),
    ForeignKey("albums", "artist_id", "artists"),
    ForeignKey("playlist_tracks", "playlist_id", "playlists"),
    ForeignKey("playlist_tracks", "track_id", "tracks"),
    ForeignKey("store_customers", "support_rep_id", "employees"),
    ForeignKey("employees", "reports_to", "employees"),
)

# Legacy databases and their exports use singular PascalCase names (InvoiceLine.UnitPrice).
PASCAL_CASE_TABLES = {
    "store_customers": "Customer",
    "invoices": "Invoice",
    "invoice_lines": "InvoiceLine",
    "tracks": "Track",
    "albums": "Album",
    "artists": "Artist",
    "genres": "Genre",
    "media_types": "MediaType",
    "playlists": "Playlist",
    "playlist_tracks": "PlaylistTrack",
    "employees": "Employee",
}

# Overrides for PascalCase columns whose canonical name differs from their snake_case form.
PASCAL_CASE_COLUMNS = {
    ("store_customers", "State"): "state_code",
    ("tracks", "Name"): "track_name",
    ("albums", "Title"): "album_title",
    ("artists", "Name"): "artist_name",
    ("genres", "Name"): "genre_name",
    ("media_types", "Name"): "media_type_name",
    ("playlists", "Name"): "playlist_name",
    ("employees", "Title"): "job_title",
    ("employees", "State"): "state_code",
}
