"""Read and write SQLite files, for which Spark has no built-in connector.

Tasks open the file directly, so it must be on a file system that every executor mounts at the same path.
"""

import re
import sqlite3
import uuid
from contextlib import closing
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tunetally import files
from tunetally.functions.casts import lenient_cast
from tunetally.functions.text import column
from tunetally.scratch import materialize, scratch_path
from tunetally.sources.database import Database

_ROWS_PER_BATCH = 10_000
_LOCK_TIMEOUT_SECONDS = 3600

# Entries are (declared type pattern, Spark type, compatible value types). The first match takes precedence.
_DECLARED_TYPES = (
    ("INT", LongType(), {"integer"}),
    ("CHAR|TEXT|CLOB", StringType(), {"text", "time"}),
    ("BOOLEAN", BooleanType(), {"integer"}),
    ("BLOB", BinaryType(), {"blob"}),
    ("DATETIME|TIMESTAMP", TimestampNTZType(), {"time"}),
    ("DATE", DateType(), {"time"}),
    ("REAL|FLOAT|DOUBLE|NUMERIC|DECIMAL", DoubleType(), {"integer", "real"}),
)


class SqliteDatabase(Database):
    """A SQLite file. Tables are read in parallel partitions of ``rows_per_task`` rows; one task writes at a time."""

    def __init__(self, spark: SparkSession, path: str, rows_per_task: int = 500_000):
        super().__init__(spark)
        self._path = Path(path).resolve()
        self._uri = self._path.as_uri()
        self._rows_per_task = rows_per_task

    def table_names(self) -> list[str]:
        with self._connect() as connection:
            cursor = connection.execute(
                "SELECT name FROM pragma_table_list WHERE schema = 'main' AND type = 'table'"
            )
            return sorted(name for (name,) in cursor if not name.startswith("sqlite_"))

    def read_table(self, name: str) -> DataFrame:
        has_rowid_sql = (
            "SELECT 1 FROM pragma_table_list(?) WHERE type = 'table' AND NOT wr"
        )
        with self._connect() as connection:
            if connection.execute(has_rowid_sql, [name]).fetchall():
                return self._scan(name, _infer_schema(connection, name))
        return self.query(f"SELECT * FROM {_quoted(name)}")

    def query(self, sql: str) -> DataFrame:
        """Run the query once, materialize its result in the shared scratch folder and read it in parallel."""
        location = urlparse(
            files.qualify_path(self.spark, scratch_path(self.spark, "answer"))
        )
        if location.scheme != "file":
            raise ValueError(
                "SQLite queries need a shared folder that is mounted as a file system"
            )
        result_path = Path(location.path)
        result_path.parent.mkdir(parents=True, exist_ok=True)
        with self._connect() as connection:
            connection.execute(f"CREATE TEMPORARY VIEW _question AS {sql}")
            connection.execute("ATTACH ? AS scratch", [result_path.as_uri()])
            connection.execute(
                "CREATE TABLE scratch._answer AS SELECT * FROM _question"
            )
            schema = _infer_schema(connection, "_question", values_in="scratch._answer")
        return SqliteDatabase(self.spark, str(result_path), self._rows_per_task)._scan(
            "_answer", schema
        )

    def replace_table(self, name: str, df: DataFrame) -> None:
        """Load a staging table and swap it in atomically, so readers never see a partial load."""
        uri = self._uri
        staging_table = f"_staged_{uuid.uuid4().hex}"
        commit_table = f"_done_{uuid.uuid4().hex}"
        insert_sql = (
            f"INSERT INTO {staging_table} VALUES ({', '.join('?' * len(df.columns))})"
        )

        def write_partition(partition) -> None:
            # Commit the partition id in the same transaction as its rows to make task retries idempotent.
            with closing(
                sqlite3.connect(uri, timeout=_LOCK_TIMEOUT_SECONDS, uri=True)
            ) as task_conn, task_conn:
                if task_conn.execute(
                    f"INSERT OR IGNORE INTO {commit_table} VALUES (?)",
                    [TaskContext.get().partitionId()],
                ).rowcount:
                    task_conn.executemany(insert_sql, partition)

        native_types = (IntegralType, DoubleType, FloatType, BooleanType, BinaryType)
        string_cols = [
            field.name
            for field in df.schema
            if not isinstance(field.dataType, native_types)
        ]
        converted_df = materialize(
            df.withColumns({name: column(name).cast("string") for name in string_cols})
        )
        column_defs = ", ".join(
            f"{_quoted(field.name)} {_sqlite_type(field.dataType)}"
            for field in df.schema
        )
        with self._connect("rwc") as connection:
            connection.executescript(
                f"CREATE TABLE {staging_table} ({column_defs}); CREATE TABLE {commit_table} (part PRIMARY KEY)"
            )
            try:
                converted_df.foreachPartition(write_partition)
                connection.executescript(
                    f"PRAGMA legacy_alter_table = ON; BEGIN IMMEDIATE; DROP TABLE IF EXISTS {_quoted(name)};"
                    f"ALTER TABLE {staging_table} RENAME TO {_quoted(name)}; COMMIT"
                )
            finally:
                connection.rollback()
                connection.executescript(
                    f"DROP TABLE IF EXISTS {staging_table}; DROP TABLE {commit_table}"
                )

    def _scan(self, table: str, schema: StructType) -> DataFrame:
        uri = f"{self._uri}?mode=ro"
        start_row_ids = self._first_row_ids(table)
        limit = self._rows_per_task
        col_names = schema.fieldNames()
        select_sql = (
            f"SELECT {', '.join(map(_quoted, col_names))} FROM {_quoted(table)}"
        )
        select_sql += " WHERE rowid >= ? ORDER BY rowid LIMIT ?"
        # A SQLite column can mix value types, so transfer all values as bytes and cast them in Spark.
        binary_schema = StructType(
            [StructField(name, BinaryType()) for name in col_names]
        )

        def read_partition(batches):
            def to_bytes(value):
                return (
                    value
                    if value is None or isinstance(value, bytes)
                    else str(value).encode()
                )

            with closing(sqlite3.connect(uri, uri=True)) as connection:
                for range_id in (
                    range_id
                    for batch in batches
                    for range_id in batch["id"].to_pylist()
                ):
                    cursor = connection.execute(
                        select_sql, [start_row_ids[range_id], limit]
                    )
                    while rows := cursor.fetchmany(_ROWS_PER_BATCH):
                        arrays = [
                            pa.array(map(to_bytes, values), pa.binary())
                            for values in zip(*rows)
                        ]
                        yield pa.record_batch(arrays, names=col_names)

        raw_df = self.spark.range(
            len(start_row_ids), numPartitions=max(len(start_row_ids), 1)
        ).mapInArrow(read_partition, binary_schema)
        fields_to_cast = [field for field in schema if field.dataType != BinaryType()]
        return raw_df.withColumns(
            {
                f.name: lenient_cast(column(f.name).cast("string"), f.dataType)
                for f in fields_to_cast
            }
        )

    def _first_row_ids(self, table: str) -> list[int]:
        boundary_sql = f"SELECT rowid FROM {_quoted(table)} WHERE rowid >= ? ORDER BY rowid LIMIT 1 OFFSET ?"
        start_row_ids = []
        with self._connect() as connection:
            row = connection.execute(boundary_sql, [-(2**63), 0]).fetchone()
            while row:
                start_row_ids.append(row[0])
                row = connection.execute(
                    boundary_sql, [row[0], self._rows_per_task]
                ).fetchone()
        return start_row_ids

    def _connect(self, mode: str = "ro") -> closing[sqlite3.Connection]:
        if mode == "ro" and not self._path.is_file():
            raise FileNotFoundError(f"No SQLite database at {self._path}")
        return closing(
            sqlite3.connect(
                f"{self._uri}?mode={mode}", timeout=_LOCK_TIMEOUT_SECONDS, uri=True
            )
        )


def _infer_schema(
    connection: sqlite3.Connection, relation: str, values_in: str | None = None
) -> StructType:
    """Infer a Spark schema from the declared column types and a single scan of the stored value types."""
    declared_types = dict(
        connection.execute(
            "SELECT name, upper(type) FROM pragma_table_xinfo(?)", [relation]
        )
    )
    type_exprs = [
        f"group_concat(DISTINCT iif({c} GLOB '????-??-??*', 'time', typeof({c})))"
        for c in map(_quoted, declared_types)
    ]
    value_types = connection.execute(
        f"SELECT {', '.join(type_exprs)} FROM {values_in or _quoted(relation)}"
    ).fetchone()
    value_types = [
        set((type_names or "null").split(",")) - {"null"} for type_names in value_types
    ]
    return StructType(
        list(
            map(
                StructField,
                declared_types,
                map(_spark_type, declared_types.values(), value_types),
            )
        )
    )


def _spark_type(declared: str, held: set[str]) -> DataType:
    """Return the Spark type for a column, given its ``declared`` type and the stored value types in ``held``.

    SQLite does not enforce declared types, so on a mismatch the type is inferred from the values to avoid data loss.
    """
    for pattern, data_type, compatible_types in _DECLARED_TYPES:
        if re.search(pattern, declared) and held <= compatible_types:
            decimal_match = re.fullmatch(
                r"(?:NUMERIC|DECIMAL) *\( *(\d+) *, *(\d+) *\)", declared
            )
            return (
                DecimalType(max(int(decimal_match[1]), 18), int(decimal_match[2]))
                if decimal_match
                else data_type
            )
    if held and held <= {"integer", "real"}:
        return DoubleType() if "real" in held else LongType()
    return BinaryType() if "blob" in held else StringType()


def _sqlite_type(data_type: DataType) -> str:
    name = data_type.simpleString()
    return {"string": "TEXT", "binary": "BLOB", "timestamp_ntz": "DATETIME"}.get(
        name, name.upper()
    )


def _quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
