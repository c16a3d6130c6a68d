"""Read and write any database that has a JDBC driver on Spark's classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from tunetally.scratch import materialize
from tunetally.sources.database import Database

_DEFAULT_LIST_TABLES_SQL = "SELECT table_name FROM information_schema.tables WHERE table_type = 'BASE TABLE' AND table_schema = "
_LIST_TABLES_SQL_BY_DIALECT = {
    "derby": "SELECT tablename FROM sys.systables t, sys.sysschemas s "
    "WHERE t.schemaid = s.schemaid AND tabletype = 'T' AND schemaname = CURRENT SCHEMA",
    "mariadb": _DEFAULT_LIST_TABLES_SQL + "DATABASE()",
    "mysql": _DEFAULT_LIST_TABLES_SQL + "DATABASE()",
    "oracle": "SELECT table_name FROM user_tables",
    "sqlserver": _DEFAULT_LIST_TABLES_SQL + "SCHEMA_NAME()",
}
_LOAD_ATTEMPTS = 3


class JdbcDatabase(Database):
    """The default schema at a JDBC URL, read and written with at most ``max_connections`` connections per table.

    ``options`` are passed through to Spark's JDBC data source.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ):
        super().__init__(spark)
        self._dialect = url.split(":")[1]
        self._connections = max_connections
        defaults = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            "batchsize": "10000",
            # Disable pushdown for Derby: Spark writes strings as CLOB, which Derby cannot compare or sort.
            **dict.fromkeys(
                ["pushDownPredicate", "pushDownLimit"], str(self._dialect != "derby")
            ),
        }
        self._options = {**defaults, **(options or {}), "url": url}

    def table_names(self) -> list[str]:
        list_tables_sql = _LIST_TABLES_SQL_BY_DIALECT.get(
            self._dialect, _DEFAULT_LIST_TABLES_SQL + "CURRENT_SCHEMA"
        )
        return sorted(
            name for (name,) in self._read(f"({list_tables_sql}) listing").collect()
        )

    def read_table(self, name: str) -> DataFrame:
        existing_tables = self.table_names()
        if name not in existing_tables:
            name = next(
                (table for table in existing_tables if table.lower() == name.lower()),
                name,
            )
        return self._read_in_ranges(self._quoted(name))

    def query(self, sql: str) -> DataFrame:
        """Return the result of a SQL query. Each partition reruns the query, so it must be deterministic."""
        return self._read_in_ranges(f"(\n{sql}\n) answer")

    def replace_table(self, name: str, df: DataFrame) -> None:
        """Overwrite a table, verify its row count and retry on a mismatch.

        A task that fails just after committing inserts duplicate rows when Spark retries it.
        """
        df = materialize(df)
        expected_count = df.count()
        for _ in range(_LOAD_ATTEMPTS):
            writer = df.write.format("jdbc").options(
                **self._options, dbtable=name, numPartitions=self._connections
            )
            writer.mode("overwrite").save()
            if (
                self._read(f"(SELECT COUNT(*) AS loaded FROM {name}) counted").first()[
                    0
                ]
                == expected_count
            ):
                return
        raise RuntimeError(
            f"Table {name} does not hold its {expected_count} rows after {_LOAD_ATTEMPTS} loads"
        )

    def _read_in_ranges(self, relation: str) -> DataFrame:
        """Range-partition the read on the first integer column. Nulls go to the first partition."""
        unpartitioned_df = self._read(relation)
        partition_col = next(
            (
                field.name
                for field in unpartitioned_df.schema
                if isinstance(field.dataType, IntegralType)
            ),
            None,
        )
        if partition_col is None:
            return unpartitioned_df
        key = self._quoted(partition_col)
        low, high = self._read(
            f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {relation}) bounds"
        ).first()
        if low is None:
            return unpartitioned_df
        return self._read(
            relation,
            partitionColumn=partition_col,
            lowerBound=low,
            upperBound=high,
            numPartitions=self._connections,
        )

    def _read(self, relation: str, **partition_options) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**self._options, dbtable=relation, **partition_options)
            .load()
        )

    def _quoted(self, name: str) -> str:
        quote = "`" if self._dialect in ("mysql", "mariadb") else '"'
        return quote + name.replace(quote, quote * 2) + quote
