"""Shared utilities for streaming jobs: reading sources, deduplicating rows and writing query results to tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tunetally import files
from tunetally.schema import SCHEMAS
from tunetally.session import default_settings
from tunetally.sources.csv_files import csv_path, read_csv_stream
from tunetally.sources.parquet_files import parquet_path
from tunetally.sources.store import MissingTable, conform_to_schema
from tunetally.sources.versioned_table import VersionedTable

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Maximum files per micro-batch for each source, and the trigger interval, such as ``"1 minute"``.

    Without an interval, the query processes all available data and then stops.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def read_table_stream(
    spark: SparkSession, source_dir: str, table: str, trigger_config: Pace
) -> DataFrame:
    """Read a table as a stream from a Parquet or CSV dataset, either a directory or a single file."""
    # By default, Spark ignores files moved into the source directory more than a week after they were written.
    reader = spark.readStream.options(
        maxFilesPerTrigger=trigger_config.files_per_batch, maxFileAge="36500d"
    )

    def to_stream_path(path: str) -> str:
        # A streaming source cannot be a single file, but it can be a glob that matches only that file.
        return path if files.is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]"

    if files.exists(spark, parquet_path(source_dir, table)):
        return reader.schema(SCHEMAS[table]).parquet(
            to_stream_path(parquet_path(source_dir, table))
        )
    if files.exists(spark, csv_path(source_dir, table)):
        return conform_to_schema(
            read_csv_stream(
                reader,
                to_stream_path(csv_path(source_dir, table)),
                SCHEMAS[table].fieldNames(),
            ),
            table,
        )
    raise MissingTable(f"No table {table} in {source_dir}")


def deduplicate_stream(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row seen for each value of ``id_column``.

    Spark's streaming deduplication shuffles all rows with the same ID to one task. Deduplicating within each
    Arrow batch first limits the skew when a row is repeated millions of times.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            ids = batch[id_column]
            yield batch.take(pc.index_in(ids.unique(), ids))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_column]
    )


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    trigger_config: Pace,
) -> None:
    """Run a streaming query until all available data is processed or, with a trigger interval, until it is stopped."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    with default_settings(spark, _STATE_STORE_SETTINGS):
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output: str,
    trigger_config: Pace,
) -> None:
    """Run a stream in update mode, calling ``handler`` with each micro-batch's new and changed rows and batch ID.

    The last batch may be replayed after a restart, so ``handler`` must be idempotent and overwrite its output for that ID.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the full batch once to commit its state, even if the handler reads it repeatedly or partially.
        batch_df.persist().count()
        try:
            handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    run_stream(stream_df.sparkSession, writer, f"{output}/checkpoint", trigger_config)


def upsert_aggregates(
    aggregates_df: DataFrame, keys: Sequence[str], output: str, trigger_config: Pace
) -> DataFrame:
    """Upsert the changed groups of a streaming aggregate into ``output/table`` and return that table."""
    table = VersionedTable(
        aggregates_df.sparkSession, f"{output}/table", aggregates_df.schema, keys
    )
    for_each_batch(aggregates_df, table.upsert, output, trigger_config)
    return table.read()


def read_live_table(spark: SparkSession, source: str) -> DataFrame:
    """Read the committed rows of the table in a stream's output directory. Safe to call while the stream is running."""
    path = f"{source}/table"
    try:
        return VersionedTable.open(spark, path).read()
    except FileNotFoundError:
        return spark.read.parquet(path).drop("batch")
