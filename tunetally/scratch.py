"""Scratch storage that is shared by all executors and survives executor loss."""

import logging
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tunetally import files
from tunetally.session import is_local_mode

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared scratch storage. All paths for an application share one parent folder."""
    return f"{_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def output_folder(
    spark: SparkSession, output: str | None, *, apart_from: str | None = None
) -> str:
    """Return the job's output folder, defaulting to a new scratch path.

    Jobs whose outputs have the same names as their inputs pass the source as ``apart_from`` to avoid overwriting it.
    """
    if output is None:
        output = scratch_path(spark, "output")
        log.info("Writing to %s", output)
    if apart_from is not None and files.qualify_path(
        spark, apart_from
    ) == files.qualify_path(spark, output):
        raise ValueError(
            "Tables cannot be written over the ones that they are read from"
        )
    return output


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and return a DataFrame that reads them back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics. Each call
    writes to a new folder, which is deleted by :func:`release` or when the application exits.
    """
    spark = rows.sparkSession
    folder = files.make_temporary_folder(spark, _application_folder(spark))
    rows.write.parquet(f"{folder}/rows")
    materialized = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _materialized_paths[materialized] = folder
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. They must not be read afterwards."""
    for df in dfs:
        files.remove_owned_folder(df.sparkSession, _materialized_paths.pop(df))


class LoopCheckpointer:
    """Checkpoints loop state. Each checkpoint replaces the previous one, so at most two are on disk."""

    def __init__(self) -> None:
        self._held: list[DataFrame] = []

    def store(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next state with :func:`materialize`, then release the previous one."""
        previous, self._held = self._held, [materialize(rows)]
        release(*previous)
        return self._held[0]


def _application_folder(spark: SparkSession) -> str:
    return f"{_checkpoint_dir(spark)}/tunetally-{spark.conf.get('spark.app.id')}"


def _checkpoint_dir(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tunetally-"))
    return spark.sparkContext.getCheckpointDir()
