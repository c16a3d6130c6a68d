"""Partition sizing that keeps the data per task constant as tables grow.

Spark sizes tasks by compressed bytes: up to 128 MB of files, or 64 MB of shuffle data. Narrow rows of ids compress to
a few bytes, so one task can hold many millions of them, and each takes twenty times as much space in a hash table.
"""

import re
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tunetally.operators.joins import estimated_bytes
from tunetally.session import shuffle_partitions

TASK_BYTES = 8 * 2**20

# Approximate ratio of the size of joined and shuffled rows to their size on disk.
_SHUFFLE_GROWTH = 4
# Size estimates for derived tables can be arbitrarily high. The session's own setting may exceed this cap.
_MAX_PARTITIONS = 4096

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Settings that control task size, as multiples of the target bytes per task.
_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2,
}

_lock = threading.Lock()
# Per session: the original settings, and the (task bytes, partitions) requested by each active context.
_active_overrides: dict[
    SparkSession, tuple[dict[str, str | None], list[tuple[int, int]]]
] = {}


@contextmanager
def small_tasks(
    spark: SparkSession, *tables: DataFrame, task_bytes: int | None = None
) -> Iterator[None]:
    """Temporarily configure the session so that task count, rather than task size, scales with the data.

    Each task reads about ``task_bytes``, and shuffle partitions scale with the file size of ``tables``. Session
    settings that already give smaller tasks are kept, and all settings are restored when the session's last context
    exits. DataFrames evaluated after that are not affected.
    """
    task_bytes = task_bytes or TASK_BYTES
    input_bytes = sum(estimated_bytes(table) for table in tables if table.inputFiles())
    num_partitions = min(input_bytes * _SHUFFLE_GROWTH // task_bytes, _MAX_PARTITIONS)
    with _lock:
        current_conf = {
            name: spark.conf.get(name, None)
            for name in (_SHUFFLE_PARTITIONS_KEY, *_SIZE_SETTINGS)
        }
        original_conf, requests = _active_overrides.setdefault(
            spark, (current_conf, [])
        )
        requests.append(
            request := (task_bytes, max(num_partitions, shuffle_partitions(spark)))
        )
        _apply_overrides(spark, original_conf, requests)
    try:
        yield
    finally:
        with _lock:
            requests.remove(request)
            if not requests:
                del _active_overrides[spark]
            _apply_overrides(spark, original_conf, requests)


def _apply_overrides(
    spark: SparkSession,
    own: Mapping[str, str | None],
    requests: Sequence[tuple[int, int]],
) -> None:
    settings = dict(own)
    if requests:
        task_sizes, partition_counts = zip(*requests)
        settings[_SHUFFLE_PARTITIONS_KEY] = str(max(partition_counts))
        for name, multiplier in _SIZE_SETTINGS.items():
            if (
                own[name] is None
                or _parse_bytes(own[name]) > min(task_sizes) * multiplier
            ):
                settings[name] = str(min(task_sizes) * multiplier)
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
