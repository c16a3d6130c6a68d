"""A keyed Parquet table that supports upserts, for clusters without a table format that offers MERGE.

Rows are hashed into buckets by their first key column. As in an LSM tree, each bucket holds a few runs, each much
smaller than the previous one, and newer runs override older ones. An upsert adds a run to each affected bucket and
compacts it only with runs of similar or smaller size, so its cost scales with the changes rather than the table size.

Each commit is a new folder containing its runs and a manifest of all live runs. It becomes visible only after its
commit marker is written, so a failure at any point leaves the previous version readable.
"""

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from tunetally import files
from tunetally.operators.ranking import top_k_per_group
from tunetally.schema import columns
from tunetally.sources.literals import create_empty_df

# Commit folders are named <version>-<attempt>-<random suffix>.
_COMMIT_PATTERN = re.compile(r"\d{12}-\d{6}-[0-9a-f]{32}")
_DESCRIPTION = "_table.json"
_MARKER = "_COMMITTED"
_BUCKET = "_bucket"

# Maps each bucket to its runs, oldest first, as (commit folder, input row count) pairs.
Runs = dict[int, list[tuple[str, int]]]


@dataclass(frozen=True)
class VersionedTable:
    """A table at ``path`` with primary key ``keys``. Concurrent writers are not supported.

    Streams pass their batch id as the version, so a replayed batch supersedes its earlier commit. The latest
    ``kept_commits`` commits remain readable. Files they do not reference are deleted if this process wrote them.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    buckets: int = 16
    kept_commits: int = 5

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VersionedTable":
        """Open an existing table using the schema, keys and bucket count from its latest manifest."""
        for _, manifest in _iter_commits(spark, path):
            return cls(
                spark,
                path,
                StructType.fromJson(manifest["schema"]),
                manifest["keys"],
                manifest["buckets"],
            )
        raise FileNotFoundError(f"No versioned table at {path}")

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return any(_iter_commits(self.spark, self.path))

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the latest snapshot preceding version ``before``.

        If ``near`` is given, prune the read to the buckets that its keys hash to.
        """
        live_runs = self._runs(before)
        if live_runs and near is not None:
            live_runs = {
                bucket: live_runs[bucket]
                for bucket in self._count(near)
                if bucket in live_runs
            }
        df = self._load({bucket: runs[:1] for bucket, runs in live_runs.items()})
        if delta_runs := {
            bucket: runs[1:] for bucket, runs in live_runs.items() if runs[1:]
        }:
            changes_df = self._newest(self._load(delta_runs))
            changed_keys_df = changes_df.select(
                [F.col(key).alias(f"_changed_{key}") for key in self.keys]
            )
            join_condition = [
                F.col(key).eqNullSafe(F.col(f"_changed_{key}")) for key in self.keys
            ]
            df = df.join(changed_keys_df, join_condition, "left_anti").unionByName(
                changes_df
            )
        return df.where(~F.col("_deleted")).select(self.schema.names)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table's contents with ``df``."""
        version = self._or_next(version)
        commit = self._write(self._logged(df, version), version)
        written_df = self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{commit}/rows"
        )
        self._commit(
            commit,
            {
                bucket: [(commit, size)]
                for bucket, size in self._count(written_df).items()
            },
        )

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Upsert the rows in ``df`` and delete the keys in ``deleted``. Keys must be unique across both inputs."""
        version = self._or_next(version)
        live_runs = self._runs(version)
        if not live_runs:
            return self.replace(df, version)
        changes_df = self._logged(df, version, deleted).persist()
        try:
            sizes = self._count(changes_df)
            runs_to_compact = {}
            for bucket in sizes:
                runs = live_runs.setdefault(bucket, [])
                while runs and runs[-1][1] <= 2 * sizes[bucket]:
                    sizes[bucket] += runs[-1][1]
                    runs_to_compact.setdefault(bucket, []).append(runs.pop())
            run_df = (
                self._newest(changes_df.unionByName(self._load(runs_to_compact)))
                if runs_to_compact
                else changes_df
            )
            # A tombstone is needed only while an older run may still contain its key.
            has_older_runs = self._bucket().isin(
                [bucket for bucket in sizes if live_runs[bucket]]
            )
            commit = self._write(
                run_df.where(~F.col("_deleted") | has_older_runs), version
            )
        finally:
            changes_df.unpersist()
        self._commit(
            commit,
            live_runs
            | {
                bucket: [*live_runs[bucket], (commit, size)]
                for bucket, size in sizes.items()
            },
        )

    def _bucket(self) -> Column:
        return F.pmod(
            F.hash(F.col(self.keys[0]).cast(self.schema[self.keys[0]].dataType)),
            F.lit(self.buckets),
        )

    def _count(self, df: DataFrame) -> dict[int, int]:
        return dict(df.groupBy(self._bucket()).count().collect())

    def _logged(
        self, df: DataFrame, version: int, deleted: DataFrame | None = None
    ) -> DataFrame:
        changes_df = df.select(*self.schema.names, F.lit(False).alias("_deleted"))
        if deleted is not None:
            changes_df = changes_df.unionByName(
                deleted.select(*self.keys, F.lit(True).alias("_deleted")),
                allowMissingColumns=True,
            )
        conformed_cols = [
            F.col(field.name).cast(field.dataType) for field in self.schema
        ]
        return changes_df.select(
            *conformed_cols, "_deleted", F.lit(version).cast("long").alias("_version")
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return top_k_per_group(
            changes_df, self.keys, "_version", 1, ties=[], rank="_rank"
        ).drop("_rank")

    def _load(self, bucket_runs: Runs) -> DataFrame:
        schema = StructType(
            [*self.schema, *columns(_deleted=BooleanType(), _version=LongType())]
        )
        paths = [
            f"{self.path}/{commit}/{_run_name(bucket)}"
            for bucket, runs in bucket_runs.items()
            for commit, _ in runs
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _write(self, changes_df: DataFrame, version: int) -> str:
        attempts = [
            int(name[13:19])
            for name in _list_commit_folders(self.spark, self.path)
            if int(name[:12]) == version
        ]
        folder = files.make_owned_folder(
            self.spark, self.path, f"{version:012}-{max(attempts, default=-1) + 1:06}"
        )
        bucketed_df = changes_df.withColumn(_BUCKET, self._bucket()).hint(
            "rebalance", _BUCKET
        )
        bucketed_df.write.partitionBy(_BUCKET).parquet(f"{folder}/rows")
        return folder.rpartition("/")[2]

    def _commit(self, commit: str, live_runs: Runs) -> None:
        written_names = files.list_names(self.spark, f"{self.path}/{commit}/rows")
        # A bucket emptied by this commit has no files, so omit it from the manifest.
        live_runs = {
            bucket: runs
            for bucket, runs in live_runs.items()
            if runs[-1][0] != commit or f"{_BUCKET}={bucket}" in written_names
        }
        manifest = {
            "schema": self.schema.jsonValue(),
            "keys": list(self.keys),
            "buckets": self.buckets,
            "runs": live_runs,
        }
        files.write_text(
            self.spark, f"{self.path}/{commit}/{_DESCRIPTION}", json.dumps(manifest)
        )
        files.write_text(self.spark, f"{self.path}/{commit}/{_MARKER}", "")
        self._expire()

    def _expire(self) -> None:
        retained_manifests = dict(
            islice(_iter_commits(self.spark, self.path), max(self.kept_commits, 2))
        )
        bucket_runs = [
            item
            for manifest in retained_manifests.values()
            for item in manifest["runs"].items()
        ]
        referenced_runs = {
            (commit, _run_name(bucket))
            for bucket, runs in bucket_runs
            for commit, _ in runs
        }
        for commit in _list_commit_folders(self.spark, self.path):
            folder = f"{self.path}/{commit}"
            if int(commit[:12]) >= min(retained_manifests) or not files.is_owned_folder(
                folder
            ):
                continue
            if all(run_commit != commit for run_commit, _ in referenced_runs):
                files.remove_owned_folder(self.spark, folder)
                continue
            for name in map(_run_name, range(self.buckets)):
                if (commit, name) not in referenced_runs:
                    files.remove_owned_folder(self.spark, folder, only=name)

    def _or_next(self, version: int | None) -> int:
        return (
            next(_iter_commits(self.spark, self.path), [-1])[0] + 1
            if version is None
            else version
        )

    def _runs(self, before: int | None) -> Runs:
        for version, manifest in _iter_commits(self.spark, self.path):
            if manifest["buckets"] != self.buckets:
                raise ValueError(
                    f"The table at {self.path} has {manifest['buckets']} buckets"
                )
            if before is None or version < before:
                return {int(bucket): runs for bucket, runs in manifest["runs"].items()}
        return {}


def _run_name(bucket: int | str) -> str:
    return f"rows/{_BUCKET}={bucket}"


def _list_commit_folders(spark: SparkSession, path: str) -> list[str]:
    return (
        list(filter(_COMMIT_PATTERN.fullmatch, files.list_names(spark, path)))
        if files.exists(spark, path)
        else []
    )


def _iter_commits(spark: SparkSession, path: str) -> Iterator[tuple[int, dict]]:
    """Yield each version, newest first, with the manifest of its latest committed attempt."""
    last_version = None
    for name in reversed(_list_commit_folders(spark, path)):
        if int(name[:12]) != last_version and files.exists(
            spark, f"{path}/{name}/{_MARKER}"
        ):
            last_version = int(name[:12])
            yield last_version, json.loads(
                files.read_text(spark, f"{path}/{name}/{_DESCRIPTION}")
            )
