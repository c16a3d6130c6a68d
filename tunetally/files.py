"""Helpers for folders and small marker files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

# Folders created by this process. Only these may be deleted.
_own_folders: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes, or 0 if ``path`` is not a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else 0


def is_complete(spark: SparkSession, dataset: str) -> bool:
    """Return whether ``dataset`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{dataset}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the files and folders directly under ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        raise FileNotFoundError(f"{folder} is not a folder")
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_owned_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder under ``parent`` that this process owns and may delete."""
    path = f"{parent}/{label}-{uuid.uuid4().hex}"
    make_folder(spark, path)
    _own_folders.add(path)
    return path


def is_owned_folder(path: str) -> bool:
    """Return whether this process created ``path`` with :func:`make_owned_folder`."""
    return path in _own_folders


def remove_owned_folder(
    spark: SparkSession, path: str, only: str | None = None
) -> None:
    """Recursively delete a folder owned by this process, or just its subfolder ``only`` if given."""
    if not is_owned_folder(path):
        raise ValueError(f"{path} was not created by this process")
    fs, hadoop_path = _get_fs_and_path(
        spark, path if only is None else f"{path}/{only}"
    )
    fs.delete(hadoop_path, True)
    if only is None:
        _own_folders.discard(path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under ``parent``. Only that folder is deleted on application exit."""
    path = make_owned_folder(spark, parent, "temporary")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
