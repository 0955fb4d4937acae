"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class DataFile(NamedTuple):
    """A Parquet file, with its size in bytes and its modification time in milliseconds."""

    path: str
    size: int
    modified: int


class TemporaryDir:
    """A newly created folder that is deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _get_fs_and_path(spark, path)
        if self._system.exists(self._location) or not self._system.mkdirs(
            self._location
        ):
            raise OSError(f"could not create {path} as a new folder")
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _list_status(spark: SparkSession, folder: str):
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def find_any_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of any Parquet file in `folder`, or None if it has none or does not exist."""
    paths = (status.getPath().toString() for status in _list_status(spark, folder))
    return next((path for path in paths if path.endswith(".parquet")), None)


def list_data_files(spark: SparkSession, folder: str) -> list[DataFile]:
    """List the Parquet files directly in `folder`; empty if it does not exist."""
    entries = (
        (status.getPath().toString(), status) for status in _list_status(spark, folder)
    )
    return [
        DataFile(path, status.getLen(), status.getModificationTime())
        for path, status in entries
        if path.endswith(".parquet")
    ]


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the files and subfolders in `folder`; empty if it does not exist."""
    return [status.getPath().getName() for status in _list_status(spark, folder)]


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, creating the target's parent folder if needed."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"could not move {source} to {target}")
