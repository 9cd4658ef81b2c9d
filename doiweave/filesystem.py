"""Hadoop FileSystem helpers for marker files and directories on any storage that Spark supports."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, lit


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves identically on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def path_in(spark: SparkSession, folder: str, name: Column | str) -> Column:
    """Return the fully qualified path of each file ``name`` in ``folder``."""
    return concat(lit(f"{qualify_path(spark, folder)}/"), name)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def get_mtime_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a file's modification time in epoch milliseconds and its size in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getModificationTime(), status.getLen()


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. It has no content, so it can never be partially written."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path).close()


def move_into(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file into a directory by renaming it, so that readers never see a partial file."""
    (fs, source), (_, target) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, f"{folder}/{path.rsplit('/', 1)[1]}")
    if not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
        raise OSError(f"{path} could not be moved into {folder}.")


def delete_directory(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only for scratch directories that the current run named and created."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names directly inside ``folder`` that match a glob pattern; empty if the directory does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]
