"""File system utilities for any storage Spark supports: local, HDFS or an object store."""

from collections.abc import Iterator
from contextlib import closing
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def locate_for_tasks(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Return a serializable PyArrow file system for use in tasks, and the path within it.

    Raises ``ValueError`` or ``OSError`` for storage that only Spark's own readers can open.
    """
    qualified_path = qualify_path(spark, path)
    if qualified_path.startswith("file:"):
        return fs.LocalFileSystem(), qualified_path.removeprefix("file:")
    return fs.FileSystem.from_uri(
        quote(qualified_path.replace("s3a://", "s3://", 1), safe="/:@")
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.isFile(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.isDirectory(hadoop_path)


def is_hidden(name: str) -> bool:
    """Return whether readers skip a file or folder with this name, such as ``_SUCCESS``."""
    return name.startswith(("_", "."))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, or a folder containing a non-hidden file."""
    return is_file(spark, path) or (
        is_folder(spark, path) and any(iter_data_files(spark, path))
    )


def names_in(spark: SparkSession, path: str, hidden: bool = True) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = locate(spark, path)
    entries = (
        file_system.listStatus(hadoop_path)
        if file_system.isDirectory(hadoop_path)
        else []
    )
    names = (entry.getPath().getName() for entry in entries)
    return [name for name in names if hidden or not is_hidden(name)]


def iter_data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the non-hidden files under ``path``, recursing into subfolders."""
    file_system, hadoop_path = locate(spark, path)
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        entry_path = entry.getPath().toString()
        if not is_hidden(entry_path.rpartition("/")[2]):
            yield from (
                [entry_path] if entry.isFile() else iter_data_files(spark, entry_path)
            )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = locate(spark, path)
    if not (
        file_system.isDirectory(hadoop_path.getParent())
        and file_system.exists(hadoop_path)
    ):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    write_text(spark, path, "")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    file_system, source_path = locate(spark, source)
    _, target_path = locate(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"{source} could not be moved to {target}")


def delete_created_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder that the caller created during this run."""
    file_system, hadoop_path = locate(spark, path)
    file_system.delete(hadoop_path, True)
