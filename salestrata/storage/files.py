"""Helpers for listing folders and handling small files on any Hadoop-compatible file system."""

import posixpath
import uuid

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, target = _locate(spark, path)
    return file_system.makeQualified(target).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at the path."""
    file_system, target = _locate(spark, path)
    return file_system.exists(target)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether the path is an existing file."""
    file_system, target = _locate(spark, path)
    return file_system.exists(target) and file_system.getFileStatus(target).isFile()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they don't exist."""
    file_system, target = _locate(spark, path)
    if not file_system.mkdirs(target):
        raise OSError(f"could not create {path}")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, failing if the destination exists."""
    file_system, source = _locate(spark, path)
    _, target = _locate(spark, new_path)
    if file_system.exists(target) or not file_system.rename(source, target):
        if file_system.exists(target):
            raise FileExistsError(f"{new_path} exists already")
        raise OSError(f"could not rename {path} to {new_path}")


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Check whether any path matches the glob pattern."""
    file_system, target = _locate(spark, pattern)
    return bool(file_system.globStatus(target))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match the glob pattern."""
    file_system, target = _locate(spark, pattern)
    if not (statuses := file_system.globStatus(target)):
        return []
    # Concatenate in the JVM, since fetching paths one by one over Py4J takes a millisecond each.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return sorted(
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, target = _locate(spark, path)
    if not file_system.exists(target):
        raise FileNotFoundError(f"there is no file {path}")
    stream = file_system.open(target)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file, failing if it already exists."""
    create_file_atomically(spark, path, text.encode())


def create_file_atomically(spark: SparkSession, path: str, contents: bytes) -> None:
    """Atomically create a small file, failing if it already exists."""
    temp_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
    file_system, target = _locate(spark, temp_path)
    stream = file_system.create(target, False)
    try:
        stream.write(contents)
    finally:
        stream.close()
    rename(spark, temp_path, path)
