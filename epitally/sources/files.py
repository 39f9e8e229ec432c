"""File system helpers for any location that Spark can read: local, HDFS or an object store."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


def join_path(location: str, *names: str) -> str:
    """Append the path components ``names`` to ``location``."""
    return "/".join([str(location).rstrip("/"), *names])


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, path = _resolve_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of a directory's entries, or nothing if it doesn't exist."""
    file_system, path = _resolve_path(spark, folder)
    if file_system.exists(path):
        for entry in file_system.listStatus(path):
            yield entry.getPath().getName()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    file_system, path = _resolve_path(spark, target)
    if file_system.exists(path):
        raise FileExistsError(target)
    file_system.mkdirs(path.getParent())
    if not file_system.rename(_resolve_path(spark, source)[1], path):
        raise OSError(f"can't move {source} to {target}")


def first_data_file(spark: SparkSession, location: str) -> str | None:
    """Return the name of the first data file found at a path or glob pattern, or None."""
    file_system, path = _resolve_path(spark, location)
    for match in file_system.globStatus(path) or []:
        file_iterator = file_system.listFiles(match.getPath(), True)
        while file_iterator.hasNext():
            name = file_iterator.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
    return None


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, as required by tools other than Spark."""
    file_system, path = _resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, location: str) -> str:
    """Create a directory and return its fully qualified URI. Fails if it already exists."""
    file_system, path = _resolve_path(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    file_system.mkdirs(path)
    return qualify_path(spark, location)


def make_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a directory that is deleted when the application exits. Fails if it already exists."""
    location = join_path(parent, name)
    file_system, path = _resolve_path(spark, make_folder(spark, location))
    file_system.deleteOnExit(path)
    return location


def write_note(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, path = _resolve_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small text file, or None if it doesn't exist."""
    file_system, path = _resolve_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
