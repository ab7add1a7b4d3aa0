"""Existence and removal of paths on any file system that Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _opened(spark: SparkSession, path: str):
    there = spark._jvm.org.apache.hadoop.fs.Path(path)
    return there.getFileSystem(spark._jsc.hadoopConfiguration()), there


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at `path`."""
    system, there = _opened(spark, path)
    return system.exists(there)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in `path`; none if there is no such path."""
    system, there = _opened(spark, path)
    if not system.exists(there):
        return []
    return sorted(found.getPath().getName() for found in system.listStatus(there) if found.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size in bytes and time of change of every data file under `path` (or of `path` itself)."""
    system, there = _opened(spark, path)
    files, out = system.listFiles(there, True), []
    while files.hasNext():
        found = files.next()
        if found.getLen() and not found.getPath().getName().startswith(("_", ".")):
            out.append((found.getPath().toString(), found.getLen(), found.getModificationTime()))
    return sorted(out)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made earlier in the same run."""
    system, there = _opened(spark, path)
    system.delete(there, True)
