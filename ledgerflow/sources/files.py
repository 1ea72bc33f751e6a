"""File-system questions answered through Spark's Hadoop configuration, so
they work the same on local disks, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    """(file system, Hadoop Path) for ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (none when it is missing)."""
    fs, hpath = hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of everything directly under ``path`` (none when it is missing)."""
    fs, hpath = hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path``; fails if it already exists."""
    fs, hpath = hadoop_fs(spark, path)
    fs.create(hpath, False).close()
