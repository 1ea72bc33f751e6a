"""Answers from the statistics that Parquet files keep of their columns."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Parquet's newer reader answers a plain maximum from the files' footers.
FROM_FOOTERS = {"spark.sql.sources.useV1SourceList": "", "spark.sql.parquet.aggregatePushdown": "true"}


def _files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """All files under ``paths``, whatever folders they are partitioned into."""
    return spark.read.option("recursiveFileLookup", "true").parquet(*paths)


def footer_maximum(spark: SparkSession, paths: list[str], column: str) -> DataFrame:
    """One row with the column's maximum, ``highest``, found without reading the column."""
    # A session of its own, so that the caller's settings stay as they are.
    session = spark.newSession()
    for key, value in FROM_FOOTERS.items():
        session.conf.set(key, value)
    return _files(session, paths).agg(F.max(column).alias("highest"))


def highest_id(spark: SparkSession, paths: list[str], column: str = "id") -> int:
    """The greatest id in Parquet files, 0 when they hold none.

    Files without statistics for the column (empty ones, say) can't answer;
    then the column is read.
    """
    if not paths:
        return 0
    try:
        highest = footer_maximum(spark, paths, column).first()[0]
    except (PySparkException, Py4JJavaError):
        highest = _files(spark, paths).agg(F.max(column)).first()[0]
    return int(highest or 0)
