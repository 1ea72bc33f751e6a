"""Load bookkeeping as table transforms: checkpoints, run log, reconciliation.

The bookkeeping table has one row per entry: (rec_id, script_name, record),
rec_id in insertion order. Each function returns the table as it should be
afterwards (or an answer read from it); persisting a new version is the
runner's job, so a failed load never half-updates the state.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import between_inclusive

RECORDS_SCHEMA = "rec_id bigint, script_name string, record bigint"


def empty_records(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RECORDS_SCHEMA)


def _jobs_frame(spark: SparkSession, jobs: list[str]) -> DataFrame:
    names = list(dict.fromkeys(jobs))
    return spark.createDataFrame([(i, n) for i, n in enumerate(names)], "job_order int, script_name string")


def latest_records(records: DataFrame) -> DataFrame:
    """Per exact job name, the record of its row with the highest rec_id."""
    return records.groupBy("script_name").agg(F.max_by("record", "rec_id").alias("record"))


def checkpoint_lookup(records: DataFrame, jobs: list[str]) -> DataFrame:
    """(job_order, script_name, record) per listed job; record is null when
    the job has no row."""
    wanted = _jobs_frame(records.sparkSession, jobs)
    return wanted.join(latest_records(records), "script_name", "left")


def with_zero_checkpoints(records: DataFrame, missing: list[str]) -> DataFrame:
    """The table with a record-0 row for each of ``missing``, in that order."""
    if not missing:
        return records.select("rec_id", "script_name", "record")
    spark = records.sparkSession
    new = _jobs_frame(spark, missing)
    top = records.agg(F.coalesce(F.max("rec_id"), F.lit(0)).alias("_top"))
    added = new.crossJoin(top).select(
        (F.col("_top") + F.col("job_order") + 1).cast("bigint").alias("rec_id"),
        "script_name", F.lit(0).cast("bigint").alias("record"))
    return records.select("rec_id", "script_name", "record").unionByName(added)


def checkpoint_get_or_init(records: DataFrame, jobs: list[str]) -> tuple[DataFrame, DataFrame]:
    """Each listed job's checkpoint, and the table with a 0 row added for jobs that had none.

    Returns ``(answers, table_after)``. Names are compared exactly.
    """
    found = checkpoint_lookup(records, jobs)
    answers = found.select("script_name", F.coalesce("record", F.lit(0)).cast("bigint").alias("record"))
    missing = found.where(F.col("record").isNull()).select("job_order", "script_name")
    top = records.agg(F.coalesce(F.max("rec_id"), F.lit(0)).alias("_top"))
    added = (missing.crossJoin(top)
             .select((F.col("_top") + F.row_number().over(Window.orderBy("job_order"))).cast("bigint")
                     .alias("rec_id"), "script_name", F.lit(0).cast("bigint").alias("record")))
    return answers, records.select("rec_id", "script_name", "record").unionByName(added)


def checkpoint_advance(records: DataFrame, job: str, highest: int | None) -> DataFrame:
    """Set the job's checkpoint rows to ``highest``; unchanged when it is None.

    No row is created for a job that has none.
    """
    if highest is None:
        return records.select("rec_id", "script_name", "record")
    hit = F.col("script_name") == F.lit(job)
    return records.select(
        "rec_id", "script_name",
        F.when(hit, F.lit(highest).cast("bigint")).otherwise(F.col("record")).alias("record"))


def run_log_append(records: DataFrame, job: str, rows_loaded: int | DataFrame) -> DataFrame:
    """The table with one more row: (max rec_id + 1, job, rows loaded).

    ``rows_loaded`` may be a number or a one-row, one-column DataFrame.
    """
    top = records.agg((F.coalesce(F.max("rec_id"), F.lit(0)) + 1).cast("bigint").alias("rec_id"))
    if isinstance(rows_loaded, DataFrame):
        count = rows_loaded.select(F.col(rows_loaded.columns[0]).cast("bigint").alias("record"))
        entry = top.crossJoin(count)
    else:
        if rows_loaded < 0:
            raise ValueError("rows loaded must be at least 0")
        entry = top.withColumn("record", F.lit(rows_loaded).cast("bigint"))
    entry = entry.select("rec_id", F.lit(job).cast("string").alias("script_name"), "record")
    return records.select("rec_id", "script_name", "record").unionByName(entry)


def high_water_mark(df: DataFrame, column: str = "id") -> DataFrame:
    """One row: the greatest id, 0 when the table is empty."""
    return df.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint").alias("last_id"))


def high_water_mark_value(df: DataFrame, column: str = "id") -> int:
    return int(high_water_mark(df, column).first()[0])


def high_water_mark_by_source(df: DataFrame, source: str = "institution",
                              column: str = "id") -> DataFrame:
    """Per source value (null is one group): the greatest id and the distinct ids."""
    return df.groupBy(source).agg(F.max(column).alias("last_id"),
                                  F.count_distinct(column).alias("rows"))


def checkpoint_from_target(target: DataFrame) -> DataFrame:
    """Each department's restart point, read from the warehouse target itself."""
    return target.groupBy("department").agg(
        F.max("id").alias("last_id"),
        F.count_distinct("department_table_id").alias("loaded_sources"))


def target_high_water_mark(target: DataFrame, department: str) -> int | None:
    """The target's highest id among one department's rows, or None."""
    row = target.where(F.col("department") == F.lit(department)).agg(F.max("id")).first()
    return None if row is None or row[0] is None else int(row[0])


def reconcile_load(source: DataFrame, checkpoint: int, before: int, after: int,
                   key: str = "id") -> DataFrame:
    """Loss of a narrow load: distinct source ids minus ids accounted for.

    accounted = checkpoint + (after - before). Zero rows when the target was
    empty before the load, where the figure has no meaning.
    """
    accounted = F.lit(checkpoint + (after - before)).cast("bigint")
    return (source.agg(F.count_distinct(key).alias("source_rows"))
            .where(F.lit(before > 0))
            .select("source_rows", accounted.alias("accounted"),
                    (F.col("source_rows") - accounted).alias("loss")))


def load_backlog(source: DataFrame, start: datetime, end: datetime,
                 key: str = "id", time_column: str = "initiated") -> DataFrame:
    """Distinct source ids, those in [start, end], and those a load leaves behind."""
    ids = source.select(key, time_column).distinct()
    inside = between_inclusive(time_column, start, end)
    return (ids.agg(F.count(F.lit(1)).alias("source_rows"),
                    F.count_if(F.coalesce(inside, F.lit(False))).alias("loaded_rows"))
            .withColumn("remaining", F.col("source_rows") - F.col("loaded_rows")))


def non_null_counts(df: DataFrame) -> DataFrame:
    """Per column, the number of non-null values: one pass, then unpivot."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "non_null")
