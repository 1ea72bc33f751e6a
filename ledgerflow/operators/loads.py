"""Rows that each warehouse load appends, built as one Spark plan per load.

Every builder returns the rows only; writing them and keeping the job's
state is the runner's business (``ledgerflow.plans.runs``).
"""

from __future__ import annotations

import dataclasses
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import between_inclusive, ts_literal
from ledgerflow.operators.conform import LoadSpec, conform
from ledgerflow.operators.sequence import dense_ids_by_key, dense_number
from ledgerflow.operators.targets import HOLDER_SPEC, NARROW_SPEC, TAG_SPEC, WIDE_SPEC
from ledgerflow.sources.saved import saved

BACKFILL_DAYS = 30
DAILY_DAYS = 1


def load_window(as_of: datetime, loaded: bool, lag_days: int = 0,
                backfill_days: int = BACKFILL_DAYS) -> tuple[datetime, datetime]:
    """The (start, end) a windowed load uses, both ends included.

    A label that was never loaded gets a backfill ``[as_of - 30 days,
    as_of - lag]``; afterwards each run takes the last day ``[as_of - 1 day,
    as_of]``. The clock is always an argument, never the wall clock.
    """
    if not loaded:
        return as_of - timedelta(days=backfill_days), as_of - timedelta(days=lag_days)
    return as_of - timedelta(days=DAILY_DAYS), as_of


def window_frame(spark, start: datetime, end: datetime) -> DataFrame:
    """The window as a one-row DataFrame (window_start, window_end)."""
    return spark.range(1).select(ts_literal(start).alias("window_start"),
                                 ts_literal(end).alias("window_end"))


def label_loaded(target: DataFrame, label: str, column: str = "department") -> bool:
    """Does the target hold any row with this label (exact match)?

    ``limit(1)`` lets Spark stop at the first hit; on a target partitioned by
    the label the filter prunes to one folder.
    """
    return bool(target.where(F.col(column) == F.lit(label)).limit(1).count())


def in_window(df: DataFrame, column: str, start: datetime, end: datetime,
              closed: str = "both") -> DataFrame:
    """Rows whose time lies in [start, end] (or [start, end) with
    ``closed="left"``); null times are out. The bounds are literals, so the
    filter reaches the Parquet scan."""
    return df.where(between_inclusive(column, start, end, closed))


def _with_department(spec: LoadSpec, department: str) -> LoadSpec:
    return dataclasses.replace(spec, constants={**spec.constants, "department": department})


def as_narrow(picked: DataFrame, department: str, number: Column) -> DataFrame:
    """Picked transactions in the 26-column narrow shape, with ``number`` as their id."""
    return conform(picked, _with_department(NARROW_SPEC, department), extra={"id": number})


def narrow_rows(source: DataFrame, department: str = "bespoke", last_id: int = 0) -> DataFrame:
    """The whole source in the 26-column narrow shape, numbered after ``last_id``.

    Copies of a source row load once. ``id`` is ``last_id`` plus the rank of
    the source id, computed over id ranges in parallel (see
    ``operators.sequence``), never on a single task.
    """
    picked = source.select(*NARROW_SPEC.source_columns)
    numbered = dense_ids_by_key(picked, NARROW_SPEC.key, after=last_id, name="_warehouse_id")
    return as_narrow(numbered, department, F.col("_warehouse_id"))


def not_loaded(source: DataFrame, loaded_keys: DataFrame, key: str = "id",
               loaded_key: str = "department_table_id") -> DataFrame:
    """Source rows whose key is not among the keys already loaded (anti-join)."""
    keys = loaded_keys.select(F.col(loaded_key).alias("_loaded_key"))
    return source.join(keys, F.col(key) == F.col("_loaded_key"), "left_anti")


def incremental_rows(source: DataFrame, loaded_keys: DataFrame | None,
                     department: str = "bespoke", last_id: int = 0) -> DataFrame:
    """Narrow rows only for source ids the target does not hold for the department.

    Running it, appending the result and running again yields nothing; after a
    partial append it yields exactly the missing ids.

    The numbering reads its input twice (a sample for the ranges, then the
    rows), so the new rows (the mapped columns only) are found by one
    anti-join and stored, instead of joining against the target each time.
    """
    if loaded_keys is not None:
        source = saved(not_loaded(source.select(*NARROW_SPEC.source_columns), loaded_keys), "new-transactions")
    return narrow_rows(source, department, last_id)


def batch_numbering(source: DataFrame, department: str = "bespoke", last_id: int = 0,
                    size: int = 5000) -> DataFrame:
    """Narrow numbering with the batch each row is written in.

    ``batch_no = (id - last_id - 1) div size``: every batch but the last holds
    exactly ``size`` rows and each source id is in exactly one batch.
    """
    if size <= 0:
        raise ValueError("batch size must be positive")
    rows = narrow_rows(source, department, last_id)
    return with_batches(rows, last_id, size).select(
        "department_table_id", "id", "batch_no", "department")


def with_batches(rows: DataFrame, last_id: int, size: int) -> DataFrame:
    return rows.withColumn(
        "batch_no", F.floor((F.col("id") - F.lit(last_id) - F.lit(1)) / F.lit(size)).cast("bigint"))


def wide_source(source: DataFrame, condition: Column) -> DataFrame:
    """The transactions to load, with the columns the wide target takes; copies of a row count once.

    A condition on raw timestamps with literal bounds is pushed into the scan.
    """
    return source.where(condition).select(*WIDE_SPEC.source_columns).distinct()


def as_wide(picked: DataFrame) -> DataFrame:
    """Picked transactions in the 86-column wide shape."""
    return conform(picked, WIDE_SPEC)


def wide_rows(source: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Transactions initiated in [start, end] in the 86-column wide shape."""
    return as_wide(wide_source(source, between_inclusive("initiated", start, end)))


def uncovered(windows: DataFrame) -> DataFrame:
    """The longest stretches between ``windows`` (window_start, window_end) that none covers.

    Their ends are covered times themselves. There is one window per load, so
    the table is small. Windows that touch or overlap leave no gap.
    """
    before = F.max("window_end").over(Window.orderBy("window_start", "window_end").rowsBetween(Window.unboundedPreceding, -1))
    return (windows.select(before.alias("covered_until"), "window_start").where("window_start > covered_until")
            .select(F.col("covered_until").alias("window_start"), F.col("window_start").alias("window_end")))


def holder_rows(holders: DataFrame, start: datetime, end: datetime,
                skip_ids: DataFrame | None = None) -> DataFrame:
    """Holders created in [start, end] in the 58-column holder-and-tag shape.

    ``skip_ids`` (a one-column DataFrame of holder ids) leaves out holders that
    a failed run already wrote.
    """
    picked = in_window(holders, "created", start, end)
    if skip_ids is not None:
        picked = not_loaded(picked, skip_ids, key="id", loaded_key=skip_ids.columns[0])
    return conform(picked, HOLDER_SPEC)


def tag_rows(tags: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Tags created in [start, end] in the 58-column shape, holderphone as phone."""
    return conform(in_window(tags, "created", start, end), TAG_SPEC)


def holdertag_rows(holders: DataFrame, tags: DataFrame,
                   holder_window: tuple[datetime, datetime],
                   tag_window: tuple[datetime, datetime]) -> DataFrame:
    """Holders followed by tags in one 58-column shape, told apart by schema_type."""
    return holder_rows(holders, *holder_window).unionByName(tag_rows(tags, *tag_window))


def surrogate_ids(holders: DataFrame, after: int = 0, name: str = "surrogate_id") -> DataFrame:
    """Dense ids after ``after`` in order of creation (nulls last), then id.

    Ranges are cut on both columns, so a creation time shared by very many
    holders (null, say) is split by id rather than landing on one task.
    """
    return dense_number(holders, [F.col("created").asc_nulls_last(), F.col("id").asc()], after, name)
