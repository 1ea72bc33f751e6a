"""Bookkeeping jobs: checkpoints, run log, high-water marks and reconciliation."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import bookkeeping as book
from ledgerflow.operators import loads
from ledgerflow.plans.loads import AS_OF
from ledgerflow.sources.statistics import highest_id
from ledgerflow.sources.tables import read_table, table_path


def _full_load_last_id(spark: SparkSession, folder: str) -> int | None:
    """The highest id a full narrow load into an empty target gives: ids run
    1..N over the N distinct source ids, so it is their count (None when the
    source is empty). Counting avoids running the numbering itself."""
    n = read_table(spark, folder, "switch_txns").agg(F.count_distinct("id")).first()[0]
    return int(n) if n else None


def checkpoint_get_or_init(spark: SparkSession, folder: str,
                           jobs: list[str] | None = None) -> DataFrame:
    """Each listed job's checkpoint from the bookkeeping table, 0 when it has none."""
    answers, _ = book.checkpoint_get_or_init(read_table(spark, folder, "process_records"),
                                             ["bespoke"] if jobs is None else jobs)
    return answers


def checkpoint_advance(spark: SparkSession, folder: str, job: str = "bespoke",
                       highest: int | None = None) -> DataFrame:
    """The bookkeeping table after a successful narrow load of ``job``.

    By default the highest id is read from the load itself: the narrow rows of
    the source, labelled with the job name, are the target.
    """
    if highest is None:
        highest = _full_load_last_id(spark, folder)
    return book.checkpoint_advance(read_table(spark, folder, "process_records"), job, highest)


def checkpoint_from_target(spark: SparkSession, folder: str, department: str = "bespoke") -> DataFrame:
    """Each department's restart point (highest id, loaded sources) read from a narrow target."""
    target = loads.narrow_rows(read_table(spark, folder, "switch_txns"), department, 0)
    return book.checkpoint_from_target(target)


def reconcile_load(spark: SparkSession, folder: str, checkpoint: int | None = None,
                   before: int | None = None, after: int | None = None) -> DataFrame:
    """The loss figure of a narrow load.

    By default it is the second of two full loads into one target: the first
    left the checkpoint and the highest id at N, the second numbers N+1..2N.
    """
    source = read_table(spark, folder, "switch_txns")
    if checkpoint is None or before is None or after is None:
        n = _full_load_last_id(spark, folder) or 0
        checkpoint, before, after = n, n, 2 * n
    return book.reconcile_load(source, checkpoint, before, after)


def load_backlog(spark: SparkSession, folder: str, window_start: datetime | None = None,
                 window_end: datetime | None = None) -> DataFrame:
    """Source transactions a windowed load leaves behind; by default the
    first (backfill) window at ``AS_OF``."""
    start = window_start or AS_OF - timedelta(days=30)
    end = window_end or AS_OF
    return book.load_backlog(read_table(spark, folder, "switch_txns"), start, end)


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The highest transaction id, or 0 for an empty table, from the files' statistics."""
    highest = highest_id(spark, [table_path(folder, "switch_txns")])
    return spark.range(1).select(F.lit(highest).cast("bigint").alias("last_id"))


def high_water_mark_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """The highest id and the distinct ids per issuing institution."""
    return book.high_water_mark_by_source(read_table(spark, folder, "switch_txns"))


def load_column_profile(spark: SparkSession, folder: str,
                        window_start: datetime = datetime(2024, 1, 1, 12, 0, 0),
                        window_end: datetime = datetime(2024, 1, 30, 12, 0, 0)) -> DataFrame:
    """Non-null counts per column of the holders a windowed load selects."""
    holders = loads.in_window(read_table(spark, folder, "holders"), "created", window_start, window_end)
    return book.non_null_counts(holders)


CHECKPOINT_GET_OR_INIT_SQL = """
WITH wanted(script_name) AS (VALUES ('bespoke'))
SELECT w.script_name,
       coalesce((SELECT arg_max(record, rec_id) FROM process_records p
                 WHERE p.script_name = w.script_name), 0)::BIGINT AS record
FROM wanted w
"""

HIGH_WATER_MARK_SQL = "SELECT coalesce(max(id), 0)::BIGINT AS last_id FROM switch_txns"

HIGH_WATER_MARK_BY_SOURCE_SQL = """
SELECT institution, max(id) AS last_id, count(DISTINCT id) AS rows
FROM switch_txns GROUP BY institution
"""

CHECKPOINT_FROM_TARGET_SQL = """
SELECT 'bespoke' AS department, count(DISTINCT id) AS last_id, count(DISTINCT id) AS loaded_sources
FROM switch_txns HAVING count(*) > 0
"""

CHECKPOINT_ADVANCE_SQL = """
SELECT rec_id, script_name,
       CASE WHEN script_name = 'bespoke' THEN (SELECT count(DISTINCT id) FROM switch_txns)
            ELSE record END::BIGINT AS record
FROM process_records
"""

LOAD_BACKLOG_SQL = """
WITH ids AS (SELECT id, any_value(initiated) AS initiated FROM switch_txns GROUP BY id)
SELECT count(*) AS source_rows,
       count(*) FILTER (WHERE initiated BETWEEN TIMESTAMP '2024-01-01 12:00:00'
                                            AND TIMESTAMP '2024-01-31 12:00:00') AS loaded_rows,
       count(*) - count(*) FILTER (WHERE initiated BETWEEN TIMESTAMP '2024-01-01 12:00:00'
                                                       AND TIMESTAMP '2024-01-31 12:00:00') AS remaining
FROM ids
"""

LOAD_COLUMN_PROFILE_SQL = """
UNPIVOT (SELECT count(id) AS id, count(phone) AS phone, count(email) AS email,
                count(firstname) AS firstname, count(lastname) AS lastname,
                count(middlename) AS middlename, count(address) AS address, count(city) AS city,
                count(state) AS state, count(nationality) AS nationality, count(sex) AS sex,
                count(marriage) AS marriage, count(profession) AS profession,
                count(occupation) AS occupation, count(bvn) AS bvn, count(birthday) AS birthday,
                count(ispremium) AS ispremium, count(premiumactivated) AS premiumactivated,
                count(accountid) AS accountid, count(created) AS created, count(isagent) AS isagent,
                count(isverified2) AS isverified2, count(isverified1) AS isverified1, count(nin) AS nin
         FROM holders
         WHERE created BETWEEN TIMESTAMP '2024-01-01 12:00:00' AND TIMESTAMP '2024-01-30 12:00:00')
ON COLUMNS(*) INTO NAME column_name VALUE non_null
"""

RUN_LOG_APPEND_SQL = """
SELECT rec_id, script_name, record FROM process_records
UNION ALL
SELECT (SELECT coalesce(max(rec_id), 0) + 1 FROM process_records), 'bespoke',
       (SELECT count(DISTINCT id) FROM switch_txns
        WHERE initiated BETWEEN TIMESTAMP '2024-01-01 12:00:00' AND TIMESTAMP '2024-01-31 12:00:00')
"""

RECONCILE_LOAD_SQL = """
SELECT count(DISTINCT id) AS source_rows, 2 * count(DISTINCT id) AS accounted,
       -count(DISTINCT id) AS loss
FROM switch_txns HAVING count(*) > 0
"""
