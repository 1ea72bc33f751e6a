"""Checks and reports on the switch's tables: duplicates, orphans, lateness,
window coverage, paging and id ranges."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import audits
from ledgerflow.operators.sequence import PositionIndex, id_ranges
from ledgerflow.sources.tables import read_table

FIRST_RUN = datetime(2024, 1, 2, 12, 0, 0)
LAST_RUN = datetime(2024, 1, 31, 12, 0, 0)


def duplicate_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids the staged extract holds more than once, with their copies."""
    return audits.duplicate_ids(read_table(spark, folder, "switch_txns").select("id"))


def orphan_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tags whose holder id is missing or matches no holder, before tags are loaded."""
    return audits.orphan_tags(read_table(spark, folder, "tags"), read_table(spark, folder, "holders"))


def holder_phone_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Phone numbers (in one normal form) registered to two or more holders."""
    return audits.holder_phone_duplicates(read_table(spark, folder, "holders"))


def late_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions that arrived more than a day behind newer ones, missing their daily window."""
    return audits.late_transactions(read_table(spark, folder, "switch_txns"))


def window_coverage_audit(spark: SparkSession, folder: str, first: datetime = FIRST_RUN,
                          last: datetime = LAST_RUN) -> DataFrame:
    """How many transactions a chain of daily windowed loads covers 0, 1 or more times."""
    return audits.window_coverage(read_table(spark, folder, "switch_txns"), first, last)


def load_run_sequence(spark: SparkSession, folder: str, first: datetime = FIRST_RUN,
                      last: datetime = LAST_RUN) -> DataFrame:
    """Replay of daily windowed transaction loads, each run deciding from earlier ones."""
    return audits.run_sequence(read_table(spark, folder, "switch_txns"), first, last)


def load_preview(spark: SparkSession, folder: str,
                 window_start: datetime = datetime(2024, 1, 1, 12, 0, 0),
                 window_end: datetime = datetime(2024, 1, 30, 12, 0, 0), n: int = 20) -> DataFrame:
    """The first ``n`` tags of a windowed load in (created, id) order."""
    tags = read_table(spark, folder, "tags")
    return audits.window_preview(tags, "created", window_start, window_end, n,
                                 columns=["id", "holderid", "created"])


def id_bucket_bounds(spark: SparkSession, folder: str, k: int = 64) -> DataFrame:
    """``k`` balanced, contiguous id ranges over the transactions, for parallel reads."""
    return id_ranges(read_table(spark, folder, "switch_txns").select("id"), "id", k)


def transaction_page(spark: SparkSession, folder: str, start: int = 0, end: int = 2000,
                     index: PositionIndex | None = None) -> DataFrame:
    """Transactions at positions [start, end) of the distinct id order.

    ``index``, a ``PositionIndex`` of the transactions by id, saves numbering
    them again for each page.
    """
    txns = read_table(spark, folder, "switch_txns").select("id", "initiated", "merchantid", "totalamount")
    page = (index or PositionIndex(txns, "id")).page(txns, start, end)
    return page.select(F.col("position").cast("bigint"), "id", "initiated", "merchantid", "totalamount")


DUPLICATE_TRANSACTION_IDS_SQL = """
SELECT id, count(*) AS copies FROM switch_txns GROUP BY id HAVING count(*) >= 2
"""

ORPHAN_TAGS_SQL = """
SELECT t.id, t.holderid,
       CASE WHEN t.holderid IS NULL THEN 'no holder id' ELSE 'unknown holder' END AS reason
FROM tags t
WHERE t.holderid IS NULL OR NOT EXISTS (SELECT 1 FROM holders h WHERE h.id = t.holderid)
"""

HOLDER_PHONE_DUPLICATES_SQL = """
WITH forms AS (
  SELECT regexp_replace(regexp_replace(phone, '[^0-9]', '', 'g'), '^234', '0') AS phone, id
  FROM holders WHERE phone IS NOT NULL)
SELECT phone, count(DISTINCT id) AS holders, list_sort(list(DISTINCT id)) AS holder_ids
FROM forms WHERE phone <> '' GROUP BY phone HAVING count(DISTINCT id) >= 2
"""

LATE_TRANSACTIONS_SQL = """
WITH ids AS (
  SELECT id, any_value(initiated) AS initiated, any_value(isoffline) AS isoffline
  FROM switch_txns WHERE initiated IS NOT NULL GROUP BY id),
prior AS (
  SELECT *, max(initiated) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS newest_before
  FROM ids)
SELECT id, initiated, isoffline,
       CAST(floor(epoch_us(newest_before - initiated) / 1000000) AS BIGINT) AS lateness_seconds
FROM prior
WHERE floor(epoch_us(newest_before - initiated) / 1000000) > 86400
"""

WINDOW_COVERAGE_AUDIT_SQL = """
WITH ids AS (SELECT id, any_value(initiated) AS initiated FROM switch_txns GROUP BY id),
runs AS (
  SELECT i, TIMESTAMP '2024-01-02 12:00:00' + i * INTERVAL 1 DAY AS as_of
  FROM range(0, 30) r(i)),
wins AS (
  SELECT i, CASE WHEN i = 0 THEN as_of - INTERVAL 30 DAY ELSE as_of - INTERVAL 1 DAY END AS s,
         as_of AS e FROM runs),
hits AS (
  SELECT ids.id, count(wins.i) AS times
  FROM ids LEFT JOIN wins ON ids.initiated BETWEEN wins.s AND wins.e GROUP BY ids.id)
SELECT CAST(times AS INTEGER) AS times_loaded, count(*) AS rows FROM hits GROUP BY times
"""

LOAD_RUN_SEQUENCE_SQL = """
WITH RECURSIVE ids AS (
  SELECT id, any_value(initiated) AS initiated FROM switch_txns GROUP BY id),
runs AS (
  SELECT i, TIMESTAMP '2024-01-02 12:00:00' + i * INTERVAL 1 DAY AS as_of FROM range(0, 30) r(i)),
counts AS (
  SELECT r.i, r.as_of,
    (SELECT count(*) FROM ids WHERE initiated BETWEEN r.as_of - INTERVAL 30 DAY AND r.as_of) AS back,
    (SELECT count(*) FROM ids WHERE initiated BETWEEN r.as_of - INTERVAL 1 DAY AND r.as_of) AS daily
  FROM runs r),
chain AS (
  SELECT i, as_of, back AS rows_loaded, back AS cumulative_rows,
         as_of - INTERVAL 30 DAY AS window_start
  FROM counts WHERE i = 0
  UNION ALL
  SELECT c.i, c.as_of,
         CASE WHEN chain.cumulative_rows = 0 THEN c.back ELSE c.daily END,
         chain.cumulative_rows + CASE WHEN chain.cumulative_rows = 0 THEN c.back ELSE c.daily END,
         CASE WHEN chain.cumulative_rows = 0 THEN c.as_of - INTERVAL 30 DAY
              ELSE c.as_of - INTERVAL 1 DAY END
  FROM chain JOIN counts c ON c.i = chain.i + 1)
SELECT as_of, window_start, as_of AS window_end, rows_loaded::BIGINT AS rows_loaded,
       cumulative_rows::BIGINT AS cumulative_rows
FROM chain
"""

LOAD_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created, id) AS INTEGER) AS position, id, holderid, created
FROM tags WHERE created BETWEEN TIMESTAMP '2024-01-01 12:00:00' AND TIMESTAMP '2024-01-30 12:00:00'
ORDER BY created, id LIMIT 20
"""

TRANSACTION_PAGE_SQL = """
WITH ids AS (
  SELECT id, any_value(initiated) AS initiated, any_value(merchantid) AS merchantid,
         any_value(totalamount) AS totalamount
  FROM switch_txns GROUP BY id)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY id) - 1 AS position, id, initiated, merchantid, totalamount
  FROM ids) WHERE position >= 0 AND position < 2000
"""
