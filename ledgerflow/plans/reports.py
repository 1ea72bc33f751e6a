"""Reports on people, merchants and payments, each over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import reports
from ledgerflow.operators.conform import conform
from ledgerflow.operators.targets import WIDE_SPEC
from ledgerflow.sources.schemas import SWITCH_TXNS
from ledgerflow.sources.tables import read_table


def resolve_holder_identities(spark: SparkSession, folder: str) -> DataFrame:
    """The person behind each account holder, by shared phones, emails and identity numbers."""
    return reports.holder_identities(read_table(spark, folder, "holders"))


def merchant_daily_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """What each merchant is owed per day: sales less reversals and fees."""
    return reports.merchant_settlement(read_table(spark, folder, "switch_txns"))


def holder_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per account holder: tags held, payments made, money moved and last activity."""
    holders, tags, txns = (read_table(spark, folder, name) for name in ("holders", "tags", "switch_txns"))
    return reports.holder_activity(holders, tags, txns)


def changed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Staged transactions that later extracts show in another state: what an insert-only load misses."""
    return reports.changed_rows(read_table(spark, folder, "switch_txns"), read_table(spark, folder, "switch_extracts"))


def reversal_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Reversals matched with the payments they reverse, with missing partners and differing amounts."""
    return reports.reversal_pairs(read_table(spark, folder, "switch_txns"))


def channel_processing_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long payments take to complete, per channel and day, from the wide warehouse shape."""
    wide = conform(read_table(spark, folder, "switch_txns"), WIDE_SPEC)
    return reports.processing_times(
        wide.select(WIDE_SPEC.mapping["id"], "channel", "transaction_time", "completed").distinct())


RESOLVE_HOLDER_IDENTITIES_SQL = r"""
WITH RECURSIVE marks AS (
  SELECT id, 'phone' AS kind, regexp_replace(regexp_replace(phone, '[^0-9]', '', 'g'), '^234', '0') AS value FROM holders
  UNION ALL SELECT id, 'email', lower(trim(email, ' ' || chr(9) || chr(10) || chr(13))) FROM holders
  UNION ALL SELECT id, 'bvn', bvn FROM holders
  UNION ALL SELECT id, 'nin', nin FROM holders),
links AS (
  SELECT DISTINCT a.id AS a, b.id AS b FROM marks a JOIN marks b USING (kind, value)
  WHERE trim(value, '0') <> ''),
reach AS (
  SELECT id AS a, id AS b FROM holders
  UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b)
SELECT a AS id, min(b) AS person_id, count(*) AS holders FROM reach GROUP BY a
"""

MERCHANT_DAILY_SETTLEMENT_SQL = """
WITH txns AS (SELECT DISTINCT * FROM switch_txns WHERE issuccessful AND merchantid IS NOT NULL),
sums AS (
  SELECT merchantid, CAST(initiated AS DATE) AS day,
         count(*) FILTER (isreversal IS NOT TRUE) AS sales,
         coalesce(sum(totalamount) FILTER (isreversal IS NOT TRUE), 0) AS sales_amount,
         count(*) FILTER (isreversal) AS reversals,
         coalesce(sum(totalamount) FILTER (isreversal), 0) AS reversed_amount,
         coalesce(sum(merchantfee) FILTER (isreversal IS NOT TRUE), 0) AS merchant_fees
  FROM txns GROUP BY ALL)
SELECT *, sales_amount - reversed_amount - merchant_fees AS net_amount FROM sums
"""

HOLDER_ACTIVITY_PROFILE_SQL = """
WITH txns AS (SELECT DISTINCT * FROM switch_txns)
SELECT id, (SELECT count(*) FROM tags t WHERE t.holderid = h.id) AS tags,
       (SELECT count(*) FROM tags t WHERE t.holderid = h.id AND t.isactive) AS active_tags,
       (SELECT count(*) FROM txns t WHERE t.holderid = h.id) AS transactions,
       (SELECT count(*) FROM txns t WHERE t.holderid = h.id AND t.issuccessful) AS successful,
       coalesce((SELECT sum(totalamount) FROM txns t WHERE t.holderid = h.id AND t.issuccessful), 0) AS total_amount,
       (SELECT max(initiated) FROM txns t WHERE t.holderid = h.id) AS last_transaction
FROM holders h
"""

_CHANGES = ", ".join(f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
                     for name in SWITCH_TXNS.names if name != "id")
CHANGED_TRANSACTIONS_SQL = f"""
WITH newest AS (
  SELECT * FROM switch_extracts QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivery_no DESC) = 1),
compared AS (
  SELECT DISTINCT o.id, n.delivery_no, list_filter([{_CHANGES}], lambda name: name IS NOT NULL) AS changed_columns
  FROM switch_txns o JOIN newest n ON o.id = n.id)
SELECT * FROM compared WHERE len(changed_columns) > 0
"""

REVERSAL_PAIRS_SQL = """
WITH txns AS (SELECT DISTINCT id, reversedtransactionid, reversaltransactionid, totalamount FROM switch_txns),
pairs AS (
  SELECT reversedtransactionid AS original_id, id AS reversal_id FROM txns WHERE reversedtransactionid IS NOT NULL
  UNION SELECT id, reversaltransactionid FROM txns WHERE reversaltransactionid IS NOT NULL)
SELECT original_id, reversal_id, coalesce(r.reversedtransactionid = original_id, false) AS named_by_reversal,
       coalesce(o.reversaltransactionid = reversal_id, false) AS named_by_original,
       o.id IS NOT NULL AS original_found, r.id IS NOT NULL AS reversal_found,
       o.totalamount - r.totalamount AS amount_difference
FROM pairs LEFT JOIN txns o ON o.id = original_id LEFT JOIN txns r ON r.id = reversal_id
"""

CHANNEL_PROCESSING_TIMES_SQL = """
WITH times AS (
  SELECT DISTINCT id, channel, CAST(initiated AS DATE) AS day,
         epoch(date_trunc('second', completed))::BIGINT - epoch(date_trunc('second', initiated))::BIGINT AS seconds
  FROM switch_txns)
SELECT channel, day, count(*) AS transactions, count(seconds) AS timed,
       quantile_disc(seconds, 0.5) AS median_seconds, quantile_disc(seconds, 0.95) AS p95_seconds,
       max(seconds) AS max_seconds
FROM times GROUP BY ALL
"""
