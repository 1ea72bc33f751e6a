"""Warehouse load jobs over a folder of source tables.

Each job returns the rows it appends. The defaults replay a run at
``AS_OF`` against an empty warehouse; the clock is always a parameter.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import loads
from ledgerflow.sources.tables import read_table

AS_OF = datetime(2024, 1, 31, 12, 0, 0)
# Windowed loads of holders and tags stop their backfill a day short of the clock.
LAG_DAYS = {"bespoke": 0, "holder": 1, "tag": 1}


def load_transactions_narrow(spark: SparkSession, folder: str, department: str = "bespoke",
                             last_id: int = 0) -> DataFrame:
    """Full narrow load: every distinct source id, numbered after ``last_id``."""
    return loads.narrow_rows(read_table(spark, folder, "switch_txns"), department, last_id)


def load_transactions_incremental(spark: SparkSession, folder: str, department: str = "bespoke",
                                  loaded: DataFrame | None = None, last_id: int = 0) -> DataFrame:
    """Narrow rows for source ids not yet in the target for the department.

    ``loaded`` holds the department_table_id values already loaded; by default
    the target is empty and the result equals the full load.
    """
    return loads.incremental_rows(read_table(spark, folder, "switch_txns"), loaded, department, last_id)


def load_transactions_batched(spark: SparkSession, folder: str, department: str = "bespoke",
                              last_id: int = 0, size: int = 5000) -> DataFrame:
    """The narrow numbering with each row's batch number."""
    return loads.batch_numbering(read_table(spark, folder, "switch_txns"), department, last_id, size)


def load_transactions_wide(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                           loaded: bool = False) -> DataFrame:
    """Wide transactions in the window chosen for ``as_of``."""
    start, end = loads.load_window(as_of, loaded, LAG_DAYS["bespoke"])
    return loads.wide_rows(read_table(spark, folder, "switch_txns"), start, end)


def load_holders(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                 loaded: bool = False) -> DataFrame:
    """Holders in the window chosen for ``as_of``, in the 58-column holder-and-tag shape."""
    start, end = loads.load_window(as_of, loaded, LAG_DAYS["holder"])
    return loads.holder_rows(read_table(spark, folder, "holders"), start, end)


def load_tags(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
              loaded: bool = False) -> DataFrame:
    """Tags in the window chosen for ``as_of``, in the 58-column shape, holderphone as phone."""
    start, end = loads.load_window(as_of, loaded, LAG_DAYS["tag"])
    return loads.tag_rows(read_table(spark, folder, "tags"), start, end)


def load_holdertags(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                    holders_loaded: bool = False, tags_loaded: bool = False) -> DataFrame:
    """Holders followed by tags for one ``as_of`` in one 58-column shape."""
    return loads.holdertag_rows(
        read_table(spark, folder, "holders"), read_table(spark, folder, "tags"),
        loads.load_window(as_of, holders_loaded, LAG_DAYS["holder"]),
        loads.load_window(as_of, tags_loaded, LAG_DAYS["tag"]))


def load_window_bounds(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                       loaded: bool | None = None, job: str = "bespoke") -> DataFrame:
    """The window the next windowed load of ``job`` uses (lag 0 for
    transactions, 1 for holders and tags).

    Unless ``loaded`` is given, the target is the job's own first windowed
    load of its table at ``as_of``; it holds the job's label as soon as one
    source row lies in the backfill window, and the check stops at that row.
    """
    if loaded is None:
        table, time_column = {"bespoke": ("switch_txns", "initiated"), "holder": ("holders", "created")}.get(
            job, ("tags", "created"))
        window = loads.load_window(as_of, False, LAG_DAYS[job])
        rows = loads.in_window(read_table(spark, folder, table), time_column, *window)
        loaded = bool(rows.select(time_column).take(1))
    return loads.window_frame(spark, *loads.load_window(as_of, loaded, LAG_DAYS[job]))


def resume_windowed_load(spark: SparkSession, folder: str,
                         window_start: datetime = datetime(2024, 1, 1, 12, 0, 0),
                         window_end: datetime = datetime(2024, 1, 30, 12, 0, 0),
                         written_ids: DataFrame | None = None) -> DataFrame:
    """Retry a failed holder load in its own window, skipping holders it wrote."""
    return loads.holder_rows(read_table(spark, folder, "holders"), window_start, window_end, written_ids)


def assign_surrogate_ids(spark: SparkSession, folder: str, after: int = 0) -> DataFrame:
    """Dense ids for holders after ``after``, in order of creation (nulls last), then id."""
    holders = read_table(spark, folder, "holders").select("id", "created")
    return loads.surrogate_ids(holders, after).select("id", F.col("surrogate_id").cast("bigint"))


# DuckDB statements of the same results, over a view per source table.

LOAD_TRANSACTIONS_NARROW_SQL = """
WITH src AS (
  SELECT DISTINCT id, institution, beneficiarybank, country, uan, currency, merchantid,
         terminalid, channel, transactiontype, issuccessful, rrn
  FROM switch_txns)
SELECT id AS department_table_id, institution AS issuer_institution_id,
       beneficiarybank AS issuer_institution_name, country AS issuer_country_code, uan AS pan,
       currency AS account_currency, merchantid AS merchant_id, terminalid AS terminal_id,
       channel, transactiontype AS transaction_type, issuccessful AS transaction_status, rrn,
       'bespoke' AS department, row_number() OVER (ORDER BY id) AS id,
       NULL::VARCHAR AS status_code, NULL::VARCHAR AS settlement_status,
       NULL::VARCHAR AS transaction_date, NULL::VARCHAR AS merchant_name,
       NULL::VARCHAR AS terminal_owner, NULL::VARCHAR AS charged_back_or_disputed,
       NULL::VARCHAR AS domestic_or_foreign, NULL::VARCHAR AS row_num,
       NULL::VARCHAR AS acquirer_institution_id, NULL::VARCHAR AS acquirer_institution_name,
       NULL::VARCHAR AS acquirer_country_code, NULL::VARCHAR AS channel_secondary
FROM src
"""

LOAD_TRANSACTIONS_BATCHED_SQL = """
SELECT id AS department_table_id, row_number() OVER (ORDER BY id) AS id,
       (row_number() OVER (ORDER BY id) - 1) // 5000 AS batch_no, 'bespoke' AS department
FROM (SELECT DISTINCT id FROM switch_txns)
"""

LOAD_WINDOW_BOUNDS_SQL = """
SELECT CASE WHEN loaded THEN TIMESTAMP '2024-01-30 12:00:00' ELSE TIMESTAMP '2024-01-01 12:00:00' END
         AS window_start,
       TIMESTAMP '2024-01-31 12:00:00' AS window_end
FROM (SELECT EXISTS (SELECT 1 FROM switch_txns WHERE initiated BETWEEN TIMESTAMP '2024-01-01 12:00:00'
                                                       AND TIMESTAMP '2024-01-31 12:00:00') AS loaded)
"""

_TAG_ONLY_NULLS = """NULL::BIGINT AS holderid, NULL::BOOLEAN AS isactive, NULL::BOOLEAN AS isprepaid,
       NULL::VARCHAR AS prepaidaccountid, NULL::BOOLEAN AS isdebit, NULL::VARCHAR AS bankaccount,
       NULL::VARCHAR AS pin, NULL::INTEGER AS pinstreak, NULL::VARCHAR AS status,
       NULL::VARCHAR AS branch, NULL::VARCHAR AS onlineprofile, NULL::VARCHAR AS offlineprofile,
       NULL::VARCHAR AS institution, NULL::VARCHAR AS agentid,
       NULL::DECIMAL(18,2) AS recurringsubscriptionfee, NULL::VARCHAR AS tagstatus,
       NULL::VARCHAR AS activationdate, NULL::VARCHAR AS lastpaymentdate,
       NULL::VARCHAR AS nextpaymentdate, NULL::VARCHAR AS subtype,
       NULL::VARCHAR AS subscriptiontransactionid, NULL::VARCHAR AS activationtransactionid,
       NULL::VARCHAR AS nickname, NULL::VARCHAR AS verificationaccesstime,
       NULL::VARCHAR AS verificationcomment, NULL::INTEGER AS selectcount,
       NULL::VARCHAR AS verifier, NULL::BOOLEAN AS isverified, NULL::VARCHAR AS agentcode,
       NULL::BOOLEAN AS pendforadditionalaccount, NULL::BOOLEAN AS isdefault,
       NULL::VARCHAR AS channel, NULL::BOOLEAN AS recomputed"""

LOAD_HOLDERS_SQL = f"""
SELECT phone, strftime(created, '%Y-%m-%d %H:%M:%S') AS created, ispremium, isverified1, email,
       firstname, lastname, middlename, address, city, state, nationality, sex, marriage,
       profession, occupation, bvn, strftime(birthday, '%Y-%m-%d') AS birthday,
       strftime(premiumactivated, '%Y-%m-%d %H:%M:%S') AS premiumactivated, accountid, isagent,
       isverified2, nin,
       {_TAG_ONLY_NULLS},
       'holder' AS department, 'holder' AS schema_type
FROM holders
WHERE created BETWEEN TIMESTAMP '2024-01-01 12:00:00' AND TIMESTAMP '2024-01-30 12:00:00'
"""

LOAD_TAGS_SQL = """
SELECT holderphone AS phone, strftime(created, '%Y-%m-%d %H:%M:%S') AS created, ispremium,
       isverified1, NULL::VARCHAR AS email, NULL::VARCHAR AS firstname, NULL::VARCHAR AS lastname,
       NULL::VARCHAR AS middlename, NULL::VARCHAR AS address, NULL::VARCHAR AS city,
       NULL::VARCHAR AS state, NULL::VARCHAR AS nationality, NULL::VARCHAR AS sex,
       NULL::VARCHAR AS marriage, NULL::VARCHAR AS profession, NULL::VARCHAR AS occupation,
       NULL::VARCHAR AS bvn, NULL::VARCHAR AS birthday, NULL::VARCHAR AS premiumactivated,
       NULL::VARCHAR AS accountid, NULL::BOOLEAN AS isagent, NULL::BOOLEAN AS isverified2,
       NULL::VARCHAR AS nin, holderid, isactive, isprepaid, prepaidaccountid, isdebit,
       bankaccount, pin, pinstreak, status, branch, onlineprofile, offlineprofile, institution,
       agentid, recurringsubscriptionfee, tagstatus,
       strftime(activationdate, '%Y-%m-%d %H:%M:%S') AS activationdate,
       strftime(lastpaymentdate, '%Y-%m-%d %H:%M:%S') AS lastpaymentdate,
       strftime(nextpaymentdate, '%Y-%m-%d %H:%M:%S') AS nextpaymentdate, subtype,
       subscriptiontransactionid, activationtransactionid, nickname,
       strftime(verificationaccesstime, '%Y-%m-%d %H:%M:%S') AS verificationaccesstime,
       verificationcomment, selectcount, verifier, isverified, agentcode,
       pendforadditionalaccount, isdefault, channel, recomputed,
       'tag' AS department, 'tag' AS schema_type
FROM tags
WHERE created BETWEEN TIMESTAMP '2024-01-01 12:00:00' AND TIMESTAMP '2024-01-30 12:00:00'
"""

LOAD_HOLDERTAGS_SQL = f"({LOAD_HOLDERS_SQL}) UNION ALL ({LOAD_TAGS_SQL})"

RESUME_WINDOWED_LOAD_SQL = LOAD_HOLDERS_SQL

ASSIGN_SURROGATE_IDS_SQL = """
SELECT id, row_number() OVER (ORDER BY created ASC NULLS LAST, id) AS surrogate_id FROM holders
"""

# Three missed nights leave two gaps, each between the windows of the runs around it.
LOAD_MISSED_WINDOWS_SQL = """
WITH runs AS (
  SELECT TIMESTAMP '2024-01-02 12:00:00' + i * INTERVAL 1 DAY AS as_of, i FROM range(0, 30) r(i)
  WHERE i + 2 NOT IN (10, 11, 20)),
wins AS (SELECT as_of - CASE WHEN i = 0 THEN INTERVAL 30 DAY ELSE INTERVAL 1 DAY END AS s, as_of AS e FROM runs),
gaps AS (
  SELECT max(e) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS window_start, s AS window_end FROM wins)
SELECT window_start, window_end,
       (SELECT count(DISTINCT id) FROM switch_txns WHERE initiated > window_start AND initiated < window_end) AS rows_loaded
FROM gaps WHERE window_end > window_start
"""
