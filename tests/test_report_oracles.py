"""Reports on people, merchants and payments against DuckDB statements and small cases."""

import pytest

from ledgerflow.operators.reports import holder_identities, processing_times
from ledgerflow.plans import reports
from tests.oracle import assert_same

CASES = [
    (reports.resolve_holder_identities, reports.RESOLVE_HOLDER_IDENTITIES_SQL),
    (reports.merchant_daily_settlement, reports.MERCHANT_DAILY_SETTLEMENT_SQL),
    (reports.holder_activity_profile, reports.HOLDER_ACTIVITY_PROFILE_SQL),
    (reports.changed_transactions, reports.CHANGED_TRANSACTIONS_SQL),
    (reports.reversal_pairs, reports.REVERSAL_PAIRS_SQL),
    (reports.channel_processing_times, reports.CHANNEL_PROCESSING_TIMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_people_are_linked_through_chains(spark):
    # Made-up holders: 1-2 share a phone, 2-3 an email; zeros and blanks link nobody,
    # and a bvn never matches a nin.
    rows = [(1, "+234 80", "a@x", "000", None), (2, "080", " B@x\n", "000", "7"), (3, None, "b@X", "", "8"),
            (4, "0", "\t", "7", None), (5, "234", "", None, "0")]
    holders = spark.createDataFrame(rows, "id long, phone string, email string, bvn string, nin string")
    got = {tuple(row) for row in holder_identities(holders).collect()}
    assert got == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)}


def test_long_chain_is_one_person(spark):
    # Made-up holders, each sharing its phone with the one before and its email with the one after.
    holders = spark.range(1, 301).selectExpr(
        "id", "concat('9', id div 2) AS phone", "concat((id + 1) div 2, '@x') AS email",
        "CAST(null AS string) AS bvn", "CAST(null AS string) AS nin")
    assert {tuple(row)[1:] for row in holder_identities(holders).collect()} == {(1, 300)}


def test_unreadable_completion_time_fails(spark):
    rows = spark.sql("SELECT 'web' AS channel, TIMESTAMP_NTZ '2024-01-01 00:00:00' AS transaction_time, 'soon' AS completed")
    with pytest.raises(Exception, match="CANNOT_PARSE_TIMESTAMP"):
        processing_times(rows).collect()
