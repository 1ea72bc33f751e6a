"""Laws for jobs whose results are approximate or partly free, on the test tables."""

import datetime as dt

import pytest

from ledgerflow.operators.targets import WIDE
from ledgerflow.plans import audits, purchases, runs
from tests.oracle import duck


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_id_bucket_bounds_laws(spark, folder):
    rows = sorted(audits.id_bucket_bounds(spark, folder).collect(), key=lambda r: r.bucket)
    ids = [r[0] for r in duck(folder).execute("SELECT DISTINCT id FROM switch_txns ORDER BY 1").fetchall()]
    n, k = len(ids), 64
    assert [r.bucket for r in rows] == list(range(k))
    assert rows[0].lower == ids[0] and rows[-1].upper == ids[-1]
    assert sum(r.ids for r in rows) == n
    for a, b in zip(rows, rows[1:]):
        assert a.upper < b.lower
    for r in rows:
        assert abs(r.ids - n / k) <= 0.01 * n


def test_approx_customers_within_five_percent(spark, folder):
    got = {r.food_name: r.customers for r in purchases.approx_customers_per_food(spark, folder).collect()}
    exact = dict(duck(folder).execute(
        "SELECT food_name, count(DISTINCT customer_name) FROM purchase_lines "
        "WHERE food_name IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for food, n in exact.items():
        assert abs(got[food] - n) <= 0.05 * n


def test_wide_load_shape_and_window(spark, folder):
    df = runs.load_transactions_wide_run(spark, folder)
    assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in WIDE.fields]
    rows = df.collect()
    want = duck(folder).execute(
        "SELECT count(DISTINCT id) FROM switch_txns WHERE initiated BETWEEN "
        "TIMESTAMP '2024-01-01 12:00:00' AND TIMESTAMP '2024-01-31 12:00:00'").fetchall()[0][0]
    assert len(rows) == want
    assert len({r.department_table_id for r in rows}) == want
    assert all(r.account_curreny == r.currency and r.issuer_country == r.acquirer_country for r in rows)
    assert all(r.transaction_time.microsecond == 0 for r in rows)
    assert all(r.secondary_channel is None for r in rows)


def test_daily_run_logs_each_job(spark, folder):
    log = {r.script_name: (r.as_of, r.rows_loaded) for r in runs.daily_load_run(spark, folder).collect()}
    con = duck(folder)
    as_of = dt.datetime(2024, 1, 31, 12, 0, 0)
    holders = con.execute("SELECT count(*) FROM holders WHERE created BETWEEN "
                          "TIMESTAMP '2024-01-01 12:00:00' AND TIMESTAMP '2024-01-30 12:00:00'").fetchall()[0][0]
    tags = con.execute("SELECT count(*) FROM tags WHERE created BETWEEN "
                       "TIMESTAMP '2024-01-01 12:00:00' AND TIMESTAMP '2024-01-30 12:00:00'").fetchall()[0][0]
    assert log["holder"] == (as_of, holders) and log["tag"] == (as_of, tags)
    assert set(log) == {"bespoke", "holder", "tag"}
