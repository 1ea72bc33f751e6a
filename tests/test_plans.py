"""Physical plans: filters reach the scan, scans read only needed columns,
no Python in the plans, and no fact table funnels through one partition."""

import pytest

from ledgerflow.plans import audits, bookkeeping, loads, purchases


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


FACT_JOBS = [
    loads.load_transactions_narrow, loads.load_transactions_batched, loads.load_transactions_wide,
    loads.load_holders, loads.load_tags, loads.assign_surrogate_ids,
    purchases.over_budget, purchases.over_first_budget, purchases.customer_spend_summary,
    purchases.food_history, purchases.distinct_foods, purchases.segment_counts,
    audits.late_transactions, audits.transaction_page, audits.window_coverage_audit,
    audits.orphan_tags, audits.holder_phone_duplicates, bookkeeping.high_water_mark_by_source,
]


@pytest.mark.parametrize("job", FACT_JOBS, ids=[j.__name__ for j in FACT_JOBS])
def test_no_python_and_no_single_partition(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_window_filter_reaches_scan(spark, sf001):
    plan = plan_of(loads.load_holders(spark, sf001))
    assert "PushedFilters: [IsNotNull(created), GreaterThanOrEqual(created," in plan
    wide = plan_of(loads.load_transactions_wide(spark, sf001))
    assert "GreaterThanOrEqual(initiated," in wide and "LessThanOrEqual(initiated," in wide


def test_scans_prune_columns(spark, sf001):
    plan = plan_of(purchases.over_budget(spark, sf001))
    assert "ReadSchema: struct<customer_name:string,budget:decimal(18,2),price:decimal(18,2)>" in plan
    page = plan_of(audits.transaction_page(spark, sf001))
    assert "ReadSchema: struct<id:bigint,merchantid:string,initiated:timestamp_ntz,totalamount:decimal(18,2)>" in page
    assert "GreaterThanOrEqual(id," in page


def test_customer_lookup_is_pushed(spark, sf001):
    plan = plan_of(purchases.customer_known(spark, sf001, "Someone"))
    assert "EqualTo(customer_name,Someone)" in plan
