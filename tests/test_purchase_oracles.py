"""Purchase reports against DuckDB statements over the test tables."""

import pytest

from ledgerflow.plans import purchases as plans
from tests.oracle import assert_same

CASES = [
    (plans.over_budget, plans.OVER_BUDGET_SQL),
    (plans.over_first_budget, plans.OVER_FIRST_BUDGET_SQL),
    (plans.distinct_foods, plans.DISTINCT_FOODS_SQL),
    (plans.distinct_days, plans.DISTINCT_DAYS_SQL),
    (plans.food_history, plans.FOOD_HISTORY_SQL),
    (plans.day_history, plans.DAY_HISTORY_SQL),
    (plans.food_history_text, plans.FOOD_HISTORY_TEXT_SQL),
    (plans.customer_purchase_rows, plans.CUSTOMER_PURCHASE_ROWS_SQL),
    (plans.customer_known, plans.CUSTOMER_KNOWN_SQL),
    (plans.customer_spend_summary, plans.CUSTOMER_SPEND_SUMMARY_SQL),
    (plans.purchase_segment_rows, plans.PURCHASE_SEGMENT_ROWS_SQL),
    (plans.budget_vs_price, plans.BUDGET_VS_PRICE_SQL),
    (plans.age_vs_items, plans.AGE_VS_ITEMS_SQL),
    (plans.customer_items_by_age, plans.CUSTOMER_ITEMS_BY_AGE_SQL),
    (plans.segment_counts, plans.SEGMENT_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_members_and_fruit(spark, odd):
    df = plans.purchase_segment_rows(spark, odd, include_all=False, members=True, fruit=True)
    assert_same(df, odd, plans.MEMBERS_AND_FRUIT_SQL)
