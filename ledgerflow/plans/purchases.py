"""Purchase reports over the ``purchase_lines`` table of a folder.

Each job takes (spark, folder) and returns a DataFrame. The SQL constants
beside them state the same results in DuckDB's dialect over a view per
table; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import purchases as ops
from ledgerflow.sources.tables import read_table


# Stands for the name on the feed's first line.
FIRST_CUSTOMER = object()


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchase_lines")


def distinct_foods(spark: SparkSession, folder: str, customer: str | None = None) -> DataFrame:
    """Per customer, the sorted distinct foods bought; ``customer`` limits it to one name."""
    return ops.distinct_foods(_lines(spark, folder), customer)


def distinct_days(spark: SparkSession, folder: str, customer: str | None = None) -> DataFrame:
    """Per customer, the sorted distinct shopping days."""
    return ops.distinct_days(_lines(spark, folder), customer)


def food_history(spark: SparkSession, folder: str, customer: str | None = None) -> DataFrame:
    """Per customer, the foods in feed (line_no) order, repeats kept."""
    return ops.food_history(_lines(spark, folder), customer)


def day_history(spark: SparkSession, folder: str, customer: str | None = None) -> DataFrame:
    """Per customer, the shopping days in feed order, repeats kept."""
    return ops.day_history(_lines(spark, folder), customer)


def food_history_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, the foods in feed order joined with ', '."""
    return ops.food_history_text(_lines(spark, folder))


def customer_purchase_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, the whole purchase lines in feed order."""
    return ops.customer_purchase_rows(_lines(spark, folder))


def customer_known(spark: SparkSession, folder: str, customer: str | None = FIRST_CUSTOMER) -> DataFrame:
    """Is a name in the feed; by default the name on the feed's first line is asked.

    A null name is never known.
    """
    lines = _lines(spark, folder)
    if customer is FIRST_CUSTOMER:
        first = lines.where("customer_name IS NOT NULL").orderBy("line_no").select("customer_name").first()
        customer = first[0] if first else None
    return ops.customer_known(lines, customer)


def over_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose total spend exceeds a budget they stated, one row per budget exceeded."""
    return ops.over_budget(_lines(spark, folder))


def over_first_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose total spend exceeds the budget on their first line."""
    return ops.over_first_budget(_lines(spark, folder))


def customer_spend_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per customer: lines, spend, distinct foods and days, first and highest budget."""
    return ops.customer_spend_summary(_lines(spark, folder))


def purchase_segment_rows(spark: SparkSession, folder: str, include_all: bool = True,
                          members: bool = False, fruit: bool = False) -> DataFrame:
    """The lines of a segment of members and fruit buyers, all columns."""
    return ops.segment(_lines(spark, folder), include_all=include_all, members=members, fruit=fruit)


def budget_vs_price(spark: SparkSession, folder: str, include_all: bool = True,
                    members: bool = False, fruit: bool = False) -> DataFrame:
    """The (budget, price) point of each line in a segment: scatter-plot data."""
    return ops.budget_vs_price(_lines(spark, folder), include_all=include_all,
                               members=members, fruit=fruit)


def age_vs_items(spark: SparkSession, folder: str, include_all: bool = True,
                 members: bool = False, fruit: bool = False) -> DataFrame:
    """The (age, 1) point of each line in a segment: scatter-plot data."""
    return ops.age_vs_items(_lines(spark, folder), include_all=include_all,
                            members=members, fruit=fruit)


def customer_items_by_age(spark: SparkSession, folder: str, include_all: bool = True,
                          members: bool = False, fruit: bool = False) -> DataFrame:
    """Item counts per (customer, age) within a segment."""
    return ops.customer_items_by_age(_lines(spark, folder), include_all=include_all,
                                     members=members, fruit=fruit)


def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and spend per (membership, item type): the size of every segment."""
    return ops.segment_counts(_lines(spark, folder))


def approx_customers_per_food(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per food, within about 1% relative error."""
    return ops.approx_customers_per_food(_lines(spark, folder))


# DuckDB statements of the same results, over a view named purchase_lines.

DISTINCT_FOODS_SQL = """
SELECT customer_name,
       list_sort(coalesce(list(DISTINCT food_name) FILTER (WHERE food_name IS NOT NULL), [])) AS foods
FROM purchase_lines WHERE customer_name IS NOT NULL GROUP BY customer_name
"""

DISTINCT_DAYS_SQL = """
SELECT customer_name,
       list_sort(coalesce(list(DISTINCT day) FILTER (WHERE day IS NOT NULL), [])) AS days
FROM purchase_lines WHERE customer_name IS NOT NULL GROUP BY customer_name
"""

FOOD_HISTORY_SQL = """
SELECT customer_name,
       coalesce(list(food_name ORDER BY line_no) FILTER (WHERE food_name IS NOT NULL), []) AS foods
FROM purchase_lines WHERE customer_name IS NOT NULL GROUP BY customer_name
"""

DAY_HISTORY_SQL = """
SELECT customer_name,
       coalesce(list(day ORDER BY line_no) FILTER (WHERE day IS NOT NULL), []) AS days
FROM purchase_lines WHERE customer_name IS NOT NULL GROUP BY customer_name
"""

FOOD_HISTORY_TEXT_SQL = """
SELECT customer_name,
       coalesce(string_agg(food_name, ', ' ORDER BY line_no), '') AS foods_text
FROM purchase_lines WHERE customer_name IS NOT NULL GROUP BY customer_name
"""

CUSTOMER_PURCHASE_ROWS_SQL = """
SELECT customer_name,
       list({'line_no': line_no, 'food_name': food_name, 'day': day, 'budget': budget,
             'price': price, 'age': age, 'is_member': is_member, 'item_type': item_type}
            ORDER BY line_no, food_name, day, budget, price, age, is_member, item_type) AS lines
FROM purchase_lines WHERE customer_name IS NOT NULL GROUP BY customer_name
"""

CUSTOMER_KNOWN_SQL = """
WITH asked AS (
  SELECT customer_name AS customer FROM purchase_lines
  WHERE customer_name IS NOT NULL ORDER BY line_no LIMIT 1)
SELECT customer, EXISTS (SELECT 1 FROM purchase_lines p WHERE p.customer_name = asked.customer) AS known
FROM asked
"""

OVER_BUDGET_SQL = """
WITH totals AS (
  SELECT customer_name, CAST(coalesce(sum(price), 0) AS DECIMAL(38,2)) AS total_spent
  FROM purchase_lines WHERE customer_name IS NOT NULL GROUP BY customer_name),
budgets AS (
  SELECT DISTINCT customer_name, budget FROM purchase_lines
  WHERE customer_name IS NOT NULL AND budget IS NOT NULL)
SELECT b.customer_name, b.budget, t.total_spent
FROM budgets b JOIN totals t USING (customer_name)
WHERE t.total_spent > b.budget
"""

OVER_FIRST_BUDGET_SQL = """
SELECT customer_name, budget, total_spent FROM (
  SELECT customer_name, arg_min_null(budget, line_no) AS budget,
         CAST(coalesce(sum(price), 0) AS DECIMAL(38,2)) AS total_spent
  FROM purchase_lines WHERE customer_name IS NOT NULL GROUP BY customer_name)
WHERE budget IS NOT NULL AND total_spent > budget
"""

CUSTOMER_SPEND_SUMMARY_SQL = """
SELECT customer_name, count(*) AS lines,
       CAST(coalesce(sum(price), 0) AS DECIMAL(38,2)) AS total_spent,
       count(DISTINCT food_name) AS distinct_foods, count(DISTINCT day) AS distinct_days,
       arg_min_null(budget, line_no) AS first_budget, max(budget) AS max_budget,
       CAST(coalesce(sum(price), 0) AS DECIMAL(38,2)) > arg_min_null(budget, line_no) AS over_first_budget
FROM purchase_lines WHERE customer_name IS NOT NULL GROUP BY customer_name
"""

PURCHASE_SEGMENT_ROWS_SQL = "SELECT * FROM purchase_lines"

BUDGET_VS_PRICE_SQL = "SELECT line_no, budget, price FROM purchase_lines"

AGE_VS_ITEMS_SQL = "SELECT line_no, age, CAST(1 AS INTEGER) AS items FROM purchase_lines"

MEMBER_SQL = """CASE WHEN lower(trim(is_member)) IN ('true', 'yes', '1') THEN true
            WHEN lower(trim(is_member)) IN ('false', 'no', '0', '') THEN false END"""

CUSTOMER_ITEMS_BY_AGE_SQL = """
SELECT customer_name, age, count(*) AS items FROM purchase_lines
WHERE customer_name IS NOT NULL GROUP BY customer_name, age
"""

SEGMENT_COUNTS_SQL = f"""
SELECT {MEMBER_SQL} AS member, item_type, count(*) AS lines,
       CAST(coalesce(sum(price), 0) AS DECIMAL(38,2)) AS total_price
FROM purchase_lines GROUP BY ALL
"""

MEMBERS_AND_FRUIT_SQL = f"""
SELECT * FROM purchase_lines
WHERE coalesce({MEMBER_SQL}, false) AND coalesce(item_type = 'fruit', false)
"""
