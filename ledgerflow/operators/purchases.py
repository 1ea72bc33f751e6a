"""Purchase analytics over a feed of purchase lines.

Customers are compared exactly as written (case and blanks matter); lines
without a customer are ignored; every line counts, repeated lines included.
Money is summed as decimal, so totals do not depend on partitioning.

The per-customer arrays (histories, sets) are results whose size is one
customer's history. Where a customer may be very hot, the work before the
final collect is spread: sets are de-duplicated on (customer, value) first,
which shuffles on both columns, and sums are pre-aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import member_flag, segment_predicate

TOTAL = "decimal(38,2)"


def named(lines: DataFrame) -> DataFrame:
    """Lines that carry a customer."""
    return lines.where(F.col("customer_name").isNotNull())


def for_customer(lines: DataFrame, customer: str | None) -> DataFrame:
    """All customers, or only the given one (exact match)."""
    lines = named(lines)
    if customer is not None:
        lines = lines.where(F.col("customer_name") == F.lit(customer))
    return lines


def spend(lines: DataFrame, price: str = "price") -> Column:
    """A price as money to sum: NaN (possible in float feeds) counts as
    missing, since Spark ranks NaN above every number."""
    c = F.col(price)
    if lines.schema[price].dataType.typeName() in ("double", "float"):
        return F.when(F.isnan(c), F.lit(None)).otherwise(c)
    return c


def first_budget_source(lines: DataFrame) -> Column:
    """The budget column, or 0 for a feed that states no budgets at all."""
    return F.col("budget") if "budget" in lines.columns else F.lit(0).cast("decimal(18,2)")


def total_spent(price: str | Column = "price") -> Column:
    """Exact sum of non-null prices; 0 when there are none."""
    return F.coalesce(F.sum(price), F.lit(0)).cast(TOTAL)


def distinct_values(lines: DataFrame, value: str, alias: str,
                    customer: str | None = None) -> DataFrame:
    """Per customer, the sorted distinct non-null values of one column.

    A customer whose values are all null gets an empty array.
    """
    pairs = for_customer(lines, customer).select("customer_name", value).distinct()
    return (pairs.groupBy("customer_name")
            .agg(F.array_sort(F.collect_list(value)).alias(alias)))


def distinct_foods(lines: DataFrame, customer: str | None = None) -> DataFrame:
    return distinct_values(lines, "food_name", "foods", customer)


def distinct_days(lines: DataFrame, customer: str | None = None) -> DataFrame:
    return distinct_values(lines, "day", "days", customer)


def history(lines: DataFrame, value: str, alias: str, customer: str | None = None,
            order: str = "line_no") -> DataFrame:
    """Per customer, the non-null values of one column in feed order, repeats kept."""
    pick = F.when(F.col(value).isNotNull(), F.struct(F.col(order).alias("o"), F.col(value).alias("v")))
    return (for_customer(lines, customer).groupBy("customer_name")
            .agg(F.array_sort(F.collect_list(pick)).alias("_h"))
            .select("customer_name", F.col("_h.v").alias(alias)))


def food_history(lines: DataFrame, customer: str | None = None) -> DataFrame:
    return history(lines, "food_name", "foods", customer)


def day_history(lines: DataFrame, customer: str | None = None) -> DataFrame:
    return history(lines, "day", "days", customer)


def food_history_text(lines: DataFrame, sep: str = ", ") -> DataFrame:
    """Per customer, the foods in feed order joined as one text ('' when none)."""
    return (food_history(lines)
            .select("customer_name", F.array_join("foods", sep).alias("foods_text")))


LINE_FIELDS = ["line_no", "food_name", "day", "budget", "price", "age", "is_member", "item_type"]


def customer_purchase_rows(lines: DataFrame) -> DataFrame:
    """Per customer, the whole lines in feed order, repeats and nulls kept."""
    return (named(lines).groupBy("customer_name")
            .agg(F.array_sort(F.collect_list(F.struct(*LINE_FIELDS))).alias("lines")))


def customer_known(lines: DataFrame, customer: str | None) -> DataFrame:
    """One row: does any line carry exactly this customer name.

    The search stops at the first match (``limit(1)`` before the count), and
    the equality filter reaches the Parquet scan.
    """
    spark = lines.sparkSession
    name = F.lit(customer).cast("string")
    if customer is None:
        return spark.range(1).select(name.alias("customer"), F.lit(False).alias("known"))
    hit = lines.where(F.col("customer_name") == name).limit(1)
    return hit.agg((F.count(F.lit(1)) > 0).alias("known")).select(name.alias("customer"), "known")


def over_budget(lines: DataFrame) -> DataFrame:
    """Customers whose total spend exceeds a budget they stated.

    One row per (customer, distinct non-null budget) with total > budget. The
    plan reads the feed once: a map-side combined sum per (customer, budget),
    then a window over each customer's budgets gives the total, so no join
    and no second scan is needed. The window holds one row per distinct
    budget amount of a customer, not per line, so a very frequent customer
    does not make a large window partition.
    """
    per_budget = (named(lines).groupBy("customer_name", "budget")
                  .agg(F.sum(spend(lines)).alias("_part")))
    totals = per_budget.withColumn(
        "total_spent",
        F.coalesce(F.sum("_part").over(Window.partitionBy("customer_name")), F.lit(0)).cast(TOTAL))
    return (totals.where(F.col("budget").isNotNull() & (F.col("total_spent") > F.col("budget")))
            .select("customer_name", "budget", "total_spent"))


def over_first_budget(lines: DataFrame, order: str = "line_no") -> DataFrame:
    """Customers whose total spend exceeds the budget on their first line.

    One aggregation: the sum and ``min_by(budget, line_no)`` both combine
    map-side. Customers whose first budget is null are left out; a feed
    with no budget column counts every first budget as 0.
    """
    agg = (named(lines).groupBy("customer_name")
           .agg(F.min_by(first_budget_source(lines), F.col(order)).alias("budget"),
                total_spent(spend(lines)).alias("total_spent")))
    return agg.where(F.col("budget").isNotNull() & (F.col("total_spent") > F.col("budget")))


def customer_spend_summary(lines: DataFrame, order: str = "line_no") -> DataFrame:
    """One profile row per customer."""
    agg = named(lines).groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("lines"),
        total_spent(spend(lines)).alias("total_spent"),
        F.count_distinct("food_name").alias("distinct_foods"),
        F.count_distinct("day").alias("distinct_days"),
        F.min_by("budget", order).alias("first_budget"),
        F.max("budget").alias("max_budget"),
    )
    return agg.withColumn("over_first_budget", F.col("total_spent") > F.col("first_budget"))


def segment(lines: DataFrame, include_all: bool = True, members: bool = False,
            fruit: bool = False) -> DataFrame:
    """The lines of a segment of members and fruit buyers, all columns."""
    return lines.where(segment_predicate(include_all, members, fruit))


def budget_vs_price(lines: DataFrame, **seg) -> DataFrame:
    """The (budget, price) point of each line in a segment."""
    return segment(lines, **seg).select("line_no", "budget", "price")


def age_vs_items(lines: DataFrame, **seg) -> DataFrame:
    """The (age, 1) point of each line in a segment."""
    return segment(lines, **seg).select("line_no", "age", F.lit(1).cast("int").alias("items"))


def customer_items_by_age(lines: DataFrame, **seg) -> DataFrame:
    """Real item counts per (customer, age) within a segment."""
    return (named(segment(lines, **seg)).groupBy("customer_name", "age")
            .agg(F.count(F.lit(1)).alias("items")))


def segment_counts(lines: DataFrame) -> DataFrame:
    """Lines and spend for each (membership, item type) combination."""
    return (lines.groupBy(member_flag("is_member").alias("member"), F.col("item_type"))
            .agg(F.count(F.lit(1)).alias("lines"), total_spent(spend(lines)).alias("total_price")))


def approx_customers_per_food(lines: DataFrame, log_registers: int = 14) -> DataFrame:
    """Estimated distinct customers per food (a HyperLogLog sketch of 2**log_registers registers).

    The sketch merges map-side, so a food bought by a very large number of
    customers costs a fixed-size register array, not a set of names.
    """
    return (lines.where(F.col("food_name").isNotNull())
            .groupBy("food_name")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_name", log_registers)),
                            F.lit(0)).cast("bigint").alias("customers")))
