"""Purchase reports on small feeds built here, worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerflow.operators import purchases as ops

SCHEMA = ("line_no bigint, customer_name string, food_name string, day date, "
          "budget decimal(18,2), price decimal(18,2), age int, is_member string, item_type string")


def feed(spark, rows):
    """A purchase feed from rows made up for the test."""
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture()
def sample(spark):
    # Six made-up lines: three customers, text membership flags as a CSV would carry them.
    d = dt.date
    return feed(spark, [
        (1, "Alice", "Apple", d(2023, 1, 1), D(100), D(120), 30, "True", "fruit"),
        (2, "Bob", "Banana", d(2023, 1, 1), D(150), D(10), 25, "False", "fruit"),
        (3, "Alice", "Banana", d(2023, 1, 2), D(100), D(105), 30, "True", "fruit"),
        (4, "Charlie", "Carrot", d(2023, 1, 2), D(180), D(29), 40, "True", "vegetable"),
        (5, "Bob", "Apple", d(2023, 1, 3), D(150), D(10), 25, "False", "fruit"),
        (6, "Charlie", "Apple", d(2023, 1, 3), D(180), D(0), 40, "True", "fruit"),
    ])


def as_dict(df, value):
    return {r.customer_name: r[value] for r in df.collect()}


def test_food_and_day_history(sample):
    assert as_dict(ops.food_history(sample), "foods")["Alice"] == ["Apple", "Banana"]
    assert as_dict(ops.day_history(sample), "days")["Bob"] == [dt.date(2023, 1, 1), dt.date(2023, 1, 3)]


def test_over_first_budget_is_alice_only(sample):
    rows = ops.over_first_budget(sample).collect()
    assert [(r.customer_name, r.budget, r.total_spent) for r in rows] == [("Alice", D(100), D(225))]


def test_segments(sample):
    assert ops.segment(sample).count() == 6
    assert ops.segment(sample, include_all=False, fruit=True).count() == 5
    # "False" is text: parsed, it is not a member, so members keep 4 lines, not 6.
    assert ops.segment(sample, include_all=False, members=True).count() == 4
    assert ops.segment(sample, include_all=False, members=True, fruit=True).count() == 3
    assert ops.segment(sample, include_all=False).count() == 6


def test_unknown_customer_gives_no_rows(sample):
    assert ops.distinct_foods(sample, "David").count() == 0
    assert ops.food_history(sample, "alice").count() == 0
    assert ops.customer_known(sample, "Alice").first().known is True
    assert ops.customer_known(sample, "alice").first().known is False
    assert ops.customer_known(sample, None).first().known is False


def test_over_budget_edges(spark):
    d = dt.date(2024, 1, 1)
    lines = feed(spark, [
        (1, "Eve", "Kiwi", d, D(10), D(10), 20, "yes", "fruit"),        # spend equals budget: not over
        (2, "Fay", "Kiwi", d, D(5), D(4), 20, "no", "fruit"),
        (3, "Fay", "Fig", d, D(20), D(3), 20, "no", "fruit"),           # two budgets, one exceeded
        (4, None, "Fig", d, D(1), D(50), 20, "no", "fruit"),            # no customer: ignored
        (5, "Gus", "Fig", d, D(1), None, 20, "", "fruit"),              # all-null spend is 0
        (6, "gus", "Fig", d, D(1), D(2), 20, "", "fruit"),              # other case, other customer
        (7, "Hal", "Fig", d, None, D(9), 20, "", "fruit"),              # null budget never exceeded
        (8, "Ivy", "Fig", d, D(5), D(-3), 20, "", "fruit"),             # refund lowers spend
        (9, "Ivy", "Fig", d, D(5), D(9), 20, "", "fruit"),
    ])
    got = sorted((r.customer_name, r.budget, r.total_spent) for r in ops.over_budget(lines).collect())
    assert got == [("Fay", D(5), D(7)), ("Ivy", D(5), D(6)), ("gus", D(1), D(2))]
    first = sorted((r.customer_name, r.total_spent) for r in ops.over_first_budget(lines).collect())
    assert first == [("Fay", D(7)), ("Ivy", D(6)), ("gus", D(2))]


def test_histories_keep_repeats_and_order(spark):
    d = dt.date
    lines = feed(spark, [
        (3, "Al", "Pear", d(2024, 1, 3), D(1), D(1), 1, "1", "fruit"),
        (1, "Al", "Plum", d(2024, 1, 1), D(1), D(1), 1, "1", "fruit"),
        (3, "Al", "Pear", d(2024, 1, 3), D(1), D(1), 1, "1", "fruit"),  # a repeated line
        (2, "Al", None, None, D(1), D(1), 1, "1", "fruit"),
        (4, "Bo", None, None, D(1), D(1), 1, "1", "fruit"),
    ]).repartition(3)
    foods = as_dict(ops.food_history(lines), "foods")
    assert foods == {"Al": ["Plum", "Pear", "Pear"], "Bo": []}
    assert as_dict(ops.food_history_text(lines), "foods_text") == {"Al": "Plum, Pear, Pear", "Bo": ""}
    assert as_dict(ops.distinct_foods(lines), "foods") == {"Al": ["Pear", "Plum"], "Bo": []}
    rows = as_dict(ops.customer_purchase_rows(lines), "lines")
    assert [r.line_no for r in rows["Al"]] == [1, 2, 3, 3]


def test_membership_text_forms(spark):
    d = dt.date(2024, 1, 1)
    forms = ["True", "true", "yes", "yes ", "1", "False", "false", "no", "0", "", None, "maybe"]
    lines = feed(spark, [(i, "C", "F", d, D(1), D(1), 1, f, "fruit") for i, f in enumerate(forms)])
    counts = {r.member: r.lines for r in ops.segment_counts(lines).collect()}
    assert counts == {True: 5, False: 5, None: 2}
    assert ops.segment(lines, include_all=False, members=True).count() == 5


def test_items_by_age_counts_lines(spark):
    d = dt.date(2024, 1, 1)
    lines = feed(spark, [
        (1, "A", "F", d, D(1), D(1), 30, "1", "fruit"),
        (2, "A", "F", d, D(1), D(1), 30, "1", "fruit"),
        (3, "A", "F", d, D(1), D(1), None, "1", "fruit"),
        (4, "B", "F", d, D(1), D(1), 30, "0", "grain"),
    ])
    got = sorted(((r.customer_name, r.age, r.items) for r in ops.customer_items_by_age(lines).collect()),
                 key=repr)
    assert got == sorted([("A", 30, 2), ("A", None, 1), ("B", 30, 1)], key=repr)
    pts = ops.age_vs_items(lines, include_all=False, fruit=True).collect()
    assert sorted(r.line_no for r in pts) == [1, 2, 3] and {r.items for r in pts} == {1}


def test_approx_customers_within_five_percent(spark):
    rows = [(i, f"cust{i % 3000}", "Apple" if i % 2 else "Kale", dt.date(2024, 1, 1), D(1), D(1), 1, "1", "fruit")
            for i in range(12_000)]
    got = {r.food_name: r.customers for r in ops.approx_customers_per_food(feed(spark, rows)).collect()}
    assert abs(got["Apple"] - 1500) <= 75 and abs(got["Kale"] - 1500) <= 75


def test_budget_csv_end_to_end(spark, scratch):
    import os

    from pyspark.sql import functions as F

    from ledgerflow.operators.conform import rename_by_map
    from ledgerflow.sources.csv import read_csv_typed

    # Made-up feed in the shape of a small budget export: a blank in a header
    # name, weekday names for days, CRLF line ends.
    text = ("customer name,food,day,budget,spending\r\n"
            "Alice,apple,Monday,10,4\r\nAlice,banana,Tuesday,10,5\r\nAlice,carrot,Monday,10,3\r\n"
            "Bob,pear,Monday,15,7\r\nBob,plum,Tuesday,15,7\r\nBob,pear,Wednesday,15,7\r\n"
            "Charlie,kale,Friday,20,30\r\nDora,fig,Friday,50,5\r\n")
    path = os.path.join(scratch, "budget.csv")
    with open(path, "w", newline="") as fh:
        fh.write(text)
    raw = read_csv_typed(spark, path)
    lines = (rename_by_map(raw, {"customer name": "customer_name", "food": "food_name", "spending": "price"})
             .withColumn("line_no", F.monotonically_increasing_id())
             .withColumn("budget", F.col("budget").cast("decimal(18,2)"))
             .withColumn("price", F.col("price").cast("decimal(18,2)")))
    foods = {r.customer_name: r.foods for r in ops.distinct_foods(lines, "Alice").collect()}
    assert foods == {"Alice": ["apple", "banana", "carrot"]}
    days = {r.customer_name: r.days for r in ops.distinct_days(lines, "Bob").collect()}
    assert days == {"Bob": ["Monday", "Tuesday", "Wednesday"]}
    over = sorted((r.customer_name, int(r.total_spent), int(r.budget)) for r in ops.over_budget(lines).collect())
    assert over == [("Alice", 12, 10), ("Bob", 21, 15), ("Charlie", 30, 20)]
    assert ops.distinct_foods(lines, "David").count() == 0


def test_no_budget_column_and_nan_spend(spark):
    rows = [(1, "Ann", 3.0), (2, "Ann", float("nan")), (3, "Ben", float("nan")), (4, "Cy", 0.0)]
    lines = spark.createDataFrame(rows, "line_no bigint, customer_name string, price double")
    got = sorted((r.customer_name, r.budget, r.total_spent) for r in ops.over_first_budget(lines).collect())
    # No budget column: every first budget is 0; NaN spend is missing, not "over".
    assert got == [("Ann", D(0), D(3))]


@pytest.mark.parametrize("include_all", [True, False])
@pytest.mark.parametrize("members", [True, False])
@pytest.mark.parametrize("fruit", [True, False])
def test_all_segment_flag_combinations(spark, include_all, members, fruit):
    d = dt.date(2024, 1, 1)
    flags = ["True", "False", "no", "yes ", "", None, "1", "0"]
    types = ["fruit", "vegetable", "Fruit", "fruit ", None, "fruit", "grain", "fruit"]
    lines = feed(spark, [(i, "C", "F", d, D(1), D(1), 1, f, t) for i, (f, t) in enumerate(zip(flags, types))])
    got = sorted(r.line_no for r in ops.segment(lines, include_all=include_all, members=members,
                                                 fruit=fruit).collect())

    def keep(f, t):
        if include_all:
            return True
        ok = True
        if members:
            ok = ok and f is not None and f.strip().lower() in ("true", "yes", "1")
        if fruit:
            ok = ok and t == "fruit"
        return ok

    assert got == [i for i, (f, t) in enumerate(zip(flags, types)) if keep(f, t)]
