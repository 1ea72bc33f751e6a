"""Streams resume without loss or repeat; CSV and staging round trips; JDBC ranges."""

import datetime as dt
import os
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import purchases as ops
from ledgerflow.sources import csv as csvio
from ledgerflow.sources.jdbc import range_predicates
from ledgerflow.sources.schemas import PURCHASE_LINES, SWITCH_TXNS
from ledgerflow.streaming import budget, paced


def txns(spark, ids):
    # Made-up transactions: only id, merchant and reference are filled.
    rows = []
    for i in ids:
        row = {f.name: None for f in SWITCH_TXNS.fields}
        row.update(id=i, merchantid=f"m{i}", rrn=f"r{i}")
        rows.append(tuple(row[f.name] for f in SWITCH_TXNS.fields))
    return spark.createDataFrame(rows, SWITCH_TXNS)


def test_lanes_fill_one_target_across_restarts(spark, scratch):
    stage, target, ck = (os.path.join(scratch, n) for n in ("stage", "target", "ck"))
    for name, ids in (("a", [*range(1, 61), 5, 6]), ("b", range(50, 81))):
        paced.stage_lanes(txns(spark, list(ids)), f"{stage}/{name}", rows_per_file=4)
        paced.catch_up(spark, stage, target, ck, last_id=100)
    out = paced.read_paced_target(spark, target, ck).collect()
    assert sorted(r.department_table_id for r in out) == list(range(1, 81))
    assert sorted(r.id for r in out) == list(range(101, 181))
    batches = paced.read_committed(spark, target, paced.BatchLedger(spark, paced.ledger_folder(ck)), paced.NARROW)
    assert batches.groupBy("batch_id").count().agg(F.max("count")).first()[0] <= 4


def test_a_replayed_batch_gets_its_ids_again(spark, scratch):
    blocks = paced.IdBlocks(spark, scratch, 100)
    assert [blocks.before(0, 4), blocks.before(1, 3)] == [100, 104]
    blocks = paced.IdBlocks(spark, scratch, 100)  # after a stop before batch 0 was written
    assert [blocks.before(0, 4), blocks.before(2, 1)] == [100, 107]


def test_budget_stream_matches_batch_after_restart(spark, scratch):
    rng = random.Random(4)
    rows = []
    for n in range(200):
        c = f"c{rng.randint(0, 9)}"
        rows.append((n, c, "f", dt.date(2024, 1, 1), D(rng.randint(50, 150)), D(rng.randint(-5, 40)),
                     30, "1", "fruit"))
    rows.append((500, None, "f", None, D(1), D(100), 1, "", "fruit"))
    lines = spark.createDataFrame(rows, PURCHASE_LINES)
    feed, out, ck = (os.path.join(scratch, n) for n in ("feed", "out", "ck"))
    shuffled = lines.repartition(6, F.rand(1))
    shuffled.where("line_no % 2 = 0").write.parquet(feed + "/a")
    budget.start_budget_stream(spark, feed, out, ck, files_per_trigger=2, available_now=True).awaitTermination()
    before = sorted(tuple(r) for r in budget.over_first_budget_from_stream(spark, out, ck).collect())
    assert budget.compact_updates(spark, out, ck) is not None
    assert sorted(tuple(r) for r in budget.over_first_budget_from_stream(spark, out, ck).collect()) == before
    shuffled.where("line_no % 2 = 1").write.parquet(feed + "/b")
    budget.start_budget_stream(spark, feed, out, ck, files_per_trigger=2, available_now=True).awaitTermination()
    got = sorted(tuple(r) for r in budget.over_first_budget_from_stream(spark, out, ck).collect())
    want = sorted(tuple(r) for r in ops.over_first_budget(lines).collect())
    assert got == want and got
    budget.compact_updates(spark, out, ck)
    assert sorted(tuple(r) for r in budget.over_first_budget_from_stream(spark, out, ck).collect()) == want


def test_csv_import_quarantines_bad_lines(spark, scratch):
    path = os.path.join(scratch, "feed.csv")
    # Made-up feed lines; line 3 has a bad number and line 4 a bad date.
    text = ("line_no,customer_name,food_name,day,budget,price,age,is_member,item_type\r\n"
            "1, Ann ,Apple,2024-01-02,10.50,3.25,30,yes ,fruit\r\n"
            "2,Bo,\"Fig, dried\",2024-01-03,5,1,,,grain\r\n"
            "3,Cy,Kiwi,2024-01-04,abc,1,20,no,fruit\r\n"
            "4,Di,Kiwi,2024-13-45,1,1,20,no,fruit")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    quarantine = os.path.join(scratch, "quarantine")
    good = csvio.read_with_quarantine(spark, path, PURCHASE_LINES, quarantine).collect()
    assert [(r.line_no, r.customer_name, r.food_name, r.is_member) for r in good] == [
        (1, " Ann ", "Apple", "yes "), (2, "Bo", "Fig, dried", None)]
    assert good[0].budget == D("10.50")
    bad = sorted(r.line for r in spark.read.parquet(quarantine).collect())
    assert len(bad) == 2 and bad[0].startswith("3,Cy")


def test_csv_header_only(spark, scratch):
    path = os.path.join(scratch, "empty.csv")
    with open(path, "w") as fh:
        fh.write("line_no,customer_name,food_name,day,budget,price,age,is_member,item_type\n")
    assert csvio.read_with_quarantine(spark, path, PURCHASE_LINES).count() == 0


def test_export_keeps_order_blanks_and_micros(spark, scratch):
    ts = dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    df = spark.createDataFrame([(1, " a ", ts), (2, None, None)], "id bigint, t string, at timestamp_ntz")
    path = os.path.join(scratch, "out")
    csvio.export_csv(df, path, ["at", "id", "t"])
    csvio.export_csv(df, path, ["at", "id", "t"])  # replaces, does not add
    back = csvio.read_export(spark, path, df.schema, ["at", "id", "t"])
    assert back.columns == ["at", "id", "t"]
    assert sorted((tuple(r) for r in back.collect()), key=repr) == sorted([(ts, 1, " a "), (None, 2, None)], key=repr)


def test_range_predicates_cover_each_id_once():
    bounds = [(1, 10), (11, 25), (26, 40)]
    preds = range_predicates(bounds)
    ids = list(range(-5, 60)) + [None]

    def holds(pred, i):
        if pred == "id IS NULL":
            return i is None
        if i is None:
            return False
        env = {"id": i}
        return eval(pred.replace("AND", "and").replace("IS NOT NULL", "is not None"), {}, env)

    for i in ids:
        assert sum(holds(p, i) for p in preds) == 1


def test_high_water_mark_statements():
    from ledgerflow.sources.jdbc import high_water_mark_sql

    assert high_water_mark_sql("switch.transactions") == \
        "SELECT COALESCE(MAX(id), 0) AS last_id FROM switch.transactions"
    assert high_water_mark_sql("t", "id", "institution") == \
        "SELECT institution, MAX(id) AS last_id, COUNT(DISTINCT id) AS rows FROM t GROUP BY institution"


ODD_CELLS = ["plain", "two\nlines", "\"quoted\"\r\nand\n\n\"broken\"", " blank ", "comma, and \"", "\n", "é\u2028x", None, "a\\b"]


@pytest.mark.parametrize("block", [333, 3000])
def test_one_csv_file_is_read_by_many_tasks(spark, scratch, block):
    # Made-up cells whose quotes and line breaks fall on the borders of small blocks.
    rows = [(n, ODD_CELLS[n % 9], dt.datetime(2024, 1, 2, 3, 4, 5, n), ODD_CELLS[n * 7 % 9]) for n in range(200)]
    table = spark.createDataFrame(rows, "id bigint, t string, at timestamp_ntz, u string").coalesce(1)
    path = csvio.export_csv(table, os.path.join(scratch, "out"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    try:
        tasks = spark.read.option("lineSep", "\n").text(path).rdd.getNumPartitions()
        back = csvio.read_csv_typed(spark, path, table.schema).collect()
        texts = csvio.read_csv_strings(spark, path)
        assert texts.columns == table.columns and texts.count() == 200
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert tasks > 4
    plain = spark.read.options(**csvio.ROUND_TRIP).schema(table.schema).csv(path).collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, plain)) == sorted(rows)


def test_an_unclosed_quote_costs_one_line(spark, scratch):
    path = os.path.join(scratch, "feed.csv")
    # Made-up feed lines; the third has a quote that is never closed.
    lines = [f'{n},Ann,{chr(34) if n == 3 else ""}Fig,2024-01-02,5,1,30,no,fruit' for n in range(1, 11)]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join([",".join(PURCHASE_LINES.fieldNames()), *lines]))
    good = csvio.read_with_quarantine(spark, path, PURCHASE_LINES, os.path.join(scratch, "bad")).collect()
    assert sorted(r.line_no for r in good) == [1, 2, *range(4, 11)]
    assert [r.line for r in spark.read.parquet(os.path.join(scratch, "bad")).collect()] == [lines[2]]


def test_a_plain_read_sees_the_newest_export_only(spark, scratch):
    path = os.path.join(scratch, "out")
    for value in ("old", "new"):
        csvio.export_csv(spark.createDataFrame([(value,)], "t string"), path)
    assert [r.t for r in spark.read.option("header", "true").csv(path).collect()] == ["new"]
