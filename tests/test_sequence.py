"""Ordered operations: exact against brute force under any partitioning."""

import random

import pytest
from pyspark.sql import functions as F
from ledgerflow.sources.statistics import footer_maximum, highest_id


def _ids_frame(spark, ids, parts):
    rows = [(i, f"v{i}") for i in ids]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, "id bigint, v string").repartition(parts)


def test_surrogate_ids_with_hot_creation_times(spark):
    import datetime as dt

    from ledgerflow.operators.loads import surrogate_ids

    rng = random.Random(21)
    hot = dt.datetime(2024, 1, 5, 9, 0, 0)
    rows = []
    for i in rng.sample(range(1, 100_000), 900):
        pick = rng.random()
        created = None if pick < 0.34 else hot if pick < 0.6 else dt.datetime(2023, 12, 1) + dt.timedelta(
            minutes=rng.randint(0, 90_000))
        rows.append((i, created))
    df = spark.createDataFrame(rows, "id bigint, created timestamp_ntz").repartition(5)
    got = dict((r.id, r.surrogate_id) for r in surrogate_ids(df, after=100).collect())
    order = sorted(rows, key=lambda r: (r[1] is None, r[1] or dt.datetime.min, r[0]))
    assert got == {r[0]: 101 + n for n, r in enumerate(order)}


def test_highest_id_comes_from_file_statistics(spark, scratch, sf001):
    path = f"{sf001}/switch_txns.parquet"
    plan = footer_maximum(spark, [path], "id")._jdf.queryExecution().executedPlan().toString()
    assert "PushedAggregation: [MAX(id)]" in plan
    assert highest_id(spark, [path]) == spark.read.parquet(path).agg(F.max("id")).first()[0]
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"
    for name, ids, want in [("mixed", [5, None, -3], 5), ("nulls", [None, None], 0), ("none", [], 0), ("low", [-7], -7)]:
        spark.createDataFrame([(i,) for i in ids], "id bigint").write.parquet(f"{scratch}/{name}")
        assert highest_id(spark, [f"{scratch}/{name}"]) == want
    assert highest_id(spark, []) == 0
    assert highest_id(spark, [f"{scratch}/{name}" for name in ("mixed", "nulls", "low")]) == 5
