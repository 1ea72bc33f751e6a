"""The command-line entry runs a job with typed parameters."""

import datetime as dt
import os

import pytest

from ledgerflow.__main__ import main, parse_value, resolve


def test_parse_value_types():
    assert parse_value("true") is True and parse_value("12") == 12
    assert parse_value("2024-01-31T12:00:00") == dt.datetime(2024, 1, 31, 12)
    assert parse_value("bespoke") == "bespoke"


def test_resolve_rejects_unknown():
    with pytest.raises(SystemExit):
        resolve("os.system")
    with pytest.raises(SystemExit):
        resolve("purchases._lines")


def test_runs_a_job_to_parquet(spark, sf001, scratch):
    out = os.path.join(scratch, "over_budget")
    assert main(["purchases.over_budget", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
    out2 = os.path.join(scratch, "window")
    main(["loads.load_window_bounds", sf001, "--param", "loaded=false", "--out", out2])
    row = spark.read.parquet(out2).first()
    assert row.window_start == dt.datetime(2024, 1, 1, 12)
