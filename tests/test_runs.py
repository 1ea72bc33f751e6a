"""Load runners: steps, state and reruns, on small sources built here."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import bookkeeping as book
from ledgerflow.operators import loads
from ledgerflow.operators.targets import HOLDERTAGS, NARROW, WIDE
from ledgerflow.plans import runs
from ledgerflow.sources.schemas import HOLDERS, SWITCH_TXNS
from ledgerflow.sources import warehouse
from ledgerflow.sources.warehouse import Warehouse

AS_OF = dt.datetime(2024, 1, 31, 12, 0, 0)


def txns(spark, ids, initiated=None):
    # Made-up transactions: only the columns the loads need are filled.
    rows = []
    for i in ids:
        row = {f.name: None for f in SWITCH_TXNS.fields}
        row.update(id=i, institution=f"inst{i % 3}", merchantid=f"m{i}", initiated=initiated)
        rows.append(tuple(row[f.name] for f in SWITCH_TXNS.fields))
    return spark.createDataFrame(rows, SWITCH_TXNS)


def holders(spark, created):
    # Made-up holders with made-up phone numbers.
    rows = []
    for i, c in enumerate(created):
        row = {f.name: None for f in HOLDERS.fields}
        row.update(id=i + 1, phone=f"0803{i:07d}", created=c, birthday=dt.date(1990, 1, 2))
        rows.append(tuple(row[f.name] for f in HOLDERS.fields))
    return spark.createDataFrame(rows, HOLDERS)


@pytest.fixture()
def wh(spark, scratch):
    return Warehouse(spark, os.path.join(scratch, "wh"))


def test_full_load_twice_appends_again_and_moves_checkpoint(spark, wh):
    source = txns(spark, [10, 20, 20, 30])
    first = runs.run_narrow_load(source, wh)
    assert first.rows_loaded == 3
    assert first.report.count() == 0  # target was empty: no loss figure
    second = runs.run_narrow_load(source, wh)
    target = wh.read_target(runs.NARROW_TARGET, NARROW)
    assert sorted(r.id for r in target.collect()) == [1, 2, 3, 4, 5, 6]
    records = {r.script_name: r.record for r in wh.records().collect()}
    assert records == {"bespoke": 6}
    loss = second.report.first()
    assert (loss.source_rows, loss.accounted, loss.loss) == (3, 6, -3)


def test_incremental_rerun_adds_nothing_and_completes_partial(spark, wh):
    source = txns(spark, [1, 2, 3, 4, 5])
    partial = loads.narrow_rows(txns(spark, [2, 4]), "bespoke", 0)
    wh.append(runs.NARROW_TARGET, partial)
    done = runs.run_narrow_load(source, wh, incremental=True)
    assert done.rows_loaded == 3
    target = wh.read_target(runs.NARROW_TARGET, NARROW)
    assert sorted(r.department_table_id for r in target.collect()) == [1, 2, 3, 4, 5]
    assert sorted(r.id for r in target.collect()) == [1, 2, 3, 4, 5]
    again = runs.run_narrow_load(source, wh, incremental=True)
    assert again.rows_loaded == 0


def test_incremental_ignores_other_department(spark, wh):
    wh.append(runs.NARROW_TARGET, loads.narrow_rows(txns(spark, [1, 2]), "other", 0))
    done = runs.run_narrow_load(txns(spark, [1, 2]), wh, "bespoke", incremental=True)
    assert done.rows_loaded == 2
    ids = sorted(r.id for r in wh.read_target(runs.NARROW_TARGET, NARROW).collect())
    assert ids == [1, 2, 3, 4]


@pytest.mark.parametrize("n", [4, 5, 6, 11])
def test_batches_cover_each_row_once(spark, n):
    rows = loads.batch_numbering(txns(spark, range(100, 100 + n)), "bespoke", 7, size=5).collect()
    assert sorted(r.id for r in rows) == list(range(8, 8 + n))
    sizes = {}
    for r in rows:
        sizes[r.batch_no] = sizes.get(r.batch_no, 0) + 1
    assert sorted(sizes) == list(range(len(sizes)))
    assert all(v == 5 for k, v in sizes.items() if k < max(sizes))
    assert 1 <= sizes[max(sizes)] <= 5


def test_window_bounds_both_ends_and_outside(spark, wh):
    start, end = loads.load_window(AS_OF, False, 1)
    one = dt.timedelta(microseconds=1)
    source = holders(spark, [start, end, start - one, end + one, None])
    rows = loads.holder_rows(source, start, end).collect()
    assert len(rows) == 2
    assert {r.created for r in rows} == {"2024-01-01 12:00:00", "2024-01-30 12:00:00"}
    assert {r.birthday for r in rows} == {"1990-01-02"}
    assert {r.schema_type for r in rows} == {"holder"}


def test_windowed_runs_backfill_then_daily(spark, wh, scratch, monkeypatch):
    created = [AS_OF - dt.timedelta(days=d, hours=1) for d in (0, 1, 5, 40)]
    folder = os.path.join(scratch, "src")
    holders(spark, created).write.parquet(os.path.join(folder, "holders.parquet"))
    first = runs.run_windowed_load(spark, folder, wh, "holder", AS_OF)
    assert first.rows_loaded == 2  # backfill [as_of-30d, as_of-1d]
    second = runs.run_windowed_load(spark, folder, wh, "holder", AS_OF)
    assert second.rows_loaded == 1  # label now present: the last day only
    log = sorted(r.rows_loaded for r in wh.run_log().collect())
    assert log == [1, 2]
    profile = {r.column_name: r.non_null for r in first.report.collect()}
    assert profile["phone"] == 2 and profile["email"] == 0 and len(profile) == len(HOLDERTAGS.fields)


def test_label_check_is_exact(spark, wh):
    rows = loads.holder_rows(holders(spark, [AS_OF - dt.timedelta(days=3)]), AS_OF - dt.timedelta(days=30), AS_OF)
    wh.append(runs.HOLDERTAGS_TARGET, rows.withColumn("department", F.lit("holders")))
    target = wh.read_target(runs.HOLDERTAGS_TARGET, HOLDERTAGS)
    assert loads.label_loaded(target, "holders")
    assert not loads.label_loaded(target, "holder")


def test_failed_job_logs_nothing(spark, wh, scratch):
    folder = os.path.join(scratch, "src")
    holders(spark, [AS_OF - dt.timedelta(days=3)]).write.parquet(os.path.join(folder, "holders.parquet"))
    # No switch_txns or tags in the folder: those two jobs fail, holders still loads.
    log = runs.run_daily(spark, folder, wh, AS_OF).collect()
    assert [(r.script_name, r.rows_loaded) for r in log] == [("holder", 1)]


def test_resume_skips_written_holders(spark):
    start, end = AS_OF - dt.timedelta(days=30), AS_OF - dt.timedelta(days=1)
    source = holders(spark, [AS_OF - dt.timedelta(days=d) for d in (2, 3, 4)])
    written = spark.createDataFrame([(1,), (3,)], "id bigint")
    rows = loads.holder_rows(source, start, end, written).collect()
    assert [r.phone for r in rows] == ["08030000001"]
    everything = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    assert loads.holder_rows(source, start, end, everything).count() == 0


def test_checkpoint_get_or_init_and_run_log(spark):
    records = spark.createDataFrame([(1, "bespoke", 5), (2, "bespoke", 9), (3, "holder ", 1)],
                                    book.RECORDS_SCHEMA)
    answers, table = book.checkpoint_get_or_init(records, ["bespoke", "holder", "bespoke"])
    assert sorted(tuple(r) for r in answers.collect()) == [("bespoke", 9), ("holder", 0)]
    assert sorted(tuple(r) for r in table.collect())[-1] == (4, "holder", 0)
    logged = book.run_log_append(records, "tag", 12).collect()
    assert sorted(tuple(r) for r in logged)[-1] == (4, "tag", 12)
    empty = book.run_log_append(book.empty_records(spark), "tag", 0).collect()
    assert [tuple(r) for r in empty] == [(1, "tag", 0)]
    advanced = book.checkpoint_advance(records, "bespoke", 42).collect()
    assert sorted(tuple(r) for r in advanced) == [(1, "bespoke", 42), (2, "bespoke", 42), (3, "holder ", 1)]
    assert book.checkpoint_advance(records, "bespoke", None).count() == 3


def test_numeric_looking_label_stays_text(spark, wh):
    runs.run_narrow_load(txns(spark, [1, 2]), wh, department="007")
    target = wh.read_target(runs.NARROW_TARGET, NARROW)
    assert {r.department for r in target.collect()} == {"007"}
    assert {r.script_name: r.record for r in wh.records().collect()} == {"007": 2}


def test_wide_run_reports_backlog(spark, wh, scratch):
    folder = os.path.join(scratch, "src")
    inside, outside = AS_OF - dt.timedelta(days=2), AS_OF - dt.timedelta(days=90)
    txns(spark, [1, 2], inside).unionByName(txns(spark, [3], outside)).unionByName(txns(spark, [4])) \
        .write.parquet(os.path.join(folder, "switch_txns.parquet"))
    result = runs.run_windowed_load(spark, folder, wh, "bespoke", AS_OF)
    assert result.rows_loaded == 2
    assert tuple(result.backlog.first()) == (4, 2, 2)


def test_checkpoint_from_target_two_departments(spark):
    first = loads.narrow_rows(txns(spark, [5, 6, 6, 9]), "bespoke", 0)
    second = loads.narrow_rows(txns(spark, [5, 7]), "other", 3)
    got = sorted(tuple(r) for r in book.checkpoint_from_target(first.unionByName(second)).collect())
    assert got == [("bespoke", 3, 3), ("other", 5, 2)]
    empty = spark.createDataFrame([], NARROW)
    assert book.checkpoint_from_target(empty).count() == 0


def test_checkpoint_catches_up_after_a_stop(spark, wh):
    source = txns(spark, [1, 2, 3])
    # The first run appended its rows and stopped before its checkpoint moved.
    wh.append(runs.NARROW_TARGET, loads.narrow_rows(source, "bespoke", 0))
    assert runs.run_narrow_load(source, wh, incremental=True).rows_loaded == 0
    assert {r.script_name: r.record for r in wh.records().collect()} == {"bespoke": 3}


def test_advancing_adds_no_checkpoint(spark, scratch):
    folder = os.path.join(scratch, "src")
    txns(spark, [1, 2]).write.parquet(os.path.join(folder, "switch_txns.parquet"))
    spark.createDataFrame([(1, "holder", 5)], book.RECORDS_SCHEMA).write.parquet(
        os.path.join(folder, "process_records.parquet"))
    assert [tuple(r) for r in runs.checkpoint_advance_run(spark, folder).collect()] == [(1, "holder", 5)]


def test_each_file_holds_one_batch(spark, wh):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        runs.run_narrow_load(txns(spark, range(1, 108)), wh, batch_size=10)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = (wh.read_target(runs.NARROW_TARGET, NARROW).withColumn("file", F.input_file_name())
            .groupBy("file").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("rows")))
    got = sorted((r["first"], r["last"], r["rows"]) for r in rows.collect())
    assert got == [(n + 1, min(n + 10, 107), min(10, 107 - n)) for n in range(0, 107, 10)]


def test_a_repeated_nightly_run_returns_its_own_rows(spark, wh, scratch):
    folder = os.path.join(scratch, "src")
    holders(spark, [AS_OF - dt.timedelta(hours=30)]).write.parquet(os.path.join(folder, "holders.parquet"))
    assert runs.daily_load_run(spark, folder, AS_OF, wh=wh).count() == 1
    again = runs.daily_load_run(spark, folder, AS_OF, wh=wh)
    assert [(r.script_name, r.rows_loaded) for r in again.collect()] == [("holder", 0)]
    assert wh.run_log().count() == 2


def test_registered_load_continues_in_a_warehouse(spark, wh, scratch):
    folder = os.path.join(scratch, "src")
    created = [AS_OF - dt.timedelta(hours=h) for h in (1, 30)]
    holders(spark, created).write.parquet(os.path.join(folder, "holders.parquet"))
    assert runs.load_holders_run(spark, folder, AS_OF, wh=wh).count() == 1
    assert runs.load_holders_run(spark, folder, AS_OF, wh=wh).count() == 2


def test_nightly_report_counts_what_was_written(spark, scratch):
    folder = os.path.join(scratch, "src")
    holders(spark, [AS_OF - dt.timedelta(days=3)]).write.parquet(os.path.join(folder, "holders.parquet"))
    report = runs.nightly_load_report(spark, folder, AS_OF).collect()
    counts = {r.column_name: (r.script_name, r.rows_loaded, r.non_null) for r in report}
    assert len(report) == len(HOLDERTAGS.fields)
    assert counts["department"] == ("holder", 1, 1) and counts["email"] == ("holder", 1, 0)


def test_times_do_not_follow_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        when = dt.datetime(2024, 3, 10, 2, 30, 5, 7)  # skipped by the clocks there
        rows = loads.holder_rows(holders(spark, [when]), when - dt.timedelta(days=1), when).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0].created == "2024-03-10 02:30:05"


@pytest.mark.parametrize("stops_at", ["run_log", "load_windows", "load_reports", "commit"])
def test_a_stopped_load_adds_nothing_twice(spark, wh, scratch, monkeypatch, stops_at):
    folder = os.path.join(scratch, "src")
    txns(spark, range(8), AS_OF - dt.timedelta(days=2)).write.parquet(os.path.join(folder, "switch_txns.parquet"))
    append = warehouse.Commit.append

    def stop(change, name, *args, **kwargs):
        if name == stops_at:
            raise RuntimeError("stopped")
        return append(change, name, *args, **kwargs)

    def stop_before_commit(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(warehouse.Commit, "append", stop)
        if stops_at == "commit":
            patch.setattr(warehouse, "touch", stop_before_commit)
        runs.run_windowed_load(spark, folder, wh, "bespoke", AS_OF)
    assert not wh.has(runs.WIDE_TARGET) and wh.run_log().count() == wh.reports().count() == 0
    assert runs.run_windowed_load(spark, folder, wh, "bespoke", AS_OF).rows_loaded == 8
    assert wh.read_target(runs.WIDE_TARGET, WIDE).count() == 8
    assert [r.rows_loaded for r in wh.run_log().collect()] == [8]


def test_a_named_load_is_done_once(spark, wh, scratch):
    folder = os.path.join(scratch, "src")
    txns(spark, range(5), AS_OF - dt.timedelta(hours=2)).write.parquet(os.path.join(folder, "switch_txns.parquet"))
    first = runs.run_windowed_load(spark, folder, wh, "bespoke", AS_OF, run="2024-01-31")
    again = runs.run_windowed_load(spark, folder, wh, "bespoke", AS_OF, run="2024-01-31")
    assert first.rows_loaded == again.rows_loaded == again.rows.count() == 5
    assert again.report.count() == len(WIDE.fields)
    assert wh.read_target(runs.WIDE_TARGET, WIDE).count() == 5 and wh.run_log().count() == 1
    assert runs.run_windowed_load(spark, folder, wh, "bespoke", AS_OF, run="2024-02-01").rows_loaded == 5


def test_missed_windows_are_loaded_once(spark, wh, scratch):
    folder = os.path.join(scratch, "src")
    day = dt.timedelta(days=1)
    # Runs on days 0, 1 and 4: the time between day 1 and day 3 is missing.
    clocks = [AS_OF + n * day for n in (4, 0, 1, 1)]
    times = [AS_OF + day, AS_OF + day + dt.timedelta(microseconds=1), AS_OF + 2 * day, AS_OF + 3 * day, AS_OF + 9 * day, None]
    source = txns(spark, [0], times[0])
    for n, when in enumerate(times[1:], 1):
        source = source.unionByName(txns(spark, [n, n], when))
    source.write.parquet(os.path.join(folder, "switch_txns.parquet"))
    gaps = runs.load_missed_windows(spark, folder, clocks, wh).collect()
    assert [tuple(r) for r in gaps] == [(AS_OF + day, AS_OF + 3 * day, 2)]
    assert sorted(r.department_table_id for r in wh.read_target(runs.WIDE_TARGET, WIDE).collect()) == [1, 2]
    assert [(r.script_name, r.rows_loaded) for r in wh.run_log().collect()] == [("bespoke", 2)]
    assert runs.load_missed_windows(spark, folder, clocks, wh).count() == 0
    assert runs.load_missed_windows(spark, folder, [], runs.fresh_warehouse(spark, "none")).count() == 0
    assert wh.read_target(runs.WIDE_TARGET, WIDE).count() == 2


def test_gaps_follow_the_loads_own_windows(spark, wh, scratch):
    folder = os.path.join(scratch, "src")
    txns(spark, [1, 2], AS_OF + dt.timedelta(days=2)).unionByName(txns(spark, [3], AS_OF)) \
        .write.parquet(os.path.join(folder, "switch_txns.parquet"))
    for days in (0, 5):  # four nights are missed between these runs
        runs.run_windowed_load(spark, folder, wh, "bespoke", AS_OF + dt.timedelta(days=days))
    assert [r.rows_loaded for r in runs.fill_gaps(spark, folder, wh).collect()] == [2]
    assert runs.fill_gaps(spark, folder, wh).count() == 0
