"""Load runners: each performs one load's steps in order and keeps its state.

Order of steps for every load: decide what to load, build the rows, append
them, and only after the append succeeded touch the bookkeeping (checkpoint
and run log). A failure in between raises and leaves the state as it was, so
a rerun starts from the same point; the incremental and resumed loads then
append only what is missing. Windowed loads commit their rows, run-log entry,
report and window together.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import ts_literal
from ledgerflow.operators import bookkeeping as book
from ledgerflow.operators import loads
from ledgerflow.operators.targets import HOLDERTAGS, NARROW, WIDE
from ledgerflow.plans.loads import AS_OF, LAG_DAYS
from ledgerflow.session import new_run_dir
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.warehouse import REPORT_SCHEMA, RUN_LOG_SCHEMA, WINDOWS_SCHEMA, Warehouse

LOG = logging.getLogger(__name__)

NARROW_TARGET = "transaction"
WIDE_TARGET = "transactions"
HOLDERTAGS_TARGET = "holdertags"
GAPS_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, rows_loaded bigint"
# Nightly runs of January 2024, three of which were missed.
JANUARY_RUNS = [datetime(2024, 1, day, 12) for day in range(2, 32) if day not in (10, 11, 20)]


@dataclass
class LoadResult:
    """What a run appended, with its report: the loss figure for narrow
    loads, per-column non-null counts for windowed loads, and for the wide
    transaction load also the backlog it leaves behind (computed when read)."""

    job: str
    rows_loaded: int
    rows: DataFrame
    report: DataFrame | None = None
    backlog: DataFrame | None = None


def run_narrow_load(source: DataFrame, wh: Warehouse, department: str = "bespoke",
                    incremental: bool = False, batch_size: int | None = None,
                    create_checkpoint: bool = True) -> LoadResult:
    """Narrow transaction load into the ``transaction`` target.

    Steps: create the job's checkpoint at 0 if missing; number after the
    target's highest id; in incremental mode skip source ids the target holds
    for the department; append (in files of ``batch_size`` rows when given);
    then advance the checkpoint to the department's highest id and log the
    loss figure against the previous checkpoint. The new marks come from the
    rows as they are written; only when there was nothing to write (a run that
    stopped after its append, say) is the target asked for its highest id.

    Each file of a batched load holds exactly one batch. All batches appear in
    the target at once, when the write commits; a failed batch fails the write
    and leaves the target and the checkpoint as they were.
    """
    records = wh.records()
    found = book.checkpoint_lookup(records, [department]).collect()
    checkpoint = found[0]["record"] or 0
    if found[0]["record"] is None and create_checkpoint:
        wh.save_records(book.with_zero_checkpoints(records, [department]))
    target = wh.read_target(NARROW_TARGET, NARROW)
    before = wh.highest_id(NARROW_TARGET)
    loaded = None
    if incremental and before:
        loaded = target.where(F.col("department") == F.lit(department)).select("department_table_id")
    rows = loads.incremental_rows(source, loaded, department, before)
    if batch_size:
        # Whole batches per task, in order: every file but a task's last is full,
        # and only the last batch of all is short.
        batch = F.floor((F.col("id") - before - 1) / batch_size)
        rows = rows.repartition(batch).sortWithinPartitions("department", "id")
    marks = wh.append_observed(NARROW_TARGET, rows, rows_per_file=batch_size, top=F.max("id"))
    written = int(marks["rows"])
    # New ids all lie above the target's previous highest.
    highest = None if marks.get("top") is None else int(marks["top"])
    after = highest if highest is not None else before
    if highest is None:
        highest = book.target_high_water_mark(target, department)
    wh.save_records(book.checkpoint_advance(wh.records(), department, highest))
    loss = book.reconcile_load(source, checkpoint, before, after).collect()
    for figures in loss:
        LOG.info("%s: %s source rows, %s accounted for, loss %s", department, *figures)
    report = source.sparkSession.createDataFrame(loss, "source_rows bigint, accounted bigint, loss bigint")
    return LoadResult(department, written, rows, report)


def run_windowed_load(spark: SparkSession, folder: str, wh: Warehouse, job: str,
                      as_of: datetime = AS_OF, loaded: bool | None = None,
                      window: tuple[datetime, datetime] | None = None,
                      skip_ids: DataFrame | None = None, run: str | None = None) -> LoadResult:
    """One windowed load (``bespoke`` wide transactions, ``holder`` or ``tag``).

    The backfill-or-daily choice comes from whether the target already holds
    the job's label, unless ``loaded`` or an explicit ``window`` (a retry of a
    failed run) is given. The rows, the run-log row, the window and the
    completeness report, whose column counts are taken during the write, become
    visible together: a load that stops before that has added nothing.

    ``run`` names the load (the night's date, say). A named load that is
    already complete isn't done again; its first result is returned.
    """
    target_name, schema = (WIDE_TARGET, WIDE) if job == "bespoke" else (HOLDERTAGS_TARGET, HOLDERTAGS)
    name = run and f"{job} {run}"
    if name and (done := wh.run_commit(name)):
        return LoadResult(job, wh.run_log(done).first()["rows_loaded"], wh.read(target_name, schema, done), wh.reports(done))
    if window is None:
        if loaded is None:
            loaded = wh.has(target_name) and loads.label_loaded(wh.read_target(target_name, schema), job)
        window = loads.load_window(as_of, loaded, LAG_DAYS[job])
    start, end = window
    backlog = None
    if job == "bespoke":
        source = read_table(spark, folder, "switch_txns")
        rows = loads.wide_rows(source, start, end)
        backlog = book.load_backlog(source, start, end)
    elif job == "holder":
        rows = loads.holder_rows(read_table(spark, folder, "holders"), start, end, skip_ids)
    elif job == "tag":
        rows = loads.tag_rows(read_table(spark, folder, "tags"), start, end)
    else:
        raise ValueError(f"unknown windowed job {job!r}")
    filled = {f"filled_{n}": F.count(F.col(c)) for n, c in enumerate(schema.fieldNames())}
    with wh.commit(name) as change:
        marks = change.append(target_name, rows, ("department",), **filled)
        written = int(marks["rows"])
        change.log_run(job, as_of, written)
        change.note("load_windows", window_rows(spark, job, [window]))
        counts = [(job, as_of, column, written, int(marks.get(f"filled_{n}") or 0))
                  for n, column in enumerate(schema.fieldNames())]
        report = spark.createDataFrame(counts, REPORT_SCHEMA)
        change.note("load_reports", report)
    return LoadResult(job, written, rows, report, backlog)


def window_rows(spark: SparkSession, job: str, windows: list[tuple[datetime, datetime]]) -> DataFrame:
    return spark.createDataFrame([(job, *window) for window in windows], WINDOWS_SCHEMA)


def fill_gaps(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    """Load the transactions of all times that no wide load has covered.

    Returns one row per gap between covered windows, with the transactions
    loaded for it. One scan finds the rows of all gaps; they are committed
    with a run-log row and a window for each, so the next call finds no gap.
    """
    gaps = [tuple(gap) for gap in loads.uncovered(wh.windows().filter(F.col("script_name") == "bespoke")).collect()]
    if not gaps:
        return spark.createDataFrame([], GAPS_SCHEMA)
    inside = [(F.col("initiated") > ts_literal(start)) & (F.col("initiated") < ts_literal(end)) for start, end in gaps]
    picked = loads.wide_source(read_table(spark, folder, "switch_txns"), reduce(or_, inside))
    found = Observation("gap_rows")
    counted = picked.observe(found, *[F.count_if(gap).alias(f"gap_{n}") for n, gap in enumerate(inside)])
    with wh.commit() as change:
        change.append(WIDE_TARGET, loads.as_wide(counted), ("department",))
        rows = [(start, end, int(found.get[f"gap_{n}"])) for n, (start, end) in enumerate(gaps)]
        change.note("run_log", spark.createDataFrame([("bespoke", end, count) for _, end, count in rows], RUN_LOG_SCHEMA))
        change.note("load_windows", window_rows(spark, "bespoke", gaps))
    return spark.createDataFrame(rows, GAPS_SCHEMA)


def run_daily(spark: SparkSession, folder: str, wh: Warehouse, as_of: datetime = AS_OF,
              loaded: dict[str, bool] | None = None) -> DataFrame:
    """The nightly run: wide transactions, holders and tags for one ``as_of``.

    The transaction load and the holder-then-tag loads write different
    targets, so they run side by side as concurrent Spark jobs; holders and
    tags share a target and run one after the other. A job that fails
    appends nothing and logs nothing; the others still run. Returns the
    run-log rows of this run.
    """
    done = run_nightly_loads(spark, folder, wh, as_of, loaded)
    return spark.createDataFrame([(result.job, as_of, result.rows_loaded) for result in done], RUN_LOG_SCHEMA)


def run_nightly_loads(spark: SparkSession, folder: str, wh: Warehouse, as_of: datetime = AS_OF,
                      loaded: dict[str, bool] | None = None) -> list[LoadResult]:
    """The loads of ``run_daily``; returns the results of those that succeeded."""
    loaded = loaded or {}
    done: list[LoadResult] = []

    def run(jobs: tuple[str, ...]) -> None:
        for job in jobs:
            try:
                done.append(run_windowed_load(spark, folder, wh, job, as_of, loaded.get(job)))
            except Exception:  # one job's failure must not stop the others
                LOG.exception("windowed load %s failed for %s; nothing appended or logged", job, as_of)

    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(run, [("bespoke",), ("holder", "tag")]))
    return done


def fresh_warehouse(spark: SparkSession, name: str) -> Warehouse:
    """A warehouse in a new folder under the session's work root."""
    return Warehouse(spark, new_run_dir(spark, name))


# Jobs that run the loads and return the target. They continue in the
# warehouse they are given, or start one under the session's work folder.

def daily_load_run(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                   loaded: dict[str, bool] | None = None, wh: Warehouse | None = None) -> DataFrame:
    """The nightly run; returns the run-log rows it wrote."""
    return run_daily(spark, folder, wh or fresh_warehouse(spark, "daily_load_run"), as_of, loaded)


def nightly_load_report(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                        loaded: dict[str, bool] | None = None, wh: Warehouse | None = None) -> DataFrame:
    """How complete a nightly run's rows are: per load and target column, the
    rows appended and how many hold a value, counted as they were written."""
    done = run_nightly_loads(spark, folder, wh or fresh_warehouse(spark, "nightly_load_report"), as_of, loaded)
    report = spark.createDataFrame([], REPORT_SCHEMA)
    for result in done:
        report = report.unionByName(result.report)
    return report.drop("as_of")


def load_holders_run(spark: SparkSession, folder: str, as_of: datetime = AS_OF, loaded: bool | None = None,
                     wh: Warehouse | None = None) -> DataFrame:
    """Load holders into the holder-and-tag target (with run log and report); returns the target."""
    wh = wh or fresh_warehouse(spark, "load_holders")
    run_windowed_load(spark, folder, wh, "holder", as_of, loaded)
    return wh.read_target(HOLDERTAGS_TARGET, HOLDERTAGS)


def load_tags_run(spark: SparkSession, folder: str, as_of: datetime = AS_OF, loaded: bool | None = None,
                  wh: Warehouse | None = None) -> DataFrame:
    """Load tags into the holder-and-tag target; returns the target."""
    wh = wh or fresh_warehouse(spark, "load_tags")
    run_windowed_load(spark, folder, wh, "tag", as_of, loaded)
    return wh.read_target(HOLDERTAGS_TARGET, HOLDERTAGS)


def load_holdertags_run(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                        wh: Warehouse | None = None) -> DataFrame:
    """Load holders, then tags, into one target; returns both sets of rows."""
    wh = wh or fresh_warehouse(spark, "load_holdertags")
    run_windowed_load(spark, folder, wh, "holder", as_of)
    run_windowed_load(spark, folder, wh, "tag", as_of)
    return wh.read_target(HOLDERTAGS_TARGET, HOLDERTAGS)


def load_transactions_wide_run(spark: SparkSession, folder: str, as_of: datetime = AS_OF, loaded: bool | None = None,
                               wh: Warehouse | None = None) -> DataFrame:
    """Windowed wide load into the target with a run log; returns the target."""
    wh = wh or fresh_warehouse(spark, "load_transactions_wide")
    run_windowed_load(spark, folder, wh, "bespoke", as_of, loaded)
    return wh.read_target(WIDE_TARGET, WIDE)


def load_missed_windows(spark: SparkSession, folder: str, runs: list[datetime] = JANUARY_RUNS,
                        wh: Warehouse | None = None) -> DataFrame:
    """Catch up after missed nights: load the transactions of times no run covered.

    ``runs`` are the clocks of earlier nightly runs that succeeded, for a
    warehouse that holds none of its own windows yet: the first covered 30
    days, each later one a day. Returns one row per gap with the rows loaded.
    """
    wh = wh or fresh_warehouse(spark, "load_missed_windows")
    if runs:
        windows = [loads.load_window(as_of, loaded=n > 0) for n, as_of in enumerate(sorted(set(runs)))]
        with wh.commit() as change:
            change.note("load_windows", window_rows(spark, "bespoke", windows))
    return fill_gaps(spark, folder, wh)


def load_transactions_narrow_run(spark: SparkSession, folder: str,
                                 department: str = "bespoke", wh: Warehouse | None = None) -> DataFrame:
    """Full narrow load into the target with checkpoints; returns the target."""
    wh = wh or fresh_warehouse(spark, "load_transactions_narrow")
    run_narrow_load(read_table(spark, folder, "switch_txns"), wh, department)
    return wh.read_target(NARROW_TARGET, NARROW)


def load_transactions_incremental_run(spark: SparkSession, folder: str,
                                      department: str = "bespoke", wh: Warehouse | None = None) -> DataFrame:
    """Incremental load into the target; a second run appends nothing."""
    wh = wh or fresh_warehouse(spark, "load_transactions_incremental")
    run_narrow_load(read_table(spark, folder, "switch_txns"), wh, department, incremental=True)
    return wh.read_target(NARROW_TARGET, NARROW)


def load_transactions_batched_run(spark: SparkSession, folder: str, department: str = "bespoke",
                                  size: int = 5000) -> DataFrame:
    """Narrow load written in files of ``size`` consecutive ids; returns each
    written row's id and batch number, read back from the target."""
    wh = fresh_warehouse(spark, "load_transactions_batched")
    run_narrow_load(read_table(spark, folder, "switch_txns"), wh, department, batch_size=size)
    target = wh.read_target(NARROW_TARGET, NARROW)
    return loads.with_batches(target, 0, size).select(
        "department_table_id", "id", "batch_no", "department")


def resume_windowed_load_run(spark: SparkSession, folder: str,
                             window_start: datetime = datetime(2024, 1, 1, 12, 0, 0),
                             window_end: datetime = datetime(2024, 1, 30, 12, 0, 0),
                             written_ids: DataFrame | None = None) -> DataFrame:
    """Retry a failed holder load in the failed run's own window, appending
    only holders it did not write; the run-log row follows the append."""
    wh = fresh_warehouse(spark, "resume_windowed_load")
    run_windowed_load(spark, folder, wh, "holder", window=(window_start, window_end),
                      skip_ids=written_ids)
    return wh.read_target(HOLDERTAGS_TARGET, HOLDERTAGS)


def seeded_warehouse(spark: SparkSession, folder: str, name: str) -> Warehouse:
    """A fresh warehouse whose bookkeeping starts from the folder's process_records."""
    wh = fresh_warehouse(spark, name)
    wh.seed_records(read_table(spark, folder, "process_records"))
    return wh


def checkpoint_get_or_init_run(spark: SparkSession, folder: str,
                               jobs: list[str] | None = None) -> DataFrame:
    """Read the checkpoints of ``jobs``; jobs without one get a 0 row saved."""
    wh = seeded_warehouse(spark, folder, "checkpoint_get_or_init")
    jobs = ["bespoke"] if jobs is None else jobs
    records = wh.records()
    found = book.checkpoint_lookup(records, jobs).collect()
    missing = [r["script_name"] for r in sorted(found, key=lambda r: r["job_order"]) if r["record"] is None]
    if missing:
        wh.save_records(book.with_zero_checkpoints(records, missing))
    return book.checkpoint_get_or_init(wh.records(), jobs)[0]


def checkpoint_advance_run(spark: SparkSession, folder: str, department: str = "bespoke") -> DataFrame:
    """Run the narrow load and return the bookkeeping table it leaves: the
    department's checkpoint moved to its highest id only after the append."""
    wh = seeded_warehouse(spark, folder, "checkpoint_advance")
    run_narrow_load(read_table(spark, folder, "switch_txns"), wh, department, create_checkpoint=False)
    return wh.records()


def run_log_append_run(spark: SparkSession, folder: str, job: str = "bespoke",
                       rows_loaded: int | None = None) -> DataFrame:
    """The bookkeeping table after one run of ``job`` is recorded in it.

    Unless a count is given, the job's windowed load runs first and the rows
    it appended are recorded; a failed load records nothing.
    """
    wh = seeded_warehouse(spark, folder, "run_log_append")
    if rows_loaded is None:
        rows_loaded = run_windowed_load(spark, folder, wh, job).rows_loaded
    wh.save_records(book.run_log_append(wh.records(), job, rows_loaded))
    return wh.records()
