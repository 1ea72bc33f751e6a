"""Data checks on the switch's tables before and after loading."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import between_inclusive, phone_normal_form, ts_literal
from ledgerflow.operators.sequence import running_max_before

DAY_MICROS = 86_400_000_000


def duplicate_ids(df: DataFrame, key: str = "id") -> DataFrame:
    """Ids held by two or more rows, with their number of copies."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def orphan_tags(tags: DataFrame, holders: DataFrame) -> DataFrame:
    """Tags whose holder id is null or matches no holder, with the reason.

    An anti-join on the holder id; a busy holder referenced by many tags is a
    skewed key, which adaptive execution splits. Tags without a holder id
    need no join and stay out of its shuffle.
    """
    known = holders.select(F.col("id").alias("_holder"))
    named = tags.where("holderid IS NOT NULL").select("id", "holderid")
    unknown = named.join(known, F.col("holderid") == F.col("_holder"), "left_anti")
    unnamed = tags.where("holderid IS NULL").select("id", "holderid")
    return (unnamed.withColumn("reason", F.lit("no holder id"))
            .union(unknown.withColumn("reason", F.lit("unknown holder"))))


def holder_phone_duplicates(holders: DataFrame) -> DataFrame:
    """Normal-form phone numbers registered to two or more holders."""
    forms = (holders.select(phone_normal_form("phone").alias("phone"), "id")
             .where(F.col("phone").isNotNull() & (F.col("phone") != F.lit(""))))
    return (forms.groupBy("phone")
            .agg(F.count_distinct("id").alias("holders"),
                 F.array_sort(F.collect_set("id")).alias("holder_ids"))
            .where(F.col("holders") >= 2))


def late_transactions(source: DataFrame, threshold_seconds: int = 86_400) -> DataFrame:
    """Transactions that arrived after newer ones by more than ``threshold_seconds``.

    Ids grow with arrival. ``newest_before`` is the latest ``initiated`` among
    smaller ids, a running maximum computed over id ranges in parallel.
    """
    rows = source.select("id", "initiated", "isoffline").where(F.col("initiated").isNotNull())
    with_prior = running_max_before(rows, "id", "initiated", "newest_before")
    lateness = F.timestamp_diff("SECOND", F.col("initiated"), F.col("newest_before"))
    return (with_prior.withColumn("lateness_seconds", lateness.cast("bigint"))
            .where(F.col("lateness_seconds") > F.lit(threshold_seconds))
            .select("id", "initiated", "isoffline", "lateness_seconds"))


def day_offset(time_col: str, origin: datetime) -> tuple[Column, Column]:
    """Whole days from ``origin`` (floored) and whether the time is on a day edge."""
    x = F.timestamp_diff("MICROSECOND", ts_literal(origin), F.col(time_col))
    rem = F.pmod(x, F.lit(DAY_MICROS))
    return ((x - rem) / F.lit(DAY_MICROS)).cast("bigint"), rem == F.lit(0)


def window_coverage(source: DataFrame, first: datetime, last: datetime,
                    backfill_days: int = 30, key: str = "id",
                    time_column: str = "initiated") -> DataFrame:
    """How many distinct ids a chain of daily windowed loads covers 0, 1, 2... times.

    Run 0 at ``first`` backfills ``[first - backfill_days, first]``; run ``i``
    takes ``[first + (i-1) days, first + i days]``. Each id's count is plain
    arithmetic on its day offset, so no run table is joined to the rows.
    """
    runs = (last - first).days
    ids = source.select(key, time_column).distinct()
    q, edge = day_offset(time_column, first)
    in_backfill = ((q >= -backfill_days) & (q <= -1)) | ((q == 0) & edge)
    in_day_ahead = (q >= 0) & (q <= runs - 1)
    on_edge = edge & (q >= 1) & (q <= runs)
    times = (in_backfill.cast("int") + in_day_ahead.cast("int") + on_edge.cast("int"))
    times = F.when(F.col(time_column).isNull(), F.lit(0)).otherwise(times).cast("int")
    return ids.groupBy(times.alias("times_loaded")).agg(F.count(F.lit(1)).alias("rows"))


def run_sequence(source: DataFrame, first: datetime, last: datetime,
                 backfill_days: int = 30, key: str = "id",
                 time_column: str = "initiated") -> DataFrame:
    """Replay daily windowed loads; a run backfills while the target is empty.

    Distinct ids are counted per (day offset, on-edge) first; that histogram is
    as small as the data's span in days. Each histogram cell then feeds the
    runs whose daily or backfill window holds it, and the run-to-run choice is
    a running sum over the small run table.
    """
    runs = (last - first).days
    spark = source.sparkSession
    ids = source.select(key, time_column).distinct().where(F.col(time_column).isNotNull())
    q, edge = day_offset(time_column, first)
    hist = ids.groupBy(q.alias("q"), edge.alias("edge")).agg(F.count(F.lit(1)).alias("n"))
    # A cell at offset q lies in the daily window of run q+1, and also of run q
    # when it sits exactly on the edge; in backfill windows of runs q+1..q+30 likewise.
    daily_runs = F.when(F.col("edge"), F.array(F.col("q"), F.col("q") + 1)).otherwise(F.array(F.col("q") + 1))
    back_runs = F.sequence(F.when(F.col("edge"), F.col("q")).otherwise(F.col("q") + 1),
                           F.col("q") + F.lit(backfill_days))
    daily = (hist.select(F.explode(daily_runs).alias("run"), "n").groupBy("run")
             .agg(F.sum("n").alias("daily")))
    back = (hist.select(F.explode(back_runs).alias("run"), "n").groupBy("run")
            .agg(F.sum("n").alias("backfill")))
    plan = (spark.range(0, runs + 1).select(F.col("id").alias("run"))
            .join(daily, "run", "left").join(back, "run", "left")
            .fillna(0, ["daily", "backfill"]))
    order = Window.orderBy("run")
    # The target stays empty through every run before the first non-empty backfill.
    loaded_before = F.coalesce(
        F.sum("backfill").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    backfills = loaded_before == 0
    as_of = F.timestamp_add("DAY", F.col("run"), ts_literal(first))
    rows = F.when(backfills, F.col("backfill")).otherwise(F.col("daily")).cast("bigint")
    start = F.when(backfills, F.timestamp_add("DAY", F.lit(-backfill_days), as_of)) \
        .otherwise(F.timestamp_add("DAY", F.lit(-1), as_of))
    return (plan.select("run", as_of.alias("as_of"), start.alias("window_start"),
                        as_of.alias("window_end"), rows.alias("rows_loaded"))
            .withColumn("cumulative_rows",
                        F.sum("rows_loaded").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .drop("run"))


def window_preview(df: DataFrame, time_column: str, start: datetime, end: datetime,
                   n: int = 20, key: str = "id", columns: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in the window by (time, key), with 1-based positions.

    ``orderBy().limit()`` runs as a per-task top-n merged once, so only ``n``
    rows per task move; the position window then sees ``n`` rows.
    """
    columns = columns or [key, time_column]
    top = (df.where(between_inclusive(time_column, start, end))
           .orderBy(F.col(time_column), F.col(key)).limit(n).select(*columns))
    pos = F.row_number().over(Window.orderBy(F.col(time_column), F.col(key))).cast("int")
    return top.select(pos.alias("position"), *columns)

