"""Running spend per customer over a purchase feed read as a stream.

The stream keeps, per customer, the running total of prices and the budget
of the lowest line number seen so far, in the state store (lines may arrive
in any order). Each micro-batch's changed customers are written once to the
batch's own folder and committed by a marker (``streaming.ledger``), so a
replay after a restart adds an attempt that readers never count twice. The
report takes each customer's latest state; ``compact_updates`` folds the
updates into a snapshot so that reports stay cheap on a long-running stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.schemas import PURCHASE_LINES
from ledgerflow.streaming.ledger import BatchLedger, attempt_path, new_attempt, read_committed

# Rows a micro-batch writes: each changed customer's running state.
UPDATES = "customer_name string, spent decimal(28,2), budget decimal(18,2)"


def start_budget_stream(spark: SparkSession, feed_path: str, output: str, checkpoint: str,
                        files_per_trigger: int | None = None, available_now: bool = False,
                        interval: str = "1 minute"):
    reader = spark.readStream.schema(PURCHASE_LINES).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    totals = (reader.parquet(feed_path).where(F.col("customer_name").isNotNull())
              .groupBy("customer_name")
              .agg(F.sum("price").alias("spent"), F.min_by("budget", "line_no").alias("budget")))

    ledger = BatchLedger(spark, ledger_folder(checkpoint))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = new_attempt()
        batch.write.mode("errorifexists").parquet(attempt_path(output, batch_id, attempt))
        ledger.mark(batch_id, attempt)

    writer = (totals.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def ledger_folder(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/batch_commits"


def snapshot_ledger_folder(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/snapshot_commits"


def _latest_states(spark: SparkSession, output: str, checkpoint: str) -> DataFrame | None:
    """Each customer's latest (spent, budget, batch_id): the newest snapshot
    plus the committed updates of later batches."""
    snaps = BatchLedger(spark, snapshot_ledger_folder(checkpoint)).committed()
    upto = max(snaps) if snaps else -1
    parts = []
    if snaps:
        attempt = snaps[upto][0]
        parts.append(spark.read.schema(UPDATES + ", batch_id bigint")
                     .parquet(f"{output.rstrip('/')}/snapshot={upto}/attempt={attempt}"))
    updates = read_committed(spark, output, BatchLedger(spark, ledger_folder(checkpoint)), UPDATES)
    if updates is not None:
        parts.append(updates.where(F.col("batch_id") > F.lit(upto))
                     .select("customer_name", "spent", "budget", F.col("batch_id").cast("bigint")))
    if not parts:
        return None
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return (rows.groupBy("customer_name")
            .agg(F.max_by(F.struct("spent", "budget", "batch_id"), "batch_id").alias("s"))
            .select("customer_name", "s.spent", "s.budget", "s.batch_id"))


def compact_updates(spark: SparkSession, output: str, checkpoint: str) -> int | None:
    """Fold all committed updates into a snapshot of each customer's latest
    state and commit it; later reports read the snapshot plus newer updates
    only. Returns the batch the snapshot covers (None when there is nothing).
    Nothing is deleted: older files are simply no longer read."""
    committed = BatchLedger(spark, ledger_folder(checkpoint)).committed()
    states = _latest_states(spark, output, checkpoint)
    if not committed or states is None:
        return None
    upto = max(committed)
    attempt = new_attempt()
    states.where(F.col("batch_id") <= F.lit(upto)).write.mode("errorifexists").parquet(
        f"{output.rstrip('/')}/snapshot={upto}/attempt={attempt}")
    BatchLedger(spark, snapshot_ledger_folder(checkpoint)).mark(upto, attempt)
    return upto


def over_first_budget_from_stream(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """Customers whose running total exceeds their first line's budget."""
    latest = _latest_states(spark, output, checkpoint)
    if latest is None:
        return spark.createDataFrame([], "customer_name string, budget decimal(18,2), "
                                         "total_spent decimal(38,2)")
    total = F.coalesce(F.col("spent"), F.lit(0)).cast("decimal(38,2)")
    return (latest.select("customer_name", F.col("budget").cast("decimal(18,2)").alias("budget"),
                          total.alias("total_spent"))
            .where(F.col("budget").isNotNull() & (F.col("total_spent") > F.col("budget"))))
