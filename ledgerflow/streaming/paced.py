"""Narrow transaction load fed as a paced stream of bounded micro-batches.

Staged extract files are read as a file stream, one file per trigger, so a
micro-batch holds at most one file's rows (staging caps files at the batch
size). Source ids already seen are dropped by the stream's own state, which
survives restarts through the checkpoint. Each micro-batch takes the next
block of warehouse ids and is written once to its own folder; a commit marker
beside the stream's checkpoint records the batch's last id (see
``streaming.ledger``). A batch replayed after a failure writes a new attempt
with the same block of ids, and readers take one committed attempt per batch,
so the target ends the same however often the stream stops and restarts.

Small micro-batches take their time from planning and commits, not from rows.
``catch_up`` therefore loads a staged backlog in lanes: each is a stream of its
own with its own source ids, and all fill one target.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.loads import as_narrow
from ledgerflow.operators.sequence import dense_ids_bounded
from ledgerflow.operators.targets import NARROW, NARROW_SPEC
from ledgerflow.session import session_with
from ledgerflow.sources.schemas import SWITCH_TXNS
from ledgerflow.sources.staging import stage_extract
from ledgerflow.streaming.ledger import BatchLedger, attempt_path, new_attempt, read_committed

BATCH_ROWS = 2000
INTERVAL = "10 seconds"
# A source id's lane depends on this number, so a load keeps it for good.
LANES = 8

# The default store copies all ids seen so far in every micro-batch; this one writes the new ones only.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class IdBlocks:
    """Hands each micro-batch the next block of warehouse ids.

    A block is recorded before its rows are written. A replayed batch has the
    same rows and gets its block again, so ids stay dense.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, last_id: int):
        self.record = BatchLedger(spark, f"{checkpoint.rstrip('/')}/id_blocks")
        committed = BatchLedger(spark, ledger_folder(checkpoint)).committed()
        self.ends = {n: end for n, (_, end) in (committed | self.record.committed()).items()}
        self.last = max(self.ends.values(), default=last_id)
        self.lock = threading.Lock()

    def before(self, number: int, rows: int) -> int:
        """The id before the first one of micro-batch ``number``, which has ``rows`` rows."""
        with self.lock:
            if number not in self.ends:
                self.record.mark(number, new_attempt(), self.last + rows)
                self.last += rows
                self.ends[number] = self.last
            return self.ends[number] - rows


def start_paced_load(spark: SparkSession, stage_path: str, target: str, checkpoint: str,
                     department: str = "bespoke", last_id: int = 0,
                     interval: str = INTERVAL, available_now: bool = False,
                     query_name: str | None = None):
    """Start the stream; returns the ``StreamingQuery``.

    ``available_now`` consumes everything staged and stops, still one file
    per micro-batch (for tests and catch-up runs).
    """
    writer = _writer(session_with(spark, STATE_CONF), stage_path, target, checkpoint, checkpoint,
                     department, IdBlocks(spark, checkpoint, last_id))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def stage_lanes(df: DataFrame, path: str, rows_per_file: int = BATCH_ROWS) -> str:
    """Stage one delivery for ``catch_up``, each source id in the lane it always has."""
    lane = F.pmod(F.xxhash64("id"), F.lit(LANES)).cast("int")
    return stage_extract(df.withColumn("lane", lane), path, rows_per_file=rows_per_file, split="lane")


def catch_up(spark: SparkSession, stage_path: str, target: str, checkpoint: str,
             department: str = "bespoke", last_id: int = 0) -> None:
    """Load all deliveries that ``stage_lanes`` put in folders under ``stage_path``.

    The lanes run at once, each one file per micro-batch, and this returns when
    all have ended. After a stop, calling it again goes on where each lane was.
    """
    # A lane's micro-batch is small: one task keeps its part of the ids.
    session = session_with(spark, {**STATE_CONF, "spark.sql.shuffle.partitions": "1"})
    blocks = IdBlocks(spark, checkpoint, last_id)
    running = [_writer(session, f"{stage_path}/*/lane={lane}", target, checkpoint, f"{checkpoint}/lane-{lane}",
                       department, blocks, lane, LANES).trigger(availableNow=True).start() for lane in range(LANES)]
    try:
        for query in running:
            query.awaitTermination()
    finally:
        for query in running:
            query.stop()


def _writer(session: SparkSession, stage_path: str, target: str, checkpoint: str, progress: str,
            department: str, blocks: IdBlocks, lane: int = 0, lanes: int = 1):
    """One stream into the target; ``progress`` is its own checkpoint, ``checkpoint`` the load's."""
    stream = (session.readStream.schema(SWITCH_TXNS).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true")
              .parquet(stage_path).select(*NARROW_SPEC.source_columns).dropDuplicates(["id"]))
    # Shaped here once; a micro-batch then only adds its ids.
    shaped = as_narrow(stream, department, F.lit(None))
    ledger = BatchLedger(session, ledger_folder(checkpoint))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        number, attempt = batch_id * lanes + lane, new_attempt()
        # A micro-batch holds at most one staged file's rows: one output file.
        batch = batch.coalesce(1).persist()
        try:
            rows = batch.count()
            before = blocks.before(number, rows)
            (dense_ids_bounded(batch, "department_table_id", before, "id")
             .write.mode("errorifexists").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
             .parquet(attempt_path(target, number, attempt)))
        finally:
            batch.unpersist()
        ledger.mark(number, attempt, before + rows)

    return shaped.writeStream.foreachBatch(write_batch).option("checkpointLocation", progress)


def ledger_folder(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/batch_last_ids"


def read_paced_target(spark: SparkSession, target: str, checkpoint: str) -> DataFrame:
    """The narrow rows of every committed micro-batch, in the narrow column order."""
    rows = read_committed(spark, target, BatchLedger(spark, ledger_folder(checkpoint)), NARROW)
    if rows is None:
        return spark.createDataFrame([], NARROW)
    return rows.select(*NARROW.fieldNames())
