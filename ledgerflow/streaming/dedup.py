"""A deduplicated staged table kept by a stream over staged extract files.

Each id is kept once across all files and restarts: the stream's state
remembers every id it has emitted, and the file sink commits each
micro-batch atomically through its metadata log, so readers never see a
partial batch and a replayed batch is not written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerflow.sources.schemas import SWITCH_TXNS


def start_dedup_stream(spark: SparkSession, stage_path: str, output: str, checkpoint: str,
                       schema: StructType = SWITCH_TXNS, key: str = "id",
                       files_per_trigger: int | None = None, available_now: bool = False,
                       interval: str = "1 minute"):
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(stage_path).dropDuplicates([key])
    writer = (stream.writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_dedup_output(spark: SparkSession, output: str, schema: StructType = SWITCH_TXNS) -> DataFrame:
    return spark.read.schema(schema).parquet(output)
