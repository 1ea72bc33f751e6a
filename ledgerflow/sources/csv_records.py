"""CSV records of large files, read by many tasks at once.

Quoted text may hold line breaks, so whether a line begins a record depends on
all quotes before it, and a plain reader takes such a file in one task. Here
every task reads its own block of the file and notes, for each line, where its
record begins if the block starts outside quotes, and where if it starts
inside. The number of quotes in each block then says which of the two holds.
Only records of several lines have to be put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.sources.saved import saved

LINES = "file string, block long, value string, line long, inside boolean, odd boolean, outer long, inner long"


def _noted_lines(spark: SparkSession, path: str) -> DataFrame:
    """A stored table of the file's lines and their place in their block.

    ``inside``: the block's quotes before the line are odd in number; ``odd``:
    its own are. ``outer`` and ``inner`` number the last line up to this one
    that begins a record, if the block starts outside or inside quotes; -1 if
    the record began in an earlier block.
    """
    def note(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, quotes, line, begun = None, 0, 0, [-1, -1]
        for batch in batches:
            files, blocks = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            own = pc.count_substring(batch.column(2), '"').to_pylist()
            columns: list[list] = [[] for _ in range(5)]
            for here, count in zip(zip(files, blocks), own):
                if here != place:
                    place, quotes, line, begun = here, 0, 0, [-1, -1]
                begun[quotes % 2] = line
                for column, value in zip(columns, (line, quotes % 2 == 1, count % 2 == 1, *begun)):
                    column.append(value)
                quotes, line = quotes + count, line + 1
            types = (pa.int64(), pa.bool_(), pa.bool_(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *[pa.array(column, kind) for column, kind in zip(columns, types)]],
                [field.split()[0] for field in LINES.split(", ")])

    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    return saved(lines.mapInArrow(note, LINES), "csv-lines")


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of each CSV record under ``path``, without the files' header records.

    Columns: ``file`` and ``record``. Blank lines between records are skipped.
    A quote that is never closed makes the rest of its file one record.
    """
    lines = _noted_lines(spark, path)
    # One row per block of a file, as each task reads many lines.
    blocks = lines.groupBy("file", "block").agg(F.count_if("odd").alias("quotes"), F.max("outer").alias("outer"),
                                                F.max("inner").alias("inner"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opened = blocks.withColumn("opened", F.coalesce(F.sum("quotes").over(earlier) % 2 == 1, F.lit(False)))
    # The last record that begins in a block may go on in the blocks after it.
    last = F.when(F.col("opened"), F.col("inner")).otherwise(F.col("outer"))
    begun = F.when(last >= 0, F.struct(F.col("block").alias("block"), last.alias("line")))
    known = opened.select("file", "block", "opened", F.last(begun, ignorenulls=True).over(earlier).alias("before"))

    begins = F.when(F.col("opened"), F.col("inner")).otherwise(F.col("outer"))
    placed = lines.join(known, ["file", "block"]).select(
        "file", "value", "block", "line", "odd",
        F.when(begins >= 0, F.struct("block", begins.alias("line"))).otherwise(F.col("before")).alias("record_at"))
    alone = (F.col("record_at.block") == F.col("block")) & (F.col("record_at.line") == F.col("line")) & ~F.col("odd")
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    joined = (placed.filter(~alone).groupBy("file", "record_at")
              .agg(F.array_join(parts["value"], "\n", "").alias("value")))
    records = placed.filter(alone).select("file", "record_at", "value").union(joined)
    header = (F.col("record_at.block") == 0) & (F.col("record_at.line") == 0)
    return (records.filter(~header).select("file", F.regexp_replace("value", "\r$", "").alias("record"))
            .filter(F.col("record") != ""))
