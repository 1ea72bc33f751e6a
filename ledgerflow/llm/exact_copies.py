"""Exact duplicates by Grace hashing: equal texts, compared in full.

Texts are dealt by hash to spill files in the shared folder, so that equal
texts meet in one bucket. A bucket small enough goes to one task, which finds
its copies with an open-addressing table. Larger ones are dealt again.

A text with very many copies fills its bucket whatever the hash. Its records
are therefore spread over several tables first: each leaves one record of the
text, and only those go into the next round. Tasks that read the documents
merge the copies they see in the same way, before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import ASCII_LOWER, utf8
from ledgerflow.llm.tokens import small_batches
from ledgerflow.sources.saved import saved

# Bytes of distinct text that one table holds.
TABLE_BYTES = 64 << 20
READ = "row long, doc_id {id_type}, entry long, text_sha256 binary, hash long, size long, content binary"
MERGED = "entry long, first long, hash long, size long, content binary"


class ContentTable:
    """Open addressing with linear probing over whole contents."""

    def __init__(self) -> None:
        self.slots: list[tuple | None] = [None] * 1024
        self.used = self.bytes = 0

    def _slot(self, hashed: int, content: bytes) -> int:
        """Where ``content`` is, or the free slot where it belongs."""
        last = len(self.slots) - 1
        at = hashed & last
        while (held := self.slots[at]) and (held[0] != hashed or held[1] != content):
            at = (at + 1) & last
        return at

    def first(self, hashed: int, content: bytes, value: object) -> object:
        """The value that equal content was added with; adds it with ``value`` if new."""
        at = self._slot(hashed, content)
        if held := self.slots[at]:
            return held[2]
        self.slots[at] = (hashed, content, value)
        self.used += 1
        self.bytes += len(content)
        if 2 * self.used > len(self.slots):
            entries = [held for held in self.slots if held]
            self.slots = [None] * (2 * len(self.slots))
            for entry in entries:
                self.slots[self._slot(*entry[:2])] = entry
        return value


def _hashed(digest: bytes) -> int:
    return int.from_bytes(digest[:8]) >> 1


def read_texts(docs: DataFrame, table_bytes: int) -> DataFrame:
    """A stored table of all documents, each with the ``entry`` that stands for its text.

    Only rows that are their own entry carry the text, A-Z in lower case.
    """
    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentTable()
        for whole in batches:
            for batch in small_batches(whole, 2):
                columns: list[list] = [[] for _ in range(5)]
                for row, text in zip(batch.column(0).to_pylist(), utf8(batch.column(2))):
                    content = text.translate(ASCII_LOWER)
                    digest = sha256(content).digest()
                    if table.bytes > table_bytes:
                        table = ContentTable()
                    entry = table.first(_hashed(digest), content, row)
                    record = (entry, digest, _hashed(digest), len(content), content if entry == row else None)
                    for column, value in zip(columns, record):
                        column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.binary()),
                     pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.binary())],
                    ["row", "doc_id", "entry", "text_sha256", "hash", "size", "content"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", docs["text"].cast("string"))
    return saved(rows.mapInArrow(merge, READ.format(id_type=id_type)), "texts")


def dealt(records: DataFrame, level: int, table_bytes: int) -> tuple[DataFrame, int]:
    """``records`` with the table (``slot``) that takes each, and the number of tables.

    A bucket that holds too much for one table gets several, and its records
    are ``unfinished``: copies may be left in different tables. Buckets of up
    to three records always count as small enough, whatever their length.
    """
    total = records.agg(F.sum("size")).first()[0] or 0
    buckets = max(int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + 2 * total // table_bytes)
    bucket = F.pmod(F.xxhash64("hash", F.lit(level)), F.lit(buckets))
    needed = F.least(F.ceil(F.sum("size") / table_bytes), F.floor(F.count("*") / 2))
    # At most one row per ``table_bytes`` of text.
    large = (records.groupBy(bucket.alias("bucket")).agg(needed.alias("tables"))
             .filter("tables > 1").orderBy("bucket").collect())
    extra, slots = [], buckets
    for row in large:
        extra.append((row.bucket, slots, row.tables))
        slots += row.tables
    extra = records.sparkSession.createDataFrame(extra, "bucket long, first_slot long, tables long")
    spread = F.col("first_slot") + F.pmod(F.xxhash64("entry", F.lit(level)), "tables")
    return (records.withColumn("bucket", bucket).join(F.broadcast(extra), "bucket", "left")
            .withColumn("slot", F.coalesce(spread, "bucket").cast("int"))
            .withColumn("unfinished", F.col("tables").isNotNull())), slots


def merge_copies(records: DataFrame) -> DataFrame:
    """Each ``entry`` with the ``first`` one of equal text in its table.

    Unfinished records that stay keep their text for the next round.
    """
    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentTable()
        for batch in batches:
            entries, hashes, contents, unfinished = (batch[name].to_pylist() for name in ("entry", "hash", "content", "unfinished"))
            firsts = [table.first(*record) for record in zip(hashes, contents, entries)]
            again = [content if more and entry == first else None
                     for content, more, entry, first in zip(contents, unfinished, entries, firsts)]
            yield pa.RecordBatch.from_arrays(
                [batch["entry"], pa.array(firsts, pa.int64()), batch["hash"], batch["size"], pa.array(again, pa.binary())],
                ["entry", "first", "hash", "size", "content"])

    return records.select("entry", "hash", "size", "content", "unfinished").mapInArrow(merge, MERGED)


def exact_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document: doc_id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; null reads
    as empty. Of equal texts the document with the largest doc_id stays, one
    without a doc_id only where all lack one; of rows repeated whole, one
    stays. ``text_sha256`` is the digest of the lower-cased text. Other
    columns are ignored; an empty table gives no rows.
    """
    texts = read_texts(docs, table_bytes)
    records = texts.filter("content IS NOT NULL").select("entry", "hash", "size", "content")
    groups, level = None, 0
    while groups is None or not records.isEmpty():
        spilled, slots = dealt(records, level, table_bytes)
        merged = saved(merge_copies(spilled.repartitionById(slots, "slot")), "merged-texts")
        found = merged.select("entry", F.col("first").alias("root"))
        if groups is None:
            groups = found
        else:
            later = found.toDF("root", "later").hint("merge")
            groups = groups.join(later, "root", "left").select("entry", F.coalesce("later", "root").alias("root"))
        records = merged.filter("content IS NOT NULL").select("entry", "hash", "size", "content")
        level += 1

    # Rows without text from here on; one join method at every size.
    order = F.struct("doc_id", "row")
    entries = texts.groupBy("entry").agg(F.max(order).alias("last"), F.count("*").alias("copies"))
    rooted = saved(entries.join(groups.hint("merge"), "entry"), "text-groups")
    sizes = rooted.groupBy("root").agg(F.max("last").alias("stays"), F.sum("copies").alias("group_size"))
    by_entry = rooted.select("entry", "root").join(sizes.hint("merge"), "root")
    return (texts.select("row", "doc_id", "entry", "text_sha256").join(by_entry.hint("merge"), "entry")
            .select("doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256"))
