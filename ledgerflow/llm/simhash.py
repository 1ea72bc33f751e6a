"""Near-duplicate documents by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in at most ``distance`` bits are
linked; linked documents, directly or through others, form a group.

Finding links compares no pair of unrelated fingerprints. With at most four
differing bits over three segments, some segment differs in at most one bit.
So each fingerprint is indexed under every segment with one bit left out (64
signatures), fingerprints that share a signature are joined, and the full
distance is verified in the join itself.

A signature shared by very many fingerprints marks a dense cluster, where
pairs would grow with the square of its size. Such fingerprints are linked
through midpoints instead: two are within four bits exactly when flipping up
to two bits of each can give the same value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.window import Window

from ledgerflow.operators.components import connected_components
from ledgerflow.llm.text import ASCII_LOWER, utf8
from ledgerflow.sources.saved import saved

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
DENSE_SIGNATURE = 2000
HASHES_AT_ONCE = 1 << 18


def fingerprint_of(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of lower-cased word shingles, as a signed 64-bit integer.

    A bit is set when more than half of the shingle hashes have it. A text
    shorter than a shingle is one shingle; a text without words gives 0.
    """
    words = text.translate(ASCII_LOWER).split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for first in range(0, shingles, HASHES_AT_ONCE):
        last = min(first + HASHES_AT_ONCE, shingles)
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
                              for i in range(first, last)), "<u8", last - first)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<i8")[0])


def fingerprint(text: str | Column = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text; null reads as empty."""
    @arrow_udf("bigint")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(text, shingle_words) for text in utf8(texts)], pa.int64())

    return compute(text)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _segments(distance: int) -> list[range]:
    """The fewest segments of which one must differ in at most one bit."""
    count = distance // 2 + 1
    return [range(64 * i // count, 64 * (i + 1) // count) for i in range(count)]


def close_fingerprints(fingerprints: DataFrame, distance: int = MAX_DISTANCE,
                       dense_signature: int = DENSE_SIGNATURE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of column
    ``fingerprint`` within ``distance`` bits of each other.

    Outside dense clusters these are all such pairs. Inside one, members are
    linked to the smallest member around each midpoint, which connects the
    same values with far fewer links.
    """
    masks = []
    for segment in _segments(distance):
        whole = sum(1 << bit for bit in segment)
        masks += [F.struct(F.lit(bit).alias("bit"), F.lit(_signed(whole & ~(1 << bit))).alias("kept"),
                           F.lit(_signed(whole)).alias("segment"), F.lit(bit == segment[0]).alias("first"))
                  for bit in segment]
    variants = fingerprints.select("fingerprint", F.explode(F.array(*masks)).alias("mask"))
    signatures = variants.select("fingerprint", "mask.bit", "mask.segment", "mask.first",
                                 F.col("fingerprint").bitwiseAND(F.col("mask.kept")).alias("rest"))
    same = Window.partitionBy("bit", "rest")
    sized = signatures.withColumn("members", F.count("*").over(same))
    sparse = sized.filter(F.col("members").between(2, dense_signature))
    differing = F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))
    # Equal segments share every signature of the segment; only its first counts.
    pairs = (sparse.alias("x").join(sparse.alias("y"), [
                 F.col("x.bit") == F.col("y.bit"), F.col("x.rest") == F.col("y.rest"),
                 F.col("x.fingerprint") < F.col("y.fingerprint"), F.bit_count(differing) <= distance,
                 F.col("x.first") | (differing.bitwiseAND(F.col("x.segment")) != 0)])
             .select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b")))

    dense = sized.filter(F.col("members") > dense_signature).select("fingerprint").distinct()
    return pairs.union(_midpoint_links(dense, distance))


def _midpoint_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links each value to the smallest value that shares a midpoint with it."""
    if distance % 2:
        raise ValueError("midpoints need an even distance")
    flips = {0}
    for _ in range(distance // 2):
        flips |= {flip ^ (1 << bit) for flip in flips for bit in range(64)}
    flip_table = fingerprints.sparkSession.createDataFrame([(_signed(flip),) for flip in sorted(flips)], "flip long")
    around = (fingerprints.crossJoin(F.broadcast(flip_table))
              .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("midpoint")))
    smallest = around.groupBy("midpoint").agg(F.min("fingerprint").alias("a"), F.count("*").alias("members"))
    return (around.join(smallest.filter("members > 1"), "midpoint").filter("a <> fingerprint")
            .select("a", F.col("fingerprint").alias("b")).distinct())


def _grouped(rows: DataFrame, distance: int) -> DataFrame:
    """``fingerprint``, ``root`` of the fingerprints that have links."""
    distinct = saved(rows.select("fingerprint").distinct(), "fingerprints")
    return saved(connected_components(close_fingerprints(distinct, distance))
                 .toDF("fingerprint", "root"), "fingerprint-groups")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          distance: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, ``fingerprint`` (signed 64-bit) and ``component_id`` per document.

    ``component_id`` is the smallest doc_id of the document's group, and its
    own for a document without near copies; null only where no member has a
    doc_id. Texts without words (null, empty, blank) share fingerprint 0.
    Repeated rows come out as often as they went in.
    """
    rows = saved(docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")), "fingerprinted")
    groups = _grouped(rows, distance)
    # One row per distinct fingerprint: copies never meet in one task.
    firsts = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    rooted = (firsts.join(groups, "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_fingerprint = saved(rooted.join(smallest, "root").select("fingerprint", "component_id"), "component-ids")
    return rows.join(by_fingerprint, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                      distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept.

    The document with the smallest doc_id stays (a null doc_id only where
    there is no other); of rows repeated whole, one stays.
    """
    numbered = saved(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row"),
                                 fingerprint(docs["text"], shingle_words).alias("fingerprint")), "numbered")
    groups = _grouped(numbered, distance)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    firsts = (numbered.select("fingerprint", "row", "doc.doc_id")
              .groupBy("fingerprint").agg(F.min(order).alias("first")))
    stay = (firsts.join(groups, "fingerprint", "left")
            .groupBy(F.coalesce("root", "fingerprint")).agg(F.min("first").alias("first"))
            .select("first.row"))
    # One join method at every size.
    return numbered.join(saved(stay, "group-firsts").hint("merge"), "row", "left_semi").select("doc.*")
