"""Phrases that stick together, mined as relations of occurrences (SETM).

The stored relation lists where words occur, in order of text piece and
position. Neighbours in it are joined to phrases one word longer, phrases are
counted in groups, and the relation is reduced to places where frequent
phrases lie before the next length is tried: a phrase can't be more frequent
than its parts.

Words are numbered by a 64-bit hash of language and word; while they are
counted, two words with one number are noticed and another numbering is used.
The reduction looks frequent phrases up in a bitmap of fixed size. Where its
bits collide, some rare phrases stay in the relation a little longer, until
they are counted: results are exact at any size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.llm.text import ASCII_LOWER
from ledgerflow.llm.tokens import small_batches
from ledgerflow.sources.saved import saved

MIN_COUNT = 10
MAX_WORDS = 3
# A phrase is dropped if a longer one takes this percentage of its occurrences.
ABSORBED_PERCENT = 50
FIRST = 2000
RANKED_PARTS = 32
NO_LANGUAGE = "und"

# Punctuation and line breaks end a piece of text.
PIECE_BYTES = ASCII_LOWER.translate(bytes(
    0x0A if chr(b) in ".,;:!?\n\x0b\x0c\r" else 0x20 if chr(b) == "\t" else b for b in range(256)))
TEXT_BYTES = 4 << 20
# Words in which a task counts phrases before it passes them on.
COUNTED_AT_ONCE = 1 << 20
# Words in a row of the stored relation: Parquet needs many rows to a page.
ROW_WORDS = 1 << 13
BITMAP_BITS = 1 << 27
# Stands between pieces in the relation.
BORDER = 0


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and where a new piece begins among them."""
    _, offsets, data = texts.buffers()
    lowered = pa.py_buffer(data.to_pybytes().translate(PIECE_BYTES)) if data else data
    pieces = pc.split_pattern(pa.StringArray.from_buffers(len(texts), offsets, lowered), "\n").flatten()
    split = pc.split_pattern(pieces, " ")
    words = split.flatten()
    found = pc.not_equal(words, "")
    piece = np.repeat(np.arange(len(pieces)), pc.list_value_length(split).to_numpy())[found.to_numpy(zero_copy_only=False)]
    return words.filter(found), np.flatnonzero(np.diff(piece)) + 1


def texts_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """Languages (first column) with some of their texts (second column)."""
    for whole in batches:
        for batch in small_batches(whole, 1, TEXT_BYTES):
            for lang in batch.column(0).unique():
                yield lang.as_py(), batch.column(1).filter(pc.equal(batch.column(0), lang))


def numbers(lang: str, words: pa.Array, numbering: int) -> np.ndarray:
    """The number of each word; never ``BORDER``."""
    seed = xxhash.xxh64_intdigest(lang.encode(), numbering)
    hashes = (xxhash.xxh64_intdigest(word, seed) or 1 for word in words.cast(pa.binary()).to_pylist())
    return np.fromiter(hashes, np.uint64, len(words)).view(np.int64)


def word_counts(docs: DataFrame, numbering: int) -> DataFrame:
    """A stored table of all words: ``w0`` (the number), lang, ``phrase`` and its count ``a``.

    ``clash`` is true if another word has the same number.
    """
    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in texts_by_language(batches):
            counts = words_of(texts)[0].value_counts()
            words = counts.field("values")
            yield pa.RecordBatch.from_pydict({
                "w0": numbers(lang, words, numbering), "lang": pa.array([lang] * len(words), pa.string()),
                "phrase": words, "a": counts.field("counts")})

    word = F.struct("lang", "phrase")
    counted = (docs.mapInArrow(tally, "w0 long, lang string, phrase string, a long").groupBy("w0")
               .agg(F.sum("a").alias("a"), F.min(word).alias("word"), F.max(word).alias("other")))
    return saved(counted.select("w0", "word.*", "a", (F.col("word") != F.col("other")).alias("clash")), "words")


def starts_of(words: np.ndarray, length: int) -> np.ndarray:
    """Where ``length`` neighbouring words begin that no border parts."""
    found = words != BORDER
    whole = found[:max(len(words) - length + 1, 0)].copy()
    for later in range(1, length):
        whole &= found[later:later + len(whole)]
    return np.flatnonzero(whole)


def distinct_phrases(words: np.ndarray, length: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The phrases of ``length`` words, one array per word, and how often each occurs."""
    coded, starts = pa.array(words).dictionary_encode(), starts_of(words, length)
    codes, dictionary = coded.indices.to_numpy(), coded.dictionary.to_numpy()
    keys, shorter = codes[starts].astype(np.int64), []
    for later in range(1, length):
        if later > 1:
            known, keys = np.unique(keys, return_inverse=True)
            shorter.append(known)
        keys *= len(dictionary)
        keys += codes[starts + later]
    keys, counts = np.unique(keys, return_counts=True)
    columns = []
    for later in range(1, length):
        columns.append(dictionary[keys % len(dictionary)])
        keys //= len(dictionary)
        if shorter:
            keys = shorter.pop()[keys]
    return [dictionary[keys], *reversed(columns)], counts


def bits_of(columns: list[np.ndarray]) -> np.ndarray:
    """The bit that stands for each phrase in a bitmap."""
    mixed = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        mixed = (mixed ^ column.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return (mixed % np.uint64(BITMAP_BITS)).astype(np.int64)


def bitmap_of(phrases: DataFrame, length: int) -> Broadcast:
    """A bitmap of ``BITMAP_BITS`` bits in which every one of ``phrases`` is set."""
    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Spark's bitmaps count bits from 1.
            yield pa.RecordBatch.from_pydict({"bit": bits_of([column.to_numpy() for column in batch.columns]) + 1})

    bits = phrases.select(*[f"w{i}" for i in range(length)]).mapInArrow(locate, "bit long")
    parts = (bits.groupBy(F.bitmap_bucket_number("bit").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for part in parts:
        bitmap[(part["part"] - 1) * len(part.bits):][:len(part.bits)] = np.frombuffer(part.bits, np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(bitmap)


def where_frequent(words: np.ndarray, length: int, bitmap: np.ndarray) -> np.ndarray:
    """The stretches of ``words`` in which all phrases of ``length`` words are in ``bitmap``."""
    starts = starts_of(words, length)
    bits = bits_of([words[starts + later] for later in range(length)])
    starts = starts[bitmap[bits >> 3] >> (bits & 7) & 1 == 1]
    # The last phrase of a stretch brings its other words and a border.
    last = np.append(np.diff(starts) != 1, True)[:len(starts)]
    taken = np.where(last, length + 1, 1)
    ends = np.cumsum(taken)
    places = np.repeat(starts - ends + taken, taken) + np.arange(taken.sum())
    stretches = words[np.minimum(places, len(words) - 1)]
    stretches[ends[last] - 1] = BORDER
    return stretches


def cut(words: np.ndarray, size: int) -> list[np.ndarray]:
    """``words`` in parts of about ``size`` words, each ending with a border."""
    ends = np.flatnonzero(words == BORDER) + 1
    cuts = np.unique(ends[np.searchsorted(ends, np.arange(size, len(words), size))])
    return np.split(words, cuts[cuts < len(words)])


def relation_rows(words: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"words": pa.array([row.tobytes() for row in cut(words, ROW_WORDS)], pa.binary())})


def related_words(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The words in stored rows of the relation, many rows at a time."""
    for batch in batches:
        offsets, data = batch.column(0).buffers()[1:]
        yield from cut(np.frombuffer(data, np.int64, np.frombuffer(offsets, np.int32)[batch.num_rows] // 8), COUNTED_AT_ONCE)


def occurrences(docs: DataFrame, numbering: int, frequent: Broadcast) -> DataFrame:
    """The stored relation: ``words`` holds the numbers of frequent words in the order
    of piece and position, with a border wherever neighbours weren't neighbours in the text."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in texts_by_language(batches):
            words, begins = words_of(texts)
            coded = words.dictionary_encode()
            placed = np.insert(numbers(lang, coded.dictionary, numbering)[coded.indices.to_numpy()], begins, BORDER)
            yield relation_rows(where_frequent(placed, 1, frequent.value))

    return saved(docs.mapInArrow(read, "words binary"), "occurrences")


def reduced(relation: DataFrame, length: int, frequent: Broadcast) -> DataFrame:
    """The stored relation, reduced to places of frequent phrases of ``length`` words."""
    def reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in related_words(batches):
            yield relation_rows(where_frequent(words, length, frequent.value))

    return saved(relation.mapInArrow(reduce, "words binary"), "occurrences")


def phrase_counts(relation: DataFrame, length: int, min_count: int) -> DataFrame:
    """A stored table of phrases (``w0``, ``w1``, ...) with a count ``a`` of at least ``min_count``."""
    names = [f"w{i}" for i in range(length)]

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in related_words(batches):
            columns, counts = distinct_phrases(words, length)
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in (*columns, counts)], [*names, "a"])

    partial = relation.mapInArrow(tally, ", ".join(f"{name} long" for name in (*names, "a")))
    return saved(partial.groupBy(*names).agg(F.sum("a").alias("a")).filter(F.col("a") >= min_count), "phrases")


def _part(phrases: DataFrame, first: int, length: int, count_name: str) -> DataFrame:
    """``phrases`` of ``length`` words, named to join as words ``first`` onwards of longer ones."""
    words = [F.col(f"w{i}").alias(f"w{first + i}") for i in range(length)]
    return phrases.select(*words, F.col("a").alias(count_name), F.col("phrase").alias(f"{count_name}_phrase"),
                          F.col("lang").alias(f"{count_name}_lang")).hint("merge")


def scored(phrases: dict[int, DataFrame], length: int) -> DataFrame:
    """Phrases of ``length`` words with their text and their weakest cut (``l``, ``r``, ``score``)."""
    names, table, cuts = [f"w{i}" for i in range(length)], phrases[length], []
    for cut in range(1, length):
        table = (table.join(_part(phrases[cut], 0, cut, f"l{cut}"), names[:cut])
                 .join(_part(phrases[length - cut], cut, length - cut, f"r{cut}"), names[cut:]))
        # Whole numbers of up to 38 digits.
        score = F.expr(f"CAST(1000000 AS DECIMAL(38, 0)) * a * a DIV (CAST(l{cut} AS DECIMAL(20, 0)) * r{cut})")
        cuts.append(F.struct(score.alias("score"), F.lit(cut).alias("cut"), F.col(f"l{cut}").alias("l"), F.col(f"r{cut}").alias("r")))
    text = F.concat_ws(" ", "l1_phrase", "r1_phrase")
    return (table.withColumn("weakest", F.array_min(F.array(*cuts)))
            .select(*names, "a", F.col("l1_lang").alias("lang"), text.alias("phrase"), "weakest.l", "weakest.r", "weakest.score"))


def not_absorbed(candidates: dict[int, DataFrame], length: int, percent: int) -> DataFrame:
    """Candidates of ``length`` words that no longer candidate takes ``percent`` of the occurrences of."""
    names, table = [f"w{i}" for i in range(length)], candidates[length]
    longer = [candidates[more].select(*[F.col(f"w{first + i}").alias(f"w{i}") for i in range(length)], F.col("a").alias("longer"))
              for more in candidates if more > length for first in range(more - length + 1)]
    if longer:
        around = longer[0]
        for other in longer[1:]:
            around = around.union(other)
        most = around.groupBy(*names).agg(F.max("longer").alias("longer")).hint("merge")
        table = table.join(most, names, "left").filter(F.coalesce(100 * F.col("longer") < percent * F.col("a"), F.lit(True)))
    return table.select("lang", "phrase", "a", "l", "r", "score")


def first_of_each(rows: DataFrame, group: str, order: list[Column], first: int) -> DataFrame:
    """The ``first`` rows of each group with their ``rank``; groups are cut down in parts before."""
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    place = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order))
    few = rows.withColumn("part", part).withColumn("place", place).filter(F.col("place") <= first)
    return (few.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("long"))
            .filter(F.col("rank") <= first).drop("part", "place"))


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                 absorbed_percent: int = ABSORBED_PERCENT, first: int = FIRST) -> DataFrame:
    """Each language's phrases whose words occur together more than apart.

    Phrases of 2 to ``max_words`` words lie within a piece of text between
    punctuation or line breaks; A-Z are lower-cased. ``score`` is a million
    times a * a / (l * r), rounded down, where ``a``, ``l`` and ``r`` count
    the phrase and its two parts at the cut that gives the lowest score. ``n``
    counts the language's words. Ties in score and ``a`` go by the phrase's bytes.

    Null text holds no words; a null lang is ``und``. Repeated rows count as
    often as they come; other columns are ignored; an empty table, or one
    without frequent phrases, gives no rows.
    """
    docs = docs.select(F.coalesce(docs["lang"], F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    for numbering in count():
        words = word_counts(docs, numbering)
        if words.filter("clash").isEmpty():
            break
    phrases = {1: words.filter(F.col("a") >= min_count).drop("clash")}
    relation = occurrences(docs, numbering, bitmap_of(phrases[1], 1))
    candidates = {}
    for length in range(2, max_words + 1):
        phrases[length] = phrase_counts(relation, length, min_count)
        candidates[length] = phrases[length] = saved(scored(phrases, length), "scored-phrases")
        if length < max_words:
            relation = reduced(relation, length, bitmap_of(phrases[length], length))

    rows = None
    for length in candidates:
        kept = not_absorbed(candidates, length, absorbed_percent)
        rows = kept if rows is None else rows.union(kept)
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    ranked = first_of_each(rows, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], first)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
