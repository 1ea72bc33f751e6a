"""Benchmark decontamination: find test questions and answers inside documents.

All items go into one Aho-Corasick automaton over normalised words, and each
document is scanned once for every item at the same time. Words are runs of
ASCII letters (in lower case), digits and non-ASCII characters, so case and
punctuation don't hide a passage; hits are mapped back to the original text.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerflow.llm.text import WORD_BYTES, code_points, utf8

WINDOW_WORDS = 13
MIN_HIT_SHARE = 0.05
WORD = re.compile(rb"\S+")
UNKNOWN = "\0"
HITS = "struct<n_words:bigint,n_hit:bigint,items:array<bigint>,spans:array<struct<start:bigint,end:bigint>>>"


class ItemScanner:
    """Finds windows of benchmark words in texts.

    Each distinct benchmark word is one character of the automaton's
    alphabet; any other word breaks a passage. An item is found by any
    ``window`` consecutive words of it, or whole if it is shorter.
    """

    def __init__(self, items: list[tuple[int, bytes]], window: int = WINDOW_WORDS):
        letters = (chr(code) for code in range(1, 0x110000) if not 0xD800 <= code < 0xE000)
        self.alphabet: dict[bytes, str] = {}
        patterns: dict[str, set[int]] = {}
        for item_id, text in items:
            words = text.translate(WORD_BYTES).split()
            for word in words:
                if word not in self.alphabet:
                    self.alphabet[word] = next(letters)
            coded = "".join(self.alphabet[word] for word in words)
            for start in range(max(1, len(coded) - window + 1) if coded else 0):
                patterns.setdefault(coded[start:start + window], set()).add(item_id)
        self.shortest = min(map(len, patterns), default=0)
        self.automaton = ahocorasick.Automaton()
        for pattern, ids in patterns.items():
            self.automaton.add_word(pattern, (len(pattern), ids))
        self.automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[int]]:
        """Number of words, merged hit ranges in words, and the items found."""
        words = text.translate(WORD_BYTES).split()
        ranges: list[tuple[int, int]] = []
        items: set[int] = set()
        if not self.shortest:
            return len(words), ranges, items
        get, offset = self.alphabet.get, 0
        for run in "".join([get(word, UNKNOWN) for word in words]).split(UNKNOWN):
            if len(run) >= self.shortest:
                for last, (length, ids) in self.automaton.iter(run):
                    items |= ids
                    start, end = offset + last + 1 - length, offset + last + 1
                    while ranges and ranges[-1][1] >= start:
                        start = min(start, ranges.pop()[0])
                    ranges.append((start, end))
            offset += len(run) + 1
        return len(words), ranges, items


def character_spans(text: bytes, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Word ranges as character positions of the original text, end exclusive."""
    if not ranges:
        return []
    places = [match.span() for match in WORD.finditer(text.translate(WORD_BYTES))]
    spans, seen, characters = [], 0, 0
    for first, last in ranges:
        start, end = places[first][0], places[last - 1][1]
        begins = characters + code_points(text[seen:start])
        characters, seen = begins + code_points(text[start:end]), end
        spans.append({"start": begins, "end": characters})
    return spans


def benchmark_hits(benchmark: DataFrame, text: str | Column = "text", window: int = WINDOW_WORDS) -> Column:
    """A struct per text: its words, words inside benchmark windows, item ids, spans.

    ``benchmark`` (item_id, text) is the fixed test set, not corpus data: its
    items are sent to every task. Items without words or without an id match
    nothing; items that share an id count as one. Null text has no words.
    """
    rows = benchmark.select("item_id", "text").filter("item_id IS NOT NULL AND text IS NOT NULL").collect()
    scanner = benchmark.sparkSession.sparkContext.broadcast(
        ItemScanner([(row.item_id, row.text.encode()) for row in rows], window))

    @arrow_udf(HITS)
    def find(texts: pa.Array) -> pa.Array:
        found = []
        for data in utf8(texts):
            n_words, ranges, items = scanner.value.scan(data)
            found.append({"n_words": n_words, "n_hit": sum(end - start for start, end in ranges),
                          "items": sorted(items), "spans": character_spans(data, ranges)})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(found, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()),
                                          ("items", pa.list_(pa.int64())), ("spans", pa.list_(span))]))

    return find(text)


def contaminated(hits: Column, min_share: float = MIN_HIT_SHARE) -> Column:
    """Whether benchmark passages make up at least ``min_share`` of the words."""
    return (hits.n_hit > 0) & (hits.n_hit >= F.lit(min_share).cast("decimal(10,6)") * hits.n_words)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit, items, spans and ``contaminated`` per row of ``docs``."""
    hits = F.col("hits")
    return (docs.select("doc_id", benchmark_hits(benchmark).alias("hits"))
            .select("doc_id", "hits.*", contaminated(hits).alias("contaminated")))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, with all their columns."""
    return docs.filter(~contaminated(benchmark_hits(benchmark, docs["text"])))
