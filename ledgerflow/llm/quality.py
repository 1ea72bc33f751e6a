"""Quality rules: does a document's writing look like its language?

Two histograms describe a document: its character classes and its common
words. Each is compared with the average histogram of the document's language
by the Jensen-Shannon distance; text that is far from its language in both
together (symbol noise, tables of fragments, shouting, word salad) is rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerflow.llm.text import WORD_BYTES, utf8

# The most common function words of each language.
COMMON_WORDS = {
    "de": "der die das und ist den von zu mit sich auf für nicht ein eine dem im des".split(),
    "en": "the of and to in is that for it as with be by on this are was at or from".split(),
    "es": "de la que el en y los se del las por un para con no una su al es lo".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas avec".split(),
}
MIN_CHARS = 200
MIN_WORDS = 50
# Largest sum of the two distances that still reads like the language.
MAX_DIVERGENCE = 0.44

WHITE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CLASS_NAMES = ("lower", "upper", "digit", "white", "punctuation", "symbol", "other_letter", "continuation")
BYTE_CLASS = np.array([
    7 if 0x80 <= b < 0xC0 else 6 if b >= 0xC0 else 3 if b in WHITE else 0 if chr(b).islower()
    else 1 if chr(b).isupper() else 2 if chr(b).isdigit() else 4 if b in b".,;:!?'\"()-" else 5
    for b in range(256)])

WORD_INDEX = {lang: {word.encode(): i for i, word in enumerate(words)} for lang, words in COMMON_WORDS.items()}
CHAR_BINS = len(CLASS_NAMES) - 1
STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "char_distance double, word_distance double")


def repeated_words(words: list[bytes]) -> int:
    """Words inside a three-word window that the text holds more than once."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def repeated_lines(text: bytes) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(WHITE)]
    return len(lines) - len(set(lines))


def char_histogram(byte_counts: np.ndarray) -> np.ndarray:
    """Characters per class, as shares of the text."""
    classes = np.bincount(BYTE_CLASS, weights=byte_counts, minlength=len(CLASS_NAMES))[:CHAR_BINS]
    return classes / max(classes.sum(), 1)


def word_histogram(counts: Counter, lang: str) -> np.ndarray:
    """Shares of the language's common words, with all other words last."""
    shares = np.zeros(len(WORD_INDEX[lang]) + 1)
    for word, i in WORD_INDEX[lang].items():
        shares[i] = counts.get(word, 0)
    total = max(counts.total(), 1)
    shares[-1] = total - shares.sum()
    return shares / total


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance (base 2) of two distributions, 0 to 1."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / middle), 0).sum() for x in (p, q)]
    return float(np.sqrt(max(sum(parts) / 2, 0)))


def language_references(docs: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Average character and common-word histograms per known language.

    Every document with enough text counts once. At most one row per known
    language and histogram bin reaches the driver.
    """
    def partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                words = text.translate(WORD_BYTES).split()
                if len(words) < MIN_WORDS or len(text) < MIN_CHARS:
                    continue
                row = np.concatenate([[1.0], char_histogram(np.bincount(np.frombuffer(text, np.uint8), minlength=256)),
                                      word_histogram(Counter(words), lang)])
                sums[lang] = sums[lang] + row if lang in sums else row
        for lang, row in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(row), "bin": range(len(row)), "total": row})

    known = docs.select("lang", "text").filter(F.col("lang").isin(*COMMON_WORDS))
    totals = (known.mapInArrow(partial_sums, "lang string, bin long, total double")
              .groupBy("lang", "bin").agg(F.sum("total").alias("total")).collect())
    by_lang: dict[str, dict[int, float]] = {}
    for row in totals:
        by_lang.setdefault(row.lang, {})[row.bin] = row.total
    references = {}
    for lang, bins in by_lang.items():
        mean = np.array([bins[i] for i in range(len(bins))]) / bins[0]
        references[lang] = (mean[1:1 + CHAR_BINS], mean[1 + CHAR_BINS:])
    return references


def quality_statistics(references: dict[str, tuple[np.ndarray, np.ndarray]], text: str | Column = "text",
                       lang: str | Column = "lang") -> Column:
    """A struct of word and repetition counts and the two language distances.

    Words are runs between ASCII white space. The distances are null where
    there is nothing to judge by: fewer than ``MIN_WORDS`` words or
    ``MIN_CHARS`` bytes, or a language without a reference. A null language
    is compared with the closest reference. Null text reads as empty.
    """
    @arrow_udf(f"struct<{STATISTICS.replace(' ', ':').replace(',:', ',')}>")
    def measure(texts: pa.Array, langs: pa.Array) -> pa.Array:
        rows = []
        for data, language in zip(utf8(texts), langs.to_pylist()):
            words = data.split()
            byte_counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
            chars = int(byte_counts[BYTE_CLASS != 7].sum() - byte_counts[list(WHITE)].sum())
            distances = [None, None]
            candidates = [language] if language in references else references if language is None else []
            if len(words) >= MIN_WORDS and len(data) >= MIN_CHARS and candidates:
                histogram, counts = char_histogram(byte_counts), Counter(data.translate(WORD_BYTES).split())
                distances = [min(jensen_shannon(histogram, references[x][0]) for x in candidates),
                             min(jensen_shannon(word_histogram(counts, x), references[x][1]) for x in candidates)]
            rows.append((len(words), chars, int(byte_counts[list(SYMBOLS)].sum()), repeated_lines(data),
                         repeated_words(words), *distances))
        columns = list(zip(*rows)) if rows else [()] * 7
        types = [pa.int64()] * 5 + [pa.float64()] * 2
        names = [field.split()[0] for field in STATISTICS.split(", ")]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return measure(text, lang)


def base_failed(stats: Column) -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (stats.n_words < 50) | (100 * stats.n_repeat_words > 50 * stats.n_words)


def reads_like_language(stats: Column, max_divergence: float = MAX_DIVERGENCE) -> Column:
    """Whether the two distances add up to little; unjudged documents pass."""
    return F.coalesce(stats.char_distance + stats.word_distance, F.lit(0.0)) <= max_divergence


def quality_report(docs: DataFrame) -> DataFrame:
    """doc_id, the statistics of each document, ``base_failed`` and ``kept``.

    Takes doc_id, text and lang; other columns are ignored. One row comes out
    per row in, repeated rows included; an empty table gives an empty report.
    """
    stats = F.col("stats")
    return (docs.select("doc_id", quality_statistics(language_references(docs)).alias("stats"))
            .select("doc_id", "stats.*", base_failed(stats).alias("base_failed"),
                    (~base_failed(stats) & reads_like_language(stats)).alias("kept")))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns."""
    stats = quality_statistics(language_references(docs), docs["text"], docs["lang"])
    return docs.filter(~base_failed(stats) & reads_like_language(stats))
