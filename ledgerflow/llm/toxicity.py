"""Toxicity scores from confirmed toxic examples and unlabelled text.

Few documents are confirmed to be toxic, and nobody has checked the rest, so
the classifier learns from positive and unlabelled examples. The share of
toxic text among the unlabelled (the class prior) corrects the risk: their
loss as clean text, less what the toxic ones among them contribute. That
difference can't really be negative; where it would be, the model is
overfitting and the step is taken the other way (non-negative risk).

A document's evidence is the sum over its words, each judged by its beginnings
and as a whole, so word forms never seen in training still count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerflow.llm.text import WORD_BYTES, utf8

FEATURES = 1 << 18
PREFIX_BYTES = (3, 4, 5, 6, 7, 8, 10)
# The classifier is fitted on at most about so many documents of each kind.
MAX_EXAMPLES = 3000
STEPS = 250
# Evidence is divided by the number of words to this power: long texts gather more by chance.
LENGTH_POWER = 0.25
KNOWN_WORDS = 500_000


def word_features(word: bytes) -> list[int]:
    """Hashed features of a word: its beginnings and the whole."""
    return [crc32(word[:n]) % FEATURES for n in PREFIX_BYTES if n < len(word)] + [crc32(word + b" ") % FEATURES]


@dataclass
class Classifier:
    """A linear model over word features, scaled by the length of the text."""

    weights: np.ndarray
    bias: float


class Scorer(dict):
    """Scores texts; remembers what each word adds."""

    def __init__(self, model: Classifier):
        super().__init__()
        self.model = model

    def __missing__(self, word: bytes) -> float:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = float(self.model.weights[word_features(word)].sum())
        return value

    def score(self, text: bytes) -> float:
        words = text.translate(WORD_BYTES).split()
        evidence = sum(map(self.__getitem__, words)) / max(1, len(words)) ** LENGTH_POWER
        return float(1 / (1 + np.exp(-np.clip(evidence + self.model.bias, -30, 30))))


def fit(documents: list[np.ndarray], toxic: np.ndarray, prior: float, steps: int = STEPS,
        rate: float = 0.05, decay: float = 1e-4) -> Classifier:
    """Minimise the non-negative positive-unlabelled risk with the logistic loss.

    ``documents`` holds each text's word features with repeats and, first, its
    number of words; ``toxic`` marks the confirmed examples.
    """
    counted = [np.unique(features[1:], return_counts=True) for features in documents]
    index = np.concatenate([features for features, _ in counted])
    value = np.concatenate([counts / max(1, document[0]) ** LENGTH_POWER for document, (_, counts) in zip(documents, counted)])
    row = np.repeat(np.arange(len(documents)), [len(features) for features, _ in counted])
    # A feature of few documents tells one text from another, not toxic ones from the rest.
    common = np.bincount(index, minlength=FEATURES)[index] > max(2, len(documents) // 200)
    index, value, row = index[common], value[common], row[common]

    weights, bias = np.zeros(FEATURES), np.log(prior / (1 - prior))
    moments = [np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)]
    positive, unlabelled = toxic / max(1, toxic.sum()), ~toxic / max(1, (~toxic).sum())
    for step in range(1, steps + 1):
        score = np.bincount(row, weights[index] * value, len(documents)) + bias
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        as_clean = np.logaddexp(0, score)
        clean_risk = unlabelled @ as_clean - prior * (positive @ as_clean)
        slope = (unlabelled - prior * positive) * chance
        slope = prior * positive * (chance - 1) + slope if clean_risk >= 0 else -slope
        gradient = np.append(np.bincount(index, slope[row] * value, FEATURES) + decay * weights, slope.sum())
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.001 * (gradient**2 - moments[1])
        change = rate * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
        weights -= change[:-1]
        bias -= change[-1]
    return Classifier(weights.astype(np.float32), float(bias))


def train(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> Classifier | None:
    """Fit on confirmed toxic documents and unlabelled text; None without any confirmed one.

    ``labels`` has doc_id and toxic. Only toxic labels mark examples; the
    unlabelled text is drawn from all of ``docs``, labelled or not, without
    looking at labels. The prior is the share of toxic labels. Of either kind
    about ``max_examples`` are used, picked by a hash of their id. Null texts
    count as empty; documents without an id aren't drawn.
    """
    labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {row.toxic: row["count"] for row in labels.groupBy("toxic").count().collect()}
    positives, total = counts.get(1, 0), sum(counts.values())
    if not positives:
        return None
    ticket = F.pmod(F.xxhash64(F.lit("example"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    known = labels.filter((F.col("toxic") == 1) & (ticket < max_examples / positives)).select("doc_id", F.lit(True).alias("toxic"))
    drawn = F.col("doc_id").isNotNull() & (ticket < max_examples / max(1, docs.count()))
    roles = F.array_compact(F.array("toxic", F.when(drawn, False)))
    chosen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id", "left").select("text", F.explode(roles).alias("confirmed"))

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in utf8(batch.column(0)):
                words = text.translate(WORD_BYTES).split()
                rows.append(np.array([len(words), *(x for word in words for x in word_features(word))], np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["features", "confirmed"])

    examples = chosen.mapInArrow(features, "features binary, confirmed boolean").collect()
    examples.sort(key=lambda row: (row.confirmed, bytes(row.features)))  # the same model whatever the partitioning
    confirmed = np.array([row.confirmed for row in examples], bool)
    if not confirmed.any() or confirmed.all():
        return None
    prior = min(max(positives / total, 0.001), 0.9)
    return fit([np.frombuffer(row.features, np.int32) for row in examples], confirmed, prior)


def toxicity(model: Classifier | None, docs: DataFrame, text: str | Column = "text") -> Column:
    """How likely each text is toxic, 0 to 1.

    Null and empty texts get the score of a text without evidence. Without a
    model (nothing was confirmed as toxic) every score is 0.
    """
    if model is None:
        return F.lit(0.0)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield pa.array(map(scorer.score, utf8(texts)), pa.float64())

    return arrow_udf(score, "double")(text)
