"""Language-model scores: the cross-entropy difference of two token models.

A model of wanted text (the target) and one of the whole corpus (the
background) are trained alike, over one shared vocabulary: how often each
token follows each other, smoothed with how common the token is. What a
document loses per token under the target, less what it loses under the
background, says whether it reads like the target (low) or not (high).

Counts come from every document. Both models are merged into one table that
holds, for each token pair of the corpus, the difference in loss.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerflow.llm.tokens import vocabulary_path, word_tokenizer
from ledgerflow.sources.saved import saved

# Weight of a token's overall share against what follows a certain token.
SMOOTHING = 50.0
# Tasks count this many pairs before they pass them on.
COUNTED_AT_ONCE = 1 << 23
# Pairs sent to every task at a time (12 bytes each); more take further passes.
MAX_SHARED_PAIRS = 20_000_000


def id_format(size: int) -> str:
    """How ids below ``size`` are stored."""
    return "<u4" if size > 1 << 16 else "<u2"


def token_pairs(ids: np.ndarray, size: int) -> np.ndarray:
    """Each token with the one before it, as one number; the first follows an end of text."""
    return np.append(size - 1, ids[:-1]).astype(np.int64) * size + ids


def tokenised(docs: DataFrame, target: Column, vocabulary: str, size: int) -> DataFrame:
    """A stored table of doc_id, ``wanted`` and each text's token ids, with an end id."""
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(vocabulary, size - 1, id_format(size))
        for batch, ids in tokenizer.encoded(batches, 2):
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), ids], ["doc_id", "wanted", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce(target, F.lit(False)).alias("wanted"), "text")
    return saved(rows.mapInArrow(encode, f"doc_id {id_type}, wanted boolean, ids binary"), "lm-tokens")


def pair_counts(tokens: DataFrame, size: int) -> DataFrame:
    """``pair`` and how often the ``target`` and the ``background`` have it."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        held = 0

        def counted() -> pa.RecordBatch:
            # The lowest bit says whether the text is wanted.
            pairs, counts = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            return pa.RecordBatch.from_pydict({"pair": pairs >> 1, "target": counts * (pairs & 1), "background": counts})

        for batch in batches:
            for wanted, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                waiting.append(token_pairs(np.frombuffer(ids, id_format(size)), size) * 2 + wanted)
                held += len(waiting[-1])
                if held > COUNTED_AT_ONCE:
                    yield counted()
                    held = 0
        if waiting:
            yield counted()

    partial = tokens.select("wanted", "ids").mapInArrow(count, "pair long, target long, background long")
    return saved(partial.groupBy("pair").agg(F.sum("target").alias("target"), F.sum("background").alias("background")), "lm-pairs")


def loss_differences(counts: DataFrame, size: int, smoothing: float = SMOOTHING) -> DataFrame:
    """``pair`` and ``difference``: its loss under the target less that under the background."""
    models = ("target", "background")
    counts = counts.withColumn("before", F.floor(F.col("pair") / size)).withColumn("token", F.col("pair") % size)
    contexts = counts.groupBy("before").agg(*[F.sum(model).alias(f"{model}_before") for model in models])
    tokens = counts.groupBy("token").agg(*[F.sum(model).alias(f"{model}_token") for model in models])
    totals = counts.agg(*[F.sum(model).alias(f"{model}_total") for model in models])
    loss = {}
    for model in models:
        share = (F.col(f"{model}_token") + 1) / (F.col(f"{model}_total") + size)
        loss[model] = -F.log((F.col(model) + smoothing * share) / (F.col(f"{model}_before") + smoothing))
    # Contexts and tokens have at most one row per entry of the vocabulary.
    joined = counts.join(F.broadcast(contexts), "before").join(F.broadcast(tokens), "token").crossJoin(F.broadcast(totals))
    return joined.select("pair", (loss["target"] - loss["background"]).cast("float").alias("difference"))


def _loss_sum(shared: Broadcast, size: int) -> Column:
    def add(texts: pa.Array) -> pa.Array:
        pairs, differences = shared.value
        sums = []
        for ids in texts.to_pylist():
            wanted = token_pairs(np.frombuffer(ids, id_format(size)), size)
            places = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
            sums.append(float(differences[places][pairs[places] == wanted].sum(dtype=np.float64)))
        return pa.array(sums, pa.float64())

    return arrow_udf(add, "double")("ids")


def cross_entropy_difference(docs: DataFrame, target: Column, vocabulary: str | None = None,
                             max_shared_pairs: int = MAX_SHARED_PAIRS) -> DataFrame:
    """doc_id, ``n_tokens`` and ``score`` (loss difference per token) of every row.

    ``target`` is true for wanted documents; null counts as false. Null and
    empty texts hold one token, the end of the text. Without any target text
    the target model is uniform, and common words score high. Repeated rows
    are counted and scored as often as they come.
    """
    vocabulary = vocabulary or vocabulary_path()
    size = word_tokenizer(vocabulary, 0).tokenizer.get_vocab_size() + 1
    tokens = tokenised(docs, target, vocabulary, size)
    differences = saved(loss_differences(pair_counts(tokens, size), size), "lm-differences")
    passes = max(1, -(-differences.count() // max_shared_pairs))
    scored = tokens.select("doc_id", "ids", F.lit(0.0).alias("loss"))
    for number in range(passes):
        part = differences.filter(F.col("pair") % passes == number).toArrow().sort_by("pair")
        shared = docs.sparkSession.sparkContext.broadcast(
            (part["pair"].to_numpy(), part["difference"].to_numpy()))
        scored = scored.withColumn("loss", F.col("loss") + _loss_sum(shared, size)) if len(part) else scored
        scored = saved(scored, "lm-losses") if passes > 1 else scored
    n_tokens = (F.length("ids") / np.dtype(id_format(size)).itemsize).cast("long")
    return scored.select("doc_id", n_tokens.alias("n_tokens"), (F.col("loss") / n_tokens).alias("score"))
