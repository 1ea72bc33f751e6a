"""Packing: fill fixed-length training sequences with a steady mix of sources.

Each source is a queue of its documents' tokens. Every window (one sequence)
owes each queue a quantum: the queue's target share of the window. Shares
rarely are whole tokens, so a queue is served the whole part and its deficit,
the remainder, carries over to the next window. What queue ``q`` got before a
window therefore follows from its share alone, and any task can tell where a
document's tokens go without seeing the windows before: deficits carry across
tasks with no task waiting for another.

Sources too small for a queue of their own share one, in which their documents
take turns: any stretch of it holds each source in proportion.

Windows are filled to the last token; only the very last one can be short.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import lcm

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.llm.tokens import small_batches, vocabulary_path, word_tokenizer
from ledgerflow.sources.saved import saved

SEQUENCE_TOKENS = 4096
END_ID = 2
ID_BYTES = 4
# A queue of its own needs at least this share of all tokens; smaller sources
# queue together. So there are at most as many queues as this allows.
MIN_SHARE = 1 / 64
# The shared queue is put in order in stretches of about so many tokens.
STRETCH_TOKENS = 1 << 20
TOKENS = "doc_id {id_type}, source string, task int, before long, doc_tokens long, ids binary"
PIECES = "doc_id {id_type}, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class Phase:
    """From token ``start`` of the packed stream on, queues ``0..q`` together have
    had ``(slopes[q] * position + offsets[q]) / scale`` tokens."""

    start: Fraction
    scale: int
    slopes: list[int]
    offsets: list[int]


class Schedule:
    """How many tokens of each queue lie before any window.

    Every queue with tokens must be due at least one token per window.
    """

    def __init__(self, totals: list[int], weights: list[Fraction], window: int = SEQUENCE_TOKENS):
        due = sum(weight for weight, total in zip(weights, totals) if total)
        if any(total and weight * window < due for weight, total in zip(weights, totals)):
            raise ValueError("a source's share is less than one token per window")
        self.window, self.total, self.totals = window, sum(totals), totals
        self.phases: list[Phase] = []
        position, had = Fraction(0), [Fraction(0)] * len(totals)
        open_queues = {q for q, total in enumerate(totals) if total}
        while open_queues:
            weight = sum(weights[q] for q in open_queues)
            rates = [weights[q] / weight if q in open_queues else Fraction(0) for q in range(len(totals))]
            slopes, offsets = [Fraction(0)], [Fraction(0)]
            for rate, served in zip(rates, had):
                slopes.append(slopes[-1] + rate)
                offsets.append(offsets[-1] + served - rate * position)
            scale = lcm(*(x.denominator for x in slopes + offsets))
            self.phases.append(Phase(position, scale, [int(x * scale) for x in slopes], [int(x * scale) for x in offsets]))
            step = min((totals[q] - had[q]) / rates[q] for q in open_queues)
            position += step
            had = [served + rate * step for served, rate in zip(had, rates)]
            open_queues -= {q for q in open_queues if had[q] == totals[q]}
        self.starts = [phase.start for phase in self.phases]

    def before(self, queues: int, window: int) -> int:
        """Tokens that the first ``queues`` queues together have before ``window``."""
        position = min(window * self.window, self.total)
        phase = self.phases[bisect_right(self.starts, position) - 1]
        return (phase.slopes[queues] * position + phase.offsets[queues]) // phase.scale

    def served(self, queue: int, window: int) -> int:
        return self.before(queue + 1, window) - self.before(queue, window)

    def window_of(self, queue: int, token: int) -> int:
        """The window that takes ``token`` of ``queue``."""
        low, high = 0, -(-self.total // self.window)
        guess = token * high // self.totals[queue]
        step = 1
        while low < guess and self.served(queue, guess) > token:
            high, guess, step = guess, max(low, guess - step), 2 * step
        low, step = guess, 1
        while low + step < high and self.served(queue, low + step) <= token:
            low, step = low + step, 2 * step
        high = min(high, low + step)
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self.served(queue, middle) <= token else (low, middle)
        return low

    def pieces(self, queue: int, first: int, length: int) -> Iterator[tuple[int, int, int, int]]:
        """(start, length, window, offset) for tokens ``first`` onwards of ``queue``."""
        done, window = 0, self.window_of(queue, first) if length else 0
        served, under = self.served(queue, window), self.before(queue, window)
        while done < length:
            next_served, next_under = self.served(queue, window + 1), self.before(queue, window + 1)
            taken = min(first + length, next_served) - first - done
            if taken > 0:
                yield done, taken, window, next_under - under + first + done - served
                done += taken
            window, served, under = window + 1, next_served, next_under


def tokenised(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """A stored table of each document's ids (unsigned 32-bit, little-endian).

    ``before`` counts the tokens of the same source that ``task`` wrote
    before the document. A null source reads as the empty name.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task, before = word_tokenizer(vocabulary, end_id), TaskContext.get().partitionId(), {}
        for batch, ids in tokenizer.encoded(batches, 2):
            counts = pc.divide(pc.binary_length(ids), ID_BYTES).cast(pa.int64())
            starts = []
            for source, count in zip(batch.column(1).to_pylist(), counts.to_pylist()):
                starts.append(before.get(source, 0))
                before[source] = starts[-1] + count
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([task] * len(ids), pa.int32()), pa.array(starts, pa.int64()), counts, ids],
                ["doc_id", "source", "task", "before", "doc_tokens", "ids"])
        # Idle workers live on; later stages need the memory.
        pa.default_memory_pool().release_unused()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), "text")
    return saved(rows.mapInArrow(encode, TOKENS.format(id_type=id_type)), "tokens")


def taking_turns(tokens: DataFrame, per_task: DataFrame, stretches: int) -> DataFrame:
    """``tokens`` with each document's start, ``first``, in a queue its sources share.

    Documents are ordered by the part of their own source that lies before
    them. Each source begins a different part of a document later than that,
    or sources of one document would all come first.
    """
    source = Window.partitionBy("source")
    tasks = per_task.select("source", "task", F.sum("tokens").over(source).alias("total"),
                            (F.sum("tokens").over(source.orderBy("task")) - F.col("tokens")).alias("ahead"))
    later = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    turn = (F.col("ahead") + F.col("before") + later * F.col("doc_tokens")) / F.col("total")
    turns = saved(tokens.join(tasks, ["source", "task"]).select("source", "task", "before", "doc_tokens", turn.alias("turn"))
                  .withColumn("stretch", F.floor(F.col("turn") * stretches)), "turns")
    sizes = turns.groupBy("stretch").agg(F.sum("doc_tokens").alias("tokens"))
    starts = sizes.select("stretch", (F.sum("tokens").over(Window.orderBy("stretch")) - F.col("tokens")).alias("start"))
    inside = F.sum("doc_tokens").over(Window.partitionBy("stretch").orderBy("turn", "source", "task", "before")) - F.col("doc_tokens")
    firsts = (turns.withColumn("inside", inside).join(starts, "stretch")
              .select("source", "task", "before", (F.col("start") + F.col("inside")).alias("first")))
    return tokens.join(firsts, ["source", "task", "before"])


def pack_documents(docs: DataFrame, vocabulary: str | None = None, weights: dict[str, float] | None = None,
                   window: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents and the place of each in a training sequence.

    ``weights`` sets how many tokens each source should have per window,
    relative to the others (unnamed sources share the weight of ``""``); by
    default each window mirrors the whole corpus. Sources without a weight, or
    with less than a 64th of all tokens, are mixed by whole documents, spread
    evenly over the windows. When a source runs out, the others share its part. Every token lies in exactly one piece, sequences
    have no gaps, and all but the last are full. Null and empty texts still
    give their end token; repeated rows are packed as often as they come; an
    empty table gives no pieces.
    """
    vocabulary = vocabulary or vocabulary_path()
    tokens = tokenised(docs, vocabulary, end_id)
    per_task = saved(tokens.groupBy("source", "task").agg(F.sum("doc_tokens").alias("tokens")), "token-counts")
    per_source = per_task.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    total = per_source.agg(F.sum("tokens")).first()[0] or 0
    # At most 1 / MIN_SHARE sources, or the named ones, have a queue of their own.
    own = F.col("source").isin(*weights) if weights else F.col("tokens") >= MIN_SHARE * total
    large = {row.source: row.tokens for row in per_source.filter(own).orderBy("source").collect()}
    rest = total - sum(large.values())
    if not weights and 0 < rest * window < total:
        rest += large.pop(min(large, key=large.get))
    totals = [*large.values(), rest]
    if weights:
        shares = [Fraction(weights.get(name, 1)).limit_denominator(10**6) for name in [*large, ""]]
    else:
        shares = [Fraction(tokens) for tokens in totals]
    schedule = Schedule(totals, shares, window)

    own = F.col("source").isin(*large)
    number = F.create_map(*[F.lit(x) for pair in zip(large, range(len(large))) for x in pair])[F.col("source")] if large else F.lit(0)
    ahead = F.sum("tokens").over(Window.partitionBy("source").orderBy("task")) - F.col("tokens")
    starts = saved(per_task.filter(own).select("source", "task", number.alias("queue"), ahead.alias("queue_start")), "queue-starts")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in small_batches(whole, 4):
                columns: list[list] = [[] for _ in range(7)]
                for row, (queue, first, count, ids) in enumerate(zip(*[batch.column(i).to_pylist() for i in (2, 5, 3, 4)])):
                    for start, length, sequence, offset in schedule.pieces(queue, first, count):
                        piece = (row, start, length, count, sequence, offset, ids[ID_BYTES * start:ID_BYTES * (start + length)])
                        for column, value in zip(columns, piece):
                            column.append(value)
                rows = pa.array(columns[0], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), *[pa.array(x, pa.int64()) for x in columns[1:6]],
                     pa.array(columns[6], pa.binary())],
                    ["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    placed = tokens.join(starts, ["source", "task"]).select(
        "doc_id", "source", "queue", "doc_tokens", "ids", (F.col("queue_start") + F.col("before")).alias("first"))
    if rest:
        shared = taking_turns(tokens.filter(~own), per_task.filter(~own), 1 + rest // STRETCH_TOKENS)
        placed = placed.union(shared.select("doc_id", "source", F.lit(len(large)).alias("queue"), "doc_tokens", "ids", "first"))
    return placed.mapInArrow(cut, PIECES.format(id_type=docs.schema["doc_id"].dataType.simpleString()))
