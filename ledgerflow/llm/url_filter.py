"""URL filters: exact blocklist membership with a cascade of Bloom filters.

A Bloom filter of the listed keys answers "listed" for some keys that aren't.
The keys to be judged are known in full, so those false positives are too:
a second filter holds them, a third the listed keys that the second one
wrongly takes for false positives, and so on until no mistake is left. Each
address is then judged where it lies, from a few bits per listed key.

A key is a host, or a host and the start of a path (``example.com/en/``). It
fits its host and all subdomains.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerflow.llm.main_text import url_host
from ledgerflow.sources.saved import saved

# A longer list is split by hash and applied one part after the other.
MAX_CASCADE_BYTES = 256 << 20
LATER_RATE = 0.5


@dataclass(frozen=True)
class Rule:
    """A verdict (``allow`` or ``block``) for a host and the start of a path."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def key(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its bits and how many of them each key sets."""

    number: int
    words: np.ndarray
    hashes: int

    def holds(self, keys: np.ndarray) -> np.ndarray:
        places = bit_places(keys, self.number, len(self.words) * 64, self.hashes)
        return ((self.words[places >> 6] >> (places & 63).astype(np.uint64)) & np.uint64(1)).all(axis=1)


def bit_places(keys: np.ndarray, level: int, bits: int, hashes: int) -> np.ndarray:
    """The bits of each key, a pair of 64-bit hashes, at one level."""
    first, second = keys.view(np.uint64).reshape(-1, 2).T
    steps = np.arange(1, hashes + 1, dtype=np.uint64) + np.uint64(level * 64)
    mixed = first[:, None] + steps * (second[:, None] | np.uint64(1))
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(20)) % np.uint64(bits)).astype(np.int64)


def cascade_holds(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """Whether each key is listed; exact for every key the cascade was built on."""
    answer = np.full(len(keys), bool(len(levels) % 2))
    open_keys = np.arange(len(keys))
    for level in levels:
        held = level.holds(keys[open_keys]) if len(open_keys) else np.zeros(0, bool)
        answer[open_keys[~held]] = bool(level.number % 2)
        open_keys = open_keys[held]
    return answer


def pair(key: Column) -> list[Column]:
    """A 128-bit hash that stands for a key."""
    return [F.xxhash64(key), F.xxhash64(F.lit("key"), key)]


def _as_keys(first: pa.Array, second: pa.Array) -> np.ndarray:
    return np.stack([first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False)], axis=1).astype(np.int64)


def _bloom_filter(keys: DataFrame, count: int, rate: float, number: int) -> Level:
    """A filter of ``count`` keys, built by all tasks; its set words reach the driver."""
    words = max(1, math.ceil(count * math.log2(1 / rate) / math.log(2) / 64))
    hashes = max(1, round(math.log2(1 / rate)))

    def set_bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.unique(bit_places(_as_keys(batch.column(0), batch.column(1)), number, words * 64, hashes))
            yield pa.RecordBatch.from_pydict({"word": places >> 6, "bits": (np.uint64(1) << (places & 63).astype(np.uint64)).view(np.int64)})

    filled = np.zeros(words, np.uint64)
    for row in keys.select("first", "second").mapInArrow(set_bits, "word long, bits long").groupBy("word").agg(
            F.bit_or("bits").alias("bits")).toLocalIterator():
        filled[row.word] = np.uint64(row.bits & (1 << 64) - 1)
    return Level(number, filled, hashes)


def _held_by(level: Broadcast) -> Column:
    def holds(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(level.value.holds(_as_keys(first, second)))

    return arrow_udf(holds, "boolean")("first", "second")


def _listed_among(keys: str, levels: Broadcast, part: int, parts: int) -> Column:
    """For each of an array of keys, whether the cascade of this part lists it."""
    def listed(first: pa.Array, second: pa.Array) -> pa.Array:
        flat = _as_keys(first.flatten(), second.flatten())
        held = cascade_holds(levels.value, flat) & (flat[:, 0] % parts == part)
        ends = np.cumsum(first.value_lengths().to_numpy(zero_copy_only=False))
        return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), pa.array(held))

    return arrow_udf(listed, "array<boolean>")(*[F.transform(keys, part_of) for part_of in (
        lambda key: pair(key)[0], lambda key: pair(key)[1])])


def build_cascade(universe: DataFrame) -> list[Level]:
    """Filters for ``universe``: first and second (a key's hashes) and ``listed``."""
    session = universe.sparkSession
    sizes = {row.listed: row["count"] for row in universe.groupBy("listed").count().collect()}
    wanted, levels = True, []
    while sizes.get(wanted):
        count, others = sizes[wanted], sizes.get(not wanted, 0)
        rate = LATER_RATE if levels else min(LATER_RATE, count / max(1, others) * math.sqrt(0.5))
        level = _bloom_filter(universe.filter(F.col("listed") == wanted), count, rate, len(levels))
        levels.append(level)
        # The keys of this level stay; of the others, only those it mistakes.
        mistaken = _held_by(session.sparkContext.broadcast(level))
        universe = saved(universe.filter((F.col("listed") == wanted) | mistaken), "cascade")
        sizes = {row.listed: row["count"] for row in universe.groupBy("listed").count().collect()}
        if not sizes.get(not wanted):
            break
        wanted = not wanted
    return levels


def url_path(url: str) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty for null and without ``://``."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: list[Rule], blocked_hosts: DataFrame,
               max_bytes: int = MAX_CASCADE_BYTES) -> DataFrame:
    """page_id, host, path, ``rule`` and ``verdict`` for every address.

    The longest fitting rule decides. Without one, an address is blocked if
    its host or a parent domain is in ``blocked_hosts`` (column host), else
    allowed. Null addresses and those without ``://`` have no host and are
    allowed; repeated rows each come out; an empty list blocks nothing.
    """
    session = pages.sparkSession
    rule_keys = [rule.key for rule in rules]
    blocked = blocked_hosts.select("host").filter("host <> ''").distinct()
    listed = saved(blocked.union(session.createDataFrame([(key,) for key in rule_keys], "host string"))
                   .select(*[column.alias(name) for column, name in zip(pair(F.col("host")), ("first", "second"))],
                           F.size(F.split(F.substring_index("host", "/", 1), "\\.")).alias("labels")).distinct(), "listed-keys")
    count, labels = listed.agg(F.count("*"), F.max("labels")).first()
    starts = sorted({0, *(len(rule.path) for rule in rules)})

    # Every listed key has one of these shapes, so no other needs a look.
    names = F.split("host", "\\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels or 1))),
                           lambda n: F.concat_ws(".", F.slice(names, -n, n)))
    paths = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in starts]), lambda p: p.isNotNull())
    keys = F.flatten(F.transform(suffixes, lambda host: F.transform(paths, lambda path: F.concat(host, path))))
    judged = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    judged = judged.withColumn("keys", keys).withColumn("found", F.array().cast("array<string>"))

    asked = (judged.select(F.explode("keys").alias("key")).select(*[c.alias(n) for c, n in zip(pair(F.col("key")), ("first", "second"))])
             .withColumn("listed", F.lit(False)))
    universe = saved(asked.distinct().union(listed.select("first", "second", F.lit(True)))
                     .groupBy("first", "second").agg(F.max("listed").alias("listed")), "url-keys")
    # About 1.5 bits for each halving from all keys down to the listed ones, and six more.
    size = count * (1.5 * math.log2(max(2, universe.count() / max(1, count))) + 6) / 8
    parts = max(1, math.ceil(size / max_bytes))
    for part in range(parts):
        levels = session.sparkContext.broadcast(build_cascade(universe.filter(F.pmod("first", F.lit(parts)) == part)))
        held = _listed_among("keys", levels, part, parts)
        judged = judged.withColumn("held", held).withColumn("found", F.concat("found", F.filter(
            F.zip_with("keys", "held", lambda key, yes: F.when(yes, key)), lambda key: key.isNotNull()))).drop("held")
        judged = saved(judged, "judged-urls")

    fitting = F.filter("found", lambda key: key.isin(*rule_keys)) if rules else F.array().cast("array<string>")
    longest = F.reduce(fitting, F.lit(None).cast("string"), lambda best, key: F.when(
        best.isNull() | (F.length(key) > F.length(best)), key).otherwise(best))
    ruled = judged.withColumn("rule", longest)
    verdict = F.when(F.size("found") > 0, "block").otherwise("allow")
    for rule in rules:
        verdict = F.when(F.col("rule") == rule.key, rule.verdict).otherwise(verdict)
    return ruled.select("page_id", "host", "path", "rule", verdict.alias("verdict"))

