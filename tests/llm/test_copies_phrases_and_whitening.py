"""Exact copies, phrases and whitened vectors against plain versions, on rows made up here."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import exact_copies, phrases, queries, spectral, whitening

DOCS = "doc_id bigint, text string, lang string, row string, entry string, words string, part int, n bigint, a bigint"


def documents(spark, rows, partitions=5):
    """Documents with extra columns whose names clash with the operators' own."""
    return spark.createDataFrame([(*row, "x", "y", "z", 1, 2, 3) for row in rows], DOCS).repartition(partitions)


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


TEXTS = [None, "", " ", "Same text", "same TEXT", "same text ", "É", "é", "long " * 3000, "LONG " * 3000, "\U0001f600"]


@pytest.mark.parametrize("table_bytes", [4000, 1 << 20])
def test_exact_copies(spark, table_bytes):
    # A third of all rows are copies of one text; small tables force further rounds.
    rows = [(n, TEXTS[n % len(TEXTS)] if n % 3 else "hot", "en") for n in range(240)]
    rows += [(None, "Hot", "en"), (None, "only without id", "en"), (None, "only without id", "en"), rows[7], rows[7]]
    found = exact_copies.exact_copies(documents(spark, rows), table_bytes).collect()
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[hashlib.sha256(lower(text).encode()).digest()].append(doc_id)
    want = Counter((doc_id, max((i for i in ids if i is not None), default=None), len(ids), digest)
                   for digest, ids in groups.items() for doc_id in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, bytes(r.text_sha256)) for r in found) == want
    stay = Counter(bytes(r.text_sha256) for r in found if r.kept)
    assert stay == Counter(dict.fromkeys(groups, 1))
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_table_compares_whole_contents():
    table = exact_copies.ContentTable()
    # All contents share one hash here.
    assert [table.first(7, b"%d" % (n % 900), n) for n in range(1800)] == [*range(900), *range(900)]


def plain_phrases(rows, first, min_count, max_words):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        around = Counter()
        for phrase, a in candidates.items():
            inner = {phrase[i:j] for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)} - {phrase}
            for part in inner:
                around[part] = max(around[part], a)
        ranked = []
        for phrase, a in candidates.items():
            if 100 * around[phrase] >= 50 * a:
                continue
            score, _, left, right = min((10**6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k, count[phrase[:k]],
                                         count[phrase[k:]]) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        found += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:first], 1)]
    return sorted(found)


@pytest.mark.parametrize("max_words", [3, 4])
def test_phrases(spark, max_words):
    rng = np.random.default_rng(3)
    words = ["New", "york", "city", "hall", "of", "the", "é", "\U0001f600", "a\x00b", "|", "tab\tbed"]
    marks = [" ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b"]
    rows = [(n, "".join(words[int(rng.integers(len(words)) * rng.random())] + marks[rng.integers(len(marks))] for _ in range(60)),
             [None, "en", "de", ""][n % 4]) for n in range(60)]
    rows += [(900, None, "en"), (901, "", None), (902, " . ", "fr"), rows[1], rows[1]]
    got = phrases.collocations(documents(spark, rows), max_words, min_count=5, first=25).collect()
    assert sorted(tuple(row) for row in got) == plain_phrases(rows, 25, 5, max_words)


def test_counts_past_64_bits(spark):
    # Counts of a very large corpus: their products need up to 38 digits.
    a, left, right = 3 * 10**12, 4 * 10**12 + 1, 5 * 10**12 + 3
    one = spark.createDataFrame([(1, "en", "x", left), (2, "en", "y", right)], "w0 bigint, lang string, phrase string, a bigint")
    two = spark.createDataFrame([(1, 2, a)], "w0 bigint, w1 bigint, a bigint")
    row = phrases.scored({1: one, 2: two}, 2).first()
    assert (row.phrase, row.l, row.r, row.score) == ("x y", left, right, 10**6 * a * a // (left * right))


def test_words_that_share_a_number_are_numbered_anew(spark, monkeypatch):
    count, used = phrases.word_counts, []

    def clash_at_first(docs, numbering):
        used.append(numbering)
        return count(docs, numbering).withColumn("clash", F.lit(numbering == 0))

    monkeypatch.setattr(phrases, "word_counts", clash_at_first)
    rows = [(n, "big cat and big dog", "en") for n in range(12)]
    assert sorted(map(tuple, phrases.collocations(documents(spark, rows)).collect())) == plain_phrases(rows, 100, 10, 3)
    assert used == [0, 1]


def test_a_full_bitmap_drops_nothing():
    words = np.array([5, 6, 0, 7, 0, 8, 9, 5, 0])
    full = np.full(phrases.BITMAP_BITS // 8, 255, np.uint8)
    assert phrases.where_frequent(words, 1, full).tolist() == words.tolist()
    assert phrases.where_frequent(words, 2, full).tolist() == [5, 6, 0, 8, 9, 5, 0]
    assert phrases.where_frequent(words, 2, np.zeros_like(full)).tolist() == []


@pytest.mark.parametrize("matrix", [
    np.diag([1.0, 2, 3]), np.eye(4), np.zeros((2, 2)), np.diag([5.0, 5, 5, 1]), np.ones((6, 6)), np.array([[7.0]]),
    np.cov(np.random.default_rng(1).standard_normal((30, 200)))])
def test_eigenvectors(matrix):
    values, vectors = spectral.eigenvectors(matrix)
    scale = np.linalg.norm(matrix) or 1
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-14 * scale, rtol=0)
    assert np.linalg.norm(matrix @ vectors - vectors * values) < 1e-13 * scale
    assert np.linalg.norm(vectors.T @ vectors - np.eye(len(matrix))) < 1e-12


def test_whitening(spark):
    rng = np.random.default_rng(5)
    mixed = rng.standard_normal((300, 10)) @ rng.standard_normal((10, 10))
    rows = [(n, [float(x) for x in vector], n) for n, vector in enumerate(mixed)]
    odd = [(900, None, 1), (901, [], 1), (902, [float("nan")] + [0.0] * 9, 1), (903, [None] + [0.0] * 9, 1),
           (904, [float("inf")] + [0.0] * 9, 1), (905, rows[3][1], 1), (None, rows[3][1], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, whitened int").repartition(4)
    got = sorted(whitening.whitened_vectors(table).collect(), key=lambda r: (r.vec_id is None, r.vec_id or 0, r.component))
    kept = sorted([*rows, *odd[5:]], key=lambda r: (r[0] is None, r[0] or 0))
    grid = np.floor(1024 * np.float32([r[1] for r in kept]).astype(np.float64)).astype(int) + 100_000
    n, total = len(grid), grid.sum(axis=0)
    centred = grid - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    found = np.array([r.whitened for r in got]).reshape(n, 8)
    assert np.allclose(found, want * np.sign((found * want).sum(axis=0)), atol=1e-9)
    assert [int(r.deviation) for r in got[::8]] == ((n * grid - total) ** 2).sum(axis=1).tolist()
    assert np.allclose([r.explained for r in got[:8]], values[::-1][:8] / values.sum(), rtol=1e-10)
    assert {r.n for r in got} == {n} and len({r.identity_error for r in got}) == 1
    assert max(r.identity_error for r in got) < 1e-9


def test_nothing_to_work_on(spark):
    docs = documents(spark, [(1, "a", "en")]).limit(0)
    assert exact_copies.exact_copies(docs).count() == phrases.collocations(docs).count() == 0
    vectors = spark.createDataFrame([(1, None), (2, [1.0, 2.0])], "vec_id bigint, embedding array<float>")
    assert whitening.whitened_vectors(vectors).count() == whitening.whitened_vectors(vectors.limit(0)).count() == 0


def test_query_columns(spark, odd):
    copies = queries.exact_duplicates(spark, odd)
    assert copies.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    texts = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    want = Counter((r.doc_id, hashlib.sha256(lower(r.text).encode()).hexdigest()) for r in texts.collect())
    assert Counter((r.doc_id, r.text_sha256) for r in copies.collect()) == want
    assert dict(queries.whitened_embeddings(spark, odd).dtypes)["deviation"] == "bigint"
    listed = queries.common_phrases(spark, odd)
    assert listed.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {kind for name, kind in listed.dtypes if name not in ("lang", "phrase")} == {"bigint"}
    assert listed.groupBy("lang").agg(F.max("rank")).count() == listed.select("lang").distinct().count()
