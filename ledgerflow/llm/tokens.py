"""Fast tokenizing of large texts with a word-level BPE vocabulary.

Such a tokenizer never joins text across white space, so a text's ids are
those of its white-space separated words in order, and a word's are those of
its units: runs of letters or signs, and single digits. The distinct units of
many texts are encoded once, together; Arrow joins their ids to words and texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit, Sequence

VOCABULARY = "word_bpe_49k.json"
WORDS_AT_ONCE = 8_192
BATCH_BYTES = 4 << 20
# Texts of about so many bytes share the encoding of their words.
SHARED_BYTES = 32 << 20

# Words of these characters (ASCII, Western letters, typographic dashes and
# quotes) only need lower case to be normalized.
SIMPLE = r"^[!-~ªµºÀ-ÖØ-öø-ÿ\x{2010}-\x{2027}]+$"
# Special tokens begin like this and are taken as written.
SPECIAL = "<|"
# The vocabulary's units. Of a unit's tokens, the last one alone ends in UNIT_END.
UNIT = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
UNIT_END = "</w>"


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder`` (default: the one TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def cut_at(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``ids`` as bytes, in one value up to each of ``ends``."""
    offsets = np.append(0, ends * ids.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])


class WordTokenizer:
    """Ids of texts as bytes, each text's with ``end_id`` after them."""

    def __init__(self, path: str, end_id: int, id_format: str = "<u4"):
        self.tokenizer = Tokenizer.from_file(path)
        # For normalized units with a space between them.
        self.units = Tokenizer(self.tokenizer.model)
        self.units.pre_tokenizer = Sequence([CharDelimiterSplit(" "), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends_unit = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_unit[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(UNIT_END)]] = True
        self.id_format = id_format
        self.end = pa.scalar(np.array([end_id], id_format).tobytes(), pa.binary())

    def _unit_ids(self, units: pa.Array) -> pa.Array:
        """The ids of each unit, encoded as running text."""
        starts = pa.array([*range(0, len(units), WORDS_AT_ONCE), len(units)], pa.int32())
        texts = pc.binary_join(pa.ListArray.from_arrays(starts, units), " ").to_pylist()
        ids = np.fromiter(chain.from_iterable(self.units.encode_batch_fast([text])[0].ids for text in texts), self.id_format)
        return cut_at(ids, np.flatnonzero(self.ends_unit[ids]) + 1)

    def _simple_ids(self, words: pa.Array) -> pa.Array:
        """The ids of each word that only needs lower case."""
        lower = pc.utf8_lower(words).dictionary_encode()
        lists = pc.ascii_split_whitespace(pc.ascii_rtrim_whitespace(pc.replace_substring_regex(lower.dictionary, UNIT, r"\0 ")))
        units = lists.flatten().dictionary_encode()
        ids = self._unit_ids(units.dictionary).take(units.indices)
        return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, ids), b"").take(lower.indices)

    def _other_ids(self, words: pa.Array) -> pa.Array:
        """The ids of each word, whatever it holds."""
        encoded = [code.ids for few in batched(words.to_pylist(), WORDS_AT_ONCE)
                   for code in self.tokenizer.encode_batch_fast(list(few), add_special_tokens=False)]
        return cut_at(np.fromiter(chain.from_iterable(encoded), self.id_format), np.cumsum([*map(len, encoded)], dtype=np.int64))

    def _word_ids(self, words: pa.Array) -> pa.Array:
        simple = pc.and_not(pc.match_substring_regex(words, SIMPLE), pc.match_substring(words, SPECIAL))
        other = pc.invert(simple)
        ids = pc.replace_with_mask(pa.nulls(len(words), pa.binary()), simple, self._simple_ids(words.filter(simple)))
        return pc.replace_with_mask(ids, other, self._other_ids(words.filter(other)))

    def encoded(self, batches: Iterable[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        """``batches`` in small slices, each with its texts' ids; null reads as empty."""
        for slices in shared_slices(batches, column):
            starts, words = [], []
            for part in slices:
                lists = pc.ascii_split_whitespace(part.column(column).fill_null(""))
                starts.append(lists.offsets)
                words.append(lists.flatten().dictionary_encode())
            words = pa.chunked_array(words).unify_dictionaries().chunks
            ids = self._word_ids(words[0].dictionary)
            for part, first, coded in zip(slices, starts, words):
                texts = pc.binary_join(pa.ListArray.from_arrays(first, ids.take(coded.indices)), b"")
                yield part, pc.binary_join_element_wise(texts, self.end, b"")


@lru_cache(maxsize=1)
def word_tokenizer(path: str, end_id: int, id_format: str = "<u4") -> WordTokenizer:
    """One tokenizer per worker process."""
    return WordTokenizer(path, end_id, id_format)


def small_batches(batch: pa.RecordBatch, column: int, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``limit`` bytes, one row at least."""
    sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy())
    first = 0
    while first < batch.num_rows:
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield batch.slice(first, last - first)
        first = last


def shared_slices(batches: Iterable[pa.RecordBatch], column: int, limit: int = SHARED_BYTES) -> Iterator[list[pa.RecordBatch]]:
    """Small slices of ``batches``, in lists whose texts hold about ``limit`` bytes together."""
    slices, size = [], 0
    for part in chain.from_iterable(small_batches(batch, column) for batch in batches):
        slices.append(part)
        size += pc.sum(pc.binary_length(part.column(column))).as_py() or 0
        if size >= limit:
            yield slices
            slices, size = [], 0
    if slices:
        yield slices
