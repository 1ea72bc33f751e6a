"""The fast tokenizer against the plain one, on made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerflow.llm.tokens import WordTokenizer, vocabulary_path

SPECIAL = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>", "a", " "]


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer(vocabulary_path(), 2)


def ids_of(tokenizer, *batches):
    batches = [pa.record_batch([pa.array(texts, pa.string())], ["text"]) for texts in batches]
    return [np.frombuffer(ids, "<u4").tolist() for _, found in tokenizer.encoded(batches, 0) for ids in found.to_pylist()]


def test_ids_equal_the_plain_tokenizers(tokenizer):
    pick = random.Random(5)
    letters = [[chr(c) for c in span] for span in (range(1, 0x80), range(0x80, 0x500), range(0x2000, 0x2070), range(0x4E00, 0x4F00))]
    texts = ["".join(pick.choices([*pool, *"aS', "], k=pick.randrange(50))) for pool in [*letters, SPECIAL] for _ in range(300)]
    plain = Tokenizer.from_file(vocabulary_path())
    want = [[*plain.encode(text, add_special_tokens=False).ids, 2] for text in texts]
    assert ids_of(tokenizer, texts[:700], [], texts[700:]) == want
    assert ids_of(tokenizer, [None, "", " \n"]) == [[2]] * 3 and ids_of(tokenizer) == ids_of(tokenizer, []) == []


def test_many_texts_share_the_encoding_of_a_word(tokenizer, monkeypatch):
    seen = []

    class Recorder:
        def encode_batch_fast(self, texts):
            seen.extend(word for text in texts for word in text.split(" "))
            return units.encode_batch_fast(texts)

    units = tokenizer.units
    monkeypatch.setattr(tokenizer, "units", Recorder())
    ids_of(tokenizer, ["House, garden!", "(house) GARDEN"], ["garden-house, 22 houses"])
    assert sorted(seen) == sorted(["house", ",", "garden", "!", "(", ")", "-", "2", "houses"])
