"""Byte-pair ids and decoded texts equal those of the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tokenizers
from corpus_rows import documents, odd_documents, prose

from slotwise.llm.merge_trees import BytePairCodec, encode_and_decode


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return tokenizers.Tokenizer.from_file(path)


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_equals_library(spark, path, library):
    docs = odd_documents(spark)
    want = []
    for row in docs.collect():
        ids = ids_of(library, row.text)
        want.append((row.doc_id, ids, library.decode(ids, skip_special_tokens=False)))
    got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in encode_and_decode(docs, path).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_random_strings_and_long_words(path, library):
    pick, codec = random.Random(3), BytePairCodec(path)
    texts = ["".join(pick.choices("aab \n\t'st1.<|>endoftexté中", k=pick.randint(1, 50))) for _ in range(3000)]
    texts += ["ab" * 4000, "a" * 256, "a" * 257, "x<|endoftext|><|endoftext|> y", prose(5, 3000).replace(" ", "")]
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == ids_of(library, text), text


def test_memory_starts_afresh(path, library, monkeypatch):
    monkeypatch.setattr("slotwise.llm.merge_trees.REMEMBERED_WORDS", 10)
    codec = BytePairCodec(path)
    for text in (prose(1, 60), prose(2, 60), "<|endoftext|> " + prose(1, 60)):
        assert np.frombuffer(codec.encode([text])[0], "<u4").tolist() == ids_of(library, text)


def test_decodes_broken_bytes(path, library):
    codec = BytePairCodec(path)
    for ids in ([], [50256], [160, 121], [161, 104, 255], [220, 220]):
        assert codec.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_refuses_other_files():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_empty_table(spark, path):
    result = encode_and_decode(documents(spark, []), path)
    assert result.columns == ["doc_id", "ids", "decoded"] and result.count() == 0
