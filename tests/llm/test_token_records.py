"""Records read back hold the ids of the tokenizers library, in ascending id order."""

from __future__ import annotations

import os

import numpy as np
import pytest
from corpus_rows import documents, odd_documents
from tokenizers import Tokenizer

from slotwise.llm.token_records import WordEncoder, read_record, read_records, write_records

END = 2


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(spark, tokenizer_path, tmp_path):
    docs, folder = odd_documents(spark), f"{tmp_path}/records"
    write_records(docs, folder, tokenizer_path, END)
    got = sorted(read_records(spark, folder).collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(tokenizer_path)
    want = [(r.doc_id, library.encode(r.text or "", add_special_tokens=False).ids + [END]) for r in docs.collect()]
    assert sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got if r.doc_id is not None) == sorted(
        w for w in want if w[0] is not None
    )
    keys = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert keys == sorted(keys) and len(got) == len(want)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()


def test_words_that_hold_marks(tokenizer_path):
    """Made-up words with the names of added tokens inside, among enough others for several joined texts."""
    coder, library = WordEncoder(tokenizer_path), Tokenizer.from_file(tokenizer_path)
    words = [f"word{i}" for i in range(1200)]
    words[3:3], words[700:700] = ["a<|startoftext|>b", "<|startoftext|>"], ["x<|endoftext|>", "<", "|>", "<|startoftext|"]
    for word, ids in zip(words, coder.encode_words(words), strict=True):
        assert np.frombuffer(ids, coder.dtype).tolist() == library.encode(word, add_special_tokens=False).ids, word


def test_damage_is_noticed(spark, tokenizer_path, tmp_path):
    write_records(documents(spark, [(1, "some text here")]), f"{tmp_path}/records", tokenizer_path, END)
    path = next((tmp_path / "records").glob("tokens-*.bin"))
    data = bytearray(path.read_bytes())
    data[-6] ^= 1
    path.write_bytes(data)
    with path.open("rb") as file, pytest.raises(ValueError, match="damaged record"):
        read_record(file, 0)


def test_empty_table(spark, tokenizer_path, tmp_path):
    write_records(documents(spark, []), f"{tmp_path}/records", tokenizer_path, END)
    assert read_records(spark, f"{tmp_path}/records").count() == 0
