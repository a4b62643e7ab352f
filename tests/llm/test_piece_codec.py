"""Piece ids and decoded texts equal those of the sentencepiece library."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
import sentencepiece
from corpus_rows import documents, odd_documents

from slotwise.llm.piece_codec import PieceCodec, codec, encode_and_decode


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_equals_library(spark, model_path):
    docs = odd_documents(spark)
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    want = []
    for row in docs.collect():
        ids = library.encode(row.text or "")
        want.append((row.doc_id, ids, library.decode(ids)))
    got = [tuple(r) for r in encode_and_decode(docs, model_path).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_decodes_any_ids(model_path):
    library, own = sentencepiece.SentencePieceProcessor(model_file=model_path), PieceCodec(model_path)
    for ids in ([], [0], [1, 2, 300], [3 + 0xC3, 3 + 0x28], [3 + 0xE4, 3 + 0xB8], [3 + 0x20, 3 + 0x41]):
        assert own.decode(ids) == library.decode(ids)


def test_empty_table(spark, model_path):
    result = encode_and_decode(documents(spark, []), model_path)
    assert result.columns == ["doc_id", "ids", "decoded"] and result.count() == 0


def test_workers_keep_no_words(spark, model_path):
    def remembered(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"words": [len(codec(model_path).known)]})

    encode_and_decode(odd_documents(spark), model_path).count()
    assert {r.words for r in spark.range(64).mapInArrow(remembered, "words long").collect()} == {0}
