"""Token ids as length-delimited binary records with a separate offset index.

A record holds one document: an eight-byte length, the masked checksum of the
length, the data, and the masked checksum of the data. The data are a flag byte
(document id present), the document id and the token ids. Files hold the
documents in ascending id order; next to each lies an index of the records'
offsets, so that a reader can fetch records in any order.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.llm.shared_files import file_system, new_name

#: Words whose ids a worker remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 1_000_000
#: New words that are encoded as one text, with an added token after each.
WORDS_IN_A_TEXT = 500
HEAD, DOCUMENT = "<QI", "<?q"
HEAD_SIZE, DOCUMENT_SIZE = struct.calcsize(HEAD), struct.calcsize(DOCUMENT)
#: Records handed on at once when files are read back.
ROWS_PER_BATCH = 500


def masked(data: bytes) -> int:
    """CRC-32 rotated and shifted, so that a checksum over data holding checksums stays sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def is_latin(text: str) -> bool:
    """Whether all characters are Latin-1, where lower-casing and normalisation do not affect each other."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class WordEncoder:
    """Ids of whole texts, equal to ``Tokenizer.encode(text, add_special_tokens=False)``.

    For tokenizers that treat white space as a gap between words and nothing
    more: each distinct word is encoded once and remembered as packed ids.
    """

    #: A full stop or comma after a letter or digit is a token run of its own.
    STOP = re.compile(r"[.,](?=[ \n]|$)(?<=[a-z0-9ß-öø-ÿ].)")

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.lower_cases = "Lowercase" in str(self.tokenizer.normalizer)
        probe = "Two  words,\n one's 3rd."
        whole = self.tokenizer.encode(probe, add_special_tokens=False).ids
        if whole != [i for w in probe.split() for i in self.tokenizer.encode(w, add_special_tokens=False).ids]:
            raise ValueError(f"{tokenizer_path}: white space must not change the ids of the words around it")
        added = self.tokenizer.get_added_tokens_decoder().items()
        #: Id and text of an added token, which cuts a text without a trace in what is around it.
        self.mark = next(((i, t.content) for i, t in added if t.special and not (t.lstrip or t.rstrip or t.single_word)), None)
        self.known: dict[str, bytes] = {"": b""}

    def words(self, text: str) -> list[str]:
        if self.lower_cases and is_latin(text) and "<|" not in text:
            text = self.STOP.sub(r" \g<0>", text.lower())
        return text.replace("\n", " ").split(" ")

    def _each(self, words: list[str]) -> Iterator[bytes]:
        for coded in self.tokenizer.encode_batch_fast(words, add_special_tokens=False):
            yield np.array(coded.ids, self.dtype).tobytes()

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Packed ids of each word. Few long texts take less time than many short ones, so words are joined by marks."""
        if not self.mark:
            yield from self._each(words)
            return
        mark_id, mark = self.mark
        groups = [words[i : i + WORDS_IN_A_TEXT] for i in range(0, len(words), WORDS_IN_A_TEXT)]
        texts = [mark.join([*group, ""]) for group in groups]
        for group, coded in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(coded.ids, self.dtype)
            ends = np.flatnonzero(ids == mark_id)
            if len(ends) != len(group):  # a word holds the mark itself
                yield from self._each(group)
                continue
            data, size, start = ids.tobytes(), self.dtype.itemsize, 0
            for end in (ends * size).tolist():
                yield data[start:end]
                start = end + size

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text, as little-endian integers of ``dtype``."""
        words = [self.words(t) for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": b""}
        new = list(set(chain.from_iterable(words)) - self.known.keys())
        self.known.update(zip(new, self.encode_words(new), strict=True))
        known = self.known.__getitem__
        return [b"".join(map(known, w)) for w in words]


@lru_cache(maxsize=1)
def encoder(tokenizer_path: str) -> WordEncoder:
    return WordEncoder(tokenizer_path)


def write_records(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode whole texts, close each with ``end_id`` and write them to ``folder``, ascending by id.

    Ids are whole numbers; a document without one comes first. Documents with
    the same id, and repeated rows, each get a record of their own. A null or
    empty text is a record with the end id alone; an empty table writes no
    record. Other columns are not written. The list of finished files is the
    table ``files`` in the folder; files of lost or repeated tasks are not in it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = encoder(tokenizer_path), TaskContext.get().partitionId()
        end = np.array([end_id], coder.dtype).tobytes()
        files, path = file_system(folder)
        files.create_dir(path, recursive=True)
        name = new_name("tokens", part, ".bin")
        offsets, offset, tokens = [], 0, 0
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                keys, texts = (c.to_pylist() for c in batch.columns)
                for key, ids in zip(keys, coder.encode([t or "" for t in texts]), strict=True):
                    data = struct.pack(DOCUMENT, key is not None, key or 0) + ids + end
                    size = struct.pack("<Q", len(data))
                    out.write(b"".join((size, struct.pack("<I", masked(size)), data, struct.pack("<I", masked(data)))))
                    offsets.append(offset)
                    offset += HEAD_SIZE + len(data) + 4
                    tokens += len(ids) // coder.dtype.itemsize + 1
        with files.open_output_stream(f"{path}/{name}.index") as out:
            out.write(np.array(offsets, "<u8").tobytes())
        if offsets:
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "name": [name], "width": [coder.dtype.itemsize], "records": [len(offsets)], "tokens": [tokens]}
            )

    rows = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).cast("string").alias("text"))
    salt = F.xxhash64("text")  # many documents with one id spread over files
    ordered = rows.repartitionByRange("key", salt).sortWithinPartitions("key", salt)
    listed = ordered.mapInArrow(run, "part long, name string, width long, records long, tokens long")
    listed.write.parquet(f"{folder}/files")


def read_record(file, offset: int) -> bytes:
    """The data of the record at ``offset`` of an open file, with both checksums verified."""
    file.seek(offset)
    head = file.read(HEAD_SIZE)
    size, check = struct.unpack(HEAD, head)
    if check != masked(head[:8]):
        raise ValueError(f"damaged record length at {offset}")
    body = file.read(size + 4)
    if len(body) != size + 4 or struct.unpack("<I", body[-4:])[0] != masked(body[:-4]):
        raise ValueError(f"damaged record at {offset}")
    return body[:-4]


def read_records(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Read every record of a folder back.

    Returns ``id_col``, ``start`` (token ids of all documents before it),
    ``n_tokens`` and ``ids`` (binary, little-endian unsigned 32-bit integers).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = file_system(folder)
        for listed in chain.from_iterable(b.to_pylist() for b in batches):
            with files.open_input_file(f"{path}/{listed['name']}.index") as index:
                offsets = np.frombuffer(index.read(), "<u8").tolist()
            start = listed["base"]
            with files.open_input_file(f"{path}/{listed['name']}") as file:
                for first in range(0, len(offsets), ROWS_PER_BATCH):
                    rows = []
                    for offset in offsets[first : first + ROWS_PER_BATCH]:
                        data = read_record(file, offset)
                        present, key = struct.unpack_from(DOCUMENT, data)
                        ids = np.frombuffer(data[DOCUMENT_SIZE :], f"<u{listed['width']}")
                        rows.append((key if present else None, start, len(ids), ids.astype("<u4").tobytes()))
                        start += len(ids)
                    columns = (pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True))
                    yield pa.RecordBatch.from_arrays(list(columns), names=["key", "start", "n_tokens", "ids"])

    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    listed = spark.read.parquet(f"{folder}/files")
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    based = listed.withColumn("base", F.coalesce(before, F.lit(0)))
    spread = based.repartition(max(1, listed.count()), "part")
    return spread.mapInArrow(run, "key long, start long, n_tokens long, ids binary").withColumnRenamed("key", id_col)
