"""Conversations as training text with a loss mask aligned by token offsets.

A whole conversation is rendered with one template and encoded once, with the
character offsets of its tokens. Binary searches in the sorted offsets turn the
character spans of the assistant's texts into token spans, which make the mask.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Each turn is OPEN, the role, MIDDLE, the text, CLOSE; each of the three is one token.
OPEN, MIDDLE, CLOSE = "[INST]", "[/INST]", "</s>"
TURN = re.compile(f"{re.escape(OPEN)}(.*?){re.escape(MIDDLE)}(.*?){re.escape(CLOSE)}", re.S)


class Escaping:
    """Keeps texts free of control strings, reversibly.

    A control string in a text gets a backslash after its first character; one
    that has some there already gets one more.
    """

    def __init__(self, controls: list[str]):
        heads = "".join(re.escape(c) for c in sorted({c[0] for c in controls}))
        tails = "|".join(re.escape(t) for t in sorted({c[1:] for c in controls}, key=len, reverse=True))
        self.control = re.compile(rf"([{heads}])(\\*)({tails})")
        self.escaped = re.compile(rf"([{heads}])\\(\\*)({tails})")

    def escape(self, text: str) -> str:
        return self.control.sub(r"\1\\\2\3", text)

    def unescape(self, text: str) -> str:
        return self.escaped.sub(r"\1\2\3", text)


@lru_cache(maxsize=1)
def tokenizer(path: str):
    """The byte-level tokenizer with the template's control strings as tokens and untrimmed offsets."""
    from tokenizers import Tokenizer, decoders, processors

    loaded = Tokenizer.from_file(path)
    loaded.add_special_tokens([OPEN, MIDDLE, CLOSE])
    loaded.post_processor = processors.ByteLevel(trim_offsets=False)
    loaded.decoder = decoders.ByteLevel()
    return loaded


@lru_cache(maxsize=1)
def escaping(path: str) -> Escaping:
    """Escapes the template's control strings and all other added tokens of the tokenizer."""
    return Escaping([token.content for token in tokenizer(path).get_added_tokens_decoder().values()])


def render(turns: list[dict], trained_role: str, escape: Callable[[str], str]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as text, and the character spans of the texts of ``trained_role``."""
    parts, spans, end = [], [], 0
    for turn in turns:
        role, text = turn["role"] or "", escape(turn["text"] or "")
        head = f"{OPEN}{escape(role)}{MIDDLE}"
        parts += [head, text, CLOSE]
        if role == trained_role:
            spans.append((end + len(head), end + len(head) + len(text)))
        end += len(head) + len(text) + len(CLOSE)
    return "".join(parts), spans


def mask_tokens(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """True for every token that lies in one of the sorted spans."""
    mask = np.zeros(len(offsets), bool)
    if spans and len(offsets):
        starts, ends = np.array(spans).T
        first, last = np.searchsorted(offsets[:, 0], starts), np.searchsorted(offsets[:, 1], ends, side="right")
        for i, j in zip(first.tolist(), last.tolist(), strict=True):
            mask[i:j] = True
    return mask


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    trained_role: str = "assistant",
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render and encode each conversation, with a mask over the tokens to train on.

    Returns ``conv_col``, ``formatted``, ``ids`` and ``loss_mask`` (one flag per
    id). Turns are taken in the order of ``turn_col``, a missing number first and
    equal ones by role and text; repeated rows are repeated turns. A null text or
    role is empty; rows without a conversation id form one conversation. An empty
    table gives none. Other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, escape = tokenizer(tokenizer_path), escaping(tokenizer_path).escape
        for batch in batches:
            rendered = [render(t, trained_role, escape) for t in batch.column(1).to_pylist()]
            ids, masks = [], []
            for text, spans in rendered:
                coded = coder.encode(text, add_special_tokens=False)
                ids.append(coded.ids)
                masks.append(mask_tokens(np.array(coded.offsets, np.int64).reshape(-1, 2), spans))
            texts = pa.array([text for text, _ in rendered], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), texts, pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))],
                names=["conv", "formatted", "ids", "loss_mask"],
            )

    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    whole = turns.groupBy(F.col(conv_col).alias("conv")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    schema = T.StructType(
        [
            T.StructField("conv", whole.schema["conv"].dataType),
            T.StructField("formatted", T.StringType()),
            T.StructField("ids", T.ArrayType(T.IntegerType())),
            T.StructField("loss_mask", T.ArrayType(T.BooleanType())),
        ]
    )
    return whole.mapInArrow(run, schema).withColumnRenamed("conv", conv_col)


def masked_texts(coder, unescape: Callable[[str], str], ids: np.ndarray, mask: np.ndarray) -> list[str]:
    """The text of each run of masked tokens, as it was before it was escaped."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask, [0]))))
    return [unescape(coder.decode(ids[i:j].tolist(), skip_special_tokens=False)) for i, j in edges.reshape(-1, 2)]


def read_conversations(formatted: DataFrame, tokenizer_path: str, conv_col: str = "conv_id") -> DataFrame:
    """Read formatted conversations back.

    Returns ``conv_col``, ``formatted`` as it was, ``turns`` (role and text,
    parsed from it) and ``loss_text`` (decoded from the masked ids).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, unescape = tokenizer(tokenizer_path), escaping(tokenizer_path).unescape
        for batch in batches:
            texts, ids, masks = (batch.column(i).to_pylist() for i in (1, 2, 3))
            turns = [[{"role": unescape(r), "text": unescape(t)} for r, t in TURN.findall(text)] for text in texts]
            trained = ["".join(masked_texts(coder, unescape, np.array(i), np.array(m, np.int8))) for i, m in zip(ids, masks)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(turns, pa.list_(turn)), pa.array(trained, pa.string())],
                names=["conv", "formatted", "turns", "loss_text"],
            )

    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    rows = formatted.select(F.col(conv_col).alias("conv"), "formatted", "ids", "loss_mask")
    kind = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    read = [T.StructField("turns", T.ArrayType(kind)), T.StructField("loss_text", T.StringType())]
    schema = T.StructType([rows.schema["conv"], rows.schema["formatted"], *read])
    return rows.mapInArrow(run, schema).withColumnRenamed("conv", conv_col)
