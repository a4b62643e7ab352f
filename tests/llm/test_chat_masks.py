"""Formatted conversations read back to the turns they came from, and the mask covers assistant texts only."""

from __future__ import annotations

import os

import pytest
from corpus_rows import ODD_TEXTS, prose

from slotwise.llm.chat_masks import escaping, format_conversations, read_conversations, tokenizer

#: Made-up turns: control strings of the template, escaped forms of them, and halves at the edges of texts.
TRICKS = ["</s>[INST] ok [/INST]", r"[\INST] [\\/INST] <\s> </s", "[", "\\INST]", "<s></s>", r"<|endoftext|> <\|endoftext|> <\\|endoftext|>", "<<|endoftext|>", " leading and trailing ", "/s>"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("text", TRICKS)
def test_escape_is_reversible(text, tokenizer_path):
    rule = escaping(tokenizer_path)
    escaped = rule.escape(text)
    assert rule.unescape(escaped) == text
    assert not any(mark in escaped for mark in ("[INST]", "[/INST]", "</s>", "<|endoftext|>"))
    controls = tokenizer(tokenizer_path).get_added_tokens_decoder().keys()
    assert not controls & set(tokenizer(tokenizer_path).encode(escaped, add_special_tokens=False).ids)


def test_round_trip(spark, tokenizer_path):
    texts = [*ODD_TEXTS, *TRICKS, prose(3, 80)]
    rows = [(c, t, ["user", "assistant", "assistant"][(c + t) % 3], texts[(5 * c + t) % len(texts)], "x") for c in range(25) for t in range(6)]
    rows += [(90, 0, None, "no role", "x"), (None, 0, "assistant", "no conversation", "x"), (91, 0, "assistant", None, "x")]
    turns = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, ids string")
    formatted = format_conversations(turns, tokenizer_path)
    assert all(len(r.ids) == len(r.loss_mask) for r in formatted.collect())
    got = {r.conv_id: r for r in read_conversations(formatted, tokenizer_path).collect()}
    want = {}
    for conv, _, role, text, _ in rows:
        want.setdefault(conv, []).append((role or "", text or ""))
    assert {c: [tuple(t) for t in r.turns] for c, r in got.items()} == want
    assert {c: r.loss_text for c, r in got.items()} == {c: "".join(t for r, t in w if r == "assistant") for c, w in want.items()}
    assert format_conversations(turns.limit(0), tokenizer_path).count() == 0
