"""Small tables with odd rows, invented for the tests."""

from __future__ import annotations

import random

SYLLABLES = "ka lo mi tu re sa ne do vi po".split()


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Invented sentences, the same for the same seed."""
    pick = random.Random(seed)
    known = random.Random(7)
    names = ["".join(known.choices(SYLLABLES, k=known.randint(1, 4))) for _ in range(vocabulary)]
    text, sentence = [], []
    for _ in range(words):
        sentence.append(pick.choice(names))
        if pick.random() < 0.1:
            text.append(" ".join(sentence).capitalize() + pick.choice([".", ".\n", "!", "?\n"]))
            sentence = []
    return " ".join([*text, *sentence, "end."]).replace("\n ", "\n")


#: Texts that trip careless code: nothing, blanks only, markup characters, control strings, non-ASCII, long runs.
ODD_TEXTS = [
    None, "", " ", "  \n\t ", "a", "one two", "\n\nOne line.\n\n", "  two  spaces,  everywhere .", "tab\tand\x0bfeed\r\n.",
    "é É é ß ΑΣ ς İ 中文字符 🤖👩‍👩‍👧", "▁ under▁score ▁▁", "</s> <s> <unk> <|endoftext|> <0x41>", "=" * 3000, "| a | b | c |\n| d |",
    "x" * 5000, "0 1 2 3 4 5 6 7 8 9 " * 40, "nul \x00 byte", "don't DON'T we'll 3rd 1,000.50 ...end. .", " no break space",
]


def documents(spark, rows, extra: bool = True):
    """A documents table; ``extra`` adds columns whose names operators also use inside."""
    data = [(i, t, "en", "key", 1, "x") for i, t in rows]
    frame = spark.createDataFrame(data, "doc_id long, text string, lang string, key string, ids int, words string")
    return frame if extra else frame.select("doc_id", "text")


def odd_documents(spark):
    """Every odd text, some invented prose, a repeated row, a shared id and a missing id."""
    rows = list(enumerate(ODD_TEXTS)) + [(100 + s, prose(s, 30 * s)) for s in range(1, 12)]
    return documents(spark, [*rows, rows[-1], (100, "Another text with this id."), (None, "No id at all."), (None, None)])
