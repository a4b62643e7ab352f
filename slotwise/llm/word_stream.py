"""Words of many texts as one stream of numbers, for work on whole batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text tokenized at once.
SLICE_BYTES = 4_000_000

#: Lower-cased byte of each word byte (digits, letters, everything outside ASCII), 0 for all others.
ALNUM = np.zeros(256, np.uint8)
ALNUM[48:58] = np.arange(48, 58)
ALNUM[65:91] = np.arange(97, 123)
ALNUM[97:123] = np.arange(97, 123)
ALNUM[128:] = np.arange(128, 256)
#: Lower-cased byte of everything but white space; NUL becomes a byte that UTF-8 never uses.
NONBLANK = np.arange(256, dtype=np.uint8)
NONBLANK[0] = 255
NONBLANK[65:91] += 32
NONBLANK[[32, 9, 10, 11, 12, 13]] = 0
BASE, MIX, CHAIN = (np.uint64(x) for x in (0x100000001B3, 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93))


class Words:
    """The words of several texts in one stream: hash, bytes and text number of each."""

    def __init__(self, texts: list[bytes], table: np.ndarray = ALNUM):
        """``table`` gives the byte that stands for each byte of a word, 0 between words."""
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        self.bytes = table[data]
        inside = np.concatenate(([False], self.bytes > 0))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        self.text = np.searchsorted(text_ends, self.starts, side="right")
        self.counts = np.bincount(self.text, minlength=len(texts))
        letters = self.bytes[inside[1:]].astype(np.uint64)
        lengths = self.ends - self.starts
        first = np.cumsum(lengths) - lengths
        if len(lengths):
            powers = np.cumprod(np.full(int(lengths.max()), BASE, np.uint64))
            letters *= powers[np.arange(len(letters)) - np.repeat(first, lengths)]
            self.hash = np.add.reduceat(letters, first) * MIX
            self.hash ^= self.hash >> np.uint64(29)
        else:
            self.hash = np.zeros(0, np.uint64)

    def between(self, first: int, last: int) -> tuple[bytes, ...]:
        return tuple(
            self.bytes[s:e].tobytes() for s, e in zip(self.starts[first : last + 1], self.ends[first : last + 1])
        )


def chain(hashes: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """One hash for the ``length`` words that end at each position of ``last``."""
    total = np.zeros(len(last), np.uint64)
    for back in range(length - 1, -1, -1):
        total = total * CHAIN + hashes[last - back]
    return total


def byte_slices(texts: list[bytes | None], most: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The texts in order, nulls as empty ones, in lists of about ``most`` bytes."""
    taken, size = [], 0
    for text in texts:
        taken.append(text or b"")
        size += len(taken[-1])
        if size >= most:
            yield taken
            taken, size = [], 0
    if taken:
        yield taken
