"""Words, shingles and their hashes, computed over whole batches of texts at once.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D; A-Z are lower-cased first. Both rules only concern ASCII, so they are
applied to the UTF-8 bytes directly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SHINGLE_WORDS = 5
SEGMENT_BYTES = 1 << 17
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_POSITION_CODES = np.random.default_rng(6).integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, at least n of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SEGMENT_BYTES + 4096)
        for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 2**64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def _segments(data: bytes) -> Iterator[tuple[int, int]]:
    """Cut at white space into pieces of about SEGMENT_BYTES, so memory does not follow the text's length."""
    start = 0
    while start < len(data):
        end = start + SEGMENT_BYTES
        while end < len(data) and not _IS_SPACE[data[end]]:
            end += 1
        yield start, min(end, len(data))
        start = end


def _segment_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = np.empty(len(codes) + 2, dtype=np.int8)
    inside[0] = inside[-1] = 0
    inside[1:-1] = ~_IS_SPACE[codes]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[0::2], edges[1::2]
    up, down = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[codes] * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts, ends


def hashed_words(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, bytes, np.ndarray, np.ndarray]:
    """Hash every word of every text.

    Returns the words' hashes, the bounds of each text among them (one more than
    there are texts), the joined lower-case bytes, and where each word starts and
    ends in those.
    """
    parts = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    data = b"\n".join(parts)
    codes = np.frombuffer(data, dtype=np.uint8)
    found = [(h, s + at, e + at) for at, end in _segments(data) for h, s, e in [_segment_words(codes[at:end])]]
    empty = np.zeros(0, dtype=np.int64)
    hashes, starts, ends = (
        (np.concatenate([x[i] for x in found]) for i in range(3)) if found else (empty.astype(np.uint64), empty, empty)
    )
    text_ends = np.cumsum([len(p) + 1 for p in parts], dtype=np.int64) if parts else empty
    return hashes, np.concatenate([[0], np.searchsorted(starts, text_ends)]), data, starts, ends


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of `size` words of one text, repeats included.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    if not len(words):
        return words
    if len(words) < size:
        return mix((words * _POSITION_CODES[: len(words)]).sum(keepdims=True) + np.uint64(len(words)))
    total = words[: len(words) - size + 1] * _POSITION_CODES[0]
    for i in range(1, size):
        total = total + words[i : len(words) - size + 1 + i] * _POSITION_CODES[i]
    return mix(total)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    hashes = np.sort(hashes)
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])] if len(hashes) else hashes


def batches(texts: list, rows: int = 512, size: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive slices with at most `rows` texts and about `size` characters."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= size or i + 1 - start >= rows:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
