"""Words and word windows of a text as 64-bit hashes, computed with numpy.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Texts are handled as UTF-8 bytes, so one
pass over an array replaces a Python object per word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Longer texts are hashed in pieces of about this many bytes, cut between words.
PIECE_BYTES = 1 << 22
_WHITE_RE = re.compile(rb"[\x20\x09-\x0d]")


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_WINDOW_CODES = mix(np.arange(1001, 1065, dtype=np.uint64) * _STEP) | np.uint64(1)
_powers = np.ones(1, np.uint64)


def _place_codes(n: int) -> np.ndarray:
    """The multiplier of each byte position within a word, for words up to ``n`` bytes."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 64), _STEP | np.uint64(1))
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


def texts_as_bytes(texts: pa.Array) -> Iterable[bytes]:
    """UTF-8 bytes of each text; a null is an empty text."""
    for text in texts.cast(pa.large_binary()):
        yield text.as_py() or b""


def _pieces(data: bytes) -> Iterable[bytes]:
    at = 0
    while at < len(data):
        cut = _WHITE_RE.search(data, at + PIECE_BYTES)
        end = cut.start() if cut else len(data)
        yield data[at:end]
        at = end


def word_hashes(data: bytes, lower: bool = False, breaks: np.ndarray = WHITE) -> np.ndarray:
    """One hash per word, in order; ``lower`` folds A-Z first.

    ``breaks`` marks the byte values that separate words.
    """
    if len(data) > PIECE_BYTES:
        return np.concatenate([word_hashes(piece, lower, breaks) for piece in _pieces(data)])
    codes = np.frombuffer(data, np.uint8)
    if lower:
        codes = LOWER[codes]
    inside = ~breaks[codes]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first[inside])
    if not len(starts):
        return np.empty(0, np.uint64)
    letters = codes[inside]
    lengths = np.diff(starts, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    weighted = _BYTE_CODES[letters] * _place_codes(int(lengths.max()))[place]
    return mix(np.add.reduceat(weighted, starts) + lengths.astype(np.uint64))


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per window of ``n`` consecutive words; none when there are fewer."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total += words[k : k + count] * _WINDOW_CODES[k]
    return mix(total)


def shingle_set(data: bytes, n: int) -> np.ndarray:
    """Sorted distinct hashes of the ``n``-word shingles of a text, A-Z folded.

    A text of fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    words = word_hashes(data, lower=True)
    return np.unique(window_hashes(words, min(n, len(words)))) if len(words) else words
