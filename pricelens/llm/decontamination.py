"""Benchmark items found in documents by SimHash fingerprints of short windows.

A fingerprint has 64 bits; each bit is the majority of that bit over the word
hashes of a window.  Every item gives the fingerprints of windows along its whole
length.  All windows of a document of that size are fingerprinted, at every word.  Two fingerprints that differ in at most
three bits agree on one of four blocks of 16 bits, so an index on each block
finds every pair within that radius.  A candidate is then compared exactly: the
weighted Jaccard similarity of the item's shingles and those at the same place in
the document, where shingles that few items hold weigh more.

A single other word already turns several bits, so a copy with changed words is found
by a window that the changes leave intact.  The windows are so short and lie so close
that changes which spoil all of them also take the similarity below its default threshold.

Short items are found only where all their words stand unchanged.  In scripts written
without spaces every character counts as a word.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.words import texts_as_bytes, window_hashes, word_hashes
from pricelens.sources.tables import read_table

RADIUS = 3
BLOCKS = RADIUS + 1
BLOCK_BITS = 64 // BLOCKS
# Words that a fingerprint covers; shorter items have one of all their words.
WINDOW = 7
# Windows that are fingerprinted at once; their counts then stay in the processor's cache.
WINDOWS_AT_ONCE = 1 << 13
# Items held by a task at once; more are compared in further slices.
SLICE_ITEMS = 20_000

# Case, punctuation and white space do not tell a passage from its copy.
_BREAKS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])

# UTF-8 bytes of Chinese characters, Japanese kana and Thai letters.
_UNSPACED = re.compile(rb"[\xe3-\xe9][\x80-\xbf]{2}|\xe0[\xb8\xb9][\x80-\xbf]")

MATCHES = "array<struct<item_id:bigint,similarity:double,distance:int,first_word:bigint,n_words:bigint>>"


@dataclass(frozen=True)
class Matching:
    """``similarity`` of the shingles of ``shingle_words`` words from which an item counts as found.

    Items of fewer than ``exact_below`` words must be found word for word.
    """

    shingle_words: int = 3
    similarity: float = 0.7
    exact_below: int = 8


def _words(data: bytes) -> np.ndarray:
    return word_hashes(_UNSPACED.sub(rb" \g<0> ", data), lower=True, breaks=_BREAKS)


def fingerprints(words: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Fingerprints of all windows of the given sizes, in runs: size, place of the first window, codes."""
    for at in range(0, len(words), WINDOWS_AT_ONCE):
        part = words[at : at + WINDOWS_AT_ONCE + max(sizes) - 1]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1)
        # Sums wrap around at 256, their differences within a window are right all the same.
        ones = np.zeros((len(part) + 1, 64), np.uint8)
        np.cumsum(bits, axis=0, dtype=np.uint8, out=ones[1:])
        for size in sizes:
            count = min(WINDOWS_AT_ONCE, len(part) - size + 1)
            if count > 0:
                majority = ones[size : size + count] - ones[:count] > size // 2
                yield size, at, np.packbits(majority, axis=1).view(np.uint64).ravel()


def _offsets(n_words: int) -> list[int]:
    """Where the windows of an item start."""
    last = max(0, n_words - WINDOW)
    # The middle one stays intact where only the first and the last word of a short item are changed.
    return sorted({*range(0, last, WINDOW), last // 2, last})


class _BlockIndex:
    """Fingerprints of one window size, by the value of each block of bits."""

    def __init__(self, found: list[tuple[int, int, int]]):
        self.codes = np.array([code for code, _, _ in found], np.uint64)
        self.items = np.array([item for _, item, _ in found])
        self.offsets = np.array([offset for _, _, offset in found])
        self.order, self.bounds, self.held = [], [], []
        for block in range(BLOCKS):
            values = self.values(self.codes, block)
            self.order.append(np.argsort(values, kind="stable"))
            counts = np.bincount(values, minlength=1 << BLOCK_BITS)
            self.bounds.append(np.concatenate([[0], np.cumsum(counts)]))
            self.held.append(counts > 0)

    @staticmethod
    def values(codes: np.ndarray, block: int) -> np.ndarray:
        return codes.view(f"u{BLOCK_BITS // 8}").reshape(-1, BLOCKS)[:, block]

    def near(self, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(place, entry, distance) of every pair within the radius; pairs may repeat."""
        for block, (order, bounds, held) in enumerate(zip(self.order, self.bounds, self.held)):
            values = self.values(codes, block)
            places = np.flatnonzero(held[values])
            values = values[places].astype(np.int64)
            counts = bounds[values + 1] - bounds[values]
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            entries = order[np.repeat(bounds[values], counts) + within]
            places = np.repeat(places, counts)
            distance = np.bitwise_count(codes[places] ^ self.codes[entries])
            close = distance <= RADIUS
            yield from zip(places[close].tolist(), entries[close].tolist(), distance[close].tolist())


class ItemIndex:
    """Benchmark items ready to be found in texts."""

    def __init__(self, items: list[tuple[int, str]], matching: Matching):
        self.matching = matching
        self.ids, self.words = [], []
        for item_id, text in items:
            words = _words((text or "").encode())
            if len(words):
                self.ids.append(item_id)
                self.words.append(words)
        self.held = [np.unique(self.shingles(words)) for words in self.words]
        self.known, holders = np.unique(np.concatenate([np.empty(0, np.uint64), *self.held]), return_counts=True)
        self.weights = np.log1p(len(self.held) / np.append(holders, 1))
        self.held_weights = [self.weight(shingles) for shingles in self.held]
        by_size: dict[int, list] = {}
        for item, words in enumerate(self.words):
            size = min(WINDOW, len(words))
            for offset in _offsets(len(words)):
                ((_, _, code),) = fingerprints(words[offset : offset + size], [size])
                by_size.setdefault(size, []).append((int(code[0]), item, offset))
        self.by_size = {size: _BlockIndex(found) for size, found in by_size.items()}

    def shingles(self, words: np.ndarray) -> np.ndarray:
        return window_hashes(words, min(self.matching.shingle_words, len(words)))

    def weight(self, shingles: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.known, shingles)
        known = np.append(self.known, 0)[at] == shingles
        return self.weights[np.where(known, at, len(self.known))]

    def similarity(self, item: int, words: np.ndarray) -> float:
        """Weighted Jaccard similarity; 0 where the shared shingles alone show that it is too low.

        A short item has similarity 1 with its own words and 0 with all others.
        """
        if len(self.words[item]) < self.matching.exact_below:
            return float(np.array_equal(self.words[item], words))
        ours, weights, theirs = self.held[item], self.held_weights[item], self.shingles(words)
        at = np.minimum(np.searchsorted(ours, theirs), len(ours) - 1)
        same = ours[at] == theirs
        shared = np.zeros(len(ours), bool)
        shared[at[same]] = True
        both, own = weights[shared].sum(), weights.sum()
        if both < self.matching.similarity * own:
            return 0.0
        return float(both / (own + self.weight(np.unique(theirs[~same])).sum()))

    def search(self, texts: Iterable[bytes]) -> list[list[dict]]:
        """For each text the best match of every item that it holds.

        The words of all texts are searched in one line; windows that reach
        over the end of a text are left out.
        """
        words = [_words(data) for data in texts]
        bounds = list(accumulate(map(len, words), initial=0))
        line = np.concatenate([np.empty(0, np.uint64), *words])
        best: list[dict[int, dict]] = [{} for _ in words]
        seen = set()
        for size, at, codes in fingerprints(line, list(self.by_size)) if self.by_size else ():
            index = self.by_size[size]
            for place, entry, distance in index.near(codes):
                text = bisect_right(bounds, at + place) - 1
                first, end = bounds[text], bounds[text + 1]
                item = int(index.items[entry])
                start = max(first, at + place - int(index.offsets[entry]))
                if at + place + size > end or (item, start) in seen:
                    continue
                seen.add((item, start))
                passage = line[start : min(start + len(self.words[item]), end)]
                similarity = self.similarity(item, passage)
                if similarity >= max(self.matching.similarity, best[text].get(item, {}).get("similarity", 0)):
                    best[text][item] = {
                        "item_id": self.ids[item],
                        "similarity": similarity,
                        "distance": distance,
                        "first_word": start - first,
                        "n_words": len(passage),
                    }
        return [[found[item] for item in sorted(found)] for found in best]


def _found_items(text: Column, index: ItemIndex) -> Column:
    shared = SparkSession.active().sparkContext.broadcast(index)

    @F.arrow_udf(MATCHES)
    def search(texts: pa.Array) -> pa.Array:
        kind = pa.list_(
            pa.struct(
                {
                    "item_id": pa.int64(),
                    "similarity": pa.float64(),
                    "distance": pa.int32(),
                    "first_word": pa.int64(),
                    "n_words": pa.int64(),
                }
            )
        )
        return pa.array(shared.value.search(texts_as_bytes(texts)), kind)

    return search(text)


def benchmark_matches(text: Column, benchmark: DataFrame, matching: Matching = Matching()) -> Column:
    """The benchmark items in each text, as an array of ``MATCHES``.

    ``benchmark`` has ``item_id`` and ``text``.  It may have any size: at most
    about ``SLICE_ITEMS`` items are held at once.  Null and empty texts hold no item
    and null or empty items are in no text; repeated items are each reported.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text")
    slices = -(-items.count() // SLICE_ITEMS) or 1
    found = []
    for k in range(slices):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k).collect()
        found.append(_found_items(text, ItemIndex([tuple(row) for row in rows], matching)))
    return F.concat(*found)


def uncontaminated(docs: DataFrame, benchmark: DataFrame, matching: Matching = Matching()) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with their own columns."""
    return docs.where(F.size(benchmark_matches(F.col("text"), benchmark, matching)) == 0)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for every benchmark item that a document holds, with its place and similarity."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    matches = benchmark_matches(F.col("text"), read_table(spark, data_dir, "benchmark"))
    return docs.select("doc_id", F.inline(matches))
