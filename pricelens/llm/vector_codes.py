"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Vectors are taken as integers, so that every distance and mean is exact.  Each part of a
vector has a codebook of its own, improved by rounds of k-means.  Most parts keep their
entry from one round to the next, which is proved from stored bounds (Drake and Hamerly):
each part keeps its few closest entries, a lower bound on the distance to each of them,
and one outer bound for all other entries.  When entries move, the bounds shrink by that
much; only where they no longer prove the nearest entry are integer distances computed,
first to the listed entries, then to all.  How many entries are listed follows from how
many had to be looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.tables import stored
from pricelens.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256

# Bounds are stored as 16-bit integers in sixteenths of a unit, rounded to the safe side.
BOUND_SCALE = 16
FARTHEST = (1 << 16) - 1

# Entries listed at first; later as many as suffice for this share of the parts.
FIRST_LISTED = 8
ENOUGH = 0.95

STATE = "vec_id bigint, label int, vector binary, code binary, near binary, lows binary, outer binary, error bigint"


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of points to entries; the last axis holds the components."""
    total = np.zeros(np.broadcast_shapes(points.shape[:-1], entries.shape[:-1]), np.int64)
    for k in range(points.shape[-1]):
        gap = points[..., k] - entries[..., k]
        total += gap * gap
    return total


def _bound(squares: np.ndarray, up: bool = False) -> np.ndarray:
    """Distances as stored bounds: never above the true distance, or with ``up`` never below it."""
    scaled = np.sqrt(squares.astype(np.float64)) * BOUND_SCALE
    return np.ceil(scaled * (1 + 1e-9)) + 1 if up else np.minimum(np.floor(scaled * (1 - 1e-9)), FARTHEST)


def nearest(points: np.ndarray, book: np.ndarray, listed: int):
    """Closest entries of each point, their bounds, the outer bound and the least squared distance.

    Equal distances count as smaller for the entry of lower index.
    """
    size = len(book)
    keys = _squares(points[:, None], book[None]) * size + np.arange(size)
    listed = min(listed, size)
    if listed < size:
        keys = np.partition(keys, listed, axis=1)[:, : listed + 1]
    keys.sort(axis=1)
    bounds = _bound(keys // size)
    outer = bounds[:, listed] if listed < size else np.full(len(points), float(FARTHEST))
    return keys[:, :listed] % size, bounds[:, :listed], outer, keys[:, 0] // size


def refreshed(points, book, moved, near, lows, outer):
    """Like ``nearest`` after entries have moved, computed only where the bounds leave it open.

    ``moved`` bounds how far each entry went.  Also returns how many listed entries each
    point had to look at; twice the list's length stands for all entries.
    """
    size, listed = len(book), near.shape[1]
    lows = np.maximum(lows - moved[near], 0)
    outer = np.maximum(outer - moved.max(), 0)
    least = _squares(points, book[near[:, 0]])
    reach = _bound(least, up=True)
    others = lows[:, 1:] <= reach[:, None]
    looked = 1 + others.sum(axis=1)
    lows[:, 0] = _bound(least)

    open_ = np.flatnonzero((looked > 1) | (outer <= reach))
    keys = _squares(points[open_, None], book[near[open_]]) * size + near[open_]
    keys.sort(axis=1)
    near[open_], lows[open_], least[open_] = keys % size, _bound(keys // size), keys[:, 0] // size

    far = open_[outer[open_] <= _bound(least[open_], up=True)]
    if len(far):
        near[far], lows[far], outer[far], least[far] = nearest(points[far], book, listed)
        looked[far] = 2 * listed
    order = np.argsort(lows[:, 1:], axis=1, kind="stable") + 1
    near[:, 1:], lows[:, 1:] = np.take_along_axis(near, order, 1), np.take_along_axis(lows, order, 1)
    return near, lows, outer, least, looked


def _rows(column: pa.Array, kind: type) -> np.ndarray:
    """A column of equally long byte strings as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _bytes(matrix: np.ndarray, kind: type) -> pa.Array:
    rows = np.ascontiguousarray(matrix, kind)
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _state(batch: pa.RecordBatch, parts: list[tuple]) -> pa.RecordBatch:
    """The rows of ``batch`` with the entries, bounds and errors of their parts."""
    near, lows, outer, least = (np.stack([part[k] for part in parts], axis=1) for k in range(4))
    columns = {
        "vec_id": batch["vec_id"],
        "label": batch["label"],
        "vector": batch["vector"],
        "code": _bytes(near[:, :, 0], np.uint8),
        "near": _bytes(near.reshape(len(near), -1), np.uint8),
        "lows": _bytes(lows.reshape(len(lows), -1), np.uint16),
        "outer": _bytes(outer, np.uint16),
        "error": pa.array(least.sum(axis=1), pa.int64()),
    }
    return pa.RecordBatch.from_pydict(columns)


def first_codes(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Every part's closest entries, from the distances to all entries."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                points = _rows(batch["vector"], np.int32).astype(np.int64).reshape(len(batch), len(shared.value), -1)
                yield _state(
                    batch, [nearest(points[:, k], book, FIRST_LISTED) for k, book in enumerate(shared.value)]
                )

    return vectors.mapInArrow(search, STATE)


def next_codes(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """Every part's closest entries after the codebooks have moved, by the stored bounds."""
    shared = state.sparkSession.sparkContext.broadcast((books, moved))

    def refresh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, moved = shared.value
        for mixed in batches:
            lengths = np.array([len(near.as_py()) for near in mixed["near"]])
            for length in np.unique(lengths):
                batch = mixed.filter(pa.array(lengths == length))
                shape = len(batch), len(books), -1
                points = _rows(batch["vector"], np.int32).astype(np.int64).reshape(shape)
                near = _rows(batch["near"], np.uint8).astype(np.int64).reshape(shape)
                lows = _rows(batch["lows"], np.uint16).astype(np.float64).reshape(shape)
                outer = _rows(batch["outer"], np.uint16).astype(np.float64)
                found = [
                    refreshed(points[:, k], book, moved[k], near[:, k].copy(), lows[:, k].copy(), outer[:, k])
                    for k, book in enumerate(books)
                ]
                listed = int(np.quantile(np.stack([part[4] for part in found]), ENOUGH)) + 1
                yield _state(batch, [_with_listed(points[:, k], books[k], part, listed) for k, part in enumerate(found)])

    return state.mapInArrow(refresh, STATE)


def _with_listed(points: np.ndarray, book: np.ndarray, part: tuple, listed: int) -> tuple:
    """The same entries with shorter lists, or new lists where longer ones are wanted."""
    near, lows, outer, least, _ = part
    if listed > near.shape[1]:
        return nearest(points, book, listed)
    if listed < near.shape[1]:
        outer = np.minimum(outer, lows[:, listed])
    return near[:, :listed], lows[:, :listed], outer, least


def moved_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts that they stand for."""
    parts, size, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts * size, width + 1), np.int64)
        for batch in batches:
            if len(batch):
                points = _rows(batch["vector"], np.int32).astype(np.int64).reshape(-1, width)
                entry = (_rows(batch["code"], np.uint8) + np.arange(parts) * size).ravel()
                order = np.argsort(entry, kind="stable")
                used, starts = np.unique(entry[order], return_index=True)
                totals[used, :width] += np.add.reduceat(points[order], starts)
                totals[used, width] += np.diff(starts, append=len(entry))
        entry, axis = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(entry), pa.array(axis), pa.array(totals[entry, axis])], ["entry", "axis", "total"]
        )

    added = state.select("vector", "code").mapInArrow(add, "entry bigint, axis bigint, total bigint")
    totals = np.zeros((parts * size, width + 1), np.int64)
    # At most one row per component of the codebooks.
    for entry, axis, total in added.groupBy("entry", "axis").agg(F.sum("total")).collect():
        totals[entry, axis] = total
    counts = totals[:, width:]
    means = np.where(counts > 0, totals[:, :width] // np.maximum(counts, 1), books.reshape(-1, width))
    return means.reshape(books.shape)


def integer_vectors(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label`` and ``vector`` (32-bit integers as bytes) of the usable rows, and first codebooks.

    Rows are left out when their vector is null, holds a null or a number that is not
    finite, or has another length than that of the smallest ``vec_id``.  Vectors are
    filled up with zeros until all parts have equal length.  Components are held within
    bounds that keep squared distances exact (over 100,000 for usual lengths).
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = embeddings.where(finite & (F.size("embedding") > 0))
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries)
    first = [row["embedding"] for row in first.select("embedding").collect()]
    length = len(first[0]) if first else parts
    first = np.array([vector for vector in first if len(vector) == length]).reshape(-1, length)
    width = -(-length // parts)
    limit = 1 << ((62 - width.bit_length() - entries.bit_length()) // 2 - 1)

    def as_integers(vectors: np.ndarray) -> np.ndarray:
        whole = np.clip(np.floor(vectors.astype(np.float64) * SCALE), -limit, limit).astype(np.int32)
        return np.pad(whole, ((0, 0), (0, width * parts - length)))

    @F.arrow_udf("binary")
    def as_bytes(vectors: pa.Array) -> pa.Array:
        return _bytes(as_integers(vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)), np.int32)

    books = as_integers(first).astype(np.int64).reshape(-1, parts, width).swapaxes(0, 1)
    same = usable.where(F.size("embedding") == length)
    return same.select("vec_id", F.col("label").cast("int"), as_bytes("embedding").alias("vector")), books


def compressed(embeddings: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` (one byte per part) and ``error`` of every usable row, and the codebooks.

    Repeated rows count as often as they stand; an empty table gives no rows.
    """
    vectors, books = integer_vectors(embeddings)
    if not books.size:
        return vectors.select("vec_id", "label", F.col("vector").alias("code"), F.lit(0).cast("bigint").alias("error")), books
    state = stored(first_codes(vectors, books), "vector-codes")
    for k in range(rounds):
        last, books = books, moved_books(state, books)
        moved = _bound(_squares(books, last), up=True)
        state = next_codes(state, books, moved)
        if k < rounds - 1:
            state = stored(state, "vector-codes")
    return stored(state.select("vec_id", "label", "code", "error"), "vector-codes"), books


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of every embedding, the error of each label, and a digest of the codebooks."""
    codes, books = compressed(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
