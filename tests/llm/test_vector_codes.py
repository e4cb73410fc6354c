"""Vector codes against plain k-means in Python integers."""

import math

import numpy as np
import pytest

from pricelens.llm.vector_codes import compressed, nearest, refreshed, vector_codes, _bound, _squares

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = {}
    for vec_id, vector, _ in rows:
        if vector and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(256 * x) for x in vector]
            width = len(whole) // parts
            kept[vec_id] = [whole[k * width : (k + 1) * width] for k in range(parts)]
    books = [[kept[v][k] for v in sorted(kept)[:entries]] for k in range(parts)]

    def assign():
        codes = {}
        for vec_id, vector in kept.items():
            distances = [[sum((a - b) ** 2 for a, b in zip(part, e)) for e in books[k]] for k, part in enumerate(vector)]
            codes[vec_id] = [(min(d), d.index(min(d))) for d in distances]
        return codes

    for _ in range(rounds):
        codes = assign()
        for k in range(parts):
            for e in range(len(books[k])):
                members = [kept[v][k] for v in kept if codes[v][k][1] == e]
                if members:
                    books[k][e] = [sum(axis) // len(members) for axis in zip(*members)]
    return {v: (bytes(e for _, e in c), sum(d for d, _ in c)) for v, c in assign().items()}, books


@pytest.fixture(scope="module")
def odd_vectors():
    """Made-up vectors: clusters, equal ones, many ties, and some that cannot be used."""
    draw = np.random.default_rng(5)
    centres = draw.normal(0, 0.2, (9, 64))
    rows = [(k, (centres[k % 9] + draw.normal(0, 0.05, 64)).astype(np.float32).tolist(), k % 3) for k in range(300)]
    rows += [(300 + k, [(k % 3) / 256] * 64, None) for k in range(30)]
    rows += [(900, None, 1), (901, [None] + [0.0] * 63, 1), (902, [math.inf] * 64, 1), (903, [math.nan] * 64, 2)]
    return rows


def test_codes_equal_plain_kmeans(spark, odd_vectors):
    rows = [(*row, "extra") for row in odd_vectors]
    codes, books = compressed(spark.createDataFrame(rows, SCHEMA).repartition(3))
    want, want_books = plain_codes(odd_vectors)
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in codes.collect()} == want
    assert books.tolist() == want_books


def test_few_and_no_vectors(spark):
    rows = [(1, [0.5] * 20, 1, None), (2, [0.25] * 20, 1, None), (2, [0.25] * 20, 1, None), (3, [1.0] * 8, 1, None)]
    codes, _ = compressed(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r["vec_id"], r["error"]) for r in codes.collect()) == [(1, 0), (2, 0), (2, 0)]
    codes, _ = compressed(spark.createDataFrame([(1, None, 1, None)], SCHEMA))
    assert codes.collect() == []


def test_bounds_never_change_the_nearest_entry():
    draw = np.random.default_rng(8)
    points, book = draw.integers(-40, 40, (2000, 4)), draw.integers(-40, 40, (64, 4))
    near, lows, outer, _ = nearest(points, book, 6)
    for step in (1, 3, 30):
        moved_to = book + draw.integers(-step, step + 1, book.shape)
        moved = _bound(_squares(moved_to, book), up=True)
        near, lows, outer, least, looked = refreshed(points, moved_to, moved, near, lows, outer)
        book = moved_to
        distances = _squares(points[:, None], book[None])
        assert (near[:, 0] == distances.argmin(axis=1)).all()
        assert (least == distances.min(axis=1)).all()
        assert (lows**2 <= np.take_along_axis(distances, near, 1) * 256.0 + 1e-6).all()
        if step == 1:
            assert (looked < 6).mean() > 0.5


def test_label_errors_add_up(spark, mid_dir):
    rows = vector_codes(spark, mid_dir).collect()
    assert len({r["codebooks_sha256"] for r in rows}) == 1
    assert all(len(r["code"]) == 32 for r in rows)
    assert sum(r["error"] for r in rows) == sum({r["label_error"] for r in rows})
