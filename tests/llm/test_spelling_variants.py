"""Spelling variants against a comparison of all pairs of words."""

import itertools
import random
import re
import zlib
from collections import Counter

import pytest

from pricelens.llm.spelling_variants import LOWER, UPPER, near_pairs, variants

SCHEMA = "doc_id bigint, text string, word string, n bigint"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_variants(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(str.maketrans(UPPER, LOWER))
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 97 == 0 else run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: a few stems with random slips, in documents with odd rows."""
    draw = random.Random(4)
    stems = ["vineyard", "cosecha", "Ängström", "aaaaaaa", "ababab", "barrel", "barrels", "ÀÉÎÕÜ"]

    def slip(word):
        k, letter = draw.randrange(len(word)), draw.choice("abelrsvÀé")
        return draw.choice([word, word, word[:k] + word[k + 1 :], word[:k] + letter + word[k:], word[:k] + letter + word[k + 1 :]])

    rows = [(k, " ".join(slip(slip(draw.choice(stems))) for _ in range(60))) for k in range(120)]
    rows += [(500, None), (501, ""), (502, "1234 ... \n"), (None, "barrel cosecha " * 40), (7, "vineyards " * 500)]
    return rows + rows[:5] + [(600 + k, "tempranillo tempranilla " * 20) for k in range(40)]


def test_variants_equal_all_pairs(spark, texts):
    docs = spark.createDataFrame([(*row, "extra", 1) for row in texts], SCHEMA).repartition(4)
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in variants(docs).collect()}
    want = plain_variants(texts)
    assert got == want
    assert sum(form is not None for form, *_ in want.values()) > 50
    assert any(want[form][0] for form, *_ in want.values() if form), "some chain has two steps"


def test_every_near_pair_is_found_once(spark):
    words = ["".join(letters) for letters in itertools.product("ab", repeat=5)]
    words += ["".join(letters) for letters in itertools.product("ab", repeat=6)]
    pairs = near_pairs(spark.createDataFrame([(w, 3) for w in words], "word string, n bigint"))
    got = sorted((r["a"], r["b"]) for r in pairs.collect())
    assert got == sorted((a, b) for a in words for b in words if a < b and one_edit(a, b))


def test_no_documents(spark):
    assert variants(spark.createDataFrame([], SCHEMA)).collect() == []
