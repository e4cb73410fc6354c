import random

import numpy as np

from pricelens.llm import ngram_join
from pricelens.llm.components import connected_components
from pricelens.llm.ngram_join import Similarity, near_duplicate_components, without_near_duplicates


def _expected(rows, words, percent):
    """Components by comparing every pair of texts."""
    sets = []
    for _, text in rows:
        found = (text or "").lower().split()
        n = min(words, len(found))
        sets.append({tuple(found[k : k + n]) for k in range(len(found) - n + 1)} if found else set())
    root = list(range(len(rows)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[top(i)] = top(j)
    lowest = {}
    for k, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            lowest[top(k)] = min(doc_id, lowest.get(top(k), doc_id))
    return sorted((doc_id, len(sets[k]), lowest[top(k)]) for k, (doc_id, _) in enumerate(rows))


def test_components_match_all_pairs(spark):
    """Made-up texts: edited copies at all distances, exact copies, empty and very short texts."""
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(300)]
    texts = [None, "", "  \n", "one", "One", "one two", "one two three four"]
    for length in (5, 8, 12, 20, 45, 90, 200, 400):
        for _ in range(3):
            base = rng.choices(vocabulary, k=length)
            texts.append(" ".join(base))
            for _ in range(9):
                copy = list(base)
                for _ in range(rng.randint(0, 1 + length // 40)):
                    copy[rng.randrange(length)] = rng.choice(vocabulary)
                texts.append(" ".join(copy))
                base = copy if rng.random() < 0.3 else base
    texts += [texts[20]] * 30
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for words, percent in ((4, 85), (5, 80)):
        found = near_duplicate_components(docs, Similarity(words, percent)).collect()
        assert sorted(map(tuple, found)) == _expected(rows, words, percent)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, class string")
    assert near_duplicate_components(docs).collect() == []


def _without_surplus(keys, surplus):
    """The keys left when as many as the surplus go from the even and the odd ones, the largest first."""
    lists = [np.sort(keys[keys % 2 == k]) for k in (0, 1)]
    return np.concatenate([found[: max(0, len(found) - more)] for found, more in zip(lists, surplus)])


def test_linked_sets_share_a_part_that_neither_leaves_out():
    rng = np.random.default_rng(5)
    similarity = Similarity(4, 85)
    for size in [*range(1, 60), 100, 333, 1000, 2500]:
        for _ in range(20):
            a = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
            most = int(size * 0.15)
            kept = a[np.sort(rng.permutation(len(a))[rng.integers(0, most + 1) :])]
            more = rng.integers(0, 2**64, rng.integers(0, most + 1), dtype=np.uint64)
            b = np.unique(np.concatenate([kept, more]))
            overlap = len(np.intersect1d(a, b))
            if 100 * overlap >= 85 * (len(a) + len(b) - overlap):
                left = [_without_surplus(*similarity.part_keys(shingles)) for shingles in (a, b)]
                assert len(np.intersect1d(*left))


def test_connected_components_of_a_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(20)] + [(50, 40), (7, 7)], "a long, b long")
    found = {row.node: row.root for row in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(21), 0), 40: 40, 50: 40}


def test_one_row_of_each_group_stays(spark):
    """Made-up texts: repeated ids, missing ids, and an id that stands for two unrelated texts."""
    text, other, alone = (" ".join(f"{name}{k}" for k in range(40)) for name in "abc")
    rows = [(1, text), (1, text), (1, text), (2, text.upper()), (None, text), (None, text)]
    rows += [(2, other), (3, other + " end"), (None, alone), (None, alone), (4, None), (4, ""), (None, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as text_key", "7 as root")
    kept = without_near_duplicates(docs.repartition(3))
    assert kept.columns == docs.columns
    expected = [(1, text), (2, other), (None, alone), (4, None), (4, ""), (None, " ")]
    assert sorted(map(repr, kept.select("doc_id", "text").collect())) == sorted(
        f"Row(doc_id={doc_id!r}, text={words!r})" for doc_id, words in expected
    )
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_holders_of_widespread_keys_are_counted_alike(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "SAMPLED", 1)
    monkeypatch.setattr(ngram_join, "WIDESPREAD_KEYS", 10)
    pairs = [(c, 1) for c in range(60)] + [(7, 2)] * 50 + [(c, 3 + c % 9) for c in range(20)] + [(5, 99)]
    holders = {key: [c for c, k in pairs if k == key] for _, key in pairs}
    found = ngram_join._with_holders(spark.createDataFrame(pairs, "class long, key long"))
    got = sorted(tuple(row) for row in found.select("class", "key", "holders", "shared").collect())
    assert got == sorted((c, k, len(holders[k]), len(set(holders[k])) > 1) for c, k in pairs)
