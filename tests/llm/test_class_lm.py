import zlib
from collections import Counter
from math import log, log10

import numpy as np
import pytest

from pyspark.sql import functions as F

from pricelens.llm.class_lm import Sizes, exchange, text_probabilities, text_scores, word_classes, word_counts
from pricelens.llm.words import word_hashes


def test_counts_and_base_scores(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    rows = [*map(tuple, docs), (10_000, None), (10_001, ""), (10_002, "Unseen unseen-word"), (None, "the")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    tokens = {doc_id: [*(text or "").encode().lower().split(), None] for doc_id, text in rows}
    held = {doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in tokens}
    counts = Counter(token for doc_id, line in tokens.items() if not held[doc_id] for token in line)
    total = sum(counts.values())
    found = text_probabilities(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for row in found:
        line = tokens[row.doc_id]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held[row.doc_id], len(line), total)
        assert row.n_known == sum(counts[token] > 0 for token in line)
        expected = sum(log10((counts[token] + 1) / (total + len(counts) + 1)) for token in line)
        assert row.base_score == pytest.approx(expected)
    unseen = [row for row in found if row.held_out]
    assert sum(row.score for row in unseen) > sum(row.base_score for row in unseen)


def test_words_of_equal_use_share_a_class():
    """Words 0-3 are followed by words 4-7 and the other way round."""
    counts = np.zeros((10, 10), np.int64)
    counts[:4, 4:8] = counts[4:8, :4] = 20
    found = exchange(counts, classes=2, passes=10)
    assert len(set(found[:4])) == len(set(found[4:8])) == 1 and found[0] != found[4]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert text_probabilities(spark, str(tmp_path)).collect() == []


def _lines(rows):
    return [[None, *(text or "").split(), None] for _, text in rows]


@pytest.fixture(scope="module")
def corpus():
    """Made-up sentences over 400 words of very unequal frequency, odd texts and repeated rows."""
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{k}" for k in np.minimum(rng.zipf(1.3, rng.integers(1, 30)), 400)) for _ in range(300)]
    return list(enumerate([*texts, None, "", "lonely", "unseen words only", texts[0]]))


def test_scores_equal_a_plain_class_model(spark, corpus):
    """Most words lie outside the core, and many outside what each task holds."""
    sizes = Sizes(core=20, classes=5, common=40)
    docs = spark.createDataFrame(corpus + [(0, corpus[0][1])], "doc_id long, text string").repartition(3)
    trained = corpus[:250] + [corpus[0]]
    learned = docs.where("doc_id < 250")
    names = {int(word_hashes(w.encode()).view(np.int64)[0]): w for line in _lines(corpus) for w in line if w}
    found = {names[row.word]: row for row in word_classes(learned, word_counts(learned), sizes).collect()}
    times = Counter(word for line in _lines(trained) for word in line[1:-1])
    assert {word: row.times for word, row in found.items()} == times

    classes = {word: row["class"] for word, row in found.items() if row["class"] >= 0}
    spread = Counter(classes.values())
    open_class = min(spread, key=lambda c: (-spread[c], c))
    of = lambda word: 5 if word is None else classes.get(word, open_class)
    pairs = Counter((of(a), of(b)) for line in _lines(trained) for a, b in zip(line, line[1:]))
    after = Counter(of(a) for line in _lines(trained) for a in line[:-1])
    size = Counter({c: 1 for c in range(5)})
    for word, n in times.items():
        size[of(word)] += n + 1
    scores = sorted((row.doc_id, row.score) for row in text_scores(docs, F.col("doc_id") < 250, sizes).collect())
    expected = []
    for (doc_id, _), line in zip(corpus + [corpus[0]], _lines(corpus + [corpus[0]])):
        moves = sum(log10((pairs[of(a), of(b)] + 1) / (after[of(a)] + 6)) for a, b in zip(line, line[1:]))
        expected.append((doc_id, moves + sum(log10((times[word] + 1) / size[of(word)]) for word in line[1:-1])))
    for (doc_id, score), (other_id, other) in zip(scores, sorted(expected), strict=True):
        assert doc_id == other_id and score == pytest.approx(other)


def test_other_words_join_the_class_that_explains_their_neighbours(spark, corpus):
    """The class of each word outside the core, by comparing all classes in plain Python."""
    docs = spark.createDataFrame(corpus, "doc_id long, text string").repartition(3)
    found = {row.word: row["class"] for row in word_classes(docs, word_counts(docs), Sizes(core=20, classes=5)).collect()}
    own = lambda word: found[int(word_hashes(word.encode()).view(np.int64)[0])]
    times = Counter(word for line in _lines(corpus) for word in line[1:-1])
    hashed = lambda word: int(word_hashes(word.encode()).view(np.int64)[0])
    core = {word: own(word) for word in sorted(times, key=lambda word: (-times[word], hashed(word)))[:20]} | {None: 5}
    pairs = Counter((core[a], core[b]) for line in _lines(corpus) for a, b in zip(line, line[1:]) if a in core and b in core)
    after, before = Counter(), Counter()
    for (a, b), n in pairs.items():
        after[a] += n
        before[b] += n
    votes = {word: np.zeros(5) for word in times if word not in core}
    for line in _lines(corpus):
        for a, b in zip(line, line[1:]):
            for c in range(5):
                if a in votes and b in core:
                    votes[a][c] += log((pairs[c, core[b]] + 1) / (after[c] + 6))
                if b in votes and a in core:
                    votes[b][c] += log((pairs[core[a], c] + 1) / (before[c] + 6))
    assert len(votes) > 100
    for word, vote in votes.items():
        assert vote[own(word)] == pytest.approx(vote.max(), abs=1e-4) if vote.any() else own(word) == -1
