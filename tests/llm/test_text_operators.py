"""Tokens, quality rules, toxicity and benchmark items; odd texts are made up for the tests."""

import os
from math import comb

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from pricelens.llm import byte_bpe, decontamination, quality_cutoffs, toxicity

ODD = [None, "", " \n\t ", "one", "é🙂\x00\x85 x  y\r\n\r\n", "word " * 3000, "x" * 20_000]


@pytest.fixture()
def docs(spark, small_dir):
    odd = spark.createDataFrame([(10_000 + k, text) for k, text in enumerate(ODD)], "doc_id long, text string")
    return spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").unionByName(odd).repartition(3)


def test_token_ids_equal_tiktoken_and_decode(docs):
    vocabulary = byte_bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY_FILE))
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    plain = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.encode_documents(docs, vocabulary).collect():
        assert row.ids == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def _plain_counts(text):
    words = (text or "").encode().split()
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    covered = {k + j for k, window in enumerate(windows) if windows.count(window) > 1 for j in range(3)}
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(len(w.decode()) for w in words), symbols, len(lines) - len(set(lines)), len(covered)


def test_text_counts_match_plain_python(docs):
    short = docs.where(F.coalesce(F.length("text"), F.lit(0)) < 6000)
    for row in short.select("text", quality_cutoffs.text_counts(F.col("text")).alias("n")).collect():
        assert tuple(row.n)[:5] == _plain_counts(row.text)


def test_safe_rejections_follow_the_binomial_distribution():
    for n, risk, error in ((100, 0.05, 0.05), (400, 0.02, 0.01), (5, 0.1, 0.01), (3, 0.5, 0.2)):
        tail = np.cumsum([comb(n, k) * risk**k * (1 - risk) ** (n - k) for k in range(n + 1)])
        assert quality_cutoffs.most_rejections(n, risk, error) == (tail <= error).sum() - 1


def test_cutoffs_part_bad_from_good(spark):
    rows = [(k, "en", (100, 500, 80 if k % 5 == 0 else 1, 0, 0, 5, 10), int(k % 5 != 0)) for k in range(8000)]
    measured = spark.createDataFrame(
        rows, f"doc_id long, stratum string, counts struct<{','.join(f'{n}:long' for n in quality_cutoffs.COUNTS)}>, quality int"
    )
    cutoffs = quality_cutoffs.fit_cutoffs(measured.drop("quality"), measured.select("doc_id", "quality"))
    assert 0.01 < cutoffs["symbols"]["en"] < 0.8 and not cutoffs["upper case"]
    wrong = measured.where(quality_cutoffs.rejected(cutoffs) == (F.col("quality") == 1))
    assert wrong.count() == 0
    few = measured.limit(20)
    assert not any(quality_cutoffs.fit_cutoffs(few.drop("quality"), few.select("doc_id", "quality")).values())


def test_small_strata_get_cutoffs_too(spark):
    """Four languages with about 130 good documents in the half that must prove a rule safe."""
    rows = [
        (k, ("de", "en", "es", "fr")[k % 4], (100, 500, 80 if k % 5 == 0 else 1, 0, 0, 5, 10), int(k % 5 != 0))
        for k in range(1300)
    ]
    measured = spark.createDataFrame(
        rows, f"doc_id long, stratum string, counts struct<{','.join(f'{n}:long' for n in quality_cutoffs.COUNTS)}>, quality int"
    )
    cutoffs = quality_cutoffs.fit_cutoffs(measured.drop("quality"), measured.select("doc_id", "quality"))
    assert set(cutoffs["symbols"]) == {"de", "en", "es", "fr"}


def test_terms_that_only_together_are_toxic():
    """Two terms are harmless alone; their product decides."""
    rng = np.random.default_rng(1)
    rows, labels = [], []
    for _ in range(2000):
        a, b = rng.random(2) < 0.4
        rows.append(np.array(sorted([*([5] if a else []), *([9] if b else []), *rng.choice(range(20, 60), 5, False)]), np.int32))
        labels.append(float(a and b))
    model = toxicity.fit(rows, np.array(labels))
    assert model.score(np.array([5, 9])) > 0.7 > 0.3 > max(model.score(np.array([5])), model.score(np.array([9])))


def test_toxicity_of_held_out_documents(spark, mid_dir):
    found = toxicity.toxicity_scores(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id")
    rows = found.where("held_out").collect()
    clean = [row.predicted for row in rows if not row.toxic]
    ranks = np.argsort(np.argsort([row.score for row in rows]))
    toxic = np.array([row.toxic == 1 for row in rows])
    area = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() - 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert sum(clean) <= 0.02 * len(clean) and area > 0.7


def test_benchmark_items_are_found_in_any_place_and_case(spark, docs):
    rng = np.random.default_rng(2)
    item = [f"item{k}" for k in rng.integers(0, 500, 40)]
    edited = [*item[:35], "other", *item[36:]]
    filler = lambda n: [f"word{k}" for k in rng.integers(0, 5000, n)]
    texts = [
        " ".join([*filler(70_000), *item, *filler(50)]),
        ", ".join(item).upper(),
        " ".join([*filler(7), *edited]),
        " ".join(item[:15]),
        " ".join(filler(400)),
    ]
    planted = spark.createDataFrame(list(enumerate(texts, 20_000)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    every = docs.unionByName(planted)
    matches = every.select("doc_id", F.inline(decontamination.benchmark_matches(F.col("text"), benchmark))).collect()
    assert {(row.doc_id, row.item_id) for row in matches} == {(20_000, 7), (20_001, 7), (20_002, 7)}
    assert {row.first_word for row in matches} == {70_000, 0, 7}
    assert decontamination.uncontaminated(every, benchmark).count() == every.count() - 3
    assert decontamination.uncontaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_items_with_changed_words_are_found_wherever_the_change_lies():
    """Every copy that keeps 70 percent of its shingles, for one and two changed words of made-up items."""
    for size in (8, 14, 15, 16, 23, 40):
        item = [f"item{size}x{k}" for k in range(size)]
        index = decontamination.ItemIndex([(size, " ".join(item))], decontamination.Matching())
        copies = []
        for changed in {frozenset(pair) for pair in np.ndindex(size, size)}:
            lost = {at - back for at in changed for back in range(3) if 0 <= at - back < size - 2}
            if size - 2 - len(lost) >= 0.7 * (size - 2 + len(lost)):
                words = [f"other{k}" if k in changed else word for k, word in enumerate(item)]
                copies.append(" ".join(["before", *words, "after"]).encode())
        assert copies and all(index.search(copies))


def test_short_items_and_scripts_without_spaces():
    """Made-up items: short ones count only word for word, Chinese and Thai ones by character."""
    items = [(1, "What is red, round?"), (2, "水的沸点是多少度请问"), (3, "เมืองหลวงคือ"), (4, "yes"), (5, "..."), (6, None)]
    index = decontamination.ItemIndex(items, decontamination.Matching())
    texts = {
        "he asked: what is red round and sweet": {1},
        "what is red and round": set(),
        "what is round red": set(),
        "老师问水的沸点是多少度请问大家": {2},
        "水很热": set(),
        "ถามว่าเมืองหลวงคืออะไร": {3},
        "Yes!": {4},
        "yesterday ...": set(),
    }
    found = index.search([text.encode() for text in texts])
    assert [{match["item_id"] for match in matches} for matches in found] == list(texts.values())
