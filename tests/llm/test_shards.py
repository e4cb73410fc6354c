import zlib
from collections import Counter, defaultdict

import numpy as np

from pricelens.llm.shards import document_shards, sharded


def _check_slots(rows):
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_documents_fill_shards_evenly(spark, mid_dir):
    rows = document_shards(spark, mid_dir).collect()
    docs = {row.doc_id: row.text for row in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    assert Counter(row.doc_id for row in rows) == Counter(docs.keys())
    assert all(row.size == len(docs[row.doc_id].encode()) + 16 for row in rows)
    assert all(row.text_crc32 == zlib.crc32(docs[row.doc_id].encode()) for row in rows)
    _check_slots(rows)
    size = np.bincount([row.shard for row in rows], [row.size for row in rows], 40)
    assert size.max() < 1.1 * size.mean() and size.min() > 0.9 * size.mean()


def test_a_group_of_copies_is_spread(spark):
    texts = ["the same text"] * 2000 + [f"text {k}" for k in range(3000)] + [None, "", ""]
    docs = spark.createDataFrame([(k % 4000, text, k) for k, text in enumerate(texts)], "doc_id long, text string, slot int")
    rows = sharded(docs, 10).collect()
    assert len(rows) == len(texts)
    _check_slots(rows)
    counts = Counter(row.shard for row in rows)
    assert max(counts.values()) < 1.1 * len(rows) / 10 and len(counts) == 10


def test_copies_that_fit_a_shard_stay_together(spark):
    texts = [f"copied text {k % 12}" for k in range(600)] + [f"text {k}" for k in range(3000)]
    rows = sharded(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 10).collect()
    _check_slots(rows)
    shards = defaultdict(set)
    for row in rows:
        shards[texts[row.doc_id]].add(row.shard)
    assert len(rows) == len(texts) and all(len(found) == 1 for found in shards.values())
    counts = Counter(row.shard for row in rows)
    assert max(counts.values()) < 1.1 * len(rows) / 10


def test_no_documents(spark):
    assert sharded(spark.createDataFrame([], "doc_id long, text string")).collect() == []
