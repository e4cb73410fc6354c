"""Word-table BPE against the tokenizers library."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm.word_bpe import VOCABULARY_FILE, WordTokenizer, decode, encode_documents

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), VOCABULARY_FILE)
SCHEMA = "doc_id bigint, text string, ids string, word string"

# Made-up texts of characters that split, fold or compose in odd ways.
LETTERS = "abcstrevmldSTREΣİßẞǄ'''’  \n\t\x1c\x85　 12½٣一二ñÑé́J̸̌>.,!?|#<😀‍"


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer.read(PATH)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    texts = ["".join(draw.choice(LETTERS) for _ in range(draw.randrange(60))) for _ in range(3000)]
    texts += ["a<|endoftext|>b", "<|startoftext|>", "<|ENDOFTEXT|>", "'s's''s'size it'sall don't'", "", None, "  \n"]
    texts += ["many words, " * 20_000, "x" * 50_000, "'" * 3000 + "s", "It's  a   test.", "It's  a   test."]
    return texts


def test_splitter_agrees_on_odd_texts(tokenizer, texts):
    library, merger = Tokenizer.from_file(PATH), tokenizer.merger()
    for text in filter(None, texts):
        words = merger.encode_batch_fast(tokenizer.splitter.words(text), add_special_tokens=False)
        assert [i for word in words for i in word.ids] == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("most_frequent", [0, 200, 100_000])
def test_documents_equal_the_library(spark, tokenizer, texts, most_frequent):
    docs = spark.createDataFrame([(k, text, "old", None) for k, text in enumerate(texts)], SCHEMA).repartition(4)
    encoded = encode_documents(docs, tokenizer, most_frequent)
    assert encoded.columns == ["doc_id", "text", "word", "ids"]
    rows = encoded.select("text", "ids", decode(F.col("ids"), tokenizer).alias("decoded")).collect()
    assert len(rows) == len(texts)
    library = Tokenizer.from_file(PATH)
    for row in rows:
        want = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == want
        assert row["decoded"] == library.decode(want, skip_special_tokens=False)


def test_no_documents(spark, tokenizer):
    assert encode_documents(spark.createDataFrame([], SCHEMA), tokenizer).collect() == []
