"""BPE encoding and decoding through a table of distinct words.

Texts are split into words as the tokenizer file prescribes: composed, lower-cased,
then cut into runs of letters, single digits, runs of other symbols and the English
contractions.  No merge reaches over a word's ends, so each distinct word of the
collection is encoded exactly once, and its ids go back to every place where it stands:

* the most frequent words, up to a fixed number and size, are broadcast; each text
  becomes a string with one character per word, the number of that word;
* every other word leaves a gap in that string and is looked up by a join; what
  comes back fills the gaps by position.

Decoding looks up the piece of each id in the vocabulary, a table of fixed size.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, filterfalse, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.tables import stored
from pricelens.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"

# The broadcast words are bounded in number and in UTF-8 bytes.
FREQUENT_WORDS = 500_000
FREQUENT_BYTES = 16 << 20

# A task sends its word counts on whenever it holds this many words.
COUNTED_WORDS = 500_000

# Texts are split in pieces of about this many characters, cut at a blank; small arrays are faster.
PIECE_CHARS = 1 << 14

_WHITE, _LETTER, _NUMBER, _OTHER = range(4)
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_BLANK = re.compile("[ \n]")
_ALL_CHARS = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
_GAP = "\0"

# By kind of one character and the next, as 4 * kind + kind: whether they belong to two words.
_PARTS = np.array([a != _WHITE != b and (a != b or b == _NUMBER) for a in range(4) for b in range(4)])


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Splitter:
    """Cuts texts into the words of a tokenizer file, as the tokenizers library does.

    What counts as white space, letter or number, and each character's lower case, are
    asked from the library once, so that both agree on every character.
    """

    def __init__(self, specials: Iterable[str]):
        self.specials = re.compile("(" + "|".join(map(re.escape, specials)) + ")")
        self.kinds = np.full(0x110000, _OTHER, np.uint8)
        everything = "".join(_ALL_CHARS)
        for kind, pattern in ((_WHITE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
            runs = tokenizers.pre_tokenizers.Split(tokenizers.Regex(pattern), "removed", invert=True)
            for run, _ in runs.pre_tokenize_str(everything):
                self.kinds[_codes(run)] = kind
        lowered = tokenizers.normalizers.Lowercase().normalize_str("\n".join(_ALL_CHARS)).split("\n")
        lowered = [low or "\n" for low in lowered]
        del lowered[_ALL_CHARS.index("\n") + 1]
        self.longer = {char: low for char, low in zip(_ALL_CHARS, lowered) if len(low) > 1}
        self.lower = np.arange(0x110000, dtype=np.uint32)
        self.lower[_codes(everything)] = [ord(low[0]) for low in lowered]
        self.lower[self.kinds == _WHITE] = 32
        self.lower_latin = self.lower[:256].astype(np.uint8)

    def words(self, text: str) -> list[str]:
        """The words in order; a special token is a word of its own."""
        found = []
        for k, part in enumerate(self.specials.split(text)):
            if k % 2:
                found.append(part)
            else:
                at = 0
                while at < len(part):
                    blank = _BLANK.search(part, at + PIECE_CHARS)
                    end = blank.start() if blank else len(part)
                    found += self._plain(part[at:end])
                    at = end
        return found

    def _plain(self, text: str) -> list[str]:
        # One byte a character where that is enough; such texts are composed already.
        try:
            codes, coding = self.lower_latin[np.frombuffer(text.encode("latin-1"), np.uint8)], "latin-1"
        except UnicodeEncodeError:
            text = unicodedata.normalize("NFC", text)
            for char, low in self.longer.items():
                text = text.replace(char, low)
            codes, coding = self.lower[_codes(text)], "utf-32-le"
        kinds = self.kinds[codes]
        # parts[k]: a word ends before character k and another starts there.
        parts = _PARTS[kinds[:-1] * 4 + kinds[1:]]
        if "'" in text:
            for found in _CONTRACTION.finditer(codes.tobytes().decode(coding)):
                a, b = found.span()
                if a == 0 or kinds[a - 1] != _OTHER:
                    parts[a] = False
                    if b < len(codes):
                        parts[b - 1] = kinds[b] != _WHITE
        cuts = np.flatnonzero(parts)
        spaced = np.full(len(codes) + len(cuts), 32, codes.dtype)
        letters = np.ones(len(spaced), bool)
        letters[cuts + np.arange(1, len(cuts) + 1)] = False
        spaced[letters] = codes
        return list(filter(None, spaced.tobytes().decode(coding).split(" ")))


class WordTokenizer:
    """A tokenizer file split into its parts: splitter, merges within words, pieces by id."""

    def __init__(self, config: str):
        self.config = config
        parts = json.loads(config)
        specials = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.splitter = Splitter(specials)
        by_id = {number: piece for piece, number in (parts["model"]["vocab"] | specials).items()}
        if sorted(by_id) != list(range(len(by_id))):
            raise ValueError("the ids of a vocabulary must run from 0 without gaps")
        self.pieces = pa.array([by_id[k] for k in range(len(by_id))])

    @classmethod
    def read(cls, path: str) -> WordTokenizer:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def merger(self) -> tokenizers.Tokenizer:
        """The library's tokenizer for single words that are split and lower-cased already."""
        parts = json.loads(self.config)
        steps = parts["pre_tokenizer"]["pretokenizers"]
        parts["pre_tokenizer"] = next(step for step in steps if step["type"] == "ByteLevel")
        return tokenizers.Tokenizer.from_str(json.dumps(parts | {"normalizer": None}))


# What a Python worker keeps from one task to the next: one table at a time, named for its run and use.
_kept: dict[str, object] = {}


def _keep(key: str, make):
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def distinct_words(texts: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """``word``, its count ``n`` and its ``ids`` (32-bit integers as bytes) for every word of ``text``.

    Tasks add up their counts before the shuffle; each distinct word is encoded once, and stored.
    """
    context = texts.sparkSession.sparkContext
    splitter, config = context.broadcast(tokenizer.splitter), context.broadcast(tokenizer)
    key = uuid.uuid4().hex

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(splitter.value.words(text.as_py() or ""))
                if len(counts) > COUNTED_WORDS:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    @F.arrow_udf("binary")
    def encode(words: pa.Array) -> pa.Array:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        merger = _keep(key, config.value.merger)
        encoded = merger.encode_batch_fast(words.to_pylist(), add_special_tokens=False)
        return pa.array([np.array(e.ids, np.int32).tobytes() for e in encoded], pa.binary())

    counted = texts.select("text").mapInArrow(count, "word string, n bigint")
    return stored(counted.groupBy("word").agg(F.sum("n").alias("n")).withColumn("ids", encode("word")), "words")


def frequent_from(words: DataFrame, most: int = FREQUENT_WORDS, most_bytes: int = FREQUENT_BYTES) -> int:
    """The smallest power of two (to an eighth) from which on the words found so often fit the bounds."""
    level = F.floor(F.log2("n") * 8)
    levels = words.groupBy(level.alias("level")).agg(
        F.count("*").alias("words"), F.sum(F.octet_length("word") + F.octet_length("ids")).alias("bytes")
    )
    lowest, held, size = None, 0, 0
    for row in sorted(levels.collect(), reverse=True):
        held, size = held + row["words"], size + row["bytes"]
        if held > most or size > most_bytes:
            break
        lowest = row["level"]
    return lowest


def _numbered(frequent: pa.Table) -> tuple[pa.Table, list[str]]:
    """Frequent words in a fixed order, and each one's number, written as one character."""
    ordered = frequent.sort_by([("n", "descending"), ("word", "ascending")])
    # Number 0 marks a gap; surrogates are no characters.
    return ordered, [chr(k if k < 0xD800 else k + 0x800) for k in range(1, len(ordered) + 1)]


def _number_by_word(frequent: pa.Table) -> dict[str, str]:
    ordered, numbers = _numbered(frequent)
    return dict(zip(ordered["word"].to_pylist(), numbers))


def _ids_by_number(frequent: pa.Table) -> dict[str, bytes]:
    ordered, numbers = _numbered(frequent)
    return dict(zip(numbers, ordered["ids"].to_pylist()))


def encode_documents(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    most_frequent: int = FREQUENT_WORDS,
) -> DataFrame:
    """``docs`` with the token ids of ``text`` as ``ids``.

    Null and empty texts have no ids; every row stays, repeated ones too.  Columns
    named ``ids``, ``_numbers``, ``_text`` or ``_gaps`` are replaced or dropped.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.drop("ids", "_numbers", "_text", "_gaps")
    words = distinct_words(docs, tokenizer)
    lowest = frequent_from(words, most_frequent)
    is_frequent = F.lit(False) if lowest is None else F.floor(F.log2("n") * 8) >= lowest
    frequent = context.broadcast(words.where(is_frequent).toArrow())
    splitter = context.broadcast(tokenizer.splitter)
    key = uuid.uuid4().hex

    @F.arrow_udf("array<string>")
    def rare_words(texts: pa.Array) -> pa.Array:
        known = _keep(f"{key} numbers", lambda: _number_by_word(frequent.value))
        split = splitter.value.words
        return pa.array(
            [list(filterfalse(known.__contains__, split(text.as_py() or ""))) for text in texts],
            pa.list_(pa.string()),
        )

    @F.arrow_udf("string")
    def word_numbers(texts: pa.Array) -> pa.Array:
        known = _keep(f"{key} numbers", lambda: _number_by_word(frequent.value))
        split = splitter.value.words
        return pa.array(
            ["".join(map(known.get, split(text.as_py() or ""), repeat(_GAP))) for text in texts], pa.string()
        )

    @F.arrow_udf("array<int>")
    def joined_ids(numbers: pa.Array, gaps: pa.Array) -> pa.Array:
        ids = _keep(f"{key} ids", lambda: _ids_by_number(frequent.value))
        found = []
        for text, missing in zip(numbers, gaps):
            # The known words between gaps, and what fills the gaps, take turns.
            known = [b"".join(map(ids.__getitem__, part)) for part in text.as_py().split(_GAP)]
            found.append(b"".join(chain.from_iterable(zip(known, chain(missing.as_py() or (), (b"",))))))
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(found), np.int32))

    # Equal texts have equal gaps, so gaps are asked for by the text's digest.
    digest = F.unhex(F.md5("text"))
    asked = docs.select(digest.alias("_text"), F.posexplode(rare_words("text")).alias("place", "word"))
    answers = asked.join(words.where(~is_frequent).select("word", F.col("ids").alias("found")), "word")
    gaps = answers.groupBy("_text").agg(F.sort_array(F.collect_set(F.struct("place", "found"))).alias("_gaps"))
    numbered = docs.withColumn("_text", digest).withColumn("_numbers", word_numbers("text"))
    joined = numbered.join(gaps.withColumn("_gaps", F.col("_gaps.found")), "_text", "left")
    return joined.withColumn("ids", joined_ids("_numbers", "_gaps")).drop("_text", "_numbers", "_gaps")


def decode(ids: Column, tokenizer: WordTokenizer) -> Column:
    """The pieces that token ids stand for, joined by spaces; null ids give null."""
    shared = SparkSession.active().sparkContext.broadcast(tokenizer.pieces)

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        pieces = pa.ListArray.from_arrays(ids.offsets, shared.value.take(ids.values))
        return pc.if_else(ids.is_valid(), pc.binary_join(pieces, " "), pa.scalar(None, pa.string()))

    return decode_ids(ids)


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; digests show whether two runs or tools agree."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    tokenizer = WordTokenizer.read(path)
    encoded = encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), tokenizer), 256).alias("decoded_sha256"),
    )
