"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

The vocabulary lists byte sequences by merge rank.  Each byte is mapped to the
character of its number, so a byte sequence becomes a piece of text, and the piece
is scored with its negative rank: sentencepiece then merges the pair of lowest
rank first, as byte-level BPE does.  Texts are cut into pre-tokens by the split
pattern and each is encoded on its own; decoding maps the ids back to bytes.
"""

from __future__ import annotations

import base64
import os
import re
import sys
import uuid
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as sp_model

from pricelens.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# A Python worker keeps this many encoded chunks; frequent ones turn up early and stay.
CACHE_ENTRIES = 500_000

# The characters that the split pattern's \s matches.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Byte 255 is in no UTF-8 text, so it can part words.
_BREAK = b"\xff"


def _as_characters(data: bytes) -> str:
    """Each byte as the character of its number; sentencepiece allows no null, so that is another."""
    return data.decode("latin-1").replace("\0", "\u4e00")


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id; ids are the merge ranks, without gaps."""

    tokens: tuple[bytes, ...]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a rank file: one base64 token and its rank per line."""
        with open(path, "rb") as lines:
            ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
        if [rank for rank, _ in ranked] != list(range(len(ranked))):
            raise ValueError("the ranks of a vocabulary must run from 0 without gaps")
        return cls(tuple(token for _, token in ranked))

    def model(self) -> bytes:
        """The vocabulary as a serialised sentencepiece BPE model."""
        model = sp_model.ModelProto()
        for rank, token in enumerate(self.tokens):
            model.pieces.add(piece=_as_characters(token).replace("\xff", "\u4e01"), score=-float(rank))
        model.pieces.add(piece="<unk>", score=0.0, type=sp_model.ModelProto.SentencePiece.UNKNOWN)
        model.trainer_spec.model_type = sp_model.TrainerSpec.BPE
        model.trainer_spec.vocab_size = len(model.pieces)
        model.trainer_spec.unk_id = len(self.tokens)
        model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
        spec = model.normalizer_spec
        spec.name = "identity"
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        return model.SerializeToString()


class _Encoder:
    """Token ids by chunk of text, learned as chunks turn up and kept while there is room.

    A chunk is a word with the one space before it, or white space between
    words.  No pre-token reaches over its ends, so chunks are encoded apart.
    Ids are kept as the bytes of 32-bit integers, ready to be joined.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.known: dict[str, bytes] = {}
        self.whole = {token: rank.to_bytes(4, sys.byteorder) for rank, token in enumerate(vocabulary.tokens)}
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model())
        self.pre_tokens = regex.compile(SPLIT_PATTERN).findall
        self.chunks = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+").findall

    def learn(self, chunks: set[str]) -> dict[str, bytes]:
        cut = {
            chunk: [chunk.encode()]
            if chunk[1:].isalpha() and (chunk[0] == " " or chunk[0].isalpha())
            else [word.encode() for word in self.pre_tokens(chunk)]
            for chunk in chunks
        }
        merged = self.merge({w for words in cut.values() for w in words if w not in self.whole})
        return {
            chunk: b"".join([self.whole.get(word) or merged[word] for word in words])
            for chunk, words in cut.items()
        }

    def merge(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of words that are no single token, in one call: the unknown id marks their ends."""
        ids = np.array(self.pieces.encode(_as_characters(_BREAK.join(words))), np.int32)
        ends = np.flatnonzero(ids == len(self.whole)).tolist()
        joined, bounds = ids.tobytes(), [-1, *ends, len(ids)]
        return {w: joined[4 * a + 4 : 4 * b] for w, a, b in zip(words, bounds, bounds[1:])}

    def ids(self, text: str) -> np.ndarray:
        chunks = self.chunks(text)
        found = list(map(self.known.get, chunks))
        if None in found:
            new = self.learn({chunk for chunk, ids in zip(chunks, found) if ids is None})
            found = [new[chunk] if ids is None else ids for chunk, ids in zip(chunks, found)]
            if len(self.known) < CACHE_ENTRIES:
                self.known.update(new)
        return np.frombuffer(b"".join(found), np.int32)


# The encoder in use, kept by a Python worker from one task to the next.
_encoders: dict[str, _Encoder] = {}


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids of each text as ``array<int>``; a null text is an empty one."""
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)
    key = uuid.uuid4().hex

    @F.arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = _Encoder(shared.value)
        encoder = _encoders[key]
        found = [encoder.ids(text.as_py() or "") for text in texts]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *found]))

    return encode_texts(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that token ids stand for; null ids give null."""
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        tokens = pa.array(shared.value.tokens, pa.binary()).take(ids.values)
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), b"")
        return pc.if_else(ids.is_valid(), joined, pa.scalar(None, pa.binary()))

    return decode_ids(ids)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with the token ids of ``text`` as ``ids`` and what they decode to as ``decoded``.

    Null and empty texts have no ids and decode to nothing.  Columns named
    ``ids`` or ``decoded`` are replaced; every row stays, repeated ones too.
    """
    encoded = docs.withColumn("ids", encode(F.col("text"), vocabulary))
    return encoded.withColumn("decoded", decode(F.col("ids"), vocabulary))


def digests(encoded: DataFrame) -> DataFrame:
    """Per encoded document: its number of tokens and digests of its ids and decoded bytes."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """The multilingual vocabulary of ``tokenizer_dir``, by default the environment's TOKENIZER_DIR."""
    return Vocabulary.read(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; digests show whether two runs or tools agree."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return digests(encode_documents(docs, default_vocabulary(tokenizer_dir)))
