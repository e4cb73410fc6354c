"""Secrets in texts: known forms, and random strings told by two character Markov models.

Known forms are assignments to names such as ``password``, access keys and long
hexadecimal numbers.  Other long tokens are judged by how much likelier their
characters follow each other in random strings than in ordinary identifiers.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.spans import count, joined, matches, no_spans
from pricelens.sources.tables import read_table

ASSIGN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
SYMBOLS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"


@dataclass(frozen=True)
class Sampling:
    """What the models learn from: ``secrets`` random strings and the words of ``documents`` documents.

    A token is a secret when the log-likelihood ratio per character pair is
    above ``least_ratio``.
    """

    secrets: int = 5_000
    documents: int = 1_000
    least_ratio: float = 0.5


def known_secrets(text: Column) -> Column:
    """Spans of the known forms, ordered by start, then assign, access, hex."""
    assign = matches(text, ASSIGN, "assign", lambda value: F.length(F.regexp_extract(value, ASSIGN, 2)) >= 6)
    access = matches(text, ACCESS, "access", lambda value: F.length(value) >= 20)
    return in_order(F.concat(assign, access, matches(text, HEX, "hex")))


def in_order(spans: Column) -> Column:
    """Sort by start, then by kind: assign, access, hex, random."""
    rank = lambda span: F.array_position(F.array(*map(F.lit, ("assign", "access", "hex", "random"))), span["kind"])
    order = lambda a, b: F.when(
        a["start"] != b["start"], F.signum(a["start"] - b["start"]).cast("int")
    ).otherwise(F.signum(rank(a) - rank(b)).cast("int"))
    return F.when(F.size(spans) > 1, F.array_sort(spans, order)).otherwise(spans)


def labelled_samples(docs: DataFrame, sampling: Sampling = Sampling()) -> DataFrame:
    """``value`` and ``is_secret``: random base64 and hexadecimal strings, and identifiers made of corpus words."""
    spark = docs.sparkSession
    digest = F.sha2(F.col("id").cast("string"), 256)
    secrets = spark.range(sampling.secrets).select(
        F.explode(F.array(F.base64(F.unhex(digest)), digest)).alias("value"), F.lit(True).alias("is_secret")
    )
    chosen = docs.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sampling.documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    words = F.regexp_extract_all("text", F.lit("[A-Za-z]{2,}"), F.lit(0))
    named = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - 1, F.lit(1))),
        lambda k: F.concat(
            F.get("words", k - 1),
            F.when(k % 4 == 0, "_").when(k % 4 == 1, "-").otherwise(""),
            F.coalesce(F.get("words", k), F.lit("")),
        ),
    )
    ordinary = texts.select(words.alias("words")).where(F.size("words") > 0).select(F.explode(named).alias("value"), F.lit(False).alias("is_secret"))
    return secrets.unionByName(ordinary)


def _pair(token: Column, at: Column) -> Column:
    """Number of the pair of characters that starts at ``at``, from 1."""
    place = lambda k: F.instr(F.lit(SYMBOLS), F.substring(token, k, F.lit(1))) - 1
    return place(at) * len(SYMBOLS) + place(at + 1)


def _pairs(token: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(token) - 1), lambda at: _pair(token, at))


def fit_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair: following in secrets against in identifiers."""
    pairs = samples.where((F.length("value") > 1) & F.col("value").rlike("^[A-Za-z0-9+/_=-]+$"))
    counted = pairs.select("is_secret", F.explode(_pairs(F.col("value"))).alias("pair")).groupBy("is_secret", "pair")
    times, firsts = Counter(), Counter()
    for row in counted.count().collect():
        times[row.is_secret, row.pair] += row["count"]
        firsts[row.is_secret, row.pair // len(SYMBOLS)] += row["count"]

    def log_probability(is_secret: bool, pair: int) -> float:
        return math.log((times[is_secret, pair] + 0.5) / (firsts[is_secret, pair // len(SYMBOLS)] + 0.5 * len(SYMBOLS)))

    return [log_probability(True, k) - log_probability(False, k) for k in range(len(SYMBOLS) ** 2)]


def random_strings(text: Column, known: Column, ratios: list[float], least_ratio: float) -> Column:
    """Long tokens with letters and digits that look random and touch no known secret."""
    table = F.split(F.lit(",".join(f"{ratio:.4f}" for ratio in ratios)), ",").cast("array<double>")
    mean = lambda token: F.aggregate(
        _pairs(token), F.lit(0.0), lambda total, pair: total + F.get(table, pair)
    ) / (F.length(token) - 1)
    mixed = lambda token: token.rlike("[0-9]") & token.rlike("[A-Za-z]")
    found = matches(text, CANDIDATE, "random", lambda token: mixed(token) & (mean(token) > least_ratio))
    apart = lambda span: ~F.exists(known, lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
    return F.when(F.size(found) > 0, F.filter(found, apart)).otherwise(no_spans())


def with_secrets(docs: DataFrame, samples: DataFrame, sampling: Sampling = Sampling()) -> DataFrame:
    """``docs`` with ``known`` spans and all ``secrets``, the known ones included.

    Null and empty texts have none.  Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    ratios = fit_ratios(samples)
    found = docs.withColumn("known", known_secrets(text))
    more = random_strings(text, F.col("known"), ratios, sampling.least_ratio)
    return found.withColumn("secrets", in_order(F.concat("known", more)))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms and the places of all."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_secrets(docs, labelled_samples(docs)).select(
        "doc_id",
        *[count(F.col("known"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(joined(F.col("known")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
