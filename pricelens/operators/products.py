"""Product names that may mean the same product although they are written differently."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Runs of letters and runs of ASCII digits; all else separates words.
WORD = r"\p{L}+|[0-9]+"


def name_words(name: Column) -> Column:
    """The distinct words of a product name; ``750ml`` and ``750 ml`` give the same two."""
    return F.array_distinct(F.regexp_extract_all(name, F.lit(WORD), F.lit(0)))


def _meeting_keys(sets: DataFrame, least_percent: int) -> DataFrame:
    """Rows of ``sets`` under every key on which a similar set also stands.

    Sizes fall into levels so wide that similar sets are on the same or on neighbouring
    ones.  On a level, similar sets differ in at most ``differ`` words.  Dealt by their
    value into ``differ + 2`` parts, they agree in two parts or more, so each pair of
    parts makes a key.  A key stands for many words at once, so that few sets share one
    even where every single word is frequent.
    """
    ratio = 100 / least_percent + 0.01
    own = F.floor(F.log(F.size("words").cast("double")) / math.log(ratio))
    levels = sets.withColumn("own", own).select("*", F.explode(F.array(F.col("own"), F.col("own") + 1)).alias("level"))
    largest = F.ceil(F.pow(F.lit(ratio), F.col("level") + 1))
    differ = F.floor(largest * 2 * (100 - least_percent) / (100 + least_percent))
    dealt = levels.withColumn("last", (differ + 1).cast("int")).withColumn(
        "parts",
        F.transform(
            F.sequence(F.lit(0), "last"),
            lambda k: F.xxhash64(F.filter("words", lambda w: F.pmod(w, F.col("last") + 1) == k)),
        ),
    )
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), "last"),
            lambda j: F.transform(F.sequence(F.lit(0), j - 1), lambda i: F.struct(i.alias("i"), j.alias("j"))),
        )
    )
    return dealt.select("*", F.explode_outer(pairs).alias("at")).withColumn(
        "key", F.xxhash64("level", "at", F.get("parts", F.col("at.i")), F.get("parts", F.col("at.j")))
    )


def _sketch(words: Column) -> Column:
    """64 bits, each telling whether an odd number of words falls on it; every word in which two sets differ turns one."""
    bit = lambda w: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(w, F.lit(64)).cast("int"))
    return F.aggregate(words, F.lit(0).cast("bigint"), lambda bits, w: bits.bitwiseXOR(bit(w)))


def maybe_similar(sets: DataFrame, least_percent: int) -> DataFrame:
    """Pairs ``a <= b`` of ``id`` within a volume, among them all that share ``least_percent`` of their ``words``."""
    on = ["presentacion_ml", "level", "at", "key"]
    small = _meeting_keys(sets, least_percent).select(
        *on, F.struct("id", "own", F.size("words").alias("size"), _sketch(F.col("words")).alias("sketch")).alias("a")
    )
    # Comparing is much work on few bytes, so a fixed number of tasks keeps Spark from merging them.
    keyed = small.repartition(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), *on)
    turned = F.bit_count(F.col("a.sketch").bitwiseXOR(F.col("b.sketch")))
    met = keyed.join(keyed.withColumnRenamed("a", "b"), on).where(
        (F.col("a.id") <= F.col("b.id"))
        & (F.greatest("a.own", "b.own") == F.col("level"))
        & (turned * (100 + least_percent) <= (F.col("a.size") + F.col("b.size")) * (100 - least_percent))
    )
    return met.select("presentacion_ml", F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def same_product_candidates(clean: DataFrame, least_percent: int = 80) -> DataFrame:
    """Pairs of different names of equal volume that share at least ``least_percent`` of their words.

    Names of the same words are searched for as one set, and each name comes once, however
    often it is listed.  The search goes by hashes of words; what it finds is compared by
    the words themselves.
    """
    names = clean.select("presentacion_ml", F.col("producto_normalizado").alias("name")).distinct()
    worded = names.withColumn("words", name_words(F.col("name"))).where(F.size("words") > 0)
    hashed = worded.withColumn("hashes", F.array_sort(F.transform("words", lambda w: F.xxhash64(w))))
    known = hashed.withColumn("id", F.xxhash64("hashes"))
    pairs = maybe_similar(known.select("presentacion_ml", "id", F.col("hashes").alias("words")).distinct(), least_percent)
    a, b = (known.select("presentacion_ml", F.col("id").alias(s), F.struct("name", "words").alias(f"of_{s}")) for s in "ab")
    shared = F.size(F.array_intersect("of_a.words", "of_b.words"))
    sizes = F.size("of_a.words") + F.size("of_b.words")
    return (
        pairs.join(a, ["presentacion_ml", "a"])
        .join(b, ["presentacion_ml", "b"])
        .where((F.col("a") != F.col("b")) | (F.col("of_a.name") < F.col("of_b.name")))
        .where(shared * (100 + least_percent) >= sizes * least_percent)
        .select(
            "presentacion_ml",
            F.least("of_a.name", "of_b.name").alias("product_a"),
            F.greatest("of_a.name", "of_b.name").alias("product_b"),
            (shared / (sizes - shared)).alias("similarity"),
        )
    )
