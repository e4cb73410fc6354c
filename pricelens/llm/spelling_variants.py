"""Groups spelling variants: words that differ by one letter from a more frequent one.

Near words are found by pivotal grams.  Bigrams are ordered from rare to frequent.  A
word's gram prefix holds its three rarest bigrams, and its two pivots are the cheapest
pair of them that do not overlap.  One edit spoils at most one pivot, so of two near words
the one whose prefix ends earlier in the order has a pivot in the other's prefix.  The edit
also lies on one side of that pivot, hence all letters from the pivot to the other end of
the word are equal: pivots are looked up together with them, which fixes their position.
Every pair found is verified by its edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.tables import saved
from pricelens.sources.tables import read_table

LETTER_RUN = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# One run in this many loses a letter, so that the words hold slips of known origin.
SLIP_EVERY = 97
LEAST_LETTERS = 5
LEAST_COUNT = 3

# A word's form is found at least this many times as often.
MORE_FREQUENT = 2

# Any three bigrams of a word hold two that do not overlap.
PREFIX_GRAMS = 3


def _lowered(word: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    plain = F.octet_length(word) == F.char_length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def with_slips(doc_id: Column, run: Column) -> Column:
    """The run, without one of its letters where the checksum of document and run says so."""
    checksum = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), run))
    at = (checksum % F.char_length(run)).cast("int")
    shorter = F.concat(F.substring(run, F.lit(1), at), F.substring(run, at + 2, F.char_length(run)))
    return F.when(checksum % SLIP_EVERY == 0, shorter).otherwise(run)


def counted_words(docs: DataFrame) -> DataFrame:
    """``word`` and how often it stands in all texts, ``n``; rare and short words are left out."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTER_RUN), F.lit(0))).alias("run"))
    lowered = runs.select("doc_id", _lowered(F.col("run")).alias("run"))
    words = lowered.select(with_slips(F.col("doc_id"), F.col("run")).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    return counts.where((F.char_length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT))


def gram_ranks(words: DataFrame) -> dict[str, int]:
    """Bigrams from rare to frequent; the alphabet bounds their number."""
    places = F.sequence(F.lit(1), F.char_length("word") - 1)
    grams = words.select(F.explode(F.transform(places, lambda p: F.substring(F.col("word"), p, F.lit(2)))).alias("gram"))
    counts = grams.groupBy("gram").agg(F.count("*").alias("n")).collect()
    return {row["gram"]: k for k, row in enumerate(sorted(counts, key=lambda row: (row["n"], row["gram"])))}


def prefix_places(word: str, ranks: dict[str, int]) -> tuple[list[int], int]:
    """Places of the word's rarest bigrams, with all that equal the last of them, and the last one's rank."""
    grams = [ranks[word[k : k + 2]] for k in range(len(word) - 1)]
    last = sorted(grams)[PREFIX_GRAMS - 1]
    return [k for k, rank in enumerate(grams) if rank <= last], last


def pivots(word: str, places: list[int], ranks: dict[str, int]) -> tuple[int, int]:
    """The two bigrams at ``places`` that do not overlap and whose ranks add up to the least.

    From left to right, each place is paired with the cheapest one that ends before it.
    """
    best, cheapest, ended = None, None, 0
    for right in places:
        while places[ended] < right - 1:
            cost = ranks[word[places[ended] : places[ended] + 2]], places[ended]
            cheapest = min(cheapest, cost) if cheapest else cost
            ended += 1
        if cheapest:
            pair = cheapest[0] + ranks[word[right : right + 2]], cheapest[1], right
            best = min(best, pair) if best else pair
    return best[1], best[2]


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` that differ by one inserted, deleted or replaced letter, as ``a`` and ``b``.

    Both come with their counts, ``a_n`` and ``b_n``; each pair comes once.
    """
    ranks = words.sparkSession.sparkContext.broadcast(gram_ranks(words))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist()):
                places, last = prefix_places(word, ranks.value)
                left, right = pivots(word, places, ranks.value)
                rows += [(f"<{word[: k + 2]}", word, n, last, k == left) for k in places]
                rows += [(f">{word[k:]}", word, n, last, k == right) for k in places]
            columns = list(zip(*rows)) or [()] * 5
            types = pa.string(), pa.string(), pa.int64(), pa.int32(), pa.bool_()
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["key", "word", "n", "last", "pivot"]
            )

    grams = saved(words.mapInArrow(index, "key string, word string, n bigint, last int, pivot boolean"))
    length = F.char_length("word")
    lengths = F.explode(F.array(length - 1, length, length + 1)).alias("length")
    a = grams.where("pivot").select("key", lengths, *[F.col(c).alias(f"a_{c}") for c in ("word", "n", "last")])
    b = grams.select("key", length.alias("length"), *[F.col(c).alias(f"b_{c}") for c in ("word", "n", "last")])
    found = a.join(b, ["key", "length"]).where("a_last <= b_last")
    near = found.where(F.levenshtein("a_word", "b_word", 1) == 1)
    first = F.col("a_word") < F.col("b_word")
    one, other = F.struct(F.col("a_word").alias("w"), F.col("a_n").alias("n")), F.struct(
        F.col("b_word").alias("w"), F.col("b_n").alias("n")
    )
    ordered = near.select(F.when(first, one).otherwise(other).alias("a"), F.when(first, other).otherwise(one).alias("b"))
    return saved(ordered.distinct()).select(
        F.col("a.w").alias("a"), F.col("a.n").alias("a_n"), F.col("b.w").alias("b"), F.col("b.n").alias("b_n")
    )


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for the rows (word, form).

    Every step at least doubles the count, so chains are short; each round doubles the
    steps taken at once.
    """
    steps = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = saved(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        steps = longer.select("word", "root")
        if longer.where("next is not null").isEmpty():
            return steps


def variants(docs: DataFrame) -> DataFrame:
    """Every word with its most frequent near word, where that is clearly more frequent, and its group's root.

    Of near words found equally often, the smallest in code-point order is taken.  Null
    and empty texts have no words; repeated rows count as often as they stand.
    """
    words = saved(counted_words(docs))
    pairs = near_pairs(words)
    both = pairs.unionByName(pairs.select(*[F.col(y).alias(x) for x, y in zip(("a", "a_n", "b", "b_n"), ("b", "b_n", "a", "a_n"))]))
    nearest = both.groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("n"), "b")).alias("best")
    )
    best_n = -F.col("best.n")
    is_form = best_n >= MORE_FREQUENT * F.col("n")
    found = saved(
        words.join(nearest, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.b")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(is_form, best_n).alias("form_n"),
        )
    )
    ends = roots(found.where("form is not null"))
    return found.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spelling variants among all words of the documents."""
    return variants(read_table(spark, data_dir, "documents").select("doc_id", "text"))
