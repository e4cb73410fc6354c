"""Class-based bigram language model with exchange clustering.

Every word has a class, and a text's probability is the product of the transitions
between the classes of its words and of each word's share of its class, both smoothed.

1. The most frequent words are exchanged between classes, each in turn to the class
   that raises the likelihood most, so that the classes of neighbouring words tell
   most about each other.
2. Each other word joins the class that best explains the classes found next to it.
   A word without such neighbours, or one never seen, counts to the class that
   holds the most distinct words.
3. Transitions and shares are counted again over all words.

Every task holds the classes of common words.  Those of rarer words are joined, so
neither the vocabulary nor the number of classified words has a bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.tables import stored
from pricelens.llm.words import texts_as_bytes, word_hashes
from pricelens.sources.tables import read_table

# Stands for the end of a text among the word hashes.
END = np.uint64(1)


@dataclass(frozen=True)
class Sizes:
    """The ``core`` most frequent words are exchanged among ``classes`` classes in ``passes`` rounds at most.

    Counts and classes of the ``common`` most frequent words are held by every task;
    those of rarer words are joined.  This changes no result.
    """

    core: int = 1000
    classes: int = 48
    passes: int = 6
    common: int = 1 << 16


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word (as hash) occurs, ends of texts included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.full(batch.num_rows, END)
            found = [word_hashes(data, lower=True) for data in texts_as_bytes(batch.column("text"))]
            words, times = np.unique(np.concatenate([ends, *found]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "times": times})

    counted = docs.select("text").mapInArrow(count, "word bigint, times bigint")
    return counted.groupBy("word").agg(F.sum("times").alias("times"))


class _Places:
    """Finds words in a small vocabulary."""

    def __init__(self, words: np.ndarray):
        self.order = np.argsort(words)
        self.words = words[self.order]

    def of(self, words: np.ndarray) -> np.ndarray:
        """Each word's index in the vocabulary, or the vocabulary's size."""
        at = np.minimum(np.searchsorted(self.words, words), max(len(self.words) - 1, 0))
        if not len(self.words):
            return at
        return np.where(self.words[at] == words, self.order[at], len(self.words))


def neighbour_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Counts of neighbouring words; the last two rows and columns are other words and ends."""
    size = len(vocabulary) + 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, total = _Places(vocabulary), np.zeros(size * size, np.int64)
        for batch in batches:
            for data in texts_as_bytes(batch.column("text")):
                line = np.full(1, size - 1)
                line = np.concatenate([line, places.of(word_hashes(data, lower=True)), line])
                np.add.at(total, line[:-1] * size + line[1:], 1)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": cells, "times": total[cells]})

    counted = docs.select("text").mapInArrow(count, "cell bigint, times bigint")
    table = counted.groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    matrix = np.zeros(size * size, np.int64)
    matrix[table.column("cell").to_numpy()] = table.column("times").to_numpy()
    return matrix.reshape(size, size)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(counts: np.ndarray, classes: int, passes: int) -> np.ndarray:
    """The class of every row of ``neighbour_counts``; other words and ends keep the last two.

    A word's gain in class b is what the likelihood of class bigrams wins by
    adding its counts to row and column b.
    """
    words = len(counts) - 2
    total = classes + 2
    own = np.append(np.arange(words) % classes, [classes, classes + 1])
    member = np.eye(total, dtype=np.int64)[own]
    after, before = counts @ member, counts.T @ member
    table = member.T @ after
    b = np.arange(classes)
    for _ in range(passes):
        moved = 0
        for word in range(words):
            old, same = own[word], counts[word, word]
            right, left = after[word].copy(), before[word].copy()
            right[old] -= same
            left[old] -= same
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= same
            rows, columns = table[b], table.T[b]
            gain = (_xlogx(rows + right) - _xlogx(rows)).sum(1) + (_xlogx(columns + left) - _xlogx(columns)).sum(1)
            corner = table[b, b]
            gain += _xlogx(corner + right[b] + left[b] + same) + _xlogx(corner)
            gain -= _xlogx(corner + right[b]) + _xlogx(corner + left[b])
            out, into = (table.sum(1) + left)[b], (table.sum(0) + right)[b]
            gain -= _xlogx(out + right.sum() + same) - _xlogx(out) + _xlogx(into + left.sum() + same) - _xlogx(into)
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-6 else old
            table[new] += right
            table[:, new] += left
            table[new, new] += same
            if new != old:
                after[:, old] -= counts[:, word]
                after[:, new] += counts[:, word]
                before[:, old] -= counts[word]
                before[:, new] += counts[word]
                own[word] = new
                moved += 1
        if not moved:
            break
    return own


def _neighbours(docs: DataFrame, core: np.ndarray, own: np.ndarray, classes: int) -> DataFrame:
    """How often each ``word`` has each ``trait``, counted by task.

    Traits below ``classes + 1`` are classes that follow the word, the next as many
    are classes before it.  The rest count the word itself: one trait for each class
    that a core word has, and one for all other words.
    """
    ends, itself = classes, 2 * (classes + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, class_of = _Places(core), np.append(own[: len(core)], -1)
        for batch in batches:
            found = [np.full(1, END)]
            for data in texts_as_bytes(batch.column("text")):
                found += [word_hashes(data, lower=True), found[0]]
            # Texts form one line, with an end before and after each.
            index, words = pd.factorize(np.concatenate(found))
            of_word = class_of[places.of(words)]
            of_word[0] = ends
            line = of_word[index]
            width = itself + classes + 1
            inner = np.flatnonzero(index)
            here = line[inner]
            cells = [index[inner] * width + itself + np.where(here < 0, classes, here)]
            others = inner[here < 0]
            for beside, first in ((line[others + 1], 0), (line[others - 1], classes + 1)):
                telling = beside >= 0
                cells.append(index[others[telling]] * width + first + beside[telling])
            cells, times = np.unique(np.concatenate(cells), return_counts=True)
            columns = {"word": words.view(np.int64)[cells // width], "trait": (cells % width).astype(np.int16), "times": times}
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("text").mapInArrow(count, "word bigint, trait smallint, times bigint")


def _trait_weights(table: np.ndarray) -> np.ndarray:
    """What each trait says for each class, from the class bigrams of the core.

    Weights are whole numbers, so that sums do not depend on the order of rows.
    """
    classes = len(table) - 1
    follows = np.log((table + 1) / (table.sum(axis=1, keepdims=True) + len(table)))[:classes].T
    precedes = np.log((table + 1) / (table.sum(axis=0, keepdims=True) + len(table)))[:, :classes]
    weights = np.rint(np.concatenate([follows, precedes]) * (1 << 20)).astype(np.int64)
    return np.concatenate([weights, np.eye(classes + 1, classes, dtype=np.int64)])


def word_classes(docs: DataFrame, counts: DataFrame, sizes: Sizes = Sizes()) -> DataFrame:
    """``word`` (as hash), ``times`` and ``class`` of every word of ``docs``, whose ``word_counts`` are ``counts``.

    The class is -1 for words that never stand beside a core word or an end.
    """
    ranked = counts.where(F.col("word") != int(END)).orderBy(F.desc("times"), "word").limit(sizes.core).toArrow()
    core = ranked.column("word").to_numpy().view(np.uint64)
    neighbours = neighbour_counts(docs, core)
    own = exchange(neighbours, sizes.classes, sizes.passes)
    member = np.eye(sizes.classes + 2, dtype=np.int64)[own]
    known = np.delete(np.arange(sizes.classes + 2), sizes.classes)
    weights = _trait_weights((member.T @ neighbours @ member)[np.ix_(known, known)])
    itself = 2 * (sizes.classes + 1)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up each word's rows, which follow each other; the last word of a batch may go on in the next."""
        word, times, votes = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, sizes.classes), np.int64)

        def chosen(part: slice) -> pa.RecordBatch:
            best = np.where(votes[part].any(axis=1), votes[part].argmax(axis=1), -1)
            return pa.RecordBatch.from_pydict({"word": word[part], "times": times[part], "class": best.astype(np.int32)})

        for batch in batches:
            if not batch.num_rows:
                continue
            trait, count = batch.column("trait").to_numpy(), batch.column("times").to_numpy()
            lines = np.concatenate([word[-1:], batch.column("word").to_numpy()])
            starts = np.flatnonzero(np.diff(lines, prepend=lines[0] ^ 1))
            times = np.add.reduceat(np.concatenate([times[-1:], count * (trait >= itself)]), starts)
            votes = np.add.reduceat(np.concatenate([votes[-1:], weights[trait] * count[:, None]]), starts)
            word = lines[starts]
            yield chosen(slice(0, -1))
        yield chosen(slice(-1, None))

    together = _neighbours(docs, core, own, sizes.classes).repartition("word").sortWithinPartitions("word")
    return together.mapInArrow(choose, "word bigint, times bigint, class int")


@dataclass(frozen=True)
class ClassModel:
    """The ``common`` words of every task, with what each gives to a text's scores, in logarithms to base 10.

    ``classes``, ``logs`` (of the count plus one) and ``shares`` (of the class) end
    with an entry for all other words.  ``totals`` is what a word's count plus one is
    divided by in each class, ``open_class`` the class of words without one.
    """

    common: np.ndarray
    classes: np.ndarray
    logs: np.ndarray
    shares: np.ndarray
    open_class: int
    totals: np.ndarray

    @classmethod
    def of(cls, words: DataFrame, sizes: Sizes) -> ClassModel:
        """From the ``word_classes`` of the training texts."""
        tokens, distinct = np.zeros((2, sizes.classes + 1), np.int64)
        for row in words.groupBy("class").agg(F.sum("times").alias("tokens"), F.count("*").alias("distinct")).collect():
            tokens[row["class"]], distinct[row["class"]] = row.tokens, row.distinct
        open_class = int(distinct[:-1].argmax())
        tokens[open_class] += tokens[-1]
        distinct[open_class] += distinct[-1]
        common = words.orderBy(F.desc("times"), "word").limit(sizes.common).toArrow()
        classes = common.column("class").to_numpy()
        classes = np.where(classes < 0, open_class, classes)
        totals = np.log10(tokens[:-1] + distinct[:-1] + 1)
        logs = np.log10(common.column("times").to_numpy() + 1.0)
        return cls(
            common.column("word").to_numpy().view(np.uint64),
            np.append(classes, -1),
            np.append(logs, 0.0),
            np.append(logs - totals[classes], 0.0),
            open_class,
            totals,
        )

    def parts(self, places: _Places, words: np.ndarray) -> tuple:
        """What common words give: their number, logarithms and class pairs; then the rare words and their neighbours.

        A neighbour that is rare itself has the class -1.
        """
        ends = len(self.totals)
        at = places.of(words)
        line = np.full(len(words) + 2, ends)
        line[1:-1] = self.classes[at]
        rare = np.flatnonzero(line[1:-1] < 0)
        pairs = line[:-1] * (ends + 1) + line[1:]
        if len(rare):
            pairs = np.delete(pairs, np.concatenate([rare, rare + 1]))
        logs, shares = float(self.logs[at].sum()), float(self.shares[at].sum())
        return len(words) - len(rare), logs, shares, pairs, words[rare].view(np.int64), rare, line[rare], line[rare + 2]


def _lists(parts: tuple, kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int64), *parts]), kind))


_PARTS = {
    "n_tokens": pa.int64(),
    "known": pa.int64(),
    "logs": pa.float64(),
    "shares": pa.float64(),
    "pairs": pa.int32(),
    "word": pa.int64(),
    "place": pa.int32(),
    "before": pa.int32(),
    "after": pa.int32(),
}


def _common_parts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """``ClassModel.parts`` of every row; lists of rare words side by side."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        places = _Places(model.common)
        for batch in batches:
            if not batch.num_rows:
                continue
            words = [word_hashes(data, lower=True) for data in texts_as_bytes(batch.column("text"))]
            values = [[len(line) + 1 for line in words], *zip(*[model.parts(places, line) for line in words])]
            columns = [
                (pa.array if k < 4 else _lists)(value, kind) for k, (value, kind) in enumerate(zip(values, _PARTS.values()))
            ]
            own = [batch.column(name) for name in ("row", "doc_id", "learned")]
            yield pa.RecordBatch.from_arrays(own + columns, ["row", "doc_id", "learned", *_PARTS])

    lists = "pairs array<int>, word array<bigint>, place array<int>, before array<int>, after array<int>"
    return docs.mapInArrow(
        split,
        f"row bigint, doc_id bigint, learned boolean, n_tokens bigint, known bigint, logs double, shares double, {lists}",
    )


def _rare_pairs(classes: int) -> Column:
    """Class pairs around the rare words of a text, from the list ``rare`` in any order."""

    @F.arrow_udf("array<int>")
    def pairs(rare: pa.Array) -> pa.Array:
        place, own, before, after = (column.to_numpy().astype(np.int64) for column in rare.flatten().flatten())
        text = np.repeat(np.arange(len(rare)), rare.value_lengths().to_numpy())
        order = np.lexsort((place, text))
        text, own, before, after = text[order], own[order], before[order], after[order]
        # A rare word after another one begins where that one ends; that pair counts with the later word.
        before = np.where(before < 0, np.roll(own, 1), before)
        found = np.concatenate([before * (classes + 1) + own, (own * (classes + 1) + after)[after >= 0]])
        text = np.concatenate([text, text[after >= 0]])
        ends = np.append(0, np.cumsum(np.bincount(text, minlength=len(rare)))).astype(np.int32)
        return pa.ListArray.from_arrays(ends, pa.array(found[np.argsort(text, kind="stable")], pa.int32()))

    return pairs(F.col("rare"))


def _transitions(pairs: DataFrame, classes: int) -> np.ndarray:
    """Log10 probabilities of each class after each other one, one added to each count."""
    size = classes + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("pairs").flatten().to_numpy(), minlength=size * size)
        yield pa.RecordBatch.from_pydict({"pair": np.arange(size * size), "times": total})

    counted = pairs.mapInArrow(count, "pair bigint, times bigint").groupBy("pair").agg(F.sum("times").alias("times"))
    table = np.zeros(size * size, np.int64)
    for row in counted.collect():
        table[row.pair] = row.times
    table = table.reshape(size, size)
    return np.log10((table + 1) / (table.sum(axis=1, keepdims=True) + size))


def _sum_of(transitions: np.ndarray) -> Column:
    @F.arrow_udf("double")
    def total(pairs: pa.Array) -> pa.Array:
        text = np.repeat(np.arange(len(pairs)), pairs.value_lengths().to_numpy())
        return pa.array(np.bincount(text, transitions.ravel()[pairs.flatten().to_numpy()], len(pairs)), pa.float64())

    return total(F.col("pairs"))


def text_scores(docs: DataFrame, learned: Column, sizes: Sizes = Sizes()) -> DataFrame:
    """Token counts and log10 probabilities of every row's text, by a model of the rows that are ``learned``.

    ``base_score`` is that of single words with one added to each count,
    ``score`` that of the class model.  Null and empty texts consist of their end.
    Columns of ``docs`` other than ``doc_id`` are not returned; repeated rows are
    scored each.
    """
    training = docs.where(learned).select("text")
    counts = stored(word_counts(training), "word-counts")
    tokens, distinct = (value or 0 for value in counts.agg(F.sum("times"), F.count("*")).first())
    ends = counts.where(F.col("word") == int(END)).agg(F.sum("times")).first()[0] or 0
    words = stored(word_classes(training, counts, sizes), "word-classes")
    model = ClassModel.of(words, sizes)

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), learned.alias("learned"), "text"
    )
    parts = stored(_common_parts(rows, model), "text-classes")
    times = F.coalesce("times", F.lit(0))
    own = F.when(F.col("class") >= 0, F.col("class")).otherwise(model.open_class)
    totals = F.array(*map(F.lit, model.totals.tolist()))
    rare = (
        parts.select("row", "learned", F.inline(F.arrays_zip("word", "place", "before", "after")))
        .join(words.hint("shuffle_hash"), "word", "left")
        .groupBy("row", "learned")
        .agg(
            F.count("times").alias("rare_known"),
            F.sum(F.log10(times + 1)).alias("rare_logs"),
            F.sum(F.log10(times + 1) - F.get(totals, own)).alias("rare_shares"),
            F.collect_list(F.struct("place", own.alias("own"), "before", "after")).alias("rare"),
        )
    )
    rare = stored(rare.withColumn("pairs", _rare_pairs(sizes.classes)).drop("rare"), "rare-words")
    pairs = parts.where("learned").select("pairs").unionAll(rare.where("learned").select("pairs"))
    transitions = _sum_of(_transitions(pairs, sizes.classes))

    rare = rare.select("row", "rare_known", "rare_logs", "rare_shares", transitions.alias("rare_transitions"))
    common = parts.select("row", "doc_id", "n_tokens", "known", "logs", "shares", transitions.alias("transitions"))
    filled = common.join(rare, "row", "left").fillna(0, rare.columns[1:])
    per_token = float(np.log10(tokens + distinct + 1))
    return filled.select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.col("rare_known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("logs") + F.col("rare_logs") + float(np.log10(ends + 1)) - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("shares") + F.col("rare_shares") + F.col("transitions") + F.col("rare_transitions")).alias("score"),
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; a seventh, chosen by a checksum of the id, is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return text_scores(docs, ~held_out).withColumns(
        {"held_out": held_out, "perplexity": F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))}
    )
