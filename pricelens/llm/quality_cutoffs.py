"""Quality rules whose cutoffs are learned with a guarantee against rejecting good documents.

Each document is measured (share of symbols, repeated words, repeated lines,
upper case).  For every stratum, a language by default, one rule is chosen: a
cutoff from a fixed grid for each measure that is of use.  One half of the
labelled documents says which rule is best, the other half must prove that one
safe.  A rule is safe when the exact binomial bound on its rate of rejected good
documents lies below the allowed risk; the error probability is divided by the
number of strata (Bonferroni), so that all guarantees hold together.  Where the
labels are too few to prove anything, nothing is rejected; a stratum never takes
over the rule of others.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pricelens.llm.tables import saved
from pricelens.llm.words import WHITE, texts_as_bytes, window_hashes, word_hashes
from pricelens.sources.tables import read_table

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
)
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Cutoffs tried for every measure: a document above the cutoff is rejected.
GRID = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


@dataclass(frozen=True)
class Risk:
    """How often good documents may be rejected, and how sure that must be.

    ``false_rejection`` bounds the share of good documents of a stratum that all
    measures together reject; it holds with probability ``1 - error`` for all
    strata at once.  ``good_cost`` is how many rejected bad documents (as a
    share of the bad) outweigh one rejected good document (as a share of the
    good).
    """

    false_rejection: float = 0.04
    error: float = 0.05
    good_cost: float = 5.0


def _repeated_words(words: np.ndarray) -> int:
    """Words that lie in a three-word window found more than once in the text."""
    windows = window_hashes(words, 3)
    _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    if len(counts) == len(windows):
        return 0
    covered = np.zeros(len(words), bool)
    repeated = counts[inverse] > 1
    for k in range(3):
        covered[k : k + len(windows)] |= repeated
    return int(covered.sum())


def _counts_of(data: bytes) -> tuple[int, ...]:
    codes = np.frombuffer(data, np.uint8)
    words = word_hashes(data)
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        int((~WHITE[codes] & (codes & 0xC0 != 0x80)).sum()),
        int(_SYMBOL[codes].sum()),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(lines),
        int(((codes >= 65) & (codes <= 90)).sum()),
    )


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """Counts of each text; a null text counts as an empty one."""
    rows = np.array([_counts_of(data) for data in texts_as_bytes(texts)], np.int64)
    columns = rows.reshape(-1, len(COUNTS)).T
    return pa.StructArray.from_arrays([pa.array(column) for column in columns], COUNTS)


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(f"counts.{part}"), F.col(f"counts.{whole}")), F.lit(0.0))


def measures() -> dict[str, Column]:
    """The shares that rules look at, from a ``counts`` column."""
    return {
        "symbols": _share("n_symbols", "n_words"),
        "repeated words": _share("n_repeat_words", "n_words"),
        "repeated lines": _share("n_dup_lines", "n_lines"),
        "upper case": _share("n_upper", "word_chars"),
    }


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated windows."""
    words, repeated = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)


def most_rejections(n: int, risk: float, error: float) -> int:
    """How many of ``n`` good documents a safe cutoff may reject; -1 when none is safe.

    The largest k with P(X <= k) <= error for X binomial (n, risk): exactly then
    the one-sided Clopper-Pearson bound on the rejection rate is at most ``risk``.
    """
    log_tail = log_term = n * math.log1p(-risk)
    k = -1
    while log_tail <= math.log(error) and k < n:
        k += 1
        log_term += math.log((n - k) / (k + 1)) + math.log(risk / (1 - risk)) if k < n else 0.0
        log_tail = float(np.logaddexp(log_tail, log_term))
    return k


def _best_rule(cells: np.ndarray, bad: np.ndarray, good: np.ndarray, allowed: int, good_cost: float) -> np.ndarray:
    """The place in the grid of each measure's cutoff; the grid's length stands for none.

    Every row of ``cells`` says how many cutoffs of each measure lie below, for
    ``bad`` and ``good`` documents.  The change that gains most comes first.
    """
    rule, worth = np.full(cells.shape[1], len(GRID)), 0.0
    while True:
        best, gained = rule, worth
        for measure in range(len(rule)):
            for cutoff in reversed(range(len(GRID) + 1)):
                tried = rule.copy()
                tried[measure] = cutoff
                hit = (cells > tried).any(axis=1)
                gain = bad[hit].sum() / max(1, bad.sum()) - good_cost * good[hit].sum() / max(1, good.sum())
                if good[hit].sum() <= allowed and gain > gained + 1e-12:
                    best, gained = tried, gain
        if best is rule:
            return rule
        rule, worth = best, gained


def fit_cutoffs(measured: DataFrame, labels: DataFrame, risk: Risk = Risk()) -> dict[str, dict[str, float]]:
    """Per measure the cutoff of each stratum whose rule is safe and uses that measure.

    ``measured`` has ``doc_id``, ``stratum`` and ``counts``; ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 bad; null is no label).  A document
    labelled more than once is good only if every label says so.  Every stratum is
    fitted on its own, in a task of its own, from counts by grid cell.  Only safe
    rules reach the driver; proving one takes about a hundred good documents.
    """
    good = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id").agg(F.min("quality").alias("good"))
    cells = [sum((value > cutoff).cast("int") for cutoff in GRID).alias(name) for name, value in measures().items()]
    counted = saved(
        measured.dropna(subset=["stratum"])
        .join(good, "doc_id")
        .select(
            "stratum",
            F.col("good").cast("int"),
            (F.crc32(F.col("doc_id").cast("string")) % 2).cast("int").alias("half"),
            F.array(*cells).alias("cells"),
        )
        .groupBy("stratum", "half", "good", "cells")
        .agg(F.count("*").alias("times"))
    )
    strata = counted.select("stratum").distinct().count()

    def safe_rule(rows: pa.Table) -> pa.Table:
        half, good, times = (rows.column(name).to_numpy() for name in ("half", "good", "times"))
        places = np.array(rows.column("cells").to_pylist())
        choosing, proving = half == 0, (half == 1) & (good == 1)
        allowed = most_rejections(int(times[proving].sum()), risk.false_rejection, risk.error / strata)
        bad_times, good_times = times * (1 - good), times * good
        rule = _best_rule(places[choosing], bad_times[choosing], good_times[choosing], allowed, risk.good_cost)
        if times[proving & (places > rule).any(axis=1)].sum() > allowed:
            rule[:] = len(GRID)
        return pa.table({"stratum": rows.column("stratum")[:1], "rule": pa.array([rule.tolist()], pa.list_(pa.int32()))})

    rules = counted.groupBy("stratum").applyInArrow(safe_rule, "stratum string, rule array<int>")
    cutoffs: dict[str, dict[str, float]] = {name: {} for name in measures()}
    for stratum, rule in rules.where(F.array_min("rule") < len(GRID)).collect():
        for name, cutoff in zip(cutoffs, rule):
            if cutoff < len(GRID):
                cutoffs[name][stratum] = GRID[cutoff]
    return cutoffs


def rejected(cutoffs: dict[str, dict[str, float]]) -> Column:
    """Whether any measure lies above the cutoff of the document's stratum; never where that has none."""
    verdict = F.lit(False)
    for name, by_stratum in cutoffs.items():
        if by_stratum:
            limits = F.create_map(*[F.lit(value) for pair in sorted(by_stratum.items()) for value in pair])
            verdict = verdict | F.coalesce(measures()[name] > limits[F.col("stratum")], F.lit(False))
    return verdict


def measured_documents(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``document``, its ``doc_id``, ``stratum`` (the language, empty when unknown) and ``counts``."""
    return docs.select(
        F.struct("*").alias("document"),
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("stratum"),
        text_counts(F.col("text")).alias("counts"),
    )


def good_documents(docs: DataFrame, labels: DataFrame, risk: Risk = Risk()) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their own columns, whatever their names.

    Null and empty texts have too few words and go.  Copies of a row get the
    same verdict.
    """
    measured = measured_documents(docs)
    compact = saved(measured.select("doc_id", "stratum", "counts"))
    verdict = base_failed() | rejected(fit_cutoffs(compact, labels, risk))
    return measured.where(~verdict).select("document.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents")
    compact = saved(measured_documents(docs).select("doc_id", "stratum", "counts"))
    cutoffs = fit_cutoffs(compact, read_table(spark, data_dir, "labels"))
    return compact.select(
        "doc_id",
        *[F.col(f"counts.{name}") for name in COUNTS],
        base_failed().alias("base_failed"),
        (~(base_failed() | rejected(cutoffs))).alias("kept"),
    )
