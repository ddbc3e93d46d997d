"""Quality rules whose cutoffs are backed by labelled documents.

Every document gets plain measures of its text.  Fixed rules reject what is too short
or mostly repeats itself.  Beyond that, a text's noise is the largest of three shares: symbols among its
characters, words said twice in a row, and words in capitals.  How much is too much
differs by language, so each stratum has its own cutoff, chosen on labelled documents
under a guarantee: with the confidence asked for, no stratum loses more than ``risk``
of its good documents to its cutoff.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.storage import stored
from cardflow.llm.words import Block, blocks, mix, sequence_hashes

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: Share of good documents that a stratum may lose, and the chance that any loses more.
RISK, DOUBT = 0.05, 0.05
#: Noise is a share, told apart in this many steps.
STEPS = 200

_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stutters", "n_shouted"]


def _table(*ranges: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(b"".join(ranges))] = True
    return table


_CAPITAL = _table(bytes(range(ord("A"), ord("Z") + 1)))
_SMALL = _table(bytes(range(ord("a"), ord("z") + 1)))
_SYMBOL = _table(b"#*$%&|<>")
_INNER = _table(bytes(range(0x80, 0xC0)))  # bytes of a character after its first
_OUTSIDE = _INNER | _table(b"\x20\x09\x0a\x0b\x0c\x0d")


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _repeated_words(block: Block) -> np.ndarray:
    """Words of each row that lie in a window of words which the row has more than once."""
    n = len(block.starts) - REPEAT_WINDOW + 1
    if n <= 0:
        return np.zeros(block.n_rows, dtype=np.int64)
    at = np.flatnonzero(block.rows[:n] == block.rows[REPEAT_WINDOW - 1 :])
    own = sequence_hashes(block.hashes, REPEAT_WINDOW)[at] ^ mix(block.rows[at].astype(np.uint64))
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    twice = at[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(at) else at
    change = np.zeros(len(block.starts) + 1, dtype=np.int64)
    change[twice] += 1
    change[twice + REPEAT_WINDOW] -= 1
    return _per_row(np.cumsum(change[:-1]) > 0, block.bounds)


def _repeated_lines(block: Block) -> list[int]:
    """Lines of each row that have a word and are equal to an earlier line."""
    data, repeated = block.data.tobytes(), []
    for lo, hi in zip(block.offsets[:-1], block.offsets[1:], strict=True):
        lines = [x for x in data[lo:hi].split(b"\n") if x and not x.isspace()]
        repeated.append(len(lines) - len(set(lines)))
    return repeated


def _stutters(block: Block) -> np.ndarray:
    """Words that are the same as the word before them."""
    same = np.zeros(len(block.starts), dtype=bool)
    same[1:] = (block.hashes[1:] == block.hashes[:-1]) & (block.rows[1:] == block.rows[:-1])
    return same


def _shouted(block: Block) -> np.ndarray:
    """Words with two capitals or more and no small letter (A to Z)."""
    capitals, small = (np.concatenate([[0], np.cumsum(x[block.data])]) for x in (_CAPITAL, _SMALL))
    return (capitals[block.ends] - capitals[block.starts] > 1) & (small[block.ends] == small[block.starts])


def measures(texts: pa.Array) -> pa.Array:
    """Counts of what a text is made of (all 0 for a null)."""
    found = {m: [np.zeros(0, dtype=np.int64)] for m in _MEASURES}
    for block in blocks(texts):
        for name, values in {
            "n_words": np.diff(block.bounds),
            "word_chars": _per_row(~_OUTSIDE[block.data], block.offsets),
            "n_symbols": _per_row(_SYMBOL[block.data], block.offsets),
            "n_dup_lines": _repeated_lines(block),
            "n_repeat_words": _repeated_words(block),
            "n_stutters": _per_row(_stutters(block), block.bounds),
            "n_shouted": _per_row(_shouted(block), block.bounds),
        }.items():
            found[name].append(values)
    return pa.StructArray.from_arrays([pa.array(np.concatenate(v), pa.int64()) for v in found.values()], _MEASURES)


def with_measures(docs: DataFrame, stratum: Column) -> DataFrame:
    """``docs`` as one column ``row``, with its measures, ``stratum``, ``noise`` and ``base_failed``."""
    measure = F.arrow_udf(measures, "struct<" + ", ".join(f"{m}: long" for m in _MEASURES) + ">")

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    too_short = F.col("n_words") < MIN_WORDS
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return (
        docs.select(
            F.struct(*docs.columns).alias("row"),
            F.coalesce(stratum.cast("string"), F.lit("")).alias("stratum"),
            measure.asNondeterministic()(F.col("text")).alias("measured"),
        )
        .select("row", "stratum", "measured.*")
        .withColumn(
            "noise",
            F.greatest(share("n_symbols", "word_chars"), share("n_stutters", "n_words"), share("n_shouted", "n_words")),
        )
        .withColumn("base_failed", too_short | too_repetitive)
    )


def _step(share: Column) -> Column:
    """The step of a share; one that lies right on a border, like 29/100, belongs to the step it begins."""
    return F.least(F.floor(share * STEPS + 1e-9).cast("int"), F.lit(STEPS))


def _log_binomial_tail(k: int, n: int, p: float) -> float:
    """Logarithm of the chance of at most ``k`` hits in ``n`` draws of chance ``p``."""
    terms = [
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
        for i in range(k + 1)
    ]
    top = max(terms)
    return top + math.log(sum(math.exp(t - top) for t in terms))


def certified_cutoff(good: np.ndarray, bad: np.ndarray, risk: float, doubt: float) -> int | None:
    """The step from which on a stratum's documents are rejected, or None.

    ``good`` and ``bad`` count labelled documents by step of noise.  Cutoffs are tested
    from the highest down, each by the exact binomial chance of seeing so few false
    rejections if the true share were ``risk``.  The first that fails ends the search, so
    all that passed hold together at the one level ``doubt``.  Of these, the cutoff that
    best tells bad from good is taken, the middle one if several do equally well.
    """
    n, n_bad, best, ties = int(good.sum()), int(bad.sum()), 0.0, []
    for step in range(len(good) - 1, 0, -1):
        lost, caught = int(good[step:].sum()), int(bad[step:].sum())
        if not n or lost > risk * n or _log_binomial_tail(lost, n, risk) > math.log(doubt):
            break
        gain = caught / max(n_bad, 1) - lost / n
        if gain > best:
            best, ties = gain, []
        if gain == best and gain > 0:
            ties.append(step)
    return ties[len(ties) // 2] if ties else None


def noise_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = RISK, doubt: float = DOUBT) -> DataFrame:
    """``(stratum, cutoff)`` for the strata whose labelled documents back a cutoff.

    ``measured`` has ``doc_id``, ``text_hash``, ``stratum``, ``noise`` and ``base_failed``;
    ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: bad).  Documents that the fixed
    rules reject don't count, equal texts count once, and neither null nor contradicting
    labels count.  ``doubt`` is shared out evenly over the strata, since each is a test.
    """
    agreed = (
        labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
    )
    counts = stored(
        measured.where("not base_failed")
        .join(agreed.where("quality = most"), "doc_id")
        .groupBy("stratum", "text_hash", _step(F.col("noise")).alias("step"))
        .agg(F.min("quality").alias("quality"))
        .groupBy("stratum", "step")
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")),
        "noise-counts",
    )
    n_strata = max(1, counts.select("stratum").distinct().count())

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        good, bad = np.zeros(STEPS + 1, dtype=int), np.zeros(STEPS + 1, dtype=int)
        good[rows["step"]], bad[rows["step"]] = rows["good"], rows["bad"]
        cutoff = certified_cutoff(good, bad, risk, doubt / n_strata)
        found = [] if cutoff is None else [(rows["stratum"].iloc[0], cutoff / STEPS)]
        return pd.DataFrame(found, columns=["stratum", "cutoff"])

    return stored(counts.groupBy("stratum").applyInPandas(choose, "stratum string, cutoff double"), "cutoffs")


def _decided(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    # Compared by step, as the cutoffs were tested.
    noisy = F.coalesce(_step(F.col("noise")) >= _step(F.col("cutoff")), F.lit(False))
    return measured.join(cutoffs, "stratum", "left").withColumn("kept", ~F.col("base_failed") & ~noisy)


def _measured(docs: DataFrame, stratum: str) -> DataFrame:
    narrow = docs.select("doc_id", "text", F.col(stratum).alias("stratum"))
    return stored(
        with_measures(narrow, F.col("stratum"))
        .withColumns({"doc_id": F.col("row.doc_id"), "text_hash": F.xxhash64("row.text")})
        .drop("row"),
        "measures",
    )


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """One row per document: its measures, ``base_failed``, ``noise``, ``cutoff`` and ``kept``.

    ``kept`` is false for documents of fewer than 20 words, for those with over 30 % of
    their words in repeated 8-word windows, and for those as noisy as their stratum's
    cutoff.  A null text has no words.  A null stratum is one of its own.  A stratum with
    too few labels to back a cutoff has none (null), and only the fixed rules apply.
    """
    measured = _measured(docs, stratum)
    return _decided(measured, noise_cutoffs(measured, labels)).drop("text_hash")


def drop_low_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps."""
    cutoffs = noise_cutoffs(_measured(docs, stratum), labels)
    return _decided(with_measures(docs, F.col(stratum)), cutoffs).where("kept").select("row.*")


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdicts of the ``documents`` table, with cutoffs from ``labels``."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge_quality(docs, labels).select("doc_id", *counts, "base_failed", "kept", "noise", "cutoff")
