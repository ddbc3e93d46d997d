"""Score texts with a log-bilinear language model trained on the corpus itself.

**Vocabulary.**  Spark counts every word of the training documents.  Each word with at least
``LEAST`` occurrences is an entry of its own, so the vocabulary grows with the corpus.  Rarer
words with similar endings share an entry, and the end of a text is one too.  A rare word's
chance within its entry follows its count.

**Model.**  Entries belong to classes.  The chance of the next entry after a previous one is that of
its class, times that of the entry within the class.  Both are log-bilinear: the class's follows
from the product of the previous entry's vector with the class's, the entry's from the
product of its own vector with that of the group of alike entries that the previous one is in.
So both steps are normalised over a few thousand sums, whatever the size of the vocabulary, and all
chances after a word add up to 1.

**Training** is noise-contrastive: vectors are fitted to tell the pairs of the corpus from pairs
whose second half is drawn at random.  Spark counts which classes follow each entry, and after which
groups each entry comes, over all tokens.  The vectors of classes are learned from a small table;
then every entry's own vectors are fitted, independently of each other, in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.storage import stored
from cardflow.llm.words import Block, blocks, mix

#: Occurrences that give a word an entry of its own.  An entry takes about 200 bytes of a task's memory.
LEAST = 5
#: Classes of words; the end of a text is one more.
CLASSES = 1500
#: Groups of previous entries that an entry's chance within its class depends on.
GROUPS = 128
WIDTH, STEPS, NOISE = 16, 150, 10
#: Pull of vectors towards where they begin, in pairs; it matters for entries with few of them.
PRIOR = 1.0


@dataclass
class Lexicon:
    """The words with entries, sorted by hash, and what is known of the other entries.

    Entries are these words, then the rare words of each class, then the end of a text.
    """

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    #: Of each class's rare words: counts, each with 0.5 added, and 0.5 for one that was never seen.
    rare_totals: np.ndarray
    n_texts: int
    n_tokens: int
    log_total: float

    @property
    def size(self) -> int:
        return len(self.hashes) + CLASSES + 1

    @cached_property
    def class_of(self) -> np.ndarray:
        """The class of each entry."""
        return np.concatenate([self.classes, np.arange(CLASSES + 1)])

    @cached_property
    def log_share(self) -> np.ndarray:
        """The log share of each entry in its class."""
        totals = np.concatenate([self.counts, self.rare_totals, [self.n_texts + 0.5]])
        return np.log(totals / np.bincount(self.class_of, totals)[self.class_of])

    def line(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Entries of all words and ends of texts in a row, and where the ends are."""
        words = len(self.hashes) + classes(block)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, block.hashes), len(self.hashes) - 1)
            words = np.where(self.hashes[at] == block.hashes, at, words)
        ends = block.bounds[1:] + np.arange(block.n_rows)
        line = np.full(len(words) + block.n_rows, self.size - 1)
        inside = np.ones(len(line), dtype=bool)
        inside[ends] = False
        line[inside] = words
        return line, ends


def previous(line: np.ndarray) -> np.ndarray:
    """What comes before each place; a text begins after the end of another."""
    return np.concatenate([line[-1:], line[:-1]])


def classes(block: Block) -> np.ndarray:
    """The class of each word, by its last three bytes."""
    ending = np.zeros(len(block.ends), dtype=np.uint64)
    for i in (1, 2, 3):
        at = block.ends - i
        ending = ending * np.uint64(256) + np.where(at >= block.starts, block.data[np.maximum(at, 0)], 0).astype(np.uint64)
    return (mix(ending + np.uint64(1)) % np.uint64(CLASSES)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(0), most=1 << 23, lower=True):
            words, first, n = np.unique(block.hashes, return_index=True, return_counts=True)
            columns = [words.view(np.int64), classes(block)[first].astype(np.int32), n.astype(np.int64)]
            yield pa.record_batch([pa.array(c) for c in columns], ["word", "class", "n"])


@dataclass
class LogBilinear:
    """Vectors of the previous and the next class, and a bias for the next."""

    before: np.ndarray
    after: np.ndarray
    bias: np.ndarray


def train(pairs: np.ndarray, steps: int = STEPS, width: int = WIDTH, noise: int = NOISE) -> LogBilinear:
    """Fit a model to a table of pair counts by noise-contrastive estimation.

    Noise follows the classes' own frequencies, ``noise`` draws per pair; as the counts are
    known, their expected number stands for the draws.
    """
    pairs = pairs.astype(np.float32)
    total = max(float(pairs.sum()), 1.0)
    share = (pairs.sum(axis=0) + 0.5) / (total + 0.5 * len(pairs))
    drawn = noise * np.outer(pairs.sum(axis=1), share).astype(np.float32)
    random = np.random.default_rng(7)
    values = [random.normal(0, 0.1, (len(pairs), width)).astype(np.float32) for _ in range(2)]
    values.append(np.zeros(len(pairs), dtype=np.float32))
    first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
    log_noise, log_share = np.float32(np.log(noise)), np.log(share).astype(np.float32)
    for step in range(1, steps + 1):
        before, after, bias = values
        wrong = before @ after.T
        wrong += bias - log_noise
        np.negative(wrong, out=wrong)
        np.exp(np.minimum(wrong, 60, out=wrong), out=wrong)
        wrong += 1
        np.divide(pairs + drawn, wrong, out=wrong)
        wrong -= pairs
        # Frequent classes have larger gradients; Adam evens that out.
        slopes = [wrong @ after, wrong.T @ before, wrong.sum(axis=0)]
        rate = 0.05 * (1 - (step - 1) / steps) + 0.001
        for value, slope, m, v in zip(values, slopes, first, second, strict=True):
            slope += PRIOR * value
            slope /= total
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-12)
    return LogBilinear(values[0], values[1], values[2] + log_share)


def fit_rows(
    seen: np.ndarray, drawn: np.ndarray, features: np.ndarray, offset: np.ndarray, start: np.ndarray, steps: int = 5
) -> np.ndarray:
    """For each row the vector that best tells what was ``seen`` from what was ``drawn`` as noise.

    Both count cases by column; a case of column ``j`` is taken for real with the log odds
    ``offset[j] + vector @ features[j]``.  Vectors are pulled towards ``start``.  The problem is convex,
    and Newton's method solves many rows at once.
    """
    seen, drawn, features, offset, start = (a.astype(np.float32) for a in (seen, drawn, features, offset, start))
    x, every, size = start.copy(), seen + drawn, start.shape[1]
    squares = (features[:, :, None] * features[:, None, :]).reshape(len(features), -1)
    for _ in range(steps):
        odds = 1 / (1 + np.exp(-np.clip(offset + x @ features.T, -30, 30)))
        slope = (seen - every * odds) @ features - PRIOR * (x - start)
        curve = (every * odds * (1 - odds) @ squares).reshape(-1, size, size)
        step = np.linalg.solve(curve + PRIOR * np.eye(size, dtype=np.float32), slope[:, :, None])[:, :, 0]
        x += step / np.maximum(1, np.abs(step).max(axis=1, keepdims=True))
    return x


def _fit_entries(fit: Callable[[np.ndarray, np.ndarray], np.ndarray], columns: int):
    """Fit the vectors of entries given as ``entry``, ``other`` (columns that are not 0) and ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                entries, others, n = part.columns
                counts = np.zeros((len(part), columns))
                rows = np.repeat(np.arange(len(part)), others.value_lengths().to_numpy())
                counts[rows, others.flatten().to_numpy()] = n.flatten().to_numpy()
                vectors = [v.astype("<f4").tobytes() for v in fit(entries.to_numpy(), counts)]
                yield pa.record_batch([entries, pa.array(vectors, pa.binary())], ["entry", "vector"])

    return run


def _count_pairs(lexicon, keys: Callable[[Lexicon, np.ndarray], tuple[np.ndarray, np.ndarray]], columns: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0), most=1 << 22, lower=True):
                entries, others = keys(lexicon.value, lexicon.value.line(block)[0])
                pairs, n = np.unique(entries * columns + others, return_counts=True)
                found = [(pairs // columns).astype(np.int32), (pairs % columns).astype(np.int32), n.astype(np.int64)]
                yield pa.record_batch([pa.array(c) for c in found], ["entry", "other", "n"])

    return count


def _pair_table(training: DataFrame, lexicon, keys, columns: int, label: str) -> DataFrame:
    """How often each entry meets each of ``columns`` others: two arrays per entry."""
    pairs = training.mapInArrow(_count_pairs(lexicon, keys, columns), "entry int, other int, n long")
    summed = pairs.groupBy("entry", "other").agg(F.sum("n").alias("n"))
    met = F.collect_list(F.struct("other", "n")).alias("met")
    return stored(summed.groupBy("entry").agg(met).select("entry", "met.other", "met.n"), label)


def _summed(table: DataFrame, number: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """The rows of a pair table added up by ``number[entry]``."""
    shared = table.sparkSession.sparkContext.broadcast(number)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype=np.int64)
        for batch in batches:
            entries, others, n = batch.columns
            rows = np.repeat(shared.value[entries.to_numpy()], others.value_lengths().to_numpy())
            np.add.at(total, (rows, others.flatten().to_numpy()), n.flatten().to_numpy())
        at = total.nonzero()
        yield pa.record_batch([pa.array(c) for c in (*at, total[at])], ["row", "other", "n"])

    out = np.zeros(shape)
    sums = table.mapInArrow(add, "row long, other long, n long").groupBy("row", "other").agg(F.sum("n").alias("n")).toArrow()
    if len(sums):
        out[sums["row"].to_numpy(), sums["other"].to_numpy()] = sums["n"].to_numpy()
    return out


def _vectors(fitted: DataFrame, start: np.ndarray) -> np.ndarray:
    """The fitted vectors of all entries; those that met nothing keep ``start``."""
    out = start.astype(np.float32)
    rows = fitted.toArrow()
    if len(rows):
        out[rows["entry"].to_numpy()] = np.frombuffer(b"".join(rows["vector"].to_pylist()), "<f4").reshape(len(rows), -1)
    return out


def _group(vectors: np.ndarray, counts: np.ndarray, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centres of alike vectors, each entry weighing as often as it occurs, and everyone's nearest one."""
    centres = vectors[np.argsort(-counts, kind="stable")[:GROUPS]].astype(np.float64)
    for step in range(rounds + 1):
        nearest = np.concatenate(
            [((centres**2).sum(1) - 2 * part @ centres.T).argmin(1) for part in np.array_split(vectors, len(vectors) // 16384 + 1)]
        )
        if step < rounds:
            weight = np.bincount(nearest, counts, len(centres))
            sums = np.stack([np.bincount(nearest, counts * v, len(centres)) for v in vectors.T], 1)
            centres = np.where(weight[:, None] > 0, sums / np.maximum(weight, 1e-9)[:, None], centres)
    return centres, nearest


@dataclass
class LanguageModel:
    """Chances of entries after each other (see the module's description)."""

    lexicon: Lexicon
    #: Of each entry as the previous one: its vector, the log sum over all classes, and its group.
    before: np.ndarray
    class_norm: np.ndarray
    group: np.ndarray
    #: Of each class: its vector and bias.
    class_vectors: np.ndarray
    class_bias: np.ndarray
    #: Of each entry as the next one: its vector with a bias; of each group: its vector with a 1.
    after: np.ndarray
    group_vectors: np.ndarray
    #: The log sum over the entries of each class, after each group.
    entry_norm: np.ndarray

    def log_chances(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The natural log chance of each entry ``after`` following the one ``before`` it."""
        own, group = self.lexicon.class_of[after], self.group[before]
        of_class = np.einsum("ij,ij->i", self.before[before], self.class_vectors[own]) + self.class_bias[own]
        inside = np.einsum("ij,ij->i", self.after[after], self.group_vectors[group]) + self.lexicon.log_share[after]
        return of_class - self.class_norm[before] + inside - self.entry_norm[own, group]


def train_model(training: DataFrame, lexicon: Lexicon) -> LanguageModel:
    """Fit all vectors to the texts of ``training``."""
    context = training.sparkSession.sparkContext
    shared, n = context.broadcast(lexicon), CLASSES + 1
    own = lexicon.class_of

    following = _pair_table(training, shared, lambda lex, line: (previous(line), lex.class_of[line]), n, "classes-after")
    pairs = _summed(following, own, (n, n))
    general = train(pairs)
    share = (pairs.sum(0) + 0.5) / (pairs.sum() + 0.5 * n)
    offset = general.bias - np.log(share * NOISE)

    def with_norm(vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors, np.log(np.exp(vectors @ general.after.T + general.bias).sum(1))])

    def fit_before(entries: np.ndarray, counts: np.ndarray) -> np.ndarray:
        drawn = NOISE * counts.sum(1, keepdims=True) * share
        return with_norm(fit_rows(counts, drawn, general.after, offset, general.before[shared.value.class_of[entries]]))

    fitted = following.mapInArrow(_fit_entries(fit_before, n), "entry int, vector binary")
    *before, norm = _vectors(fitted, with_norm(general.before)[own]).T
    before = np.stack(before, 1)
    counts = np.concatenate([lexicon.counts, lexicon.rare_totals, [lexicon.n_texts]]).astype(np.float64)
    centres, group = _group(before, counts)
    groups = context.broadcast(group)

    preceding = _pair_table(training, shared, lambda lex, line: (line, groups.value[previous(line)]), len(centres), "groups-before")
    by_class = _summed(preceding, own, (n, len(centres)))
    features = np.column_stack([centres, np.ones(len(centres))])

    def fit_after(entries: np.ndarray, counts: np.ndarray) -> np.ndarray:
        lex = shared.value
        drawn = NOISE * by_class[lex.class_of[entries]] * np.exp(lex.log_share[entries])[:, None]
        nothing = np.zeros((len(entries), features.shape[1]))
        return fit_rows(counts, drawn, features, np.full(len(features), -np.log(NOISE)), nothing)

    after = _vectors(preceding.mapInArrow(_fit_entries(fit_after, len(centres)), "entry int, vector binary"), np.zeros((lexicon.size, features.shape[1])))
    features = features.astype(np.float32)
    sums = [np.bincount(own, np.exp(lexicon.log_share + after @ g), n) for g in features]
    return LanguageModel(lexicon, before, norm, group, general.after, general.bias, after, features, np.log(np.stack(sums, 1)))


def _row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _score(shared):
    """For each text a row with what the model and the words with entries say about it, and a row for
    each distinct other word in it, whose count is still to be joined."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = shared.value
        lexicon, n_words = model.lexicon, len(model.lexicon.hashes)
        counted = np.concatenate([np.log10(lexicon.counts + 0.5), np.zeros(CLASSES + 1)])
        within = np.concatenate([np.zeros(n_words), -np.log10(lexicon.rare_totals), [0.0]])
        for batch in batches:
            text_hashes = batch.column(1).to_numpy().view(np.uint64)
            for block in blocks(batch.column(2), lower=True):
                line, ends = lexicon.line(block)
                said = model.log_chances(previous(line), line) / np.log(10) + within[line]
                words, texts = np.delete(line, ends), np.arange(block.n_rows)
                rare = np.flatnonzero(words >= n_words)
                rare = rare[np.lexsort((block.hashes[rare], block.rows[rare]))]
                new = np.ones(len(rare), dtype=bool)
                new[1:] = (np.diff(block.rows[rare]) != 0) | (block.hashes[rare][1:] != block.hashes[rare][:-1])
                first = np.flatnonzero(new)
                own = mix(text_hashes[block.first_row + texts])  # any value that spreads the rows
                rows = pa.array(block.first_row + np.concatenate([texts, block.rows[rare[first]]]))
                padding = np.zeros(len(first), dtype=np.int64)
                columns = {
                    "doc_id": batch.column(0).take(rows),
                    "text_hash": batch.column(1).take(rows),
                    "word": np.concatenate([own, block.hashes[rare[first]]]).view(np.int64),
                    "times": np.concatenate([0 * texts, np.diff(np.append(first, len(rare)))]),
                    "n_texts": np.concatenate([0 * texts + 1, padding]),
                    "n_tokens": np.concatenate([np.diff(block.bounds) + 1, padding]),
                    "n_known": np.concatenate([_row_sums(words < n_words, block.bounds), padding]),
                    "base": np.concatenate([_row_sums(counted[words], block.bounds), padding]),
                    "model": np.concatenate([_row_sums(said, np.concatenate([[0], ends + 1])), padding]),
                }
                yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))

    return score


def _lexicon(words: DataFrame, n_texts: int) -> Lexicon:
    """The words with entries and the totals of the classes; ``words`` has every word's count."""
    top = words.where(F.col("n") >= LEAST).select("word", "n", "class").toArrow()
    hashes, counts, own = (top[c].to_numpy() for c in ("word", "n", "class"))
    order = np.argsort(hashes.view(np.uint64))
    rare = F.col("n") < LEAST
    sums = (F.sum("n"), F.count(F.lit(1)), F.sum(F.when(rare, F.col("n") + 0.5).otherwise(0.0)))
    totals = np.full(CLASSES, 0.5)
    n, distinct = n_texts, min(n_texts, 1)
    for number, tokens, kinds, rest in words.groupBy("class").agg(*sums).collect():
        totals[number] += rest
        n, distinct = n + tokens, distinct + kinds
    log_total = float(np.log10(n + 0.5 * (distinct + 1)))
    return Lexicon(hashes.view(np.uint64)[order], counts[order], own[order].astype(np.int64), totals, n_texts, n, log_total)


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of all texts, under unigrams and under the trained model.

    The rows where ``held_out`` is not true are learned from.  Letters A to Z count as small;
    tokens are words and one end per text.  Returns per row ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (unigrams
    with 0.5 added to each count and one unseen word) and ``score``.  A null text is empty, and a
    null ``held_out`` counts as false.  Repeated rows give repeated results.  With nothing to
    learn from, all chances are those of the added 0.5.  Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce("text", F.lit("")).alias("text")
    )
    training = texts.where("not held_out").select("text")
    words = stored(
        training.mapInArrow(_count_words, "word long, class int, n long")
        .groupBy("word")
        .agg(F.first("class").alias("class"), F.sum("n").alias("n")),
        "words",
    )
    n_texts = training.count()
    lexicon = _lexicon(words, n_texts)
    shared = spark.sparkContext.broadcast(train_model(training, lexicon))
    rows = texts.select(F.struct("doc_id", "held_out").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        _score(shared),
        "doc_id struct<doc_id: long, held_out: boolean>, text_hash long, word long, times long, n_texts long, "
        "n_tokens long, n_known long, base double, model double",
    )
    joined = rows.join(words.where(F.col("n") < LEAST).select("word", "n"), "word", "left").withColumns(
        {
            "rest": F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5),
            "known_rest": F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0),
        }
    )
    sums = joined.groupBy("doc_id.doc_id", "doc_id.held_out", "text_hash").agg(
        *(F.sum(c).alias(c) for c in ("n_texts", "n_tokens", "n_known", "base", "model", "rest", "known_rest"))
    )
    end = float(np.log10(n_texts + 0.5))
    each = {c: F.col(c) / F.col("n_texts") for c in ("n_tokens", "n_known", "base", "model", "rest", "known_rest")}
    return (
        sums.withColumns(each)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n_texts"))))
        .select(
            "doc_id",
            "held_out",
            F.col("n_tokens").cast("long").alias("n_tokens"),
            (F.col("n_known") + F.col("known_rest") + (1 if n_texts else 0)).cast("long").alias("n_known"),
            F.lit(lexicon.n_tokens).cast("long").alias("train_tokens"),
            (F.col("base") + F.col("rest") + end - F.col("n_tokens") * lexicon.log_total).alias("base_score"),
            (F.col("model") + F.col("rest")).alias("score"),
        )
    )


def documents_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the ``documents`` table, one fifth of which is held out by a checksum of its id."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_documents(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
