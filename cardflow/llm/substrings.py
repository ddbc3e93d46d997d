"""Remove passages that occur earlier in the corpus, by seed and extend.

A passage is repeated from ``length`` words on.  Comparing all documents is
avoided in two steps:

1. **Seeds.**  Winnowing: of the short word sequences (seeds) in each window of
   ``length`` words, the one with the least hash is the window's anchor.  Equal
   windows have equal anchors, and neighbouring windows mostly share theirs, so a
   document has few.  Anchors that occur once in the whole corpus are dropped by
   one aggregation; their windows can't be repeated.
2. **Extension.**  The remaining anchors meet those with the same words, each
   with the hashes of all windows around it.  Windows that occur earlier are
   repeated; neighbouring ones together make up the longest repeats.

Windows that repeat within the rows of one task are settled there, before any row
is sent, so a passage in a large part of all documents brings one row per task and
not one per document to its group.  Groups are read as a stream and keep only the
distinct windows of one anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.words import Block, blocks, mix, sequence_hashes

LENGTH = 20
SEED_WORDS = 6
#: Windows that one row carries at most.
RUN = 64
_LAST_ID = (1 << 63) - 1
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``size`` consecutive values."""
    wide, done = values, 1
    while 2 * done <= size:
        wide, done = pick(wide[:-done], wide[done:]), 2 * done
    n = len(values) - size + 1
    return pick(wide[:n], wide[size - done : size - done + n])


class _Windows:
    """The windows of a block and the anchor of each."""

    def __init__(self, block: Block, length: int, seed_words: int):
        self.size = length - seed_words + 1
        n = max(0, len(block.starts) - length + 1)
        self.whole = block.rows[:n] == block.rows[length - 1 :] if n else np.zeros(0, dtype=bool)
        self.seeds = sequence_hashes(block.hashes, seed_words) if n else np.zeros(0, dtype=np.uint64)
        self.anchors = _sliding(self.seeds, self.size, np.minimum) if n else self.seeds

    def anchor_places(self) -> np.ndarray:
        """Where the seeds lie that are the anchor of some window."""
        if not self.whole.any():
            return np.zeros(0, dtype=np.int64)
        padding = np.zeros(self.size - 1, dtype=np.uint64)
        used = np.concatenate([padding, np.where(self.whole, self.anchors, 0), padding])
        return np.flatnonzero(_sliding(used, self.size, np.maximum) == self.seeds)

    def shared(self, alone: np.ndarray) -> np.ndarray:
        """Windows whose anchor is not among the places given."""
        if not len(self.whole):
            return np.zeros(0, dtype=np.int64)
        single = np.full(len(self.seeds), _NONE)
        single[alone] = self.seeds[alone]
        return np.flatnonzero(self.whole & (_sliding(single, self.size, np.minimum) != self.anchors))


def _anchors(length: int, seed_words: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for block in blocks(batch.column(2)):
                windows = _Windows(block, length, seed_words)
                at = windows.anchor_places()
                rows = block.rows[at]
                yield pa.record_batch(
                    [
                        pa.array(windows.seeds[at].view(np.int64)),
                        pa.array(ids[block.first_row + rows]),
                        pa.array(tags[block.first_row + rows]),
                        pa.array((at - block.bounds[rows]).astype(np.int32)),
                    ],
                    ["anchor", "id", "tag", "place"],
                )

    return find


def _later(hashes: np.ndarray, ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows have an equal one earlier, by document and place; and the first of each."""
    order = np.lexsort((places, ids, hashes))
    h, i, p = hashes[order], ids[order], places[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = h[1:] != h[:-1]
    first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(h) else order
    later = np.zeros(len(h), dtype=bool)
    later[order] = (i != i[first]) | (p != p[first])
    return later, order[new]


def _runs(cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and behind-last index of each run, given where a new one begins."""
    first = np.flatnonzero(cut)
    return first, np.append(first[1:], len(cut))


def _shared_windows(length: int, seed_words: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            lists = batch.column(3)
            sizes = np.diff(lists.offsets.to_numpy()) * lists.is_valid().to_numpy(zero_copy_only=False)
            alone_rows, alone = np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy()
            found = []
            for block in blocks(batch.column(2).field("text")):
                windows = _Windows(block, length, seed_words)
                lo, hi = np.searchsorted(alone_rows, [block.first_row, block.first_row + block.n_rows])
                at = windows.shared(alone[lo:hi] + block.bounds[alone_rows[lo:hi] - block.first_row])
                hashes = sequence_hashes(block.hashes, length)[at]
                rows = block.rows[at]
                found.append((windows.anchors[at], hashes, block.first_row + rows, at - block.bounds[rows]))
            if not found:
                continue
            anchors, hashes, rows, places = map(np.concatenate, zip(*found, strict=True))
            settled, _ = _later(hashes, ids[rows], places)
            cut = np.ones(len(rows), dtype=bool)
            cut[1:] = (np.diff(rows) != 0) | (np.diff(places) != 1) | (settled[1:] != settled[:-1])
            cut[1:] |= ~settled[1:] & ((anchors[1:] != anchors[:-1]) | (places[1:] % RUN == 0))
            first, behind = _runs(cut)
            offsets, data = np.append(first, len(rows)) * 8, hashes.astype("<u8").tobytes()
            payload = pa.Array.from_buffers(
                pa.large_binary(), len(first), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
            )
            known = settled[first]
            # Settled runs have nothing to meet; spread them, so that they don't fill a common anchor's group.
            spread = mix(first.astype(np.uint64) ^ hashes[first]) if len(first) else hashes[first]
            yield pa.record_batch(
                [
                    pa.array(np.where(known, spread, anchors[first]).view(np.int64)),
                    pa.array(ids[rows[first]]),
                    pa.array(tags[rows[first]]),
                    pa.array(places[first].astype(np.int32)),
                    pa.array((behind - first).astype(np.int32)),
                    pa.array(payload.to_numpy(zero_copy_only=False), pa.binary(), mask=known),
                ],
                ["anchor", "id", "tag", "place", "n", "hashes"],
            )

    return find


def _repeats(length: int):
    """Spans of repeated words, from rows sorted by anchor, document and place."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_anchor = None
        kept = (np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))
        for batch in batches:
            settled = batch.filter(batch.column(5).is_null())
            yield settled.select(["id", "tag", "place", "n"])
            batch = batch.filter(batch.column(5).is_valid())
            if not len(batch):
                continue
            anchors, ids, tags, places, counts = (c.to_numpy() for c in batch.columns[:5])
            if anchors[0] != open_anchor:
                kept = tuple(x[:0] for x in kept)
            hashes = np.frombuffer(b"".join(batch.column(5).to_pylist()), dtype="<u8")
            rows = np.repeat(np.arange(len(batch)), counts)
            steps = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
            known = len(kept[0])
            hashes = np.concatenate([kept[0], hashes])
            window_ids = np.concatenate([kept[1], ids[rows]])
            window_places = np.concatenate([kept[2], places[rows] + steps])
            later, firsts = _later(hashes, window_ids, window_places)
            open_anchor = anchors[-1]
            still_open = np.concatenate([np.full(known, anchors[0]), anchors[rows]]) == open_anchor
            firsts = firsts[still_open[firsts]]
            kept = (hashes[firsts], window_ids[firsts], window_places[firsts])
            at = np.flatnonzero(later[known:])
            cut = np.ones(len(at), dtype=bool)
            cut[1:] = (np.diff(at) != 1) | (np.diff(rows[at]) != 0)
            first, behind = _runs(cut)
            head = at[first]
            begin = places[rows[head]] + steps[head]
            yield pa.record_batch(
                [
                    pa.array(ids[rows[head]]),
                    pa.array(tags[rows[head]]),
                    pa.array(begin.astype(np.int32)),
                    pa.array((behind - first).astype(np.int32)),
                ],
                ["id", "tag", "place", "n"],
            )

    return find


def _cut(length: int):
    @F.arrow_udf("struct<n_words: long, n_removed: long, kept_text: string>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        starts, behind, rows = (np.zeros(0, dtype=np.int64),) * 3
        if spans.null_count < len(spans):
            sizes = np.diff(spans.offsets.to_numpy()) * spans.is_valid().to_numpy(zero_copy_only=False)
            flat = spans.flatten()
            rows = np.repeat(np.arange(len(spans)), sizes)
            starts = flat.field("place").to_numpy().astype(np.int64)
            behind = starts + flat.field("n").to_numpy() + length - 1
        n_words, n_removed, kept = [], [], []
        for block in blocks(texts):
            lo, hi = np.searchsorted(rows, [block.first_row, block.first_row + block.n_rows])
            base = block.bounds[rows[lo:hi] - block.first_row]
            change = np.zeros(len(block.starts) + 1, dtype=np.int64)
            np.add.at(change, starts[lo:hi] + base, 1)
            np.add.at(change, behind[lo:hi] + base, -1)
            stays = np.cumsum(change[:-1]) == 0
            total = np.diff(block.bounds)
            left = np.diff(np.concatenate([[0], np.cumsum(stays)])[block.bounds])
            n_words.append(total)
            n_removed.append(total - left)
            data = block.data.tobytes()
            for r in range(block.n_rows):
                words = data[block.offsets[r] : block.offsets[r + 1]].split()
                if left[r] < total[r]:
                    here = stays[block.bounds[r] : block.bounds[r + 1]]
                    words = [words[i] for i in np.flatnonzero(here)]
                kept.append(b" ".join(words))
        return pa.StructArray.from_arrays(
            [
                pa.array(np.concatenate(n_words) if n_words else [], pa.int64()),
                pa.array(np.concatenate(n_removed) if n_removed else [], pa.int64()),
                pa.array(kept, pa.binary()).cast(pa.string()),
            ],
            ["n_words", "n_removed", "kept_text"],
        )

    return cut


def remove_repeats(docs: DataFrame, length: int = LENGTH, seed_words: int = SEED_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text`` (the kept words, joined
    by single spaces); input columns of these names are replaced.

    A word goes if a window of ``length`` words covers it whose words also start
    earlier: in a document with a smaller ``doc_id``, or further up in the same one.
    All windows are judged on the texts as given.  A null text counts as empty.  Rows
    without a ``doc_id`` count as one last document.  Rows that repeat a ``doc_id`` are
    parts of one document: only a smaller id or an earlier start counts, so an exact
    repeat of a row gives the same result as the row.
    """
    added = ["n_words", "n_removed", "kept_text"]
    docs = docs.drop(*added)
    keyed = docs.select(
        F.coalesce("doc_id", F.lit(_LAST_ID)).alias("id"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("tag"),
        F.struct(*docs.columns).alias("row"),
    )
    alone = (
        keyed.select("id", "tag", "row.text")
        .mapInArrow(_anchors(length, seed_words), "anchor long, id long, tag long, place int")
        .groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"), *(F.min(c).alias(c) for c in ("id", "tag", "place")))
        .where("n = 1")
        .groupBy("id", "tag")
        .agg(F.sort_array(F.collect_list("place")).alias("alone"))
    )
    windows = (
        keyed.join(alone, ["id", "tag"], "left")
        .select("id", "tag", "row", "alone")
        .mapInArrow(
            _shared_windows(length, seed_words),
            "anchor long, id long, tag long, place int, n int, hashes binary",
        )
    )
    repeats = (
        windows.repartition("anchor")
        .sortWithinPartitions("anchor", "id", "place")
        .mapInArrow(_repeats(length), "id long, tag long, place int, n int")
    )
    spans = repeats.groupBy("id", "tag").agg(F.collect_list(F.struct("place", "n")).alias("spans"))
    return (
        keyed.join(spans, ["id", "tag"], "left")
        .withColumn("cut", _cut(length)(F.col("row.text"), F.col("spans")))
        .select("row.*", "cut.*")
    )


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and ``n_chars`` brought up to date.

    Texts without a repeat stay as they are, blanks included; all rows stay.
    """
    cut = remove_repeats(docs, length)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    cut = cut.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cut = cut.withColumn("n_chars", changed.cast("long"))
    return cut.select(*docs.columns)


def documents_repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and the SHA-256 of what is left of each text of ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
