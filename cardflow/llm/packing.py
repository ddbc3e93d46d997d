"""Pack token sequences of documents into bins of a fixed size, best-two-fit.

Documents matter to the packing only by their length, and no piece is longer than a
bin.  So the whole corpus is packed by its histogram of lengths, which has at most as
many entries as a bin has tokens, whatever the corpus holds.  Spark counts the pieces of
each length, the histogram is packed into patterns ("so many bins with pieces of these
lengths"), and each piece finds its bin by its rank among the pieces of its length.

A pattern is filled greedily, longest pieces first.  Then its shortest piece makes way for
two unpacked ones, if two fit its place and the remaining gap more tightly.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.llm.storage import stored
from cardflow.llm.words import blocks

CAPACITY = 2048
END_ID = 0
#: Parts in which the pieces of one length are numbered side by side.
PARTS = 128


def _best_two(left: Counter, lengths: list[int], room: int, least: int) -> tuple[int, int] | None:
    """Two unpacked lengths that fill ``room`` best and more than ``least`` tokens of it."""
    best, found, j = least, None, bisect_right(lengths, room) - 1
    i = 0
    while i <= j:
        total = lengths[i] + lengths[j]
        if total > room or (i == j and left[lengths[i]] < 2):
            j -= 1
            continue
        if total > best:
            best, found = total, (lengths[j], lengths[i])
        i += 1
    return found


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, Counter]]:
    """Patterns ``(bins, pieces of each length in a bin)`` that use up all ``counts``."""
    left = Counter({length: n for length, n in counts.items() if n > 0})
    patterns = []
    while left:
        lengths = sorted(left)
        inside, gap, at = Counter(), capacity, len(lengths)
        while at := bisect_right(lengths, gap, hi=at):
            length = lengths[at - 1]
            inside[length] = min(left[length], gap // length)
            gap -= inside[length] * length
            at -= 1
        if gap:
            shortest = min(inside)
            unpacked = left - inside
            two = _best_two(unpacked, sorted(unpacked), gap + shortest, shortest)
            if two:
                inside = inside - Counter([shortest]) + Counter(two)
        bins = min(left[length] // n for length, n in inside.items())
        patterns.append((bins, inside))
        left -= Counter({length: bins * n for length, n in inside.items()})
    return patterns


class _Slots:
    """Where the pieces of each length go, by their rank."""

    def __init__(self, patterns: list[tuple[int, Counter]]):
        rows, used, sequence = [], Counter(), 0
        for bins, inside in patterns:
            offset = 0
            for length, n in sorted(inside.items(), reverse=True):
                rows.append((length, used[length], n, sequence, offset))
                used[length] += bins * n
                offset += length * n
            sequence += bins
        self.table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        sequences, offsets = np.empty_like(ranks), np.empty_like(ranks)
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            own = self.table[slice(*np.searchsorted(self.table[:, 0], [length, length + 1]))]
            _, first, n, sequence, offset = own[np.searchsorted(own[:, 1], ranks[at], side="right") - 1].T
            sequences[at] = sequence + (ranks[at] - first) // n
            offsets[at] = offset + (ranks[at] - first) % n * length
        return sequences, offsets


def _encoded(tokenizer: str, capacity: int, with_ids: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from cardflow.llm.wordbpe import word_cache

        cache = word_cache(tokenizer)
        for batch in batches:
            doc_ids = batch.column(0)
            for block in blocks(batch.column(1)):
                data = block.data.tobytes()
                words = [w for a, b in zip(block.offsets, block.offsets[1:], strict=False) for w in data[a:b].split()]
                flat, lengths = cache.ids(words)
                bounds = np.concatenate([[0], np.cumsum(lengths)])[block.bounds]
                rows, pieces, starts, sizes, sums, ids = [], [], [], [], [], []
                for r in range(block.n_rows):
                    own = np.append(flat[bounds[r] : bounds[r + 1]], END_ID).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        part = own[start : start + capacity].tobytes()
                        rows.append(block.first_row + r)
                        pieces.append(piece)
                        starts.append(start)
                        sizes.append(len(part) // 4)
                        sums.append(zlib.crc32(part))
                        if with_ids:
                            ids.append(part)
                yield pa.record_batch(
                    [
                        doc_ids.take(pa.array(rows, pa.int64())),
                        pa.array(pieces, pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(sums, pa.int64()),
                        *([pa.array(ids, pa.binary())] if with_ids else []),
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])],
                )

    return encode


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed by column ``length``.

    Lengths are from 1 to ``capacity``.  ``pieces`` is read twice and has to give the same
    rows both times, so pass a stored table.  Which of equally long pieces gets which place
    is open.
    """
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)).alias("part")
    dealt = pieces.select("*", part)
    sizes = dealt.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")).collect()
    counts, before = Counter(), []
    for length, p, n in sorted(sizes):
        before.append((length * PARTS + p, counts[length]))
        counts[length] += n
    firsts = np.array(before, dtype=np.int64).reshape(-1, 2)
    slots = _Slots(pack_lengths(counts, capacity))
    shared = pieces.sparkSession.sparkContext.broadcast((firsts, slots))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, part: pa.Array, number: pa.Array) -> pa.Array:
        firsts, slots = shared.value
        lengths = length.to_numpy()
        own = np.searchsorted(firsts[:, 0], lengths * PARTS + part.to_numpy())
        found = slots.find(lengths, firsts[own, 1] + number.to_numpy() - 1)
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence_id", "offset"])

    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    return (
        dealt.withColumn("number", F.row_number().over(order).cast("long"))
        .withColumn("place", place("length", "part", "number"))
        .select(*pieces.columns, "place.*")
    )


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, with_ids: bool = True
) -> DataFrame:
    """Pieces of all documents and the place of each in sequences of ``capacity`` tokens.

    ``tokenizer`` is the file of a tokenizer with word ends (``word_bpe_49k.json`` in the folder
    ``$TOKENIZER_DIR`` unless given), which every executor can read.  A document is its ids and
    a closing 0; a null text is empty and has the 0 alone.  Only documents longer than a
    sequence are cut, every ``capacity`` ids.  Returns ``doc_id`` (as it is, nulls and
    repeats included), ``piece``, ``start``, ``length``, ``ids_crc32``, with ``with_ids`` also
    ``ids`` (little-endian unsigned 32-bit), then ``sequence_id`` and ``offset``.  Other
    columns of ``docs`` are not read.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    narrow = docs.select(F.col("doc_id").cast("long"), "text")
    return place_pieces(stored(narrow.mapInArrow(_encoded(path, capacity, with_ids), schema), "pieces"), capacity)


def documents_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all pieces of the ``documents`` table in training sequences."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), with_ids=False)
