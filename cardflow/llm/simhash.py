"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has a 1 in each of 64 places where more than half of its
shingles' hashes have one.  Two fingerprints link if they differ in at most
``distance`` places.

**Search.**  Cut the 64 places into ``distance + 2`` blocks: two fingerprints
that link agree in at least two whole blocks.  So for each pair of blocks,
fingerprints are dealt by the bits in these blocks, and only those dealt together
are compared.  There, a BK-tree (children keyed by their distance to the parent)
is searched along the edges that the radius allows.  A group beyond ``TREE_SIZE``
is cut into shards with a tree each, and each tree is sent the group's other
fingerprints, so that no task holds more than one tree of bounded size.  Trees
give as many links as it takes to connect what they find, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.components import connected_components
from cardflow.llm.storage import stored
from cardflow.llm.words import blocks

SHINGLE_WORDS = 3
DISTANCE = 3
SEED = 42
TREE_SIZE = 4096
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _majority(hashes: np.ndarray) -> int:
    """The places set in over half of the hashes, as a signed 64-bit number."""
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> list[int]:
    """Fingerprint of each text; without words (or for a null) it is zero."""
    out = []
    digest = xxhash.xxh64_intdigest
    for block in blocks(texts):
        data = block.data.tobytes().translate(_LOWER)
        for r in range(block.n_rows):
            words = data[block.offsets[r] : block.offsets[r + 1]].split()
            if len(words) > shingle_words:
                shifted = [words[i:] for i in range(shingle_words)]
                shingles = map(b" ".join, zip(*shifted, strict=False))
            else:
                shingles = [b" ".join(words)] if words else []
            hashes = np.array([digest(s, SEED) for s in shingles], dtype=np.uint64)
            out.append(_majority(hashes) if len(hashes) else 0)
    return out


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash fingerprint of a text column as a signed long."""

    @F.arrow_udf("long")
    def simhash(column: pa.Array) -> pa.Array:
        return pa.array(fingerprints(column, shingle_words), pa.int64())

    return simhash(text)


class BkTree:
    """Fingerprints of a group, found again by Hamming distance."""

    def __init__(self) -> None:
        self.points: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, point: int) -> None:
        new, at = len(self.points), 0
        self.points.append(point)
        self.children.append({})
        while at != new:
            at = self.children[at].setdefault((self.points[at] ^ point).bit_count(), new)

    def within(self, point: int, radius: int) -> Iterator[int]:
        """Indexes of the points at most ``radius`` away."""
        ahead = [0] if self.points else []
        while ahead:
            at = ahead.pop()
            apart = (self.points[at] ^ point).bit_count()
            if apart <= radius:
                yield at
            for edge, child in self.children[at].items():
                if apart - radius <= edge <= apart + radius:
                    ahead.append(child)


class _Clusters:
    """Which points of a tree are already connected."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def top(self, x: int) -> int:
        while (up := self.parent.setdefault(x, x)) != x:
            self.parent[x] = x = self.parent[up]
        return x

    def join(self, x: int, y: int) -> bool:
        """Connect two points; false if they already were."""
        x, y = self.top(x), self.top(y)
        self.parent[x] = y
        return x != y


def _tree_links(distance: int):
    """Links within each group of rows ``(band, bits, shard, guest, print)``, which come
    sorted, the tree's own fingerprints before its guests."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, tree, clusters = None, BkTree(), _Clusters()
        for batch in batches:
            a, b = [], []
            for *key, guest, signed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != group:
                    group, tree, clusters = key, BkTree(), _Clusters()
                point = signed & 0xFFFFFFFFFFFFFFFF
                near = point
                for hit in tree.within(point, distance):
                    other = tree.points[hit]
                    # A guest is not remembered: what it connects is, through its first hit.
                    first, near = guest and near == point, other if guest and near == point else near
                    if first or clusters.join(near, other):
                        a.append(signed)
                        b.append(other - (1 << 64) if other >> 63 else other)
                if not guest:
                    tree.add(point)
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return links


def _masks(distance: int) -> list[int]:
    """A bit mask (signed) for each pair of the ``distance + 2`` blocks."""
    edges = [round(64 * i / (distance + 2)) for i in range(distance + 3)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    return [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(parts, 2)]


def fingerprint_links(prints: DataFrame, distance: int = DISTANCE, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints (column ``print``) which
    differ in at most ``distance`` places, directly or through others."""
    bands = F.array(
        *(
            F.struct(F.lit(i).alias("band"), F.col("print").bitwiseAND(F.lit(m)).alias("bits"))
            for i, m in enumerate(_masks(distance))
        )
    )
    dealt = prints.select("print", F.inline(bands))
    sizes = (
        dealt.groupBy("band", "bits")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .withColumn("shards", F.ceil(F.col("n") / tree_size).cast("int"))
    )
    own = F.pmod(F.xxhash64("print"), F.col("shards"))
    rows = (
        dealt.join(sizes, ["band", "bits"])
        .withColumn("own", own)
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("own").cast("int"))))
        .select("band", "bits", "shard", (F.col("shard") < F.col("own")).alias("guest"), "print")
    )
    grouped = rows.repartition("band", "bits", "shard").sortWithinPartitions(
        "band", "bits", "shard", "guest"
    )
    return grouped.mapInArrow(_tree_links(distance), "a long, b long")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` that a document reaches over links
    between fingerprints, itself included.  Texts that are null, empty or blank all
    have fingerprint zero and so belong together.  A row whose ``doc_id`` is null links
    with nothing and has a null ``component_id``.  Repeated rows give repeated results.
    Other columns of ``docs`` are not read.
    """
    marked = stored(
        docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")), "fingerprints"
    )
    prints = marked.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("least_id"))
    nodes = stored(prints, "distinct-fingerprints")
    components = connected_components(fingerprint_links(nodes, distance, tree_size))
    placed = nodes.join(components, F.col("print") == F.col("node"), "left").select(
        "print", "least_id", F.coalesce("component", "print").alias("component")
    )
    lows = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = stored(placed.join(lows, "component").select("print", "component_id"), "components")
    return marked.join(named, "print", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id.

    Of rows that repeat this id, one stays.  Rows without an id all stay.
    """
    groups = near_duplicates(docs, shingle_words, distance)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_first")).distinct()
    named = docs.join(first, docs["doc_id"] == first["_first"], "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where(docs["doc_id"].isNull()))


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table in ``folder``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
