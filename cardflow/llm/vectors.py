"""Near-duplicate vectors, found by counting collisions on one-dimensional projections.

Two vectors that point almost the same way lie close together on any line.  So vectors are
projected on many random lines and sorted along each; around every vector, a window on the
line holds those it collides with.  Pairs that collide on enough lines are compared in
double precision.  How many are enough follows from the similarity asked for and the share
of true pairs that may be missed.

A window on one line holds a fixed share of all vectors, so comparing everything this way
would take quadratic time.  Vectors are therefore dealt to groups first, by the side of several
more lines' midpoints on which they lie, and that several times over, so that pairs at the
similarity asked for share a group at least once with the recall asked for.  Groups
stay small as the table grows; large ones are cut into parts that meet each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.components import connected_components
from cardflow.llm.storage import stored

SIMILARITY, RECALL = 0.95, 0.99
#: Lines on which collisions are counted, and vectors that a group holds on average and at most.
LINES, GROUP, LARGEST = 24, 32, 2048


def dealing(n: int, similarity: float, recall: float) -> tuple[int, int]:
    """Lines per dealing, and dealings, for ``n`` vectors.

    A pair at an angle a lies on the same side of a random midpoint with chance 1 - a / pi.
    """
    bits = min(60, max(1, math.ceil(math.log2(max(n, 1) / GROUP + 1))))
    together = (1 - math.acos(similarity) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - together)))


def collision_rule(similarity: float, missed: float = 0.001) -> tuple[float, int]:
    """Half the width of a window, and the least number of collisions of a candidate.

    On a line, a pair at ``similarity`` is apart by a normal variable whose deviation is their
    distance.  Windows reach two deviations to each side; of such pairs, at most ``missed``
    collide on fewer lines than the number returned.
    """
    hit, below, least = math.erf(math.sqrt(2)), 0.0, 0
    while least < LINES:
        below += math.comb(LINES, least) * hit**least * (1 - hit) ** (LINES - least)
        if below > missed:
            break
        least += 1
    return 2 * math.sqrt(2 - 2 * similarity), least


def _lines(size: int, number: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, size]).normal(size=(size, number))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def collisions(queries: np.ndarray, points: np.ndarray, reach: float) -> np.ndarray:
    """On how many lines each point (column) lies in the window around each query (row)."""
    counts = np.zeros((len(queries), len(points)), dtype=np.int16)
    each = np.arange(len(queries))
    for query, point in zip(queries.T, points.T, strict=True):
        order = np.argsort(point)
        edges = np.zeros((len(queries), len(points) + 1), dtype=np.int8)
        edges[each, np.searchsorted(point[order], query - reach, side="left")] += 1
        edges[each, np.searchsorted(point[order], query + reach, side="right")] -= 1
        counts[:, order] += np.cumsum(edges[:, :-1], axis=1, dtype=np.int8)
    return counts


def _connected(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` points, the least one that it reaches over the pairs."""
    low, before = np.arange(n), None
    while before is None or (low != before).any():
        before = low.copy()
        np.minimum.at(low, a, before[b])
        np.minimum.at(low, b, before[a])
        low = low[low]
    return low


class _Part:
    """Vectors of one group that later ones of the same group meet."""

    def __init__(self) -> None:
        self.rows: list[np.ndarray] | None = None

    def add(self, columns: list[np.ndarray]) -> None:
        self.rows = columns if self.rows is None else [np.concatenate(x) for x in zip(self.rows, columns, strict=True)]


def _links(similarity: float):
    """Links within each group, from rows sorted by group, guests last."""
    reach, least = collision_rule(similarity)

    def meet(dealing: int, new: list[np.ndarray], old: list[np.ndarray], same: bool) -> tuple[np.ndarray, ...]:
        """``(node, links, low)`` of all vectors that found a partner."""
        (nodes, copies, sides, unit, lines), (other_nodes, other_copies, other_sides, other_unit, other_lines) = new, old
        a, b = np.nonzero(collisions(lines, other_lines, reach) >= least)
        if same:
            a, b = a[a < b], b[a < b]
        alike = np.einsum("ij,ij->i", unit[a], other_unit[b]) >= similarity
        a, b = a[alike], b[alike]
        # A pair that shares several groups counts in the first.
        first = ~(sides[a, :dealing] == other_sides[b, :dealing]).any(axis=1)
        a, b = a[first], b[first]
        every = np.concatenate([nodes, other_nodes])
        place = b if same else b + len(nodes)
        links = np.zeros(len(every), dtype=np.int64)
        np.add.at(links, a, other_copies[b])
        np.add.at(links, place, copies[a])
        found = np.flatnonzero(links)
        return every[found], links[found], every[_connected(a, place, len(every))][found]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, part = None, _Part()
        for batch in batches:
            keys = [c.to_numpy(zero_copy_only=False) for c in batch.columns[:5]]
            cut = np.ones(len(batch), dtype=bool)
            cut[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
            cut[::1024] = True
            begins = np.flatnonzero(cut)
            for at, to in zip(begins, np.append(begins[1:], len(batch)), strict=True):
                *own, guest = (k[at] for k in keys)
                if own != group:
                    group, part = own, _Part()
                here = batch.slice(at, to - at)
                unit = _unit(here.column(8).flatten().to_numpy().reshape(to - at, -1))
                sides = here.column(7).flatten().to_numpy().reshape(to - at, -1)
                lines = unit @ _lines(unit.shape[1], LINES, 1)
                new = [here.column(5).to_numpy(), here.column(6).to_numpy(), sides, unit, lines]
                found = [meet(own[1], new, part.rows, False)] if part.rows else []
                if not guest:
                    found += [meet(own[1], new, new, True)] if to - at > 1 else []
                    part.add(new)
                for columns in found:
                    yield pa.record_batch([pa.array(c) for c in columns], ["node", "links", "low"])

    return find


def _sides(bits: int, dealings: int):
    @F.arrow_udf("array<long>")
    def sides(vectors: pa.Array) -> pa.Array:
        """For each dealing, the sides of its lines on which a vector lies, as bits."""
        sizes = np.diff(vectors.offsets.to_numpy())
        flat, out = vectors.flatten().to_numpy(), np.zeros((len(vectors), dealings), dtype=np.int64)
        begins = np.cumsum(sizes) - sizes
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            unit = _unit(flat[begins[at][:, None] + np.arange(size)])
            above = unit @ _lines(int(size), bits * dealings, 0) > 0
            out[at] = above.reshape(len(at), dealings, bits) @ (1 << np.arange(bits))
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * dealings
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(out.ravel()))

    return sides


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Rows of column ``embedding`` link if their cosine is at least ``similarity``; at exactly this
    similarity, a share ``recall`` of all pairs is found, and more the closer they are.  None
    below it links.  ``component_id`` is the smallest ``vec_id`` that a row reaches over links,
    and ``kept`` tells whether it is the row's own.  Vectors that are null, zero, or hold nulls
    or non-finite numbers link with nothing, nor do vectors of different lengths.  Equal
    vectors are compared once.  A row without a ``vec_id`` links with nothing and is kept.
    Other columns are not read.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = stored(
        rows.where(usable)
        .groupBy("vector")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    bits, dealings = dealing(distinct.count(), similarity, recall)
    dealt = distinct.select("node", "copies", "vector", _sides(bits, dealings)("vector").alias("sides"))
    dealt = dealt.select("*", F.size("vector").alias("size"), F.posexplode("sides").alias("dealing", "side"))
    group = ["size", "dealing", "side"]
    parts = dealt.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / LARGEST).cast("int").alias("parts"))
    found = stored(
        dealt.join(parts, group)
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("own"))))
        .withColumn("guest", F.col("part") < F.col("own"))
        .select(*group, "part", "guest", "node", "copies", "sides", "vector")
        .repartition(*group, "part")
        .sortWithinPartitions(*group, "part", "guest")
        .mapInArrow(_links(similarity), "node long, links long, low long"),
        "vector-links",
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("low").alias("b")))
    placed = (
        distinct.join(links, "node", "left")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = placed.join(least, "component").select(
        "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    own = F.when(usable, F.col("vector"))
    result = rows.select("vec_id", own.alias("own")).join(named, F.col("own") == F.col("vector"), "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def embeddings_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of the ``embeddings`` table at a cosine of 0.95."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
