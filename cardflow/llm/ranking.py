"""Find the documents that match each of a set of texts best, with an exact dual-tree search.

A document's score for an item is a sum over the terms that both have: the term's weight,
which is higher the fewer documents hold it, times its share in the document, which grows
with its occurrences and shrinks with the document's length.

Items and documents are each put in a hierarchy.  A node holds, for every term, the greatest
weight of the items (or the greatest share of the documents) below it.  The product of two
nodes is thus at least the score of any item and document below them.  Where it is less than the
weakest k-th best score found so far for these items, all of their pairs are left out at once.

Items come in blocks of a bounded number of terms, which every executor holds; documents
are read part by part and reduced to the terms that the block's items have.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.llm.storage import stored
from cardflow.llm.words import Block, blocks, text_buffers

#: Terms of the items that are searched for together, repeats in several items included.
BLOCK_TERMS = 1 << 17
#: Documents or items below a node, by level.
FANOUT = 16
#: Terms times documents that a task compares at a time.
CELLS = 1 << 23
#: Parts of an item's candidates that are ranked side by side first.
PARTS = 64
#: Products of weights and shares stay below 2**36, so sums of this many are exact in doubles.
EXACT_TERMS = 1 << 17

_TERM_BYTE = np.full(256, 0x20, dtype=np.uint8)
for _low, _high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _TERM_BYTE[_low : _high + 1] = np.arange(_low, _high + 1)


def term_blocks(column: pa.Array) -> Iterator[Block]:
    """Terms of many texts: runs of letters A to Z (made small), digits and characters beyond ASCII."""
    data, offsets = text_buffers(column)
    if len(column):
        buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(_TERM_BYTE[data])]
        yield from blocks(pa.Array.from_buffers(pa.large_binary(), len(column), buffers), lower=True)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in term_blocks(batch.column(1)):
            items = batch.column(0).take(pa.array(block.first_row + block.rows))
            yield pa.record_batch([items, pa.array(block.hashes.view(np.int64))], ["item_id", "term"])


def _matches(vocabulary: np.ndarray):
    """Reduce documents to their length and how often they hold each term of ``vocabulary``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in term_blocks(batch.column(1)):
                place = np.minimum(np.searchsorted(vocabulary, block.hashes), len(vocabulary) - 1)
                hit = vocabulary[place] == block.hashes
                pairs, times = np.unique(block.rows[hit] * len(vocabulary) + place[hit], return_counts=True)
                rows, terms = np.divmod(pairs, len(vocabulary))
                bounds = pa.array(np.searchsorted(rows, np.arange(block.n_rows + 1)), pa.int32())
                yield pa.record_batch(
                    [
                        batch.column(0).slice(block.first_row, block.n_rows),
                        pa.array(np.diff(block.bounds), pa.int64()),
                        pa.ListArray.from_arrays(bounds, pa.array(terms, pa.int32())),
                        pa.ListArray.from_arrays(bounds, pa.array(times, pa.int64())),
                    ],
                    ["doc_id", "n", "terms", "times"],
                )

    return find


def scores(weights: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Sums of ``weights`` times each column of ``shares``, exact in 64-bit integers."""
    total = np.zeros(shares.shape[1], dtype=np.int64)
    for at in range(0, len(weights), EXACT_TERMS):
        part = slice(at, at + EXACT_TERMS)
        total += (weights[part].astype(np.float64) @ shares[part].astype(np.float64)).astype(np.int64)
    return total


#: The same ranking for ``documents`` and ``benchmark``, worked out pair by pair.
RANKED_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word FROM documents
), tf AS (
    SELECT doc_id, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term, count(*) AS tf
    FROM words GROUP BY ALL
), long AS (
    SELECT doc_id, sum(tf)::BIGINT AS n FROM tf GROUP BY doc_id
), totals AS (
    SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM long
), weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM tf, totals GROUP BY term, docs
), wanted AS (
    SELECT DISTINCT item_id, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM (
        SELECT item_id, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word
        FROM benchmark
    )
), scored AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // terms))))::BIGINT AS score
    FROM wanted JOIN tf USING (term) JOIN weights USING (term) JOIN long USING (doc_id), totals GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 50
"""


@dataclass
class ItemNode:
    """An item, or several: the terms below the node and the greatest weight of each."""

    terms: np.ndarray
    weights: np.ndarray
    items: np.ndarray
    children: list[ItemNode]

    @classmethod
    def above(cls, children: list[ItemNode]) -> ItemNode:
        terms, place = np.unique(np.concatenate([c.terms for c in children]), return_inverse=True)
        weights = np.zeros(len(terms), dtype=np.int64)
        np.maximum.at(weights, place, np.concatenate([c.weights for c in children]))
        return cls(terms, weights, np.concatenate([c.items for c in children]), children)


def item_tree(items: list[tuple[np.ndarray, np.ndarray]]) -> ItemNode:
    """The hierarchy over items ``(terms, weights)``, those with the same heaviest term side by side."""
    nodes = [ItemNode(terms, weights, np.array([i]), []) for i, (terms, weights) in enumerate(items)]
    nodes.sort(key=lambda node: node.terms[node.weights.argmax()])
    while len(nodes) > 1:
        nodes = [ItemNode.above(nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
    return nodes[0]


class DocumentTree:
    """A hierarchy over documents: ``levels[0][term, document]`` are shares, higher ones their maxima."""

    def __init__(self, shares: np.ndarray):
        self.levels = [shares]
        while self.levels[-1].shape[1] > FANOUT:
            last = self.levels[-1]
            self.levels.append(np.maximum.reduceat(last, np.arange(0, last.shape[1], FANOUT), axis=1))

    def children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """The nodes one level below ``nodes``."""
        below = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        return below[below < self.levels[level - 1].shape[1]]


class BestDocuments:
    """The best ``k`` documents of every item among those seen so far."""

    def __init__(self, tree: ItemNode, k: int):
        self.tree, self.k = tree, k
        self.ids = [np.zeros(0, dtype=np.int64)] * len(tree.items)
        self.found = [np.zeros(0, dtype=np.int64)] * len(tree.items)
        #: What a document has to reach: the k-th best score, and more than 0 anyway.
        self.least = np.ones(len(tree.items), dtype=np.int64)

    def add(self, ids: np.ndarray, documents: DocumentTree) -> None:
        top = len(documents.levels) - 1
        self._search(self.tree, documents, top, np.arange(documents.levels[top].shape[1]), ids)

    def _search(self, node: ItemNode, documents: DocumentTree, level: int, own: np.ndarray, ids: np.ndarray) -> None:
        """Compare the items below ``node`` with the documents below the nodes ``own`` of ``level``."""
        bounds = scores(node.weights, documents.levels[level][np.ix_(node.terms, own)])
        near = bounds >= self.least[node.items].min()
        own, bounds = own[near], bounds[near]
        if not len(own):
            return
        if not level and not node.children:
            self._keep(int(node.items[0]), ids[own], bounds)
            return
        below = documents.children(level, own) if level else own
        for child in node.children or [node]:
            self._search(child, documents, max(level - 1, 0), below, ids)

    def _keep(self, item: int, ids: np.ndarray, found: np.ndarray) -> None:
        ids, found = np.concatenate([self.ids[item], ids]), np.concatenate([self.found[item], found])
        best = np.lexsort((ids, -found))[: self.k]
        self.ids[item], self.found[item] = ids[best], found[best]
        if len(best) == self.k:
            self.least[item] = found[best[-1]]


@dataclass
class Search:
    """All that a task needs to compare documents with a block of items."""

    items: list[tuple[np.ndarray, np.ndarray]]
    n_terms: int
    n_documents: int
    all_terms: int
    k: int

    @cached_property
    def tree(self) -> ItemNode:
        return item_tree(self.items)

    def shares(self, n: np.ndarray, terms: pa.ListArray, times: pa.ListArray) -> np.ndarray:
        """Each term's share (row) in each document (column)."""
        rows = np.repeat(np.arange(len(n)), terms.value_lengths().to_numpy())
        long = 100 - 50 + 50 * n * self.n_documents // self.all_terms
        often = times.flatten().to_numpy()
        out = np.zeros((self.n_terms, len(n)), dtype=np.float32)  # at most 1,000,000: exact
        out[terms.flatten().to_numpy(), rows] = 1_000_000_000 * often // (1000 * often + 20 * long[rows])
        return out


def _best(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: Search = shared.value
        best = BestDocuments(own.tree, own.k)
        size = max(FANOUT, CELLS // own.n_terms)
        for batch in batches:
            for at in range(0, len(batch), size):
                ids, n, terms, times = batch.slice(at, size).columns
                best.add(ids.to_numpy(), DocumentTree(own.shares(n.to_numpy(), terms, times)))
        items = np.repeat(np.arange(len(best.ids)), [len(x) for x in best.ids])
        columns = [items, np.concatenate(best.ids), np.concatenate(best.found)]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    return search


def _search_block(docs: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """The best documents of one block of items; ``terms`` are its ``item_id`` and ``term`` pairs."""
    spark = docs.sparkSession
    rows = terms.toArrow()
    vocabulary, place = np.unique(rows["term"].to_numpy().view(np.uint64), return_inverse=True)
    names = rows["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    found = stored(
        docs.mapInArrow(_matches(vocabulary), "doc_id long, n long, terms array<int>, times array<long>"), "term-matches"
    ).where("n > 0")
    n_documents, all_terms = found.agg(F.count(F.lit(1)), F.sum("n")).first()
    held = np.zeros(len(vocabulary), dtype=np.int64)
    for term, count in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in held.tolist()])
    numbers = names.indices.to_numpy()
    order = np.lexsort((place, numbers))
    cuts = np.flatnonzero(np.diff(numbers[order])) + 1
    items = [(own, weights[own]) for own in np.split(place[order], cuts)]
    shared = spark.sparkContext.broadcast(Search(items, len(vocabulary), n_documents, all_terms or 1, k))
    candidates = found.where("doc_id is not null and size(terms) > 0").mapInArrow(
        _best(shared), "item long, doc_id long, score long"
    )
    table = pa.table({"item": pa.array(range(len(items)), pa.int64()), "item_id": names.dictionary})
    return candidates.join(F.broadcast(spark.createDataFrame(table)), "item").select("item_id", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``k`` documents of ``docs`` that score highest for each of ``items``, best first.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; documents that share no
    term of weight with an item aren't listed, and equal scores rank by ``doc_id``.  Texts
    with one ``item_id`` (null is one, too) make one item.  Null and empty texts have no
    terms.  Documents without ``doc_id`` count in the statistics but can't be named in a
    result; repeated ids are ranked row by row.  Terms are told apart by 64-bit hashes.  Other
    columns are not read.

    Every ``block_terms`` terms of the items take one more pass over the documents.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    wanted = items.select(F.col("item_id").cast("long"), "text").mapInArrow(_item_terms, "item_id long, term long")
    wanted = stored(wanted.distinct(), "item-terms")
    n_blocks = max(1, math.ceil(wanted.count() / block_terms))
    blocks_of = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))
    parts = [
        _search_block(texts, block, k)
        for block in (wanted.where(blocks_of == i) for i in range(n_blocks))
        if not block.isEmpty()
    ]
    if not parts:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    best_first = [F.desc("score"), F.asc("doc_id")]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    for key in (["item_id", part], ["item_id"]):
        rank = F.row_number().over(Window.partitionBy(*key).orderBy(*best_first))
        found = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")


def benchmark_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents of the ``documents`` table for each text of the ``benchmark`` table."""
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return rank_documents(docs, items)
