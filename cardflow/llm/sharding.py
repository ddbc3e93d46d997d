"""Place documents in shards by weighted draws down a tree of regions, racks and shards.

At every level each child draws a number from the document's id and its own name, scaled
by the weight of all shards below it, and the best draw wins.  Draws don't depend on the
other children, so a change of weight moves documents only from or to the subtree that
changed.  A shard added as a region of its own takes documents only into itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A tree: names to subtrees, or at the lowest level shard numbers to weights.
Tree = Mapping[str | int, "Tree | float"]
#: Parts in which the documents of one shard are numbered side by side.
PARTS = 64


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """Shards of weight 1, numbered from 0 through all racks and regions."""
    number = iter(range(prod((regions, racks, shards))))
    return {f"region-{r}": {f"rack-{k}": {next(number): 1.0 for _ in range(shards)} for k in range(racks)} for r in range(regions)}


def with_new_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` and one more shard, in a rack and region of its own."""
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _weight(node: Tree | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, Mapping) else node


def _best_child(key: Column, children: Column) -> Column:
    """The path of the child with the best draw; ``children`` is an array of paths and weights."""

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, child["path"]), 11)
        return F.struct((-F.log((bits + 0.5) / 2.0**53) / child["weight"]).alias("draw"), child["path"].alias("path"))

    return F.array_min(F.transform(children, draw))["path"]


def _levels(tree: Tree) -> Iterator[Column]:
    """For each level of the tree, a map from each node's path to its children."""
    level: dict[str, Tree] = {"": tree}
    while level:
        nodes, below = [], {}
        for path, children in level.items():
            own = {f"{path}/{name}": child for name, child in children.items() if _weight(child) > 0}
            weights = [F.struct(F.lit(p).alias("path"), F.lit(float(_weight(c))).alias("weight")) for p, c in own.items()]
            nodes += [F.lit(path), F.array(*weights)]
            below |= {p: c for p, c in own.items() if isinstance(c, Mapping)}
        yield F.create_map(*nodes)
        level = below


def place(docs: DataFrame, tree: Tree, name: str = "shard", key: str = "doc_id") -> DataFrame:
    """``docs`` with the number of each row's shard in column ``name``.

    All shards lie equally deep.  The key and the tree alone decide; rows with a null key share one place.
    """
    docs = docs.withColumn(name, F.lit(""))
    for nodes in _levels(tree):
        docs = docs.withColumn(name, _best_child(F.col(key), nodes[F.col(name)]))
    return docs.withColumn(name, F.substring_index(name, "/", -1).cast("int"))


def number_slots(docs: DataFrame, name: str = "shard", slot: str = "slot") -> DataFrame:
    """``docs`` with each row's place in its shard, from 0 and without gaps.

    A shard is numbered in parts, each beginning where the parts before it end.  The table of
    these beginnings has ``PARTS`` rows per shard.
    """
    columns = docs.columns
    dealt = docs.withColumn("_order", F.xxhash64(*columns)).withColumn("_part", F.pmod("_order", F.lit(PARTS)))
    before = Window.partitionBy(name).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(name, "_part").agg(F.count(F.lit(1)).alias("_n"))
    begins = sizes.select(name, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_begin"))
    own = F.row_number().over(Window.partitionBy(name, "_part").orderBy("_order"))
    return (
        dealt.withColumn("_own", own)
        .join(F.broadcast(begins), [name, "_part"])
        .select(*columns, (F.col("_begin") + F.col("_own") - 1).alias(slot))
    )


def write_shards(docs: DataFrame, tree: Tree, path: str, key: str = "doc_id") -> None:
    """Write ``docs`` to ``path``, a folder ``shard=N`` for each shard."""
    placed = place(docs, tree, key=key)
    spread = F.pmod(F.xxhash64(*docs.columns), F.lit(PARTS))
    placed.repartition("shard", spread).write.partitionBy("shard").parquet(path)


def documents_sharded(spark: SparkSession, folder: str) -> DataFrame:
    """Where each row of ``documents`` goes among 16 shards, and among 17."""
    tree = even_tree(4, 2, 2)
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = place(place(docs, tree), with_new_shard(tree, 16), "grown_shard")
    return number_slots(placed).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )
