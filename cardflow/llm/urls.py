"""Allow or block web addresses by lists of hosts and paths, kept as a sorted digest array.

A rule is a host and the beginning of a path.  It fits the host itself and all hosts below
it.  The list is turned into one file: the sorted 64-bit hashes of all rules, and their full
text.  Every executor gets a copy and maps it into memory, so all its tasks share the pages
and only those in use are loaded.  An address is cut into the hosts above it and the
beginnings of its path that have the length of some rule's; their hashes are looked up by
binary search, all at once, and a hit counts only if the rule's full text is the same.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.session import new_work_dir

ALLOW, BLOCK = "allow", "block"
#: Verdicts by host and path; the longest rule that fits wins.
RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}


def digest_array(rules: Iterable[tuple[str, str]]) -> bytes:
    """The file for rules ``(host and path, verdict)``.

    Five parts, each little-endian: the number of rules and of path lengths; the path
    lengths that occur; the sorted hashes; the end of each rule's text; the texts, each with
    a leading ``+`` (allow) or ``-`` (block).
    """
    rules = dict(rules)
    hashes = np.array([xxhash.xxh64_intdigest(r.encode()) for r in rules], dtype="<u8")
    order = np.argsort(hashes, kind="stable")
    texts = [("+" if verdict == ALLOW else "-") + rule for rule, verdict in rules.items()]
    texts = [texts[i].encode() for i in order]
    lengths = np.array(sorted({len(r) - r.index("/") for r in rules}), dtype="<u8")
    ends = np.cumsum([len(t) for t in texts], dtype="<u8")
    head = np.array([len(rules), len(lengths)], dtype="<u8")
    return b"".join(x.tobytes() for x in (head, lengths, hashes[order], ends)) + b"".join(texts)


class DigestArray:
    """Rules looked up in a mapped file."""

    def __init__(self, path: str):
        data = np.memmap(path, dtype=np.uint8, mode="r")
        n, n_lengths = data[:16].view("<u8").tolist()
        numbers = data[16 : 16 + 8 * (n_lengths + 2 * n)].view("<u8")
        self.lengths = numbers[:n_lengths].tolist()
        self.hashes, self.ends = numbers[n_lengths : n_lengths + n], numbers[n_lengths + n :]
        self.texts = data[16 + 8 * (n_lengths + 2 * n) :]

    def _text(self, i: int) -> str:
        return self.texts[self.ends[i - 1] if i else 0 : self.ends[i]].tobytes().decode()

    def candidates(self, host: str, path: str) -> list[str]:
        """Every rule that would fit, the longest first."""
        hosts = [host]
        while "." in hosts[-1]:
            hosts.append(hosts[-1].partition(".")[2])
        found = [h + path[:n] for h in hosts for n in self.lengths if n <= len(path)]
        return sorted(found, key=len, reverse=True)

    def find(self, addresses: list[tuple[str, str]]) -> list[str | None]:
        """The longest rule that fits each host and path, with its sign."""
        wanted = [self.candidates(*a) for a in addresses]
        keys = np.array([xxhash.xxh64_intdigest(c.encode()) for own in wanted for c in own], dtype=np.uint64)
        first = np.searchsorted(self.hashes, keys)
        hit = first < np.searchsorted(self.hashes, keys, side="right")
        out, at = [], 0
        for own in wanted:
            best = None
            for i in np.flatnonzero(hit[at : at + len(own)]):
                place = int(first[at + i])
                while best is None and place < len(self.hashes) and self.hashes[place] == keys[at + i]:
                    text = self._text(place)
                    best = text if text[1:] == own[i] else None
                    place += 1
                if best:
                    break
            out.append(best)
            at += len(own)
        return out


@lru_cache(maxsize=4)
def _mapped(name: str) -> DigestArray:
    return DigestArray(SparkFiles.get(name))


def share_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Send the rules' file to every executor and return its name there.

    It is written below ``spark.checkpoint.dir`` through Hadoop's file system, from where Spark
    hands it to each executor, also to one that joins later.
    """
    name = f"url-rules-{uuid.uuid4().hex}.bin"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{new_work_dir(spark, 'url-rules')}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    try:
        out.write(bytearray(digest_array(rules)))
    finally:
        out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (small letters A to Z) and path of an address; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], otherwise: str = ALLOW) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null: none fits) and ``verdict`` of column ``url``.

    The longest rule that fits decides, else ``otherwise``.  A null address and one without
    ``://`` have an empty host and path, which no rule fits.  Input columns of these names are
    replaced.  The list has to fit the driver's memory: about 50 bytes a rule.
    """
    name = share_rules(pages.sparkSession, rules)

    @F.arrow_udf("string")
    def find(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(_mapped(name).find(list(zip(hosts.to_pylist(), paths.to_pylist(), strict=True))), pa.string())

    host, path = address_parts(F.col("url"))
    found = pages.withColumns({"host": host, "path": path}).withColumn("rule", find.asNondeterministic()("host", "path"))
    verdict = F.when(F.col("rule").startswith("+"), ALLOW).when(F.col("rule").startswith("-"), BLOCK).otherwise(otherwise)
    return found.withColumn("verdict", verdict).withColumn("rule", F.expr("substring(rule, 2)"))


def pages_judged(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the addresses of the ``pages`` table."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return filter_urls(pages, RULES.items()).select("page_id", "host", "path", "rule", "verdict")
