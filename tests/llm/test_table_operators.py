"""Sharding, address filters, the archive and vectors on small rows.  All content is made up."""

from __future__ import annotations

import base64
import hashlib
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardflow.llm import components, sharding, urls, vectors, warc


def test_new_shard_takes_rows_only_into_itself(spark):
    ids = [(i, "x") for i in range(3000)] + [(None, "x"), (7, "y"), (7, "y")]
    docs = spark.createDataFrame(ids, "doc_id long, path string")
    tree = sharding.even_tree(2, 2, 4)
    placed = sharding.place(sharding.place(docs, tree), sharding.with_new_shard(tree, 16), "grown")
    rows = sharding.number_slots(placed).collect()
    assert len(rows) == len(ids) and all(r.grown in (r.shard, 16) for r in rows)
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(16)) and max(sizes.values()) < 1.4 * min(sizes.values())
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert sharding.number_slots(sharding.place(docs.limit(0), tree)).count() == 0


def test_weight_change_moves_rows_only_from_or_to_its_subtree(spark):
    docs = spark.range(2000).withColumnRenamed("id", "doc_id")
    before = {"a": {"r": {0: 1.0, 1: 1.0}, "s": {2: 1.0}}, "b": {"t": {3: 1.0, 4: 1.0}}}
    after = {"a": before["a"], "b": {"t": {3: 1.0, 4: 3.0}}}
    moved = sharding.place(sharding.place(docs, before), after, "then").where("shard <> then").collect()
    assert moved and all(r.then in (3, 4) for r in moved)


def test_written_shards_hold_all_rows(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    path = f"{tempfile.mkdtemp(prefix='cardflow-shards-')}/out"
    sharding.write_shards(docs, sharding.even_tree(1, 1, 3), path)
    assert Counter(r.doc_id for r in spark.read.parquet(path).collect()) == Counter(range(50))


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("http://EX.org", "ex.org", "", None, "allow"),
        ("http://a.Example.org/en/12?x", "a.example.org", "/en/12", "example.org/en/1", "block"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("x://y.com/de/a://z#f", "y.com", "/de/a://z", "com/de/", "block"),
        ("http://com/fr/\nq", "com", "/fr/\nq", "com/fr/", "allow"),
        ("www.example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_longest_rule_decides(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(url, "clash")], "url string, rule string")
    row = urls.filter_urls(pages, urls.RULES.items()).first()
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


def test_equal_hashes_are_told_apart_by_the_text(tmp_path):
    file = tmp_path / "rules"
    file.write_bytes(urls.digest_array([("a.com/", "block"), ("b.com/", "allow")]))
    rules = urls.DigestArray(str(file))
    rules.hashes = np.repeat(rules.hashes[:1], 2)  # as if both rules had the same hash
    assert rules._text(0)[1:] != rules._text(1)[1:]
    found = [rules.find([(host, "/")])[0] for host in ("a.com", "b.com")]
    assert {f for f in found if f} <= {"-a.com/", "+b.com/"} and any(found)


def test_archive_gives_back_whole_records(spark):
    pages = [(1, "http://a/\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b", None), (4, "http://b", "")]
    pages += [(5, "u", "last"), (5, "u", "last"), (None, "v", "last"), (None, "w", "alone")]
    path = f"{tempfile.mkdtemp(prefix='cardflow-warc-')}/archive"
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = warc.read_archive(spark, path).collect()
    latest = {}
    for page_id, _, html in pages:
        latest[html or ""] = max(latest.get(html or "", -1), -1 if page_id is None else page_id)
    expected = Counter()
    for page_id, _, html in pages:
        data, owner = (html or "").encode(), latest[html or ""]
        revisit = owner != (-1 if page_id is None else page_id)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected[(page_id, "revisit" if revisit else "response", owner if revisit else None, len(data), digest, data)] += 1
    found = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, bytes(r.payload)) for r in rows]
    assert Counter(found) == expected
    for r in rows:
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block = rest[: int(fields["Content-Length"])]
        assert rest[len(block) :] == b"\r\n\r\n" and "X" not in fields
        assert block.partition(b"\r\n\r\n")[2] == (b"" if r.record_type == "revisit" else bytes(r.payload))
    assert spark.read.parquet(f"{path}/payloads").count() == len(latest)


def _brute(rows) -> dict[int, tuple[int, int]]:
    ids = np.array([i for i, _ in rows])
    unit = np.array([v for _, v in rows])
    unit /= np.abs(unit).max(axis=1, keepdims=True)  # squares of huge and tiny numbers don't fit
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    low, before = ids.copy(), None
    while before is None or (low != before).any():
        before, low = low, np.array([low[n].min() for n in near])
    return {int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, near.sum(axis=1), low, strict=True)}


def test_vectors_link_as_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LARGEST", 40)  # so that groups are cut into parts
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 32))
    good = [c + rng.normal(size=32) * 0.12 for c in centres for _ in range(rng.integers(1, 12))]
    good += [good[0]] * 5 + [good[1] * 1e200, centres[0] * 1e-200]
    good += [centres[1] + rng.normal(size=32) * 0.01 for _ in range(150)]
    good = [(i, v.tolist()) for i, v in enumerate(good)]
    odd = [None, [], [0.0] * 32, [1.0, None], [float("nan")] * 32, [float("inf"), 1.0], [1.0, 2.0]]
    table = [(i, v, "x") for i, v in [*good, *((9000 + i, v) for i, v in enumerate(odd)), (None, good[0][1])]]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>, vector string")
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(df).collect()}
    assert len(found) == len(table)
    assert all(found[9000 + i][1:] == (0, 9000 + i, True) for i in range(len(odd)))
    expected = _brute(good)
    links, true_links = (sum(x) for x in zip(*((found[i].n_links, n) for i, (n, _) in expected.items()), strict=True))
    assert 0.98 * true_links <= links <= true_links
    assert all(found[i].n_links <= n for i, (n, _) in expected.items())
    assert sum(found[i].component_id == c for i, (_, c) in expected.items()) > 0.98 * len(expected)
    assert vectors.near_duplicate_vectors(df.limit(0)).count() == 0


def test_components_reach_along_a_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 99), (5, 5), (None, 3), (200, 100), (200, 100)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(41)} | {(99, 99), (100, 99), (200, 99)}
    assert len(found) == 44
