"""Cuts for filling in the middle, ranked search and token counts.  All texts are made up."""

from __future__ import annotations

import os
import tempfile

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from cardflow.llm import infill, ranking, tokencounts
from tests.helpers import data_dir, diff_report, duck_rows, spark_rows

TEXTS = [None, "", "x", "añ🙂b", "ends in <M>", "Кот и пёс " * 40, "a" * 300 + "🙂" * 300, " \n\t ", "the cat", "The cat the cat"]


def _tables(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize(
    ("query", "sql"),
    [(infill.documents_infilled, infill.INFILLED_SQL), (ranking.benchmark_ranked, ranking.RANKED_SQL)],
)
def test_equals_sql(spark, query, sql):
    folder = data_dir("sf0.001")
    found, expected = spark_rows(query(spark, folder)), duck_rows(_tables(folder), sql)
    assert found == expected, diff_report(found, expected)


def test_rank_index_finds_every_place():
    rng = np.random.default_rng(5)
    widths = np.concatenate([np.ones(2000), rng.integers(1, 5, 3000), np.full(500, 4), rng.integers(1, 3, 40)]).astype(int)
    places = np.concatenate([[0], np.cumsum(widths)])
    for error in (1, 10, 127):
        index = infill.RankIndex(places, np.array([0, 2000, 5500]), error)
        assert np.abs(index.corrections.astype(int)).max() <= error
        assert (index.find(np.arange(len(places))) == places).all()


def test_cut_texts_come_back(spark):
    rows = [(i % 23 if i % 7 else None, TEXTS[i % len(TEXTS)], "kept") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").withColumnRenamed("form", "output")
    cut = infill.fill_in_middle(docs, percent=95)
    rows = cut.withColumn("back", infill.original_text(cut.output, cut.form)).collect()
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = r.text or ""
        assert r.back == text and r.n == len(text)
        assert r.form == "plain" or len(r.output) == len(text) + 9
        assert r.form != "plain" or (r.output == text and r.prefix_chars is None)
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_ranking_in_blocks_equals_sql(spark):
    rng = np.random.default_rng(3)
    words = np.array(["ä", "B", "c1", "dd", "E", "f", "gg", "h", "ii", "rare"])
    odds = np.arange(10, 0, -1) / 55

    def texts(n, most):
        return [(i, "; ".join(rng.choice(words, rng.integers(0, most), p=odds)) if i % 9 else None) for i in range(n)]

    docs = spark.createDataFrame([*texts(700, 30), (1000, "B, b-B"), (1001, "b b b")], "doc_id long, text string")
    items = spark.createDataFrame([*texts(40, 6), (40, "rare"), (40, "b"), (None, "gg")], "item_id long, text string")
    folder = tempfile.mkdtemp(prefix="cardflow-ranking-")
    docs.coalesce(1).write.parquet(f"{folder}/documents.parquet")
    items.coalesce(1).write.parquet(f"{folder}/benchmark.parquet")
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    expected = duck_rows(con, ranking.RANKED_SQL)
    assert any(key[0] is None for key in expected)
    for block_terms in (20, 1000):
        found = spark_rows(ranking.rank_documents(docs, items, block_terms=block_terms))
        assert found == expected, diff_report(found, expected)


def test_ranking_without_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a"), (2, None)], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert ranking.rank_documents(docs, items.where("text is null")).count() == 0
    assert ranking.rank_documents(docs.limit(0), items).count() == 0
    assert {r.doc_id for r in ranking.rank_documents(docs, items).collect()} == {1}


def test_most_pairs_are_left_out():
    """Documents about other things than an item are never compared with it one by one."""
    items = [(np.array([t]), np.array([100])) for t in range(64)]
    best = ranking.BestDocuments(ranking.item_tree(items), 2)
    compared = []
    keep = best._keep
    best._keep = lambda item, ids, found: (compared.append(len(ids)), keep(item, ids, found))
    shares = np.zeros((64, 1024), dtype=np.float32)
    shares[np.arange(1024) // 16, np.arange(1024)] = np.arange(1, 1025)
    best.add(np.arange(1024), ranking.DocumentTree(shares))
    assert sum(compared) == 1024
    assert [ids.tolist() for ids in best.ids] == [[16 * t + 15, 16 * t + 14] for t in range(64)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    blanks = "".join(map(chr, [*range(1, 33), 0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x2010), 0x2028, 0x2029, 0x3000, 0xFEFF]))
    odd = [f"a{b}b {b}{b}c{b}" for b in blanks] + ["we'll DON'T 12三 ²½", "x <|endoftext|>  y<|endoftext|>", "nul\0s  \0", "ﬁ é ́"]
    texts = TEXTS + odd
    docs = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts * 2)], "text string, digest long, n_tokens string")
    cache = tempfile.mkdtemp(prefix="cardflow-counts-")
    if name.endswith(".json"):
        library = Tokenizer.from_file(path)
        expected = [len(library.encode(t or "", add_special_tokens=False)) for t in texts]
    else:
        import sentencepiece

        expected = list(map(len, sentencepiece.SentencePieceProcessor(model_file=path).encode([t or "" for t in texts])))
    # The second half of the texts is found in the cache.
    for part in (docs.where(f"digest < {len(texts) // 2}"), docs, docs):
        rows = tokencounts.count_tokens(part, cache, path).collect()
        assert len(rows) == part.count()
        assert all(r.n_tokens == expected[r.digest % len(texts)] and r.n_bytes == len((r.text or "").encode()) for r in rows)
    stored = spark.read.parquet(f"{cache}/{tokencounts.tokenizer_version(path)}")
    assert stored.count() == len({t or "" for t in texts})
    assert tokencounts.count_tokens(docs.limit(0), cache, path).count() == 0


def test_many_missing_texts_are_counted_alike(spark, monkeypatch):
    monkeypatch.setattr(tokencounts, "SENT_DIGESTS", 0)
    docs = spark.createDataFrame([("a b",), ("a b",), (None,), ("c",)], "text string")
    rows = tokencounts.count_tokens(docs, tempfile.mkdtemp(prefix="cardflow-counts-")).collect()
    assert sorted((r.text or "", r.n_tokens) for r in rows) == [("", 0), ("a b", 2), ("a b", 2), ("c", 1)]
