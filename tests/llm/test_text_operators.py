"""Text operators against plain computations on small rows, odd ones included.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardflow.llm import bytebpe, lm, packing, quality, simhash, substrings

SCHEMA = "doc_id long, text string, lang string, tag string, n_words string, kept string"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randrange(1, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=45))
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 120))) for _ in range(40)]
    texts += [f"{t} {passage}\n{t[:30]}" for t in texts[:8]]
    texts += [texts[0], texts[0], texts[3] + " more", "a " * 200, "one\ttwo\x0bthree", "x" * 5000, " ".join(words * 20)]
    return [*texts, None, None, "", " \n ", "Word joined   by　odd blanks", "don't 'S <|x|> \0 12"]


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    out = [(i, t, "de" if i % 3 else None, "tag", "clash", None) for i, t in enumerate(texts)]
    return [*out, out[5], (None, texts[1], "de", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_removed_words_are_those_of_earlier_windows(docs, rows):
    first: dict[tuple, tuple] = {}
    texts = [(1 << 62 if r[0] is None else r[0], _words(r[1])) for r in rows]
    for key, words in texts:
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            first[window] = min(first.get(window, (key, i)), (key, i))
    expected = Counter()
    for key, words in texts:
        covered = {
            j
            for i in range(len(words) - 19)
            if first[tuple(words[i : i + 20])] < (key, i)
            for j in range(i, i + 20)
        }
        left = b" ".join(w for i, w in enumerate(words) if i not in covered).decode()
        expected[(None if key == 1 << 62 else key, len(words), len(covered), left)] += 1
    found = substrings.remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_text")
    assert Counter(map(tuple, found.collect())) == expected


def test_cut_documents_keep_their_columns_and_clean_texts(docs):
    cut = substrings.without_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert cut.where("doc_id = 0").first()["text"] == _texts()[0]


@pytest.mark.parametrize("tree_size", [4096, 3])
def test_fingerprints_link_within_three_bits(spark, tree_size):
    rng = random.Random(3)
    prints = {0}
    for _ in range(30):
        at = rng.getrandbits(64)
        for _ in range(12):
            prints.add(at)
            for _ in range(rng.choice([1, 2, 3, 4, 6])):
                at ^= 1 << rng.randrange(64)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print long"), tree_size=tree_size)

    def groups(pairs) -> set[frozenset]:
        group = {p: {p} for p in signed}
        for a, b in pairs:
            if group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
        return {frozenset(g) for g in group.values()}

    mask = (1 << 64) - 1
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 3]
    found = [tuple(r) for r in links.collect()]
    assert all(((a ^ b) & mask).bit_count() <= 3 for a, b in found)
    assert groups(found) == groups(near)


def test_one_document_of_each_group_stays(docs, rows):
    groups = simhash.near_duplicates(docs).collect()
    assert len(groups) == len(rows)
    by_id = {r.doc_id: r for r in groups if r.doc_id is not None}
    blank = [i for i, t in enumerate(_texts()) if not _words(t)]
    assert {by_id[i].fingerprint for i in blank} == {"0" * 16}
    assert {by_id[i].component_id for i in blank} == {min(blank)}
    assert by_id[48].component_id == by_id[49].component_id == 0
    kept = Counter(r.doc_id for r in simhash.drop_near_duplicates(docs).collect())
    assert kept == Counter({r.component_id for r in by_id.values()} | {None})


def test_quality_counts_and_base_rules(spark, docs, rows):
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.judge_quality(docs, labels).collect()}
    for doc_id, text, *_ in rows:
        words = _words(text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        row = found[doc_id]
        assert (row.n_words, row.n_repeat_words) == (len(words), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert row.kept == (not row.base_failed) and row.cutoff is None
    assert quality.drop_low_quality(docs, labels).columns == docs.columns


def test_cutoffs_hold_their_risk():
    rng, broken, trials = np.random.default_rng(2), 0, 400
    for _ in range(trials):
        # Good and bad overlap fully, so any cutoff costs good documents: step / 200 from the top.
        good, bad = (np.bincount(rng.integers(0, 201, 300), minlength=201) for _ in range(2))
        cutoff = quality.certified_cutoff(good, bad, 0.05, 0.05)
        broken += cutoff is not None and (201 - cutoff) / 201 > 0.05
    assert broken <= 0.08 * trials
    clean = np.zeros(201, dtype=int)
    clean[0], noisy = 100, np.zeros(201, dtype=int)
    noisy[60] = 10
    assert 0 < quality.certified_cutoff(clean, noisy, 0.05, 0.05) <= 60
    assert quality.certified_cutoff(clean // 10, noisy, 0.05, 0.05) is None


def test_packing_gives_every_piece_its_own_place(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = np.array(ids[start : start + 64], dtype="<u4").tobytes()
            expected[(doc_id, piece, start, len(part) // 4, zlib.crc32(part), part)] += 1
    found, sequences = packing.pack_documents(docs, path, capacity=64).collect(), defaultdict(list)
    assert Counter((*r[:5], bytes(r[5])) for r in found) == expected
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(sequences) <= 1.02 * sum(r.length for r in found) / 64 + 1


def test_shortest_piece_makes_way_for_two_that_fit_better():
    # 60 + 30 leaves 10; 21 and 19 fill the place of 30 and the gap exactly.
    assert packing.pack_lengths({60: 1, 30: 1, 21: 1, 19: 1}, 100)[0] == (1, Counter({60: 1, 21: 1, 19: 1}))


def test_byte_tokens_equal_the_reference_encoder_and_decode(docs, rows):
    bpe = bytebpe.ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ranks = {bpe.bytes[a : a + n].tobytes(): i for i, (a, n) in enumerate(zip(bpe.places, bpe.sizes, strict=True))}
    plain = tiktoken.Encoding("test", pat_str=bytebpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    coded = bytebpe.decode_documents(bytebpe.encode_documents(docs)).select("text", "ids", "decoded").collect()
    assert len(coded) == len(rows)
    for r in coded:
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def _model(docs) -> lm.LanguageModel:
    words = docs.select("text").mapInArrow(lm._count_words, "word long, class int, n long").groupBy("word", "class").agg(F.sum("n").alias("n"))
    return lm.train_model(docs.select("text"), lm._lexicon(words, docs.count()))


def test_model_is_normalised_and_its_vocabulary_grows(spark):
    """Made-up words; the larger the corpus, the more of them have vectors of their own."""
    rng = np.random.default_rng(0)
    texts = [(" ".join(f"w{i}" for i in np.minimum(rng.zipf(1.3, 40), 5000)),) for _ in range(400)]
    small, large = (_model(spark.createDataFrame(texts[:n], "text string")) for n in (50, 400))
    assert 10 < len(small.lexicon.hashes) < len(large.lexicon.hashes) / 2
    every = np.arange(large.lexicon.size)
    for before in (0, 7, len(large.lexicon.hashes), large.lexicon.size - 1):
        assert np.exp(large.log_chances(np.full(len(every), before), every)).sum() == pytest.approx(1, abs=1e-4)
    # The words that share an entry, and one unseen word, share its chance.
    words = Counter(w for (t,) in texts for w in t.split())
    rare = sum(n + 0.5 for n in words.values() if n < lm.LEAST)
    assert large.lexicon.rare_totals.sum() == pytest.approx(rare + 0.5 * lm.CLASSES)


def test_followers_are_learned(spark):
    """Each made-up word is mostly followed by one of two others."""
    rng = np.random.default_rng(1)
    texts = []
    for i in range(600):
        line = [int(rng.integers(40))]
        for step in rng.choice([1, 7], 30):
            line.append((line[-1] + int(step)) % 40)
        texts.append((i, " ".join(f"word{n}" for n in line), i % 5 == 0))
    docs = spark.createDataFrame(texts, "doc_id long, text string, asked boolean")
    asked = [r for r in lm.score_documents(docs, F.col("asked")).collect() if r.held_out]
    # Single words take log10 of about 40 each, a choice of two log10 of 2.
    assert sum(r.score for r in asked) > 0.5 * sum(r.base_score for r in asked)


def test_unigram_scores(docs, rows):
    found = lm.score_documents(docs, F.col("doc_id") % 5 == 1).collect()
    lines = [(r[0], [*(w.lower() for w in _words(r[1])), None]) for r in rows]
    counts = Counter(w for i, line in lines if i is None or i % 5 != 1 for w in line)
    total, kinds = sum(counts.values()), len(counts)
    base = {i: sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in line) for i, line in lines}
    assert Counter(r.doc_id for r in found) == Counter(i for i, _ in lines)
    for r in found:
        assert r.train_tokens == total and r.base_score == pytest.approx(base[r.doc_id])
        assert r.score < 0


def test_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        substrings.remove_repeats(none),
        simhash.near_duplicates(none),
        simhash.drop_near_duplicates(none),
        quality.judge_quality(none, labels),
        packing.pack_documents(none),
        bytebpe.encode_documents(none),
        lm.score_documents(none, F.lit(False)),
    ):
        assert result.count() == 0


def test_documents_on_the_border_of_a_cutoff_are_judged_as_they_were_counted(spark):
    def text(doc: int, n_words: int, n_capitals: int) -> str:
        return " ".join(f"AB{doc}x{i}".upper() if i < n_capitals else f"w{doc}x{i}" for i in range(n_words))

    # Made up: good documents with 29 of 100 words in capitals, bad ones with 59 of 200.
    rows = [(i, "en", text(i, 100, 29), 1) for i in range(300)] + [(i, "en", text(i, 200, 59), 0) for i in range(300, 350)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, quality int")
    judged = quality.judge_quality(docs.drop("quality"), docs.select("doc_id", "quality")).collect()
    assert {r.cutoff for r in judged} == {59 / 200}
    assert all(r.kept == (r.doc_id < 300) for r in judged)
