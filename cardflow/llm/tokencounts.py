"""Count tokens once per distinct text, with a cache that outlives the job.

The cache is a folder with a table for each tokenizer version, named by the digest of the
tokenizer's file.  A table holds the digest of every text counted so far and its number of tokens.
A run joins the digests of its texts to the table, encodes each distinct text that is missing
once, and appends what it counted.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardflow.llm.wordbpe import byte_letters
from cardflow.session import new_work_dir

COUNTS = "digest binary, n_tokens long"
#: Up to this many missing digests (32 bytes each) are sent to all executors.
SENT_DIGESTS = 1_000_000
#: How byte-level tokenizers split texts.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_version(path: str) -> str:
    """A digest of the tokenizer's file."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


def _byte_level(model: dict, plain: Tokenizer) -> tiktoken.Encoding | None:
    """A faster encoder with the same ids, or None where they might differ.

    ``tiktoken`` merges any two neighbours whose union is a token, ``tokenizers`` only listed
    pairs.  Both give the same ids if every token comes out of its own bytes by listed merges.
    """
    splitter, bpe, special = model["pre_tokenizer"] or {}, model["model"], model["added_tokens"]
    usual = splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]
    odd = ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    if not usual or bpe["type"] != "BPE" or model["normalizer"] or model["post_processor"] or any(map(bpe.get, odd)):
        return None
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in special):
        return None
    letters, names = byte_letters(), {t["content"]: t["id"] for t in special}
    tokens = {t: number for t, number in bpe["vocab"].items() if t not in names}
    if any(len(plain.model.tokenize(t)) != 1 for t in tokens):
        return None
    ranks = {bytes(letters[c] for c in t): number for t, number in tokens.items()}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=names)


@lru_cache(maxsize=2)
def token_counter(path: str) -> Callable[[str], int]:
    """Counts a text's tokens as ``tokenizers`` (``.json``) or ``sentencepiece`` (``.model``) does."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    plain = Tokenizer.from_file(path)
    plain.no_truncation()
    plain.no_padding()
    with open(path, encoding="utf-8") as f:
        fast = _byte_level(json.load(f), plain)
    if fast:
        return lambda text: len(fast.encode_to_numpy(text, allowed_special="all"))
    return lambda text: len(plain.encode(text, add_special_tokens=False))


def _unused(name: str, columns: list[str]) -> str:
    """``name``, made longer until no column has it."""
    while name.lower() in map(str.lower, columns):
        name += "_"
    return name


def count_tokens(docs: DataFrame, cache: str, tokenizer: str | None = None) -> DataFrame:
    """``docs`` with ``n_bytes`` and ``n_tokens`` of column ``text``.

    ``cache`` is a folder that all executors reach; it is made when missing, and later runs
    find the counts there.  ``tokenizer`` is a file for ``tokenizers`` or ``sentencepiece``
    that they can read, ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR`` unless given.  No begin
    and end tokens are added; names of special tokens in a text count as the library has it.  A
    null text is empty: 0 tokens.  Input columns ``n_bytes`` and ``n_tokens`` are replaced.
    """
    spark = docs.sparkSession
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    table = f"{cache.rstrip('/')}/{tokenizer_version(path)}"
    spark.createDataFrame([], COUNTS).write.mode("append").parquet(table)
    known = spark.read.schema(COUNTS).parquet(table)

    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    missing = texts.select("digest").distinct().join(known, "digest", "left_anti")
    one_each = F.first("text").alias("text")
    if missing.count() <= SENT_DIGESTS:  # then only texts to encode are moved
        fresh = texts.join(F.broadcast(missing), "digest", "left_semi").groupBy("digest").agg(one_each)
    else:
        fresh = texts.groupBy("digest").agg(one_each).join(known, "digest", "left_anti")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(path)
        for batch in batches:
            numbers = pa.array([count(t.as_py()) for t in batch.column(1)], pa.int64())
            yield pa.record_batch([batch.column(0), numbers], ["digest", "n_tokens"])

    fresh.select("digest", "text").mapInArrow(encode, COUNTS).write.mode("append").parquet(table)

    # Runs at the same time may have counted a text twice.
    counts = spark.read.schema(COUNTS).parquet(table).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    kept = [c for c in docs.columns if c not in ("n_bytes", "n_tokens")]
    own, digest = (_unused(name, docs.columns) for name in ("own_digest", "digest"))
    keyed = docs.select(*kept, F.octet_length(text).cast("long").alias("n_bytes"), F.unhex(F.sha2(text, 256)).alias(own))
    counts = counts.withColumnRenamed("digest", digest)
    return keyed.join(counts, F.col(own) == F.col(digest), "left").select(*kept, "n_bytes", "n_tokens")


def documents_token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of the ``documents`` table's texts, and which exceed ``limit`` tokens.

    The cache begins empty; call :func:`count_tokens` with a lasting folder to keep it.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, new_work_dir(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
