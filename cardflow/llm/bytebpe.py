"""Byte-level BPE through a sentencepiece model that is written from the ranks alone.

A rank file lists the tokens of a byte-level BPE in the order in which they were merged.
The same merges come out of a sentencepiece BPE model whose pieces are the tokens, each
byte written as one printable character, with the negative rank as score: the best-scored
neighbours merge first.  The model is put together here, field by field; nothing is trained.

Texts are split first, and merges never cross a split.  Decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.pieces import PieceCache, gather
from cardflow.llm.wordbpe import byte_letters
from cardflow.llm.words import blocks

#: How the vocabulary expects texts to be split.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Marks a word whose ids depend on the blanks around it.
_UNSURE = np.uint32(0xFFFFFFFF)
#: What such a word begins or ends with: a blank, or nothing.
_EDGES = {"", *(c for c in map(chr, range(0x3001)) if c.isspace())}


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol buffer message: a number, a 32-bit float or bytes."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + np.float32(value).tobytes()
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose piece ``i + 1`` is ``tokens[i]``; piece 0 is the unknown one."""
    letters = {b: c for c, b in byte_letters().items()}
    pieces = [_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)]
    for rank, token in enumerate(tokens):
        pieces.append(_field(1, "".join(letters[b] for b in token).encode()) + _field(2, -float(rank)))
    trainer = _field(3, 2)  # model type: BPE
    normalizer = _field(1, b"identity") + b"".join(_field(n, 0) for n in (3, 4, 5))  # blanks stay as they are
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteBpe:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file."""

    def __init__(self, path: str, split: str = SPLIT):
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        tokens = sorted(ranks, key=ranks.get)
        self.numbers = np.array([0, *(ranks[t] for t in tokens)], dtype=np.uint32)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self.letters = {b: c for c, b in byte_letters().items()}
        # White space is meant as Unicode has it, without the control characters that Python adds.
        split = split.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
        split = split.replace(r"\S", r"\P{White_Space}")
        self.split = regex.compile(split)
        # The same for many words at once, with a null character after each.
        self.split_many = regex.compile(r"\x00|" + split.replace(r"[^", r"[^\x00"))
        sizes = np.zeros(int(self.numbers.max()) + 1, dtype=np.int64)
        sizes[self.numbers[1:]] = [len(t) for t in tokens]
        by_number = sorted(tokens, key=ranks.get)
        self.bytes, self.sizes = np.frombuffer(b"".join(by_number), dtype=np.uint8), sizes
        self.places = np.cumsum(sizes) - sizes
        # Tokens that merging never reaches still stand for a part that equals them.
        self.whole: dict[bytes, int] = {}
        spelled = self.model.encode([t.decode("latin-1").translate(self.letters) for t in tokens], num_threads=1)
        self.whole = {t: i + 1 for i, (t, ids) in enumerate(zip(tokens, spelled, strict=True)) if ids != [i + 1]}
        self.cache = PieceCache(self._encode_words, most=1_200_000)

    def _merge(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the parts of a split in a row, and how many each part has."""
        places = {part: i for i, part in enumerate(dict.fromkeys(parts))}
        data = [part.encode() for part in places]
        # Byte 255 is in no text, so it can keep the parts apart while all are written as letters.
        lettered = b"\xff".join(data).decode("latin-1").translate(self.letters).split(self.letters[255])
        ids = self.model.encode(lettered, num_threads=1) if parts else []
        for i, part in enumerate(data) if self.whole else ():
            if part in self.whole:
                ids[i] = [self.whole[part]]
        flat = self.numbers[np.fromiter(chain.from_iterable(ids), dtype=np.int64)]
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        at = np.fromiter(map(places.__getitem__, parts), dtype=np.int64, count=len(parts))
        return gather(flat, (np.cumsum(sizes) - sizes)[at], sizes[at]), sizes[at]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the stretches between spaces; :data:`_UNSURE` for those next to another blank."""
        parts = self.split_many.findall("\0".join(words) + "\0")
        ends = np.array([i for i, part in enumerate(parts) if part == "\0"])
        flat, sizes = self._merge([part for part in parts if part != "\0"])
        lengths = np.diff(np.concatenate([[0], np.cumsum(sizes)])[ends - np.arange(len(ends))], prepend=0)
        unsure = [i for i, w in enumerate(words) if w[-1:] in _EDGES or (w[1] if w[0] == " " else w[0]) in _EDGES]
        if unsure:
            parts = np.split(flat, np.cumsum(lengths)[:-1])
            for i in unsure:
                parts[i] = np.array([_UNSURE], dtype=np.uint32)
            flat, lengths = np.concatenate(parts), np.array([len(p) for p in parts])
        return flat, lengths

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text.

        A single space between two words always begins a new part, so a text's ids are those
        of its words with the space before each, which are looked up.  Where more blanks meet,
        the whole text is split and merged instead.
        """
        words = [(" " + t).replace(" ", "\0 ").split("\0")[1:] if "\0" not in t else ["  "] for t in texts]
        for own in words:
            own[0] = own[0][1:]
        flat, lengths = self.cache.ids([w for own in words for w in own])
        bounds = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *map(len, words)])]
        unsure = np.concatenate([[0], np.cumsum(flat == _UNSURE)])[bounds]
        out = [flat[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
        for i in np.flatnonzero(np.diff(unsure)):
            out[i] = self._merge(self.split.findall(texts[i]))[0]
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        return gather(self.bytes, self.places[ids], self.sizes[ids]).tobytes()


@lru_cache(maxsize=2)
def _loaded(path: str, split: str) -> ByteBpe:
    return ByteBpe(path, split)


def encode_documents(docs: DataFrame, ranks: str | None = None, split: str = SPLIT) -> DataFrame:
    """``docs`` with ``ids``, the little-endian unsigned 32-bit token ids of ``text``.

    ``ranks`` is a ``.tiktoken`` file that every executor can read, ``byte_bpe_50k.tiktoken`` in
    ``$TOKENIZER_DIR`` unless given.  Special tokens' names are ordinary text.  A null text is
    empty and has no ids.  A column ``ids`` of the input is replaced.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        bpe, out = _loaded(path, split), []
        for block in blocks(texts):
            data = block.data.tobytes()
            own = [data[a:b].decode() for a, b in zip(block.offsets, block.offsets[1:], strict=False)]
            out += [ids.astype("<u4").tobytes() for ids in bpe.encode(own)]
        return pa.array(out, pa.binary())

    return docs.withColumn("ids", encode("text"))


def decode_documents(docs: DataFrame, ranks: str | None = None, split: str = SPLIT) -> DataFrame:
    """``docs`` with ``decoded``, the bytes that column ``ids`` stands for (null: null)."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        bpe = _loaded(path, split)
        return pa.array([None if i is None else bpe.decode(np.frombuffer(i, "<u4")) for i in ids.to_pylist()], pa.binary())

    return docs.withColumn("decoded", decode("ids"))


def documents_byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of the ``documents`` table's token ids and of what they decode to."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return decode_documents(encode_documents(docs).drop("text")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
