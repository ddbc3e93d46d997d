"""Ids of a lower-casing BPE tokenizer with word ends, the same as ``tokenizers`` gives.

White space always ends a token in this kind of tokenizer, so a text's ids are those of
its words in a row, and each distinct word needs encoding once.  The distinct words are
merged by ``tiktoken``, which is much faster; the few that it can't take as they are
(with special tokens or null characters in them) go to ``tokenizers``.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from cardflow.llm.pieces import PieceCache

_END = "\0"  # stands for the end of a word


def byte_letters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordBpe:
    """Encodes words (UTF-8, without blanks)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            model = json.load(f)
        letters, suffix = byte_letters(), model["model"]["end_of_word_suffix"]
        special = {t["content"] for t in model["added_tokens"]}
        split = model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = regex.compile(split.replace(r"\s", r"\p{White_Space}") + "|\n")
        self.plain = Tokenizer.from_file(path)
        self.special = tuple(s.encode() for s in special) + (b"\0",)
        tokens = {}
        for token, number in model["model"]["vocab"].items():
            if token not in special:
                ends = token.endswith(suffix)
                tokens[bytes(letters[c] for c in token.removesuffix(suffix)) + b"\0" * ends] = number
        # A last byte first takes in the end of its word; then the vocabulary's order holds.
        order = sorted(tokens, key=lambda t: (len(t) != 2 or t[-1:] != b"\0", tokens[t]))
        order = [t for t in order if t != b"\0\0"]
        self.numbers = np.array([tokens[t] for t in order], dtype=np.uint32)
        self.line = order.index(b"\n\0")
        self.merger = tiktoken.Encoding(
            "words", pat_str=r"[^\x00]+\x00", mergeable_ranks={t: i for i, t in enumerate(order)}, special_tokens={}
        )

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        text, odd = b"\n".join(words), []
        if any(s in text for s in self.special):
            odd = [i for i, w in enumerate(words) if any(s in w for s in self.special)]
            words_left = dict.fromkeys(odd, b"")
            text = b"\n".join(words_left.get(i, w) for i, w in enumerate(words))
        text = unicodedata.normalize("NFC", text.decode()) + "\n"
        text = "".join(c.lower() for c in text) if "Σ" in text else text.lower()
        found = self.pattern.findall(text)
        ids = np.array(self.merger.encode_ordinary(_END.join(found) + _END), dtype=np.int64)
        lines = ids == self.line
        lengths = np.diff(np.flatnonzero(lines), prepend=-1) - 1
        flat = self.numbers[ids[~lines]]
        if odd:
            parts = np.split(flat, np.cumsum(lengths)[:-1])
            for i in odd:
                parts[i] = np.array(self.plain.encode(words[i].decode(), add_special_tokens=False).ids, dtype=np.uint32)
            flat, lengths = np.concatenate(parts), np.array([len(p) for p in parts])
        return flat, lengths


@lru_cache(maxsize=2)
def word_cache(path: str) -> PieceCache:
    """A tokenizer and what it has encoded, kept by each worker process."""
    return PieceCache(WordBpe(path).encode)
