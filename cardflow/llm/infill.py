"""Turn texts into training examples for filling in the middle.

A text is cut at two drawn characters into prefix, middle and suffix, which are written in
another order with a marker before each.  Draws count characters, but texts are stored as
UTF-8 bytes, so each cut needs the byte at which its character begins.  A learned rank index
gives it: straight lines, fitted to where all characters begin, predict the byte within a
fixed error, and what is left to the true byte is stored for every character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.words import BLOCK_BYTES, text_buffers

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"


#: The same cuts of ``documents``, made by character functions.
INFILLED_SQL = """
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n, sha256('1:' || doc_id) AS digest FROM documents
), draws AS (
    SELECT *, ('0x' || digest[1:8])::BIGINT % (n + 1) AS a, ('0x' || digest[9:16])::BIGINT % (n + 1) AS b,
        n = 0 OR ('0x' || digest[17:24])::BIGINT % 100 >= 90 OR regexp_matches(text, '<[PSM]>') AS whole,
        ('0x' || digest[25:32])::BIGINT % 100 < 20 AS suffix_first
    FROM texts
), parts AS (
    SELECT *, left(text, least(a, b)) AS prefix, substring(text, greatest(a, b) + 1) AS suffix,
        substring(text, least(a, b) + 1, greatest(a, b) - least(a, b)) AS middle
    FROM draws
)
SELECT doc_id, n, CASE WHEN whole THEN 'plain' WHEN suffix_first THEN 'spm' ELSE 'psm' END AS form,
    CASE WHEN NOT whole THEN least(a, b) END AS prefix_chars,
    CASE WHEN NOT whole THEN greatest(a, b) - least(a, b) END AS middle_chars,
    sha256(CASE WHEN whole THEN text
        WHEN suffix_first THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
        ELSE '<P>' || prefix || '<S>' || suffix || '<M>' || middle END) AS output_sha256,
    sha256(text) AS restored_sha256
FROM parts
"""


class RankIndex:
    """Looks up ``places[rank]`` in ascending ``places`` by lines with stored corrections.

    ``firsts`` are ranks at which a new line has to begin, 0 among them.  A line that misses
    any of its places by more than ``error`` (127 at most) is replaced by two of half its length.
    """

    def __init__(self, places: np.ndarray, firsts: np.ndarray, error: int = 127):
        self.corrections = np.zeros(len(places), dtype=np.int8)
        start, stop, lines = firsts, np.append(firsts[1:], len(places)), []
        while len(start):
            size = stop - start
            first = np.cumsum(size) - size
            step = np.arange(int(size.sum())) - np.repeat(first, size)
            rank = step + np.repeat(start, size)
            line = np.stack([start, places[start], places[stop - 1] - places[start], np.maximum(size - 1, 1)])
            _, low, rise, run = np.repeat(line, size, axis=1)
            miss = places[rank] - (low + step * rise // run)
            fits = np.maximum.reduceat(np.abs(miss), first) <= error
            inside = np.repeat(fits, size)
            self.corrections[rank[inside]] = miss[inside]
            lines.append(line[:, fits])
            start, stop = start[~fits], stop[~fits]
            half = (start + stop) // 2
            start, stop = np.stack([start, half], 1).ravel(), np.stack([half, stop], 1).ravel()
        table = np.concatenate(lines, axis=1)
        self.lines = table[:, np.argsort(table[0])]

    def find(self, ranks: np.ndarray) -> np.ndarray:
        """The places of the given ranks."""
        start, low, rise, run = self.lines[:, np.searchsorted(self.lines[0], ranks, side="right") - 1]
        return low + (ranks - start) * rise // run + self.corrections[ranks]


def _character_cuts(column: pa.Array, draws: np.ndarray) -> Iterator[tuple[bytes, int, int, int, int, int]]:
    """Each text with its number of characters, and its two cuts in characters and in bytes."""
    data, offsets = text_buffers(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, side="right")) - 1)
        part, rows = data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        places = np.append(np.flatnonzero(part & 0xC0 != 0x80), len(part))  # where characters begin
        firsts = np.searchsorted(places, rows)
        n = np.diff(firsts)
        cuts = np.sort(draws[at:to, :2] % (n + 1)[:, None], axis=1)
        index = RankIndex(places, np.unique(firsts))
        found = index.find(firsts[:-1, None] + cuts) - rows[:-1, None]
        text = part.tobytes()
        for row, (size, cut, place) in enumerate(zip(n.tolist(), cuts.tolist(), found.tolist(), strict=True)):
            yield text[rows[row] : rows[row + 1]], size, *cut, *place
        at = to


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """``docs`` with ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    About ``percent`` in a hundred texts are cut; ``suffix_first`` in a hundred of those begin
    with the suffix (form ``spm``), the others with the prefix (``psm``).  The rest, empty
    texts and texts that hold a marker themselves stay as they are (``plain``, with null
    lengths).  Draws depend on ``seed`` and ``doc_id`` alone, so equal ids are cut at equal
    draws; a null id draws like an empty one.  A null text is empty.  Input columns of the
    new names are replaced.
    """

    @F.arrow_udf("struct<n: long, form: string, prefix_chars: long, middle_chars: long, output: string>")
    def cut(texts: pa.Array, digests: pa.Array) -> pa.Array:
        draws = np.frombuffer(b"".join(digests.to_pylist()), dtype=">u4").reshape(-1, 4).astype(np.int64)
        markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
        prefix, suffix, middle = markers
        rows = []
        for (text, n, a, b, i, j), (_, _, h3, h4) in zip(_character_cuts(texts, draws), draws.tolist(), strict=True):
            if not n or h3 % 100 >= percent or any(m in text for m in markers):
                rows.append((n, PLAIN, None, None, text))
            elif h4 % 100 < suffix_first:
                rows.append((n, SPM, a, b - a, b"".join([suffix, text[j:], prefix, text[:i], middle, text[i:j]])))
            else:
                rows.append((n, PSM, a, b - a, b"".join([prefix, text[:i], suffix, text[j:], middle, text[i:j]])))
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        columns = zip(*rows, strict=True) if rows else [[]] * len(types)
        names = ["n", "form", "prefix_chars", "middle_chars", "output"]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    digest = F.unhex(F.substring(F.sha2(name, 256), 1, 32))
    made = cut(F.col("text"), digest)
    return docs.withColumns({c: made[c] for c in ("n", "form", "prefix_chars", "middle_chars", "output")})


def original_text(output: Column, form: Column) -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == PSM, F.concat(parts[1], parts[3], parts[2]))
        .when(form == SPM, F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def documents_infilled(spark: SparkSession, folder: str) -> DataFrame:
    """Cuts of the ``documents`` table, with checksums of the outputs and of the texts got back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
