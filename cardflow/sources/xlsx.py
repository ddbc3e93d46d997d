"""Spreadsheet feeds: decode many ``.xlsx`` workbooks in parallel into rows.

Spark has no spreadsheet reader, so workbooks are read as whole files
(``binaryFile``) and decoded inside ``mapInPandas`` on the executors: a
workbook is a zip of XML parts, and only the first sheet, its shared
strings and the workbook's sheet list are needed.  Parallelism is one task
slice per workbook; nothing passes through the driver.

Cells are returned as text exactly as stored (shared, inline or formula
strings, numbers as written); columns bind by position and the header row is
skipped.  Rows missing from the sheet between the header and the last row
come back as all-NULL rows so that row numbers stay aligned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Day 0 of the 1900 date system as spreadsheets store it (serial 1 = 1900-01-01,
# shifted by the historical 1900 leap-year slot for later dates).
SERIAL_EPOCH = "1899-12-30"


def _decoder(n_columns: int):
    """Build the per-batch decoding function; it closes over plain values only, so
    executors need nothing but the standard library and pandas."""

    def decode(batches):
        import io
        import posixpath
        import re
        import zipfile
        import xml.etree.ElementTree as ET

        import pandas as pd

        ns_main = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
        ns_rel = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
        ns_pkg = "{http://schemas.openxmlformats.org/package/2006/relationships}"
        escaped = re.compile(r"_x([0-9A-Fa-f]{4})_")
        cell_ref = re.compile(r"([A-Z]+)([0-9]+)")

        def unescape(text):
            return escaped.sub(lambda m: chr(int(m.group(1), 16)), text) if text else text

        def text_of(node):
            # A plain string holds one <t>; rich text holds runs whose <t> parts concatenate.
            t = node.find(f"{ns_main}t")
            if t is not None:
                return unescape(t.text or "")
            return unescape("".join(r.findtext(f"{ns_main}t") or "" for r in node.findall(f"{ns_main}r")))

        def column_index(letters):
            n = 0
            for ch in letters:
                n = n * 26 + (ord(ch) - 64)
            return n - 1

        def first_sheet_path(zf):
            wb = ET.fromstring(zf.read("xl/workbook.xml"))
            sheet = wb.find(f"{ns_main}sheets/{ns_main}sheet")
            rid = sheet.get(f"{ns_rel}id")
            rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
            for rel in rels.iter(f"{ns_pkg}Relationship"):
                if rel.get("Id") == rid:
                    target = rel.get("Target")
                    if target.startswith("/"):
                        return target.lstrip("/")
                    return posixpath.normpath(posixpath.join("xl", target))
            return "xl/worksheets/sheet1.xml"

        def rows_of(content):
            zf = zipfile.ZipFile(io.BytesIO(content))
            shared = []
            if "xl/sharedStrings.xml" in zf.namelist():
                sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
                shared = [text_of(si) for si in sst.iter(f"{ns_main}si")]
            sheet = ET.fromstring(zf.read(first_sheet_path(zf)))
            out = {}
            next_row = 1
            for row in sheet.iter(f"{ns_main}row"):
                r = int(row.get("r") or next_row)
                next_row = r + 1
                values = [None] * n_columns
                pos = 0
                for c in row.iter(f"{ns_main}c"):
                    ref = c.get("r")
                    if ref:
                        m = cell_ref.match(ref)
                        pos = column_index(m.group(1)) if m else pos
                    kind = c.get("t", "n")
                    if kind == "inlineStr":
                        node = c.find(f"{ns_main}is")
                        value = text_of(node) if node is not None else None
                    else:
                        v = c.find(f"{ns_main}v")
                        raw = v.text if v is not None else None
                        if raw is None:
                            value = None
                        elif kind == "s":
                            value = shared[int(raw)]
                        elif kind == "str":
                            value = unescape(raw)
                        else:
                            value = raw
                    if 0 <= pos < n_columns:
                        values[pos] = value
                    pos += 1
                out[r] = values
            if not out:
                return []
            last = max(out)
            return [(r - 1, out.get(r, [None] * n_columns)) for r in range(2, last + 1)]

        cols = ["feed_file", "row_number"] + [f"c{i}" for i in range(n_columns)]
        for pdf in batches:
            # A batch may bring many workbooks; the rows of one are handed on before the next is read.
            for path, content in zip(pdf["path"], pdf["content"]):
                name = path.rstrip("/").rsplit("/", 1)[-1]
                yield pd.DataFrame([[name, number, *values] for number, values in rows_of(bytes(content))], columns=cols)

    return decode


def workbook_files(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """All workbooks under ``path`` as ``(path, content)``."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")


def read_workbooks(files: DataFrame, n_columns: int) -> DataFrame:
    """The rows of workbooks ``(path, content)``: ``feed_file, row_number, c0 .. c{n-1}`` (text)."""
    schema = ", ".join(["feed_file string", "row_number int"] + [f"c{i} string" for i in range(n_columns)])
    return files.select("path", "content").mapInPandas(_decoder(n_columns), schema)


def serial_to_date(text_col) -> F.Column:
    """A 1900-system day serial (as text) to a date; non-numeric text gives NULL."""
    days = F.floor(text_col.try_cast("double")).cast("int")
    return F.date_add(F.lit(SERIAL_EPOCH).cast("date"), days)


def decode_terminal_workbooks(files: DataFrame) -> DataFrame:
    """Terminal lists: four text columns bound by position, header names ignored."""
    rows = read_workbooks(files, 4)
    return rows.select(
        F.col("c0").alias("terminal_id"),
        F.col("c1").alias("terminal_type"),
        F.col("c2").alias("terminal_city"),
        F.col("c3").alias("terminal_address"),
        "feed_file",
        "row_number",
    )


def decode_blacklist_workbooks(files: DataFrame) -> DataFrame:
    """Blacklist files: a date cell then the passport number as text."""
    rows = read_workbooks(files, 2)
    return rows.select(
        serial_to_date(F.col("c0")).alias("entry_dt"),
        F.col("c1").alias("passport_num"),
        "feed_file",
        "row_number",
    )
