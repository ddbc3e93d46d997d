"""Delivered files land once and as a whole.  All content is made up, odd quoting included."""

from __future__ import annotations

import os
import tempfile

import pytest

from cardflow.session import configure, new_work_dir
from cardflow.sources import landing
from cardflow.sources.versions import VersionedTables

from .helpers import data_dir, spark_rows, workbook

HEAD = "a;b;c;d;e;f;g\n"
FIRST = HEAD + '007;"x;""y""\nz"; 1,5 ;;"";ok;T\n007;"x;""y""\nz"; 1,5 ;;"";ok;T\nÄ;\\;;;;;\n'
CELLS = ("007", 'x;"y"\nz', " 1,5 ", None, None, "ok", "T")


def _deliver(folder: str, name: str, content: str | bytes) -> None:
    with open(os.path.join(folder, name), "wb") as f:
        f.write(content.encode() if isinstance(content, str) else content)


def _cells(versions) -> dict:
    return {(r[0], str(r[2]), *r[3]): n for r, n in spark_rows(landing.landed_rows(versions)).items()}


@pytest.fixture
def place(spark):
    configure(spark)
    folder = tempfile.mkdtemp(prefix="cardflow-inbox-")
    _deliver(folder, "transactions_01032021.txt", FIRST)
    row = '<row r="2"><c r="A2"><v>44256</v></c><c r="B2" t="s"><v>0</v></c></row>'
    _deliver(folder, "passport_blacklist_01032021.xlsx", workbook(['<row r="1"/>', row], ["0011 22"]))
    _deliver(folder, "notes_01032021.txt", "not a feed")
    return folder, VersionedTables(spark, new_work_dir(spark, "test-landed")), tempfile.mkdtemp(prefix="cardflow-archive-")


FIRST_ROWS = {
    ("transactions_01032021.txt", "2021-03-01", *CELLS): 2,
    ("transactions_01032021.txt", "2021-03-01", "Ä", "\\", None, None, None, None, None): 1,
    ("passport_blacklist_01032021.xlsx", "2021-03-01", "2021-03-01", "0011 22"): 1,
}


def test_files_land_once(spark, place):
    folder, versions, archive = place
    assert landing.land_files(spark, folder, versions) == 2
    assert _cells(versions) == FIRST_ROWS
    # Nothing was archived, as if the run had stopped there: the files are known, and only move now.
    assert landing.land_files(spark, folder, versions, archive) == 0
    assert sorted(f for f in os.listdir(folder) if f[0] != ".") == ["notes_01032021.txt"]
    assert {f for f in os.listdir(archive) if f[0] != "."} == {"transactions_01032021.txt", "passport_blacklist_01032021.xlsx"}

    _deliver(folder, "transactions_01032021_resend.txt", HEAD + "8;;;;;;\n")
    _deliver(folder, "transactions_02032021.txt", HEAD)
    assert landing.land_files(spark, folder, versions, archive) == 2
    assert _cells(versions) == FIRST_ROWS | {("transactions_01032021_resend.txt", "2021-03-01", "8", *[None] * 6): 1}
    assert landing.land_files(spark, folder, versions, archive) == 0


def test_stopped_landing_leaves_nothing(spark, place, monkeypatch):
    folder, versions, archive = place

    def stop(parts):
        raise InterruptedError

    monkeypatch.setattr(versions, "publish", stop)
    with pytest.raises(InterruptedError):
        landing.land_files(spark, folder, versions, archive)
    assert not _cells(versions) and len([f for f in os.listdir(folder) if f[0] != "."]) == 3
    monkeypatch.undo()
    assert landing.land_files(spark, folder, versions, archive) == 2
    assert _cells(versions) == FIRST_ROWS


def test_landed_feeds_are_inputs_of_the_daily_runs(spark, place):
    folder, versions, _ = place
    row = '<row r="2"><c r="A2" t="s"><v>0</v></c></row>'
    _deliver(folder, "terminals_01032021.xlsx", workbook(['<row r="1"/>', row], ["T"]))
    landing.land_files(spark, folder, versions)
    tables = landing.landed_feed_tables(versions, data_dir("sf0.001"))
    assert tables.transactions.count() == 3 and tables.terminals.count() == 1
    assert {"card_num", "feed_file"} <= set(tables.transactions.columns)


def test_empty_folder(spark):
    versions = VersionedTables(spark, new_work_dir(spark, "test-landed"))
    assert landing.land_files(spark, tempfile.mkdtemp(prefix="cardflow-inbox-"), versions, None) == 0
    assert landing.land_files(spark, "/nowhere/at/all", versions, None) == 0
    assert landing.landed_rows(versions).count() == 0
