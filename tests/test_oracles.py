"""Jobs compared with DuckDB statements over the same tables (small and odd copies)."""

from __future__ import annotations

import pytest

from cardflow import jobs
from cardflow.plans import reference_sql
from tests.helpers import data_dir, diff_report, duck, duck_rows, spark_rows

PAIRS = [
    ("transaction_feed_parse", "parsed_transactions"),
    ("transaction_feed_quarantine", "quarantined_transactions"),
    ("transaction_key_check", "transaction_id_repeats"),
    ("late_transactions", "late_transactions"),
    ("feed_file_manifest", "feed_manifest"),
    ("blacklist_key_check", "blacklist_repeats"),
    ("snapshot_key_check", "snapshot_repeats"),
    ("orphan_references", "orphan_references"),
    ("unmatched_transactions", "unmatched_transactions"),
    ("client_snapshot_diff", "client_changes"),
    ("account_snapshot_diff", "account_changes"),
    ("card_snapshot_diff", "card_changes"),
    ("terminal_snapshot_diff", "terminal_changes"),
    ("blacklist_snapshot_diff", "blacklist_changes"),
    ("card_previous_operations", "previous_operations"),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_sql(spark, scale, job, sql):
    root = data_dir(scale)
    got = spark_rows(getattr(jobs, job)(spark, root))
    want = duck_rows(duck(root), reference_sql(sql))
    assert got == want, diff_report(got, want)
