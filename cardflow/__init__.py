"""cardflow: daily card-transaction warehouse loading and fraud reporting on Apache Spark.

The library turns daily feed files (transactions, terminal lists, a passport
blacklist) and full daily snapshots of the bank's client, account and card
tables into slowly changing histories, an enriched transaction table and a
fraud report built from four rules.  Every job is a plain DataFrame function;
I/O stays at the edges (``cardflow.sources``).

Two presets exist for every rule and history (``cardflow.config``):

* ``REFERENCE`` reproduces the long-standing behaviour of the original daily
  job, quirks included (text ordering of ids, gaps between versions, closing
  cards by account, ...).
* ``STRICT`` is the corrected form: gap-free half-open versions, typed
  amounts and times, point-in-time joins and idempotent daily reloads.
"""

from cardflow.config import OPEN_TS, Preset

__all__ = ["OPEN_TS", "Preset"]
