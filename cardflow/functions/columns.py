"""Column expressions used across the jobs.

Everything here is a composition of built-in ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardflow import config


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove every U+0020 space, nothing else (card numbers match only without them)."""
    return F.replace(_col(c), F.lit(" "), F.lit(""))


def amount_text(c: str | Column) -> Column:
    """The amount text with every decimal comma turned into a point."""
    return F.replace(_col(c), F.lit(","), F.lit("."))


def parse_amount(text: str | Column) -> Column:
    """``decimal(18,2)`` when the text is ``-?digits(.d{1,2})?``; NULL otherwise.

    Grouped thousands (``12 345.00``) and junk give NULL rather than an error.
    """
    t = _col(text)
    return F.when(t.rlike(config.AMOUNT_REGEX), t.try_cast(config.AMOUNT_TYPE))


def parse_event_ts(text: str | Column) -> Column:
    """``timestamp_ntz`` when the text is exactly ``yyyy-MM-dd HH:mm:ss`` and a real time.

    Other layouts (``DD.MM.YYYY``, fractions) and impossible dates give NULL.
    The session time zone must be fixed (the jobs run in UTC) so that the
    wall-clock value survives the conversion.
    """
    t = _col(text)
    parsed = F.try_to_timestamp(t, F.lit(config.TS_PATTERN)).cast("timestamp_ntz")
    return F.when(t.rlike(config.TS_REGEX), parsed)


def event_dt_text(ts: str | Column) -> Column:
    """A timestamp written as ``yyyy-MM-dd HH:mm:ss`` for the report."""
    return F.date_format(_col(ts), config.TS_PATTERN)


def fio_reference(last: str | Column, first: str | Column, patronymic: str | Column) -> Column:
    """Full name as the reference report writes it: NULL parts become empty text.

    A missing patronymic therefore leaves a trailing space.
    """
    parts = [F.coalesce(_col(p), F.lit("")) for p in (last, first, patronymic)]
    return F.concat_ws(" ", *parts)


def fio_strict(last: str | Column, first: str | Column, patronymic: str | Column) -> Column:
    """Full name from the non-null parts joined by single spaces."""
    return F.concat_ws(" ", _col(last), _col(first), _col(patronymic))


def feed_date(feed_file: str | Column) -> Column:
    """The business day written as ``DDMMYYYY`` in a feed file name."""
    digits = F.regexp_extract(_col(feed_file), r"_([0-9]{8})(?:_[A-Za-z]+)?\.[A-Za-z]+$", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "ddMMyyyy")


def feed_kind(feed_file: str | Column) -> Column:
    """The name part before the date: ``transactions``, ``terminals`` or ``passport_blacklist``."""
    return F.nullif(F.regexp_extract(_col(feed_file), r"^(.*)_[0-9]{8}", 1), F.lit(""))


def is_resend(feed_file: str | Column) -> Column:
    """True when the name ends in ``_resend`` before its extension."""
    return _col(feed_file).rlike(r"_resend\.[^.]*$")


def day_start(day: str | Column) -> Column:
    """Midnight of a date as ``timestamp_ntz``: the run time of that business day."""
    return _col(day).cast("timestamp_ntz")
