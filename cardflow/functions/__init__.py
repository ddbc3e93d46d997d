"""Column expressions: cleaning, parsing and formatting, all JVM-side built-ins."""

from cardflow.functions.columns import (
    amount_text,
    event_dt_text,
    feed_date,
    feed_kind,
    fio_reference,
    fio_strict,
    is_resend,
    parse_amount,
    parse_event_ts,
    strip_spaces,
)

__all__ = [
    "amount_text",
    "event_dt_text",
    "feed_date",
    "feed_kind",
    "fio_reference",
    "fio_strict",
    "is_resend",
    "parse_amount",
    "parse_event_ts",
    "strip_spaces",
]
