"""Date and time column expressions that never fail on bad text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.numbers import col_of

ISO_SECONDS = "yyyy-MM-dd HH:mm:ss"
ISO_ZULU = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def parse_timestamp(text: Column | str, formats: Sequence[str] | str = ISO_SECONDS) -> Column:
    """Text to ``timestamp_ntz`` by the first format that parses; NULL otherwise.

    The wall-clock value is kept as written, whatever the session's zone: the
    text is read as UTC and counted from the epoch without a zone.
    """
    if isinstance(formats, str):
        formats = [formats]
    in_utc = F.concat(col_of(text), F.lit(" +00:00"))
    parsed = [F.try_to_timestamp(in_utc, F.lit(f"{fmt} XXX")) for fmt in formats]
    first = parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)
    return F.timestamp_add("MICROSECOND", F.unix_micros(first), F.lit("1970-01-01").cast("timestamp_ntz"))


def parse_date(text: Column | str, fmt: str = ISO_ZULU) -> Column:
    """ISO text with a literal ``Z`` to its calendar date, with no zone shift."""
    return parse_timestamp(text, fmt).cast("date")


def month_label(ts: Column | str, sep: str = "-") -> Column:
    """Year and month label such as ``2021-01``."""
    return F.date_format(col_of(ts), f"yyyy{sep}MM")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    return F.timestamp_diff("SECOND", col_of(start), col_of(end))
