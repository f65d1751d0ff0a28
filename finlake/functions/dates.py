"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def trade_date_from_text(text: Column | str) -> Column:
    """The trading day written in the first ten characters (``yyyy-MM-dd``).

    A cast, not a pattern parse: the ISO form is what the cast reads, and it
    runs about twice as fast as a formatter on every bar.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.substring(c, 1, 10).cast("date")


def utc_date(instant: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(instant) if isinstance(instant, str) else instant
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / _MICROS_PER_DAY).cast("int"))
