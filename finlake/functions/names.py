"""Names: provider line-item labels and ticker symbols."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def snake_case(label: Column | str) -> Column:
    """Provider label -> snake_case column name.

    Words are split at spaces; inside a word a split goes before a capital
    that follows a lower-case letter or digit, and before the last capital of
    a run of capitals that is followed by a lower-case letter.  So
    ``Total Revenue`` and ``TotalRevenue`` both give ``total_revenue``,
    ``NetPPE`` gives ``net_ppe`` and ``EBITDA`` gives ``ebitda``.
    """
    c = F.col(label) if isinstance(label, str) else label
    c = F.regexp_replace(c, r"([a-z0-9])([A-Z])", "$1_$2")
    c = F.regexp_replace(c, r"([A-Z])([A-Z][a-z])", "$1_$2")
    c = F.regexp_replace(F.trim(c), r" +", "_")
    return F.lower(c)


def normalize_ticker(symbol: Column | str) -> Column:
    """Symbol as typed -> canonical form; NULL when nothing is left.

    Surrounding white space goes, letters are upper-cased and a share class
    written with ``.`` is written with ``-`` (``abcd.b `` -> ``ABCD-B``).
    """
    c = F.col(symbol) if isinstance(symbol, str) else symbol
    c = F.translate(F.upper(F.regexp_replace(c, r"^\s+|\s+$", "")), ".", "-")
    return F.when(c != "", c)


def snake_name(label: str) -> str:
    """The snake_case form of one column name, by the same rule as :func:`snake_case`."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", label)
    s = re.sub(r"([A-Z])([A-Z][a-z])", r"\1_\2", s)
    return re.sub(r" +", "_", s.strip()).lower()


def normalize_columns(df):
    """Rename provider column names (``fullTimeEmployees``) to snake_case (``full_time_employees``).

    Raises when two columns would get the same name, rather than silently
    dropping one.
    """
    names = [snake_name(c) for c in df.columns]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"columns collide after normalisation: {clashes}")
    return df.toDF(*names)
