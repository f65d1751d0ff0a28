"""Labels carried as data for charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fiscal_year_label(rank: Column | str) -> Column:
    """Recency rank -> fiscal-year label: 1 is ``FY0 (Latest)``, n is ``FY-(n-1)``."""
    r = F.col(rank) if isinstance(rank, str) else rank
    return F.when(r == 1, F.lit("FY0 (Latest)")).otherwise(F.concat(F.lit("FY-"), (r - 1).cast("string")))
