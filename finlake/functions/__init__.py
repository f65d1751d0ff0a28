"""Column expressions: each takes and returns ``pyspark.sql.Column``."""

from finlake.functions.dates import trade_date_from_text, utc_date
from finlake.functions.labels import fiscal_year_label
from finlake.functions.names import normalize_ticker, snake_case
from finlake.functions.ratios import safe_divide
from finlake.functions.rounding import round_half_away

__all__ = [
    "fiscal_year_label",
    "normalize_ticker",
    "round_half_away",
    "safe_divide",
    "snake_case",
    "trade_date_from_text",
    "utc_date",
]
