"""Small lookup tables (word lists, trend days) joined to large inputs.

A lookup side is broadcast only after counting it: below ``max_rows`` it is shipped to every task
and the large side is not shuffled; above, the plain DataFrame is returned and Spark plans a
shuffled join (adaptive execution can still switch at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
