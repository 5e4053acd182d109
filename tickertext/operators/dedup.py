"""Keep one row per key.

The helpers are aggregations, not windows: the map side keeps one candidate per key before the
shuffle, so a key that holds a large share of all rows costs one row per map task, not all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_first_key(newest: str = "fetched_at", tie_smallest: str | None = None) -> Column:
    """Ordering struct whose minimum is the newest row (ties: smallest ``tie_smallest``)."""
    parts = [(-F.unix_micros(F.col(newest))).alias("age")]
    if tie_smallest:
        parts.append(F.col(tie_smallest).alias("tie"))
    return F.struct(*parts)


def latest_per_key(df: DataFrame, keys: Sequence[str], newest: str = "fetched_at",
                   tie_smallest: str | None = None, extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """The row with the greatest ``newest`` per key (ties: smallest ``tie_smallest``).

    ``extra_aggs`` are computed over all rows of the key in the same aggregation.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*payload), newest_first_key(newest, tie_smallest)).alias("_row")
    out = df.groupBy(*keys).agg(picked, *extra_aggs)
    extra_names = [c for c in out.columns if c not in keys and c != "_row"]
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload], *extra_names)
