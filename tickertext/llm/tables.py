"""Columns of an input table kept clear of those that a step adds."""

from __future__ import annotations

from pyspark.sql import DataFrame


def set_aside(df: DataFrame, prefix: str = "input") -> DataFrame:
    """The table under neutral column names, so that no name can clash with those of a later step."""
    return df.toDF(*[f"{prefix}_{i}" for i in range(len(df.columns))])


def restored(df: DataFrame, original: DataFrame, results: list[str], prefix: str = "input") -> DataFrame:
    """The original columns under their names, then the results; a result replaces its namesake."""
    taken = {name.lower() for name in results}
    return df.select(*[df[f"{prefix}_{i}"].alias(name) for i, name in enumerate(original.columns)
                       if name.lower() not in taken], *results)
