"""Projection helpers for columns that are expensive to compute."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_evaluated_once(
    df: DataFrame, *column_groups: Mapping[str, Column]
) -> DataFrame:
    """Like `withColumns` for each group in turn, but each column is evaluated exactly once per row.

    Catalyst inlines a projected expression into every filter on it, and fuses adjacent projections into one method,
    which the JVM will not JIT-compile once it exceeds 8,000 bytes. A single-row generator prevents both.
    """
    for columns in column_groups:
        df = df.select("*", inline(array(struct(*columns.values()))).alias(*columns))
    return df
