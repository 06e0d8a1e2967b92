"""Carrying whole input rows past working columns, whatever names the input uses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def columns_of(docs: DataFrame) -> list[Column]:
    """The columns of ``docs`` in order, by name; names may hold dots."""
    return [F.col(f"`{name}`") for name in docs.columns]


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one column ``row``."""
    return F.struct(*columns_of(docs)).alias("row")


def row_columns(docs: DataFrame, **changed: Column) -> list[Column]:
    """The columns of ``docs`` out of ``row``, with the changed ones in their places and new ones at the end."""
    kept = [changed.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns]
    return kept + [column.alias(name) for name, column in changed.items() if name not in docs.columns]
