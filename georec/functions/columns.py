"""Helpers shared by the column functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str | float


def as_column(value: ColumnLike) -> Column:
    """Convert ``value`` to a Column, treating strings as column names and numbers as literals."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def sum_where(value: ColumnLike, condition: Column) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, as_column(value))), F.lit(0))
