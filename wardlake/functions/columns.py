"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Coerce a column name or Column to a Column, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def once(expr: Column) -> Column:
    """Evaluate an expensive expression only once per row. Select the result as a top-level column.

    Spark inlines an ordinary expression into every filter that references it, then pushes the
    filter down below joins and aggregations. Wrapping the expression in a generator prevents both.
    """
    return explode(array(expr))
