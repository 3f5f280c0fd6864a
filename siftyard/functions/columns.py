"""Small helpers for building Column expressions."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce, col, lit, transform, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column with its key."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it.

    Spark inlines an expression at every reference, and inside an array lambda it would be
    re-evaluated for each element.
    """
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def total(columns: Iterable[Column]) -> Column:
    """Sum the columns row-wise, treating nulls as zero."""
    zero = lit(0)
    return reduce(add, (coalesce(column, zero) for column in columns), zero)


def find_indexes(array: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based indexes of elements that satisfy ``predicate``, in ascending order."""
    return array_compact(
        transform(array, lambda element, index: when(predicate(element), index))
    )
