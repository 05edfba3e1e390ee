"""Helpers for passing, ordering and selecting columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    inline,
    isnull,
    struct,
    transform,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def asc_nulls_last_keys(value: ColumnOrName) -> list[Column]:
    """Return ascending sort keys that order ``value`` ascending with nulls last."""
    return [isnull(value), as_column(value)]


def desc_nulls_last_keys(value: ColumnOrName) -> list[Column]:
    """Return ascending sort keys that order an integer column descending with nulls last.

    Bitwise NOT reverses the order and, unlike negation, cannot overflow.
    """
    return asc_nulls_last_keys(bitwise_not(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def prevent_filter_pushdown(*columns: ColumnOrName) -> Column:
    """Select ``columns`` unchanged while blocking predicate pushdown through the projection.

    A pushed-down filter re-evaluates the expression for each column it references, repeating
    expensive work such as parsing a line.
    """
    return inline(array(struct(*columns)))
