"""Lookups in arrays and maps."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    explode,
    forall,
    lit,
    struct,
    transform,
    try_element_at,
    when,
)

from doiweave.functions.text import default_empty


def with_optimizer_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a ``select`` so that the optimizer cannot inline it. The value is unchanged.

    Spark inlines a column's definition into every filter on it, even inside lambdas, which would reparse an entire
    file for each of its records. It does not inline through a generator.
    """
    return explode(array(expr))


def last_match(items: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the last element that satisfies ``predicate``, or null if there is none."""
    return try_element_at(F.filter(items, predicate), lit(-1))


def max_entry_by(entries: Column, order_field: str, value_field: str) -> Column:
    """Return ``order_field`` and ``value_field`` of the entry with the greatest ``order_field``, the last on ties.

    Returns null if the array is null or empty, or if any ``order_field`` is null, since the maximum is then unknown.
    """
    candidates = transform(
        entries,
        lambda entry, pos: struct(
            entry[order_field].alias(order_field),
            pos.alias("pos"),
            entry[value_field].alias(value_field),
        ),
    )
    return when(
        forall(entries, lambda entry: entry[order_field].isNotNull()),
        array_max(candidates),
    )


def map_get_default(nested_map: Column, *keys: str) -> Column:
    """Look up a string in nested maps by a path of ``keys``; return ``''`` if any key is missing."""
    for key in keys:
        nested_map = try_element_at(nested_map, lit(key))
    return default_empty(nested_map)
