"""Array expressions.

Sparse ``entries`` are structs of a 1-based ``position`` and a ``value``, sorted by position.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    lit,
    repeat,
    size,
    transform,
)


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream filters do not re-evaluate it.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark
    cannot push a filter below the generator that produces the column.
    """
    return explode(array(value))


def _gap_length(entries: Column, index: Column, position: Column) -> Column:
    """Return the number of positions between the entry before ``index`` and ``position``."""
    return position - coalesce(get(entries, index - 1)["position"], lit(0)) - 1


def densify(entries: Column, width: Column, fill_value: Column) -> Column:
    """Convert sparse entries to a dense array of ``width`` elements, with ``fill_value`` in gaps.

    The cost is linear in the width, whereas a map lookup per position would be quadratic.
    """

    def pad_entry(entry: Column, index: Column) -> Column:
        gap = array_repeat(fill_value, _gap_length(entries, index, entry["position"]))
        return concat(gap, array(entry["value"]))

    tail = array_repeat(fill_value, _gap_length(entries, size(entries), width + 1))
    return concat(flatten(transform(entries, pad_entry)), tail)


def densify_to_text(
    entries: Column,
    width: Column,
    fill_value: Column,
    formatter: Callable[[Column], Column],
) -> Column:
    """Like ``densify``, but build a string directly so only the sparse entries need formatting."""

    def pad_entry(entry: Column, index: Column) -> Column:
        gap = repeat(fill_value, _gap_length(entries, index, entry["position"]))
        return concat(gap, formatter(entry["value"]))

    tail = repeat(fill_value, _gap_length(entries, size(entries), width + 1))
    return concat_ws("", transform(entries, pad_entry), tail)
