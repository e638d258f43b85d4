"""Column expressions for working with arrays."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    arrays_zip,
    concat,
    get,
    lit,
    size,
    transform,
    when,
)


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if it is used repeatedly or in nested lambdas."""
    return get(transform(F.array(value), lambda bound: body(bound)), 0)


def positions_where(
    array: Column | str, condition: Callable[[Column], Column]
) -> Column:
    """Return the zero-based indices of the elements that satisfy `condition`."""
    return array_compact(
        transform(array, lambda element, i: when(condition(element), i))
    )


def zip_fields(arrays: Mapping[str, Column]) -> Column:
    """Zip named arrays into an array of structs. Return null if their lengths differ, to avoid misaligned records."""
    sizes = F.array(*(size(array) for array in arrays.values()))
    zipped = arrays_zip(*(array.alias(name) for name, array in arrays.items()))
    return when(size(array_distinct(sizes)) == 1, zipped)


def deinterleave(array: Column | str, names: Sequence[str]) -> dict[str, Column]:
    """Split an array round-robin into one array per name."""

    def take_strided(offset: int) -> Column:
        return F.filter(array, lambda _, i: i % len(names) == offset)

    return {name: take_strided(offset) for offset, name in enumerate(names)}


def array_sum(array: Column | str) -> Column:
    """Sum a numeric array. Return 0 if it is empty and null if any element is null."""
    return aggregate(array, lit(0.0), lambda acc, x: acc + x)


def append_element(array: Column, value: Column) -> Column:
    """Append an element to an array. In a loop this is several times faster than `array_append`."""
    return concat(array, F.array(value))
