"""Array helpers for expressions that run inside ``transform`` and ``filter``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced.

    Spark eliminates common subexpressions in a projection, but not inside a lambda or a branch.
    Aggregating an empty array passes the initial value directly to the finish function.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: func(acc))


def first_or_default(array: Column, default: Column | None = None) -> Column:
    """Return the first element, else ``default`` or null. Plain indexing can fail in ANSI mode."""
    first = F.get(array, 0)
    return first if default is None else F.coalesce(first, default)


def drop_nulls(array: Column) -> Column:
    """Remove null elements, preserving order."""
    return F.filter(array, lambda element: element.isNotNull())


def occurrences(array: Column, value: Column) -> Column:
    """Count the elements equal to ``value``."""
    return F.size(array) - F.size(F.array_remove(array, value))


def map_from_arrays_keep_first(keys: Column, values: Column) -> Column:
    """Build a map from two aligned arrays, keeping the first value of each duplicate key.

    ``array_position`` is slow inside a lambda, so it is used only when there are duplicate keys.
    """

    def build_map(
        all_keys: Column, all_values: Column, distinct_keys: Column
    ) -> Column:
        first_values = F.transform(
            distinct_keys, lambda key: all_values[F.array_position(all_keys, key) - 1]
        )
        is_unique = F.size(distinct_keys) == F.size(all_keys)
        return F.map_from_arrays(
            distinct_keys, F.when(is_unique, all_values).otherwise(first_values)
        )

    return let(
        F.struct(keys.alias("keys"), values.alias("values")),
        lambda arrays: let(
            F.array_distinct(arrays["keys"]),
            lambda distinct_keys: build_map(
                arrays["keys"], arrays["values"], distinct_keys
            ),
        ),
    )


def first_index(array: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based index of the first element matching ``predicate``, or -1 if none."""
    flags = F.transform(array, lambda element: predicate(element))
    return F.array_position(flags, True).cast("int") - 1
