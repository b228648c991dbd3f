"""Row-level expressions for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from changewarden.functions.text import ColumnOrName
from changewarden.functions.values import coalesce_zero

ElementFunction = Callable[[Column], Column]

_POWERS_OF_TWO = f"array{tuple(2**exponent for exponent in range(31))}"


def size_or_zero(array: ColumnOrName) -> Column:
    """Return the number of elements, or zero for a null array."""
    return coalesce_zero(F.array_size(array)).cast("bigint")


def coalesce_empty_array(array: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(array, F.array())


def present(*values: Column) -> Column:
    """Return an array of the non-null values.

    This also keeps a long list of conditions out of whole-stage code generation, which would
    combine them into a single method too large for the JVM to compile.
    """
    return F.array_compact(F.array(*values))


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the names of the true conditions as an array, preserving input order."""
    return present(*(F.when(condition, name) for name, condition in conditions.items()))


def first_where(array: ColumnOrName, predicate: ElementFunction) -> Column:
    """Return the first element matching the predicate, or null."""
    return F.get(F.filter(array, predicate), 0)


def last_where(array: ColumnOrName, predicate: ElementFunction) -> Column:
    """Return the last element matching the predicate, or null."""
    return F.try_element_at(F.filter(array, predicate), F.lit(-1))


def sum_of(array: ColumnOrName, func: ElementFunction) -> Column:
    """Sum the integers ``func`` returns for each element, or return zero for a null array."""
    return coalesce_zero(
        F.aggregate(array, F.lit(0).cast("bigint"), lambda acc, x: acc + func(x))
    )


def flat_map(array: ColumnOrName, func: Callable[..., Column]) -> Column:
    """Map each element to an array and flatten the results, skipping null arrays."""
    return F.flatten(F.array_compact(F.transform(array, func)))


def let(value: Column, body: ElementFunction) -> Column:
    """Evaluate ``value`` once and bind it for reuse in ``body``, including inside lambdas."""
    return F.get(F.transform(F.array(value), body), 0)


def running(array: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a cumulative sum or maximum.

    The stride doubles on each pass (Hillis and Steele, 1986), so the scan takes O(n log n)
    steps, compared with O(n^2) for reducing every prefix separately.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(acc, i - stride), x)
            ),
        )

    def scan(elements: Column) -> Column:
        num_passes = F.ceil(F.log2(F.greatest(F.array_size(elements), F.lit(1))))
        return F.aggregate(
            F.slice(F.expr(_POWERS_OF_TWO), 1, num_passes), elements, scan_step
        )

    return let(array, scan)
