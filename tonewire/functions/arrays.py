"""Small helpers for higher-order array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, greatest, lit, sequence, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if lambdas in ``func`` reuse it."""
    return transform(array(value), lambda x: func(x))[0]


def join_range(
    start: Column,
    end: Column,
    get_text: Callable[[Column], Column],
    separator: str = "",
) -> Column:
    """Concatenate the non-null strings at indices ``start`` to ``end``, inclusive.

    The cost is linear in the range length, whereas ``slice`` copies the whole array on each call.
    """
    return array_join(transform(sequence(start, end), get_text), separator)


def blocks(items: Column, size: int) -> Column:
    """Split an array into consecutive blocks of up to ``size`` items; ``[]`` yields ``[[]]``."""
    starts = sequence(lit(1), greatest(F.size(items), lit(1)), lit(size))
    return transform(starts, lambda start: F.slice(items, start, size))
