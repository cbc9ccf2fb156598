"""Helpers for combining row-level predicates."""

import functools
import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return functools.reduce(
        operator.and_, [F.col(name).isNotNull() for name in columns]
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return functools.reduce(operator.or_, conditions)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions that evaluate to true."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
