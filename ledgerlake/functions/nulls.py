"""Null-check predicates."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return true if all columns are non-null. Unlike ``dropna``, this filter is pushed down to the Parquet scan."""
    return reduce(operator.and_, map(F.isnotnull, columns))
