"""Comparison helpers for change detection in merges."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import DataType

from registrail.schemas import BIGINT, BOOLEAN, DATE, TEXT, TIME

# Per-type sentinels that replace null when target and source rows are compared.
NULL_SENTINELS = {
    BIGINT: -1,
    TEXT: "X",
    BOOLEAN: False,
    DATE: "1900-01-01",
    TIME: "1900-01-01",
}


@cache
def stand_in(kind: DataType) -> Column:
    """Return the sentinel that a merge treats as equal to null for this data type."""
    return lit(NULL_SENTINELS[kind]).cast(kind)


def coalesce_with_sentinel(value: Column, kind: DataType) -> Column:
    """Replace null with the data type's sentinel for merge comparisons."""
    return coalesce(value, stand_in(kind))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; the result is true if there are none."""
    return reduce(operator.and_, conditions, lit(True))
