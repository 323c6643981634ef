"""General-purpose expression helpers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, when

Label = str | int


def bucket_by_thresholds(
    value: Column, thresholds: Sequence[tuple[float, Label]], default: Label | Column
) -> Column:
    """Label ``value`` by the first threshold it meets; use ``default`` if unmatched or null."""
    (first_threshold, first_label), *remaining = thresholds
    case_expr = when(value >= first_threshold, first_label)
    for threshold, label in remaining:
        case_expr = case_expr.when(value >= threshold, label)
    return case_expr.otherwise(default)


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap ``expr`` to block predicate pushdown without changing its value.

    Pushing a filter below a projection inlines the projected expression into the filter, so an
    expensive parse that is both filtered on and selected would run twice per row.
    """
    return explode(array(expr))
