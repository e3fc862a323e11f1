"""Statistical functions that handle constant or empty input without raising errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    count,
    count_if,
    covar_pop,
    element_at,
    expr,
    greatest,
    lit,
    size,
    stddev_pop,
    transform,
    try_divide,
    when,
)

from basinflow.functions.columns import as_column


def share(condition: Column) -> Column:
    """Aggregate: return the fraction of rows that meet a condition."""
    return try_divide(count_if(condition), count("*"))


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate: check for more than one distinct value. Unlike a variance check, this has no rounding error."""
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Aggregate: return the Pearson correlation of complete pairs, or null if either column is constant."""
    pearson_r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_multiple_values(x) & has_multiple_values(y), pearson_r)


def nearest_rank_percentile(
    sorted_values: Column | str, percent: Column | int
) -> Column:
    """Return the nearest-rank percentile of a non-empty array sorted in ascending order."""
    rank = ceil(size(sorted_values) * percent / 100).cast("int")
    return element_at(sorted_values, greatest(rank, lit(1)))


def minmax_scale(
    value: Column | str, min_value: Column | str, max_value: Column | str
) -> Column:
    """Min-max scale a value to [0, 1]. Equal bounds give 0, and nulls are preserved."""
    value, min_value, max_value = (
        as_column(column).cast("double") for column in (value, min_value, max_value)
    )
    return (value - min_value) / when(
        max_value > min_value, max_value - min_value
    ).otherwise(1.0)


def histogram_edges(min_value: Column, max_value: Column, n_bins: int) -> Column:
    """Return the edges of equal-width bins. Equal bounds give a range of width 1 centered on that value."""
    margin = when(min_value == max_value, 0.5).otherwise(0.0)
    low, high = min_value - margin, max_value + margin
    lower_edges = transform(
        expr(f"sequence(0, {n_bins - 1})"), lambda i: low + i * ((high - low) / n_bins)
    )
    return array_append(lower_edges, high)


def histogram_bin(value: Column, edges: Column) -> Column:
    """Return a value's 0-based bin index. Bins include their lower edge; the last also includes its upper edge."""
    inner_edges = F.slice(edges, 2, size(edges) - 2)
    return size(F.filter(inner_edges, lambda edge: edge <= value))
