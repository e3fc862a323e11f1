"""Union and join helpers that handle data skew, where one basin has a large share of all rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, monotonically_increasing_id

from basinflow.functions.columns import quoted
from basinflow.settings import BASIN_DAY
from basinflow.storage import materialize

BROADCAST_LIMIT_BYTES = 64 * 2**20
# Session config key that overrides BROADCAST_LIMIT_BYTES.
BROADCAST_LIMIT_OPTION = "spark.basinflow.broadcastLimitBytes"

_ROW_OVERHEAD_BYTES = 32
# Hot keys are split into salt buckets, sized so that this many fill an average shuffle partition.
_SALT_BUCKETS_PER_PARTITION = 8


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_tagged(tables: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union tables, recording the name of each row's source table in `tag_col`."""
    return union_all(df.withColumn(tag_col, lit(name)) for name, df in tables.items())


def join_daily_tables(
    left: DataFrame, right: DataFrame, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two daily tables, reusing the partitioning from their aggregations to avoid another shuffle.

    Time series compress so well that, without the hint, the planner would try to broadcast millions of rows.
    """
    return left.join(right.hint("merge"), list(BASIN_DAY), how)


def fits_broadcast(lookup: DataFrame) -> bool:
    """Check whether a table of flat columns and double arrays is small enough to broadcast. Triggers a Spark job."""
    fixed_bytes = _ROW_OVERHEAD_BYTES + 8 * len(lookup.columns)
    templates = {"string": "octet_length({})", "array<double>": "8L * array_size({})"}
    size_exprs = [
        f"coalesce({templates[dtype].format(quoted(name))}, 0)"
        for name, dtype in lookup.dtypes
        if dtype in templates
    ]
    (total_bytes,) = lookup.selectExpr(
        f"coalesce(sum({' + '.join([str(fixed_bytes), *size_exprs])}), 0)"
    ).first()
    return total_bytes <= int(
        lookup.sparkSession.conf.get(BROADCAST_LIMIT_OPTION, str(BROADCAST_LIMIT_BYTES))
    )


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a hint to one side of a join on unique keys: broadcast if it is small enough, sort-merge otherwise."""
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | None,
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table, such as a list of stations.

    Lookup tables grow with the number of basins, so the size is checked first. A small table is broadcast, which
    avoids shuffling `rows`; a large one falls back to `salted_join`.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how, spread_by=spread_by)


def split_by_lookup(
    rows: DataFrame, keys: DataFrame, *, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those with and without a match in `keys`, using the same strategy as `lookup_join`."""
    if fits_broadcast(keys):
        return tuple(
            rows.join(broadcast(keys), keys.columns, how) for how in ("semi", "anti")
        )
    return tuple(
        salted_join(rows, keys, keys.columns, how, spread_by=spread_by)
        for how in ("semi", "anti")
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], *, spread_by: tuple[str, str]
) -> DataFrame:
    """Inner join tables that may both have hot keys. Broadcast `right` if it fits, otherwise salt both sides."""
    if fits_broadcast(right):
        return left.join(broadcast(right), list(on))
    left_hot_keys = _find_hot_keys(left, on)
    right_hot_keys = _find_hot_keys(right, on)
    left, right = _salt(left, right, left_hot_keys, spread_by[0], "_left_salt")
    right, left = _salt(right, left, right_hot_keys, spread_by[1], "_right_salt")
    return left.join(right.hint("merge"), [*on, "_left_salt", "_right_salt"]).drop(
        "_left_salt", "_right_salt"
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | None,
) -> DataFrame:
    """Run an inner or left join, salting hot keys with a hash of the `spread_by` column.

    Each key gets salt buckets in proportion to its share of the rows, and only hot keys have their lookup rows
    replicated. Pass `spread_by=None` if no column varies within a key. The rows are then given IDs and materialized
    first, so that the salt is deterministic across task retries.
    """
    if spread_by is None:
        rows_with_id = materialize(
            rows.withColumn("_number", monotonically_increasing_id()), "numbered"
        )
        return salted_join(rows_with_id, lookup, on, how, spread_by="_number").drop(
            "_number"
        )
    salted, replicated = _salt(
        rows, lookup, _find_hot_keys(rows, on), spread_by, "_salt"
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def _n_salt_buckets(rows: DataFrame) -> int:
    return _SALT_BUCKETS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def _find_hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Find keys needing multiple salt buckets (`_pieces`). Bounded by the bucket count, so safe to broadcast."""
    counts = rows.groupBy(*on).agg(expr("count(*) AS _rows"))
    return broadcast(
        counts.withColumn("_all_rows", counts.selectExpr("sum(_rows)").scalar())
        .selectExpr(
            *on, f"ceil(_rows / _all_rows * {_n_salt_buckets(rows)}) AS _pieces"
        )
        .where("_pieces > 1")
    )


def _salt(
    skewed: DataFrame,
    other: DataFrame,
    hot_keys: DataFrame,
    spread_by: str,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign each row of `skewed` to a salt bucket, and replicate each row of `other` across its key's buckets."""
    on = hot_keys.columns[:-1]

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(hot_keys, on, "left")
            .withColumn(salt_col, expr(salt_expr))
            .drop("_pieces")
        )

    return (
        with_salt(
            skewed,
            f"pmod(xxhash64({quoted(spread_by)}), {_salt_range_sql(on, _n_salt_buckets(skewed))})",
        ),
        with_salt(other, "explode(sequence(0, coalesce(_pieces, 1) - 1))"),
    )


def _salt_range_sql(keys: Sequence[str], n_buckets: int) -> str:
    """Build the SQL for a row's number of salt buckets. Null keys never match, so they can use any bucket."""
    return f"if({' OR '.join(f'{quoted(key)} IS NULL' for key in keys)}, {n_buckets}, coalesce(_pieces, 1))"
