"""Aggregate weather samples to daily values and align the sources by basin and date.

Every aggregation groups by basin and day, so Spark can partially aggregate before the shuffle, and a basin with
many samples is distributed across tasks by date.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.types import StructField, StructType

from basinflow.functions.columns import quoted
from basinflow.functions.dates import floor_to_day
from basinflow.operators.cadence import infer_cadence
from basinflow.operators.joins import lookup_join, split_by_lookup, union_all
from basinflow.operators.selection import basin_attributes, finished_samples
from basinflow.settings import BASIN, BASIN_DAY, Rule, Source
from basinflow.storage import materialize


def mean_rules(*variables: str) -> list[Rule]:
    """Build rules that average each variable and keep its name."""
    return [Rule(variable, "mean", variable) for variable in variables]


def build_aggregates(rules: Sequence[Rule]) -> list[Column]:
    """Build one aggregate expression per rule. Each ignores nulls and returns null if all inputs are null."""
    return [
        expr(f"{rule.statistic}({quoted(rule.variable)}) AS {quoted(rule.output)}")
        for rule in rules
    ]


def fill_null_sums(
    rules: Sequence[Rule], condition: Column | None = None
) -> dict[str, Column]:
    """Build a `withColumns` mapping that replaces null sums with 0, optionally only where `condition` holds."""
    zero = lit(0.0) if condition is None else when(condition, 0.0)
    return {
        rule.output: coalesce(quoted(rule.output), zero)
        for rule in rules
        if rule.statistic == "sum"
    }


def finished_samples_with_date(samples: DataFrame) -> DataFrame:
    """Return the finished samples with a calendar `date` column."""
    return finished_samples(samples).withColumn("date", floor_to_day())


def _aggregate_by_keys(
    samples: DataFrame, rules: Sequence[Rule], keys: Sequence[str]
) -> DataFrame:
    daily = samples.groupBy(*keys).agg(
        expr("count(*) AS n_samples"), *build_aggregates(rules)
    )
    return daily.withColumns(fill_null_sums(rules))


def aggregate_basin_days(samples: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Aggregate samples to one row per basin and date, across all spatial units and regardless of cadence."""
    return _aggregate_by_keys(
        finished_samples_with_date(samples), rules, BASIN_DAY
    ).drop("n_samples")


def resample_to_daily(
    samples: DataFrame, rules: Sequence[Rule], source: Source | None = None
) -> DataFrame:
    """Aggregate samples to one row per basin, spatial unit and date, including duplicate samples and partial days.

    A sum over only missing samples is 0, except in basins with a daily cadence, where it stays null. The cadence
    is inferred per basin unless `source` declares it.
    """
    dated = finished_samples_with_date(samples)
    daily = dated.groupBy(*BASIN, "hru", "date").agg(*build_aggregates(rules))
    if source and source.regular:
        return daily.withColumns(fill_null_sums(rules, lit(not source.is_daily)))
    daily = daily.join(_detect_daily_cadence(dated, source), list(BASIN))
    return daily.withColumns(fill_null_sums(rules, ~col("is_daily"))).drop("is_daily")


def resample_unless_daily(
    samples: DataFrame, rules: Sequence[Rule], source: Source | None = None
) -> DataFrame:
    """Pass through the values of basins with a daily cadence, and aggregate all other basins by date.

    Daily samples are only projected, never shuffled. If `source` declares its cadence, a single scan is enough.
    Otherwise a timestamp scan classifies the basins, and the samples are split by a lookup on the smaller class.
    The values are scanned twice only if there are both daily and non-daily basins.
    """
    dated = finished_samples_with_date(samples)
    keys = (*BASIN, "hru", "date", "passed_through")

    def to_daily(df: DataFrame, is_daily: bool) -> DataFrame:
        df = df.withColumn("passed_through", lit(is_daily))
        if is_daily:
            return df.selectExpr(
                *keys,
                *(
                    f"{quoted(rule.variable)} AS {quoted(rule.output)}"
                    for rule in rules
                ),
            )
        return _aggregate_by_keys(df, rules, keys).drop("n_samples")

    if source and source.regular:
        return to_daily(dated, source.is_daily)
    basins = materialize(_detect_daily_cadence(dated, source), "cadence")
    n_daily, n_non_daily = basins.selectExpr(
        "count_if(is_daily)", "count_if(NOT is_daily)"
    ).first()
    mostly_daily = n_daily >= n_non_daily
    if not (n_daily and n_non_daily):
        return to_daily(dated, mostly_daily)
    minority, majority = split_by_lookup(
        dated,
        basins.where(col("is_daily") != mostly_daily).select(*BASIN),
        spread_by="date",
    )
    return to_daily(majority, mostly_daily).unionByName(
        to_daily(minority, not mostly_daily)
    )


def _detect_daily_cadence(samples: DataFrame, source: Source | None) -> DataFrame:
    return infer_cadence(samples, BASIN, source and source.step_us).select(
        *BASIN, "is_daily"
    )


def aggregate_local_days(
    samples: DataFrame, attributes: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Aggregate UTC samples by date in each gauge's local standard time, to match its discharge dates.

    Basins without a known offset default to UTC.
    """
    offsets = basin_attributes(attributes).select(*BASIN, "utc_offset_min")
    localized = (
        lookup_join(finished_samples(samples), offsets, BASIN, "left", spread_by="ts")
        .fillna({"utc_offset_min": 0})
        .withColumn(
            "local_date",
            floor_to_day(expr("ts + INTERVAL '1' MINUTE * utc_offset_min")),
        )
    )
    return _aggregate_by_keys(
        localized, rules, (*BASIN, "local_date", "utc_offset_min")
    )


def cogroup_daily_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Cogroup tables into one row per basin and date, with each table's values in a struct named after it.

    This is equivalent to a full outer join, but chained joins would shuffle again at every step. A union followed by
    a group-by reuses the partitioning from the upstream aggregations. Values are flattened first because Spark can
    hash-aggregate flat columns, whereas structs would force a sort-based aggregation.
    """
    flat_tables = []
    flat_columns = []
    struct_exprs = []

    def flatten_struct(
        fields: Sequence[StructField], path: str, select_exprs: list[str]
    ) -> str:
        """Append a projection of each leaf field to `select_exprs` and return the SQL that rebuilds the struct."""
        field_exprs = []
        for field in fields:
            if isinstance(field.dataType, StructType):
                value = flatten_struct(
                    field.dataType, f"{path}{quoted(field.name)}.", select_exprs
                )
            else:
                value = f"_{len(flat_columns)}"
                flat_columns.append(value)
                select_exprs.append(f"{path}{quoted(field.name)} AS {value}")
            field_exprs.append(f"{value} AS {quoted(field.name)}")
        return f"struct({', '.join(field_exprs)})"

    for index, (name, df) in enumerate(tables.items()):
        select_exprs = [f"{1 << index}L AS _tables"]
        struct_sql = flatten_struct(
            [field for field in df.schema if field.name not in BASIN_DAY],
            "",
            select_exprs,
        )
        flat_tables.append(df.selectExpr(*BASIN_DAY, *select_exprs))
        struct_exprs.append(
            f"if(getbit(_tables, {index}) = 1, {struct_sql}, NULL) AS {quoted(name)}"
        )
    aggregates = map(
        expr,
        [
            "bit_or(_tables) AS _tables",
            *(f"max({name}) AS {name}" for name in flat_columns),
        ],
    )
    return (
        union_all(flat_tables)
        .groupBy(*BASIN_DAY)
        .agg(*aggregates)
        .selectExpr(*BASIN_DAY, *struct_exprs)
    )


def outer_join_daily_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Full outer join tables on basin and date, adding `n_tables`, the number of tables that contain each key."""
    value_columns = [
        name for df in tables for name in df.columns if name not in BASIN_DAY
    ]
    if len(set(value_columns)) < len(value_columns):
        raise ValueError("Tables to be aligned must not share a value column")
    by_alias = {f"table_{index}": df for index, df in enumerate(tables)}
    n_tables = " + ".join(f"int({name} IS NOT NULL)" for name in by_alias)
    return cogroup_daily_tables(by_alias).selectExpr(
        *BASIN_DAY, f"{n_tables} AS n_tables", *(f"{name}.*" for name in by_alias)
    )


def align_sources(
    forcing: Mapping[Source, DataFrame],
    rules: Mapping[Source, Sequence[Rule]],
    how: str = "outer",
) -> DataFrame:
    """Join the daily values of several sources, keeping dates present in any (`outer`) or all (`inner`) of them."""
    if how not in ("outer", "inner"):
        raise ValueError(f"how must be 'outer' or 'inner', not {how!r}")
    aligned = outer_join_daily_tables(
        [
            aggregate_basin_days(forcing[source], source_rules)
            for source, source_rules in rules.items()
        ]
    )
    if how == "inner":
        return aligned.where(f"n_tables = {len(rules)}").drop("n_tables")
    return aligned.withColumnRenamed("n_tables", "n_sources")
