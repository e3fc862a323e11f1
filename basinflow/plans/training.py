"""Build the training table: all forcing sources and observed discharge, one row per basin and day.

The samples are scanned once. Each source is aggregated to daily values plus the statistics needed for
validation, then cogrouped with the other sources and discharge without an extra shuffle. All downstream
steps read this aligned table, whose size per basin is bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, inline, when

from basinflow.functions.columns import nan_to_null, quoted, text_literal
from basinflow.functions.dates import floor_to_day, is_midnight
from basinflow.operators.daily import build_aggregates, cogroup_daily_tables
from basinflow.operators.joins import with_join_hint
from basinflow.operators.observations import first_values
from basinflow.operators.selection import exclude_unusable, filter_by_country
from basinflow.operators.validation import aggregate_days_with_stats, validate_basins
from basinflow.settings import (
    BASIN,
    BASIN_DAY,
    DEFAULTS,
    DISCHARGE_FLAGS,
    Rule,
    Settings,
    Source,
)
from basinflow.sources.basin_csv import write_basin_csvs
from basinflow.sources.tables import read_forcing, read_table
from basinflow.storage import materialize


class RejectedBasinError(ValueError):
    """Raised when a basin fails validation in strict mode."""


@dataclass(frozen=True)
class TrainingData:
    """The daily `table`, the `accepted` basins (some may have no rows in it), and the `rejected` basins."""

    table: DataFrame
    accepted: DataFrame
    rejected: DataFrame

    def write(self, output_dir: str, label: str, **options) -> DataFrame:
        """Write one CSV file per accepted basin, forwarding `options` to `write_basin_csvs`."""
        return write_basin_csvs(
            self.table, output_dir, label, basins=self.accepted, **options
        )


def build_training_data(
    forcing: Mapping[Source, DataFrame],
    observations: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    register: DataFrame | None = None,
    basins: DataFrame | None = None,
) -> TrainingData:
    """Aggregate, validate and align the sources, and attach the targets.

    The table contains the days with an observation and a sample from at least one source. Basins that fail
    validation are dropped and reported in `rejected`, one row per failure.

    Args:
        forcing: Samples for each configured source. Variables missing from a table are omitted from the output.
        observations: Discharge records, with `seq` giving their order in the file.
        register: An exclusion register. Excluded stations appear in neither `accepted` nor `rejected`.
        basins: The distinct basins to convert. Defaults to all basins with data.
    """
    if missing_targets := [
        name for name in settings.targets if name not in observations.columns
    ]:
        raise ValueError(
            f"The observations lack the target variables {missing_targets}"
        )
    settings = settings.with_variables_of(
        {source.name: forcing[source].columns for source in settings.sources}
    )
    rules = {
        source: [
            rule
            for rule in settings.rules(source)
            if rule.variable in forcing[source].columns
        ]
        for source in settings.sources
    }
    daily_tables = {
        source.suffix: aggregate_days_with_stats(
            nan_to_null(forcing[source]), *build_aggregates(source_rules)
        )
        for source, source_rules in rules.items()
    }
    daily_df = cogroup_daily_tables(
        {**daily_tables, "target": _target_days(observations, settings)}
    )
    # Filter basins before materializing. When these lists are small, the optimizer pushes them down to the scan.
    daily_df = filter_by_country(daily_df, settings.countries)
    if basins is not None:
        basins = basins if register is None else exclude_unusable(basins, register)
        daily_df = daily_df.join(
            with_join_hint(basins.select(*BASIN)), list(BASIN), "left_semi"
        )
    elif register is not None:
        daily_df = exclude_unusable(daily_df, register)
    daily_df = materialize(daily_df, "aligned-days")

    validation_results = validate_basins(
        _unpivot_daily_stats(daily_df, settings),
        _basins_with_all_targets(daily_df, settings),
        basins,
        forcing,
        settings,
    )
    rejected = validation_results.select(*BASIN, inline("failures"))
    raise_if_strict(rejected, settings)

    accepted = validation_results.where("size(failures) = 0")
    return TrainingData(
        _build_training_rows(daily_df, accepted, rules, settings),
        accepted.select(*BASIN),
        rejected,
    )


def training_data_from_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> TrainingData:
    """Run `build_training_data` on the tables in `data_dir` for all usable basins."""
    return build_training_data(
        read_forcing(spark, data_dir, settings.sources, settings.sought_variables),
        read_table(spark, data_dir, "flow_observations"),
        settings,
        register=read_table(spark, data_dir, "exclusion_register"),
    )


def raise_if_strict(rejected: DataFrame, settings: Settings) -> None:
    if settings.strict and (failure := rejected.orderBy(*rejected.columns).first()):
        raise RejectedBasinError(
            f"{failure.country}_{failure.station_id}, source {failure.source}: {failure.reason}"
        )


def _target_days(observations: DataFrame, settings: Settings) -> DataFrame:
    """Return the first record per basin and day. Null-date rows only indicate that the basin has observations."""
    date = (
        floor_to_day()
        if settings.floor_targets
        else when(is_midnight(), floor_to_day())
    )
    grouped = nan_to_null(observations).groupBy(*BASIN, date.alias("date"))
    flag_counts = (count(flag).alias(f"n_{flag}") for flag in _target_flags(settings))
    return grouped.agg(
        expr("count(*) AS n_entries"), *first_values(settings.targets), *flag_counts
    ).drop("seq")


def _target_flags(settings: Settings) -> list[str]:
    return [name for name in settings.targets if name in DISCHARGE_FLAGS]


def _basins_with_all_targets(daily_df: DataFrame, settings: Settings) -> DataFrame:
    """Return rows for basins that have every target. An all-null flag is treated as missing from the file."""
    observed = daily_df.where("target.n_entries > 0")
    if flags := _target_flags(settings):
        has_all_flags = expr(
            " AND ".join(f"sum(target.n_{flag}) > 0" for flag in flags)
        )
        return (
            observed.groupBy(*BASIN)
            .agg(has_all_flags.alias("complete"))
            .where("complete")
        )
    return observed


def _unpivot_daily_stats(daily_df: DataFrame, settings: Settings) -> DataFrame:
    stack_args = ", ".join(
        f"{text_literal(source.name)}, {quoted(source.suffix)}._facts"
        for source in settings.sources
    )
    unpivoted = daily_df.selectExpr(
        *BASIN, f"stack({len(settings.sources)}, {stack_args}) AS (source, _facts)"
    )
    return unpivoted.where("_facts IS NOT NULL")


def _build_training_rows(
    daily_df: DataFrame,
    accepted: DataFrame,
    rules: Mapping[Source, Sequence[Rule]],
    settings: Settings,
) -> DataFrame:
    def has_samples_sql(source: Source) -> str:
        return f"{quoted(source.suffix)}._facts.n_rows > 0"

    def output_column_sql(source: Source, rule: Rule) -> str:
        value_expr = f"{quoted(source.suffix)}.{quoted(rule.output)}"
        if rule.statistic == "sum":
            # A sum over all-null samples is 0, but a null from a daily source stays null.
            zero_fill_condition = f"{has_samples_sql(source)} AND NOT array_contains(daily_sources, {text_literal(source.name)})"
            value_expr = f"coalesce({value_expr}, if({zero_fill_condition}, 0D, NULL))"
        return f"{value_expr} AS {quoted(rule.output)}"

    return (
        daily_df.where(
            f"date IS NOT NULL AND target.n_entries > 0 AND ({' OR '.join(map(has_samples_sql, rules))})"
        )
        .join(accepted, list(BASIN))
        .selectExpr(
            *BASIN_DAY,
            *(
                output_column_sql(source, rule)
                for source, source_rules in rules.items()
                for rule in source_rules
            ),
            *(f"target.{quoted(name)}" for name in settings.targets),
        )
    )
