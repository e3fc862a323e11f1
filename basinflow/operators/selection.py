"""Filters and projections that select the basins, rows and variables for a job."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc, lit, row_number

from basinflow.functions.columns import float_columns, nan_to_null, quoted
from basinflow.functions.dates import floor_to_day
from basinflow.functions.ids import basin_name, is_temp_file
from basinflow.operators.joins import lookup_join, union_tagged
from basinflow.operators.ranking import rank_within_groups
from basinflow.settings import EXCLUSION_PHRASE, BASIN, DEFAULTS, Settings, Source


class UnknownBasinError(LookupError):
    """Raised when the requested basin has no samples."""


class UnknownVariableError(ValueError):
    """Raised when the requested variable is not in the table."""


def filter_by_country(
    df: DataFrame, countries: Sequence[str] | None = DEFAULTS.countries
) -> DataFrame:
    return df if countries is None else df.where(col("country").isin(list(countries)))


def drop_null_basin_keys(df: DataFrame) -> DataFrame:
    return df.where("country IS NOT NULL AND station_id IS NOT NULL")


def finished_samples(samples: DataFrame) -> DataFrame:
    """Drop weather samples from incomplete (temp) files and replace NaN with null."""
    return nan_to_null(samples.where(~is_temp_file()))


def union_sources(forcing: Mapping[Source, DataFrame], *columns: str) -> DataFrame:
    """Union all sources into one table of basin keys, `source` and the given columns, excluding temp files."""
    is_complete_file = ~is_temp_file()
    tables = {
        source.name: df.where(is_complete_file).select(*BASIN, *columns)
        for source, df in forcing.items()
    }
    return union_tagged(tables, "source")


def select_variables(samples: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Select the key columns and the given variables, ignoring any that are not in the table."""
    available_cols = [name for name in samples.columns if name in variables]
    return samples.select(*BASIN, "hru", "ts", *map(quoted, available_cols))


def suffix_shared_variables(
    samples: DataFrame, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the source suffix to variables shared by multiple sources to avoid column name collisions."""
    return samples.toDF(
        *(settings.output_name(name, source) for name in samples.columns)
    )


def flatten_series(samples: DataFrame) -> DataFrame:
    """Replace `ts` with `date` and drop `hru`, without aggregating. A date repeats once per HRU and timestamp."""
    return (
        samples.withColumn("ts", floor_to_day())
        .withColumnRenamed("ts", "date")
        .drop("hru")
    )


def _matches_exclusion_reason(phrase: str) -> Column:
    return col("reason").rlike("(?iu)" + re.escape(phrase))


def get_unusable_stations(
    exclusions: DataFrame, phrase: str = EXCLUSION_PHRASE
) -> DataFrame:
    """The distinct ids that the exclusion register bars. They are barred in every country."""
    return (
        exclusions.where(_matches_exclusion_reason(phrase))
        .select("station_id")
        .distinct()
    )


def summarize_exclusions(
    exclusions: DataFrame, phrase: str = EXCLUSION_PHRASE
) -> DataFrame:
    """For each excluded station, count the notes that match `phrase` and the total number of notes."""
    return (
        exclusions.where("station_id <> ''")
        .groupBy("station_id")
        .agg(
            count_if(_matches_exclusion_reason(phrase)).alias("n_barring"),
            F.count("*").alias("n_notes"),
        )
        .where("n_barring > 0")
    )


def exclude_unusable(
    df: DataFrame, exclusions: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Drop the rows of excluded stations.

    If the row count per station is unbounded, set `spread_by` to a column that varies within a station to avoid skew.
    """
    excluded_stations = get_unusable_stations(exclusions)
    if spread_by:
        filtered = lookup_join(
            df, excluded_stations, ["station_id"], "left_anti", spread_by=spread_by
        )
    else:
        filtered = df.join(excluded_stations, "station_id", "left_anti")
    return filtered.select(*map(quoted, df.columns))


def mark_unusable(basins: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Add the boolean column `unusable`."""
    excluded_stations = get_unusable_stations(exclusions).withColumn(
        "unusable", lit(True)
    )
    return basins.join(excluded_stations, "station_id", "left").fillna(
        {"unusable": False}
    )


def restrict_to_stations(
    df: DataFrame, stations: DataFrame, spread_by: str
) -> DataFrame:
    """Filter to the given stations, in any country. `spread_by` is a column that varies within a station."""
    station_ids = stations.select("station_id").distinct()
    filtered = lookup_join(
        df, station_ids, ["station_id"], "left_semi", spread_by=spread_by
    )
    return filtered.select(*map(quoted, df.columns))


def build_usable_basin_list(
    stations: DataFrame, exclusions: DataFrame, countries: Sequence[str]
) -> DataFrame:
    """Return the distinct non-excluded basins, each with its name (`line`) and `position` within its country."""
    basins = (
        filter_by_country(stations, countries)
        .where("station_id <> ''")
        .select(*BASIN)
        .distinct()
    )
    ranked = rank_within_groups(
        exclude_unusable(basins, exclusions), ["country"], "station_id", "position"
    )
    return ranked.select(*BASIN, "position", basin_name().alias("line"))


def first_n_per_group(
    df: DataFrame, order_by: str, count: int = 1, keys: Sequence[str] = BASIN
) -> DataFrame:
    """Return the first `count` rows per group. Spark applies the limit to each input partition before the shuffle."""
    position = row_number().over(Window.partitionBy(*keys).orderBy(order_by))
    return (
        df.withColumn("_position", position)
        .where(f"_position <= {count:d}")
        .drop("_position")
    )


def basin_attributes(attributes: DataFrame) -> DataFrame:
    """Deduplicate attributes by basin, keeping the first row in file order."""
    return nan_to_null(first_n_per_group(drop_null_basin_keys(attributes), "row_id"))


def find_basin_with_most_samples(samples: DataFrame) -> tuple[str, str]:
    """Return the country and ID of the basin with the most samples, ignoring temp files and breaking ties by key."""
    counts = finished_samples(samples).groupBy(*BASIN).count()
    top_basin = counts.orderBy(desc("count"), *BASIN).first()
    if top_basin is None:
        raise UnknownBasinError("No basin has samples")
    return top_basin.country, top_basin.station_id


def basin_series(
    samples: DataFrame, country: str, station_id: str, variable: str
) -> DataFrame:
    """Return a basin's time series for one weather variable, with each sample's `position` in time order."""
    if variable not in float_columns(samples):
        raise UnknownVariableError(f"The samples have no variable {variable}")
    basin_samples = finished_samples(_filter_to_basin(samples, country, station_id))
    series = basin_samples.select(
        *BASIN, "hru", "ts", col(quoted(variable)).alias("value")
    )
    return _with_time_position(series, "hru", "value").select(
        *BASIN, "position", "hru", "ts", "value"
    )


def discharge_series(
    observations: DataFrame, basin: tuple[str, str] | None, variables: Sequence[str]
) -> DataFrame:
    """Unpivot a basin's observations to one row per observation and variable, with its `position` in time order.

    Returns an empty DataFrame if `basin` is None.
    """
    if unknown := sorted(
        set(variables) - (set(observations.columns) - {*BASIN, "seq", "ts"})
    ):
        raise UnknownVariableError(f"The observations have no variables {unknown}")
    basin_obs = nan_to_null(
        _filter_to_basin(observations, *basin) if basin else observations.limit(0)
    )
    values = [
        col(quoted(name)).cast("double").alias(name)
        for name in dict.fromkeys(variables)
    ]
    series = _with_time_position(basin_obs, "seq").unpivot(
        [*BASIN, "position", "seq", "ts"], values, "variable", "value"
    )
    return series.select(*BASIN, "variable", "position", "seq", "ts", "value")


def _filter_to_basin(df: DataFrame, country: str, station_id: str) -> DataFrame:
    filtered = df.where((col("country") == country) & (col("station_id") == station_id))
    if filtered.isEmpty():
        raise UnknownBasinError(f"Basin {country}_{station_id} has no samples")
    return filtered


def _with_time_position(series: DataFrame, *tiebreakers: str) -> DataFrame:
    """Add a 1-based `position` in time order to a single basin's rows.

    Rows are numbered within each day and offset by the row count of the preceding days, so the full series is never
    sorted in a single task. The offsets table has only one row per date, so it is safe to broadcast.
    """
    series = series.withColumn("date", floor_to_day())
    preceding_count = F.sum("count").over(
        Window.partitionBy(*BASIN).orderBy("date")
    ) - col("count")
    offsets = (
        series.groupBy(*BASIN, "date")
        .count()
        .select("date", preceding_count.alias("offset"))
    )
    row_number_in_day = row_number().over(
        Window.partitionBy("date").orderBy("ts", *tiebreakers)
    )
    return series.join(broadcast(offsets), "date").withColumn(
        "position", col("offset") + row_number_in_day
    )
