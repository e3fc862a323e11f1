"""Data quality checks and profiling for weather samples. Review these before relying on a conversion."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    inline,
    kll_sketch_get_n_double,
    lit,
    month,
    shiftright,
    unix_date,
    when,
    xxhash64,
)

from basinflow.functions.columns import float_columns, nan_to_null, quoted, text_literal
from basinflow.functions.dates import decade_of, floor_to_day, is_midnight
from basinflow.operators.joins import (
    lookup_join,
    many_to_many_join,
    union_all,
    union_tagged,
)
from basinflow.operators.observations import first_values
from basinflow.operators.partitions import repartition_by_key
from basinflow.operators.selection import finished_samples, union_sources
from basinflow.operators.validation import has_enough_sources
from basinflow.settings import (
    BASIN,
    BASIN_DAY,
    DEFAULTS,
    EM_EARTH,
    ERA5,
    RDRS,
    SERIES,
    Settings,
    Source,
)
from basinflow.sources.tables import COORDINATES
from basinflow.storage import materialize

HOURLY_PRECIPITATION = {ERA5: "mtpr", EM_EARTH: "prcp", RDRS: "rdrs_v2_1_a_pr0_sfc"}

# Physically possible (min, max) range of each variable, in ERA5 units.
ERA5_LIMITS = {
    "mtpr": (0.0, 0.1),
    "t": (180.0, 340.0),
    "rh": (0.0, 1.0),
    "sp": (30_000.0, 110_000.0),
    "msdwswrf": (0.0, 1_500.0),
    "phi": (0.0, 360.0),
}

# Sketch sizes chosen for a quantile rank error of about 0.07% and a distinct-count standard error of about 0.4%.
_QUANTILE_SKETCH_SIZE = 4096
_DISTINCT_SKETCH_BITS = 16


def check_source_completeness(
    forcing: Mapping[Source, DataFrame], settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the sources with rows for each basin, including temp files, and flag whether the count is accepted."""
    source_basins = union_all(df.select(*BASIN).distinct() for df in forcing.values())
    counts = source_basins.groupBy(*BASIN).agg(expr("int(count(*)) AS n_sources"))
    return counts.withColumn("accepted", has_enough_sources(col("n_sources"), settings))


def build_variable_catalog(forcing: Mapping[Source, DataFrame]) -> DataFrame:
    """List each source's variables with their coverage, value range and column name in the daily table."""
    summaries = {
        source.name: _summarize_variables_per_basin(samples)
        for source, samples in forcing.items()
    }
    sources_per_column = Counter(
        name for samples in forcing.values() for name in samples.columns
    )
    suffixes = create_map(
        *(lit(text) for source in forcing for text in (source.name, source.suffix))
    )
    return (
        union_tagged(summaries, "source")
        .groupBy("source", "variable")
        .agg(
            expr("sum(n) AS n_values"),
            expr("count_if(n > 0) AS n_basins"),
            expr("min(least) AS min_value"),
            expr("max(greatest) AS max_value"),
        )
        .withColumn(
            "shared",
            col("variable").isin(
                [name for name, n in sources_per_column.items() if n > 1]
            ),
        )
        .withColumn(
            "output_name",
            concat_ws("_", "variable", when(col("shared"), suffixes[col("source")])),
        )
    )


def _summarize_variables_per_basin(samples: DataFrame) -> DataFrame:
    """Compute each variable's count and range per basin, plus a placeholder row so it appears even without samples."""
    variables = [name for name in float_columns(samples) if name not in COORDINATES]
    stats_sql = ", ".join(
        f"struct({text_literal(name)} AS variable, count({quoted(name)}) AS n, "
        f"min({quoted(name)}) AS least, max({quoted(name)}) AS greatest)"
        for name in variables
    )
    per_basin = (
        finished_samples(samples)
        .groupBy(*BASIN)
        .agg(expr(f"array({stats_sql}) AS entries"))
    )
    placeholders = samples.sparkSession.range(1, numPartitions=1).select(
        explode(lit(variables)).alias("variable")
    )
    return union_all(
        [per_basin.select(inline("entries")), placeholders.withColumn("n", lit(0))]
    )


def find_partial_days(
    forcing: Mapping[Source, DataFrame],
    variables: Mapping[Source, str] = HOURLY_PRECIPITATION,
) -> DataFrame:
    """Return the days on which fewer than 24 distinct hours have a value. Hours are tracked in a bitmask."""
    hours_by_source = {
        source.name: finished_samples(forcing[source]).selectExpr(
            *BASIN,
            "ts",
            "shiftleft(1, hour(ts)) AS hour_bit",
            f"{quoted(variable)} IS NOT NULL AS valued",
        )
        for source, variable in variables.items()
    }
    return (
        union_tagged(hours_by_source, "source")
        .groupBy(*SERIES, floor_to_day().alias("date"))
        .agg(
            expr("count(*) AS n_rows"),
            expr("bit_count(bit_or(hour_bit)) AS n_hours"),
            expr("bit_count(bit_or(if(valued, hour_bit, 0))) AS n_valued_hours"),
        )
        .where("n_valued_hours < 24")
    )


def find_overlapping_files(forcing: Mapping[Source, DataFrame]) -> DataFrame:
    """Return pairs of files that share an HRU and timestamp, which a conversion would double-count.

    Only samples from days covered by multiple files are shuffled. Timestamps that occur in the same set of files are
    aggregated first, so each set is expanded into result pairs once rather than once per timestamp, using as many
    tasks as it has files. A set is identified by a 128-bit digest of its file names, and its members are looked up
    from its first timestamp, so no single row or group has to hold the full list.
    """
    sample_keys = (*SERIES, "hru", "ts")
    file_set_keys = (*SERIES, "digest_0", "digest_1")
    candidates = materialize(
        _candidate_overlap_timestamps(union_sources(forcing, "file_name", "hru", "ts")),
        "contested-stamps",
    )
    file_sets = (
        repartition_by_key(candidates, sample_keys)
        .groupBy(*sample_keys)
        .agg(
            expr("count(*) n_files"),
            *(expr(f"bit_xor(xxhash64({n}, file_name)) digest_{n}") for n in (0, 1)),
        )
        .where("n_files > 1")
        .groupBy(*file_set_keys)
        .agg(
            *map(
                expr,
                [
                    "count(*) n_shared",
                    "min_by(hru, ts) hru",
                    "min(ts) ts",
                    "max(ts) last_ts",
                ],
            )
        )
    )
    members = lookup_join(
        candidates,
        materialize(file_sets, "file-sets"),
        sample_keys,
        spread_by="file_name",
    )
    members = materialize(
        members.withColumnsRenamed({"file_name": "file_a", "ts": "first_ts"}), "members"
    )
    right_files = members.selectExpr(*file_set_keys, "file_a AS file_b")
    left_files = members.repartition(*SERIES, "file_a")
    return (
        many_to_many_join(
            left_files, right_files, file_set_keys, spread_by=("file_a", "file_b")
        )
        .where("file_a < file_b")
        .groupBy(*SERIES, "file_a", "file_b")
        .agg(
            F.sum("n_shared").alias("n_shared"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def _candidate_overlap_timestamps(samples: DataFrame) -> DataFrame:
    """Return each file's distinct HRUs and timestamps on days also covered by another file in the same series.

    A file's days are encoded as bitmasks of 64 days per row, since one row per day would not shrink a daily source.
    """
    day_number = unix_date(floor_to_day())
    samples = samples.withColumns(
        {"period": shiftright(day_number, 6), "day": day_number.bitwiseAND(63)}
    )
    period_keys = (*SERIES, "period")
    dedup_keys = (*SERIES, "hru", "ts", "file_name")
    preceding_files = (
        Window.partitionBy(*period_keys)
        .orderBy("file_name")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = (
        samples.groupBy(*period_keys, "file_name")
        .agg(expr("bit_or(shiftleft(1L, day)) AS days"), expr("count(*) AS n_rows"))
        .withColumn("taken", bit_or("days").over(preceding_files))
        .groupBy(*period_keys)
        .agg(expr("bit_or(days & taken) AS shared_days"), expr("sum(n_rows) AS n_rows"))
        .where("shared_days != 0")
    )
    overlaps = materialize(overlaps, "contested")
    (n_rows,) = overlaps.selectExpr("coalesce(sum(n_rows), 0)").first()
    candidates = lookup_join(
        samples, overlaps.drop("n_rows"), period_keys, spread_by="ts"
    ).where("getbit(shared_days, day) = 1")
    return repartition_by_key(
        candidates.select(*dedup_keys), dedup_keys, n_rows
    ).distinct()


def out_of_range(limits: Mapping[str, tuple[float, float]] = ERA5_LIMITS) -> Column:
    """Return a predicate that is true if any variable is outside its limits. Nulls and NaNs are not flagged."""
    conditions = (
        f"nanvl({quoted(name)}, NULL) NOT BETWEEN {low}D AND {high}D"
        for name, (low, high) in limits.items()
    )
    return expr(f"coalesce({' OR '.join(conditions)}, false)")


def find_range_violations(
    samples: DataFrame, limits: Mapping[str, tuple[float, float]] = ERA5_LIMITS
) -> DataFrame:
    """Return one row per sample and out-of-range variable, with the violated bound in `side`."""
    stack_args = ", ".join(
        f"{text_literal(name)}, {quoted(name)}, {low}D, {high}D"
        for name, (low, high) in limits.items()
    )
    sample_keys = (*BASIN, "file_name", "hru", "ts")
    return (
        nan_to_null(samples)
        .selectExpr(
            *sample_keys,
            f"stack({len(limits)}, {stack_args}) AS (variable, value, low, high)",
        )
        .where("value < low OR value > high")
        .selectExpr(
            *sample_keys, "variable", "value", "if(value < low, 'low', 'high') AS side"
        )
    )


def audit_target_join(
    forcing: Mapping[Source, DataFrame], observations: DataFrame
) -> DataFrame:
    """Count matched, unmatched and duplicate records per basin when joining discharge observations to weather days."""
    weather_days = (
        union_sources(forcing, "ts")
        .groupBy(*BASIN, floor_to_day().cast("timestamp_ntz").alias("ts"))
        .agg(expr("true AS has_weather"))
    )
    deduped_obs = (
        nan_to_null(observations)
        .groupBy(*BASIN, "ts")
        .agg(expr("count(*) AS n"), *first_values(["q_obs"]))
    )
    return (
        deduped_obs.join(weather_days, [*BASIN, "ts"], "full")
        .fillna({"n": 0, "has_weather": False})
        .withColumn("at_midnight", is_midnight())
        .groupBy(*BASIN)
        .agg(
            expr("sum(n) AS n_entries"),
            expr("sum(greatest(n - 1, 0)) AS n_repeated"),
            expr("count_if(NOT at_midnight) AS n_off_midnight"),
            expr("count_if(at_midnight AND NOT has_weather) AS n_no_forcing"),
            expr("count_if(n > 0 AND has_weather) AS n_joined"),
            expr(
                "count_if(n > 0 AND has_weather AND q_obs IS NULL) AS n_joined_missing"
            ),
            expr("count_if(n = 0) AS n_forcing_only"),
        )
    )


def compute_monthly_quantiles(
    samples: DataFrame, variables: Sequence[str]
) -> DataFrame:
    """Compute the approximate 1st, 50th and 99th percentiles of each variable by country and calendar month.

    There are only a few, very large groups, so each task pre-aggregates its partition into fixed-size KLL sketches.
    """
    columns = list(map(quoted, variables))
    sketches = (
        expr(f"kll_sketch_agg_double({name}, {_QUANTILE_SKETCH_SIZE}) AS {name}")
        for name in columns
    )
    quantiles = (
        f"kll_sketch_get_quantile_double(sketch, {p / 100}D) AS p{p:02d}"
        for p in (1, 50, 99)
    )
    return (
        finished_samples(samples)
        .groupBy("country", month("ts").alias("month"))
        .agg(*sketches)
        .unpivot(["country", "month"], columns, "variable", "sketch")
        .withColumn("n_values", kll_sketch_get_n_double("sketch"))
        .where("n_values > 0")
        .selectExpr("country", "variable", "month", "n_values", *quantiles)
    )


def estimate_basin_days(forcing: Mapping[Source, DataFrame]) -> DataFrame:
    """Estimate the distinct basins and basin-days per decade, for each source and for `all` sources combined.

    HyperLogLog sketches keep this to a single scan with minimal shuffle.
    """

    def build_hll_sketch(*columns: str) -> Column:
        return hll_sketch_agg(xxhash64(*columns), _DISTINCT_SKETCH_BITS)

    return (
        union_sources(forcing, "ts")
        .withColumn("date", floor_to_day())
        .groupBy("source", decade_of("date").alias("decade"))
        .agg(
            count("*").alias("n_rows"),
            build_hll_sketch(*BASIN).alias("basins"),
            build_hll_sketch(*BASIN_DAY).alias("days"),
        )
        .withColumn("source", expr("explode(array(source, 'all'))"))
        .groupBy("source", "decade")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("hll_sketch_estimate(hll_union_agg(basins)) AS basins_estimate"),
            expr("hll_sketch_estimate(hll_union_agg(days)) AS basin_days_estimate"),
        )
    )
