"""Import and compare the outputs of previous runs without modifying them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from basinflow.functions.columns import nan_to_null, quoted, text_literal
from basinflow.operators.comparison import (
    CHANGE_THRESHOLD,
    summarize_changes,
    diff_values,
)
from basinflow.settings import BASIN
from basinflow.sources.basin_csv import (
    find_basin_csvs,
    inspect_basin_csvs,
    read_basin_csvs,
)
from basinflow.storage import Folder, intermediates, materialize, write_table

# Profiling statistics computed for each variable in a file.
_PROFILE_AGGREGATES = {
    "n_values": "count({})",
    "first_date": "min(date) FILTER (WHERE {} IS NOT NULL)",
    "last_date": "max(date) FILTER (WHERE {} IS NOT NULL)",
    "max_value": "max({})",
}


def import_outputs(
    spark: SparkSession,
    folder: str,
    pattern: str,
    variables: Sequence[str],
    target_dir: str,
) -> DataFrame:
    """Import per-basin CSV files with differing schemas and report which variables each file contains.

    Writes three tables to `target_dir`. `days` holds all rows from valid files, with nulls for missing variables.
    `quarantine` lists each corrupt file with its failure reason. `report`, which is returned, has one row per file and
    variable, with a `status` of `damaged`, `absent` or `loaded`. Rows with status `loaded` include the file's `n_rows`
    and the count, first date, last date and maximum of the variable's non-null values.

    Valid files are parsed once. Only files that produced no rows are parsed again to determine the cause.

    Args:
        pattern: The country folder name template, such as `set_{country}_4sources`.
    """
    if not variables:
        raise ValueError("Name at least one variable")
    with intermediates():
        files = find_basin_csvs(spark, folder, pattern)
        daily_df = nan_to_null(
            read_basin_csvs(
                files, folder, variables, allow_absent=True, skip_damaged=True
            )
        )
        profiles = materialize(
            _profile_files(write_table(daily_df, f"{target_dir}/days"), variables),
            "profiles",
        )
        files = files.join(
            profiles.selectExpr("file_path", "true AS is_sound"), "file_path", "left"
        )
        inspected = materialize(
            inspect_basin_csvs(files, folder, variables), "inspected-files"
        )
        write_table(
            inspected.where("reason IS NOT NULL").drop("columns"),
            f"{target_dir}/quarantine",
        )
        return write_table(
            _report_variable_availability(
                inspected.join(profiles, "file_path", "left"), variables
            ),
            f"{target_dir}/report",
        )


def read_run(
    spark: SparkSession, folder: str, variables: Sequence[str], pattern: str
) -> DataFrame:
    """Read a run's daily output from a Parquet table or from per-basin CSV files in folders matching `pattern`.

    A corrupt CSV file raises an error, since its basin would otherwise appear to have no dates.
    """
    if folder.endswith(".parquet") or Folder(spark, f"{folder}/_SUCCESS").exists():
        return spark.read.parquet(folder)
    files = find_basin_csvs(spark, folder, pattern)
    if files.isEmpty():
        raise FileNotFoundError(
            f"{folder} is no Parquet table, and has no CSV files in folders named {pattern}"
        )
    return materialize(
        read_basin_csvs(files, folder, variables, allow_absent=True), "run"
    )


def compare_runs(
    old_df: DataFrame,
    new_df: DataFrame,
    variables: Sequence[str],
    target_dir: str,
    threshold: float = CHANGE_THRESHOLD,
) -> DataFrame:
    """Write the `changes` table from `diff_values` and its `summary` to `target_dir`. Return the summary."""
    variables = list(dict.fromkeys(variables))
    changes = write_table(
        diff_values(old_df, new_df, variables, threshold), f"{target_dir}/changes"
    )
    return write_table(
        summarize_changes(changes, old_df, variables), f"{target_dir}/summary"
    )


def _profile_files(daily_df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute each file's `n_rows` and a `profiles` array in the same order as `variables`."""

    def build_profile_expr(variable: str) -> str:
        aggregates = (
            f"{template.format(quoted(variable))} AS {name}"
            for name, template in _PROFILE_AGGREGATES.items()
        )
        return f"struct({', '.join(aggregates)})"

    profiles = expr(
        f"array({', '.join(map(build_profile_expr, variables))}) AS profiles"
    )
    return daily_df.groupBy("file_path").agg(expr("count(*) AS n_rows"), profiles)


def _report_variable_availability(
    files: DataFrame, variables: Sequence[str]
) -> DataFrame:
    status = "if(reason IS NOT NULL, 'damaged', if(array_contains(columns, variable), 'loaded', 'absent'))"
    return (
        files.selectExpr(
            "*",
            f"posexplode(array({', '.join(map(text_literal, variables))})) AS (place, variable)",
        )
        .selectExpr("*", f"{status} AS status", "profiles[place] AS own")
        .selectExpr(
            *(*BASIN, "variable", "status"),
            "if(status = 'loaded', coalesce(n_rows, 0), NULL) AS n_rows",
            "if(status = 'loaded', coalesce(own.n_values, 0), NULL) AS n_values",
            *("own.first_date", "own.last_date", "own.max_value", "file_path"),
        )
    )
