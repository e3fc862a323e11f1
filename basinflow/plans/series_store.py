"""A store of selected variables that supports reading one basin's time series without a full scan.

    {store}/samples       one row per value, clustered by basin, source, variable and time
    {store}/index         one row per series: counts, min/max stats and its part files in `samples` (`parts`)
    {store}/quarantine    unreadable files and their failure reasons

The index is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit

from basinflow.operators.catalog import basin_files
from basinflow.operators.selection import UnknownBasinError, UnknownVariableError
from basinflow.plans.ingest import FINISHED_INPUT_FILTER, FILE_SOURCES_SQL
from basinflow.settings import DEFAULTS, SERIES, Settings
from basinflow.sources import netcdf
from basinflow.storage import (
    Folder,
    cluster_by,
    intermediates,
    materialize,
    write_table,
)

_KEYS = (*SERIES, "variable")


class SeriesStore:
    """Builds and reads the series store at a given path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self.path = spark, path

    def exists(self) -> bool:
        return Folder(self._spark, f"{self.path}/index/_SUCCESS").exists()

    @intermediates()
    def build(
        self,
        listing: DataFrame,
        root: str,
        variables: Sequence[str],
        settings: Settings = DEFAULTS,
    ) -> None:
        """Build the store from the finished files in a listing of `root`.

        Only `variables` are read and decoded, and their names must match the files exactly. A forcing file is
        assigned to every source in its file name, and a discharge file to `observations`. Duplicate timestamps,
        all HRUs and missing values are preserved. The sort runs on the decoder's compact blocks, which are
        exploded into rows only on write.
        """
        files = basin_files(listing, settings).where(FINISHED_INPUT_FILTER)
        blocks = materialize(
            netcdf.decode_listed_files(files, root, lit(list(variables)), exact=True),
            "blocks",
        )
        write_table(netcdf.get_unreadable_files(blocks), f"{self.path}/quarantine")

        source_blocks = basin_files(blocks, settings).withColumn(
            "source", expr(FILE_SOURCES_SQL)
        )
        series_blocks = netcdf.explode_variables(source_blocks, *SERIES, "file_name")
        clustered = cluster_by(
            series_blocks, *_KEYS, get("stamps", 0), "file_name", "first_step"
        )
        samples = write_table(
            netcdf.explode_variable_samples(clustered, *_KEYS, "file_name"),
            f"{self.path}/samples",
        )
        write_table(cluster_by(_build_index(samples), *_KEYS), f"{self.path}/index")

    def index(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"{self.path} is not a finished series store")
        return self._spark.read.parquet(f"{self.path}/index")

    def quarantine(self) -> DataFrame:
        return self._spark.read.parquet(f"{self.path}/quarantine")

    def series(
        self, country: str, station_id: str, source: str, variable: str
    ) -> DataFrame:
        """Return one series sorted by time: `ts`, `hru`, `value`, `file_name` and the `time_index` within that file.

        Reads only the part files recorded in the index, without listing the samples directory. `hru` is null for
        variables with only a time dimension. Raises an error if the basin, source or variable is unknown.
        """
        basin_filter = (col("country") == country) & (col("station_id") == station_id)
        parts = {
            (row.source, row.variable): row.parts
            for row in self.index().where(basin_filter).collect()
        }
        if not parts:
            raise UnknownBasinError(f"The store has no basin {country}_{station_id}")
        if (source, variable) not in parts:
            available = ", ".join(map(" ".join, sorted(parts)))
            raise UnknownVariableError(
                f"Basin {country}_{station_id} has no {source} {variable}, but only {available}"
            )
        samples = self._spark.read.parquet(
            *(f"{self.path}/samples/{part}" for part in parts[source, variable])
        )
        series_samples = samples.where(
            basin_filter & (col("source") == source) & (col("variable") == variable)
        )
        lineage_columns = ("file_name", "time_index")
        return series_samples.select("ts", "hru", "value", *lineage_columns).orderBy(
            "ts", "hru", *lineage_columns
        )


def _build_index(samples: DataFrame) -> DataFrame:
    min_max_specs = {
        "first_ts": ("min", "ts"),
        "last_ts": ("max", "ts"),
        "min_value": ("min", "value"),
        "max_value": ("max", "value"),
    }
    return (
        samples.groupBy(*_KEYS, "file_name", col("_metadata.file_name").alias("part"))
        .agg(
            expr("count(*) AS n_samples"),
            expr("count_if(value IS NULL) AS n_missing"),
            *(
                expr(f"{agg_func}({column}) AS {name}")
                for name, (agg_func, column) in min_max_specs.items()
            ),
        )
        .groupBy(*_KEYS)
        .agg(
            expr("count(DISTINCT file_name) AS n_files"),
            *(expr(f"sum({name}) AS {name}") for name in ("n_samples", "n_missing")),
            *(
                expr(f"{agg_func}({name}) AS {name}")
                for name, (agg_func, _) in min_max_specs.items()
            ),
            expr("sort_array(collect_set(part)) AS parts"),
        )
    )
