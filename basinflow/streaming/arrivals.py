"""Tables updated as files arrive: basin readiness for conversion, and the ingested contents of each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from basinflow.functions.columns import text_literal
from basinflow.operators.catalog import BASIN_FOLDER, basin_files
from basinflow.operators.joins import lookup_join, union_all
from basinflow.settings import BASIN, DEFAULTS, Settings
from basinflow.sources import netcdf
from basinflow.sources.batch_tables import AppendTable, KeyedTable
from basinflow.storage import cached, intermediates, materialize


def watch_archive(
    spark: SparkSession, root: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Return a stream of `file_path`, `file_bytes` and `modified_at` for new files in basin directories.

    Spark's file source skips empty files; use `IngestStore.add_empty` to ingest them from a listing.
    """
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(recursiveFileLookup=True, maxFilesPerTrigger=max_files_per_batch)
        .load(f"{root}/{BASIN_FOLDER}")
    )
    return files_df.selectExpr(
        f"regexp_extract(path, '.*/({BASIN_FOLDER}/.*)', 1) AS file_path",
        "content AS file_bytes",
        "convert_timezone('UTC', CAST(modificationTime AS timestamp_ntz)) AS modified_at",
    )


class ReadinessStore:
    """Tracks whether, and since when, each basin has a complete file for every source and a discharge file.

    A late-arriving file can move `ready_at` earlier, which also changes `n_later_files`. All files seen are
    therefore recorded too, and used to recompute the status of the basins affected by each batch.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> None:
        self.settings = settings
        self.files = KeyedTable(
            spark,
            f"{path}/files",
            "country string, station_id string, file_path string, modified_at timestamp_ntz, "
            "sources array<string>, is_discharge boolean",
            (*BASIN, "file_path"),
        )
        self.table = KeyedTable(
            spark,
            f"{path}/status",
            "country string, station_id string, n_sources int, has_discharge boolean, "
            "ready_at timestamp_ntz, n_later_files bigint",
            BASIN,
        )

    @intermediates()
    def add(self, batch_id: str, listing_df: DataFrame) -> None:
        new_files_df = basin_files(listing_df, self.settings)
        new_files_df = new_files_df.withColumn(
            "sources", expr("if(unfinished, array(), sources)")
        )
        self.files.upsert(batch_id, new_files_df)
        basin_files_df = materialize(
            self.files.lookup(new_files_df.select(*BASIN).distinct()), "basin-files"
        )
        self.table.upsert(batch_id, self._judge(basin_files_df))

    def read(self) -> DataFrame:
        return self.table.read()

    def _judge(self, files_df: DataFrame) -> DataFrame:
        first_arrivals_sql = ", ".join(
            f"min(modified_at) FILTER (WHERE array_contains(sources, {text_literal(name)}))"
            for name in self.settings.source_names
        )
        status_df = (
            files_df.groupBy(*BASIN)
            .agg(
                expr(f"array_compact(array({first_arrivals_sql})) AS sources_at"),
                expr("min(modified_at) FILTER (WHERE is_discharge) AS discharge_at"),
            )
            .selectExpr(
                *BASIN,
                "size(sources_at) AS n_sources",
                "discharge_at IS NOT NULL AS has_discharge",
                f"""if(n_sources = {len(self.settings.sources)} AND has_discharge,
                       greatest(array_max(sources_at), discharge_at), NULL) AS ready_at""",
            )
        )
        later_count_sql = "count_if((size(sources) > 0 OR is_discharge) AND modified_at > ready_at) AS n_later_files"
        return (
            lookup_join(files_df, status_df, BASIN, spread_by="file_path")
            .groupBy(*status_df.columns)
            .agg(expr(later_count_sql))
        )


class IngestStore:
    """Decodes each incoming NetCDF file once and appends the results to the values, quarantine and log tables."""

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> None:
        self.settings = settings
        self.values = AppendTable(
            spark,
            f"{path}/values",
            "file_path string, country string, station_id string, variable string, time_index int, "
            "hru bigint, ts timestamp_ntz, value double",
        )
        self.quarantine = AppendTable(
            spark, f"{path}/quarantine", "file_path string, reason string"
        )
        self.log = AppendTable(
            spark,
            f"{path}/log",
            "file_path string, status string, n_steps int, first_ts timestamp_ntz, last_ts timestamp_ntz, "
            "n_variables int",
        )

    def add(self, batch_id: str, files_df: DataFrame) -> None:
        """Ingest rows of `file_path` and `file_bytes`. The log is written last, so it lists only committed files."""
        new_files_df = basin_files(files_df, self.settings).where(
            "in_forcing OR in_target"
        )
        skipped_df = new_files_df.where("unfinished").selectExpr(
            "file_path", "'skipped' AS status"
        )
        with cached(
            netcdf.decode_contents(new_files_df.where("NOT unfinished"))
        ) as blocks_df:
            basin_blocks_df = basin_files(blocks_df, self.settings)
            value_dfs = [
                flatten(basin_blocks_df, "file_path", *BASIN)
                for flatten in (netcdf.unit_values, netcdf.time_values)
            ]
            self.values.append(batch_id, union_all(value_dfs))
            self.quarantine.append(batch_id, netcdf.get_unreadable_files(blocks_df))
            self.log.append(
                batch_id, union_all([netcdf.summarize_files(blocks_df), skipped_df])
            )

    @intermediates()
    def add_empty(self, batch_id: str, listing_df: DataFrame) -> None:
        """Ingest the empty files in a listing that are not yet logged. Call this between streaming runs."""
        unlogged_df = listing_df.where("size_bytes = 0").join(
            self.log.read(), "file_path", "left_anti"
        )
        self.add(
            batch_id,
            materialize(
                unlogged_df.selectExpr("file_path", "X'' AS file_bytes"), "empty-files"
            ),
        )

    def read(self) -> DataFrame:
        return self.log.read()
