"""Sessionize a stream of precipitation samples into storms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, pmod

from basinflow.functions.dates import HOUR_US, to_micros
from basinflow.operators.joins import union_all
from basinflow.operators.selection import finished_samples
from basinflow.settings import BASIN
from basinflow.sources.batch_tables import DELETED, KeyedTable
from basinflow.storage import intermediates, materialize

_SCHEMA = (
    "country string, station_id string, storm_start timestamp_ntz, storm_end timestamp_ntz, "
    "n_samples bigint, total_prcp double, peak_prcp double"
)
# Aggregations that merge several precipitation intervals into one.
_MERGE_AGGREGATIONS = (
    "min(storm_start) AS storm_start",
    "max(storm_end) AS storm_end",
    "sum(n_samples) AS n_samples",
    "sum(total_prcp) AS total_prcp",
    "max(peak_prcp) AS peak_prcp",
)


class StormStore:
    """Maintains each basin's storms: sessions of positive precipitation samples at most `gap_hours` apart.

    A late sample can extend a stored storm or connect two, in which case they are merged.
    """

    def __init__(self, spark: SparkSession, path: str, gap_hours: int = 6) -> None:
        self.gap_hours = gap_hours
        self._gap = f"INTERVAL '{gap_hours}' HOUR"
        self.table = KeyedTable(
            spark, path, _SCHEMA, (*BASIN, "storm_end"), along="storm_end"
        )

    @intermediates()
    def add(self, batch_id: str, samples_df: DataFrame) -> None:
        new_intervals_df = materialize(self._spells(samples_df), "spells")
        (lookback_start,) = new_intervals_df.selectExpr(
            f"string(min(storm_start) - {self._gap})"
        ).first()
        stored_df = self.table.lookup(
            new_intervals_df.select(*BASIN).distinct(), since=lookback_start
        )
        intervals_df = union_all(
            [stored_df.selectExpr("*", "storm_end AS stored_end"), new_intervals_df]
        )
        self.table.upsert(batch_id, self._changes(intervals_df))

    def read(self) -> DataFrame:
        return self.table.read()

    def _spells(self, samples_df: DataFrame) -> DataFrame:
        """Pre-aggregate positive precipitation into tumbling windows of `gap_hours`. A window never spans two storms.

        This bounds a basin's row count by its time range before the rows are sorted in a single task.
        """
        start_micros = to_micros("storm_start")
        return (
            finished_samples(samples_df)
            .where("prcp > 0")
            .selectExpr(
                *BASIN,
                "ts AS storm_start",
                "ts AS storm_end",
                "1 AS n_samples",
                "prcp AS total_prcp",
                "prcp AS peak_prcp",
            )
            .groupBy(
                *BASIN,
                (start_micros - pmod(start_micros, self.gap_hours * HOUR_US)).alias(
                    "slot"
                ),
            )
            .agg(*map(expr, _MERGE_AGGREGATIONS))
            .drop("slot")
        )

    def _changes(self, intervals_df: DataFrame) -> DataFrame:
        """Return upserts for storms that include new intervals, and a tombstone for each superseded `storm_end` key."""
        basin_window = Window.partitionBy(*BASIN).orderBy("storm_start")
        previous_max_end = F.max("storm_end").over(
            basin_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_storm = expr(f"storm_start > wet_until + {self._gap}")
        return (
            intervals_df.withColumn("wet_until", previous_max_end)
            .withColumn("storm", count_if(is_new_storm).over(basin_window))
            .groupBy(*BASIN, "storm")
            .agg(
                *map(expr, _MERGE_AGGREGATIONS),
                expr("collect_list(stored_end) AS stored_ends"),
                expr("bool_or(stored_end IS NULL) AS changed"),
            )
            .where("changed")
            .selectExpr(
                "*", "explode(array_union(array(storm_end), stored_ends)) AS key"
            )
            .withColumns({DELETED: expr("key <> storm_end"), "storm_end": col("key")})
        )
