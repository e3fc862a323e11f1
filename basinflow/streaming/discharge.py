"""Tables updated incrementally from a stream of discharge observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from basinflow.functions.columns import nan_to_null, quoted
from basinflow.functions.dates import floor_to_day, is_midnight
from basinflow.operators.coverage import REPORT_SCHEMA, compute_record_spans
from basinflow.operators.daily import finished_samples_with_date
from basinflow.operators.joins import union_all
from basinflow.operators.observations import first_values
from basinflow.operators.selection import exclude_unusable
from basinflow.plans.incremental import IncrementalDailyAggregates
from basinflow.settings import BASIN, BASIN_DAY, Rule
from basinflow.sources.batch_tables import KeyedTable


class FirstObservationStore:
    """Deduplicates discharge by basin and timestamp, keeping the first in file order regardless of arrival order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "country string, station_id string, ts timestamp_ntz, seq bigint, q_obs double, n_seen bigint"
        self.table = KeyedTable(spark, path, schema, (*BASIN, "ts"), along="ts")

    def add(self, batch_id: str, observations_df: DataFrame) -> None:
        discharge_df = nan_to_null(observations_df).selectExpr("*", "1L AS n_seen")
        self.table.merge(batch_id, self._winners(discharge_df), self._winners)

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _winners(discharge_df: DataFrame) -> DataFrame:
        return discharge_df.groupBy(*BASIN, "ts").agg(
            *first_values(["q_obs"]), expr("sum(n_seen) AS n_seen")
        )


class CoverageStore:
    """Maintains the coverage report with record counts. State is one row per basin, so it fits Spark's state store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark, path, f"{REPORT_SCHEMA}, n_entries bigint, n_missing bigint", BASIN
        )

    @staticmethod
    def updates(observations_df: DataFrame) -> DataFrame:
        """Build the input stream for `add`: an updated report row for each basin in a micro-batch."""
        count_exprs = expr("count(*) AS n_entries"), expr(
            "count_if(q_obs IS NULL) AS n_missing"
        )
        return compute_record_spans(nan_to_null(observations_df), "ts", *count_exprs)

    def add(self, batch_id: str, updates_df: DataFrame) -> None:
        if self.table.has_batch(batch_id):
            # The state store commits only fully consumed batches, so consume this one even though it is already stored.
            updates_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch_id, updates_df)

    def read(self) -> DataFrame:
        return self.table.read()


class JoinedDayStore:
    """Joins daily weather with midnight discharge. Whichever side arrives first is buffered in the table."""

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[Rule], register: DataFrame
    ) -> None:
        self._running = IncrementalDailyAggregates(rules)
        self._register = register
        schema = (
            f"country string, station_id string, date date, n_samples bigint, {self._running.schema}, "
            "seq bigint, q_obs double"
        )
        self.table = KeyedTable(spark, path, schema, BASIN_DAY, along="date")

    def arrivals(self, samples_df: DataFrame, observations_df: DataFrame) -> DataFrame:
        """Union both streams into the input stream for `add`. Only discharge rows have a non-null `seq`."""
        variables = dict.fromkeys(quoted(rule.variable) for rule in self._running.rules)
        discharge_df = nan_to_null(observations_df.where(is_midnight())).withColumn(
            "date", floor_to_day()
        )
        return union_all(
            [
                finished_samples_with_date(samples_df).select(*BASIN_DAY, *variables),
                discharge_df.select(*BASIN_DAY, "seq", "q_obs"),
            ]
        )

    def add(self, batch_id: str, batch_df: DataFrame) -> None:
        daily_df = batch_df.groupBy(*BASIN_DAY).agg(
            expr("count_if(seq IS NULL) AS n_samples"),
            *self._running.from_samples(),
            *first_values(["q_obs"]),
        )
        self.table.merge(
            batch_id, exclude_unusable(daily_df, self._register), self._combine
        )

    def read(self) -> DataFrame:
        """Return the days that have both weather and discharge records."""
        joined_df = self.table.read().where("n_samples > 0 AND seq IS NOT NULL")
        return joined_df.select(*BASIN_DAY, *self._running.finished(), "q_obs")

    def _combine(self, daily_df: DataFrame) -> DataFrame:
        return daily_df.groupBy(*BASIN_DAY).agg(
            expr("sum(n_samples) AS n_samples"),
            *self._running.combined(),
            *first_values(["q_obs"]),
        )
