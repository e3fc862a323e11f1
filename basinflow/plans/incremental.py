"""Incremental tables that merge batches of late-arriving and reissued files without a full rebuild."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide, when, xxhash64

from basinflow.functions.columns import quoted
from basinflow.functions.dates import from_micros, to_micros
from basinflow.operators.daily import finished_samples_with_date, fill_null_sums
from basinflow.operators.partitions import repartition_by_key
from basinflow.operators.selection import finished_samples
from basinflow.settings import BASIN, BASIN_DAY, Rule
from basinflow.sources.batch_tables import KeyedTable

_SAMPLE_KEYS = (*BASIN, "hru", "ts")
# Separates the month from the `loaded_at` high-water mark (in microseconds) in a batch name.
_UNTIL_SEPARATOR = ".until."


def iter_monthly_batches(
    samples: DataFrame, first_before: date | None = None, taken: Iterable[str] = ()
) -> Iterator[tuple[str, DataFrame]]:
    """Yield named batches of samples by calendar month of `loaded_at`, in chronological order.

    Samples loaded before `first_before`, which must be the first day of a month, form a single initial batch. Each
    batch name encodes its `loaded_at` high-water mark. Pass the names of already processed batches as `taken`, so that
    a partially processed month yields only the samples loaded after its high-water mark.
    """
    high_water_marks = dict(
        name.split(_UNTIL_SEPARATOR) for name in taken if _UNTIL_SEPARATOR in name
    )
    loaded_micros = to_micros("loaded_at")
    month = expr("left(string(loaded_at), 7)")
    if first_before:
        month = when(
            expr(f"loaded_at < TIMESTAMP_NTZ '{first_before}'"),
            f"before-{first_before}",
        ).otherwise(month)
    month_bounds = samples.groupBy(month.alias("month")).agg(
        F.min(loaded_micros).alias("first"), F.max(loaded_micros).alias("last")
    )
    for start, end, name in sorted(
        month_bounds.select("first", "last", "month").collect()
    ):
        start = int(high_water_marks[name]) + 1 if name in high_water_marks else start
        if start <= end:
            in_batch = col("loaded_at").between(
                from_micros(lit(start)), from_micros(lit(end))
            )
            yield f"{name}{_UNTIL_SEPARATOR}{end}", samples.where(in_batch)


class IncrementalDailyAggregates:
    """Mergeable partial aggregates for daily values. A mean is stored as a sum and a count."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self.rules = rules
        self._parts: list[tuple[str, str, str]] = []
        for rule in rules:
            statistics = (
                ("sum", "count") if rule.statistic == "mean" else (rule.statistic,)
            )
            self._parts += [
                (quoted(rule.variable), stat, self._name(rule, stat))
                for stat in statistics
            ]

    @staticmethod
    def _name(rule: Rule, stat: str) -> str:
        return quoted(
            f"{rule.output}_{stat}" if rule.statistic == "mean" else rule.output
        )

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {'bigint' if stat == 'count' else 'double'}"
            for _, stat, name in self._parts
        )

    def from_samples(self) -> list[Column]:
        """Return expressions that compute partial aggregates from a group of samples."""
        return [
            expr(f"{stat}({variable}) AS {name}")
            for variable, stat, name in self._parts
        ]

    def combined(self) -> list[Column]:
        """Return expressions that merge several rows of partial aggregates into one."""
        return [
            expr(f"{'sum' if stat == 'count' else stat}({name}) AS {name}")
            for _, stat, name in self._parts
        ]

    def finished(self) -> list[Column]:
        """Return each rule's final output column, computed from the partial aggregates."""
        columns = {
            rule.output: col(quoted(rule.output)) for rule in self.rules
        } | fill_null_sums(self.rules)
        for rule in self.rules:
            if rule.statistic == "mean":
                columns[rule.output] = try_divide(
                    self._name(rule, "sum"), self._name(rule, "count")
                )
        return [column.alias(name) for name, column in columns.items()]


class DailyStore:
    """Incremental daily weather aggregates for one source, equivalent to a full recompute over all added samples."""

    def __init__(self, spark: SparkSession, path: str, rules: Sequence[Rule]) -> None:
        self._running = IncrementalDailyAggregates(rules)
        schema = (
            f"country string, station_id string, date date, n_samples bigint, {self._running.schema}, "
            "last_loaded_at timestamp_ntz, n_batches int, last_batch bigint"
        )
        self.table = KeyedTable(spark, path, schema, BASIN_DAY, along="date")

    def add(self, batch: str, samples: DataFrame) -> None:
        """Upsert the batch's daily aggregates. Adding an already processed batch is a no-op."""
        daily_aggregates = (
            finished_samples_with_date(samples)
            .groupBy(*BASIN_DAY)
            .agg(
                expr("count(*) AS n_samples"),
                *self._running.from_samples(),
                expr("max(loaded_at) AS last_loaded_at"),
                expr("1 AS n_batches"),
                xxhash64(lit(batch.partition(_UNTIL_SEPARATOR)[0])).alias("last_batch"),
            )
        )
        self.table.merge(batch, daily_aggregates, self._combine)

    def read(self) -> DataFrame:
        value_columns = self._running.finished()
        return self.table.read().select(
            *BASIN_DAY, "n_samples", *value_columns, "last_loaded_at", "n_batches"
        )

    def _combine(self, daily_aggregates: DataFrame) -> DataFrame:
        return daily_aggregates.groupBy(*BASIN_DAY).agg(
            expr("sum(n_samples) AS n_samples"),
            *self._running.combined(),
            expr("max(last_loaded_at) AS last_loaded_at"),
            # The remainder of a partially processed month does not count as an additional batch.
            expr(
                "int(if(min(last_batch) = max(last_batch), max(n_batches), sum(n_batches))) AS n_batches"
            ),
            expr("max_by(last_batch, last_loaded_at) AS last_batch"),
        )


class SampleStore:
    """Samples deduplicated by basin, HRU and timestamp, with reissued values replacing earlier ones.

    The most recently loaded sample is kept. Ties are broken by the greatest file name, then the greatest values, with
    nulls sorting lowest. The result is therefore independent of the order in which batches are added.
    """

    def __init__(
        self, spark: SparkSession, path: str, variables: Sequence[str]
    ) -> None:
        self._variables = list(map(quoted, variables))
        schema = (
            "country string, station_id string, hru bigint, ts timestamp_ntz, "
            + "".join(f"{name} double, " for name in self._variables)
            + "file_name string, loaded_at timestamp_ntz"
        )
        self.table = KeyedTable(spark, path, schema, _SAMPLE_KEYS, along="ts")

    def add(self, batch: str, samples: DataFrame) -> None:
        if not self.table.has_batch(batch):
            self.table.merge(
                batch,
                self._winners(
                    repartition_by_key(finished_samples(samples), _SAMPLE_KEYS)
                ),
                self._winners,
            )

    def read(self) -> DataFrame:
        return self.table.read()

    def _winners(self, samples: DataFrame) -> DataFrame:
        latest_sample = expr(
            f"max(struct(loaded_at, file_name, {', '.join(self._variables)})) AS winner"
        )
        return (
            samples.groupBy(*_SAMPLE_KEYS)
            .agg(latest_sample)
            .select(*_SAMPLE_KEYS, "winner.*")
        )
