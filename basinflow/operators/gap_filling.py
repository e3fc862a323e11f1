"""Fill gaps in a discharge record using a donor gauge directly upstream or downstream.

Each basin references one downstream gauge, so there are no more neighbour pairs than basins. Records are joined on
basin and date, which avoids skew when many gauges drain to the same one. Gap dates are generated only within the
date range of a donor's record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    expr,
    isnan,
    lead,
    min_by,
    row_number,
)

from basinflow.functions.stats import correlation
from basinflow.operators.joins import lookup_join, many_to_many_join, union_all
from basinflow.operators.selection import basin_attributes
from basinflow.settings import BASIN, BASIN_DAY
from basinflow.storage import materialize

# Donors whose correlations differ by no more than this are treated as tied.
_CORRELATION_TIE_TOLERANCE = 1e-9
_DONOR_KEYS = ("country", "donor_id")


def find_donors(
    discharge: DataFrame,
    attributes: DataFrame,
    min_shared_days: int = 30,
    min_correlation: float = 0.7,
) -> DataFrame:
    """Pair each basin with every neighbour (`donor_id`) whose daily discharge is sufficiently correlated with its own.

    Two basins in the same country are neighbours if either has the other as `downstream_id`. They are mutual donors if
    both have discharge on at least `min_shared_days` dates, neither is constant on those, and the Pearson `correlation`
    is at least `min_correlation`. `ratio` is the basin's total over these `n_shared` dates, divided by the donor's.
    """
    links = basin_attributes(attributes).where("downstream_id <> station_id")
    # Deduplicate reciprocal links. Each link keeps its direction, so the basin key stays unique.
    links = links.groupBy(
        "country", expr("sort_array(array(station_id, downstream_id))")
    ).agg(
        F.min("station_id").alias("station_id"),
        min_by("downstream_id", "station_id").alias("donor_id"),
    )
    linked = lookup_join(
        discharge,
        materialize(links.select(*BASIN, "donor_id"), "links"),
        BASIN,
        spread_by="date",
    )
    pairs = (
        _with_donor_discharge(linked, discharge)
        .groupBy(*BASIN, "donor_id")
        .agg(
            count("*").alias("n_shared"),
            correlation("q_obs", "q_donor").alias("correlation"),
            F.sum("q_obs").alias("own"),
            F.sum("q_donor").alias("other"),
        )
        .where(
            (col("n_shared") >= min_shared_days)
            & (col("correlation") >= min_correlation)
            & ~isnan("correlation")
        )
    )
    bidirectional = (
        "stack(2, station_id, donor_id, own / other, donor_id, station_id, other / own)"
    )
    return pairs.selectExpr(
        "country",
        f"{bidirectional} AS (station_id, donor_id, ratio)",
        "n_shared",
        "correlation",
    )


def estimate_gaps(discharge: DataFrame, donors: DataFrame) -> DataFrame:
    """Estimate discharge for each missing date within a basin's record on which at least one donor has data.

    `q_filled` is the discharge of the best-correlated available donor, multiplied by its ratio. Ties are broken by
    the lowest donor id. Only observed values are used, so estimates are never derived from other estimates.
    """
    spans = (
        discharge.groupBy(*BASIN)
        .agg(F.min("date"), F.max("date"))
        .toDF(*_DONOR_KEYS, "donor_start", "donor_end")
    )
    donors = lookup_join(
        materialize(donors, "donors"),
        materialize(spans, "spans"),
        _DONOR_KEYS,
        spread_by="station_id",
    )
    donors = materialize(donors, "donors")
    next_date = lead("date").over(Window.partitionBy(*BASIN).orderBy("date"))
    gaps = (
        lookup_join(
            discharge.select(*BASIN_DAY),
            donors.select(*BASIN).distinct(),
            BASIN,
            "semi",
            spread_by="date",
        )
        .select(
            *BASIN,
            date_add("date", 1).alias("gap_start"),
            date_sub(next_date, 1).alias("gap_end"),
        )
        .where("gap_start <= gap_end")
    )
    candidates = (
        many_to_many_join(gaps, donors, BASIN, spread_by=("gap_start", "donor_id"))
        .where("donor_start <= gap_end AND gap_start <= donor_end")
        .withColumn(
            "date",
            expr(
                "explode(sequence(greatest(gap_start, donor_start), least(gap_end, donor_end)))"
            ),
        )
    )
    day_window = Window.partitionBy(*BASIN_DAY)
    return (
        _with_donor_discharge(candidates, discharge)
        .withColumn("best", F.max("correlation").over(day_window))
        .where(f"correlation >= best - {_CORRELATION_TIE_TOLERANCE}")
        .withColumn("choice", row_number().over(day_window.orderBy("donor_id")))
        .where("choice = 1")
        .selectExpr(
            *BASIN_DAY,
            "donor_id",
            "n_shared",
            "correlation",
            "q_donor * ratio AS q_filled",
        )
    )


def union_observed_and_estimated(
    discharge: DataFrame, estimates: DataFrame
) -> DataFrame:
    """Union observed rows (`q_obs`) with estimated rows (`q_filled`), adding an `estimated` flag."""
    return union_all(
        [
            discharge.selectExpr("*", "false AS estimated"),
            estimates.selectExpr("*", "true AS estimated"),
        ]
    )


def _with_donor_discharge(df: DataFrame, discharge: DataFrame) -> DataFrame:
    donor_discharge = discharge.selectExpr(
        "country", "station_id AS donor_id", "date", "q_obs AS q_donor"
    )
    return df.join(donor_discharge.hint("merge"), [*_DONOR_KEYS, "date"])
