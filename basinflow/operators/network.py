"""River network traversal, based on each gauge's link to the next gauge downstream.

The traversal uses pointer doubling: each iteration doubles the distance covered from every gauge, so the number of
iterations is logarithmic in the longest path. Upstream counts are accumulated during the traversal, without ever
materializing all upstream-downstream pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, expr

from basinflow.operators.joins import lookup_join, union_all
from basinflow.operators.selection import basin_attributes
from basinflow.settings import BASIN
from basinflow.storage import materialize


def find_river_outlets(attributes: DataFrame) -> DataFrame:
    """Find each basin's outlet, the number of `hops` to it, and the number of upstream basins.

    A path ends at a link that matches no basin in the same country. A path that enters a cycle has no
    outlet; every member of the cycle counts the rest of its connected component as upstream.
    """
    gauges = materialize(_init_traversal_state(attributes), "links")
    stride = 1
    prev_n_targeted = None
    converged = []
    while True:
        metrics = Observation()
        next_state = _pointer_doubling_step(gauges, stride).observe(
            metrics,
            expr("count_if(moving) AS n_moving"),
            expr("count_if(targeted) AS n_targeted"),
            expr("count_if(targeted AND least_changed) AS n_unlabelled"),
        )
        gauges = materialize(next_state, "links")
        stride = 2 * stride
        # Once the target set stops shrinking it contains only cycles, and all `moving` gauges point into them.
        only_cycles = (
            metrics.get["n_targeted"] == prev_n_targeted
            and metrics.get["n_unlabelled"] == 0
        )
        if only_cycles or metrics.get["n_moving"] == 0:
            break
        prev_n_targeted = metrics.get["n_targeted"]
        converged.append(gauges.where("NOT (moving OR targeted)"))
        gauges = gauges.where("moving OR targeted")

    acyclic = union_all([*converged, gauges.where("NOT moving")]).selectExpr(
        *BASIN,
        "target AS outlet_id",
        "int(hops) AS hops",
        "n_within_reach - 1 AS n_upstream",
    )
    return (
        union_all([acyclic, _count_upstream_in_cycles(gauges.where("moving"))])
        if only_cycles
        else acyclic
    )


def _init_traversal_state(attributes: DataFrame) -> DataFrame:
    """Build the initial traversal state, with a stride of one hop.

    `target` is the gauge one stride downstream, or the outlet if closer, and `hops` is the distance to it. `least_id`
    is the minimum ID along that path. `n_within_reach` counts the gauge itself and those less than a stride upstream.
    """
    basins = basin_attributes(attributes)
    links = basins.selectExpr(*BASIN, "downstream_id AS target")
    valid_targets = basins.selectExpr("country", "station_id AS target", "1L AS hops")
    return lookup_join(
        links, valid_targets, ["country", "target"], "left", spread_by="station_id"
    ).selectExpr(
        *BASIN,
        "if(hops = 1, target, station_id) AS target",
        "coalesce(hops, 0) AS hops",
        "station_id AS least_id",
        "1L AS n_within_reach",
    )


def _pointer_doubling_step(gauges: DataFrame, stride: int) -> DataFrame:
    """Advance the state to twice the stride. Skew on `target` is handled by pre-aggregating or salting.

    A gauge is `moving` while its path is at least as long as the stride, and `targeted` if a `moving` gauge pointed
    at it. A gauge that is neither has converged, and no other gauge depends on its state.
    """
    upstream_counts = (
        gauges.where(f"hops = {stride}")
        .groupBy("country", col("target").alias("station_id"))
        .agg(expr("sum(n_within_reach) AS n_beyond"))
    )
    successors = gauges.selectExpr(
        "country",
        "station_id AS target",
        "target AS next_target",
        "hops AS next_hops",
        "least_id AS next_least_id",
    )
    joined = lookup_join(
        gauges, successors, ["country", "target"], "left", spread_by="station_id"
    )
    return joined.join(upstream_counts, list(BASIN), "left").selectExpr(
        *BASIN,
        "coalesce(next_target, target) AS target",
        "hops + coalesce(next_hops, 0) AS hops",
        "least(least_id, next_least_id) AS least_id",
        "n_within_reach + coalesce(n_beyond, 0) AS n_within_reach",
        "next_least_id AS loop",
        "next_least_id < least_id AS least_changed",
        "n_beyond IS NOT NULL AS targeted",
        f"next_hops <=> {stride} AS moving",
    )


def _count_upstream_in_cycles(gauges: DataFrame) -> DataFrame:
    """Compute upstream counts for gauges whose path enters a cycle. `loop` identifies the cycle by its minimum ID."""
    component_sizes = gauges.groupBy("country", "loop").agg(
        count("*").alias("n_in_system")
    )
    return lookup_join(
        gauges, component_sizes, ["country", "loop"], spread_by="station_id"
    ).selectExpr(*BASIN, "if(targeted, n_in_system, n_within_reach) - 1 AS n_upstream")
