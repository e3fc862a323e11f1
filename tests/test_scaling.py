"""Tests for the physical plans that jobs rely on at scale, and for code paths that only large inputs trigger."""

import re
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number, spark_partition_id

from basinflow.operators.daily import outer_join_daily_tables
from basinflow.operators.joins import (
    BROADCAST_LIMIT_OPTION,
    fits_broadcast,
    lookup_join,
    many_to_many_join,
)
from basinflow.operators.observations import find_gap_runs
from basinflow.operators.partitions import ROWS_PER_TASK_OPTION
from basinflow.operators.ranking import rank_within_groups
from basinflow.operators.selection import UnknownBasinError
from basinflow.queries import coverage, daily, maps, quality, selection
from basinflow.settings import ERA5
from tests.support import configured, get_physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(20_000).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 101, 7)) AS key", "id"
    )


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_returns_same_rows_above_broadcast_limit(spark, skewed, how):
    lookup_df = spark.range(0, 60, 3).selectExpr("id AS key", "string(id) AS text")
    broadcast_df = lookup_join(skewed, lookup_df, ["key"], how, spread_by="id")
    with configured(spark, {BROADCAST_LIMIT_OPTION: 100}):
        salted_df = lookup_join(skewed, lookup_df, ["key"], how, spread_by="id")
    assert "SortMergeJoin" not in get_physical_plan(
        broadcast_df
    ) and "SortMergeJoin" in get_physical_plan(salted_df)
    assert (
        collect_sorted_rows(broadcast_df)
        == collect_sorted_rows(salted_df)
        == collect_sorted_rows(skewed.join(lookup_df, "key", how))
    )


def test_broadcast_size_estimate_includes_string_length(spark):
    with configured(spark, {BROADCAST_LIMIT_OPTION: 1000}):
        assert fits_broadcast(spark.range(5).selectExpr("'short' AS text"))
        assert not fits_broadcast(
            spark.range(5).selectExpr("repeat('long', 100) AS text")
        )


@pytest.mark.parametrize("key", ["key", "nullif(key, 0)"])
def test_salted_join_distributes_hot_or_null_key(spark, skewed, as_if_large, key):
    df = skewed.withColumn("key", expr(key))
    joined_df = lookup_join(
        df, spark.range(101).toDF("key"), ["key"], "left", spread_by="id"
    )
    assert max_partition_rows(joined_df) < 5_000


def test_salted_join_distributes_identical_rows(spark, as_if_large):
    df = spark.range(20_000).selectExpr("0L AS key")
    joined_df = lookup_join(df, spark.range(3).toDF("key"), ["key"], spread_by=None)
    assert (
        joined_df.columns == ["key"]
        and joined_df.count() == 20_000
        and max_partition_rows(joined_df) < 5_000
    )


def test_many_to_many_join_handles_skew_on_either_side(spark, skewed, as_if_large):
    uniform_df = spark.range(202).selectExpr("id div 2 AS key", "id AS other")
    expected = collect_sorted_rows(skewed.join(uniform_df, "key"), "id", "other")
    for sides, spread_by in ((skewed, uniform_df), ("id", "other")), (
        (uniform_df, skewed),
        ("other", "id"),
    ):
        joined_df = many_to_many_join(*sides, ["key"], spread_by=spread_by)
        assert (
            collect_sorted_rows(joined_df, "id", "other") == expected
            and max_partition_rows(joined_df) < 10_000
        )


@pytest.mark.parametrize(
    ("query", "name", "n_scans"),
    [
        (coverage.union_countries, "flow_observations", 1),
        (maps.outlines_with_coverage, "flow_observations", 0),
        (maps.flagged_marker_layer, "basin_outlines", 0),
    ],
)
def test_query_scans_source_once_or_reads_materialized_result(
    spark, data_dir, query, name, n_scans
):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert (
            get_physical_plan(query(spark, data_dir)).count(f"{name}.parquet")
            == n_scans
        )


def test_ranking_splits_skewed_group_across_partitions(skewed, as_if_large):
    df = skewed.dropna()
    ranked_df = rank_within_groups(df, ["key"], "id", "position")
    expected_df = df.withColumn(
        "position", row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert collect_sorted_rows(ranked_df) == collect_sorted_rows(expected_df)
    assert max_partition_rows(ranked_df.where("position > 0")) < 10_000


@pytest.mark.parametrize("n_basins", [20, 120])
def test_gap_run_partition_count_scales_with_basin_count(spark, n_basins):
    observations_df = spark.range(100 * n_basins).selectExpr(
        "if(id % 200 < 100, 'USA', 'CAN') AS country",
        "string(id div 100) AS station_id",
        "id AS seq",
        "CAST(date_add('2000-01-01', int(id % 100)) AS timestamp_ntz) AS ts",
        "if(id % 100 IN (3, 4), NULL, 1D) AS q_obs",
    )
    with configured(spark, {ROWS_PER_TASK_OPTION: 500}):
        gaps_df = find_gap_runs(observations_df)
    assert get_physical_plan(gaps_df).count("Exchange") == 1
    assert gaps_df.rdd.getNumPartitions() == n_basins // 5
    assert (
        collect_sorted_rows(gaps_df, "gap_start", "n_days", "n_null")
        == [(date(2000, 1, 4), 2, 2)] * n_basins
    )


def test_align_sources_adds_no_shuffle_beyond_daily_aggregations(spark, data_dir):
    plan = get_physical_plan(daily.align_sources(spark, data_dir))
    assert plan.count("Exchange") == plan.count("FileScan") == 4
    assert "Join" not in plan and "Sort" not in plan


def test_outer_join_rejects_duplicate_value_columns(spark, data_dir):
    with pytest.raises(ValueError, match="share"):
        outer_join_daily_tables([daily.daily_sum(spark, data_dir)] * 2)


@pytest.mark.parametrize(
    "query",
    [
        daily.infer_cadence,
        daily.reduce_to_daily,
        quality.partial_days,
        coverage.coverage_histogram,
    ],
)
def test_samples_are_aggregated_before_any_shuffle(spark, data_dir, query):
    plan_nodes = re.findall(
        "Exchange|HashAggregate|FileScan", get_physical_plan(query(spark, data_dir))
    )
    scan_parents = {
        parent
        for parent, child in zip(plan_nodes, plan_nodes[1:])
        if parent != child == "FileScan"
    }
    assert scan_parents == {"HashAggregate"}


def test_preview_applies_group_limit_before_shuffle(spark, data_dir):
    assert re.search(
        "Exchange.*WindowGroupLimit.*Partial",
        get_physical_plan(selection.preview_rows(spark, data_dir)),
        re.S,
    )


def test_basin_series_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(
            selection.basin_series(spark, data_dir, ("USA", "00542928"), ERA5, "rh")
        )
    assert "EqualTo(station_id,00542928)" in plan
    assert "rh:double" in plan and "mtpr" not in plan


def test_unknown_basin_or_variable_raises(spark, data_dir):
    with pytest.raises(UnknownBasinError, match="CAN_00542928"):
        selection.basin_series(spark, data_dir, ("CAN", "00542928"))
    with pytest.raises(UnknownBasinError, match="USA_none"):
        selection.basin_discharge_series(spark, data_dir, ("USA", "none"))
    with pytest.raises(ValueError, match="stage"):
        selection.basin_discharge_series(spark, data_dir, variables=["q_obs", "stage"])
