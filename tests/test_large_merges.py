"""Test merging batches that are too large to broadcast."""

import re

from pyspark.sql import DataFrameWriter

from basinflow.operators.joins import BROADCAST_LIMIT_OPTION
from basinflow.operators.partitions import ROWS_PER_TASK_OPTION
from basinflow.plans.incremental import SampleStore
from tests.support import configured, get_physical_plan, collect_sorted_rows


def make_samples(spark, start_hour, end_hour, month):
    return spark.range(start_hour, end_hour).selectExpr(
        "if(id % 2 = 0, 'USA', 'CAN') AS country",
        "string(id % 3) AS station_id",
        "'a.nc' AS file_name",
        "id % 5 AS hru",
        "TIMESTAMP_NTZ '2000-01-01' + id * INTERVAL '1' HOUR AS ts",
        f"{month}D AS prcp",
        f"TIMESTAMP_NTZ '2024-0{month}-01' AS loaded_at",
    )


def test_merge_sizes_shuffle_partitions_by_row_count(spark, tmp_path, monkeypatch):
    plans, write_parquet = [], DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    store = SampleStore(spark, str(tmp_path), ["prcp"])
    with configured(spark, {BROADCAST_LIMIT_OPTION: -1, ROWS_PER_TASK_OPTION: 200}):
        store.add("first", make_samples(spark, 0, 2000, month=1))
        store.add("second", make_samples(spark, 1000, 3000, month=2))
        merged = store.read()
    shuffles = re.findall(
        r"Exchange hashpartitioning\(country.*, (\d+)\), (\w+)",
        "".join([*plans, get_physical_plan(merged)]),
    )
    assert set(shuffles) == {("10", "REPARTITION_BY_NUM")}
    assert collect_sorted_rows(merged.groupBy("prcp").count()) == [(1, 1000), (2, 2000)]
