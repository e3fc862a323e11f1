"""Test helpers for building small tables, running reference SQL and comparing results."""

import importlib
import importlib.util
import time
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basinflow.operators.joins import BROADCAST_LIMIT_OPTION
from basinflow.sources.tables import SCHEMAS

NAN = float("nan")
# Session options that simulate large inputs by disabling broadcast joins and partition coalescing.
LARGE_DATA_CONF = {
    BROADCAST_LIMIT_OPTION: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
_DEFAULTS = {
    "country": "USA",
    "station_id": "01",
    "file_name": "a.nc",
    "hru": 0,
    "loaded_at": datetime(2024, 1, 1),
    "modified_at": datetime(2024, 1, 1),
    "size_bytes": 1,
}
_AUTO_INCREMENT_COLUMNS = ("seq", "row_id", "feature_id", "division_id")


@contextmanager
def configured(spark, options):
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in options:
            spark.conf.unset(name)


def at(text):
    return datetime.fromisoformat(text)


def day(text):
    return at(text).date()


def ring(*points):
    return [{"x": float(x), "y": float(y)} for x, y in points]


def box(west, south, east, north):
    """Return a bounding box as a closed clockwise ring."""
    return ring(
        (west, south), (west, north), (east, north), (east, south), (west, south)
    )


def arrow_table(name, rows):
    """Build the named dataset table from partial rows, filling in default keys and auto-increment columns."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    filled_rows = [
        _DEFAULTS | dict.fromkeys(_AUTO_INCREMENT_COLUMNS, index) | row
        for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(filled_rows, schema)


def table(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def write_data_set(data_dir, **tables):
    """Write a Parquet dataset from the given rows per table. Unspecified tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def write_files(root, files):
    for path, content in files.items():
        Path(root, path).parent.mkdir(parents=True, exist_ok=True)
        Path(root, path).write_bytes(content)
    return str(root)


def snapshot_files(root):
    """Return the content and modification time of every file under `root`, keyed by relative path."""
    files = (path for path in Path(root).rglob("*") if path.is_file())
    return {
        str(path.relative_to(root)): (path.read_bytes(), path.stat().st_mtime_ns)
        for path in files
    }


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def require_incremental_writes(df, output_dir, min_files):
    """Coalesce `df` into one task that fails unless `min_files` Parquet files appear before its input ends."""

    def yield_and_wait_for_files(batches):
        yield from batches
        deadline = time.monotonic() + 30
        while len(list(Path(output_dir).rglob("*.parquet"))) < min_files:
            assert (
                time.monotonic() < deadline
            ), "the task holds its rows instead of writing them"
            time.sleep(0.1)

    return df.coalesce(1).mapInArrow(yield_and_wait_for_files, df.schema)


def get_reference_sql(query):
    """Return the reference SQL for a query, or None if it has none."""
    module_name = f"{query.__module__}_sql"
    sql_module = importlib.import_module(
        module_name if importlib.util.find_spec(module_name) else query.__module__
    )
    return getattr(sql_module, query.__name__.upper(), None)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert equal column names, types and rows, ignoring row order. Floats are compared with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            actual_values = actual[name].to_numpy()
            expected_values = expected[name].to_numpy()
            scale = np.abs(expected_values[np.isfinite(expected_values)]).max(initial=0)
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=1e-9,
                atol=1e-13 * scale,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), f"values differ in {name}"


def _sort_rows(rows):
    exact_keys = [
        column for column in rows.columns if not pa.types.is_floating(column.type)
    ]
    float32_keys = [
        column.cast(pa.float32())
        for column in rows.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(exact_keys + float32_keys, names=rows.column_names)
    return rows.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
