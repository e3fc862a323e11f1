"""Read and write station lists and CSV files with headers. Column types are explicit or strings, never inferred."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StructType

from basinflow.functions.columns import nan_to_null
from basinflow.functions.ids import (
    extract_country,
    parse_station_id,
    extract_station_id,
)
from basinflow.sources.tables import SCHEMAS
from basinflow.storage import Folder

# Standard CSV: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_DECIMAL_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# In lists with this file name prefix, each ID starts with `{country}_`.
_ALLOWLIST_PREFIX = "allow_"


def source_file_name() -> Column:
    """Return each row's source file name, decoded from the URL-encoded form that Spark reports."""
    name = "_metadata.file_name"
    return expr(
        f"if(contains({name}, '%'), url_decode(replace({name}, '+', '%2B')), {name})"
    )


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV with multiline fields. Without a schema, columns are named from the header and read as strings."""
    return spark.read.csv(path, schema=schema, multiLine=True, **_CSV_OPTIONS)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files. All fields are quoted to preserve arbitrary text; NaN is written as empty."""
    nan_to_null(df).write.csv(path, quoteAll=True, lineSep="\n", **_CSV_OPTIONS)


def copy_csv(spark: SparkSession, source: str, target: str) -> None:
    """Copy a CSV table as strings to preserve leading zeros in IDs and numeric precision."""
    write_csv(read_csv(spark, source), target)


def write_single_csv(
    df: DataFrame,
    folder: str,
    name: str,
    order_by: Sequence[str],
    columns: Sequence[str] = ("*",),
) -> str:
    """Write a report as a single sorted CSV file and return its path. It is renamed to `name` only once complete.

    A single task writes the file, so use this only for tables with at most one row per basin.
    """
    staging = f"_staging-{uuid.uuid4().hex}"
    sorted_df = df.repartition(1).sortWithinPartitions(*order_by).selectExpr(*columns)
    sorted_df.write.csv(f"{folder}/{staging}", lineSep="\n", **_CSV_OPTIONS)
    staged_files = Folder(df.sparkSession, f"{folder}/{staging}").names()
    (part_file,) = (
        file_name for file_name in staged_files if file_name.startswith("part-")
    )
    Folder(df.sparkSession, folder).rename(f"{staging}/{part_file}", name)
    return f"{folder}/{name}"


def write_basin_lists(basins: DataFrame, folder: str, countries: Sequence[str]) -> None:
    """Write each country's `line` values to `allow_{country}.txt`, sorted by `position`. One task writes each file."""
    spark = basins.sparkSession
    staging = f"_staging-{uuid.uuid4().hex}"
    sorted_df = (
        basins.repartition("country")
        .sortWithinPartitions("country", "position")
        .select("country", "line")
    )
    sorted_df.write.partitionBy("country").text(f"{folder}/{staging}")
    for country in countries:
        if part_files := Folder(spark, f"{folder}/{staging}/country={country}").names(
            "part-*"
        ):
            (part_file,) = part_files
            Folder(spark, folder).rename(
                f"{staging}/country={country}/{part_file}",
                f"{_ALLOWLIST_PREFIX}{country}.txt",
            )
        else:
            Folder(spark, folder).touch(f"{_ALLOWLIST_PREFIX}{country}.txt")


def read_exclusion_list(spark: SparkSession, path: str) -> DataFrame:
    """Read an exclusion list: country, station ID, type of missing data, and reason."""
    return read_csv(spark, path, SCHEMAS["exclusion_register"])


def read_attributes(spark: SparkSession, path: str) -> DataFrame:
    """Read the `basin_attributes` columns present in a CSV's header. If absent, `row_id` is generated in line order."""
    df = read_csv(spark, path)
    header_columns = {name.lower() for name in df.columns}
    if "row_id" not in header_columns:
        df = df.withColumn("row_id", monotonically_increasing_id())
    schema = StructType.fromDDL(SCHEMAS["basin_attributes"])
    selected_fields = [
        field for field in schema if field.name in {"row_id", *header_columns}
    ]
    return df.select(
        *(
            col(field.name).cast(field.dataType).alias(field.name)
            for field in selected_fields
        )
    )


def read_flagged_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read `basin,count` lists of poorly modelled basins. Each list is named after its file."""
    list_name = regexp_replace(source_file_name(), r"\.csv$", "").alias("list_name")
    return read_csv(spark, path, "basin string, fail_count int").select(
        list_name, "basin", "fail_count"
    )


def read_station_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of station metadata CSV files.

    A valid record has five fields, the last two numeric or empty. Invalid records keep their parsed fields
    and store the record text in `malformed`. Spark skips files whose names begin with `_` or `.`.
    """
    fields = ("country", "station_id", "station_name", "lat", "lon")
    ends_with_id = (
        r"coalesce(station_name, lat, lon) IS NULL AND endswith(station_id, '\r')"
    )
    # Split records on LF so that line breaks inside quoted fields are preserved. The carriage return
    # of a CRLF line ending is then stripped from the last field.
    records = spark.read.csv(
        folder,
        schema=", ".join(f"{name} string" for name in (*fields, "malformed")),
        columnNameOfCorruptRecord="malformed",
        pathGlobFilter="*.csv",
        multiLine=True,
        lineSep="\n",
        **_CSV_OPTIONS,
    )
    records = records.where(
        r"NOT (country <=> '\r' AND coalesce(station_id, station_name, lat, lon) IS NULL)"
    )
    records = records.withColumns(
        {
            "file_name": source_file_name(),
            "lon": nullif(regexp_replace("lon", r"\r\z", ""), lit("")),
        }
    )
    trimmed_id = expr(
        f"if({ends_with_id}, left(station_id, length(station_id) - 1), station_id)"
    )
    records = records.withColumn("station_id", trimmed_id)
    has_invalid_coords = ~col("lat").rlike(_DECIMAL_PATTERN) | ~col("lon").rlike(
        _DECIMAL_PATTERN
    )
    record_text = to_csv(struct(*fields), {"escape": '"'})
    return records.select(
        "file_name",
        *fields[:3],
        *(col(name).try_cast("double") for name in fields[3:]),
        coalesce("malformed", when(has_invalid_coords, record_text)).alias("malformed"),
    )


def read_id_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `allow_*.txt` and `ids_*.txt` lists in `folder` as one (`file_name`, `station_id`) row per ID line."""
    lines = spark.read.text(folder, lineSep="\n", pathGlobFilter="{allow,ids}_*.txt")
    return _extract_station_ids(
        lines.select(source_file_name().alias("file_name"), col("value").alias("line"))
    )


def read_basin_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file with one `{country}_{station_id}` per line. IDs without a prefix get a null country."""
    names = (
        spark.read.text(path)
        .selectExpr(r"btrim(value, ' \t\uFEFF') AS name")
        .where("name <> ''")
    )
    country = when(col("name").contains("_"), extract_country("name"))
    return names.select(
        country.alias("country"), extract_station_id("name").alias("station_id")
    )


def parse_id_lists(files: DataFrame) -> DataFrame:
    """Like `read_id_lists`, but parse the lists from rows of `file_path` and `file_bytes`."""
    lines = files.selectExpr(
        "substring_index(file_path, '/', -1) AS file_name",
        r"explode(split(string(file_bytes), '\n')) AS line",
    )
    return _extract_station_ids(lines)


def _extract_station_ids(lines: DataFrame) -> DataFrame:
    station_id = parse_station_id(
        "line", col("file_name").startswith(_ALLOWLIST_PREFIX)
    )
    return lines.select("file_name", station_id.alias("station_id")).where(
        "station_id IS NOT NULL"
    )
