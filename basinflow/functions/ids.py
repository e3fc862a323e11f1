"""Station ids, basin names, file names and legend labels. Ids are strings to preserve leading zeros."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    contains,
    format_string,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    substr,
    substring,
    substring_index,
    when,
)

from basinflow.functions.columns import as_column

STATION_ID_WIDTH = 8
TEMP_FILE_MARKER = ".tmp"


def basin_name(
    country: Column | str = "country", station_id: Column | str = "station_id"
) -> Column:
    """Build a basin's directory name, such as `USA_01013500`."""
    return concat(country, lit("_"), station_id)


def extract_country(name: Column | str) -> Column:
    return substring(name, 1, 3)


def extract_station_id(name: Column | str) -> Column:
    return substring_index(name, "_", -1)


def pad_station_id(station_id: Column | str) -> Column:
    """Left-pad an id to restore leading zeros lost in a numeric cast. Longer ids are not truncated."""
    width = greatest(length(station_id), lit(STATION_ID_WIDTH))
    return lpad(station_id, width, "0")


def parse_station_id(line: Column | str, has_country_prefix: Column) -> Column:
    """Parse the id from one line of a station list, returning null if there is none."""
    raw_id = substr(line, when(has_country_prefix, len("USA_") + 1).otherwise(1))
    return nullif(btrim(raw_id, lit(" \t\r")), lit(""))


def is_temp_file(file_name: Column | str = "file_name") -> Column:
    """Check whether a file is temporary. Such files may be partially written and must be ignored."""
    return as_column(file_name).contains(TEMP_FILE_MARKER)


def match_sources(file_name: Column | str, source_names: Sequence[str]) -> Column:
    """Return all source names contained in the file name (case-sensitive)."""
    return F.filter(lit(list(source_names)), lambda source: contains(file_name, source))


def decade_label(
    start: Column | str = "start_decade",
    end: Column | str = "end_decade",
    count: Column | str = "n_basins",
) -> Column:
    """Format a legend label such as `1950-2020 (7)`."""
    return format_string("%d-%d (%d)", start, end, count)
