"""Decode polygon shapefiles into outlines.

A shapefile consists of a `.shp` with geometries and a `.dbf` with their attributes, matched by position. A single
shapefile often holds a whole continent's basins, so it is decoded in two stages: a task validates each pair's record
headers and divides the records into splits, and the splits are then decoded in parallel.
"""

from __future__ import annotations

import io
import math
import re
import struct
from collections.abc import Collection, Iterator, Mapping
from functools import partial
from typing import BinaryIO

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, size, when

from basinflow.functions.columns import quoted
from basinflow.functions.geometry import RINGS_TYPE, close_rings
from basinflow.functions.projection import NORTH_AMERICA_ALBERS
from basinflow.sources.files import (
    UnreadableFileError,
    map_files,
    read_bytes,
    repartition_by_size,
)
from basinflow.storage import materialize

# The `.dbf` fields that identify a basin, keyed by output column name.
BASIN_FIELDS = {"country": "Country", "station_id": "Station_id"}
RECORDS_PER_SPLIT = 64
# A shapefile without a `.prj` is assumed to use geographic coordinates in degrees.
UNDECLARED, GEOGRAPHIC = IN_DEGREES = ("none", "geographic")

_SHP_SIGNATURE = (9994).to_bytes(4, "big")
_SHP_HEADER_BYTES = 100
_NULL_SHAPE = 0
# Polygon, PolygonZ and PolygonM. Each begins with its type, bounding box, ring count and point count.
_POLYGON_SHAPES = (5, 15, 25)
_POLYGON_HEADER_BYTES = 44
_DBF_VERSIONS = (0x03, 0x83, 0x8B)


def read_outlines(
    listing: DataFrame,
    root: str,
    fields: Mapping[str, str] = BASIN_FIELDS,
    *,
    accept: Collection[str] | None = None,
    keep_indent: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Decode the shapefiles in a listing of `root`.

    Returns the outlines (`stem`, 1-based `record_no`, the `fields` as strings, `rings`, and the CRS from the `.prj`
    as `declared`), excluding null shapes and deleted records, and the unpaired or corrupt files (`file_path`,
    `reason`). A file pair is never partially loaded.

    Args:
        accept: Allowed values of `declared`; other files are quarantined. By default any CRS is accepted as is.
        keep_indent: Preserve leading spaces in field values. Trailing spaces are always stripped as padding.
    """
    pairs = (
        listing.where(col("file_path").rlike(r"\.(shp|dbf|prj)\z"))
        .groupBy(expr("left(file_path, length(file_path) - 4) AS base"))
        .agg(
            expr("collect_list(file_path) AS paths"),
            expr("sum(size_bytes) AS size_bytes"),
        )
    )
    splits = map_files(
        repartition_by_size(pairs).select("base", "paths"),
        root,
        partial(_validate_and_split, accept),
        "file_path string, reason string, base string, declared string, first int, offsets array<bigint>, "
        "size_bytes bigint",
    )
    splits = materialize(splits, "stretches")
    records = map_files(
        repartition_by_size(splits.where("reason IS NULL")).select(
            "base", "declared", "first", "offsets"
        ),
        root,
        partial(_decode_split, list(fields.values())),
        "base string, declared string, record_no int, fields array<string>, "
        "xs array<array<double>>, ys array<array<double>>",
    )
    field_template = "fields[{}]" if keep_indent else "ltrim(fields[{}])"
    outlines = records.selectExpr(
        "substring_index(base, '/', -1) AS stem",
        "record_no",
        *(
            f"{field_template.format(index)} AS {quoted(column)}"
            for index, column in enumerate(fields)
        ),
        f"CAST(zip_with(xs, ys, (x, y) -> arrays_zip(x, y)) AS {RINGS_TYPE}) AS rings",
        "declared",
    )
    return outlines, splits.where("reason IS NOT NULL").select("file_path", "reason")


def read_map_shapes(
    listing: DataFrame, root: str, fields: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Like `read_outlines`, but return closed rings in the map projection, which is recorded in `crs`.

    Files in degrees, or without a `.prj`, are reprojected. Files in any other projection are quarantined.
    """
    albers = NORTH_AMERICA_ALBERS
    shapes, quarantine = read_outlines(
        listing, root, fields, accept=(*IN_DEGREES, albers.crs), keep_indent=True
    )
    shapes = shapes.withColumn(
        "rings", F.filter(close_rings(), lambda ring: size(ring) > 0)
    )
    projected = when(col("declared") == albers.crs, col("rings")).otherwise(
        albers.rings("rings")
    )
    return shapes.withColumns({"rings": projected, "crs": lit(albers.crs)}), quarantine


def classify_crs(prj: str) -> str:
    """Classify the WKT in a `.prj` as `geographic` (degrees), the map projection, or `other`."""
    wkt = prj.lstrip("\ufeff \r\n").lower()
    albers = NORTH_AMERICA_ALBERS
    # Key each numeric value by its parameter name or WKT keyword. The last unit is the coordinate unit.
    matches = re.findall(r'(\w+)\s*\[\s*"([^"]*)"\s*,\s*(-?\d+\.?\d*)', wkt)
    params = {
        name if keyword == "parameter" else keyword: float(number)
        for keyword, name, number in matches
    }

    def has_param_value(expected: float, *names: str) -> bool:
        return any(
            math.isclose(params.get(name, math.nan), expected, rel_tol=1e-9)
            for name in names
        )

    if (
        wkt.startswith(("geogcs", "geogcrs"))
        and has_param_value(0, "primem")
        and has_param_value(math.radians(1), "unit", "angleunit")
    ):
        return GEOGRAPHIC
    albers_checks = [
        re.search(r'projection\s*\[\s*"albers', wkt),
        {params.get("standard_parallel_1"), params.get("standard_parallel_2")}
        == set(albers.parallels),
        has_param_value(albers.origin_lon, "central_meridian", "longitude_of_center"),
        has_param_value(albers.origin_lat, "latitude_of_origin", "latitude_of_center"),
        has_param_value(albers.axis, "spheroid") and has_param_value(1, "unit"),
        not any(map(params.get, ("primem", "false_easting", "false_northing"))),
    ]
    return albers.crs if all(albers_checks) else "other"


def _open(folder: fs.FileSystem, path: str) -> BinaryIO:
    return io.BufferedReader(folder.open_input_file(path), 2**16)


def _validate_and_split(
    accept: Collection[str] | None, folder: fs.FileSystem, base: str, paths: list[str]
) -> Iterator[dict]:
    try:
        if missing := [
            extension for extension in (".shp", ".dbf") if base + extension not in paths
        ]:
            raise UnreadableFileError(f"no {missing[0]} file")
        crs = (
            classify_crs(_decode_field(read_bytes(folder, f"{base}.prj")) or "")
            if len(paths) > 2
            else UNDECLARED
        )
        if accept is not None and crs not in accept:
            raise UnreadableFileError(
                f"the coordinate system of the .prj is '{crs}', and not one of {list(accept)}"
            )
        with _open(folder, f"{base}.shp") as shp, _open(folder, f"{base}.dbf") as dbf:
            record_offsets = _read_record_offsets(shp)
            n_records = _DbfReader(dbf).n_records
        if len(record_offsets) - 1 != n_records:
            raise UnreadableFileError(
                f"{len(record_offsets) - 1} shapes but {n_records} records"
            )
    except UnreadableFileError as error:
        yield from ({"file_path": path, "reason": str(error)} for path in paths)
        return
    for first in range(0, n_records, RECORDS_PER_SPLIT):
        *offsets, end = record_offsets[first : first + RECORDS_PER_SPLIT + 1]
        yield {
            "base": base,
            "declared": crs,
            "first": first,
            "offsets": offsets,
            "size_bytes": end - offsets[0],
        }


def _decode_split(
    fields: list[str],
    folder: fs.FileSystem,
    base: str,
    declared: str,
    first: int,
    offsets: list[int],
) -> Iterator[dict]:
    with _open(folder, f"{base}.shp") as shp, _open(folder, f"{base}.dbf") as dbf:
        dbf_reader = _DbfReader(dbf)
        for index, offset in enumerate(offsets, first):
            (_, counts), values = _read_shape_header(shp, offset), dbf_reader.record(
                index, fields
            )
            if counts is None or values is None:
                continue
            n_rings, n_points = counts
            ring_starts = np.frombuffer(shp.read(4 * n_rings), "<i4")
            points = np.frombuffer(shp.read(16 * n_points), "<f8")
            xs, ys = (np.split(points[axis::2], ring_starts)[1:] for axis in (0, 1))
            yield {
                "base": base,
                "declared": declared,
                "record_no": index + 1,
                "fields": values,
                "xs": xs,
                "ys": ys,
            }


def _read_record_offsets(shp: BinaryIO) -> list[int]:
    """Return the byte offset of each `.shp` record, plus the end offset. The format stores lengths in 16-bit words."""
    header = shp.read(_SHP_HEADER_BYTES)
    if not header.startswith(_SHP_SIGNATURE):
        raise UnreadableFileError("not a .shp file")
    end = max(2 * int.from_bytes(header[24:28], "big"), _SHP_HEADER_BYTES)
    if shp.seek(0, io.SEEK_END) < end:
        raise UnreadableFileError(".shp file cut off")
    offsets = [_SHP_HEADER_BYTES]
    while offsets[-1] < end:
        offsets.append(_read_shape_header(shp, offsets[-1])[0])
    if offsets[-1] > end:
        raise UnreadableFileError("damaged record")
    return offsets


def _read_shape_header(
    shp: BinaryIO, offset: int
) -> tuple[int, tuple[int, int] | None]:
    """Read a record up to its rings. Return its end offset and its ring and point counts (None for a null shape)."""
    shp.seek(offset)
    length = 2 * int.from_bytes(shp.read(8)[4:], "big")
    header = shp.read(min(length, _POLYGON_HEADER_BYTES)).ljust(
        _POLYGON_HEADER_BYTES, b"\0"
    )
    shape_type = int.from_bytes(header[:4], "little")
    if shape_type == _NULL_SHAPE:
        return offset + 8 + length, None
    if shape_type not in _POLYGON_SHAPES:
        raise UnreadableFileError("not polygons")
    n_rings, n_points = struct.unpack("<36xII", header)
    if _POLYGON_HEADER_BYTES + 4 * n_rings + 16 * n_points > length:
        raise UnreadableFileError("damaged record")
    return offset + 8 + length, (n_rings, n_points)


class _DbfReader:
    """Random-access reader for the fixed-length records of a `.dbf` file."""

    def __init__(self, dbf: BinaryIO) -> None:
        header = dbf.read(32)
        if len(header) < 32 or header[0] not in _DBF_VERSIONS:
            raise UnreadableFileError("not a .dbf file")
        self.n_records, self._start, self._record_bytes = struct.unpack_from(
            "<4xIHH", header
        )
        descriptors = dbf.read(32 * max((self._start - 33) // 32, 0))
        if dbf.seek(0, io.SEEK_END) < self._start + self.n_records * self._record_bytes:
            raise UnreadableFileError(".dbf file cut off")
        self._dbf, self._spans, offset = dbf, {}, 1
        for name, field_type, width, decimals in struct.iter_unpack(
            "11sc4xBB14x", descriptors
        ):
            # Character fields have no decimals, and reuse that byte for widths above 255.
            width += 256 * decimals if field_type == b"C" else 0
            self._spans[_decode_field(name.partition(b"\0")[0])] = slice(
                offset, offset + width
            )
            offset += width

    def record(self, index: int, fields: list[str]) -> list[str | None] | None:
        """Return the requested fields of a record, or None if it is marked as deleted."""
        self._dbf.seek(self._start + index * self._record_bytes)
        record = self._dbf.read(self._record_bytes)
        if record.startswith(b"*"):
            return None
        return [
            _decode_field(record[self._spans[name]]) if name in self._spans else None
            for name in fields
        ]


def _decode_field(padded: bytes) -> str | None:
    """Strip a field's padding and decode it. The format specifies no encoding; non-UTF-8 data is usually Latin-1."""
    raw = padded.lstrip(b"\0").rstrip(b" \0")
    try:
        return raw.decode() or None
    except UnicodeDecodeError:
        return raw.decode("latin-1")
