"""Read the variables of a NetCDF file as NumPy arrays, following the CF conventions.

Classic files (versions 1 and 2) consist of a short header followed by raw big-endian arrays. The header determines
each value's offset, so it is read first, followed by only the byte ranges of the requested variables and time steps.
NetCDF-4 files are HDF5 containers. They are read in full and require the optional `netCDF4` package on the executors.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from basinflow.sources.files import UnreadableFileError

# Size of the initial header read. For longer headers, the buffer doubles as needed.
HEADER_BYTES = 4096
# Reading through a gap of up to this size is cheaper than issuing a second request.
MAX_READ_GAP_BYTES = 64 * 2**10

_HDF5_SIGNATURE = b"\x89HDF\r\n\x1a\n"
# File offset width in bytes, keyed by the signature of each classic version.
_OFFSET_BYTES = {b"CDF\x01": 4, b"CDF\x02": 8}
# The classic type codes: byte, char, short, int, float and double.
_TYPES = {1: ">i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8"}
_TYPE_NAMES = {
    "i1": "byte",
    "S1": "char",
    "i2": "short",
    "i4": "int",
    "f4": "float",
    "f8": "double",
}

_UNIT_MICROS = {
    "day": 86_400_000_000,
    "hour": 3_600_000_000,
    "minute": 60_000_000,
    "second": 1_000_000,
}
_TIME_UNITS = re.compile(
    r"(day|hour|minute|second)s? since (\d+)-(\d+)-(\d+)(?:[ T](\d+):(\d+)(?::([\d.]+))?)? ?(?:Z|UTC|\+00:?00)?"
)
_GREGORIAN_CALENDARS = ("standard", "gregorian", "proleptic_gregorian")
_FIRST_STAMP = np.datetime64("0001-01-01", "us")
_LAST_STAMP = np.datetime64("9999-12-31", "us")


class Variable(NamedTuple):
    """A NetCDF variable with `n_rows` rows along its first dimension. `fetch(first, end)` reads a range of rows."""

    dimensions: tuple[str, ...]
    attributes: dict
    kind: np.dtype
    n_rows: int
    row_length: int
    fetch: Callable[[int, int], np.ndarray]

    @property
    def stored_type(self) -> str:
        return _TYPE_NAMES.get(self.kind.str[1:], self.kind.name)

    @property
    def units(self) -> str:
        units = self.attributes.get("units")
        return units if isinstance(units, str) else ""

    def stored(self, steps: slice) -> np.ndarray:
        """Read the raw values for the given time steps, one row per step."""
        first, end, _ = steps.indices(self.n_rows)
        raw_values = self.fetch(first, end) if first < end else np.empty(0, self.kind)
        return raw_values.reshape(end - first, self.row_length)

    def values(self, steps: slice = slice(None)) -> np.ndarray:
        return self.meaning(self.stored(steps))

    def meaning(self, rows: np.ndarray) -> np.ndarray:
        """Decode raw values to a flat float64 array, replacing fill values with NaN and applying scale and offset."""
        raw_values = rows.ravel()
        values = raw_values.astype(np.float64)
        if "_FillValue" in self.attributes:
            values[raw_values == self.attributes["_FillValue"]] = np.nan
        if "scale_factor" in self.attributes:
            values *= self.attributes["scale_factor"]
        if "add_offset" in self.attributes:
            values += self.attributes["add_offset"]
        return values


def read_variables(file: pa.NativeFile | bytes) -> dict[str, Variable]:
    """Return a file's variables by name. Raises `UnreadableFileError` if the file is invalid or truncated.

    Values are read lazily, so the file must stay open.
    """
    file = pa.BufferReader(file) if isinstance(file, bytes) else file
    header = _HeaderReader(file)
    if not header.content:
        raise UnreadableFileError("empty file")
    if header.content.startswith(_HDF5_SIGNATURE):
        return _read_netcdf4(file.read_at(header.file_bytes, 0))
    if header.content[:4] not in _OFFSET_BYTES:
        raise UnreadableFileError("not NetCDF")
    try:
        return _read_classic(file, header)
    except LookupError as error:
        raise UnreadableFileError("damaged header") from error


def supports_range_reads(file: pa.NativeFile) -> bool:
    """Return whether the file is in a classic format, whose values can be read by byte range."""
    return file.read_at(4, 0) in _OFFSET_BYTES


def read_timestamps(
    variables: dict[str, Variable], steps: slice = slice(None)
) -> np.ndarray:
    """Read the timestamps for the given steps, rounded to the nearest microsecond. Missing values become NaT."""
    time = variables.get("time")
    if time is None or time.dimensions != ("time",):
        raise UnreadableFileError("no time variable")
    units_match = _TIME_UNITS.fullmatch(str(time.attributes.get("units")).strip())
    if (
        not units_match
        or str(time.attributes.get("calendar", "standard")).lower()
        not in _GREGORIAN_CALENDARS
    ):
        raise UnreadableFileError("unknown time units or calendar")
    unit, year, month, day, hour, minute, second = units_match.groups("0")
    origin = np.datetime64(
        f"{year:0>4}-{month:0>2}-{day:0>2}T{hour:0>2}:{minute:0>2}", "us"
    )
    origin += round(float(second) * 1e6)

    offsets = time.values(steps)
    unit_micros = _UNIT_MICROS[unit]
    low, high = (
        (limit - origin).astype(np.int64) / unit_micros
        for limit in (_FIRST_STAMP, _LAST_STAMP)
    )
    if ((offsets < low) | (offsets > high)).any():
        raise UnreadableFileError("time out of range")
    # Whole units are multiplied as integers, since a double cannot represent centuries of microseconds exactly.
    fraction, whole = np.modf(np.nan_to_num(offsets))
    timestamps = origin + (
        whole.astype(np.int64) * unit_micros
        + np.rint(fraction * unit_micros).astype(np.int64)
    )
    return np.where(np.isnan(offsets), np.datetime64("NaT"), timestamps)


class _HeaderReader:
    """Sequential reader for classic header fields, each of which is padded to a four-byte boundary."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._position = 0
        self.file_bytes = file.size()
        self.content = file.read_at(min(HEADER_BYTES, self.file_bytes), 0)

    def take(self, size: int) -> bytes:
        start = self._position
        end = self._position + size
        n_read = len(self.content)
        if end > self.file_bytes:
            raise UnreadableFileError("cut off")
        if end > n_read:
            self.content += self._file.read_at(
                min(max(end, 2 * n_read), self.file_bytes) - n_read, n_read
            )
        self._position += _padded_size(size)
        return self.content[start:end]

    def number(self, size: int = 4) -> int:
        return int.from_bytes(self.take(size), "big")

    def text(self) -> str:
        return self.take(self.number()).decode(errors="replace")

    def entries(self) -> range:
        """Skip a list's opening tag and return a range over its entries."""
        self.number()
        return range(self.number())

    def attributes(self) -> dict:
        attributes = {}
        for _ in self.entries():
            name = self.text()
            dtype = np.dtype(_TYPES[self.number()])
            if dtype.kind == "S":
                attributes[name] = self.text().rstrip("\0")
            elif raw_bytes := self.take(self.number() * dtype.itemsize):
                attributes[name] = np.frombuffer(raw_bytes, dtype)[0].item()
        return attributes


def _padded_size(size: int) -> int:
    return size + -size % 4


def _read_classic(file: pa.NativeFile, header: _HeaderReader) -> dict[str, Variable]:
    offset_bytes = _OFFSET_BYTES[header.take(4)]
    n_records = header.number()
    dimensions = [(header.text(), header.number()) for _ in header.entries()]
    header.attributes()
    metadata = {}
    for _ in header.entries():
        name = header.text()
        axes = [dimensions[header.number()] for _ in range(header.number())]
        attributes = header.attributes()
        dtype = np.dtype(_TYPES[header.number()])
        header.number()
        row_bytes = dtype.itemsize * math.prod(length for _, length in axes[1:])
        metadata[name] = (
            axes,
            attributes,
            dtype,
            row_bytes,
            header.number(offset_bytes),
        )

    # The unlimited dimension has length 0. Its variables are interleaved by record, and padded unless there is only one.
    record_layout = [
        (begin, row_bytes)
        for axes, _, _, row_bytes, begin in metadata.values()
        if axes and axes[0][1] == 0
    ]
    record_bytes = (
        record_layout[0][1]
        if len(record_layout) == 1
        else sum(_padded_size(size) for _, size in record_layout)
    )
    # Cache the last read, since record variables request the same byte range one after another.
    read_at = lru_cache(maxsize=1)(file.read_at)
    variables = {}
    for name, (axes, attributes, dtype, row_bytes, begin) in metadata.items():
        length = axes[0][1] if axes else 1
        n_rows, stride = (length, row_bytes) if length else (n_records, record_bytes)
        if n_rows and begin + (n_rows - 1) * stride + row_bytes > header.file_bytes:
            raise UnreadableFileError("cut off")
        row_range = range(begin, begin + row_bytes)
        record_range = (
            row_range
            if length
            else range(min(record_layout)[0], max(map(sum, record_layout)))
        )
        fetch = partial(_read_rows, read_at, dtype, row_range, record_range, stride)
        dim_names = tuple(axis for axis, _ in axes)
        variables[name] = Variable(
            dim_names, attributes, dtype, n_rows, row_bytes // dtype.itemsize, fetch
        )
    return variables


def _read_rows(
    read_at: Callable[[int, int], bytes],
    kind: np.dtype,
    own: range,
    shared: range,
    stride: int,
    first: int,
    end: int,
) -> np.ndarray:
    """Read a range of a variable's rows. `own` and `shared` are the byte ranges of row 0 and its enclosing record."""
    if stride - len(own) > MAX_READ_GAP_BYTES:
        rows = (
            read_at(len(own), own.start + row * stride) for row in range(first, end)
        )
        return np.frombuffer(b"".join(rows), kind)
    records = read_at(
        (end - first - 1) * stride + len(shared), shared.start + first * stride
    )
    shape = (end - first, len(own) // kind.itemsize)
    return np.ndarray(
        shape, kind, records, own.start - shared.start, (stride, kind.itemsize)
    )


def _read_netcdf4(content: bytes) -> dict[str, Variable]:
    def fetch(name: str, first: int, end: int) -> np.ndarray:
        with _open_netcdf4(content) as variables:
            return variables[name][first:end]

    def build_variable(name: str, var) -> Variable:
        attributes, (n_rows, *row_shape) = {
            key: var.getncattr(key) for key in var.ncattrs()
        }, var.shape or (1,)
        return Variable(
            var.dimensions,
            attributes,
            np.dtype(var.dtype),
            n_rows,
            math.prod(row_shape),
            partial(fetch, name),
        )

    with _open_netcdf4(content) as variables:
        return {name: build_variable(name, var) for name, var in variables.items()}


@contextmanager
def _open_netcdf4(content: bytes) -> Iterator[dict]:
    try:
        import netCDF4
    except ImportError as error:
        raise UnreadableFileError(
            "NetCDF-4, and the netCDF4 package is not installed"
        ) from error
    try:
        with netCDF4.Dataset("delivered.nc", memory=content) as dataset:
            dataset.set_auto_maskandscale(False)
            yield dataset.variables
    except (OSError, RuntimeError) as error:
        raise UnreadableFileError("damaged NetCDF-4") from error
