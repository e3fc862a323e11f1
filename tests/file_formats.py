"""Simple value-by-value NetCDF and shapefile writers and readers, used as a reference for testing the decoders."""

import math
import struct
from datetime import datetime, timedelta
from fractions import Fraction

_TYPE_CODES = {"b": 1, "c": 2, "h": 3, "i": 4, "f": 5, "d": 6}
_UNIT_SECONDS = {"days": 86400, "hours": 3600, "minutes": 60, "seconds": 1}


def _pad(raw):
    return raw + b"\0" * (-len(raw) % 4)


def _pack_ints(*numbers):
    return struct.pack(f">{len(numbers)}i", *numbers)


def _name(text):
    return _pack_ints(len(text.encode())) + _pad(text.encode())


def _encode_attribute(name, value, dtype):
    if isinstance(value, str):
        return _name(name) + _pack_ints(_TYPE_CODES["c"]) + _name(value)
    dtype = dtype if name == "_FillValue" else "d"
    return (
        _name(name)
        + _pack_ints(_TYPE_CODES[dtype], 1)
        + _pad(struct.pack(f">{dtype}", value))
    )


def netcdf_bytes(dimensions, variables, version=1, unlimited=False):
    """Build a classic NetCDF file. `variables` maps each name to (dimensions, struct type, flat values, attributes)."""
    dim_names = list(dimensions)
    fixed_vars, record_vars = {}, {}
    for name, (dims, dtype, values, _) in variables.items():
        raw = struct.pack(f">{len(values)}{dtype}", *values)
        if unlimited and dims[:1] == ("time",):
            width = struct.calcsize(dtype) * math.prod(
                dimensions[dim] for dim in dims[1:]
            )
            record_vars[name] = (width, raw)
        else:
            fixed_vars[name] = _pad(raw)
    pad_record = _pad if len(record_vars) > 1 else bytes
    sizes = {name: len(raw) for name, raw in fixed_vars.items()}
    sizes |= {
        name: len(pad_record(bytes(width))) for name, (width, _) in record_vars.items()
    }

    def build_header(position):
        offsets = {}
        for name, size in sizes.items():
            offsets[name], position = position, position + size
        out = (
            b"CDF"
            + bytes([version])
            + _pack_ints(dimensions["time"] if unlimited else 0, 10, len(dim_names))
        )
        out += b"".join(
            _name(n) + _pack_ints(0 if unlimited and n == "time" else dimensions[n])
            for n in dim_names
        )
        out += (
            _pack_ints(12, 1)
            + _encode_attribute("title", "made up for a test", "c")
            + _pack_ints(11, len(variables))
        )
        for name, (dims, dtype, _, attributes) in variables.items():
            out += _name(name) + _pack_ints(
                len(dims),
                *map(dim_names.index, dims),
                12 if attributes else 0,
                len(attributes),
            )
            out += b"".join(
                _encode_attribute(key, value, dtype)
                for key, value in attributes.items()
            )
            out += _pack_ints(_TYPE_CODES[dtype], sizes[name]) + offsets[name].to_bytes(
                4 * version, "big"
            )
        return out

    steps = range(dimensions["time"]) if unlimited else []
    rows = (
        pad_record(raw[step * width : (step + 1) * width])
        for step in steps
        for width, raw in record_vars.values()
    )
    return (
        build_header(len(build_header(0)))
        + b"".join(fixed_vars.values())
        + b"".join(rows)
    )


def make_series_file(stamps, values, n_hru=None, **options):
    """Build a NetCDF file of doubles over (time, hru), or time only without `n_hru`. None maps to the fill value."""
    origin = min(stamps, default=datetime(2000, 1, 1)).replace(microsecond=0)
    seconds = [(timestamp - origin).total_seconds() for timestamp in stamps]
    variables = {
        "time": (("time",), "d", seconds, {"units": f"seconds since {origin}"})
    }
    for name, series in values.items():
        encoded = [-9999.0 if value is None else value for value in series]
        variables[name] = (
            ("time", "hru") if n_hru else ("time",),
            "d",
            encoded,
            {"_FillValue": -9999.0},
        )
    return netcdf_bytes(
        {"time": len(stamps), "hru": n_hru or 1},
        variables,
        **{"unlimited": True, **options},
    )


def read_netcdf(content):
    """Return the timestamps and each variable's dimensions and values per time step, or None if unreadable."""
    try:
        variables = _read_variables(content)
        _, time_values, attributes = variables["time"]
    except (struct.error, KeyError):
        return None
    unit, _, origin = attributes["units"].partition(" since ")
    micros = (
        round(Fraction(value) * _UNIT_SECONDS[unit] * 10**6) for (value,) in time_values
    )
    timestamps = [
        datetime.fromisoformat(origin) + timedelta(microseconds=offset)
        for offset in micros
    ]
    return timestamps, {
        name: (dims, rows) for name, (dims, rows, _) in variables.items()
    }


def _read_variables(content):
    dtypes = {code: dtype for dtype, code in _TYPE_CODES.items()}
    offset_dtype = {b"CDF\x01": "i", b"CDF\x02": "q"}[content[:4]]
    position = 4

    def read_value(dtype="i", count=1):
        nonlocal position
        layout = f">{count}s" if dtype == "c" else f">{count}{dtype}"
        value = struct.unpack_from(layout, content, position)[0]
        position += len(_pad(bytes(struct.calcsize(layout))))
        return value.decode() if dtype == "c" else value

    def read_list(read_item):
        read_value()
        return [read_item() for _ in range(read_value())]

    def read_attribute():
        return read_value("c", read_value()), read_value(
            dtypes[read_value()], read_value()
        )

    def read_variable_header():
        name = read_value("c", read_value())
        dims = [dimensions[read_value()] for _ in range(read_value())]
        return (
            name,
            dims,
            dict(read_list(read_attribute)),
            dtypes[read_value()],
            read_value(),
            read_value(offset_dtype),
        )

    n_records = read_value()
    dimensions = read_list(lambda: (read_value("c", read_value()), read_value()))
    read_list(read_attribute)
    variable_headers = read_list(read_variable_header)
    record_size = sum(
        size for _, dims, _, _, size, _ in variable_headers if dims[0][1] == 0
    )
    variables = {}
    for name, dims, attributes, dtype, _, offset in variable_headers:
        layout = struct.Struct(f">{math.prod(length for _, length in dims[1:])}{dtype}")
        length, stride = (
            (dims[0][1], layout.size) if dims[0][1] else (n_records, record_size)
        )
        rows = [
            layout.unpack_from(content, offset + step * stride)
            for step in range(length)
        ]
        decoded = [
            [_decode_value(raw_value, attributes) for raw_value in row] for row in rows
        ]
        variables[name] = (tuple(dim for dim, _ in dims), decoded, attributes)
    return variables


def _decode_value(raw_value, attributes):
    if math.isnan(raw_value) or raw_value == attributes.get("_FillValue"):
        return None
    return float(raw_value) * attributes.get("scale_factor", 1) + attributes.get(
        "add_offset", 0
    )


def shp_bytes(shapes, shape_type=5):
    """Build a `.shp` file of polygons. Each shape is a list of rings of (x, y) points, or None for a null shape."""
    body = b""
    for record_number, rings in enumerate(shapes, 1):
        record = struct.pack("<i", 0)
        if rings is not None:
            offsets = [sum(map(len, rings[:i])) for i in range(len(rings))]
            record = struct.pack(
                f"<i32x2i{len(rings)}i",
                shape_type,
                len(rings),
                sum(map(len, rings)),
                *offsets,
            )
            record += b"".join(
                struct.pack("<2d", *point) for ring in rings for point in ring
            )
        body += _pack_ints(record_number, len(record) // 2) + record
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<2i64x", 1000, shape_type)
        + body
    )


def dbf_bytes(
    records, deleted=(), fields=(("Area", 5), ("Country", 3), ("Station_id", 15))
):
    """Build a `.dbf` file of text fields. `deleted` holds the 1-based positions of records to mark as deleted."""
    out = struct.pack(
        "<B3xIHH20x",
        3,
        len(records),
        33 + 32 * len(fields),
        1 + sum(w for _, w in fields),
    )
    out += (
        b"".join(
            struct.pack("11sc4xB15x", name.encode(), b"C", width)
            for name, width in fields
        )
        + b"\r"
    )
    for record_number, record in enumerate(records, 1):
        out += b"*" if record_number in deleted else b" "
        out += b"".join(
            record.get(name, "").encode().ljust(width) for name, width in fields
        )
    return out + b"\x1a"
