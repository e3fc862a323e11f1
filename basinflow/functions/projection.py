"""The Albers equal-area conic projection on an ellipsoid, as column expressions.

The formulas are from Snyder, "Map Projections: A Working Manual" (USGS Professional Paper 1395), chapter 14.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    greatest,
    hypot,
    least,
    lit,
    pmod,
    radians,
    rint,
    sin,
    sqrt,
    struct,
    transform,
)

# Semi-major axis in metres and flattening of the GRS80 ellipsoid.
_GRS80_AXIS = 6_378_137.0
_GRS80_FLATTENING = 1 / 298.257222101


@dataclass(frozen=True)
class Albers:
    """A projection from degrees of longitude and latitude to metres."""

    crs: str
    parallels: tuple[float, float]
    origin_lon: float
    origin_lat: float
    axis: float = _GRS80_AXIS
    eccentricity_squared: float = _GRS80_FLATTENING * (2 - _GRS80_FLATTENING)

    def point(self, lon: Column, lat: Column) -> Column:
        """Project a point to a struct of `x` and `y`."""
        return self._to_plane(self._radius(lat), self._angle(lon))

    def rings(self, rings: Column | str) -> Column:
        """Project every vertex of a polygon."""

        def project_ring(ring: Column) -> Column:
            polar = transform(
                ring,
                lambda p: struct(
                    self._radius(p.y).alias("radius"), self._angle(p.x).alias("angle")
                ),
            )
            return transform(polar, lambda p: self._to_plane(p.radius, p.angle))

        return transform(rings, project_ring)

    def degrees(self, rings: Column | str) -> Column:
        """Inverse-project a polygon to longitude and latitude, accurate to within a few millimetres."""
        (n, c), e2 = self._cone(), self.eccentricity_squared
        # Coefficients of Snyder's latitude series (3-18), for the sines of 2, 4 and 6 times the authalic latitude.
        coeffs = (
            e2 / 3 + 31 * e2**2 / 180 + 517 * e2**3 / 5040,
            23 * e2**2 / 360 + 251 * e2**3 / 3780,
            761 * e2**3 / 45360,
        )

        def to_authalic(p: Column) -> Column:
            east = n * p.x
            south = n * (self._origin_radius() - p.y)
            sine = (c - (hypot(east, south) / self.axis) ** 2) / n / self._q(90)
            lon = (
                pmod(self.origin_lon + F.degrees(atan2(east, south)) / n + 180, 360)
                - 180
            )
            return struct(
                lon.alias("x"),
                asin(greatest(least(sine, lit(1)), lit(-1))).alias("authalic"),
            )

        def to_geodetic(p: Column) -> Column:
            lat = p.authalic + sum(
                coeff * sin(2 * order * p.authalic)
                for order, coeff in enumerate(coeffs, 1)
            )
            return struct(p.x.alias("x"), F.degrees(lat).alias("y"))

        return transform(
            rings, lambda ring: transform(transform(ring, to_authalic), to_geodetic)
        )

    def _to_plane(self, radius: Column, angle: Column) -> Column:
        x = radius * sin(angle)
        y = self._origin_radius() - radius * cos(angle)
        return struct(x.alias("x"), y.alias("y"))

    def _origin_radius(self) -> float:
        n, c = self._cone()
        return self.axis * math.sqrt(c - n * self._q(self.origin_lat)) / n

    def _radius(self, lat: Column) -> Column:
        n, c = self._cone()
        q = self._q_of_sine(sin(radians(lat)), F.atanh)
        return self.axis * sqrt(c - n * q) / n

    def _angle(self, lon: Column) -> Column:
        n, _ = self._cone()
        delta_lon = lon - self.origin_lon
        # Wrap the offset to [-180, 180] so that points across the antimeridian stay on the map's western side.
        return n * radians(delta_lon - 360 * rint(delta_lon / 360))

    def _cone(self) -> tuple[float, float]:
        """Return Snyder's constants n and C."""
        m1, m2 = (self._m_squared(lat) for lat in self.parallels)
        q1, q2 = (self._q(lat) for lat in self.parallels)
        n = (m1 - m2) / (q2 - q1)
        return n, m1 + n * q1

    def _m_squared(self, lat: float) -> float:
        sine = math.sin(math.radians(lat))
        return (1 - sine**2) / (1 - self.eccentricity_squared * sine**2)

    def _q(self, lat: float) -> float:
        return self._q_of_sine(math.sin(math.radians(lat)), math.atanh)

    def _q_of_sine(self, sine, atanh):
        """Compute Snyder's q from the sine of a latitude, given as a scalar or a Column."""
        e2 = self.eccentricity_squared
        e = math.sqrt(e2)
        return (1 - e2) * (sine / (1 - e2 * sine**2) + atanh(e * sine) / e)


NORTH_AMERICA_ALBERS = Albers(
    "ESRI:102008", parallels=(20.0, 60.0), origin_lon=-96.0, origin_lat=40.0
)
