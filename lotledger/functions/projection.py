"""Degrees to New York Long Island state-plane feet (SRID 2263) as column arithmetic.

The projection is the ellipsoidal Lambert conformal conic with two standard
parallels (Snyder, *Map Projections: A Working Manual*, 1987, ch. 15).  The
per-row work is a handful of ``sin/tan/pow`` calls on columns, so it runs in
generated code with no Python in the loop.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

STATE_PLANE_SRID = 2263
DEGREES_SRID = 4326

# Parameters of SRID 2263: NAD83 / New York Long Island (ftUS).
GRS80_A = 6378137.0                  # semi-major axis, metres
GRS80_INV_F = 298.257222101          # inverse flattening
PARALLEL_1 = 40 + 40 / 60            # first standard parallel, degrees
PARALLEL_2 = 41 + 2 / 60             # second standard parallel, degrees
ORIGIN_LAT = 40 + 10 / 60            # latitude of origin, degrees
ORIGIN_LON = -74.0                   # central meridian, degrees
FALSE_EASTING_FT = 984250.0
FALSE_NORTHING_FT = 0.0
US_SURVEY_FOOT_M = 0.304800609601219

# Output precision of projected coordinates, in decimal places of a foot
# (0.001 ft is 0.3 mm, far finer than any lot position).  Rounding also makes
# results independent of the last-bit differences between math libraries.
FEET_DECIMALS = 3


def _constants():
    f = 1.0 / GRS80_INV_F
    e2 = 2 * f - f * f
    e = math.sqrt(e2)

    def m(phi):
        return math.cos(phi) / math.sqrt(1 - e2 * math.sin(phi) ** 2)

    def t(phi):
        s = math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * s) / (1 + e * s)) ** (e / 2)

    p1, p2, p0 = (math.radians(v) for v in (PARALLEL_1, PARALLEL_2, ORIGIN_LAT))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    rho0 = GRS80_A * big_f * t(p0) ** n
    return e, n, GRS80_A * big_f, rho0


_E, _N, _AF, _RHO0 = _constants()


def lcc_x_y(lat, lon, decimals: int | None = FEET_DECIMALS) -> tuple[Column, Column]:
    """State-plane (x, y) in US survey feet for latitude/longitude columns in degrees,
    rounded to ``decimals`` places (``None`` keeps full precision)."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    phi = F.radians(lat)
    s = F.sin(phi)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - s * _E) / (1 + s * _E), F.lit(_E / 2))
    rho = F.pow(t, F.lit(_N)) * _AF
    theta = (F.radians(lon) - math.radians(ORIGIN_LON)) * _N
    x = F.lit(FALSE_EASTING_FT) + rho * F.sin(theta) / US_SURVEY_FOOT_M
    y = F.lit(FALSE_NORTHING_FT) + (F.lit(_RHO0) - rho * F.cos(theta)) / US_SURVEY_FOOT_M
    if decimals is not None:
        x, y = F.round(x, decimals), F.round(y, decimals)
    return x, y


def lcc_point_python(lat: float, lon: float) -> tuple[float, float]:
    """The same projection for one point, for checks and small constants."""
    phi = math.radians(lat)
    s = math.sin(phi)
    t = math.tan(math.pi / 4 - phi / 2) / ((1 - _E * s) / (1 + _E * s)) ** (_E / 2)
    rho = _AF * t ** _N
    theta = _N * (math.radians(lon) - math.radians(ORIGIN_LON))
    x = FALSE_EASTING_FT + rho * math.sin(theta) / US_SURVEY_FOOT_M
    y = FALSE_NORTHING_FT + (_RHO0 - rho * math.cos(theta)) / US_SURVEY_FOOT_M
    return x, y
