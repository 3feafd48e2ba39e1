"""Projection of WGS84 degrees to EPSG:3035 metres as native column expressions.

EPSG:3035 is the ellipsoidal Lambert azimuthal equal-area projection on the
GRS80 ellipsoid (Snyder, *Map Projections: A Working Manual*, USGS Professional
Paper 1395, 1987, pp. 187-190), centred at 52N 10E with false easting 4321000 m
and false northing 3210000 m. WGS84 and ETRS89 are treated as one datum. The
constants are computed once on the driver; each row evaluates only built-in
math functions, so the projection stays in whole-stage generated code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# EPSG:3035 parameters: GRS80 semi-major axis and inverse flattening, origin and offsets.
SEMI_MAJOR = 6378137.0
INVERSE_FLATTENING = 298.257222101
ORIGIN_LAT_DEG = 52.0
ORIGIN_LON_DEG = 10.0
FALSE_EASTING = 4321000.0
FALSE_NORTHING = 3210000.0

_F = 1.0 / INVERSE_FLATTENING
_E2 = _F * (2.0 - _F)
_E = math.sqrt(_E2)


def _q(phi: float) -> float:
    s = math.sin(phi)
    return (1.0 - _E2) * (s / (1.0 - _E2 * s * s) + math.atanh(_E * s) / _E)


_QP = _q(math.pi / 2.0)
_PHI0 = math.radians(ORIGIN_LAT_DEG)
_BETA0 = math.asin(_q(_PHI0) / _QP)
_RQ = SEMI_MAJOR * math.sqrt(_QP / 2.0)
_D = SEMI_MAJOR * math.cos(_PHI0) / (math.sqrt(1.0 - _E2 * math.sin(_PHI0) ** 2) * _RQ * math.cos(_BETA0))
_SIN_B0 = math.sin(_BETA0)
_COS_B0 = math.cos(_BETA0)


def project_point(lat_deg: float, lon_deg: float) -> tuple[float, float] | None:
    """Reference implementation for one point, in plain Python; used by tests and small checks."""
    if lat_deg is None or lon_deg is None or math.isnan(lat_deg) or math.isnan(lon_deg):
        return None
    if not (-90.0 <= lat_deg <= 90.0 and -180.0 <= lon_deg <= 180.0):
        return None
    phi = math.radians(lat_deg)
    dl = math.radians(lon_deg - ORIGIN_LON_DEG)
    beta = math.asin(max(-1.0, min(1.0, _q(phi) / _QP)))
    den = 1.0 + _SIN_B0 * math.sin(beta) + _COS_B0 * math.cos(beta) * math.cos(dl)
    if den <= 0.0:
        return None
    b = _RQ * math.sqrt(2.0 / den)
    x = FALSE_EASTING + b * _D * math.cos(beta) * math.sin(dl)
    y = FALSE_NORTHING + (b / _D) * (_COS_B0 * math.sin(beta) - _SIN_B0 * math.cos(beta) * math.cos(dl))
    return x, y


def valid_position(lat: Column, lon: Column) -> Column:
    """True for a finite position within latitude -90..90 and longitude -180..180.

    NaN sorts above every number in Spark, so both bounds are tested explicitly.
    """
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & (lat >= -90.0)
        & (lat <= 90.0)
        & (lon >= -180.0)
        & (lon <= 180.0)
    )


def make_point(lon: Column, lat: Column, srid: int = 4326) -> Column:
    """A point struct ``x, y, srid``; longitude is ``x``, as in WGS84 axis order for maps."""
    return F.struct(lon.cast("double").alias("x"), lat.cast("double").alias("y"), F.lit(srid).alias("srid"))


def to_3035(point: Column) -> Column:
    """A WGS84 point struct projected to EPSG:3035; null when the position is invalid."""
    x, y = laea_3035(point["y"], point["x"])
    return F.when(x.isNotNull(), F.struct(x.alias("x"), y.alias("y"), F.lit(3035).alias("srid")))


def laea_3035(lat: Column, lon: Column) -> tuple[Column, Column]:
    """Easting and northing columns for latitude and longitude in degrees; null when invalid."""
    phi = F.radians(lat)
    dl = F.radians(lon - F.lit(ORIGIN_LON_DEG))
    s = F.sin(phi)
    q = F.lit(1.0 - _E2) * (s / (F.lit(1.0) - F.lit(_E2) * s * s) + F.atanh(F.lit(_E) * s) / F.lit(_E))
    ratio = F.least(F.greatest(q / F.lit(_QP), F.lit(-1.0)), F.lit(1.0))
    beta = F.asin(ratio)
    den = F.lit(1.0) + F.lit(_SIN_B0) * F.sin(beta) + F.lit(_COS_B0) * F.cos(beta) * F.cos(dl)
    ok = valid_position(lat, lon) & (den > F.lit(0.0))
    b = F.lit(_RQ) * F.sqrt(F.lit(2.0) / den)
    x = F.lit(FALSE_EASTING) + b * F.lit(_D) * F.cos(beta) * F.sin(dl)
    y = F.lit(FALSE_NORTHING) + (b / F.lit(_D)) * (
        F.lit(_COS_B0) * F.sin(beta) - F.lit(_SIN_B0) * F.cos(beta) * F.cos(dl)
    )
    return F.when(ok, x), F.when(ok, y)


# Series coefficients of the authalic-to-geodetic latitude conversion (Snyder eq. 3-18).
_E4 = _E2 * _E2
_E6 = _E4 * _E2
_A2 = _E2 / 3.0 + 31.0 * _E4 / 180.0 + 517.0 * _E6 / 5040.0
_A4 = 23.0 * _E4 / 360.0 + 251.0 * _E6 / 3780.0
_A6 = 761.0 * _E6 / 45360.0


def laea_3035_inverse(x: Column, y: Column) -> tuple[Column, Column]:
    """Latitude and longitude columns in degrees for EPSG:3035 easting and northing."""
    dx = x - F.lit(FALSE_EASTING)
    dy = y - F.lit(FALSE_NORTHING)
    rho = F.sqrt((dx / F.lit(_D)) ** 2 + (F.lit(_D) * dy) ** 2)
    c = F.lit(2.0) * F.asin(F.least(rho / F.lit(2.0 * _RQ), F.lit(1.0)))
    s = F.cos(c) * F.lit(_SIN_B0) + F.lit(_D) * dy * F.sin(c) * F.lit(_COS_B0) / rho
    beta = F.asin(F.least(F.greatest(s, F.lit(-1.0)), F.lit(1.0)))
    lam = F.atan2(
        dx * F.sin(c),
        F.lit(_D) * rho * F.lit(_COS_B0) * F.cos(c) - F.lit(_D * _D) * dy * F.lit(_SIN_B0) * F.sin(c),
    )
    phi = beta + F.lit(_A2) * F.sin(2 * beta) + F.lit(_A4) * F.sin(4 * beta) + F.lit(_A6) * F.sin(6 * beta)
    at_origin = rho == F.lit(0.0)
    lat = F.when(at_origin, F.lit(ORIGIN_LAT_DEG)).otherwise(F.degrees(phi))
    lon = F.when(at_origin, F.lit(ORIGIN_LON_DEG)).otherwise(F.lit(ORIGIN_LON_DEG) + F.degrees(lam))
    return lat, lon
