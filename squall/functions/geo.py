"""Coordinate clean-up, coastal flag, tornado rating and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from squall.functions.labels import strip_blanks

# Accepted begin-point box in degrees (bounds included).
LAT_RANGE = (17.0, 72.0)
LON_RANGE = (-180.0, -60.0)


def nan_to_null(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


def begin_point_outside(lat: Column, lon: Column) -> Column:
    """True where a present latitude's point lies outside the accepted box.

    A null longitude beside a present latitude counts as outside.
    """
    inside = F.coalesce(lat.between(*LAT_RANGE) & lon.between(*LON_RANGE), F.lit(False))
    return lat.isNotNull() & ~inside


def path_length_deg(blat: Column, blon: Column, elat: Column, elon: Column) -> Column:
    """Planar begin-to-end distance in degrees; null if any part is null."""
    return F.sqrt((elat - blat) ** 2 + (elon - blon) ** 2)


def is_coastal(lat: Column, lon: Column) -> Column:
    """1 east of -82, south-east of (32, -98), or west of -117; unknown is 0."""
    flag = (lon > -82) | ((lat < 32) & (lon > -98)) | (lon < -117)
    return F.when(F.coalesce(flag, F.lit(False)), 1).otherwise(0).cast("int")


def ef_number(col: Column) -> Column:
    """0-5 for ``EF0``-``EF5`` or ``F0``-``F5`` (any case, padded); else null."""
    text = F.upper(strip_blanks(col))
    return F.when(text.rlike(r"^E?F[0-5]$"),
                  F.regexp_extract(text, r"([0-5])$", 1).cast("int"))


def haversine_angle(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle angle in radians between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.sin(dphi / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dlmb / 2) ** 2
    return 2 * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
