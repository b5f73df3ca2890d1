"""Geographic expressions: boxes, rounded haversine distance and the standard geohash.

All are native column expressions, so they run inside whole-stage code
generation.  The geohash bit work is unrolled per bit and per character,
because array lambdas are interpreted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_TO_MILES = 0.62137
MILES_PER_METRE = 0.00062137119

# Geohash alphabet: 0-9 and a-z without a, i, l, o; five bits per character.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_box(lat, lon, south, north, west, east) -> Column:
    """True when the point lies in the box, all four edges inclusive.

    When ``east < west`` the box crosses the 180th meridian and longitude
    passes when it is at least ``west`` or at most ``east``.  A null
    coordinate gives null, which a filter treats as false.
    """
    lat, lon = _col(lat), _col(lon)
    south, north, west, east = (_col(c) if not isinstance(c, (int, float)) else F.lit(float(c))
                                for c in (south, north, west, east))
    lon_ok = F.when(west <= east, lon.between(west, east)).otherwise((lon >= west) | (lon <= east))
    return lat.between(south, north) & lon_ok


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km; angles in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def rounded_miles(km: Column) -> Column:
    """Kilometres rounded half-even to two decimals, then converted with 0.62137 miles per km."""
    return F.rint(km * 100) / 100 * F.lit(KM_TO_MILES)


def haversine_miles(lat1, lon1, lat2, lon2) -> Column:
    """The project's distance in miles: rounded haversine km times 0.62137."""
    return rounded_miles(haversine_km(lat1, lon1, lat2, lon2))


def geohash_bit_counts(precision: int) -> tuple[int, int]:
    """Longitude and latitude bit counts of a geohash of ``precision`` characters."""
    total = 5 * precision
    return (total + 1) // 2, total // 2


def _cell_index(value: Column, low: float, span: float, bits: int) -> Column:
    # A point on a cell boundary goes to the lower cell.
    scaled = F.ceil((value - F.lit(low)) / F.lit(span) * F.lit(float(2 ** bits))) - 1
    return F.greatest(scaled, F.lit(0)).cast("long")


def geohash_bits(lat, lon, precision: int = 8) -> list[Column]:
    """The ``5 * precision`` geohash bits of a point, high bit first, longitude first."""
    lon_bits, lat_bits = geohash_bit_counts(precision)
    x = _cell_index(_col(lon), -180.0, 360.0, lon_bits)
    y = _cell_index(_col(lat), -90.0, 180.0, lat_bits)
    out = []
    for i in range(5 * precision):
        if i % 2 == 0:
            src, shift = x, lon_bits - 1 - i // 2
        else:
            src, shift = y, lat_bits - 1 - i // 2
        out.append(F.shiftright(src, shift).bitwiseAND(F.lit(1).cast("long")).cast("int"))
    return out


def geohash_text(bits: list[Column]) -> Column:
    """Geohash characters of a list of bit columns, five bits per character."""
    alphabet = F.lit(GEOHASH_ALPHABET)
    chars = []
    for j in range(len(bits) // 5):
        idx = sum((bits[5 * j + k] * F.lit(1 << (4 - k)) for k in range(5)), F.lit(0))
        chars.append(F.substr(alphabet, idx + 1, F.lit(1)))
    return F.concat(*chars)


def geohash_decode_bits(bits: Column, precision: int = 8) -> tuple[Column, Column]:
    """Cell-centre (lat, lon) of a geohash bit array: even positions longitude, odd latitude."""
    lon_bits, lat_bits = geohash_bit_counts(precision)
    x = sum((F.element_at(bits, 2 * k + 1).cast("long") * F.lit(1 << (lon_bits - 1 - k))
             for k in range(lon_bits)), F.lit(0).cast("long"))
    y = sum((F.element_at(bits, 2 * k + 2).cast("long") * F.lit(1 << (lat_bits - 1 - k))
             for k in range(lat_bits)), F.lit(0).cast("long"))
    lon = (x + 0.5) * F.lit(360.0 / 2 ** lon_bits) - 180.0
    lat = (y + 0.5) * F.lit(180.0 / 2 ** lat_bits) - 90.0
    return lat, lon


def cell_size_miles(metres: float = 300.0) -> float:
    """Grid cell edge in miles."""
    return metres * MILES_PER_METRE

