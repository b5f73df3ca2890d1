"""Geohash text and bits for every row, and decoding bits back to cell centres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajlens.functions.geo import geohash_bits, geohash_decode_bits, geohash_text

DEFAULT_PRECISION = 8


def geohash_encode(df: DataFrame, precision: int = DEFAULT_PRECISION, lat: str = "lat",
                   lon: str = "lon") -> DataFrame:
    """Add ``geohash`` (``precision`` characters) and ``bits`` (``5 * precision`` ints)."""
    bits = geohash_bits(F.col(lat), F.col(lon), precision)
    return df.withColumn("geohash", geohash_text(bits)).withColumn("bits", F.array(*bits))


def geohash_decode(df: DataFrame, precision: int = DEFAULT_PRECISION, bits: str = "bits") -> DataFrame:
    """Add ``lat``, ``lon``: the centre of the cell the bits name."""
    lat, lon = geohash_decode_bits(F.col(bits), precision)
    return df.withColumn("lat", lat).withColumn("lon", lon)
