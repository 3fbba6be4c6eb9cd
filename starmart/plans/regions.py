"""Layoffs within a distance of every place."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.plans.star import decimal_coordinate
from starmart.session import materialize

EARTH_KM = 6371.0
#: A micrometre, for the rounding of distances.
ROUNDING_KM = 1e-9


def _distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    half_lat, half_lon = (F.radians(other_lat - lat) / 2, F.radians(other_lon - lon) / 2)
    h = F.sin(half_lat) ** 2 + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.sin(half_lon) ** 2
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def regional_hubs(bronze: DataFrame, radius_km: float = 100) -> DataFrame:
    """Events and headcount within ``radius_km`` of every coordinate pair that events have.

    Rows collapse to one per coordinate pair first. Pairs are then put in cubes of
    space as wide as the radius, so that all neighbours of a place lie in
    its cube or the 26 around it, across the 180th meridian and the poles too.
    """
    rows = bronze.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    places = rows.groupBy(decimal_coordinate("latitude").alias("latitude"), decimal_coordinate("longitude").alias("longitude")).agg(
        F.count("*").alias("events"), F.sum(F.coalesce("Laid_Off", F.lit(0))).alias("total_layoffs"))
    places = materialize(places, "places")
    # The straight line between two points at the radius; a little more for rounding. On a sphere of radius 1 none is longer than 2.
    width = 2 * math.sin(min(radius_km / EARTH_KM, math.pi) / 2) * (1 + 1e-9) + 1e-9
    lat, lon = F.radians(F.col("latitude").cast("double")), F.radians(F.col("longitude").cast("double"))
    cube = [F.floor(x / width) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    around = places.select("latitude", "longitude", *[c.alias(n) for c, n in zip(cube, "xyz", strict=True)])
    for side in "xyz":
        around = around.withColumn(side, F.explode(F.sequence(F.col(side) - 1, F.col(side) + 1)))
    held = places.select(F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "events", "total_layoffs",
                         *[c.alias(n) for c, n in zip(cube, "xyz", strict=True)])
    distance = _distance_km(*[F.col(c).cast("double") for c in ("latitude", "longitude", "_lat", "_lon")])
    # Each place is there 27 times, which size estimates from the stored places miss; so neither side may be sent to all workers.
    return around.join(held.hint("merge"), ["x", "y", "z"]).where(distance <= radius_km + ROUNDING_KM).groupBy("latitude", "longitude").agg(
        F.sum("events").alias("events"), F.sum("total_layoffs").cast("decimal(28,4)").alias("total_layoffs"))
