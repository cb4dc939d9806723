"""Nearest neighbours on the Earth's surface without comparing all pairs.

Places become points of the unit sphere in three dimensions, cut into cubes. Every
place within one cube edge of a point lies in the point's cube or one of the 26 around it,
so a join on cubes finds it, across the 180th meridian and the poles as well. Points
that find too few places look again in larger cubes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedledger.operators.relational import materialize

EARTH_RADIUS_KM = 6371.0
#: How much larger the cubes get from one search to the next.
WIDENING = 4.0


def distance_km(lat: str, long: str, other_lat: str, other_long: str) -> Column:
    """Great-circle distance between two places given in degrees."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = lambda x, y: F.pow(F.sin((x - y) / 2), 2)
    h = half(a, b) + F.cos(a) * F.cos(b) * half(F.radians(long), F.radians(other_long))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _on_sphere(places: DataFrame, key: str) -> DataFrame:
    lat, long = F.radians(F.col("lat").cast("double")), F.radians(F.col("long").cast("double"))
    xyz = [F.cos(lat) * F.cos(long), F.cos(lat) * F.sin(long), F.sin(lat)]
    columns = [F.col(key), F.col("lat").cast("double").alias(f"{key}_lat"), F.col("long").cast("double").alias(f"{key}_long")]
    return places.where("lat IS NOT NULL AND long IS NOT NULL").select(*columns, F.array(*xyz).alias(f"{key}_xyz"))


def nearest(points: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """The ``k`` ``places`` (target_pk, lat, long) nearest to each of ``points``
    (hospital_pk, lat, long) other than itself: (hospital_pk, rank, target_pk, distance_km).

    Equal distances go by ``target_pk``. Fewer only if there are fewer places. Rows
    without a coordinate take no part. The first cubes are sized so that ``k``
    places would lie in one if places were spread evenly."""
    rest, targets = materialize(_on_sphere(points, "hospital_pk")), materialize(_on_sphere(places, "target_pk"))
    edge = max(1e-5, (k / max(1, targets.count())) ** 0.5)
    found = []
    while True:
        everywhere = edge >= 2
        cube = lambda xyz: F.transform(xyz, lambda x: F.floor(x / F.lit(edge)))
        around = F.array(*[F.array(*[F.lit(d) for d in (x, y, z)]) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
        cubes = rest.withColumn("step", F.explode(around)).withColumn("cube", F.zip_with(cube("hospital_pk_xyz"), "step", lambda c, s: c + s))
        gaps = F.zip_with("hospital_pk_xyz", "target_pk_xyz", lambda x, y: (x - y) * (x - y))
        # A little less than the edge, so that rounding cannot hide a place.
        near = F.aggregate(gaps, F.lit(0.0), lambda a, b: a + b) <= (0.999 * edge) ** 2
        pairs = cubes.join(targets.withColumn("cube", cube("target_pk_xyz")), "cube").where(F.col("hospital_pk") != F.col("target_pk"))
        order = Window.partitionBy("hospital_pk").orderBy("distance_km", "target_pk")
        best = (
            (pairs if everywhere else pairs.where(near))
            .withColumn("distance_km", distance_km("hospital_pk_lat", "hospital_pk_long", "target_pk_lat", "target_pk_long"))
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("hospital_pk", "rank", "target_pk", "distance_km")
        )
        best = materialize(best)
        if everywhere:
            return reduce(DataFrame.unionByName, found, best)
        enough = best.where(F.col("rank") == k).select("hospital_pk")
        found.append(best.join(enough, "hospital_pk", "left_semi"))
        rest = materialize(rest.join(enough, "hospital_pk", "left_anti"))
        edge = 2.0 if rest.isEmpty() else edge * WIDENING
