"""Events close to each other in space and time.

The map is cut into cells so small that all places in one are near each other.
So within a cell only dates count, however many events it holds. Only events
without an earlier one in their own cell look into the cells around it, and
these are at most one date's in any span of ``days``.

Places must have degrees of latitude and longitude. Cells don't connect across
the 180th meridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_METRES = 6_371_000


def great_circle(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Metres between two places on a sphere."""
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_METRES * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def _column_width(band: Column, height: float) -> Column:
    """Degrees of longitude that are as wide as a cell is high, where the band
    of latitudes is widest."""
    nearest = F.least(F.abs(band), F.abs(band + 1)) * height
    return height / F.greatest(F.cos(F.radians(F.least(nearest, F.lit(89.9)))), F.lit(1e-3))


def with_earlier_nearby(events: DataFrame, metres: float, days: int) -> DataFrame:
    """The distinct ``latitude``, ``longitude`` and ``day`` of events that have
    another one no farther than ``metres`` away, 1 to ``days`` days earlier."""
    height = math.degrees(metres / EARTH_METRES) / math.sqrt(2) * 0.999
    band = F.floor(F.col("latitude") / height)
    places = events.select("latitude", "longitude", "day").distinct().withColumns({
        "band": band, "column": F.floor(F.col("longitude") / _column_width(band, height)),
    })
    cell = ("band", "column")
    before = F.lag("day").over(Window.partitionBy(*cell).orderBy("day"))
    dates = places.select(*cell, "day").distinct().withColumn("near", F.coalesce(F.date_diff("day", before) <= days, F.lit(False)))
    judged = places.join(dates, [*cell, "day"])

    # What is left looks at two bands to each side, and there at all columns
    # within reach, in its own span of days and the one before.
    span = lambda day: F.floor(F.unix_date(day) / days)
    reach = math.degrees(metres / EARTH_METRES) * 1.001
    wide = reach / F.greatest(F.cos(F.radians(F.least(F.abs("latitude") + reach, F.lit(89.9)))), F.lit(1e-3))
    width = _column_width(F.col("band"), height)
    probes = judged.where(~F.col("near")).select(
        "latitude", "longitude", "day", F.explode(F.sequence(F.col("band") - 2, F.col("band") + 2)).alias("band")
    ).select(
        "latitude", "longitude", "day", "band",
        F.explode(F.sequence(F.floor((F.col("longitude") - wide) / width), F.floor((F.col("longitude") + wide) / width))).alias("column"),
    ).select("*", F.explode(F.array(span("day"), span("day") - 1)).alias("span"))
    others = places.select(
        *cell, span("day").alias("span"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.col("day").alias("earlier")
    )
    gap = F.date_diff("day", "earlier")
    close = great_circle(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")) <= metres
    found = probes.join(others, [*cell, "span"]).where(gap.between(1, days) & close)
    return judged.where("near").select("latitude", "longitude", "day").unionByName(
        found.select("latitude", "longitude", "day").distinct()
    )
