"""Great-circle distance as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used for haversine distances.
EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in km; the inner term is clamped to 1 against float error."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.lit(1.0), a)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(a))


def fixed2(c) -> Column:
    """A number as text with exactly two decimals, half up; empty for null."""
    col = F.col(c) if isinstance(c, str) else c
    text = F.round(col.cast("decimal(38,10)"), 2).cast("decimal(38,2)").cast("string")
    return F.coalesce(text, F.lit(""))
