"""Column functions built entirely from native Spark expressions."""

from georec.functions.geo import haversine, is_valid_point
from georec.functions.times import DAYPARTS, daypart, daypart_index, utc_date

__all__ = [
    "DAYPARTS",
    "daypart",
    "daypart_index",
    "haversine",
    "is_valid_point",
    "utc_date",
]
