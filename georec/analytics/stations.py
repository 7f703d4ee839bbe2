"""Analytics for bike station demand and nearby places.

Daily means only include days on which the group had a trip, so they are never below 1. With
``day="dayofmonth"``, the same day number in different months counts as one day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from georec.analytics.places import to_valid_points
from georec.analytics.trips import (
    ROUTE_COLUMNS,
    is_between_stations,
    leg_count_aggs,
    legs,
)
from georec.functions.times import (
    DAYPARTS,
    SUNDAY,
    WEDNESDAY,
    calendar_date,
    day_key,
    daypart,
)
from georec.operators.graphs import pagerank
from georec.operators.sequences import running_balance_range
from georec.operators.spatial.nearest import nearest_neighbours
from georec.operators.spatial.radius import sum_within_radius
from georec.plans.joins import lookup_join
from georec.plans.lineage import materialize

COORD_COLUMNS = ["lat", "lon"]


def station_legs(trips: DataFrame, side: str | None = None) -> DataFrame:
    """Return the trip legs with a non-null station id and time."""
    return legs(trips, side).filter(
        F.col("station_id").isNotNull() & F.col("time").isNotNull()
    )


def station_trip_counts(trips: DataFrame, side: str | None = None) -> DataFrame:
    """Count ``trips`` per ``side``, station and coordinates, including groups with null keys."""
    return (
        legs(trips, side)
        .groupBy("side", "station_id", *COORD_COLUMNS)
        .agg(F.count("*").alias("trips"))
    )


def station_day_counts(trips: DataFrame) -> DataFrame:
    """Count ``departures`` and ``arrivals`` per ``station_id`` and ``trip_date``."""
    by_station_day = station_legs(trips).groupBy(
        "station_id", calendar_date("time").alias("trip_date")
    )
    return by_station_day.agg(*leg_count_aggs("departures", "arrivals"))


def station_daily_means(trips: DataFrame, day: str = "date") -> DataFrame:
    """Return daily ``mean_starts`` and ``mean_ends`` for each station that has both."""
    return _mean_daily_starts_and_ends(station_legs(trips), ["station_id"], day)


def station_weekday_profile(
    trips: DataFrame, weekdays: Sequence[int] = (WEDNESDAY, SUNDAY), day: str = "date"
) -> DataFrame:
    """Return ``mean_starts`` and ``mean_ends`` per ``weekday`` (Sunday is 1), station and daypart.

    Arrivals take their weekday from the trip's start time, but their date and daypart from the
    arrival time.
    """
    weekday_df = trips.withColumn("weekday", F.dayofweek("start_time"))
    weekday_df = station_legs(weekday_df.filter(F.col("weekday").isin(*weekdays)))
    group_cols = ["weekday", "station_id", "daypart"]
    return _mean_daily_starts_and_ends(
        weekday_df.withColumn("daypart", daypart("time")), group_cols, day
    )


def station_daypart_means(
    trips: DataFrame, side: str | None = None, day: str = "date"
) -> DataFrame:
    """Return ``mean_trips`` per side, station and daypart, repeated for each station position.

    Legs with a null station id are grouped together and have null coordinates.
    """
    station_keys = ["side", "station_id"]
    all_legs = legs(trips, side)
    means = (
        all_legs.filter(F.col("time").isNotNull())
        .groupBy(*station_keys, daypart("time").alias("daypart"))
        .agg(
            (F.count("*") / F.count_distinct(day_key("time", day))).alias("mean_trips")
        )
    )
    positions = (
        all_legs.filter(F.col("station_id").isNotNull())
        .select(*station_keys, *COORD_COLUMNS)
        .distinct()
    )
    station_means = lookup_join(positions, means, station_keys)
    null_station_means = means.filter(F.col("station_id").isNull())
    return station_means.unionByName(
        null_station_means, allowMissingColumns=True
    ).select(*station_keys, "daypart", *COORD_COLUMNS, "mean_trips")


def heatmap_frames(daypart_means: DataFrame) -> DataFrame:
    """Convert departure means with coordinates to weighted points, one ``frame`` per daypart."""
    frame_index = (F.array_position(F.lit(list(DAYPARTS)), F.col("daypart")) - 1).cast(
        "int"
    )
    departures = daypart_means.filter(F.col("side") == "start").dropna(
        subset=COORD_COLUMNS
    )
    return departures.select(
        frame_index.alias("frame"),
        "daypart",
        "station_id",
        *COORD_COLUMNS,
        F.col("mean_trips").alias("weight"),
    )


def heatmap_center(frames: DataFrame) -> DataFrame:
    """Return the unweighted centroid as a single row of ``center_lat`` and ``center_lon``."""
    return frames.agg(
        F.avg("lat").alias("center_lat"), F.avg("lon").alias("center_lon")
    )


def centred_heatmap(daypart_means: DataFrame) -> DataFrame:
    """Return ``heatmap_frames`` with the ``heatmap_center`` columns added to every row."""
    frames = materialize(heatmap_frames(daypart_means))
    center = heatmap_center(frames).select(F.struct("*")).scalar()
    return frames.withColumn("center", center).select(*frames.columns, "center.*")


def station_directory(trips: DataFrame) -> DataFrame:
    """Return each station's latest name and position, first/last seen times and position count."""
    positions = (
        station_legs(trips)
        .dropna(subset=COORD_COLUMNS)
        .groupBy("station_id", *COORD_COLUMNS, "station_name")
        .agg(F.min("time").alias("first_seen"), F.max("time").alias("last_seen"))
    )
    stations = positions.groupBy("station_id").agg(
        F.max(F.struct("last_seen", *COORD_COLUMNS, "station_name")).alias("latest"),
        F.min("first_seen").alias("first_seen"),
        F.count_distinct(*COORD_COLUMNS).alias("positions"),
    )
    latest_cols = [f"latest.{name}" for name in ("station_name", *COORD_COLUMNS)]
    return stations.select(
        "station_id", *latest_cols, "first_seen", "latest.last_seen", "positions"
    )


def station_daily_imbalance(trips: DataFrame) -> DataFrame:
    """Compute the bikes and free docks each station needs at midnight to serve that day's trips."""
    group_cols = ["station_id", "trip_date"]
    inventory_changes = station_legs(trips).withColumns(
        {
            "trip_date": calendar_date("time"),
            "gains": (F.col("side") == "end").cast("int"),
            "losses": (F.col("side") == "start").cast("int"),
        }
    )
    return running_balance_range(
        inventory_changes, group_cols, "time", F.hour("time")
    ).select(
        *group_cols,
        F.col("losses").alias("departures"),
        F.col("gains").alias("arrivals"),
        (-F.col("lowest")).alias("bikes_needed"),
        F.col("highest").alias("docks_needed"),
    )


def station_pagerank(
    trips: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each station's PageRank ``score`` in the graph of trips between distinct stations."""
    inter_station_trips = trips.filter(is_between_stations())
    edges = inter_station_trips.select(*ROUTE_COLUMNS, F.lit(1)).toDF(
        "source", "target", "weight"
    )
    return pagerank(edges, iterations, damping).withColumnRenamed("node", "station_id")


def station_nearest_places(
    trips: DataFrame, places: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` nearest places for each station position."""
    stations = materialize(_station_points(trips).drop("traffic"))
    nearest = nearest_neighbours(
        stations, to_valid_points(places), k
    ).withColumnRenamed("id", "place_id")
    nearest_with_names = lookup_join(
        nearest, places.select("place_id", "place_name"), "place_id"
    )
    return lookup_join(stations, nearest_with_names, COORD_COLUMNS).select(
        "station_id", *COORD_COLUMNS, "rank", "place_id", "place_name", "distance_km"
    )


def station_catchments(
    trips: DataFrame, places: DataFrame, radius_km: float = 0.5
) -> DataFrame:
    """Return each station position's ``traffic`` and the ``places`` and ``seats`` in the radius."""
    stations = materialize(_station_points(trips))
    place_points = to_valid_points(places, "seats_count").withColumns(
        {"places": F.lit(1), "seats": F.zeroifnull("seats_count")}
    )
    nearby_totals = sum_within_radius(
        stations, place_points, radius_km, ["places", "seats"]
    )
    return lookup_join(stations, nearby_totals, COORD_COLUMNS, "left").fillna(
        0, ["places", "seats"]
    )


def _station_points(trips: DataFrame) -> DataFrame:
    group_cols = ["station_id", *COORD_COLUMNS]
    return (
        legs(trips)
        .dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("traffic"))
    )


def _mean_daily_starts_and_ends(
    legs_df: DataFrame, group_cols: list[str], day: str
) -> DataFrame:
    sides = ("starts", "ends")
    mean_aggs = [F.avg(F.nullifzero(side)).alias(f"mean_{side}") for side in sides]
    daily_counts = legs_df.groupBy(*group_cols, day_key("time", day)).agg(
        *leg_count_aggs(*sides)
    )
    return daily_counts.groupBy(*group_cols).agg(*mean_aggs).dropna()
