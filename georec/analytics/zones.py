"""Trip and place aggregations by polygon zone.

A point is assigned to the first feature that strictly contains it. Features with the same name form
one zone, and points outside every zone get a null zone. Trips are pre-aggregated by distinct point
before the spatial lookup, so its cost scales with the number of stations rather than trips.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georec.analytics.stations import COORD_COLUMNS
from georec.analytics.trips import (
    SIDES,
    is_between_stations,
    leg_count_aggs,
    distance_m,
    legs,
)
from georec.functions.times import calendar_date, daypart, hour_start, is_weekend
from georec.operators.ranking import top_k_per_group
from georec.operators.spatial.polygons import ZoneIndex, assign_zones
from georec.plans.joins import lookup_join
from georec.plans.lineage import materialize
from georec.sources.geojson import with_polygons


def zone_geometries(zones: DataFrame) -> DataFrame:
    """Return each feature's ``geometry``, bounding box, and polygon, hole and vertex counts."""
    rings = F.flatten("geometry")
    vertices = F.flatten(rings)
    lons = F.transform(vertices, lambda v: v[0])
    lats = F.transform(vertices, lambda v: v[1])
    return with_polygons(zones).select(
        "feature_pos",
        "zone_name",
        F.size("geometry").alias("polygons"),
        (F.size(rings) - F.size("geometry")).alias("holes"),
        F.size(vertices).alias("vertices"),
        F.array_min(lons).alias("min_lon"),
        F.array_max(lons).alias("max_lon"),
        F.array_min(lats).alias("min_lat"),
        F.array_max(lats).alias("max_lat"),
        "geometry",
    )


def place_zones(places: DataFrame, zones: DataFrame) -> DataFrame:
    """Map each ``place_id`` to the ``feature_pos`` and ``zone_name`` of its zone."""
    points = places.select("place_id", "latitude", "longitude")
    return assign_zones(points, zones, "latitude", "longitude").drop(
        "latitude", "longitude"
    )


def with_trip_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``start_zone`` and ``end_zone`` columns to each trip."""
    point_zones = materialize(
        assign_zones(legs(trips).select(*COORD_COLUMNS).distinct(), zones)
    )
    for side in SIDES:
        join_keys = [f"{side}_lat", f"{side}_lon"]
        zone_lookup = point_zones.select(*COORD_COLUMNS, "zone_name").toDF(
            *join_keys, f"{side}_zone"
        )
        trips = lookup_join(trips, zone_lookup, join_keys, "left")
    return trips


def zone_trip_counts(
    trips: DataFrame, zones: DataFrame, side: str | None = None
) -> DataFrame:
    """Count ``trips`` per ``side`` and zone, sorted by count descending."""
    point_counts = (
        legs(trips, side)
        .groupBy("side", *COORD_COLUMNS)
        .agg(F.count("*").alias("trips"))
    )
    grouped = assign_zones(point_counts, zones).groupBy("side", "zone_name")
    return grouped.agg(F.sum("trips").alias("trips")).orderBy(
        F.desc("trips"), "side", "zone_name"
    )


def zone_traffic(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count ``starts``, ``ends`` and their ``total`` per zone, sorted by total descending."""
    point_counts = (
        legs(trips).groupBy(*COORD_COLUMNS).agg(*leg_count_aggs("starts", "ends"))
    )
    return (
        assign_zones(point_counts, zones)
        .groupBy("zone_name")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
        .withColumn("total", F.col("starts") + F.col("ends"))
        .orderBy(F.desc("total"), "zone_name")
    )


def choropleth_table(traffic: DataFrame, zones: DataFrame) -> DataFrame:
    """Join each feature's geometry to its zone-level ``total``, dropping zones with no traffic."""
    joined = lookup_join(zones, traffic.dropna(subset="zone_name"), "zone_name")
    return joined.select("feature_pos", "zone_name", "total", "geometry_json")


def zone_supply_and_traffic(
    places: DataFrame, trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute ``places``, ``seats``, ``traffic`` and ``traffic_per_place`` per zone.

    Zones with no places or trips are included.
    """
    supply = places.groupBy(
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    ).agg(F.count("*").alias("places"), F.sum("seats_count").alias("seats"))
    demand = legs(trips).groupBy(*COORD_COLUMNS).agg(F.count("*").alias("traffic"))
    sum_aggs = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("places", "seats", "traffic")
    ]
    return (
        assign_zones(supply.unionByName(demand, allowMissingColumns=True), zones)
        .unionByName(zones.select("zone_name"), allowMissingColumns=True)
        .filter(F.col("zone_name").isNotNull())
        .groupBy("zone_name")
        .agg(*sum_aggs)
        .withColumn("traffic_per_place", F.try_divide("traffic", "places"))
    )


def zone_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute ``trips``, ``share_of_origin`` and ``mean_distance_m`` per origin-destination pair.

    The mean only includes trips between different stations.
    """
    index = ZoneIndex.build(zones)
    routes = trips.groupBy("start_lat", "start_lon", "end_lat", "end_lon").agg(
        F.count("*").alias("trips"),
        F.count_if(is_between_stations()).alias("between_stations"),
    )
    for side in ("start", "end"):
        routes = index.assign(routes, f"{side}_lat", f"{side}_lon").drop("feature_pos")
        routes = routes.withColumnRenamed("zone_name", f"{side}_zone")
    weight = F.when(F.col("metres").isNotNull(), F.col("between_stations"))
    mean_distance = F.try_divide(F.sum(F.col("metres") * weight), F.sum(weight))
    flows = materialize(
        routes.withColumn("metres", distance_m())
        .groupBy("start_zone", "end_zone")
        .agg(F.sum("trips").alias("trips"), mean_distance.alias("mean_distance_m"))
    )
    shares = _with_share_of_total(
        flows, flows, "start_zone", "trips", "share_of_origin"
    )
    return shares.select(
        "start_zone", "end_zone", "trips", "share_of_origin", "mean_distance_m"
    )


def zone_daypart_means(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute ``active_days`` and ``mean_trips`` per side, zone, weekend flag and daypart.

    The mean is taken over active days only.
    """
    period_cols = {"date": calendar_date("time"), "daypart": daypart("time")}
    return (
        _traffic_per_period(trips, ZoneIndex.build(zones), period_cols)
        .withColumnsRenamed({"starts": "start", "ends": "end"})
        .unpivot(["zone_name", *period_cols], list(SIDES), "side", "legs")
        .filter(F.col("legs") > 0)
        .groupBy("side", "zone_name", is_weekend("date").alias("is_weekend"), "daypart")
        .agg(F.count("*").alias("active_days"), F.avg("legs").alias("mean_trips"))
    )


def zone_hourly_traffic(trips: DataFrame, index: ZoneIndex) -> DataFrame:
    """Count ``starts`` and ``ends`` per zone and ``hour_start``."""
    return _traffic_per_period(trips, index, {"hour_start": hour_start("time")})


def busiest_stations(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` stations by ``traffic`` in each zone, with their ``share_of_zone``."""
    station_legs = legs(trips).filter(F.col("station_id").isNotNull())
    point_counts = station_legs.groupBy("station_id", *COORD_COLUMNS).agg(
        F.count("*").alias("traffic")
    )
    station_traffic = materialize(
        assign_zones(point_counts, zones)
        .filter(F.col("zone_name").isNotNull())
        .groupBy("zone_name", "station_id")
        .agg(F.sum("traffic").alias("traffic"))
    )
    ranked = top_k_per_group(
        station_traffic, ["zone_name"], [F.desc("traffic"), "station_id"], k
    )
    shares = _with_share_of_total(
        ranked, station_traffic, "zone_name", "traffic", "share_of_zone"
    )
    return shares.select("zone_name", "rank", "station_id", "traffic", "share_of_zone")


def _traffic_per_period(
    trips: DataFrame, index: ZoneIndex, period_cols: dict[str, Column]
) -> DataFrame:
    period_legs = legs(trips).filter(F.col("time").isNotNull()).withColumns(period_cols)
    counts = period_legs.groupBy(*COORD_COLUMNS, *period_cols).agg(
        *leg_count_aggs("starts", "ends")
    )
    point_zones = index.assign(period_legs.select(*COORD_COLUMNS).distinct())
    return (
        lookup_join(counts, point_zones, COORD_COLUMNS)
        .groupBy("zone_name", *period_cols)
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    )


def _with_share_of_total(
    df: DataFrame, full_df: DataFrame, key: str, value_col: str, alias: str
) -> DataFrame:
    totals = full_df.groupBy(key).agg(F.sum(value_col).alias("_total"))
    return lookup_join(df, totals, key).withColumn(
        alias, F.col(value_col) / F.col("_total")
    )
