"""Zone queries in DuckDB SQL, using a brute-force point-in-polygon test against every ring."""

from georec.queries.shared_sql import LEGS, TRIP_METRES, daypart_sql, point_zones

_PLACE_POINTS = "spots AS (SELECT *, latitude AS lat, longitude AS lon FROM places)"

ZONED_LEGS = f"""{LEGS}, {point_zones("legs")},
zoned AS (SELECT * FROM legs LEFT JOIN point_zones USING (lat, lon))"""

ZONE_TRAFFIC = f"""
WITH {ZONED_LEGS}
SELECT zone_name, count(*) FILTER (side = 'start') AS starts,
       count(*) FILTER (side = 'end') AS ends, count(*) AS total
FROM zoned
GROUP BY ALL"""

ZONE_TRAFFIC_REPORT = ZONE_TRAFFIC

ZONE_TRIP_COUNTS = f"""
WITH {ZONED_LEGS} SELECT side, zone_name, count(*) AS trips FROM zoned GROUP BY ALL"""

ASSIGN_PLACE_ZONES = f"""
WITH {_PLACE_POINTS}, {point_zones("spots")}
SELECT place_id, feature_pos, zone_name FROM spots LEFT JOIN point_zones USING (lat, lon)"""

ZONE_PLACES_AND_TRAFFIC = f"""
WITH {_PLACE_POINTS}, {LEGS},
everything AS (SELECT lat, lon, place_id, seats_count FROM spots UNION ALL BY NAME FROM legs),
{point_zones("everything")}
SELECT zone_name, count(place_id) AS places, coalesce(sum(seats_count), 0)::BIGINT AS seats,
       count(side) AS traffic, count(side) / nullif(count(place_id), 0) AS traffic_per_place
FROM (SELECT DISTINCT zone_name FROM zone_features)
LEFT JOIN (FROM everything JOIN point_zones USING (lat, lon)) USING (zone_name)
GROUP BY ALL"""

ZONE_CHOROPLETH_TABLE = f"""
SELECT feature_pos, zone_name, total, geometry_json
FROM zone_features JOIN ({ZONE_TRAFFIC}) USING (zone_name)"""

ZONE_FLOW_MATRIX = f"""
WITH {ZONED_LEGS}
SELECT a.zone_name AS start_zone, b.zone_name AS end_zone, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY a.zone_name) AS share_of_origin,
       avg({TRIP_METRES}) FILTER (start_station_id <> end_station_id) AS mean_distance_m
FROM trips
LEFT JOIN point_zones a ON a.lat = start_lat AND a.lon = start_lon
LEFT JOIN point_zones b ON b.lat = end_lat AND b.lon = end_lon
GROUP BY a.zone_name, b.zone_name"""

ZONE_DAYPART_MEANS = f"""
WITH {ZONED_LEGS}
SELECT side, zone_name, isodow(moment) >= 6 AS is_weekend, daypart,
       count(DISTINCT leg_date) AS active_days, count(*) / count(DISTINCT leg_date) AS mean_trips
FROM zoned
WHERE moment IS NOT NULL
GROUP BY ALL"""

BUSIEST_STATIONS_PER_ZONE = f"""
WITH {ZONED_LEGS}
SELECT zone_name,
       row_number() OVER (PARTITION BY zone_name ORDER BY count(*) DESC, station_id)::INT AS rank,
       station_id, count(*) AS traffic,
       count(*) / sum(count(*)) OVER (PARTITION BY zone_name) AS share_of_zone
FROM zoned
WHERE zone_name IS NOT NULL AND station_id IS NOT NULL
GROUP BY zone_name, station_id
QUALIFY rank <= 10"""

CURATE_TRIP_TABLE = f"""
WITH {LEGS}, {point_zones("legs")}
SELECT t.*, a.zone_name AS start_zone, b.zone_name AS end_zone,
       if(start_station_id <> end_station_id, {TRIP_METRES}, NULL) AS distance_m,
       start_time::DATE AS trip_date, {daypart_sql("start_time")} AS daypart
FROM (SELECT *, count(*) AS copies FROM trips WHERE stop_time >= start_time GROUP BY ALL) t
LEFT JOIN point_zones a ON a.lat = start_lat AND a.lon = start_lon
LEFT JOIN point_zones b ON b.lat = end_lat AND b.lon = end_lon"""
