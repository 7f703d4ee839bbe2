"""DuckDB SQL fragments shared by the ``*_sql`` modules."""


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Build SQL for the haversine distance in km between two points given as SQL expressions."""
    haversine = f"""(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2}))
        * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"""
    return f"(2 * 6371 * atan2(sqrt({haversine}), sqrt(abs(1 - {haversine}))))"


def daypart_sql(timestamp_expr: str) -> str:
    """Build SQL that maps a timestamp expression to its daypart name."""
    return f"(['night', 'morning', 'day', 'evening'])[hour({timestamp_expr}) // 6 + 1]"


TRIP_METRES = (
    f"1000 * {great_circle_km('start_lat', 'start_lon', 'end_lat', 'end_lon')}"
)
RATING_TIME = "make_timestamp(rated_at * 1000000)"

LEGS = f"""
legs AS (
    SELECT *, moment::DATE AS leg_date, {daypart_sql("moment")} AS daypart
    FROM (
        SELECT 'start' AS side, start_station_id AS station_id, start_station_name AS station_name,
               start_time AS moment, start_lat AS lat, start_lon AS lon, start_time
        FROM trips
        UNION ALL
        SELECT 'end', end_station_id, end_station_name, stop_time, end_lat, end_lon, start_time
        FROM trips))"""

MOVIE_GENRES = """
movie_genres AS (
    SELECT DISTINCT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM movies)"""

PRODUCT_TITLES = """
product_titles AS (SELECT asin, min(nullif(title, '')) AS title FROM product_meta GROUP BY asin)"""


def point_zones(points_table: str) -> str:
    """Build CTEs ending in ``point_zones``, a brute-force point-in-polygon join on ``lat, lon``."""
    return f"""
polygons AS (
    SELECT feature_pos, zone_name, unnest(shape) AS rings, generate_subscripts(shape, 1) AS polygon
    FROM (
        SELECT *, CAST(CAST(CASE WHEN (geometry_json ->> 'type') = 'Polygon'
                                 THEN '[' || (geometry_json ->> 'coordinates') || ']'
                                 ELSE geometry_json ->> 'coordinates' END
                            AS JSON) AS DOUBLE[][][][]) AS shape
        FROM zone_features)),
edges AS (
    SELECT feature_pos, zone_name, polygon, ring_no, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (
        SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
        FROM (SELECT * EXCLUDE (rings), unnest(rings) AS ring,
                     generate_subscripts(rings, 1) AS ring_no
              FROM polygons))),
ring_tests AS (
    SELECT lat, lon, feature_pos, zone_name, polygon, ring_no,
           count(*) FILTER ((y1 > lat) <> (y2 > lat)
                            AND lon - x1 < (x2 - x1) * (lat - y1) / (y2 - y1)) % 2 = 1 AS inside,
           bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1)
                   AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_ring
    FROM (SELECT DISTINCT lat, lon FROM {points_table})
    JOIN edges ON lat BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY ALL),
point_zones AS (
    SELECT lat, lon, min(feature_pos) AS feature_pos, arg_min(zone_name, feature_pos) AS zone_name
    FROM (
        SELECT lat, lon, feature_pos, zone_name, polygon
        FROM ring_tests
        GROUP BY ALL
        HAVING bool_or(ring_no = 1 AND inside) AND NOT bool_or(on_ring OR (ring_no > 1 AND inside)))
    GROUP BY ALL)"""
