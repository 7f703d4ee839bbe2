"""DuckDB SQL for the place queries, using brute-force pairwise comparison."""

from georec.queries.shared_sql import LEGS, great_circle_km

_DISTANCE = great_circle_km("a.lat", "a.lon", "b.lat", "b.lon")

_POINTS = """
points AS (
    SELECT place_id AS id, place_name, operating_company, seats_count,
           latitude AS lat, longitude AS lon
    FROM places
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)"""

PAIRS = f"""{_POINTS},
pairs AS (
    SELECT a.id AS id_a, b.id AS id_b, a.place_name AS name_a, b.place_name AS name_b,
           {_DISTANCE} AS distance_km
    FROM points a JOIN points b ON a.id < b.id)"""

_STATIONS = f"""{_POINTS}, {LEGS},
stations AS (
    SELECT station_id, lat, lon, count(*) AS traffic
    FROM legs
    WHERE station_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    GROUP BY ALL)"""

PLACE_PROXIMITY_REPORT = f"""
WITH {PAIRS},
lists AS (
    (SELECT 'nearest' AS kind, id AS id_a, NULL::BIGINT AS id_b, place_name AS name_a,
            NULL::VARCHAR AS name_b,
            {great_circle_km("lat", "lon", "55.751244e0", "37.618423e0")} AS distance_km
     FROM points)
    UNION ALL
    (SELECT 'closest', * FROM pairs ORDER BY round(distance_km, 9), id_a, id_b LIMIT 10)
    UNION ALL
    (SELECT 'farthest', * FROM pairs ORDER BY round(distance_km, 9) DESC, id_a, id_b LIMIT 10))
SELECT kind,
       row_number() OVER (
           PARTITION BY kind
           ORDER BY round(distance_km, 9) * if(kind = 'farthest', -1, 1), id_a, id_b)::INT AS rank,
       id_a, id_b, nullif(name_a, '') AS name_a, nullif(name_b, '') AS name_b, distance_km
FROM lists
QUALIFY rank <= 10"""

PLACE_QUALITY_AUDIT = """
SELECT adm_area, count(*) AS places, count(*) - count(latitude + longitude) AS missing_point,
       count(latitude + longitude) FILTER (NOT in_range) AS out_of_range,
       count(*) FILTER (in_range AND at_point > 1) AS sharing_a_point
FROM (SELECT *, abs(latitude) <= 90 AND abs(longitude) <= 180 AS in_range,
             count(*) OVER (PARTITION BY adm_area, latitude, longitude) AS at_point
      FROM places)
GROUP BY adm_area"""

PLACE_PAIRS_WITHIN_RADIUS = f"WITH {PAIRS} SELECT * FROM pairs WHERE distance_km <= 0.1"

CLOSEST_DISTINCT_SITES = f"""
WITH {_POINTS},
sites AS (SELECT lat, lon, min(id) AS id, count(*) AS n FROM points GROUP BY ALL),
closest AS (
    SELECT a.id AS site_a, b.id AS site_b, a.n AS places_a, b.n AS places_b,
           {_DISTANCE} AS distance_km
    FROM sites a JOIN sites b ON a.id < b.id
    ORDER BY round(distance_km, 9), site_a, site_b
    LIMIT 10)
SELECT row_number() OVER (ORDER BY round(distance_km, 9), site_a, site_b)::INT AS rank, *
FROM closest"""

PLACE_NEAREST_NEIGHBOURS = f"""
WITH {_POINTS}
SELECT a.id AS place_id,
       row_number() OVER (PARTITION BY a.id ORDER BY round({_DISTANCE}, 9), b.id)::INT AS rank,
       b.id AS neighbour_id, {_DISTANCE} AS distance_km
FROM points a JOIN points b ON a.id <> b.id
QUALIFY rank <= 10"""

CHAIN_EXTREME_PAIRS = f"""
WITH {_POINTS},
outlets AS (
    SELECT *, count(*) OVER (PARTITION BY operating_company) AS n
    FROM points
    WHERE operating_company <> '')
SELECT a.operating_company, kind, a.n AS outlets, a.id AS id_a, b.id AS id_b,
       {_DISTANCE} AS distance_km
FROM outlets a
JOIN outlets b ON a.operating_company = b.operating_company AND a.id < b.id,
     (VALUES ('closest', 1), ('farthest', -1)) AS kinds(kind, direction)
QUALIFY row_number() OVER (
    PARTITION BY a.operating_company, kind
    ORDER BY direction * round(distance_km, 9), id_a, id_b) = 1"""

PLACE_CLUSTERS = f"""
WITH RECURSIVE {_POINTS},
links AS MATERIALIZED (
    SELECT a.id AS source, b.id AS target
    FROM points a JOIN points b ON {_DISTANCE} <= 0.1),
reach(id, reached) AS (
    SELECT id, id FROM points
    UNION
    SELECT id, target FROM reach JOIN links ON reached = source)
SELECT id AS place_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY id"""

STATION_NEAREST_PLACES = f"""
WITH {_STATIONS}
SELECT station_id, a.lat, a.lon,
       row_number() OVER (
           PARTITION BY station_id, a.lat, a.lon ORDER BY round({_DISTANCE}, 9), id)::INT AS rank,
       id AS place_id, place_name, {_DISTANCE} AS distance_km
FROM stations a, points b
QUALIFY rank <= 10"""

STATION_CATCHMENTS = f"""
WITH {_STATIONS}
SELECT station_id, a.lat, a.lon, traffic, count(id) AS places,
       coalesce(sum(seats_count), 0)::BIGINT AS seats
FROM stations a LEFT JOIN points b ON {_DISTANCE} <= 0.5
GROUP BY ALL"""
