"""DuckDB SQL for the trip and station queries."""

from georec.queries.shared_sql import LEGS, TRIP_METRES, daypart_sql

JOURNEYS = f"""
journeys AS (
    SELECT *, {TRIP_METRES} AS distance_m, {daypart_sql("start_time")} AS daypart
    FROM trips
    WHERE start_station_id <> end_station_id)"""

DISTANCE_SUMMARY = """count(*) AS trips, max(distance_m) AS max_m, avg(distance_m) AS mean_m,
       stddev_samp(distance_m) AS stddev_m"""

_DEPARTURE_ARRIVAL_MEANS = """
       count(*) FILTER (side = 'start') / count(DISTINCT leg_date) FILTER (side = 'start')
           AS mean_starts,
       count(*) FILTER (side = 'end') / count(DISTINCT leg_date) FILTER (side = 'end')
           AS mean_ends"""

STATION_DEMAND_REPORT = f"""
WITH {LEGS}
SELECT station_id, {_DEPARTURE_ARRIVAL_MEANS}
FROM legs
WHERE station_id IS NOT NULL AND moment IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT side) = 2"""

STATION_DAY_OF_MONTH_MEANS = f"""
WITH {LEGS}
SELECT station_id, {_DEPARTURE_ARRIVAL_MEANS}
FROM (SELECT * REPLACE (day(leg_date) AS leg_date) FROM legs)
WHERE station_id IS NOT NULL AND moment IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT side) = 2"""

STATION_WEEKDAY_PROFILE = f"""
WITH {LEGS}
SELECT (dayofweek(start_time) + 1)::INT AS weekday, station_id, daypart, {_DEPARTURE_ARRIVAL_MEANS}
FROM legs
WHERE station_id IS NOT NULL AND moment IS NOT NULL
  AND dayname(start_time) IN ('Wednesday', 'Sunday')
GROUP BY ALL
HAVING count(DISTINCT side) = 2"""

TRIP_QUALITY_AUDIT = """
SELECT start_time::DATE AS trip_date, count(*) AS trips,
       count(*) FILTER (start_time IS NULL OR stop_time IS NULL) AS missing_time,
       count(*) FILTER (start_station_id IS NULL OR end_station_id IS NULL) AS missing_station,
       count(*) FILTER (start_lat + start_lon + end_lat + end_lon IS NULL) AS missing_point,
       count(*) FILTER (start_station_id = end_station_id) AS round_trips,
       count(*) FILTER (stop_time < start_time) AS stop_before_start,
       count(*) - count(DISTINCT whole) AS surplus_copies
FROM trips whole
GROUP BY ALL"""

TRIP_DISTANCES = f"""
WITH {JOURNEYS}
SELECT bike_id, start_time, stop_time, start_station_id, end_station_id, distance_m
FROM journeys"""

TRIP_DISTANCE_STATS = f"""
WITH {JOURNEYS}
SELECT {DISTANCE_SUMMARY}, list(distance_m ORDER BY distance_m)[(count(*) + 1) // 2] AS median_m
FROM journeys
WHERE distance_m IS NOT NULL"""

TRIP_DISTANCE_BY_RIDER_TYPE = f"""
WITH {JOURNEYS}
SELECT user_type, daypart, {DISTANCE_SUMMARY},
       list(distance_m ORDER BY distance_m)[(count(*) + 1) // 2] AS median_m
FROM (SELECT user_type, unnest([daypart, 'all']) AS daypart, distance_m
      FROM journeys
      WHERE start_time IS NOT NULL AND distance_m IS NOT NULL)
GROUP BY ALL"""

TOP_ROUTES_PER_DAYPART = f"""
WITH {JOURNEYS}
SELECT daypart,
       row_number() OVER (
           PARTITION BY daypart
           ORDER BY count(*) DESC, start_station_id, end_station_id)::INT AS rank,
       start_station_id, end_station_id, count(*) AS trips, avg(distance_m) AS mean_distance_m
FROM journeys
WHERE start_time IS NOT NULL
GROUP BY daypart, start_station_id, end_station_id
QUALIFY rank <= 10"""

APPROX_FREQUENT_ROUTES = f"""
WITH {JOURNEYS}
SELECT start_station_id, end_station_id, count(*) AS approx_trips
FROM journeys
GROUP BY ALL
ORDER BY approx_trips DESC, start_station_id, end_station_id
LIMIT 100"""

BIKE_RELOCATIONS = """
WITH rentals AS (
    SELECT DISTINCT bike_id, start_time, stop_time, start_station_id, end_station_id
    FROM trips
    WHERE bike_id IS NOT NULL AND start_time IS NOT NULL),
moves AS (
    SELECT bike_id, start_station_id AS to_station_id,
           lag(end_station_id) OVER (
               PARTITION BY bike_id
               ORDER BY start_time, stop_time NULLS LAST, start_station_id NULLS LAST,
                        end_station_id NULLS LAST) AS from_station_id
    FROM rentals)
SELECT from_station_id, to_station_id, count(*) AS relocations, count(DISTINCT bike_id) AS bikes
FROM moves
WHERE from_station_id <> to_station_id
GROUP BY ALL"""

STATION_TRIP_COUNTS = f"""
WITH {LEGS} SELECT side, station_id, lat, lon, count(*) AS trips FROM legs GROUP BY ALL"""

STATION_DAYPART_MEANS = f"""
WITH {LEGS},
means AS (
    SELECT side, station_id, daypart, count(*) / count(DISTINCT leg_date) AS mean_trips
    FROM legs
    WHERE moment IS NOT NULL
    GROUP BY ALL)
SELECT side, station_id, daypart, lat, lon, mean_trips
FROM means
LEFT JOIN (SELECT DISTINCT side, station_id, lat, lon FROM legs) USING (side, station_id)"""

HEATMAP_FRAMES = f"""
SELECT list_position(['night', 'morning', 'day', 'evening'], daypart) - 1 AS frame,
       daypart, station_id, lat, lon, mean_trips AS weight,
       avg(lat) OVER () AS center_lat, avg(lon) OVER () AS center_lon
FROM ({STATION_DAYPART_MEANS})
WHERE side = 'start' AND lat IS NOT NULL AND lon IS NOT NULL"""

STATION_DIRECTORY = f"""
WITH {LEGS}
SELECT station_id, station_name, lat, lon, min(moment) OVER station AS first_seen,
       moment AS last_seen, count(DISTINCT (lat, lon)) OVER station AS positions
FROM legs
WHERE station_id IS NOT NULL AND moment IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
WINDOW station AS (PARTITION BY station_id)
QUALIFY row_number() OVER (
    PARTITION BY station_id
    ORDER BY moment DESC, lat DESC, lon DESC, station_name DESC NULLS LAST) = 1"""

STATION_DAILY_IMBALANCE = f"""
WITH {LEGS},
balances AS (
    SELECT *, sum(if(side = 'end', 1, -1))
                  OVER (PARTITION BY station_id, leg_date ORDER BY moment)::BIGINT AS balance
    FROM legs
    WHERE station_id IS NOT NULL AND moment IS NOT NULL)
SELECT station_id, leg_date AS trip_date, count(*) FILTER (side = 'start') AS departures,
       count(*) FILTER (side = 'end') AS arrivals, greatest(-min(balance), 0) AS bikes_needed,
       greatest(max(balance), 0) AS docks_needed
FROM balances
GROUP BY ALL"""

_PAGERANK_STEP = """
scores_{next} AS MATERIALIZED (
    SELECT station_id, 0.15e0 / n + 0.85e0 * (coalesce(received, 0) + stranded / n) AS score
    FROM stations
    LEFT JOIN (SELECT target AS station_id, sum(score * share) AS received
               FROM shares JOIN scores_{step} ON station_id = source
               GROUP BY target) USING (station_id),
         (SELECT coalesce(sum(score), 0) AS stranded
          FROM scores_{step} ANTI JOIN shares ON station_id = source))"""

STATION_PAGERANK = f"""
WITH {JOURNEYS},
shares AS MATERIALIZED (
    SELECT start_station_id AS source, end_station_id AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY start_station_id) AS share
    FROM journeys
    GROUP BY start_station_id, end_station_id),
stations AS MATERIALIZED (
    SELECT station_id, count(*) OVER () AS n
    FROM (SELECT source AS station_id FROM shares UNION SELECT target FROM shares)),
scores_0 AS (SELECT station_id, 1 / n AS score FROM stations),
{",".join(_PAGERANK_STEP.format(step=step, next=step + 1) for step in range(20))}
SELECT * FROM scores_20"""

EXPORT_SORTED_STATION_TABLES = f"""
SELECT table_name,
       row_number() OVER (PARTITION BY table_name
                          ORDER BY station_id NULLS FIRST, daypart, lat NULLS FIRST,
                                   lon NULLS FIRST) AS row_pos,
       station_id, daypart, lat, lon, mean_starts, mean_ends
FROM (
    SELECT *, side || 's' AS table_name, if(side = 'start', mean_trips, NULL) AS mean_starts,
           if(side = 'end', mean_trips, NULL) AS mean_ends
    FROM ({STATION_DAYPART_MEANS})
    UNION ALL BY NAME
    SELECT *, if(weekday = 1, 'sunday', 'wednesday') AS table_name
    FROM ({STATION_WEEKDAY_PROFILE}))"""

HOURLY_BIKES_IN_USE = """
WITH spells AS (
    SELECT bike_id, hour_start, greatest(start_time, hour_start) AS taken,
           least(stop_time, hour_start + INTERVAL 1 HOUR) AS back
    FROM (SELECT *, unnest(range(date_trunc('hour', start_time), stop_time, INTERVAL 1 HOUR))
                    AS hour_start
          FROM trips
          WHERE bike_id IS NOT NULL AND stop_time > start_time)),
steps AS (
    SELECT *, lead(moment) OVER (PARTITION BY hour_start ORDER BY moment) - moment AS length
    FROM (SELECT DISTINCT hour_start, unnest([taken, back]) AS moment FROM spells)),
loads AS (
    SELECT hour_start, moment, length, count(DISTINCT bike_id) AS bikes
    FROM steps JOIN spells USING (hour_start)
    WHERE taken <= moment AND moment < back
    GROUP BY ALL)
SELECT hour_start, bikes_used, max(bikes) AS peak_bikes,
       sum(bikes * epoch(length)) / 3600 AS mean_bikes
FROM loads
JOIN (SELECT hour_start, count(DISTINCT bike_id) AS bikes_used FROM spells GROUP BY ALL)
     USING (hour_start)
GROUP BY ALL"""
