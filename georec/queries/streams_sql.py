"""DuckDB batch SQL that computes the final output of the streaming queries."""

from georec.queries.catalog_sql import GENRE_MOVIE_STATS
from georec.queries.shared_sql import LEGS, PRODUCT_TITLES, RATING_TIME
from georec.queries.trips_sql import DISTANCE_SUMMARY, JOURNEYS
from georec.queries.zones_sql import ZONED_LEGS

STREAM_ZONE_HOURLY_TRAFFIC = f"""
WITH {ZONED_LEGS}
SELECT zone_name, date_trunc('hour', moment) AS hour_start,
       count(*) FILTER (side = 'start') AS starts, count(*) FILTER (side = 'end') AS ends
FROM zoned
WHERE moment IS NOT NULL
GROUP BY ALL"""

STREAM_STATION_DAYPART_DEMAND = f"""
WITH {LEGS}
SELECT station_id, daypart, count(*) AS departures, count(DISTINCT leg_date) AS active_days,
       count(*) / count(DISTINCT leg_date) AS mean_departures
FROM legs
WHERE side = 'start' AND station_id IS NOT NULL AND moment IS NOT NULL
GROUP BY ALL"""

STREAM_TRIP_DISTANCE_STATS = f"""
WITH {JOURNEYS}
SELECT start_time::DATE AS trip_date, {DISTANCE_SUMMARY}
FROM (SELECT DISTINCT * FROM journeys)
WHERE start_time IS NOT NULL AND distance_m IS NOT NULL
GROUP BY ALL"""

STREAM_BIKE_POSITIONS = """
SELECT bike_id, stop_time AS last_seen, end_station_id AS station_id, end_lat AS lat, end_lon AS lon
FROM trips
WHERE bike_id IS NOT NULL AND stop_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY bike_id
    ORDER BY stop_time DESC, end_station_id DESC NULLS LAST, end_lat DESC NULLS LAST,
             end_lon DESC NULLS LAST) = 1"""

STREAM_CURRENT_RATINGS = """
SELECT user_id, movie_id, rating, rated_at
FROM movie_ratings
WHERE rating IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"""

STREAM_GENRE_LEADERS = f"""
SELECT genre,
       row_number() OVER (
           PARTITION BY genre ORDER BY average_rating DESC, movie_id)::INT AS list_pos,
       movie_id, title, num_ratings, average_rating
FROM ({GENRE_MOVIE_STATS})
QUALIFY list_pos <= 10"""

STREAM_LOW_RATING_WATCH = f"""
WITH {PRODUCT_TITLES}
SELECT asin, date_trunc('month', {RATING_TIME})::DATE AS rating_month, title,
       count(*) FILTER (rating < 3) AS low_ratings, count(*) AS num_ratings,
       avg(rating) AS average_rating
FROM product_ratings LEFT JOIN product_titles USING (asin)
WHERE asin <> '' AND rating IS NOT NULL AND rated_at IS NOT NULL
GROUP BY ALL
HAVING low_ratings > 0"""
