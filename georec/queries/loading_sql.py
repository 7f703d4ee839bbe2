"""DuckDB reference SQL for the tables produced by the loading queries."""

from pyspark.sql.types import StructType

from georec.sources import schemas

_SQL_TYPES = {
    "int": "INT",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "timestamp_ntz": "TIMESTAMP",
}
_TYPE_PATTERNS = {
    "INT": r"[+-]?\d+",
    "BIGINT": r"[+-]?\d+",
    "DOUBLE": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "TIMESTAMP": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?",
}

_FIELDS = r"""
    [nullif(if(starts_with(field, '"'),
               replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'),
               field), '')
     FOR field IN regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"?|[^,]*)', 1)]"""


def _safe_cast_sql(expr: str, sql_type: str) -> str:
    return f"""if(regexp_full_match(trim({expr}, ' '), '{_TYPE_PATTERNS[sql_type]}'),
                  try_cast(trim({expr}, ' ') AS {sql_type}), NULL)"""


def _parse_csv_cte(
    table_name: str, schema: StructType, first_line: int, null_value: str = ""
) -> str:
    select_exprs = []
    malformed_checks = [f"len(fields) <> {len(schema)}"]
    for position, field in enumerate(schema, start=1):
        raw_expr = f"fields[{position}]"
        sql_type = _SQL_TYPES.get(field.dataType.simpleString())
        parsed_expr = (
            _safe_cast_sql(raw_expr, sql_type)
            if sql_type
            else f"nullif({raw_expr}, '{null_value}')"
        )
        select_exprs.append(f"{parsed_expr} AS {field.name}")
        if sql_type:
            malformed_checks.append(
                f"trim(coalesce({raw_expr}, '')) NOT IN ('', 'NULL') AND {field.name} IS NULL"
            )
    return f"""
parsed AS (
    SELECT line_id, {", ".join(select_exprs)}, len(fields) AS width, {" OR ".join(malformed_checks)} AS is_malformed
    FROM (SELECT line_id, {_FIELDS} AS fields
          FROM {table_name}
          WHERE line_no >= {first_line} AND trim(raw_line, ' ') <> ''))"""


LOAD_PLACE_FILES = f"""
WITH {_parse_csv_cte("place_lines", schemas.PLACES, 1)} SELECT * EXCLUDE (width) FROM parsed"""

LOAD_TRIP_FILES = f"""
WITH {_parse_csv_cte("trip_lines", schemas.TRIPS, 2, "NULL")} SELECT * EXCLUDE (width) FROM parsed"""

LOAD_PRODUCT_FILES = """
SELECT line_id, doc ->> 'asin' AS asin, doc ->> 'title' AS title, doc ->> 'feature' AS feature,
       doc ->> 'description' AS description, doc ->> 'price' AS price,
       doc ->> 'imageURL' AS image_url, doc ->> 'imageURLHighRes' AS image_url_high_res,
       (doc -> 'also_buy')::VARCHAR[] AS also_buy, (doc -> 'also_viewed')::VARCHAR[] AS also_viewed,
       doc ->> 'salesRank' AS sales_rank, doc ->> 'brand' AS brand, doc ->> 'tech1' AS tech1,
       doc ->> 'tech2' AS tech2, doc IS NULL AS is_malformed
FROM (SELECT line_id,
             if(json_valid(raw_line) AND starts_with(ltrim(raw_line), '{'), raw_line, NULL) AS doc
      FROM product_lines
      WHERE trim(raw_line, ' ') <> '')"""

LOAD_ZONE_GEOJSON = """
WITH shapes AS (
    SELECT *, CAST(CAST(CASE WHEN (geometry_json ->> 'type') = 'Polygon'
                             THEN '[' || (geometry_json ->> 'coordinates') || ']'
                             ELSE geometry_json ->> 'coordinates' END
                        AS JSON) AS DOUBLE[][][][]) AS shape,
           [p[1] FOR p IN flatten(flatten(shape))] AS lons,
           [p[2] FOR p IN flatten(flatten(shape))] AS lats
    FROM zone_features)
SELECT row_number() OVER (ORDER BY feature_pos) - 1 AS feature_index, zone_name,
       len(shape)::INT AS polygons, list_sum([len(rings) - 1 FOR rings IN shape])::INT AS holes,
       len(lons)::INT AS vertices, list_min(lons) AS min_lon, list_max(lons) AS max_lon,
       list_min(lats) AS min_lat, list_max(lats) AS max_lat
FROM shapes"""

INFER_RATING_FILE_SCHEMAS = f"""
WITH cells AS (
    SELECT *, unnest(fields) AS cell, generate_subscripts(fields, 1)::INT AS column_pos
    FROM (SELECT *, {_FIELDS} AS fields,
                 line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header
          FROM rating_lines))
SELECT file_name, column_pos, coalesce(h.cell, '') AS column_name,
       CASE count(v.cell)
            WHEN 0 THEN 'string'
            WHEN count({_safe_cast_sql("v.cell", "INT")}) THEN 'int'
            WHEN count({_safe_cast_sql("v.cell", "BIGINT")}) THEN 'bigint'
            WHEN count({_safe_cast_sql("v.cell", "DOUBLE")}) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(v.cell) AS num_values
FROM (FROM cells WHERE is_header) h
LEFT JOIN (FROM cells WHERE line_no > 1) v USING (file_name, column_pos)
GROUP BY ALL"""

MERGE_RATING_DELIVERIES = f"""
WITH {_parse_csv_cte("rating_lines", schemas.MOVIE_RATINGS, 2)},
offered AS (
    SELECT user_id, movie_id, rating, rated_at, true AS is_old FROM movie_ratings
    UNION ALL
    SELECT user_id, movie_id, rating, rated_at, false
    FROM parsed
    WHERE width = 4 AND rating BETWEEN 0.5 AND 5 AND rating % 0.5 = 0)
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN is_old THEN 'unchanged'
            WHEN bool_or(is_old) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
            ELSE 'inserted' END AS status
FROM offered
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC, is_old DESC) = 1"""

MERGE_MOVIE_DELIVERIES = f"""
WITH {_parse_csv_cte("movie_lines", schemas.MOVIES, 2)},
latest AS (
    FROM parsed
    WHERE width = 3 AND movie_id IS NOT NULL AND title IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id))
SELECT movie_id, title, genres, 'unchanged' AS status FROM movies ANTI JOIN latest USING (movie_id)
UNION ALL
SELECT movie_id, latest.title, latest.genres,
       CASE WHEN movies.title IS NULL THEN 'inserted'
            WHEN latest.title = movies.title AND latest.genres IS NOT DISTINCT FROM movies.genres
            THEN 'unchanged'
            ELSE 'updated' END
FROM latest LEFT JOIN movies USING (movie_id)"""

REFRESH_STATION_DAY_COUNTS = f"""
WITH {_parse_csv_cte("trip_lines", schemas.TRIPS, 2)},
legs AS (
    SELECT unnest([start_station_id, end_station_id]) AS station_id,
           unnest([start_time, stop_time])::DATE AS trip_date, unnest([true, false]) AS departs
    FROM (FROM trips UNION ALL BY NAME FROM parsed WHERE width = 15))
SELECT station_id, trip_date, count(*) FILTER (departs) AS departures,
       count(*) FILTER (NOT departs) AS arrivals
FROM legs
WHERE station_id IS NOT NULL AND trip_date IS NOT NULL
GROUP BY ALL"""
