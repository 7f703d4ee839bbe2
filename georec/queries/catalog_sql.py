"""DuckDB reference SQL for the movie and product queries."""

from georec.queries.shared_sql import MOVIE_GENRES, PRODUCT_TITLES, RATING_TIME

_PRODUCT_TOTALS = """
totals AS (
    SELECT asin, count(*) AS num_ratings, avg(rating) AS average_rating,
           count(*) FILTER (rating < 3) AS low_ratings
    FROM product_ratings
    WHERE asin <> '' AND rating IS NOT NULL
    GROUP BY asin)"""

GENRE_COUNTS = f"""
WITH {MOVIE_GENRES}
SELECT genre, count(*) AS num_movies,
       genre IN ('Animation', 'Romance', 'Documentary') AS is_selected
FROM movie_genres
GROUP BY genre"""

GENRE_MOVIE_STATS = f"""
WITH {MOVIE_GENRES}
SELECT genre, movie_id, title, count(rating) AS num_ratings, avg(rating) AS average_rating
FROM movie_genres JOIN movie_ratings USING (movie_id)
GROUP BY ALL
HAVING num_ratings > 10"""

GENRE_RANKING_REPORT = f"""
WITH entries AS (
    SELECT *, unnest(['most_rated', 'least_rated', 'best_rated', 'worst_rated']) AS ranking,
           unnest([-num_ratings, num_ratings, -average_rating, average_rating]) AS measure
    FROM ({GENRE_MOVIE_STATS})
    WHERE genre IN ('Animation', 'Romance', 'Documentary'))
SELECT ranking, genre,
       row_number() OVER (PARTITION BY ranking, genre ORDER BY measure, movie_id)::INT AS list_pos,
       rank() OVER (PARTITION BY ranking, genre ORDER BY measure)::INT AS rank,
       movie_id, title, num_ratings, average_rating
FROM entries
QUALIFY list_pos <= 10"""

GENRE_RATING_TREND = f"""
WITH {MOVIE_GENRES},
yearly AS (
    SELECT genre, year({RATING_TIME})::INT AS rating_year, count(*) AS num_ratings,
           count(DISTINCT user_id) AS raters, avg(rating) AS average_rating
    FROM movie_genres JOIN movie_ratings USING (movie_id)
    WHERE rating IS NOT NULL AND rated_at IS NOT NULL
    GROUP BY ALL)
SELECT later.*, earlier.average_rating AS previous_average
FROM yearly later
LEFT JOIN yearly earlier
       ON earlier.genre = later.genre AND earlier.rating_year = later.rating_year - 1"""

USER_FAVOURITE_GENRES = f"""
WITH {MOVIE_GENRES}
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY count(*) DESC, avg(rating) DESC, genre)::INT AS rank,
       genre, count(*) AS num_ratings, avg(rating) AS average_rating
FROM movie_genres JOIN movie_ratings USING (movie_id)
WHERE rating IS NOT NULL
GROUP BY user_id, genre
QUALIFY rank <= 3"""

EXPORT_LOW_RATINGS_CSV = """
SELECT DISTINCT rating, title
FROM product_ratings JOIN product_meta USING (asin)
WHERE rating < 3 AND asin <> '' AND title IS DISTINCT FROM ''"""

PRODUCT_RATING_REPORT = f"""
SELECT row_number() OVER (ORDER BY rating, title NULLS LAST)::INT AS rank, rating, title,
       (SELECT avg(rating) FROM product_ratings) AS mean_rating
FROM ({EXPORT_LOW_RATINGS_CSV})
QUALIFY rank <= 10"""

WORST_PRODUCTS_PER_BRAND = f"""
WITH {_PRODUCT_TOTALS}, {PRODUCT_TITLES}
SELECT brand, row_number() OVER (PARTITION BY brand ORDER BY average_rating, asin)::INT AS rank,
       asin, title, num_ratings, average_rating, low_ratings
FROM (SELECT DISTINCT asin, brand FROM product_meta WHERE brand <> '')
JOIN totals USING (asin)
JOIN product_titles USING (asin)
WHERE num_ratings > 10
QUALIFY rank <= 10"""

BETTER_RATED_ALTERNATIVES = f"""
WITH {_PRODUCT_TOTALS},
related AS (
    SELECT asin, unnest(also_buy) AS other FROM product_meta
    UNION
    SELECT asin, unnest(also_viewed) FROM product_meta),
offers AS (
    SELECT related.asin, other, num_ratings AS n, average_rating AS mean
    FROM related JOIN totals ON other = totals.asin
    WHERE average_rating >= 3)
SELECT asin, average_rating, count(other) AS candidates,
       first(other ORDER BY mean DESC, n DESC, other) AS alternative_asin,
       max(mean) AS alternative_rating
FROM totals LEFT JOIN offers USING (asin)
WHERE average_rating < 3 AND asin IN (SELECT asin FROM product_meta)
GROUP BY ALL"""

BOUGHT_TOGETHER_FAMILIES = """
WITH RECURSIVE products AS (SELECT DISTINCT asin FROM product_meta WHERE asin <> ''),
named AS (
    FROM (SELECT asin AS source, unnest(also_buy) AS target FROM product_meta)
    WHERE source IN (FROM products) AND target IN (FROM products)),
links AS MATERIALIZED (FROM (FROM named UNION SELECT target, source FROM named)),
reach(origin, asin) AS (
    SELECT asin, asin FROM products ANTI JOIN links ON source = asin AND target < asin
    UNION
    SELECT origin, target FROM reach JOIN links ON source = asin WHERE origin < target),
members AS (SELECT asin, min(origin) AS family_id FROM reach GROUP BY asin),
families AS (
    SELECT family_id, count(DISTINCT asin) AS family_size, avg(rating) AS family_rating
    FROM members LEFT JOIN product_ratings USING (asin)
    GROUP BY family_id)
SELECT asin, family_id, family_size, family_rating FROM members JOIN families USING (family_id)"""

_FEED_AUDIT = """
SELECT '{feed}' AS feed, count(*) AS total_rows,
       count(*) FILTER (rater IS NULL OR item IS NULL) AS missing_key,
       count(*) FILTER (rating IS NULL) AS missing_rating,
       count(*) FILTER (item IS NOT NULL AND NOT is_listed) AS unlisted,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed}_ratings)) AS surplus_copies,
       count(DISTINCT (rater, item))
           FILTER (rater IS NOT NULL AND item IS NOT NULL AND opinions > 1) AS conflicting_pairs
FROM (SELECT nullif({rater}::VARCHAR, '') AS rater, nullif({item}::VARCHAR, '') AS item, rating,
             coalesce({item} IN (SELECT {item} FROM {catalog}), false) AS is_listed,
             count(DISTINCT rating) OVER (PARTITION BY {rater}, {item}) AS opinions
      FROM {feed}_ratings)"""

RATING_QUALITY_AUDIT = " UNION ALL ".join(
    _FEED_AUDIT.format(feed=feed, catalog=catalog, rater=rater, item=item)
    for feed, catalog, rater, item in [
        ("movie", "movies", "user_id", "movie_id"),
        ("product", "product_meta", "reviewer_id", "asin"),
    ]
)

PRODUCT_MEAN_RATING = """
SELECT count(rating) AS num_ratings, avg(rating) AS mean_rating FROM product_ratings"""
