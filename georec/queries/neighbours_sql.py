"""DuckDB SQL for the similarity and prediction queries, using full similarity matrices."""

from georec.queries.shared_sql import MOVIE_GENRES, RATING_TIME

_RATED = "rated AS (FROM movie_ratings WHERE rating IS NOT NULL)"
_RATED_AND_LISTED = """
rated AS (FROM movie_ratings SEMI JOIN movies USING (movie_id) WHERE rating IS NOT NULL)"""

_SPLIT = """
drawn AS (
    SELECT *, (7919 * user_id::HUGEINT + 104729 * movie_id::HUGEINT) % 1000003 % 10 AS tenth
    FROM rated),
train AS (FROM drawn WHERE tenth < 8),
test AS (FROM drawn WHERE tenth >= 8)"""

HOLDOUT = f"{_RATED}, {_SPLIT}"


def _similarity_ctes(source: str, id_col: str, join_key: str) -> str:
    return f"""
cells AS (SELECT {id_col}, {join_key}, avg(rating) AS cell FROM {source} GROUP BY ALL),
units AS (SELECT *, cell / sqrt(sum(cell * cell) OVER (PARTITION BY {id_col})) AS unit FROM cells),
similarities AS (
    SELECT a.{id_col}, b.{id_col} AS neighbour, sum(a.unit * b.unit) AS similarity, count(*) AS common
    FROM units a JOIN units b USING ({join_key})
    GROUP BY ALL)"""


def _top_neighbour_ctes(id_col: str, join_key: str) -> str:
    return f"""{_similarity_ctes("rated", id_col, join_key)},
nearest_ten AS (
    SELECT *, row_number() OVER (
        PARTITION BY {id_col} ORDER BY round(similarity, 9) DESC, neighbour)::INT AS rank
    FROM similarities
    WHERE {id_col} <> neighbour
    QUALIFY rank <= 10)"""


def _prediction_ctes(id_col: str, join_key: str) -> str:
    return f"""{_similarity_ctes("train", id_col, join_key)},
weighted AS (
    SELECT wanted.user_id, wanted.movie_id, sum(similarity * cell) / sum(similarity) AS estimate
    FROM (SELECT DISTINCT user_id, movie_id FROM test) wanted
    JOIN cells ON cells.{join_key} = wanted.{join_key}
    JOIN similarities s ON s.{id_col} = wanted.{id_col} AND s.neighbour = cells.{id_col}
    GROUP BY ALL),
movie_means AS (SELECT movie_id, avg(cell) AS movie_mean FROM cells GROUP BY ALL),
user_means AS (SELECT user_id, avg(cell) AS user_mean FROM cells GROUP BY ALL),
predictions AS (
    SELECT user_id, movie_id, rating,
           coalesce(estimate, movie_mean, user_mean, (SELECT avg(rating) FROM train)) AS prediction,
           CASE WHEN estimate IS NOT NULL THEN 'neighbours'
                WHEN movie_mean IS NOT NULL THEN 'item_mean'
                WHEN user_mean IS NOT NULL THEN 'user_mean'
                ELSE 'global_mean' END AS source
    FROM test
    LEFT JOIN weighted USING (user_id, movie_id)
    LEFT JOIN movie_means USING (movie_id)
    LEFT JOIN user_means USING (user_id))"""


_BASELINE_AND_CF_ERRORS = """count(*) AS test_rows,
       sqrt(avg(pow(rating - (SELECT avg(rating) FROM train), 2))) AS baseline_rmse,
       sqrt(avg(pow(rating - prediction, 2))) AS cf_rmse"""

RATING_MATRIX = f"""
WITH {_RATED}
SELECT user_id, movie_id, avg(rating) AS rating, count(*) AS num_ratings FROM rated GROUP BY ALL"""

SIMILAR_MOVIES_REPORT = f"""
WITH {_RATED}, {_similarity_ctes("rated", "movie_id", "user_id")}
SELECT row_number() OVER (ORDER BY round(similarity, 9) DESC, movie_id)::INT AS rank,
       movie_id, title, similarity
FROM similarities JOIN movies USING (movie_id)
WHERE neighbour = 589 AND movie_id <> 589
QUALIFY rank <= 10"""

DENSE_VECTOR_COSINE_TOP = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
      AND len([x FOR x IN embedding IF x <> 0]) > 0),
terms AS (
    SELECT other.vec_id, unnest(other.v) AS x, unnest(target.v) AS y
    FROM usable other
    JOIN (FROM usable ORDER BY vec_id LIMIT 1) target
      ON len(other.v) = len(target.v) AND other.vec_id <> target.vec_id),
scored AS (
    SELECT vec_id, sum(x * y) / sqrt(sum(x * x) * sum(y * y)) AS similarity FROM terms GROUP BY ALL)
SELECT row_number() OVER (ORDER BY round(similarity, 9) DESC, vec_id)::INT AS rank, *
FROM scored
QUALIFY rank <= 10"""

USER_TOP_NEIGHBOURS = f"""
WITH {_RATED}, {_top_neighbour_ctes("user_id", "movie_id")}
SELECT user_id, rank, neighbour AS neighbour_id, similarity, common AS common_movies
FROM nearest_ten"""

MOVIE_TOP_NEIGHBOURS = f"""
WITH {_RATED}, {_top_neighbour_ctes("movie_id", "user_id")}
SELECT movie_id, rank, neighbour AS neighbour_id, similarity, common AS common_raters
FROM nearest_ten"""

PRODUCT_TOP_NEIGHBOURS = f"""
WITH rated AS (FROM product_ratings WHERE rating IS NOT NULL AND asin <> '' AND reviewer_id <> ''),
{_top_neighbour_ctes("asin", "reviewer_id")}
SELECT asin, rank, neighbour AS neighbour_asin, similarity, common AS common_reviewers
FROM nearest_ten"""

APPROX_SIMILAR_USER_PAIRS = f"""
WITH {_RATED},
active AS (FROM rated QUALIFY count(DISTINCT movie_id) OVER (PARTITION BY user_id) > 10),
{_similarity_ctes("active", "user_id", "movie_id")}
SELECT user_id AS user_a, neighbour AS user_b, similarity
FROM similarities
WHERE user_id < neighbour AND round(similarity, 9) >= 0.7"""

GLOBAL_MEAN_PREDICTIONS = f"""
WITH {HOLDOUT}
SELECT user_id, movie_id, rating, (SELECT avg(rating) FROM train) AS prediction FROM test"""

USER_CF_PREDICTIONS = (
    f"WITH {HOLDOUT}, {_prediction_ctes('user_id', 'movie_id')} FROM predictions"
)

ITEM_CF_PREDICTIONS = (
    f"WITH {HOLDOUT}, {_prediction_ctes('movie_id', 'user_id')} FROM predictions"
)

USER_CF_EVALUATION = f"""
WITH {_RATED_AND_LISTED}, {_SPLIT}, {_prediction_ctes("user_id", "movie_id")}
SELECT unnest(['global_mean', 'user_cf']) AS model, (SELECT avg(rating) FROM train) AS train_mean,
       test_rows, unnest([baseline_rmse, cf_rmse]) AS rmse
FROM (SELECT {_BASELINE_AND_CF_ERRORS} FROM predictions)"""

CF_ERROR_BY_GENRE = f"""
WITH {_RATED_AND_LISTED}, {_SPLIT}, {_prediction_ctes("user_id", "movie_id")}, {MOVIE_GENRES}
SELECT genre, {_BASELINE_AND_CF_ERRORS}
FROM predictions JOIN movie_genres USING (movie_id)
GROUP BY genre"""

USER_BASED_RECOMMENDATIONS = f"""
WITH {_RATED}, {_top_neighbour_ctes("user_id", "movie_id")},
scored AS (
    SELECT n.user_id, movie_id, sum(similarity * cell) / sum(similarity) AS score,
           count(*) AS support
    FROM nearest_ten n JOIN cells ON cells.user_id = neighbour
    GROUP BY ALL)
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY round(score, 9) DESC, support DESC, movie_id)::INT AS rank,
       movie_id, score, support
FROM scored ANTI JOIN cells USING (user_id, movie_id)
QUALIFY rank <= 10"""

ITEM_BASED_RECOMMENDATIONS = f"""
WITH {_RATED}, {_top_neighbour_ctes("movie_id", "user_id")},
scored AS (
    SELECT user_id, neighbour AS movie_id, sum(similarity * cell) AS score, count(*) AS support
    FROM nearest_ten JOIN cells USING (movie_id)
    GROUP BY user_id, neighbour)
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INT AS rank,
       movie_id, score, support
FROM scored ANTI JOIN cells USING (user_id, movie_id)
QUALIFY rank <= 10"""

YEARLY_BASELINE_BACKTEST = f"""
WITH {_RATED},
dated AS (SELECT *, year({RATING_TIME})::INT AS rating_year FROM rated WHERE rated_at IS NOT NULL),
past AS (
    SELECT years.rating_year, user_id, movie_id, rating
    FROM (SELECT DISTINCT rating_year FROM dated) years
    JOIN dated ON dated.rating_year < years.rating_year),
means AS (
    FROM dated
    JOIN (SELECT rating_year, avg(rating) AS overall FROM past GROUP BY ALL) USING (rating_year)
    LEFT JOIN (SELECT rating_year, movie_id, avg(rating) AS of_movie FROM past GROUP BY ALL)
         USING (rating_year, movie_id)
    LEFT JOIN (SELECT rating_year, user_id, avg(rating) AS of_user FROM past GROUP BY ALL)
         USING (rating_year, user_id)),
guesses AS (
    SELECT *, unnest(['global_mean', 'item_mean', 'user_mean']) AS model,
           unnest([overall, of_movie, of_user]) AS guess
    FROM means)
SELECT rating_year, model, count(*) AS test_rows, count(*) - count(guess) AS cold_rows,
       sqrt(avg(pow(rating - coalesce(guess, overall), 2))) AS rmse
FROM guesses
GROUP BY ALL"""

_BIAS_UPDATE_STEP = """
movies_{next} AS MATERIALIZED (
    SELECT movie_id, sum(residual - user_offset) / (1.1e0 * count(*)) AS movie_offset
    FROM residuals JOIN users_{step} USING (user_id)
    GROUP BY ALL),
users_{next} AS MATERIALIZED (
    SELECT user_id, sum(residual - movie_offset) / (1.1e0 * count(*)) AS user_offset
    FROM residuals JOIN movies_{next} USING (movie_id)
    GROUP BY ALL)"""

BIAS_BASELINE_PREDICTIONS = f"""
WITH {HOLDOUT},
residuals AS MATERIALIZED (SELECT *, rating - avg(rating) OVER () AS residual FROM train),
users_0 AS (SELECT DISTINCT user_id, 0e0 AS user_offset FROM train),
{",".join(_BIAS_UPDATE_STEP.format(step=step, next=step + 1) for step in range(10))}
SELECT user_id, movie_id, rating,
       (SELECT avg(rating) FROM train) + coalesce(user_offset, 0) + coalesce(movie_offset, 0)
           AS prediction
FROM test LEFT JOIN users_10 USING (user_id) LEFT JOIN movies_10 USING (movie_id)"""
