"""The rating bias query in DuckDB SQL. It is the only model query with an exact result."""

from reelwise.plans.ratings_sql import CENTRED_RATING_CTES

_BIAS_STEP_CTES = ",".join(f"""
movie_bias_{step} AS MATERIALIZED (
    SELECT movie_id, count(*) AS rating_count, sum(excess - bias) / (count(*) + 10) AS bias
    FROM excesses JOIN user_bias_{step - 1} USING (user_id) GROUP BY movie_id
),
user_bias_{step} AS MATERIALIZED (
    SELECT user_id, count(*) AS rating_count, sum(excess - bias) / (count(*) + 10) AS bias
    FROM excesses JOIN movie_bias_{step} USING (movie_id) GROUP BY user_id
)""" for step in range(1, 11))

RATING_BIAS_MODEL_SQL = f"""
WITH {CENTRED_RATING_CTES},
excesses AS MATERIALIZED (SELECT user_id, movie_id, rating - avg(rating) OVER () AS excess FROM centred),
user_bias_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM excesses), {_BIAS_STEP_CTES}
SELECT 'user' AS entity, user_id AS entity_id, rating_count, bias FROM user_bias_10
UNION ALL SELECT 'movie', movie_id, rating_count, bias FROM movie_bias_10"""
