"""The recommendation queries in DuckDB SQL."""

from reelwise.plans.collaborative_sql import (
    HOLDOUT_CTES,
    PREDICTIONS_CTE,
    PREDICTION_PIPELINE_CTES,
)
from reelwise.plans.ratings_sql import CENTRED_RATING_CTES, RATING_COUNTS_CTE
from reelwise.plans.search_sql import SIMILAR_MOVIES_CTES
from reelwise.plans.text_sql import TOP_TERMS_CTES

_BY_NEIGHBOURS_CTE = """
by_neighbours AS (
    SELECT user_id,
           (row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 6) DESC, movie_id))::INT AS pick_rank,
           movie_id, title, voters, prediction
    FROM predictions JOIN movies USING (movie_id) ANTI JOIN centred USING (user_id, movie_id) QUALIFY pick_rank <= 10
)"""

_BY_CONTENT_CTES = """
proposals AS (
    SELECT user_id, similar_id AS movie_id, count(*) AS liked_movies, sum(diff * score) AS score
    FROM centred JOIN best_likes ON query_id = movie_id WHERE diff > 0 GROUP BY user_id, similar_id
),
by_content AS (
    SELECT user_id,
           (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, movie_id))::INT AS pick_rank,
           movie_id, liked_movies, score
    FROM proposals ANTI JOIN centred USING (user_id, movie_id) QUALIFY pick_rank <= 10
)"""

TOP_RECOMMENDATIONS_SQL = (
    f"WITH {PREDICTION_PIPELINE_CTES}, {_BY_NEIGHBOURS_CTE} SELECT * FROM by_neighbours"
)

COLD_START_RECOMMENDATIONS_SQL = f"""
WITH {CENTRED_RATING_CTES}, {RATING_COUNTS_CTE},
cold AS (SELECT user_id FROM user_profiles LEFT JOIN centred USING (user_id) GROUP BY ALL HAVING count(movie_id) < 5),
offers AS (SELECT * FROM cold, rating_counts WHERE movie_id IN (SELECT movie_id FROM movies))
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY rating_count DESC, movie_id))::INT AS pick_rank,
       movie_id, rating_count
FROM offers ANTI JOIN centred USING (user_id, movie_id) QUALIFY pick_rank <= 10"""

CONTENT_RECOMMENDATIONS_SQL = f"WITH {CENTRED_RATING_CTES}, {SIMILAR_MOVIES_CTES}, {_BY_CONTENT_CTES} SELECT * FROM by_content"

_HYBRID_CTES = f"""{SIMILAR_MOVIES_CTES}, {_BY_NEIGHBOURS_CTE}, {_BY_CONTENT_CTES},
fused AS (
    SELECT user_id, movie_id, n.pick_rank AS neighbour_rank, c.pick_rank AS content_rank,
           coalesce(1 / (60 + n.pick_rank), 0) + coalesce(1 / (60 + c.pick_rank), 0) AS score
    FROM by_neighbours n FULL JOIN by_content c USING (user_id, movie_id)
),
blended AS (
    SELECT user_id,
           (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 10) DESC, movie_id))::INT AS pick_rank,
           movie_id, neighbour_rank, content_rank, score
    FROM fused QUALIFY pick_rank <= 10
)"""

HYBRID_RECOMMENDATIONS_SQL = (
    f"WITH {PREDICTION_PIPELINE_CTES}, {_HYBRID_CTES} SELECT * FROM blended"
)

RECOMMENDER_COMPARISON_SQL = f"""
WITH {HOLDOUT_CTES}, {PREDICTIONS_CTE}, {_HYBRID_CTES},
targets AS (
    SELECT user_id, movie_id, true AS is_target FROM held JOIN users USING (user_id) SEMI JOIN movies USING (movie_id)
    WHERE rating > average
),
judged AS (SELECT user_id, count(*) AS target_count FROM targets GROUP BY user_id),
rated AS (SELECT movie_id, count(*) AS raters FROM training SEMI JOIN movies USING (movie_id) GROUP BY movie_id),
most_rated AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY raters DESC, movie_id) AS pick_rank, movie_id
    FROM (SELECT * FROM judged, rated) ANTI JOIN training USING (user_id, movie_id) QUALIFY pick_rank <= 10
),
offered AS (
    SELECT 'neighbours' AS method_name, user_id, pick_rank, movie_id FROM by_neighbours
    UNION ALL SELECT 'content', user_id, pick_rank, movie_id FROM by_content
    UNION ALL SELECT 'hybrid', user_id, pick_rank, movie_id FROM blended
    UNION ALL SELECT 'popular', user_id, pick_rank, movie_id FROM most_rated
),
outcomes AS (
    SELECT method_name, user_id, list(movie_id) AS listed, count(is_target) AS found,
           found / any_value(target_count) AS share, 1 / min(pick_rank) FILTER (is_target) AS reciprocal
    FROM offered JOIN judged USING (user_id) LEFT JOIN targets USING (user_id, movie_id) GROUP BY method_name, user_id
)
SELECT method_name, any_value(everybody) AS judged_users, count(user_id) AS served_users,
       coalesce(len(list_distinct(flatten(list(listed)))), 0) AS listed_movies,
       coalesce(sum(found), 0)::BIGINT AS found_targets, coalesce(sum(share), 0) / nullif(judged_users, 0) AS recall,
       coalesce(sum(reciprocal), 0) / nullif(judged_users, 0) AS mean_reciprocal_rank
FROM (VALUES ('neighbours'), ('content'), ('hybrid'), ('popular')) AS methods(method_name)
LEFT JOIN outcomes USING (method_name), (SELECT count(*) AS everybody FROM judged)
GROUP BY method_name"""

USER_TERM_PROFILES_SQL = f"""
WITH {CENTRED_RATING_CTES}, {TOP_TERMS_CTES},
affinities AS (
    SELECT user_id, term, count(*) AS movie_count, sum(diff * weight) AS affinity
    FROM centred JOIN top_terms USING (movie_id) GROUP BY ALL HAVING round(affinity, 6) > 0
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(affinity, 6) DESC, term))::INT AS term_rank,
       term, movie_count, affinity
FROM affinities QUALIFY term_rank <= 20"""
