"""DuckDB SQL reference versions of the similarity and prediction queries, computed by brute force over all pairs."""

from reelwise.plans.ratings_sql import (
    CENTRED_RATING_CTES,
    UPLOAD_CTES,
    USABLE_RATINGS_CTE,
    build_centred_cte,
)


def build_edges_cte(
    centred_table: str,
    cte_name: str = "edges",
    member: str = "user_id",
    context: str = "movie_id",
) -> str:
    """Build a CTE with the cosine of each member pair that shares a context, in both directions and with self-pairs."""
    return f"""
{cte_name} AS MATERIALIZED (
    SELECT a.{member}, b.{member} AS neighbour_id, count(*) AS common,
           round(sum(a.diff * b.diff) / nullif(sqrt(sum(a.diff * a.diff) * sum(b.diff * b.diff)), 0), 10) + 0 AS cosine,
           coalesce(cosine, 0) AS similarity
    FROM {centred_table} a JOIN {centred_table} b USING ({context}) GROUP BY a.{member}, b.{member}
)"""


_NEIGHBOUR_CTES = f"""{build_edges_cte("centred")},
users AS (SELECT DISTINCT user_id, average FROM centred),
others AS (SELECT * FROM edges WHERE user_id != neighbour_id),
nearest AS MATERIALIZED (
    SELECT user_id,
           (row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, neighbour_id))::INT AS neighbour_rank,
           neighbour_id, similarity
    FROM (
        SELECT a.user_id, b.user_id AS neighbour_id, coalesce(similarity, 0) AS similarity
        FROM users a JOIN users b ON a.user_id != b.user_id
        LEFT JOIN edges e ON e.user_id = a.user_id AND e.neighbour_id = b.user_id
    )
    QUALIFY neighbour_rank <= 10
),
reliable AS MATERIALIZED (
    SELECT user_id,
           (row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, neighbour_id))::INT AS neighbour_rank,
           neighbour_id, common AS common_movies, similarity
    FROM others WHERE common >= 5 AND similarity > 0 QUALIFY neighbour_rank <= 10
)"""

NEIGHBOURS = f"{CENTRED_RATING_CTES}, {_NEIGHBOUR_CTES}"


def _build_prediction_sql(neighbours_table: str) -> str:
    return f"""
    SELECT n.user_id, v.movie_id, count(*)::INT AS voters,
           round(u.average + sum(similarity * diff) / sum(abs(similarity)), 10) AS prediction
    FROM {neighbours_table} n JOIN users u USING (user_id) JOIN centred v ON v.user_id = neighbour_id
    WHERE similarity != 0 GROUP BY n.user_id, v.movie_id, u.average"""


PREDICTIONS_CTE = f"""
predictions AS (SELECT * FROM ({_build_prediction_sql("nearest")}) SEMI JOIN movies USING (movie_id))"""

PREDICTION_PIPELINE_CTES = f"{NEIGHBOURS}, {PREDICTIONS_CTE}"

USER_SIMILARITY_EXPORT_SQL = f"""
WITH {NEIGHBOURS}
SELECT user_id AS first_user, neighbour_id AS second_user, common AS common_movies, similarity
FROM edges WHERE user_id < neighbour_id"""

RATING_PREDICTIONS_SQL = f"WITH {PREDICTION_PIPELINE_CTES} SELECT * FROM predictions"

REQUESTED_PREDICTIONS_SQL = f"""
WITH {PREDICTION_PIPELINE_CTES},
requests AS (SELECT DISTINCT user_id, movie_id FROM result_clicks WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
SELECT user_id, movie_id,
       CASE WHEN average IS NULL THEN 'unknown_user'
            WHEN movies.movie_id IS NULL THEN 'unknown_movie'
            WHEN p.voters > 0 THEN 'neighbours' ELSE 'user_mean' END AS basis,
       coalesce(p.voters, 0) AS voters, if(basis = 'user_mean', round(average, 10), p.prediction) AS prediction
FROM requests LEFT JOIN users USING (user_id) LEFT JOIN movies USING (movie_id)
LEFT JOIN predictions p USING (user_id, movie_id)"""

USER_SIMILARITY_WITH_SELF_SQL = f"""
WITH {NEIGHBOURS}
SELECT user_id AS first_user, neighbour_id AS second_user, common AS common_movies, cosine AS similarity
FROM edges WHERE user_id <= neighbour_id"""

USER_PAIR_CENSUS_SQL = f"""
WITH {NEIGHBOURS}
SELECT user_id, count(*) FILTER (similarity > 0) AS positive_users, count(*) FILTER (similarity < 0) AS negative_users,
       count(*) FILTER (similarity = 0) AS zero_users,
       (SELECT count(*) FROM users) - 1 - count(neighbour_id) AS unrelated_users,
       count(*) FILTER (common = 1) AS single_movie_users
FROM users LEFT JOIN others USING (user_id) GROUP BY user_id"""

NEAREST_USERS_SQL = f"WITH {NEIGHBOURS} SELECT * FROM nearest"

NEIGHBOUR_LISTS_SQL = f"""
WITH {NEIGHBOURS}
SELECT user_id, count(*) AS degree, list(neighbour_id ORDER BY similarity DESC, neighbour_id) AS neighbour_ids,
       max(similarity) AS best_similarity, min(similarity) AS worst_similarity
FROM others GROUP BY user_id"""

NEIGHBOUR_LIST_CHUNKS_SQL = f"""
WITH {NEIGHBOURS},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, neighbour_id) - 1 AS place,
           count(*) OVER (PARTITION BY user_id) AS degree
    FROM others
)
SELECT user_id, place // 1000 AS chunk_no, degree, list(neighbour_id ORDER BY place) AS neighbour_ids,
       list(similarity ORDER BY place) AS similarities
FROM placed GROUP BY ALL"""

USER_RATING_PROFILE_CHUNKS_SQL = f"""
WITH {CENTRED_RATING_CTES},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY movie_id) - 1 AS place,
           count(*) OVER (PARTITION BY user_id) AS movie_count
    FROM centred
)
SELECT user_id, place // 1000 AS chunk_no, average, movie_count,
       list(struct_pack(movie_id, rating, diff) ORDER BY place) AS rated
FROM placed GROUP BY ALL"""

RELIABLE_NEIGHBOURS_SQL = f"WITH {NEIGHBOURS} SELECT * FROM reliable"

SIMILARITY_REFRESH_SQL = f"""
WITH {NEIGHBOURS}, {UPLOAD_CTES},
all_rows AS (
    SELECT [0, line_no] AS line_no, user_id, movie_id, rating FROM usable
    UNION ALL SELECT [1, line_id], user_id, movie_id, rating FROM uploaded
), {build_centred_cte("all_rows", "new_centred")}, {build_edges_cte("new_centred", "new_edges")}
SELECT user_id AS first_user, neighbour_id AS second_user, new_edges.common AS common_movies,
       edges.similarity AS old_similarity, new_edges.similarity AS new_similarity
FROM new_edges LEFT JOIN edges USING (user_id, neighbour_id)
WHERE user_id < neighbour_id
  AND (user_id IN (SELECT user_id FROM uploaded) OR neighbour_id IN (SELECT user_id FROM uploaded))"""

MOVIE_NEIGHBOURS_SQL = f"""
WITH {CENTRED_RATING_CTES}, {build_edges_cte("centred", member="movie_id", context="user_id")}
SELECT movie_id,
       (row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, neighbour_id))::INT AS neighbour_rank,
       neighbour_id, common AS common_users, similarity
FROM edges WHERE movie_id != neighbour_id AND common >= 5 AND similarity > 0 QUALIFY neighbour_rank <= 10"""

HOLDOUT_CTES = f"""{USABLE_RATINGS_CTE}, {build_centred_cte("usable", "latest")},
held AS (
    SELECT line_no, user_id, movie_id, rating FROM latest
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) <= count(*) OVER (PARTITION BY user_id) // 5
),
training AS (SELECT line_no, user_id, movie_id, rating FROM latest ANTI JOIN held USING (line_no)),
{build_centred_cte("training")}, {_NEIGHBOUR_CTES}"""

_HOLDOUT_ERRORS_SQL = "\nUNION ALL".join(
    f"""
SELECT '{method}' AS method_name, count(*) AS held_out, count(prediction) AS covered,
       sqrt(avg((coalesce(prediction, average) - rating) ** 2)) AS rmse,
       avg(abs(coalesce(prediction, average) - rating)) AS mae
FROM held JOIN users USING (user_id) LEFT JOIN ({_build_prediction_sql(method)}) USING (user_id, movie_id)"""
    for method in ("user_mean", "nearest", "reliable")
)

PREDICTION_HOLDOUT_ERROR_SQL = f"WITH {HOLDOUT_CTES}, user_mean AS (SELECT * FROM reliable WHERE false) {_HOLDOUT_ERRORS_SQL}"

TASTE_COMMUNITIES_SQL = f"""
WITH RECURSIVE {NEIGHBOURS},
links AS MATERIALIZED (SELECT user_id, neighbour_id FROM others WHERE common >= 5 AND similarity >= 0.8::DOUBLE),
reached(origin, user_id) AS (
    SELECT user_id, user_id FROM users WHERE user_id NOT IN (SELECT user_id FROM links WHERE neighbour_id < user_id)
    UNION SELECT origin, neighbour_id FROM reached JOIN links USING (user_id) WHERE neighbour_id > origin
)
SELECT user_id, min(origin) AS community_id, count(*) OVER (PARTITION BY min(origin)) AS community_size
FROM reached GROUP BY user_id"""

_INFLUENCE_STEP_CTES = ",".join(f"""
influence_{step + 1} AS MATERIALIZED (
    SELECT user_id, 0.15 / n + 0.85 * (coalesce(received, 0) + spread / n) AS influence
    FROM users LEFT JOIN (
        SELECT neighbour_id AS user_id, sum(influence * share) AS received
        FROM shares JOIN influence_{step} USING (user_id) GROUP BY neighbour_id
    ) USING (user_id), population,
    (SELECT coalesce(sum(influence), 0) AS spread FROM influence_{step} ANTI JOIN shares USING (user_id))
)""" for step in range(20))

NEIGHBOUR_INFLUENCE_SQL = f"""
WITH {NEIGHBOURS},
population AS (SELECT count(*)::DOUBLE AS n FROM users),
shares AS (SELECT *, similarity / sum(similarity) OVER (PARTITION BY user_id) AS share FROM reliable),
influence_0 AS (SELECT user_id, 1 / n AS influence FROM users, population), {_INFLUENCE_STEP_CTES}
SELECT i.user_id, count(r.user_id) AS followers, influence
FROM influence_20 i LEFT JOIN reliable r ON r.neighbour_id = i.user_id GROUP BY i.user_id, influence"""
