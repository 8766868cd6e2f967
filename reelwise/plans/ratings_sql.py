"""The rating queries in DuckDB SQL."""


def _parse_rating_expr(text_expr: str) -> str:
    is_number = rf"regexp_full_match({text_expr}, ' *-?[0-9]{{1,9}}(\.[0-9]+)? *')"
    return f"CASE WHEN {is_number} THEN split_part({text_expr}, '.', 1)::INT END"


USABLE_RATINGS_CTE = f"""
usable AS MATERIALIZED (
    SELECT * FROM (SELECT * REPLACE ({_parse_rating_expr("rating")} AS rating) FROM ratings)
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
)"""


def build_centred_cte(source_table: str, cte_name: str = "centred") -> str:
    """Build a CTE of the latest rating per user and movie, with the user's mean and the deviation from it.

    ``source_table`` must hold only valid ratings. The mean is computed before deduplication.
    """
    return f"""
{cte_name} AS MATERIALIZED (
    SELECT *, avg(rating) OVER (PARTITION BY user_id) AS average, rating - average AS diff
    FROM {source_table} QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id, movie_id)
)"""


CENTRED_RATING_CTES = f"{USABLE_RATINGS_CTE}, {build_centred_cte('usable')}"

_FOUR_FIELD_CSV_PATTERN = "^" + ",".join(['((?:[^,"]|"[^"]*")*)'] * 4) + "$"

UPLOAD_CTES = rf"""
upload_cells AS (
    SELECT line_id, regexp_replace(line_text, '\r$', '') AS line,
           [regexp_replace(trim(cell, ' '), '(?s)^"(.*)"$', '\1') FOR cell IN [
               regexp_extract(line, '{_FOUR_FIELD_CSV_PATTERN}', 1), regexp_extract(line, '{_FOUR_FIELD_CSV_PATTERN}', 2),
               regexp_extract(line, '{_FOUR_FIELD_CSV_PATTERN}', 3), regexp_extract(line, '{_FOUR_FIELD_CSV_PATTERN}', 4)]] AS cells,
           CASE WHEN coalesce(line, '') = '' THEN 'blank'
                WHEN line = 'user_id,movie_id,rating,timestamp' THEN 'header'
                WHEN NOT regexp_matches(line, '{_FOUR_FIELD_CSV_PATTERN}') THEN 'malformed'
                WHEN NOT regexp_full_match(cells[1], '[0-9]{{1,18}}') THEN 'bad_id'
                WHEN NOT regexp_full_match(cells[2], '[0-9]{{1,18}}') THEN 'bad_id'
                WHEN {_parse_rating_expr("cells[3]")} IS NULL THEN 'bad_rating' ELSE 'ok' END AS status
    FROM rating_uploads
),
uploaded AS MATERIALIZED (
    SELECT line_id, try_cast(cells[1] AS BIGINT) AS user_id, try_cast(cells[2] AS BIGINT) AS movie_id,
           {_parse_rating_expr("cells[3]")} AS rating,
           CASE WHEN regexp_full_match(cells[4], '[0-9]{{1,10}}') THEN to_timestamp(cells[4]::BIGINT) END AS rated_at
    FROM upload_cells WHERE status = 'ok'
)"""

RATING_COUNTS_CTE = """
rating_counts AS (SELECT movie_id, count(*) AS rating_count FROM ratings WHERE movie_id IS NOT NULL GROUP BY ALL)"""

POPULAR_MOVIES_SQL = f"""
WITH {RATING_COUNTS_CTE}
SELECT *, rating_count / max(rating_count) OVER () AS share FROM rating_counts QUALIFY share > 0.25 ORDER BY movie_id"""

POPULAR_MOVIES_BY_GENRE_SQL = f"""
WITH {RATING_COUNTS_CTE},
listed AS (SELECT DISTINCT unnest(string_split(replace(genres, '|', ','), ',')) AS genre, movie_id, title FROM movies)
SELECT *, rating_count / max(rating_count) OVER (PARTITION BY genre) AS share
FROM listed JOIN rating_counts USING (movie_id) WHERE genre != '' QUALIFY share > 0.25"""

RATINGS_CSV_INGEST_SQL = f"""
WITH {UPLOAD_CTES}
SELECT line_id, status, user_id, movie_id, rating, rated_at FROM upload_cells LEFT JOIN uploaded USING (line_id)"""

RATINGS_MERGE_SQL = f"""
WITH {CENTRED_RATING_CTES}, {UPLOAD_CTES},
latest AS (SELECT * FROM uploaded QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id, movie_id))
SELECT user_id, movie_id, coalesce(latest.rating, centred.rating) AS rating,
       if(line_id IS NULL, centred.rated_at, latest.rated_at) AS rated_at,
       CASE WHEN line_id IS NULL THEN 'kept' WHEN line_no IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome
FROM centred FULL JOIN latest USING (user_id, movie_id)"""

USER_MEANS_SQL = f"""
WITH {USABLE_RATINGS_CTE}
SELECT user_id, count(*) AS rating_count, avg(rating) AS average FROM usable GROUP BY user_id"""

CENTERED_RATINGS_SQL = f"WITH {CENTRED_RATING_CTES} SELECT user_id, movie_id, rating, average, diff FROM centred"

USER_RATING_PROFILES_SQL = f"""
WITH {CENTRED_RATING_CTES}
SELECT user_id, average, count(*) AS movie_count, list(struct_pack(movie_id, rating, diff) ORDER BY movie_id) AS rated
FROM centred GROUP BY user_id, average"""
