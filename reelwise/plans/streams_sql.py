"""The expected final output of each streaming job, as batch queries in DuckDB SQL."""

from reelwise.plans.documents_sql import UPDATE_CTES
from reelwise.plans.importance_sql import VALID_BOOSTS_CTE
from reelwise.plans.ratings_sql import (
    POPULAR_MOVIES_SQL,
    UPLOAD_CTES,
    USABLE_RATINGS_CTE,
)
from reelwise.plans.search_sql import QUERY_TERM_CTES, QUERY_TEXTS_SQL
from reelwise.plans.text_sql import ANALYSIS_CTES, SEARCH_FIELDS, build_field_texts_sql

STREAM_DOCUMENT_UPSERTS_SQL = f"WITH {UPDATE_CTES} SELECT * FROM newest_updates"

STREAM_SEARCH_ALERTS_SQL = f"""
WITH {UPDATE_CTES},
texts AS ({build_field_texts_sql("accepted_updates", SEARCH_FIELDS, "update_no")} UNION ALL {QUERY_TEXTS_SQL}),
{ANALYSIS_CTES}, {QUERY_TERM_CTES},
alerts AS (
    SELECT id AS update_no, search_id FROM phrase_starts
    UNION SELECT id, search_id FROM match_terms JOIN tokens USING (field_name, term) WHERE source = 'accepted_updates'
)
SELECT update_no, search_id, movie_id FROM alerts JOIN accepted_updates USING (update_no)"""

STREAM_RATINGS_INGEST_SQL = f"""
WITH {UPLOAD_CTES}
SELECT user_id, movie_id, rating, rated_at, line_id AS last_line_id, count(*) OVER pair AS line_count
FROM uploaded WINDOW pair AS (PARTITION BY user_id, movie_id) QUALIFY line_id = max(line_id) OVER pair"""

STREAM_USER_MEANS_SQL = f"""
WITH {USABLE_RATINGS_CTE}
SELECT user_id, count(*) AS rating_count, avg(rating) AS average, max(rated_at) AS last_rated_at
FROM usable GROUP BY user_id"""

STREAM_POPULAR_MOVIES_SQL = POPULAR_MOVIES_SQL

STREAM_DAILY_CLICKS_SQL = """
SELECT (clicked_at AT TIME ZONE 'UTC')::DATE AS click_date, movie_id, count(DISTINCT click_id) AS click_count,
       click_count / max(click_count) OVER (PARTITION BY click_date) AS share
FROM result_clicks WHERE movie_id IS NOT NULL AND received_at <= clicked_at + INTERVAL 24 HOURS
GROUP BY click_date, movie_id"""

STREAM_PAID_CLICKS_SQL = f"""
WITH {VALID_BOOSTS_CTE},
covered AS (
    SELECT click_id, movie_id, clicked_at, max(boost_class) AS paid_class
    FROM result_clicks JOIN valid_boosts USING (movie_id)
    WHERE paid_at <= clicked_at AND clicked_at < ends_at GROUP BY ALL
)
SELECT movie_id, paid_class, count(*) AS click_count, max(clicked_at) AS last_clicked_at FROM covered GROUP BY ALL"""
