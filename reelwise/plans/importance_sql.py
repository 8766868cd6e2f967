"""The click and paid class queries in DuckDB SQL."""

from reelwise.plans.search_sql import HIT_CTES

VALID_BOOSTS_CTE = """
valid_boosts AS (
    SELECT *, paid_at + INTERVAL 672 HOURS AS ends_at FROM paid_boosts
    WHERE movie_id IS NOT NULL AND paid_at IS NOT NULL AND boost_class IN (1, 2, 3)
)"""

SIGNAL_CTES = f"""{VALID_BOOSTS_CTE},
clock AS (SELECT max(received_at) AS now FROM result_clicks),
periods AS (
    SELECT period_name, now, date_trunc(unit, now AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS start
    FROM clock,
         (VALUES ('today', 'day'), ('week', 'week'), ('month', 'month'), ('all', 'day')) AS units(period_name, unit)
),
period_counts AS (
    SELECT movie_id, period_name,
           count(DISTINCT click_id) FILTER (period_name = 'all' OR clicked_at BETWEEN start AND now) AS click_count
    FROM movies LEFT JOIN result_clicks USING (movie_id), periods GROUP BY ALL
),
importances AS (
    SELECT *, coalesce((click_count - min(click_count) OVER period)
                       / nullif(max(click_count) OVER period - min(click_count) OVER period, 0), 0) AS importance
    FROM period_counts WINDOW period AS (PARTITION BY period_name)
),
classes AS (
    SELECT movie_id, coalesce(max(boost_class), 0) AS paid_class, count(boost_id) AS active_boosts,
           first(ends_at ORDER BY boost_class DESC, ends_at DESC) AS expires_at
    FROM movies LEFT JOIN (SELECT * FROM valid_boosts, clock WHERE paid_at <= now AND now < ends_at) USING (movie_id)
    GROUP BY movie_id
)"""

CLICK_IMPORTANCE_SQL = f"""
WITH {SIGNAL_CTES}
SELECT movie_id, click_count, importance FROM importances WHERE period_name = 'all'"""

CLICK_IMPORTANCE_PERIODS_SQL = f"WITH {SIGNAL_CTES} SELECT * FROM importances"

PAID_IMPORTANCE_SQL = f"WITH {SIGNAL_CTES} SELECT * FROM classes"

PAID_CLASS_TIMELINE_SQL = f"""
WITH {VALID_BOOSTS_CTE},
instants AS (SELECT DISTINCT movie_id, unnest([paid_at, ends_at]) AS instant FROM valid_boosts),
changes AS (
    SELECT movie_id, instant, max(if(paid_at <= instant AND instant < ends_at, boost_class, 0)) AS paid_class
    FROM instants JOIN valid_boosts USING (movie_id) GROUP BY movie_id, instant
    QUALIFY paid_class != lag(paid_class, 1, 0) OVER (PARTITION BY movie_id ORDER BY instant)
)
SELECT movie_id, instant AS valid_from,
       lead(instant) OVER (PARTITION BY movie_id ORDER BY instant) AS valid_to, paid_class
FROM changes QUALIFY paid_class > 0"""

IMPORTANCE_RANKED_SEARCH_SQL = f"""
WITH {HIT_CTES}, {SIGNAL_CTES},
boosted AS (
    SELECT search_id, movie_id, score AS text_score, importance, paid_class,
           score * (1 + importance) * (1 + paid_class) AS score
    FROM hits JOIN importances USING (movie_id) JOIN classes USING (movie_id) WHERE period_name = 'all'
)
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, movie_id))::INT AS hit_rank,
       movie_id, text_score, importance, paid_class, score
FROM boosted QUALIFY hit_rank <= 10"""

SEARCH_CLICK_RANKS_SQL = f"""
WITH {HIT_CTES},
clicks AS (SELECT DISTINCT click_id, search_id, movie_id FROM result_clicks WHERE movie_id IS NOT NULL)
SELECT search_id, count(click_id) AS click_count, count(hit_rank) AS hit_clicks,
       count(*) FILTER (hit_rank <= 10) AS top_clicks,
       avg(coalesce(1 / hit_rank, 0)) FILTER (click_id IS NOT NULL) AS mean_reciprocal_rank
FROM saved_searches LEFT JOIN (SELECT * FROM clicks LEFT JOIN hits USING (search_id, movie_id)) USING (search_id)
WHERE kind = 'match' AND field_name IN ('title', 'abstract', 'genres') GROUP BY search_id"""
