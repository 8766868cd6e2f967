"""The search and more-like-this queries in DuckDB SQL, written as plain joins without any pruning."""

from reelwise.plans.text_sql import (
    ABSTRACT_INDEX_CTES,
    ALL_FIELDS,
    ANALYSIS_CTES,
    KEYWORD_FIELDS,
    SEARCH_FIELDS,
    build_index_ctes,
    build_page_texts_sql,
)

QUERY_TEXTS_SQL = """
    SELECT kind, search_id, field_name, if(field_name = 'genres', 'comma', 'english'), query_text
    FROM saved_searches WHERE kind IN ('match', 'phrase') AND field_name IN ('title', 'abstract', 'genres')"""

QUERY_TERM_CTES = """
match_terms AS (SELECT DISTINCT id AS search_id, field_name, term FROM tokens WHERE source = 'match'),
phrase_terms AS (
    SELECT id AS search_id, field_name, term, pos - min(pos) OVER (PARTITION BY id) AS distance,
           count(*) OVER (PARTITION BY id) AS phrase_length
    FROM tokens WHERE source = 'phrase'
),
phrase_starts AS (
    SELECT search_id, field_name, id, pos - distance AS start
    FROM phrase_terms JOIN tokens USING (field_name, term)
    WHERE source NOT IN ('match', 'phrase')
    GROUP BY ALL HAVING count(*) = max(phrase_length)
)"""

HIT_CTES = f"""{build_index_ctes(SEARCH_FIELDS, QUERY_TEXTS_SQL)}, {QUERY_TERM_CTES},
hits AS (
    SELECT search_id, movie_id, sum(idf * tf_norm) AS score, count(*) OVER (PARTITION BY search_id) AS total_hits,
           (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, movie_id))::INT AS hit_rank
    FROM match_terms JOIN postings USING (field_name, term) GROUP BY search_id, movie_id
)"""

MATCH_SEARCH_SQL = f"WITH {HIT_CTES} SELECT search_id, hit_rank, movie_id, score, total_hits FROM hits WHERE hit_rank <= 10"

MATCH_EXPLAIN_SQL = f"""
WITH {HIT_CTES}
SELECT search_id, movie_id, term, term_freq, doc_freq, doc_count, doc_length, avg_length, idf, tf_norm,
       idf * tf_norm AS term_score
FROM match_terms JOIN postings USING (field_name, term) JOIN hits USING (search_id, movie_id)
WHERE hit_rank <= 10"""

CLICKED_HITS_EXPLAIN_SQL = f"""
WITH {HIT_CTES}
SELECT search_id, movie_id, term, term_freq, doc_freq, doc_count, doc_length, avg_length, idf, tf_norm,
       idf * tf_norm AS term_score
FROM match_terms JOIN postings USING (field_name, term) SEMI JOIN result_clicks USING (search_id, movie_id)"""

_GENRE_QUERIES_SQL = """
    SELECT 'match', search_id, 'genres.' || analyzer, analyzer, query_text
    FROM saved_searches, unnest(['comma', 'standard']) AS analyzers(analyzer)"""

GENRE_MATCH_BY_ANALYZER_SQL = f"""
WITH {build_index_ctes({"genres.comma": "comma", "genres.standard": "standard"}, _GENRE_QUERIES_SQL)}, {QUERY_TERM_CTES},
found AS (
    SELECT search_id, movie_id, bool_or(field_name = 'genres.comma') AS comma,
           bool_or(field_name = 'genres.standard') AS standard
    FROM match_terms JOIN postings USING (field_name, term) GROUP BY ALL
)
SELECT search_id, count(*) FILTER (comma) AS comma_hits, count(*) FILTER (standard) AS standard_hits,
       count(*) FILTER (comma AND standard) AS both_hits
FROM saved_searches LEFT JOIN found USING (search_id)
WHERE kind = 'match' AND field_name = 'genres' GROUP BY search_id"""

PHRASE_SEARCH_SQL = f"""
WITH {HIT_CTES},
phrase_idfs AS (
    SELECT search_id, sum(idf) AS idf
    FROM phrase_terms JOIN (SELECT DISTINCT field_name, term, idf FROM postings) USING (field_name, term) GROUP BY ALL
),
phrase_hits AS (
    SELECT search_id, movie_id, phrase_freq,
           idf * 2.2 * phrase_freq / (phrase_freq + 1.2 * (0.25 + 0.75 * doc_length / avg_length)) AS score
    FROM (SELECT search_id, field_name, id AS movie_id, count(*) AS phrase_freq FROM phrase_starts GROUP BY ALL)
    JOIN (SELECT DISTINCT movie_id, field_name, doc_length, avg_length FROM postings) USING (movie_id, field_name)
    JOIN phrase_idfs USING (search_id)
)
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, movie_id))::INT AS hit_rank,
       movie_id, phrase_freq, score, count(*) OVER (PARTITION BY search_id) AS total_hits
FROM phrase_hits QUALIFY hit_rank <= 10"""

EXACT_VALUE_SEARCH_SQL = f"""
WITH {build_index_ctes(KEYWORD_FIELDS)}
SELECT search_id, movie_id, title
FROM saved_searches JOIN postings USING (field_name) JOIN docs USING (movie_id)
WHERE kind = 'exact' AND term = query_text"""

SEARCH_FACETS_SQL = f"""
WITH {HIT_CTES},
facet_values AS (
    SELECT movie_id, 'genres' AS facet, term AS facet_value FROM postings WHERE field_name = 'genres'
    UNION SELECT movie_id, 'subject', unnest(subject) FROM docs
    UNION SELECT movie_id, 'starring', unnest(starring) FROM docs
)
SELECT search_id, facet,
       (row_number() OVER (PARTITION BY search_id, facet ORDER BY count(*) DESC, facet_value))::INT AS value_rank,
       facet_value, count(*) AS hit_count
FROM hits JOIN facet_values USING (movie_id) GROUP BY search_id, facet, facet_value QUALIFY value_rank <= 10"""

PAGE_SEARCH_SQL = f"""
WITH texts AS (
    {build_page_texts_sql("movie_pages", "english")}
    UNION ALL SELECT kind, search_id, 'page', 'english', query_text FROM saved_searches WHERE kind = 'match'
), {ANALYSIS_CTES}, {QUERY_TERM_CTES},
page_terms AS (
    SELECT id AS page_id, term, sum(if(field_name = 'h1', 3, 1))::DOUBLE AS tf,
           sum(tf) OVER (PARTITION BY id) AS dl, count(*) OVER (PARTITION BY term) AS df,
           count(DISTINCT id) OVER () AS n, sum(tf) OVER () / n AS avgdl
    FROM tokens WHERE source = 'pages' GROUP BY id, term
),
page_hits AS (
    SELECT search_id, page_id,
           sum(ln(1 + (n - df + 0.5::DOUBLE) / (df + 0.5))
               * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
    FROM match_terms JOIN page_terms USING (term) GROUP BY ALL
)
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, page_id))::INT AS hit_rank,
       page_id, score
FROM page_hits QUALIFY hit_rank <= 10"""

# Expects a ``likes`` CTE with one row per query: (query_id, movie_id, field_names, min_term_freq, max_query_terms).
_MORE_LIKE_THIS_CTES = """
chosen_terms AS (
    SELECT query_id, movie_id, field_name, term, term_freq, doc_freq,
           term_freq * (1 + ln((doc_count + 1) / (doc_freq + 1))) AS interest,
           (row_number() OVER (PARTITION BY query_id, field_name ORDER BY round(interest, 6) DESC, term))::INT
               AS term_rank
    FROM likes JOIN postings USING (movie_id)
    WHERE (field_names IS NULL OR list_contains(field_names, field_name))
      AND term_freq >= min_term_freq AND doc_freq >= 5
    QUALIFY term_rank <= max_query_terms
),
query_sizes AS (SELECT query_id, count(*)::INT AS query_terms FROM chosen_terms GROUP BY query_id),
like_hits AS (
    SELECT query_id, p.movie_id AS similar_id, count(*)::INT AS matched_terms, sum(idf * tf_norm) AS score,
           count(*) OVER (PARTITION BY query_id) AS total_hits,
           (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, similar_id))::INT AS hit_rank
    FROM chosen_terms q JOIN postings p USING (field_name, term) JOIN query_sizes USING (query_id)
    WHERE p.movie_id != q.movie_id
    GROUP BY query_id, p.movie_id, query_terms HAVING matched_terms >= greatest(1, 3 * query_terms // 10)
),
best_likes AS (
    SELECT query_id, hit_rank, similar_id, title, matched_terms, score, total_hits
    FROM like_hits JOIN docs ON movie_id = similar_id WHERE hit_rank <= 10
)"""

_MORE_LIKE_THIS_ALL_MOVIES_CTES = f"""
likes AS (
    SELECT movie_id AS query_id, movie_id, NULL::VARCHAR[] AS field_names, 1 AS min_term_freq, 10 AS max_query_terms
    FROM docs
), {_MORE_LIKE_THIS_CTES}"""

SIMILAR_MOVIES_CTES = f"{build_index_ctes({'abstract': 'english', 'starring': 'list'})}, {_MORE_LIKE_THIS_ALL_MOVIES_CTES}"

SIMILAR_QUERY_TERMS_SQL = f"""
WITH {SIMILAR_MOVIES_CTES}
SELECT movie_id, field_name, term_rank, term, term_freq, doc_freq, interest FROM chosen_terms"""

SIMILAR_MOVIES_SQL = f"""
WITH {SIMILAR_MOVIES_CTES}
SELECT query_id AS movie_id, hit_rank, similar_id, title, matched_terms, score FROM best_likes"""

SIMILAR_BY_ABSTRACT_SQL = f"""
WITH {ABSTRACT_INDEX_CTES}, {_MORE_LIKE_THIS_ALL_MOVIES_CTES},
lists AS (
    SELECT query_id AS movie_id, total_hits, list(similar_id ORDER BY hit_rank) AS similar_ids,
           list(coalesce(title, '') ORDER BY hit_rank) AS titles
    FROM best_likes GROUP BY ALL
)
SELECT movie_id, coalesce(total_hits, 0) AS total_hits, coalesce(similar_ids, []) AS similar_ids,
       coalesce(titles, []) AS titles
FROM docs LEFT JOIN lists USING (movie_id)"""

SIMILAR_ON_REQUEST_SQL = f"""
WITH {build_index_ctes(ALL_FIELDS)},
likes AS (
    SELECT request_id AS query_id, movie_id, field_names, coalesce(min_term_freq, 1) AS min_term_freq,
           coalesce(max_query_terms, 10) AS max_query_terms
    FROM like_requests
), {_MORE_LIKE_THIS_CTES}
SELECT query_id AS request_id, hit_rank, similar_id, title, matched_terms, score FROM best_likes"""

SIMILAR_PARAMETER_SWEEP_SQL = f"""
WITH {ABSTRACT_INDEX_CTES},
likes AS (
    SELECT [movie_id, min_term_freq, max_query_terms] AS query_id, movie_id, ['abstract'] AS field_names,
           min_term_freq, max_query_terms
    FROM docs, unnest([1, 2, 3]) AS freqs(min_term_freq), unnest([5, 10, 25]) AS limits(max_query_terms)
    WHERE movie_id IN (SELECT movie_id FROM like_requests)
), {_MORE_LIKE_THIS_CTES},
outcomes AS (
    SELECT h.query_id, max(h.total_hits) AS total_hits, arg_min(h.similar_id, h.hit_rank) AS best_id,
           arg_min(h.score, h.hit_rank) AS best_score, count(usual.similar_id)::INT AS kept_hits
    FROM best_likes h
    LEFT JOIN best_likes usual ON usual.query_id = [h.query_id[1], 1, 10] AND usual.similar_id = h.similar_id
    GROUP BY h.query_id
)
SELECT movie_id, min_term_freq, max_query_terms, coalesce(query_terms, 0) AS query_terms,
       coalesce(total_hits, 0) AS total_hits, best_id, best_score, coalesce(kept_hits, 0) AS kept_hits
FROM likes LEFT JOIN query_sizes USING (query_id) LEFT JOIN outcomes USING (query_id)"""
