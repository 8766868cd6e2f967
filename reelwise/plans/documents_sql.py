"""The document queries in DuckDB SQL. Names that do not end in ``_SQL`` are shared CTEs."""


def build_json_member_ctes(table: str, key: str) -> str:
    """Build CTEs that parse the JSON content of ``table``.

    ``<table>_objects`` holds the rows whose content is a JSON object, ``<table>_members`` their members (keeping the
    last occurrence of a duplicate key), and ``<table>_fields`` the extracted document fields.
    """
    return rf"""
{table}_objects AS MATERIALIZED (
    SELECT DISTINCT {key}, content_json FROM {table}
    WHERE CASE WHEN json_valid(content_json) THEN json_type(content_json) END = 'OBJECT'
      -- DuckDB also accepts trailing commas, NaN and Infinity, which are not JSON.
      AND NOT regexp_matches(regexp_replace(content_json, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}}]|nan|inf')
),
{table}_members AS MATERIALIZED (
    SELECT {key}, key, json_type(value) AS value_type,
           CASE json_type(value)
               WHEN 'VARCHAR' THEN [value ->> '$']
               WHEN 'ARRAY' THEN [e ->> '$' FOR e IN json_extract(value, '$[*]') IF json_type(e) = 'VARCHAR']
           END AS strings
    FROM {table}_objects, json_each(content_json)
    QUALIFY row_number() OVER (PARTITION BY {key}, key ORDER BY id DESC) = 1
),
{table}_fields AS (
    SELECT {key}, bool_or(key = 'abstract') AS has_abstract,
           any_value(strings[1]) FILTER (key = 'abstract' AND value_type = 'VARCHAR') AS abstract,
           any_value(strings) FILTER (key = 'subject') AS subject,
           any_value(strings) FILTER (key = 'starring') AS starring
    FROM {table}_objects LEFT JOIN {table}_members USING ({key})
    GROUP BY {key}
)"""


DOCUMENT_CTES = f"""{build_json_member_ctes("movie_content", "line_no")},
accepted_lines AS MATERIALIZED (
    SELECT line_no, movie_id, title, replace(genres, '|', ',') AS genres, abstract, subject, starring
    FROM movie_content JOIN movies USING (movie_id) JOIN movie_content_fields USING (line_no)
    WHERE has_abstract
),
docs AS MATERIALIZED (
    SELECT * EXCLUDE (line_no) FROM accepted_lines QUALIFY line_no = max(line_no) OVER (PARTITION BY movie_id)
)"""

UPDATE_CTES = f"""{build_json_member_ctes("document_updates", "update_no")},
accepted_updates AS MATERIALIZED (
    SELECT DISTINCT update_no, movie_id, title, replace(genres, '|', ',') AS genres, abstract, subject, starring
    FROM document_updates JOIN document_updates_fields USING (update_no)
    WHERE has_abstract AND movie_id IS NOT NULL
),
newest_updates AS (
    SELECT * EXCLUDE (update_no), count(*) OVER (PARTITION BY movie_id) AS doc_version, update_no AS last_update_no
    FROM accepted_updates QUALIFY update_no = max(update_no) OVER (PARTITION BY movie_id)
)"""

UPSERT_CTES = f"""{DOCUMENT_CTES}, {UPDATE_CTES},
upserted AS (
    SELECT * REPLACE (doc_version + (movie_id IN (SELECT movie_id FROM docs))::INT AS doc_version) FROM newest_updates
    UNION ALL
    SELECT *, 1, NULL FROM docs ANTI JOIN newest_updates USING (movie_id)
)"""

CATALOGUE_CONTENT_JOIN_SQL = """
SELECT line_no, movie_id, title, replace(genres, '|', ',') AS genres, content_json
FROM movie_content JOIN movies USING (movie_id)"""

MOVIE_DOCUMENTS_LOAD_SQL = f"WITH {DOCUMENT_CTES} SELECT * FROM docs"

SOURCE_FILES_AUDIT_SQL = "\nUNION ALL".join(
    f"""
SELECT '{table}.{column}' AS source_column, count(*) AS row_count, count(*) - count(id) AS null_rows,
       count(DISTINCT id) AS distinct_ids, count(id) FILTER (known IS NULL) AS unmatched_rows,
       count(DISTINCT id) FILTER (known IS NULL) AS unmatched_ids
FROM (SELECT {column} AS id FROM {table})
LEFT JOIN (SELECT DISTINCT {column} AS known FROM {reference_table}) ON id = known"""
    for table, column, reference_table in [
        ("movies", "movie_id", "movie_content"),
        ("movie_content", "movie_id", "movies"),
        ("ratings", "movie_id", "movies"),
        ("ratings", "user_id", "user_profiles"),
        ("user_profiles", "user_id", "ratings"),
    ]
)

REJECTED_DOCUMENTS_SQL = f"""
WITH {DOCUMENT_CTES}
SELECT line_no, movie_id,
       CASE WHEN movie_id IS NULL THEN 'no_id'
            WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
            WHEN line_no NOT IN (SELECT line_no FROM movie_content_objects) THEN 'bad_json'
            WHEN line_no NOT IN (SELECT line_no FROM accepted_lines) THEN 'no_abstract'
            ELSE 'replaced' END AS reason
FROM movie_content
WHERE line_no NOT IN (SELECT max(line_no) FROM accepted_lines GROUP BY movie_id)"""

CONTENT_SCHEMA_INFERENCE_SQL = f"""
WITH {build_json_member_ctes("movie_content", "line_no")}
SELECT key AS key_name,
       CASE WHEN value_type = 'VARCHAR' THEN 'string'
            WHEN value_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(coalesce(value_type, 'null')) END AS json_type,
       count(*) AS line_count,
       coalesce(sum(len(strings)), 0)::BIGINT AS string_values,
       coalesce(sum(len([s FOR s IN strings IF length(s) > 256])), 0)::BIGINT AS long_values
FROM movie_content_members GROUP BY ALL"""

FIRST_DOCUMENTS_LOAD_SQL = f"""
WITH {DOCUMENT_CTES}
SELECT line_no, movie_id, title, genres, abstract, concat('Loading movie ', movie_id, ':', title) AS message
FROM accepted_lines ORDER BY line_no LIMIT 5"""

DOCUMENT_UPSERT_SQL = f"WITH {UPSERT_CTES} SELECT * FROM upserted"

DOCUMENT_LOOKUP_SQL = f"""
WITH {DOCUMENT_CTES}
SELECT request_id, r.movie_id, d.movie_id IS NOT NULL AS is_found, title, genres, abstract, subject, starring
FROM like_requests r LEFT JOIN docs d ON r.movie_id = d.movie_id"""
