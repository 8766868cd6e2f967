"""DuckDB SQL equivalents of the text analysis and index queries.

Each query defines its input as a ``texts`` CTE (source, id, field_name, analyzer, text), from which ``ANALYSIS_CTES``
derives ``tokens`` and ``postings``.
"""

from reelwise.plans.documents_sql import DOCUMENT_CTES, UPSERT_CTES

# The standard short list of English stop words.
STOP_WORDS_CTE = """
stop_words AS (
    SELECT unnest(string_split('a an and are as at be but by for if in into is it no not of on or such that the '
                               || 'their then there these they this to was will with', ' ')) AS word
)"""

TOKENIZE_CTES = r"""
pieces AS (
    SELECT source, id, field_name, analyzer,
           CASE analyzer WHEN 'whitespace' THEN regexp_extract_all(text, '[^ \t\n\v\f\r]+')
                         WHEN 'comma' THEN [p FOR p IN string_split(replace(text, '|', ','), ',') IF p != '']
                         WHEN 'keyword' THEN [p FOR p IN [text] IF length(p) <= 256]
                         WHEN 'list' THEN from_json(text, '["VARCHAR"]')
                         ELSE regexp_extract_all(text, '[\pL\pN]+(?:[''’][\pL\pN]+)*') END AS parts
    FROM texts
),
written AS (
    SELECT * EXCLUDE (parts), (generate_subscripts(parts, 1) - 1)::INT AS pos, unnest(parts) AS part FROM pieces
),
words AS MATERIALIZED (
    SELECT * EXCLUDE (part),
           -- DuckDB lower-cases letter by letter, which misses the dotted I and the final sigma.
           lower(regexp_replace(replace(part, 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}])Σ($|\pN)', '\1ς\2', 'g'))
               AS folded,
           CASE analyzer WHEN 'standard' THEN folded
                         WHEN 'english' THEN regexp_replace(folded, '[''’]s$', '')
                         ELSE part END AS word
    FROM written
)"""

_VOWEL_CONSONANT_PATTERN = "[aeiouy][^aeiouy]"
_SHORT_STEM_PATTERN = "^[^aeiouy]+[aeiouy][^aeiouywxY]"


def _build_suffix_step_sql(
    cte_name: str, input_cte: str, rules: str, condition: str
) -> str:
    """Build a Porter stemmer step: apply the longest matching ``suffix:replacement`` rule if ``condition`` holds."""
    return f"""
{cte_name} AS (
    SELECT word, CASE WHEN suffix IS NOT NULL AND {condition} THEN base || replacement ELSE w END AS w
    FROM (
        SELECT word, w, suffix, replacement, left(w, -length(suffix)) AS base
        FROM {input_cte} LEFT JOIN (
            SELECT split_part(rule, ':', 1) AS suffix, split_part(rule, ':', 2) AS replacement
            FROM unnest(string_split('{rules}', ' ')) AS rules(rule)
        ) ON ends_with(w, suffix)
        QUALIFY row_number() OVER (PARTITION BY word ORDER BY length(suffix) DESC) = 1
    )
)"""


# Suffix rules for steps 2, 3 and 4 of the Porter stemmer.
_STEP_2_RULES = (
    "ational:ate tional:tion enci:ence anci:ance izer:ize bli:ble alli:al entli:ent eli:e ousli:ous ization:ize "
    "ation:ate ator:ate alism:al iveness:ive fulness:ful ousness:ous aliti:al iviti:ive biliti:ble logi:log"
)
_STEP_3_RULES = "icate:ic ative alize:al iciti:ic ical:ic ful ness"
_STEP_4_RULES = (
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize"
)
_STEP_4_CONDITION = f"regexp_matches(base, '{_VOWEL_CONSONANT_PATTERN}.*{_VOWEL_CONSONANT_PATTERN}') AND (suffix != 'ion' OR base[-1] IN ('s', 't'))"

STEMMING_CTES = rf"""
step_0 AS (
    SELECT word, regexp_replace(word, '(^|[aeiouy])y', '\1Y', 'g') AS w
    FROM (SELECT DISTINCT word FROM words WHERE analyzer = 'english')
), {_build_suffix_step_sql("step_1a", "step_0", "sses:ss ies:i ss:ss s", "true")},
step_1b AS (
    SELECT word,
           CASE WHEN w LIKE '%eed' THEN if(regexp_matches(left(w, -3), '{_VOWEL_CONSONANT_PATTERN}'), left(w, -1), w)
                WHEN base = w OR NOT regexp_matches(base, '[aeiouy]') THEN w
                WHEN regexp_matches(base, '(at|bl|iz|{_SHORT_STEM_PATTERN})$') THEN base || 'e'
                WHEN base[-2] = lower(base[-1]) AND regexp_matches(base, '[^aeiouylsz]$') THEN left(base, -1)
                ELSE base END AS w
    FROM (SELECT *, regexp_replace(w, '(ed|ing)$', '') AS base FROM step_1a)
),
step_1c AS (SELECT word, regexp_replace(w, '([aeiouy].*)[yY]$', '\1i') AS w FROM step_1b),
{_build_suffix_step_sql("step_2", "step_1c", _STEP_2_RULES, f"regexp_matches(base, '{_VOWEL_CONSONANT_PATTERN}')")},
{_build_suffix_step_sql("step_3", "step_2", _STEP_3_RULES, f"regexp_matches(base, '{_VOWEL_CONSONANT_PATTERN}')")},
{_build_suffix_step_sql("step_4", "step_3", _STEP_4_RULES, _STEP_4_CONDITION)},
step_5a AS (
    SELECT word, if(regexp_matches(w, '{_VOWEL_CONSONANT_PATTERN}.*e$') AND NOT regexp_matches(w, '{_SHORT_STEM_PATTERN}e$'), left(w, -1), w) AS w
    FROM step_4
),
step_5b AS (SELECT word, if(w LIKE '%ll' AND regexp_matches(w, '{_VOWEL_CONSONANT_PATTERN}.*{_VOWEL_CONSONANT_PATTERN}'), left(w, -1), w) AS w FROM step_5a),
stems AS MATERIALIZED (SELECT word, if(length(word) < 3, word, replace(w, 'Y', 'y')) AS stem FROM step_5b)"""

ANALYSIS_CTES = f"""{TOKENIZE_CTES}, {STOP_WORDS_CTE}, {STEMMING_CTES},
tokens AS MATERIALIZED (
    SELECT source, id, field_name, pos, if(analyzer = 'english', stem, word) AS term
    FROM words LEFT JOIN stems USING (word)
    WHERE analyzer != 'english' OR word NOT IN (FROM stop_words)
),
postings AS MATERIALIZED (
    SELECT id AS movie_id, field_name, term, count(*) AS term_freq, list(pos ORDER BY pos) AS positions,
           (sum(count(*)) OVER (PARTITION BY id, field_name))::BIGINT AS doc_length,
           count(*) OVER (PARTITION BY field_name, term) AS doc_freq,
           (sum(count(*)) OVER (PARTITION BY field_name, term))::BIGINT AS total_term_freq,
           count(DISTINCT id) OVER (PARTITION BY field_name) AS doc_count,
           sum(count(*)) OVER (PARTITION BY field_name) / doc_count AS avg_length,
           (1 + ln(total_term_freq)) * log10(doc_count / doc_freq) AS weight,
           ln(1 + (doc_count - doc_freq + 0.5::DOUBLE) / (doc_freq + 0.5)) AS idf,
           2.2::DOUBLE * term_freq / (term_freq + 1.2 * (0.25 + 0.75 * doc_length / avg_length)) AS tf_norm
    FROM tokens WHERE source = 'docs' GROUP BY id, field_name, term
)"""

SEARCH_FIELDS = {"title": "english", "abstract": "english", "genres": "comma"}
ALL_FIELDS = {**SEARCH_FIELDS, "subject": "list", "starring": "list"}
KEYWORD_FIELDS = {
    **{name: "standard" for name in SEARCH_FIELDS},
    **{f"{name}.keyword": "keyword" for name in SEARCH_FIELDS},
    "subject": "list",
    "starring": "list",
}


def build_field_texts_sql(
    table: str, fields: dict[str, str], id_column: str = "movie_id"
) -> str:
    """Build SQL that selects ``texts`` rows from a table. ``fields`` maps field names to analyzers."""
    return "\n    UNION ALL ".join(
        f"SELECT '{table}' AS source, {id_column} AS id, '{name}' AS field_name, '{analyzer}' AS analyzer, "
        f"{'to_json' if analyzer == 'list' else ''}({name.split('.')[0]})::VARCHAR AS text FROM {table}"
        for name, analyzer in fields.items()
    )


def build_index_ctes(fields: dict[str, str], *extra_selects: str) -> str:
    """Build the document CTEs, plus the token and posting CTEs for the given fields."""
    return f"{DOCUMENT_CTES},\ntexts AS ({' UNION ALL '.join([build_field_texts_sql('docs', fields), *extra_selects])}), {ANALYSIS_CTES}"


def build_page_texts_sql(table: str, analyzer: str) -> str:
    """Build SQL that selects a ``texts`` row per text segment between HTML tags, with its zone as the field name."""
    tag_end_pattern = r"(?:>|[^\pL\pN>][^>]*>?|$)"
    script_style_pattern = "|".join(
        f"<{tag}{tag_end_pattern}.*?(?:</{tag}{tag_end_pattern}|$)"
        for tag in ("script", "style")
    )
    return rf"""
    SELECT 'pages' AS source, page_id AS id, coalesce(zone, 'other') AS field_name, '{analyzer}' AS analyzer,
           regexp_replace(piece, '&#?[A-Za-z0-9]+;', ' ', 'g') AS text
    FROM (
        SELECT *, CASE WHEN tag IN ('h1', 'p') THEN tag WHEN tag IN ('/h1', '/p') THEN 'other' END AS new_zone,
               last_value(new_zone IGNORE NULLS) OVER (PARTITION BY page_id ORDER BY place) AS zone
        FROM (
            SELECT page_id, place, piece, lower(regexp_extract(piece, '^<(/?[\pL\pN]*)', 1)) AS tag
            FROM {table}, unnest(regexp_extract_all(html, '(?is)<!--.*?(?:-->|$)|{script_style_pattern}|<[^>]*>?|[^<]+'))
                 WITH ORDINALITY AS stretches(piece, place)
        )
    )
    WHERE piece NOT LIKE '<%'"""


ABSTRACT_INDEX_CTES = build_index_ctes({"abstract": "english"})

TOP_TERMS_CTES = f"""{ABSTRACT_INDEX_CTES},
top_terms AS (
    SELECT movie_id, (row_number() OVER (PARTITION BY movie_id ORDER BY round(weight, 6) DESC, term))::INT AS term_rank,
           term, doc_freq, total_term_freq, weight
    FROM postings QUALIFY term_rank <= 20
)"""

_SELECT_ALL_TOKENS = "SELECT id AS movie_id, pos, term FROM tokens"

ANALYZE_STANDARD_SQL = (
    f"WITH {build_index_ctes({'abstract': 'standard'})} {_SELECT_ALL_TOKENS}"
)
ANALYZE_ENGLISH_SQL = f"WITH {ABSTRACT_INDEX_CTES} {_SELECT_ALL_TOKENS}"
ANALYZE_WHITESPACE_SQL = f"WITH texts AS ({build_field_texts_sql('movies', {'title': 'whitespace'})}), {ANALYSIS_CTES} {_SELECT_ALL_TOKENS}"
ANALYZE_GENRES_SQL = f"WITH texts AS ({build_field_texts_sql('movies', {'genres': 'comma'})}), {ANALYSIS_CTES} {_SELECT_ALL_TOKENS}"

ANALYZE_PATTERN_SQL = rf"""
WITH {DOCUMENT_CTES},
cut AS (
    SELECT movie_id, 'genres' AS field_name, string_split(genres, ',') AS pieces FROM docs
    UNION ALL SELECT movie_id, 'title', string_split_regex(title, '[ \t-\r]*[:()][ \t-\r]*') FROM docs
    UNION ALL SELECT movie_id, 'abstract', regexp_extract_all(abstract, '[\pL\pN-]+') FROM docs
)
SELECT movie_id, field_name, (generate_subscripts(terms, 1) - 1)::INT AS pos, unnest(terms) AS term
FROM (SELECT *, [piece FOR piece IN pieces IF piece != ''] AS terms FROM cut)"""

ANALYZE_CUSTOM_STOP_LIST_SQL = f"""
WITH {ABSTRACT_INDEX_CTES},
common_words AS (SELECT word FROM words GROUP BY word QUALIFY count(*) > 0.25 * max(count(*)) OVER ())
SELECT id AS movie_id, stem AS term, count(*) AS term_freq
FROM words JOIN stems USING (word) ANTI JOIN stop_words USING (word) ANTI JOIN common_words USING (word)
GROUP BY ALL"""

STEM_GROUPS_SQL = f"""
WITH {ABSTRACT_INDEX_CTES}
SELECT word, stem, count(*) AS occurrences, count(*) OVER (PARTITION BY stem) AS group_size,
       first_value(word) OVER (PARTITION BY stem ORDER BY count(*) DESC, word) AS main_word
FROM words JOIN stems USING (word) ANTI JOIN stop_words USING (word)
GROUP BY word, stem"""

ANALYZER_COMPARISON_SQL = f"""
WITH {build_index_ctes({f"abstract.{name}": name for name in ("whitespace", "standard", "english")})},
terms AS (SELECT DISTINCT field_name, term, doc_freq, total_term_freq, doc_count, weight FROM postings)
SELECT analyzer, coalesce(max(doc_count), 0) AS doc_count, coalesce(sum(total_term_freq), 0)::BIGINT AS token_count,
       count(term) AS vocabulary, count(*) FILTER (doc_freq = 1) AS single_doc_terms, avg(weight) AS mean_weight,
       first(term ORDER BY round(weight, 6) DESC, term) AS top_term
FROM (VALUES ('whitespace'), ('standard'), ('english')) AS analyzers(analyzer)
LEFT JOIN terms ON field_name = 'abstract.' || analyzer
GROUP BY analyzer"""

MAPPED_INDEX_BUILD_SQL = f"WITH {build_index_ctes(KEYWORD_FIELDS)} SELECT field_name, term, movie_id, term_freq FROM postings"

_DYNAMIC_FIELDS = {
    name: analyzer for name, analyzer in KEYWORD_FIELDS.items() if analyzer != "list"
}
_LIST_ELEMENT_SELECTS = [
    f"SELECT 'docs', movie_id, '{column}{suffix}', '{analyzer}', unnest({column}) FROM docs"
    for column in ("subject", "starring")
    for suffix, analyzer in (("", "standard"), (".keyword", "keyword"))
]

DYNAMIC_INDEX_BUILD_SQL = f"""
WITH {build_index_ctes(_DYNAMIC_FIELDS, *_LIST_ELEMENT_SELECTS)}
SELECT field_name, term, movie_id, term_freq FROM postings"""

INFERRED_INDEX_BUILD_SQL = f"""
WITH {DOCUMENT_CTES},
winners AS (SELECT movie_id, max(line_no) AS line_no FROM accepted_lines GROUP BY movie_id),
field_values AS (
    SELECT movie_id, key AS field_name, unnest(strings) AS text FROM winners JOIN movie_content_members USING (line_no)
    WHERE key NOT IN ('title', 'genres')
    UNION ALL SELECT movie_id, 'title', title FROM docs
    UNION ALL SELECT movie_id, 'genres', genres FROM docs
),
texts AS (
    SELECT source, movie_id AS id, field_name, analyzer, text
    FROM field_values, (VALUES ('text', 'standard'), ('keyword', 'keyword')) AS field_types(source, analyzer)
), {TOKENIZE_CTES}
SELECT field_name, source AS field_type, word AS term, id AS movie_id, count(*) AS term_freq FROM words GROUP BY ALL"""

TF_IDF_TOP_TERMS_SQL = f"WITH {TOP_TERMS_CTES} SELECT * FROM top_terms"

INDEX_REMAP_REBUILD_SQL = f"""
WITH {build_index_ctes(SEARCH_FIELDS)}
SELECT movie_id, field_name, term, term_freq, positions, doc_freq, total_term_freq FROM postings"""

TERM_STATISTICS_SQL = f"""
WITH {build_index_ctes(ALL_FIELDS)}
SELECT DISTINCT field_name, term, doc_freq, total_term_freq, weight FROM postings"""

FIELD_STATISTICS_SQL = f"""
WITH {build_index_ctes(ALL_FIELDS)}
SELECT field_name, doc_count, count(DISTINCT term) AS vocabulary, count(*) AS sum_doc_freq,
       sum(term_freq)::BIGINT AS sum_total_term_freq, max(doc_length) AS max_length, avg_length
FROM postings GROUP BY ALL"""

TERM_VECTORS_LOOKUP_SQL = f"""
WITH {build_index_ctes(ALL_FIELDS)}
SELECT request_id, field_name, term, term_freq, positions, doc_freq, total_term_freq, weight
FROM like_requests JOIN postings USING (movie_id)
WHERE field_names IS NULL OR list_contains(field_names, field_name)"""

INDEX_INCREMENTAL_UPDATE_SQL = f"""
WITH {UPSERT_CTES},
texts AS ({build_field_texts_sql("docs", ALL_FIELDS)} UNION ALL {build_field_texts_sql("upserted", ALL_FIELDS)}), {ANALYSIS_CTES}
SELECT field_name, term,
       count(DISTINCT id) FILTER (source = 'docs') AS old_doc_freq,
       count(DISTINCT id) FILTER (source = 'upserted') AS new_doc_freq,
       count(*) FILTER (source = 'docs') AS old_total_freq,
       count(*) FILTER (source = 'upserted') AS new_total_freq
FROM tokens GROUP BY field_name, term
HAVING old_doc_freq != new_doc_freq OR old_total_freq != new_total_freq"""

TAG_WEIGHTED_TERMS_SQL = f"""
WITH texts AS ({build_page_texts_sql("pages", "standard")}), {ANALYSIS_CTES}
SELECT id AS page_id, term, count(*) FILTER (field_name = 'h1') AS h1_count,
       count(*) FILTER (field_name = 'p') AS p_count, count(*) FILTER (field_name = 'other') AS other_count,
       (3 * h1_count + p_count + other_count)::DOUBLE AS weight
FROM tokens GROUP BY id, term"""
