"""Batch search, implemented by joining query terms to the postings.

A batch is a DataFrame of (search_id, field_name, query_text). Query text uses the analyzer of the field it searches.
Searches on fields that are not indexed return no hits.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.core import order_by_score_desc, to_columns, is_in, literal
from reelwise.functions.scoring import bm25_idf, bm25_tf
from reelwise.functions.text import comma_tokens
from reelwise.operators.analysis import COMMA, STANDARD, Mapping, analyze_queries
from reelwise.operators.index import TERM_KEY, Index
from reelwise.operators.joins import join_skewed, filter_by_keys
from reelwise.operators.ranking import top_k
from reelwise.sources.scratch import materialize


def filter_by_kind(saved_searches: DataFrame, *kinds: str) -> DataFrame:
    """Return the saved searches of the given kinds: "match", "phrase" or "exact"."""
    return saved_searches.filter(is_in("kind", kinds))


def unknown_fields(searches: DataFrame, mapping: Mapping) -> DataFrame:
    """Return the searches whose field is null or missing from the mapping."""
    return searches.filter(f"field_name IS NULL OR NOT {is_in('field_name', mapping)}")


def extract_query_terms(
    searches: DataFrame, mapping: Mapping, stop_lists: DataFrame | None = None
) -> DataFrame:
    """Return each search's distinct terms, with their ``offsets`` in the query and the ``query_length`` in terms."""
    terms = analyze_queries(searches, mapping, stop_lists)
    return terms.selectExpr(
        "search_id", *TERM_KEY, "positions AS offsets", "field_length AS query_length"
    )


def _match_postings(index: Index, searches: DataFrame) -> DataFrame:
    terms = join_skewed(
        index.dictionary(),
        extract_query_terms(searches, index.mapping, index.stop_lists),
        TERM_KEY,
    )
    # Materialize the weighted terms so Spark knows their size and can broadcast them instead of shuffling the postings.
    terms = materialize(terms.selectExpr("*", f"{bm25_idf()} AS idf"))
    return join_skewed(index.postings_of(terms), terms, TERM_KEY)


def compute_term_scores(index: Index, searches: DataFrame) -> DataFrame:
    """Compute each query term's contribution to each matching document's BM25 score, with all formula components."""
    return _match_postings(index, searches).selectExpr(
        "search_id",
        index.key,
        "term",
        "term_freq",
        "doc_freq",
        "doc_count",
        "field_length AS doc_length",
        "avg_length",
        "idf",
        f"{bm25_tf()} AS tf_norm",
        f"idf * {bm25_tf()} AS term_score",
    )


def _sum_term_scores(term_scores: DataFrame, key: str) -> DataFrame:
    return term_scores.groupBy("search_id", key).agg(F.expr("sum(term_score) AS score"))


def find_match_hits(index: Index, searches: DataFrame) -> DataFrame:
    """Return every document that contains any term of a search, with its BM25 score."""
    return _sum_term_scores(compute_term_scores(index, searches), index.key)


def get_top_hits(hits: DataFrame, key: str = "movie_id", size: int = 10) -> DataFrame:
    """Return the ``size`` highest-scoring hits per search, ranked in ``hit_rank``."""
    return top_k(
        hits, ["search_id"], order_by_score_desc("score", key), size, "hit_rank"
    )


def build_result_pages(
    hits: DataFrame, key: str = "movie_id", size: int = 10
) -> DataFrame:
    """Return the top hits per search, with the search's total hit count in ``total_hits``."""
    # Counting the score column rather than rows lets both branches reuse the same shuffle of the hits.
    totals = hits.groupBy("search_id").agg(F.expr("count(score) AS total_hits"))
    return get_top_hits(hits, key, size).join(totals, "search_id")


def explain_scores(
    index: Index, searches: DataFrame, hits: DataFrame | None = None, size: int = 10
) -> DataFrame:
    """Return the term scores for the given (search_id, document) hits, defaulting to each search's top hits."""
    term_scores = compute_term_scores(index, searches)
    if hits is None:
        hits = get_top_hits(_sum_term_scores(term_scores, index.key), index.key, size)
    return term_scores.join(hits, ["search_id", index.key], "left_semi")


def find_phrase_occurrences(
    matched_postings: DataFrame, doc_columns: list[str], *aggregates: str
) -> DataFrame:
    """Return one row per phrase occurrence, given postings joined to the output of ``extract_query_terms``.

    Each term occurrence implies a start position: its position in the document minus its offset in the query. The
    phrase matches wherever all query terms imply the same start.
    """
    positions = matched_postings.selectExpr(
        "*", "explode(offsets) AS query_pos"
    ).selectExpr("*", "explode(positions) AS pos")
    by_start = positions.groupBy(
        "search_id", "query_length", *doc_columns, F.expr("pos - query_pos AS start")
    )
    return by_start.agg(*to_columns("count(*) AS votes", *aggregates)).filter(
        "votes = query_length"
    )


def find_phrase_hits(index: Index, searches: DataFrame) -> DataFrame:
    """Return every document with the query terms at the same relative positions, BM25-scored as a single term."""
    doc_columns = [index.key, "field_length", "avg_length"]
    occurrences = find_phrase_occurrences(
        _match_postings(index, searches), doc_columns, "sum(idf) AS idf"
    )
    counts = occurrences.groupBy("search_id", *doc_columns).agg(
        *to_columns("count(*) AS phrase_freq", "max(idf) AS idf")
    )
    return counts.selectExpr(
        "search_id",
        index.key,
        "phrase_freq",
        f"idf * {bm25_tf('phrase_freq')} AS score",
    )


def find_exact_hits(index: Index, searches: DataFrame) -> DataFrame:
    """Return every document with a term equal to the full, unanalyzed query text."""
    terms = searches.selectExpr("search_id", "field_name", "query_text AS term").filter(
        "term IS NOT NULL"
    )
    return join_skewed(index.postings_of(terms), terms, TERM_KEY).select(
        "search_id", index.key
    )


def with_titles(
    hits: DataFrame, documents: DataFrame, hit_column: str = "movie_id"
) -> DataFrame:
    """Add the movie title to each hit, using ``hit_column`` as the join key."""
    return join_skewed(
        hits, documents.selectExpr(f"movie_id AS {hit_column}", "title"), hit_column
    )


def with_fetched_titles(
    hits: DataFrame, documents: DataFrame, hit_column: str = "movie_id"
) -> DataFrame:
    """Like ``with_titles``, but read only the matching stored documents. Intended for a small number of hits."""
    hits = materialize(hits)
    return with_titles(
        hits,
        filter_by_keys(
            documents, hits.selectExpr(f"{hit_column} AS movie_id"), "movie_id"
        ),
        hit_column,
    )


def _explode_labelled_expr(
    array_exprs: dict[str, str], label_column: str, value_column: str
) -> str:
    """Build a SQL generator expression that emits one (label, value) row per distinct element of each named array."""
    struct_arrays = [
        f"transform(array_distinct(coalesce({array_expr}, array())), "
        f"element -> named_struct('{label_column}', {literal(name)}, '{value_column}', element))"
        for name, array_expr in array_exprs.items()
    ]
    return f"inline(concat({', '.join(struct_arrays)}))"


def compute_facets(hits: DataFrame, documents: DataFrame, size: int = 10) -> DataFrame:
    """Return the most frequent genres, subjects and cast members across all hits of each search."""
    facet_exprs = {
        "genres": comma_tokens("genres"),
        "subject": "subject",
        "starring": "starring",
    }
    facet_values = documents.selectExpr(
        "movie_id", _explode_labelled_expr(facet_exprs, "facet", "facet_value")
    )
    counts = hits.join(facet_values, "movie_id").groupBy(
        "search_id", "facet", "facet_value"
    )
    counts = counts.agg(F.expr("count(*) AS hit_count"))
    top_values = top_k(
        counts,
        ["search_id", "facet"],
        "hit_count DESC, facet_value",
        size,
        "value_rank",
    )
    return top_values.select(
        "search_id", "facet", "value_rank", "facet_value", "hit_count"
    )


def count_genre_hits_by_analyzer(
    documents: DataFrame, searches: DataFrame
) -> DataFrame:
    """Count the documents whose genres match each search under the comma analyzer, the standard analyzer, and both.

    Many movies have the same genre list, so each distinct list is matched once and weighted by its count.
    """

    def explode_terms(column: str) -> str:
        return _explode_labelled_expr(
            {"comma": COMMA.tokens(column), "standard": STANDARD.tokens(column)},
            "analyzer",
            "term",
        )

    genre_terms = (
        documents.groupBy("genres")
        .agg(F.expr("count(*) AS movies"))
        .selectExpr("*", explode_terms("genres"))
    )
    matches = genre_terms.join(
        searches.selectExpr("search_id", explode_terms("query_text")),
        ["analyzer", "term"],
    )
    match_flags = matches.groupBy("search_id", "genres", "movies").agg(
        *to_columns(
            "any(analyzer = 'comma') AS by_comma",
            "any(analyzer = 'standard') AS by_standard",
        )
    )
    counts = match_flags.groupBy("search_id").agg(
        *to_columns(
            "sum(movies) FILTER (WHERE by_comma) AS comma_hits",
            "sum(movies) FILTER (WHERE by_standard) AS standard_hits",
            "sum(movies) FILTER (WHERE by_comma AND by_standard) AS both_hits",
        )
    )
    return searches.select("search_id").join(counts, "search_id", "left").fillna(0)
