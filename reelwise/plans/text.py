"""Text analysis and index-building queries."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs import indexing as jobs
from reelwise.jobs.documents import load_source_documents
from reelwise.operators import analysis, estimates, index
from reelwise.operators.analysis import (
    COMMA,
    ENGLISH,
    FULL_MAPPING,
    STANDARD,
    WHITESPACE,
)
from reelwise.operators.index import TERM_KEY
from reelwise.sources.scratch import new_scratch_path
from reelwise.sources.store import Snapshot, Store
from reelwise.sources.tables import copy_to_csv, read_table

_TERM_VECTOR_COLUMNS = [
    *TERM_KEY,
    "term_freq",
    "positions",
    "doc_freq",
    "total_term_freq",
]
_SEPARATOR_PATTERNS = {
    "commas": ",",
    "title_parts": r"\s*[:()]\s*",
    "hyphenated_words": r"[^\p{L}\p{N}-]+",
}
_PATTERN_TOKENIZED_FIELDS = {
    "genres": {"tokenizer": "commas"},
    "title": {"tokenizer": "title_parts"},
    "abstract": {"tokenizer": "hyphenated_words"},
}


def build_stored_index(
    spark: SparkSession, data_dir: str, mapping: analysis.Mapping
) -> Snapshot:
    """Write the documents and their index to a scratch directory, for queries that read a stored index."""
    return jobs.index_movies(
        spark, data_dir, new_scratch_path(spark, "index"), mapping, quarantine=False
    )


def analyze_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each abstract into lowercase words with their positions."""
    return analysis.tokenize_column(
        load_source_documents(spark, data_dir), "abstract", STANDARD
    )


def analyze_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and stem each abstract, removing possessives and stop words but preserving token positions."""
    return analysis.tokenize_column(
        load_source_documents(spark, data_dir), "abstract", ENGLISH
    )


def analyze_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each title on whitespace, preserving case and punctuation."""
    return analysis.tokenize_column(
        read_table(spark, data_dir, "movies"), "title", WHITESPACE
    )


def analyze_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each genre list into one case-sensitive token per genre."""
    return analysis.tokenize_column(
        read_table(spark, data_dir, "movies"), "genres", COMMA
    )


def analyze_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize genres, titles and abstracts, each with its own separator regex."""
    mapping = analysis.parse_mapping(_PATTERN_TOKENIZED_FIELDS, _SEPARATOR_PATTERNS)
    return analysis.tokenize_fields(load_source_documents(spark, data_dir), mapping)


def analyze_custom_stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count terms per abstract with the English analyzer, adding the corpus's most frequent words to its stop list."""
    stop_lists = jobs.save_stop_list(
        spark, data_dir, new_scratch_path(spark, "stop-lists"), "corpus"
    ).read("stop_lists")
    mapping = {"abstract": dataclasses.replace(ENGLISH, stop_list="corpus")}
    postings = analysis.analyze(
        load_source_documents(spark, data_dir), mapping, ["movie_id"], stop_lists
    )
    return postings.select("movie_id", "term", "term_freq")


def stem_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the word-to-stem dictionary for the abstracts."""
    return jobs.save_stem_dictionary(
        spark, data_dir, new_scratch_path(spark, "stems")
    ).read("stems")


def analyzer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the vocabulary and TF-IDF weights of the abstracts across three analyzers."""
    analyzers = {"whitespace": WHITESPACE, "standard": STANDARD, "english": ENGLISH}
    return index.compare_analyzers(
        load_source_documents(spark, data_dir), "abstract", analyzers
    )


def mapped_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build postings from CSV files, with keyword sub-fields and exact-match cast and subject fields."""
    csv_dir = copy_to_csv(spark, data_dir, "movies", "movie_content")
    snapshot = jobs.index_movies(
        spark, csv_dir, new_scratch_path(spark, "index"), analysis.KEYWORD_MAPPING
    )
    return snapshot.read("postings").select(*TERM_KEY, "movie_id", "term_freq")


def dynamic_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build postings with dynamic mapping: all fields, including cast and subjects, are both text and keyword."""
    postings = build_stored_index(spark, data_dir, analysis.DYNAMIC_MAPPING).read(
        "postings"
    )
    return postings.select(*TERM_KEY, "movie_id", "term_freq")


def inferred_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build postings for every JSON key with string values, using a mapping inferred from the documents."""
    postings = jobs.index_inferred(
        spark, data_dir, new_scratch_path(spark, "index")
    ).read("postings")
    return postings.select("field_name", "field_type", "term", "movie_id", "term_freq")


def tf_idf_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms of each abstract by TF-IDF weight, using an index built from CSV files."""
    csv_dir = copy_to_csv(spark, data_dir, "movies", "movie_content")
    return jobs.list_heaviest_terms(
        spark, csv_dir, new_scratch_path(spark, "index")
    ).read("top_terms")


def index_remap_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index with the standard analyzer, reindex it for English search, and return all term vectors."""
    csv_dir = copy_to_csv(spark, data_dir, "movies", "movie_content")
    index_dir = jobs.index_movies(
        spark, csv_dir, new_scratch_path(spark, "index"), analysis.PLAIN_MAPPING
    ).folder
    remapped_index = jobs.load_index(
        jobs.remap_index(spark, index_dir, analysis.SEARCH_MAPPING)
    )
    return index.build_term_vectors(remapped_index).select(
        "movie_id", *_TERM_VECTOR_COLUMNS
    )


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the term dictionary for all five fields, with frequencies and TF-IDF weights."""
    weights = index.compute_term_weights(
        index.build_index(load_source_documents(spark, data_dir), FULL_MAPPING)
    )
    return (
        Store(spark, new_scratch_path(spark, "dictionary"))
        .publish(dictionary=weights)
        .read("dictionary")
    )


def field_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-field collection statistics used for scoring."""
    return index.build_field_report(
        index.build_index(load_source_documents(spark, data_dir), FULL_MAPPING)
    )


def term_vectors_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the term vectors for the movie and fields specified in each request."""
    full_index = jobs.load_index(build_stored_index(spark, data_dir, FULL_MAPPING))
    term_vectors = index.build_term_vectors(
        full_index, read_table(spark, data_dir, "like_requests")
    )
    return term_vectors.select("request_id", *_TERM_VECTOR_COLUMNS, "weight")


def index_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply document updates to a stored index and return the terms whose frequencies changed."""
    snapshot = jobs.apply_updates(
        spark, data_dir, build_stored_index(spark, data_dir, FULL_MAPPING).folder
    )
    return snapshot.read("term_changes").selectExpr(
        *TERM_KEY,
        "old_doc_freq",
        "doc_freq AS new_doc_freq",
        "old_total_term_freq AS old_total_freq",
        "total_term_freq AS new_total_freq",
    )


def tag_weighted_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each web page's terms by HTML zone and weight them, boosting terms in the main heading."""
    return jobs.weigh_page_terms(
        spark, data_dir, new_scratch_path(spark, "pages")
    ).read("weighted_terms")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms per field, for sizing an index before building it."""
    return estimates.estimate_vocabulary_sizes(
        analysis.analyze(load_source_documents(spark, data_dir), FULL_MAPPING, [])
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: terms that account for at least 0.1% of the tokens in the abstracts."""
    return estimates.estimate_frequent_terms(analyze_english(spark, data_dir))
