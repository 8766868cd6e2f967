"""Commands for inspecting an output directory and running ad hoc queries against a stored index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.jobs.indexing import load_index
from reelwise.jobs.search import run_searches
from reelwise.operators import more_like_this, search
from reelwise.operators.index import build_term_vectors
from reelwise.sources.store import Snapshot, Store

_MAX_CELL_WIDTH = 100


def _single_row_df(spark: SparkSession, **values) -> DataFrame:
    return spark.range(1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )


def show(
    spark: SparkSession,
    output_dir: str,
    table: str,
    where: str = "true",
    rows: int = 20,
) -> None:
    """Print the first rows of a published table that match a SQL predicate, such as "movie_id = 2"."""
    Store(spark, output_dir).read(table).filter(where).show(rows, _MAX_CELL_WIDTH)


def describe(spark: SparkSession, output_dir: str) -> Snapshot:
    """Print the tables and properties of an output directory, including the mapping if it is an index."""
    return Store(spark, output_dir).snapshot()


def drop(spark: SparkSession, output_dir: str) -> None:
    """Unpublish all tables in an output directory without deleting any files."""
    Store(spark, output_dir).drop()


def list_unused(spark: SparkSession, output_dir: str) -> None:
    """Print the subdirectories of an output directory that no current table references."""
    print(*Store(spark, output_dir).unused_paths(), sep="\n")


def find(
    spark: SparkSession,
    index_dir: str,
    field: str,
    text: str,
    kind: str = "match",
    rows: int = 10,
) -> None:
    """Print the top hits for a "match", "phrase" or "exact" search."""
    snapshot = Store(spark, index_dir).snapshot()
    hits = run_searches(
        load_index(snapshot),
        _single_row_df(spark, search_id=0, field_name=field, query_text=text),
        kind,
        rows,
    )
    hits_with_titles = search.with_fetched_titles(
        hits, snapshot.read("documents")
    ).drop("search_id")
    hits_with_titles.orderBy("movie_id" if kind == "exact" else "hit_rank").show(
        rows, _MAX_CELL_WIDTH
    )


def explain(
    spark: SparkSession, index_dir: str, field: str, text: str, movie_id: int
) -> None:
    """Print each term's contribution to a movie's score in a match search."""
    query_df = _single_row_df(
        spark, search_id=0, field_name=field, query_text=text, movie_id=movie_id
    )
    term_scores = search.explain_scores(
        load_index(Store(spark, index_dir).snapshot()), query_df, hits=query_df
    )
    term_scores.drop("search_id", "movie_id").orderBy("term").show(
        len(text), _MAX_CELL_WIDTH
    )


def terms(
    spark: SparkSession,
    index_dir: str,
    movie_id: int,
    field: str = "abstract",
    rows: int = 20,
) -> None:
    """Print the terms in a movie's field with their positions and statistics, by descending TF-IDF weight."""
    index = load_index(Store(spark, index_dir).snapshot()).about(
        _single_row_df(spark, movie_id=movie_id)
    )
    field_terms = build_term_vectors(index).filter(F.col("field_name") == field)
    field_terms.drop("movie_id", "field_name").orderBy(F.desc("weight"), "term").show(
        rows, _MAX_CELL_WIDTH
    )


def like(
    spark: SparkSession,
    index_dir: str,
    movie_id: int,
    fields: Sequence[str] = ("starring", "abstract"),
    min_term_freq: int = more_like_this.DEFAULT_MIN_TERM_FREQ,
    max_query_terms: int = more_like_this.DEFAULT_MAX_QUERY_TERMS,
) -> None:
    """Print the ten movies most similar to the given movie."""
    snapshot = Store(spark, index_dir).snapshot()
    index = load_index(snapshot)
    seed_index = index.about(_single_row_df(spark, movie_id=movie_id))
    query_terms = more_like_this.terms_of_all(
        seed_index, fields, min_term_freq, max_query_terms
    )
    similar_docs = more_like_this.similar_documents(index, query_terms)
    hits = search.with_fetched_titles(
        similar_docs, snapshot.read("documents"), "similar_id"
    )
    hits.drop("query_id").orderBy("hit_rank").show(truncate=_MAX_CELL_WIDTH)
