"""Jobs that run saved searches and more-like-this requests against a stored index."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.jobs.documents import load_source_documents
from reelwise.jobs.indexing import FILE_BYTES_PER_PARTITION, load_index
from reelwise.operators import more_like_this, search
from reelwise.operators.analysis import SEARCH_MAPPING
from reelwise.operators.index import Index, build_index
from reelwise.operators.pages import PAGE_FIELD
from reelwise.session import min_shuffle_partitions
from reelwise.sources.store import Snapshot, Store
from reelwise.sources.tables import read_table

log = logging.getLogger(__name__)


def search_source_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all hits of the saved match searches on the documents in ``input_dir``, without publishing an index."""
    index = build_index(load_source_documents(spark, input_dir), SEARCH_MAPPING)
    return search.find_match_hits(
        index,
        search.filter_by_kind(read_table(spark, input_dir, "saved_searches"), "match"),
    )


def run_searches(
    index: Index, searches: DataFrame, kind: str, size: int = 10
) -> DataFrame:
    """Return the top hits for "match" or "phrase" searches, or all hits for "exact" searches."""
    if kind == "match":
        return search.build_result_pages(
            search.find_match_hits(index, searches), index.key, size
        )
    if kind == "phrase":
        return search.build_result_pages(
            search.find_phrase_hits(index, searches), index.key, size
        )
    if kind == "exact":
        return search.find_exact_hits(index, searches)
    raise ValueError(f"unknown kind of search: {kind!r}")


def answer_searches(
    spark: SparkSession,
    index_dir: str,
    input_dir: str,
    output_dir: str,
    kind: str = "match",
) -> Snapshot:
    """Run the saved searches of one kind ("match", "phrase" or "exact") and report those that use unknown fields."""
    snapshot = Store(spark, index_dir).snapshot()
    index = load_index(snapshot)
    searches = search.filter_by_kind(
        read_table(spark, input_dir, "saved_searches"), kind
    )
    hits = run_searches(index, searches, kind)
    if kind == "exact":
        hits = search.with_titles(hits, snapshot.read("documents"))
    unknown_field_searches = search.unknown_fields(searches, index.mapping)
    with min_shuffle_partitions(
        spark, snapshot.size("postings") // FILE_BYTES_PER_PARTITION
    ):
        return Store(spark, output_dir).publish(
            hits=hits, unknown_fields=unknown_field_searches
        )


def search_pages(
    spark: SparkSession, index_dir: str, input_dir: str, output_dir: str
) -> Snapshot:
    """Run every saved match search against an index of web pages, ignoring the field it specifies."""
    index = load_index(Store(spark, index_dir).snapshot())
    searches = search.filter_by_kind(
        read_table(spark, input_dir, "saved_searches"), "match"
    )
    hits = search.find_match_hits(
        index, searches.withColumn("field_name", F.lit(PAGE_FIELD))
    )
    return Store(spark, output_dir).publish(hits=search.get_top_hits(hits, index.key))


def _format_similar_hits(titled_hits: DataFrame, query_column: str) -> DataFrame:
    return titled_hits.selectExpr(
        f"query_id AS {query_column}",
        "hit_rank",
        "similar_id",
        "title",
        "matched_terms",
        "score",
    )


def find_similar_movies(
    spark: SparkSession,
    index_dir: str,
    output_dir: str,
    fields: Sequence[str] = ("starring", "abstract"),
    min_term_freq: int = more_like_this.DEFAULT_MIN_TERM_FREQ,
    max_query_terms: int = more_like_this.DEFAULT_MAX_QUERY_TERMS,
) -> Snapshot:
    """Find the ten most similar movies for each movie. Fields missing from the index are reported and ignored."""
    snapshot = Store(spark, index_dir).snapshot()
    index = load_index(snapshot)
    if unknown_fields := [field for field in fields if field not in index.mapping]:
        log.warning("the index has no field named %s", ", ".join(unknown_fields))
    terms = more_like_this.terms_of_all(index, fields, min_term_freq, max_query_terms)
    with Store(spark, output_dir).replace() as output:
        hits = more_like_this.similar_documents(index, terms)
        output.write(
            "hits",
            _format_similar_hits(
                search.with_titles(hits, snapshot.read("documents"), "similar_id"),
                "movie_id",
            ),
        )
        output.properties["unknown_fields"] = unknown_fields
    return output


def list_related_movies(
    spark: SparkSession,
    index_dir: str,
    output_dir: str,
    fields: Sequence[str] = ("abstract",),
) -> Snapshot:
    """Publish a precomputed list of related titles for each movie."""
    snapshot = Store(spark, index_dir).snapshot()
    related = more_like_this.related_lists(
        load_index(snapshot), snapshot.read("documents"), fields
    )
    return Store(spark, output_dir).publish(
        related=related.sortWithinPartitions("movie_id")
    )


def answer_like_requests(
    spark: SparkSession, index_dir: str, input_dir: str, output_dir: str
) -> Snapshot:
    """Run more-like-this requests and report any unknown fields and ids they reference."""
    snapshot = Store(spark, index_dir).snapshot()
    requests = read_table(spark, input_dir, "like_requests")
    index = load_index(snapshot)
    hits = more_like_this.similar_documents(
        index, more_like_this.terms_of_requests(index, requests)
    )
    titled_hits = search.with_fetched_titles(
        hits, snapshot.read("documents"), "similar_id"
    )
    problems = more_like_this.request_problems(
        index, snapshot.read("documents"), requests
    )
    return Store(spark, output_dir).publish(
        hits=_format_similar_hits(titled_hits, "request_id"), problems=problems
    )
