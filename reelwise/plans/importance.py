"""Queries on clicks and paid classes, and on the search rankings that use them."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.functions.core import is_in
from reelwise.jobs import importance as jobs
from reelwise.jobs.search import search_source_documents
from reelwise.operators import importance
from reelwise.operators.analysis import SEARCH_MAPPING
from reelwise.operators.estimates import estimate_audience_sizes
from reelwise.operators.search import get_top_hits
from reelwise.plans.search import match_searches
from reelwise.sources.scratch import new_scratch_path
from reelwise.sources.tables import read_table, read_tables


def click_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's importance as its click count, min-max scaled to [0, 1]."""
    return importance.click_importance(
        *read_tables(spark, data_dir, "movies", "result_clicks")
    )


def click_importance_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's click importance for today, this week, this month and all time."""
    return importance.compute_click_importance_by_period(
        *read_tables(spark, data_dir, "movies", "result_clicks")
    )


def paid_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's current paid class, which expires four weeks after payment."""
    return jobs.assign_paid_classes(
        spark, data_dir, new_scratch_path(spark, "classes")
    ).read("paid_classes")


def paid_class_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's paid class history as non-overlapping validity intervals."""
    return jobs.trace_paid_classes(
        spark, data_dir, new_scratch_path(spark, "timeline")
    ).read("timeline")


def importance_ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hits per free-text search, ranked by text score boosted by click importance and paid class."""
    signal_dfs = read_tables(spark, data_dir, "movies", "paid_boosts", "result_clicks")
    hits_df = get_top_hits(
        importance.with_boosted_score(
            importance.with_ranking_signals(
                search_source_documents(spark, data_dir), *signal_dfs
            )
        )
    )
    return hits_df.select(
        "search_id",
        "hit_rank",
        "movie_id",
        "text_score",
        "importance",
        "paid_class",
        "score",
    )


def search_click_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each free-text search's text ranking by the ranks of its clicked movies."""
    searches_df = match_searches(spark, data_dir).filter(
        is_in("field_name", SEARCH_MAPPING)
    )
    return importance.evaluate_click_ranks(
        searches_df,
        search_source_documents(spark, data_dir),
        read_table(spark, data_dir, "result_clicks"),
    )


def approx_movie_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who clicked each movie for today, this week, this month and all time."""
    return estimate_audience_sizes(read_table(spark, data_dir, "result_clicks"))
