"""Queries that replay stored tables through the streaming jobs and return their output tables."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.sources.scratch import new_scratch_path
from reelwise.sources.tables import read_table
from reelwise.streaming import clicks, documents, ratings
from reelwise.streaming.runner import StreamOutput, replay_as_stream


def _create_stream_output(spark: SparkSession) -> StreamOutput:
    return StreamOutput(spark, new_scratch_path(spark, "stream"))


def stream_document_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each document in the update stream."""
    return documents.keep_documents(
        _create_stream_output(spark),
        replay_as_stream(spark, data_dir, "document_updates"),
    ).read("documents")


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved searches that match each incoming document."""
    updates_stream = replay_as_stream(spark, data_dir, "document_updates")
    searches_df = read_table(spark, data_dir, "saved_searches")
    return documents.raise_alerts(
        _create_stream_output(spark), updates_stream, searches_df
    ).read("alerts")


def stream_ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest uploaded rating per user and movie."""
    uploads_stream = replay_as_stream(spark, data_dir, "rating_uploads")
    return ratings.keep_current_ratings(
        _create_stream_output(spark), uploads_stream
    ).read("current_ratings")


def stream_user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean rating at the end of the stream."""
    return ratings.keep_user_means(
        _create_stream_output(spark), replay_as_stream(spark, data_dir, "ratings")
    ).read("means")


def stream_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently published list of popular movies."""
    return ratings.keep_popular_movies(
        _create_stream_output(spark), replay_as_stream(spark, data_dir, "ratings")
    ).read("popular")


def stream_daily_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's daily click count, excluding late events, and its ratio to that day's maximum."""
    return clicks.get_daily_leaderboard(
        clicks.keep_daily_clicks(
            _create_stream_output(spark),
            replay_as_stream(spark, data_dir, "result_clicks"),
        )
    )


def stream_paid_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per movie and paid class."""
    streams = [
        replay_as_stream(spark, data_dir, table_name)
        for table_name in ("result_clicks", "paid_boosts")
    ]
    return clicks.keep_paid_clicks(_create_stream_output(spark), *streams).read(
        "counts"
    )
