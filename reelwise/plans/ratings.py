"""Queries that validate, merge and summarise ratings."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs import ratings as jobs
from reelwise.operators import ratings
from reelwise.operators.estimates import estimate_rating_count_quantiles
from reelwise.sources.scratch import new_scratch_path
from reelwise.sources.tables import copy_to_csv, read_table


def popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ratings from CSV and return the movies with over 25% of the maximum rating count, ordered by id."""
    output = jobs.list_popular_movies(
        spark,
        copy_to_csv(spark, data_dir, "ratings"),
        new_scratch_path(spark, "popular"),
    )
    return output.read("popular").orderBy("movie_id")


def popular_movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's popular movies, relative to the maximum rating count within that genre."""
    counts_df = ratings.rating_counts(read_table(spark, data_dir, "ratings"))
    return ratings.get_popular_by_genre(
        counts_df, read_table(spark, data_dir, "movies")
    )


def ratings_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of every uploaded line, with typed values for the valid lines."""
    output = jobs.ingest_uploads(spark, data_dir, new_scratch_path(spark, "uploads"))
    return output.read("lines").drop("file_name", "line_text")


def ratings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploads into the current ratings and mark each row as kept, replaced or inserted."""
    ratings_dir = jobs.store_current_ratings(
        spark, data_dir, new_scratch_path(spark, "ratings")
    ).folder
    return (
        jobs.merge_uploads(spark, data_dir, ratings_dir)
        .read("current_ratings")
        .drop("line_id")
    )


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean of each user's valid ratings."""
    return jobs.compute_user_means(
        spark, data_dir, new_scratch_path(spark, "means")
    ).read("means")


def centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating per user and movie, with its deviation from the user's mean."""
    centred_df = ratings.compute_centred_ratings(
        ratings.get_usable_ratings(read_table(spark, data_dir, "ratings"))
    )
    return centred_df.select("user_id", "movie_id", "rating", "average", "diff")


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested record per user, with their mean and all current ratings."""
    return jobs.export_rating_profiles(
        spark, data_dir, new_scratch_path(spark, "profiles")
    ).read("profiles")


def approx_popularity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the rating counts per movie and per user, to help choose a threshold and assess skew."""
    return estimate_rating_count_quantiles(read_table(spark, data_dir, "ratings"))
