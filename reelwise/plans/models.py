"""Queries that train a model and return its output."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs import models as jobs
from reelwise.sources.scratch import new_scratch_path


def rating_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and movie rating biases, each adjusted for the other."""
    return jobs.train_biases(spark, data_dir, new_scratch_path(spark, "model")).read(
        "biases"
    )


def factor_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out rating with the user's training mean and the latent factor model's prediction."""
    return jobs.evaluate_factors(
        spark, data_dir, new_scratch_path(spark, "model")
    ).read("predictions")


def factor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top ten unrated catalogue movies, ranked by the latent factor model's prediction."""
    return jobs.recommend_by_factors(
        spark, data_dir, new_scratch_path(spark, "model")
    ).read("recommendations")


def genre_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre from the abstract of each held-out movie and each movie without genres."""
    return (
        jobs.classify_genres(spark, data_dir, new_scratch_path(spark, "model"))
        .read("predictions")
        .drop("labels")
    )


def abstract_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group abstracts into up to twenty clusters and return each movie's cluster and proximity to its centroid."""
    return jobs.cluster_abstracts(
        spark, data_dir, new_scratch_path(spark, "model")
    ).read("movies")


def learned_search_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hits per free-text search, with weights for the three ranking signals learned from clicks."""
    return jobs.learn_search_ranking(
        spark, data_dir, new_scratch_path(spark, "model")
    ).read("hits")
