"""Collaborative filtering queries: user similarity, movie similarity and rating predictions."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs import collaborative as jobs
from reelwise.jobs.collaborative import load_centred_ratings
from reelwise.operators import graph, neighbours, prediction, ratings, similarity
from reelwise.session import run_in_parallel
from reelwise.sources.scratch import materialize, new_scratch_path
from reelwise.sources.tables import copy_to_csv, read_table

# Minimum similarity for two users with a reliable overlap to be linked into the same community.
STRONG_SIMILARITY = 0.8


def user_similarity_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity of all user pairs with a common movie from CSV input, and export it as CSV."""
    csv_dir = copy_to_csv(spark, data_dir, "ratings")
    return jobs.export_similarity(
        spark, csv_dir, new_scratch_path(spark, "similarity"), keep_pairs=True
    ).read("pairs")


def rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's ratings from their ten nearest neighbours, using CSV exports as input."""
    csv_dir = copy_to_csv(spark, data_dir, "ratings", "movies")
    return jobs.predict_ratings(
        spark, csv_dir, new_scratch_path(spark, "predictions")
    ).read("predictions")


def requested_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rating of every movie a user clicked in a result list, using the two exported CSV files."""
    exported = jobs.export_similarity(
        spark, data_dir, new_scratch_path(spark, "similarity")
    )
    csv_paths = [*exported.paths("averages"), *exported.paths("comparison")]
    requests_path = f"{data_dir}/result_clicks.parquet"
    outputs = jobs.predict_requests(
        spark,
        *csv_paths,
        data_dir,
        requests_path,
        new_scratch_path(spark, "predictions"),
    )
    return outputs.read("predictions")


def user_similarity_with_self(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user similarity including self-pairs, with null where the cosine is undefined."""
    return jobs.export_similarity_with_self(
        spark, data_dir, new_scratch_path(spark, "similarity")
    ).read("pairs")


def user_pair_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per user, the other users with positive, negative or zero similarity, or with no movie in common."""
    return similarity.count_user_agreement(load_centred_ratings(spark, data_dir))


def nearest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar other users for each user."""
    return neighbours.nearest_users(load_centred_ratings(spark, data_dir))


def neighbour_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's full neighbour list, sorted by descending similarity."""
    lists = jobs.list_neighbours(
        spark, data_dir, new_scratch_path(spark, "neighbours")
    ).read("neighbour_lists")
    best_worst_exprs = [
        "similarities[0] AS best_similarity",
        "element_at(similarities, -1) AS worst_similarity",
    ]
    return lists.selectExpr("user_id", "degree", "neighbour_ids", *best_worst_exprs)


def neighbour_list_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's neighbour list with similarities, in chunks of at most 1,000 neighbours per row."""
    return jobs.list_neighbour_chunks(
        spark, data_dir, new_scratch_path(spark, "neighbours")
    ).read("chunks")


def user_rating_profile_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean and current ratings, in chunks of at most 1,000 movies per row."""
    return jobs.list_profile_chunks(
        spark, data_dir, new_scratch_path(spark, "profiles")
    ).read("chunks")


def reliable_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten nearest neighbours with positive similarity and at least five movies in common."""
    return neighbours.reliable_neighbours(load_centred_ratings(spark, data_dir))


def approx_nearest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reliable neighbours by partitioning the raters of popular movies by the other movies they rated."""
    pairs = similarity.compute_overlapping_user_pairs(
        load_centred_ratings(spark, data_dir), neighbours.RELIABLE_OVERLAP
    )
    nearest = neighbours.agreeing_neighbours(pairs)
    return nearest.select(
        "user_id", "neighbour_id", "neighbour_rank", "common_movies", "similarity"
    )


def similarity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new similarity of every pair affected by the uploaded ratings."""
    similarity_dir = jobs.store_similarity(
        spark, data_dir, new_scratch_path(spark, "similarity")
    ).folder
    return jobs.refresh_similarity(spark, data_dir, similarity_dir).read("pair_changes")


def movie_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten most similarly rated movies, among those with at least five raters in common."""
    return neighbours.movie_neighbours(load_centred_ratings(spark, data_dir))


def prediction_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate user-mean, nearest-neighbour and reliable-neighbour predictions on each user's latest 20% of ratings."""
    current = ratings.current_ratings(
        ratings.get_usable_ratings(read_table(spark, data_dir, "ratings"))
    )
    training, held_out = prediction.hold_out_latest(current)
    means = ratings.user_means(training)
    centred = materialize(ratings.subtract_user_means(training, means))
    nearest, reliable = run_in_parallel(
        spark,
        lambda: neighbours.nearest_users(centred),
        lambda: materialize(neighbours.reliable_neighbours(centred)),
    )
    return prediction.holdout_errors(
        held_out, means, centred, {"nearest": nearest, "reliable": reliable}
    )


def taste_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of strongly similar users."""
    centred = load_centred_ratings(spark, data_dir)
    edges = similarity.compute_user_pairs(centred, neighbours.RELIABLE_OVERLAP).filter(
        f"similarity >= {STRONG_SIMILARITY}D"
    )
    return graph.find_communities(centred.select("user_id").distinct(), edges)


def neighbour_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's influence as their weighted PageRank in the reliable-neighbour graph."""
    centred = load_centred_ratings(spark, data_dir)
    return graph.influence(
        centred.select("user_id").distinct(), neighbours.reliable_neighbours(centred)
    )
