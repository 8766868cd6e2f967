"""Baseline rating model: global mean + user bias + movie bias."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.core import to_columns
from reelwise.operators.joins import join_skewed
from reelwise.operators.ratings import RATING_KEY
from reelwise.sources.scratch import materialize

# Iterations between checkpoints run as a single plan, which shuffles the ratings at most once per side.
_CHECKPOINT_INTERVAL = 5
# Bias tables up to this many rows (16 bytes each) are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_BIASES = 2_000_000


@dataclass(frozen=True)
class BiasModel:
    """The global mean, plus (user_id or movie_id, rating_count, bias) tables for users and movies."""

    mean: float
    users: DataFrame
    movies: DataFrame

    def as_table(self) -> DataFrame:
        users = self.users.selectExpr(
            "'user' AS entity", "user_id AS entity_id", "rating_count", "bias"
        )
        return users.union(
            self.movies.selectExpr("'movie'", "movie_id", "rating_count", "bias")
        )


def fit_biases(
    current_ratings: DataFrame,
    iterations: int = 10,
    shrinkage: int = 10,
    max_broadcast: int = MAX_BROADCAST_BIASES,
) -> BiasModel:
    """Alternately fit movie and user biases to materialized ratings. ``shrinkage`` pulls low-count biases towards 0."""
    ratings = current_ratings.select(*RATING_KEY, "rating")
    id_counts = [f"approx_count_distinct({key}) AS {key}" for key in RATING_KEY]
    global_stats = ratings.selectExpr("nvl(avg(rating), 0) AS mean", *id_counts).first()

    def estimate_biases(key: str, df: DataFrame) -> DataFrame:
        bias_expr = f"sum(rating - {global_stats.mean!r}D - bias) / (count(*) + {shrinkage}) AS bias"
        return df.groupBy(key).agg(*to_columns("count(*) AS rating_count", bias_expr))

    def join_biases(key: str, biases: DataFrame) -> DataFrame:
        if global_stats[key] <= max_broadcast:
            return ratings.join(F.broadcast(biases), key)
        return join_skewed(ratings, biases, key)

    with_user_bias = ratings.withColumn("bias", F.lit(0.0))
    for remaining in reversed(range(iterations)):
        movie_biases = estimate_biases("movie_id", with_user_bias)
        if remaining % _CHECKPOINT_INTERVAL == 0:
            movie_biases = materialize(movie_biases)
        user_biases = estimate_biases("user_id", join_biases("movie_id", movie_biases))
        with_user_bias = join_biases("user_id", user_biases)
    return BiasModel(global_stats.mean, materialize(user_biases), movie_biases)
