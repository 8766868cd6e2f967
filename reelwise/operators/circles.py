"""Partition users into blocks so that users who rate the same movies tend to be co-located."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators.joins import join_skewed
from reelwise.operators.pairs import HOT_CONTEXT_SIZE


def with_user_blocks(
    ratings: DataFrame, num_blocks: int, movie_col: str = "movie_id"
) -> DataFrame:
    """Add a zero-based ``block`` id that is the same for all of a user's ratings.

    Users with the same most-rated movie share a block, since they tend to have other movies in common. Hot movies are
    excluded to avoid skewed blocks. Block assignment affects only shuffle volume, never results.
    """
    movie_counts = (
        ratings.groupBy(movie_col).count().filter(f"count <= {HOT_CONTEXT_SIZE}")
    )
    locality_key_expr = (
        f"max(count * {1 << 32} + pmod(xxhash64({movie_col}), {1 << 32})) AS home"
    )
    locality_keys = (
        join_skewed(ratings, movie_counts, movie_col)
        .groupBy("user_id")
        .agg(F.expr(locality_key_expr))
    )
    block_expr = f"int(pmod(xxhash64(nvl(home, user_id)), {num_blocks})) AS block"
    return join_skewed(ratings, locality_keys, "user_id", "left").selectExpr(
        *ratings.columns, block_expr
    )
