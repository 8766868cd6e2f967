"""User-user and movie-movie cosine similarity of mean-centred ratings, computed over the ratings a pair has in common."""

import numpy as np
from pyspark.sql import DataFrame

from reelwise.functions.core import to_columns
from reelwise.operators.cosines import (
    compute_cosine_pairs,
    group_hot_context_members,
    compute_non_hot_edges,
    compute_group_cosines,
    compute_skewed_cosine_pairs,
)
from reelwise.operators.joins import join_skewed, with_global_aggregate
from reelwise.operators.pairs import HOT_CONTEXT_SIZE, filter_to_member_contexts
from reelwise.operators.partners import PairSums

_USER_PAIR_EXPRS = (
    "first AS first_user",
    "second AS second_user",
    "common AS common_movies",
)
_SIMILARITY_OR_ZERO_EXPR = "coalesce(similarity, 0D) AS similarity"


def to_user_cells(centred: DataFrame) -> DataFrame:
    """Map centred ratings to the ``compute_cosine_pairs`` input schema, with users as members and movies as contexts."""
    return centred.selectExpr(
        "user_id AS member", "movie_id AS context", "scaled_diff AS value"
    )


def compute_user_pairs(
    centred: DataFrame, min_common: int = 1, involving: DataFrame | None = None
) -> DataFrame:
    """Return (first_user, second_user, common_movies, similarity) for users with common movies, smaller id first.

    A zero norm gives similarity 0. ``involving``, a DataFrame of distinct users, restricts the computation to pairs
    that include at least one of them. ``centred`` is scanned several times, so pass a materialized table.
    """
    cells = to_user_cells(centred)
    if involving is not None:
        cells = filter_to_member_contexts(
            cells, involving.selectExpr("user_id AS member")
        )
    return compute_cosine_pairs(cells, min_common).selectExpr(
        *_USER_PAIR_EXPRS, _SIMILARITY_OR_ZERO_EXPR
    )


def compute_overlapping_user_pairs(
    centred: DataFrame, min_common: int, crowd_size: int = HOT_CONTEXT_SIZE
) -> DataFrame:
    """Like ``compute_user_pairs``, but compare the raters of a hot movie only if they have other movies in common."""
    pairs = compute_skewed_cosine_pairs(to_user_cells(centred), min_common, crowd_size)
    return pairs.selectExpr(*_USER_PAIR_EXPRS, _SIMILARITY_OR_ZERO_EXPR)


def compute_all_user_pairs(centred: DataFrame) -> DataFrame:
    """Like ``compute_user_pairs``, plus all other pairs with similarity 0. The output is quadratic in the user count."""
    # Map movies to even context ids, freeing id 1 for a null-valued dummy context that pairs up all users.
    cells = to_user_cells(centred).selectExpr(
        "member", "decimal(2) * context AS context", "value"
    )
    dummy_cells = cells.selectExpr("member", "1 AS context", "NULL AS value").distinct()
    return compute_cosine_pairs(
        cells.unionByName(dummy_cells), min_common=0
    ).selectExpr(*_USER_PAIR_EXPRS, _SIMILARITY_OR_ZERO_EXPR)


def compute_user_pairs_with_self(centred: DataFrame) -> DataFrame:
    """Like ``compute_user_pairs``, but include self-pairs and return null instead of 0 where a norm is 0."""
    self_pairs = centred.groupBy("user_id").agg(
        *to_columns("count(*) AS common", "if(any(diff != 0), 1D, NULL) AS similarity")
    )
    pairs = compute_cosine_pairs(to_user_cells(centred)).union(
        self_pairs.select("user_id", "user_id", "common", "similarity")
    )
    return pairs.selectExpr(*_USER_PAIR_EXPRS, "similarity")


def compute_movie_pairs(centred: DataFrame, min_common: int) -> DataFrame:
    """Return (first_movie, second_movie, common_users, similarity), using ratings centred on each user's mean."""
    cells = centred.selectExpr(
        "movie_id AS member", "user_id AS context", "diff AS value"
    )
    return compute_cosine_pairs(cells, min_common).selectExpr(
        "first AS first_movie",
        "second AS second_movie",
        "common AS common_users",
        _SIMILARITY_OR_ZERO_EXPR,
    )


def symmetrize_pairs(pairs: DataFrame, id_column: str = "user_id") -> DataFrame:
    """Emit each pair (the first two columns) in both directions as (``id_column``, neighbour_id, other columns)."""
    first, second, *other_columns = pairs.columns
    return pairs.selectExpr("*", "explode(array(true, false)) AS forward").selectExpr(
        f"if(forward, {first}, {second}) AS {id_column}",
        f"if(forward, {second}, {first}) AS neighbour_id",
        *other_columns,
    )


def _agreement_count_exprs(
    common_column: str, similarity_column: str
) -> dict[str, str]:
    """Build the 0/1 indicator expressions for one pair's contribution to each of a user's agreement counts."""
    return {
        "positive_users": f"int(nvl({similarity_column}, 0) > 0)",
        "negative_users": f"int(nvl({similarity_column}, 0) < 0)",
        "related_users": f"int({common_column} > 0)",
        "single_movie_users": f"int({common_column} = 1)",
    }


def count_user_agreement(
    centred: DataFrame, crowd_size: int = HOT_CONTEXT_SIZE
) -> DataFrame:
    """Count, per user, the other users with positive, negative or zero similarity, or with no movie in common.

    The raters of hot movies are counted per group rather than enumerated, on the assumption that they share only hot
    movies with the user. Each enumerated pair then subtracts its assumed contribution to avoid double counting.
    """

    def collapse_equivalent_edges(edges: PairSums) -> np.ndarray:
        """Bucket each user's edges by count contribution. One edge per bucket gets its size as weight, the others 0."""
        bucket_ids = np.cumsum(
            np.diff(edges["member"], prepend=edges["member"][:1]) != 0
        )
        for prefix in ("", "crowd_"):
            signs = (edges[f"{prefix}similarity"] > 0) + 2 * (
                edges[f"{prefix}similarity"] < 0
            )
            bucket_ids = (bucket_ids * 3 + signs) * 3 + np.minimum(
                edges[f"{prefix}common"], 2
            )
        representatives = np.zeros(bucket_ids.max(initial=0) + 1, np.int64)
        representatives[bucket_ids] = np.arange(len(bucket_ids))
        return np.bincount(representatives[bucket_ids], minlength=len(bucket_ids))

    edges, hot_contexts = compute_non_hot_edges(
        to_user_cells(centred), collapse_equivalent_edges, crowd_size
    )
    actual = _agreement_count_exprs("common", "similarity")
    assumed = _agreement_count_exprs("crowd_common", "crowd_similarity")
    partial_counts = edges.selectExpr(
        "member AS user_id",
        *(f"({actual[n]} - {assumed[n]}) * partners AS {n}" for n in actual),
    )
    if hot_contexts:
        members, groups = group_hot_context_members(
            to_user_cells(centred), hot_contexts
        )
        group_sizes = groups.selectExpr("member AS other_id", "group_size").distinct()
        sum_exprs = (
            f"sum({indicator} * (group_size - int(group_id = other_id))) AS {name}"
            for name, indicator in actual.items()
        )
        group_counts = (
            join_skewed(compute_group_cosines(groups), group_sizes, "other_id")
            .groupBy("group_id")
            .agg(*to_columns(*sum_exprs))
        )
        partial_counts = partial_counts.union(
            join_skewed(members, group_counts, "group_id").select("member", *actual)
        )
    user_counts = partial_counts.groupBy("user_id").agg(
        *to_columns(*(f"sum({name}) AS {name}" for name in actual))
    )
    users = with_global_aggregate(
        centred.select("user_id").distinct(), "everybody", "count(*)"
    )
    return (
        users.join(user_counts, "user_id", "left")
        .fillna(0)
        .selectExpr(
            "user_id",
            "positive_users",
            "negative_users",
            "related_users - positive_users - negative_users AS zero_users",
            "everybody - 1 - related_users AS unrelated_users",
            "single_movie_users",
        )
    )
