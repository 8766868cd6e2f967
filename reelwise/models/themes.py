"""Cluster abstracts into themes using spherical k-means on their tf-idf vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.core import order_by_score_desc, to_columns
from reelwise.models.blocks import Block, estimate_block_count, pack_blocks, map_blocks
from reelwise.operators.joins import join_skewed
from reelwise.operators.ranking import top_k
from reelwise.sources.scratch import materialize, materialize_measured, release_tables


def _assign_nearest_centroids(
    blocks: DataFrame, centroids: DataFrame, norms: list[float]
) -> tuple[DataFrame, DataFrame]:
    """Return each movie's nearest centroid, and the per-block partial sums of ``weight`` by term and cluster."""
    num_clusters = len(norms)

    def find_nearest(block: Block, centroid_matrix: np.ndarray) -> np.ndarray:
        dot_products = [
            np.add.reduceat(block["values"] * centroid[block["slots"]], block["starts"])
            for centroid in centroid_matrix
        ]
        # Round so that floating-point summation order cannot put identical vectors in different clusters.
        return (np.column_stack(dot_products) / norms).round(9).argmax(axis=1)

    def assign_clusters(block: Block, centroid_matrix: np.ndarray) -> pa.Table:
        cluster_ids = find_nearest(block, centroid_matrix).astype(np.int32)
        return pa.table(
            {"movie_id": block["owners"].astype(np.int64), "cluster_no": cluster_ids}
        )

    def sum_term_weights(block: Block, centroid_matrix: np.ndarray) -> pa.Table:
        entry_clusters = find_nearest(block, centroid_matrix).repeat(
            np.diff(block["starts"], append=len(block["slots"]))
        )
        keys, key_indices = np.unique(
            block["slots"].astype(np.int64) * num_clusters + entry_clusters,
            return_inverse=True,
        )
        terms = block["others"][keys // num_clusters]
        cluster_ids = (keys % num_clusters).astype(np.int32)
        return pa.table(
            {
                "term": terms,
                "cluster_no": cluster_ids,
                "weight": np.bincount(key_indices, block["values"]),
            }
        )

    vectors = centroids.select("term", F.array(*centroids.columns[1:]))
    return (
        map_blocks(
            blocks,
            vectors,
            num_clusters,
            assign_clusters,
            "movie_id bigint, cluster_no int",
        ),
        map_blocks(
            blocks,
            vectors,
            num_clusters,
            sum_term_weights,
            "term string, cluster_no int, weight double",
        ),
    )


def assign_themes(
    vectors: DataFrame, themes: int = 20, iterations: int = 8
) -> DataFrame:
    """Cluster a materialized table of unit vectors, given as (movie_id, term, weight), into (movie_id, cluster_no) rows.

    Centroids are stored as a table with one row per term and one column per theme, so the vocabulary can be any size.
    They are initialized from documents selected by hash.
    """
    seeds = (
        vectors.select("movie_id")
        .distinct()
        .orderBy(F.xxhash64("movie_id"))
        .take(themes)
    )
    seed_assignments = [
        (row.movie_id, cluster_no) for cluster_no, row in enumerate(seeds)
    ]
    assignments = vectors.sparkSession.createDataFrame(
        seed_assignments, "movie_id bigint, cluster_no int"
    )
    stale_tables = []
    theme_columns = [f"theme_{cluster_no}" for cluster_no in range(len(seeds))]
    num_blocks = estimate_block_count(vectors)
    blocks = pack_blocks(
        vectors.selectExpr(
            f"int(pmod(xxhash64(movie_id), {num_blocks}))", "movie_id", "term", "weight"
        ),
        num_blocks,
    )
    # The broadcast side has one row per theme.
    weights = join_skewed(vectors, F.broadcast(assignments), "movie_id")
    for _ in range(iterations if seeds else 0):
        sum_exprs = (
            f"sum(if(cluster_no = {cluster_no}, weight, 0)) AS {name}"
            for cluster_no, name in enumerate(theme_columns)
        )
        centroids = weights.groupBy("term").agg(*to_columns(*sum_exprs))
        centroids, norms = materialize_measured(
            centroids,
            **{name: F.expr(f"sqrt(sum({name} * {name}))") for name in theme_columns},
        )
        release_tables(*stale_tables)
        stale_tables = [centroids]
        assignments, weights = _assign_nearest_centroids(
            blocks, centroids, [norms[name] or 1.0 for name in theme_columns]
        )
    assignments = materialize(assignments)
    release_tables(blocks, *stale_tables)
    return assignments


def compute_theme_centroids(vectors: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each theme's mean term vector as (cluster_no, term, mean_weight), with its cluster size and L2 norm."""
    term_sums = (
        vectors.join(assignments, "movie_id")
        .groupBy("cluster_no", "term")
        .agg(F.expr("sum(weight) AS total"))
    )
    norms = term_sums.groupBy("cluster_no").agg(
        F.expr("sqrt(sum(total * total)) AS length")
    )
    # The broadcast side has one row per theme.
    cluster_stats = F.broadcast(
        assignments.groupBy("cluster_no").count().join(norms, "cluster_no")
    )
    return term_sums.join(cluster_stats, "cluster_no").selectExpr(
        "cluster_no",
        "count AS cluster_size",
        "length / count AS centre_length",
        "term",
        "total / count AS mean_weight",
    )


def compute_centroid_similarity(
    vectors: DataFrame, assignments: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Return the cosine similarity between each document and its theme's centroid."""
    joined = join_skewed(
        vectors.join(assignments, "movie_id"), centroids, ["cluster_no", "term"]
    )
    cosine_expr = "sum(weight * mean_weight / centre_length) AS closeness"
    return joined.groupBy("movie_id", "cluster_no").agg(F.expr(cosine_expr))


def describe_themes(centroids: DataFrame, size: int = 10) -> DataFrame:
    """Return each theme's movie count and its top ``size`` terms by mean weight."""
    top_terms = top_k(
        centroids,
        ["cluster_no"],
        order_by_score_desc("mean_weight", "term"),
        size,
        "term_rank",
    )
    return top_terms.groupBy("cluster_no", "cluster_size").agg(
        *to_columns(
            "sort_array(collect_list(struct(term_rank, term))).term AS top_terms"
        )
    )
