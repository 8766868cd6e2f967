"""Tests for k-means clustering over packed blocks of document vectors."""

import numpy as np
from pyspark.sql import functions as F

from reelwise.models import themes
from reelwise.sources.scratch import materialize
from tests.comparing import collect_sorted_rows, settings, count_shuffle_rows


def test_themes_match_reference_kmeans_without_per_posting_shuffle(spark, monkeypatch):
    weights, shuffle_row_counts = np.random.default_rng(0).random((200, 15)) ** 4, []
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    postings = [
        (movie_id, f"term{term_id}", float(weight))
        for (movie_id, term_id), weight in np.ndenumerate(weights)
    ]
    vectors_df = materialize(
        spark.createDataFrame(postings, "movie_id bigint, term string, weight double")
    )
    centroids = weights[
        [row.id for row in spark.range(200).orderBy(F.xxhash64("id")).take(4)]
    ]
    for _ in range(3):
        expected = (weights @ centroids.T / np.linalg.norm(centroids, axis=1)).argmax(
            axis=1
        )
        centroids = np.eye(4)[expected].T @ weights

    def materialize_and_count_shuffle_rows(df):
        shuffle_row_counts.append(count_shuffle_rows(df))
        return materialize(df)

    monkeypatch.setattr(themes, "materialize", materialize_and_count_shuffle_rows)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted_rows(themes.assign_themes(vectors_df, 4, 3)) == list(
            enumerate(expected.tolist())
        )
    assert max(shuffle_row_counts) < len(postings) / 10
