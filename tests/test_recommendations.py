"""Test recommendation lists, list comparison and user influence on inputs small enough to verify by hand."""

import numpy as np
import pytest

from reelwise.operators import graph
from reelwise.sources.scratch import materialize
from tests.comparing import collect_sorted_rows

PICK_COLUMNS = "user_id, pick_rank, movie_id"


def make_df(spark, columns, rows):
    return spark.sql(f"VALUES {', '.join(map(str, rows))} AS given ({columns})")


def test_influence_matches_twenty_pagerank_iterations(spark):
    edges_df = make_df(
        spark, "user_id, neighbour_id, similarity", [(0, 1, 3), (0, 2, 1), (1, 0, 1)]
    )
    transition_matrix, expected = np.array(
        [[0, 0.75, 0.25], [1, 0, 0], [1 / 3] * 3]
    ), np.full(3, 1 / 3)
    for _ in range(20):
        expected = 0.05 + 0.85 * expected @ transition_matrix
    actual = collect_sorted_rows(
        graph.influence(spark.range(3).toDF("user_id"), edges_df)
    )
    assert actual == [
        (user, 1, pytest.approx(value)) for user, value in enumerate(expected)
    ]
