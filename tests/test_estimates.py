"""Check that approximate queries stay within their error bounds of the exact results."""

import itertools
import json

import numpy as np
import pytest
from reelwise.operators.analysis import WHITESPACE
from reelwise.operators.estimates import estimate_frequent_terms
from reelwise.operators.index import build_index, build_unit_vectors
from reelwise.operators.related import find_related_pairs
from reelwise.operators.similarity import compute_overlapping_user_pairs
from reelwise.plans import (
    collaborative,
    collaborative_sql,
    importance,
    importance_sql,
    ratings,
    text,
    text_sql,
)
from tests.awkward_tables import add_row_numbers, write_tables
from tests.comparing import (
    assert_same_frames,
    collect_sorted_rows,
    run_sql,
    count_shuffle_rows,
)

RELATED_PAIRS_SQL = f"""
WITH {text_sql.ABSTRACT_INDEX_CTES},
raw AS (SELECT *, (1 + ln(term_freq)) * log10(doc_count / doc_freq) AS w FROM postings WHERE doc_freq < doc_count),
unit AS (SELECT movie_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY movie_id)) AS w FROM raw)
SELECT a.movie_id, b.movie_id AS other_id, sum(a.w * b.w) AS cosine FROM unit a JOIN unit b USING (term)
WHERE a.movie_id < b.movie_id GROUP BY ALL HAVING round(cosine, 6) >= 0.3"""


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def fetch_sql_rows(data_dir, sql):
    return list(zip(*(column.to_pylist() for column in run_sql(data_dir, sql).columns)))


def test_approx_vocabulary_size_within_tolerance(spark, folder):
    counts_sql = """
        SELECT coalesce(field_name, 'all'), count(*), count(DISTINCT term) FROM tokens GROUP BY ROLLUP (field_name)"""
    exact = sorted(
        fetch_sql_rows(
            folder,
            f"WITH {text_sql.build_index_ctes(text_sql.ALL_FIELDS)} {counts_sql}",
        )
    )
    expected = [
        (field, tokens, pytest.approx(terms, rel=0.03, abs=2))
        for field, tokens, terms in exact
    ]
    assert collect_sorted_rows(text.approx_vocabulary_size(spark, folder)) == expected


def assert_frequent_terms(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {term for term, count in exact_counts.items() if count >= 0.001 * total} <= {
        row[0] for row in estimates
    }
    assert len({row[0] for row in estimates}) == len(estimates)
    for term, occurrences, token_count in estimates:
        assert token_count == total and exact_counts[term] >= 0.0009 * total
        assert abs(occurrences - exact_counts[term]) <= 0.0001 * total


def test_approx_frequent_terms_within_tolerance(spark, folder):
    exact_counts = dict(
        fetch_sql_rows(
            folder,
            f"WITH {text_sql.ABSTRACT_INDEX_CTES} SELECT term, count(*) FROM tokens GROUP BY term",
        )
    )
    assert_frequent_terms(
        collect_sorted_rows(text.approx_frequent_terms(spark, folder)), exact_counts
    )


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    tokens_df = spark.range(1_500_000).selectExpr(
        "string(if(id % 4 = 0, -int(sqrt(id / 4 % 40000)), id)) AS term"
    )
    exact_counts = dict(
        zip(*tokens_df.groupBy("term").count().toArrow().to_pydict().values())
    )
    assert_frequent_terms(
        collect_sorted_rows(estimate_frequent_terms(tokens_df)), exact_counts
    )


def test_approx_rating_count_quantiles_within_tolerance(spark, folder):
    rows = collect_sorted_rows(ratings.approx_popularity_quantiles(spark, folder))
    assert [row[:2] for row in rows] == list(
        itertools.product(["movie", "user"], [25, 50, 75, 90, 99])
    )
    for entity, percentile, entity_count, value in rows:
        counts_sql = f"SELECT count(*) FROM ratings WHERE {entity}_id NOTNULL GROUP BY {entity}_id"
        counts = [count for (count,) in fetch_sql_rows(folder, counts_sql)]
        assert entity_count == len(counts) and value in counts
        assert (
            sum(count <= value for count in counts)
            >= (percentile / 100 - 0.005) * entity_count
        )
        assert (
            sum(count < value for count in counts)
            <= (percentile / 100 + 0.005) * entity_count
        )


def test_approx_movie_audience_within_tolerance(spark, folder):
    counts_sql = """
        SELECT movie_id, period_name, count(DISTINCT user_id) FROM result_clicks, periods
        WHERE movie_id NOTNULL AND user_id NOTNULL AND (period_name = 'all' OR clicked_at BETWEEN start AND now)
        GROUP BY ALL"""
    exact = sorted(
        fetch_sql_rows(folder, f"WITH {importance_sql.SIGNAL_CTES} {counts_sql}")
    )
    expected = [
        (movie, period, pytest.approx(users, rel=0.05, abs=1))
        for movie, period, users in exact
    ]
    assert (
        collect_sorted_rows(importance.approx_movie_audience(spark, folder)) == expected
    )


def assert_neighbour_recall(data_dir, neighbours_df):
    exact_by_pair = {
        frozenset(row[:2]): row[2:]
        for row in fetch_sql_rows(
            data_dir, collaborative_sql.USER_SIMILARITY_EXPORT_SQL
        )
    }
    exact_neighbours = sorted(
        fetch_sql_rows(data_dir, collaborative_sql.RELIABLE_NEIGHBOURS_SQL)
    )
    cutoff_by_user = {row[0]: row[-1] for row in exact_neighbours}
    rows = collect_sorted_rows(
        neighbours_df, "user_id", "neighbour_id", "common_movies", "similarity"
    )
    for user, neighbour, common_movies, similarity in rows:
        assert common_movies >= 5 and similarity > 0
        assert (common_movies, similarity) == pytest.approx(
            exact_by_pair[frozenset((user, neighbour))], abs=2e-10
        )
    assert sum(
        similarity >= cutoff_by_user[user] - 2e-10 for user, _, _, similarity in rows
    ) >= 0.8 * len(exact_neighbours)


def test_approx_nearest_users_recall(spark, folder):
    assert_neighbour_recall(folder, collaborative.approx_nearest_users(spark, folder))


def test_full_neighbour_recall_when_users_rate_only_popular_movies(spark, tmp_path):
    rng = np.random.default_rng(0)
    is_rated = rng.random((12_000, 40)).argsort(axis=1) < 7
    rating_matrix = is_rated * rng.integers(1, 6, is_rated.shape)
    rows = add_row_numbers(
        (user, movie, str(rating_matrix[user, movie]), None)
        for user, movie in np.argwhere(is_rated).tolist()
    )
    centred = is_rated * (7 * rating_matrix - rating_matrix.sum(axis=1, keepdims=True))
    masks = is_rated @ (1 << np.arange(40))
    expected = []
    for user, mask in enumerate(masks):
        candidates = np.flatnonzero(np.bitwise_count(masks & mask) >= 5)
        candidates = candidates[
            (candidates != user) & (centred[candidates] @ centred[user] > 0)
        ]
        norms = np.sqrt(
            (centred[candidates] ** 2 @ is_rated[user])
            * (is_rated[candidates] @ centred[user] ** 2)
        )
        top_indices = np.argsort(
            -(centred[candidates] @ centred[user] / norms).round(10), kind="stable"
        )[:10]
        expected += [
            (user, *ranked) for ranked in enumerate(candidates[top_indices].tolist(), 1)
        ]
    neighbours_df = collaborative.approx_nearest_users(
        spark, write_tables(tmp_path, ratings=rows)
    )
    assert (
        len(expected) > 40_000
        and collect_sorted_rows(
            neighbours_df, "user_id", "neighbour_rank", "neighbour_id"
        )
        == expected
    )


def test_false_positive_candidate_pairs_are_not_shuffled(spark):
    has_term = np.random.default_rng(0).random((600, 300)).argsort(axis=1) < 16
    rows = [
        (movie, str(term), int(has_term[:, term].sum()), 0.25)
        for movie, term in np.argwhere(has_term).tolist()
    ]
    pairs_df = find_related_pairs(
        spark.createDataFrame(
            rows, "movie_id bigint, term string, doc_freq bigint, weight double"
        )
    )
    cosines = np.triu(has_term.astype(int) @ has_term.T / 16, 1)
    expected = [
        (first, second, cosines[first, second])
        for first, second in np.argwhere(cosines >= 0.3).tolist()
    ]
    assert expected and collect_sorted_rows(pairs_df) == expected
    assert count_shuffle_rows(pairs_df) < len(rows)


def test_deduplicating_vectors_preserves_related_pairs(spark):
    texts = (
        ["a b c"] * 7
        + ["a b d"] * 4
        + [f"e f unique{i}" for i in range(5)]
        + ["a c", "e g", "g", "h"]
    )
    documents_df = spark.createDataFrame(
        list(enumerate(texts[::2] + texts[1::2])), "movie_id bigint, text string"
    )
    vectors_df = build_unit_vectors(build_index(documents_df, {"text": WHITESPACE}))
    assert_same_frames(
        find_related_pairs(vectors_df, 0.2, many_copies=2),
        find_related_pairs(vectors_df, 0.2),
    )
