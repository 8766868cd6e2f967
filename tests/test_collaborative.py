import itertools
import math
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from reelwise.functions import sparse
from reelwise.jobs import collaborative as jobs
from reelwise.jobs import ratings as rating_jobs
from reelwise.operators import cosines, graph, partners, ratings, similarity
from reelwise.plans.ratings_sql import RATINGS_MERGE_SQL
from reelwise.sources.scratch import materialize
from reelwise.sources.tables import SCHEMAS, read_table
from tests.awkward_tables import (
    generate_edge_case_tables,
    add_row_numbers,
    write_tables,
)
from tests.comparing import (
    assert_same_frames,
    assert_same_rows,
    get_final_plan,
    collect_sorted_rows,
    run_sql,
    same_value,
    settings,
    count_shuffle_bytes,
    count_shuffle_rows,
)

# Four users, each with a mean rating of 3; small enough to verify by hand.
SAMPLE_RATINGS = {
    1: {1: 5, 2: 3, 3: 1},
    2: {1: 4, 2: 4, 3: 1},
    3: {1: 2, 4: 4},
    4: {4: 3},
}


def make_rating_rows(ratings_by_user):
    return add_row_numbers(
        (user, movie, str(rating), None)
        for user, user_ratings in ratings_by_user.items()
        for movie, rating in user_ratings.items()
    )


def make_centred_ratings(spark, ratings_by_user):
    raw_df = spark.createDataFrame(
        make_rating_rows(ratings_by_user), SCHEMAS["ratings"]
    )
    return materialize(
        ratings.compute_centred_ratings(ratings.get_usable_ratings(raw_df))
    )


def read_csv_lines(snapshot, table):
    lines_per_file = [
        file.read_text().splitlines()
        for path in snapshot.paths(table)
        for file in Path(path).glob("*.csv")
    ]
    assert len({lines[0] for lines in lines_per_file}) == 1
    return [
        lines_per_file[0][0],
        *sorted(line for lines in lines_per_file for line in lines[1:]),
    ]


@pytest.fixture(scope="module")
def skewed_ratings():
    """Return ratings skewed by a few hot movies (nearly every user rates movie 0) and one heavy user (500)."""
    rng = random.Random(0)
    probabilities = [0.9, 0.5, 0.3, 0.3, 0.3, 0.3] + [0.02] * 150
    ratings_by_user = {
        user: {
            movie: rng.randint(1, 5)
            for movie, probability in enumerate(probabilities)
            if rng.random() < probability
        }
        for user in range(200)
    }
    ratings_by_user[500] = {movie: rng.randint(1, 5) for movie in range(1, 600)}
    ratings_by_user |= {
        user: {rng.randrange(200, 600): rng.choice([1, 5]), 1000 + user: 3}
        for user in range(600, 620)
    }
    return {
        user: user_ratings
        for user, user_ratings in ratings_by_user.items()
        if user_ratings
    }


@pytest.fixture(scope="module")
def skewed(spark, skewed_ratings):
    return make_centred_ratings(spark, skewed_ratings)


@pytest.fixture(scope="module")
def all_pairs(skewed_ratings):
    """Compute (first, second, common, similarity) for every user pair by brute force."""
    diffs = {
        u: {
            m: r - sum(user_ratings.values()) / len(user_ratings)
            for m, r in user_ratings.items()
        }
        for u, user_ratings in skewed_ratings.items()
    }
    pairs = []
    for first, second in itertools.combinations(sorted(diffs), 2):
        common = [
            (diffs[first][movie], diffs[second][movie])
            for movie in diffs[first]
            if movie in diffs[second]
        ]
        norm_product = math.hypot(*(x for x, _ in common)) * math.hypot(
            *(y for _, y in common)
        )
        pairs.append(
            (
                first,
                second,
                len(common),
                (
                    round(sum(x * y for x, y in common) / norm_product, 10)
                    if norm_product
                    else 0.0
                ),
            )
        )
    return pairs


def test_popularity_threshold_is_exclusive(spark):
    counts = spark.createDataFrame(
        [(1, 8), (2, 3), (3, 2)], "movie_id bigint, rating_count bigint"
    )
    assert collect_sorted_rows(ratings.popular(counts)) == [(1, 8, 1.0), (2, 3, 0.375)]


def test_exports_and_predictions_match_hand_computed_values(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        ratings=make_rating_rows(SAMPLE_RATINGS),
        movies=[(m, "", "") for m in range(1, 5)],
    )
    output_dir = str(tmp_path / "out")
    assert (
        len(
            read_csv_lines(
                jobs.export_similarity(spark, input_dir, output_dir), "comparison"
            )
        )
        == 5
    )
    export_snapshot = jobs.export_similarity(
        spark, input_dir, output_dir, include_unrelated=True
    )
    assert read_csv_lines(export_snapshot, "averages") == [
        "user,average",
        "1,3.0",
        "2,3.0",
        "3,3.0",
        "4,3.0",
    ]
    assert read_csv_lines(export_snapshot, "comparison") == [
        "first,second,similarity",
        "1,2,0.8660254038",
        "1,3,-1.0000000000",
        "1,4,0.0000000000",
        "2,3,-1.0000000000",
        "2,4,0.0000000000",
        "3,4,0.0000000000",
    ]
    prediction_snapshot = jobs.predict_ratings(spark, input_dir, output_dir)
    assert prediction_snapshot.paths("comparison") == export_snapshot.paths(
        "comparison"
    )
    rows = collect_sorted_rows(
        prediction_snapshot.read("predictions"), "user_id", "movie_id", "prediction"
    )
    assert {(1, 4, 2.0), (2, 4, 2.0), (3, 2, 2.5), (3, 3, 5.0)} <= set(rows) and all(
        row[0] != 4 for row in rows
    )


def test_predictions_are_recomputed_when_ratings_change(spark, tmp_path):
    for first, second in ((1, 2), (7, 8)):
        rows = make_rating_rows({first: SAMPLE_RATINGS[1], second: SAMPLE_RATINGS[2]})
        input_dir = write_tables(tmp_path / "in", ratings=rows, movies=[(1, "", "")])
        predictions = jobs.predict_ratings(
            spark, input_dir, str(tmp_path / "out")
        ).read("predictions")
        assert collect_sorted_rows(predictions, "user_id", "prediction") == [
            (first, 4.0),
            (second, 5.0),
        ]


def test_predict_requests_accepts_external_csv_files(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        ratings=make_rating_rows(SAMPLE_RATINGS),
        movies=[(m, "", "") for m in range(1, 6)],
    )
    files = {
        "averages.csv": "user,average\r\n3,3.0\r\n1,3.5\r\n2,2.0\r\n4,3.0\r\n",
        "comparison.csv": "first,second,similarity\r\n1,3,-0.2500000000\r\n1,2,0.7500000000\r\n2,4,0.0000000000\r\n",
        "requests.csv": "user_id,movie_id\n1,1\n1,1\n1,4\n1,5\n1,9\n4,1\n9,9\n,1\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    averages_path, comparison_path, requests_path = (
        str(tmp_path / name) for name in files
    )
    snapshot = jobs.predict_requests(
        spark,
        averages_path,
        comparison_path,
        input_dir,
        requests_path,
        str(tmp_path / "out"),
    )
    assert collect_sorted_rows(snapshot.read("predictions")) == [
        (1, 1, "neighbours", 2, 3.5 + 0.75 * 2 + 0.25),
        (1, 4, "neighbours", 1, 2.5),
        (1, 5, "user_mean", 0, 3.5),
        (1, 9, "unknown_movie", 0, None),
        (4, 1, "user_mean", 0, 3.0),
        (9, 9, "unknown_user", 0, None),
    ]


def test_undefined_cosine_is_exported_as_nan(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        ratings=make_rating_rows({user: SAMPLE_RATINGS[user] for user in (3, 4)}),
    )
    snapshot = jobs.export_similarity_with_self(spark, input_dir, str(tmp_path / "out"))
    assert read_csv_lines(snapshot, "comparison") == [
        "first,second,similarity",
        "3,3,1.0000000000",
        "3,4,nan",
        "4,4,nan",
    ]


@pytest.mark.parametrize(
    ("min_common", "crowd_size"), [(1, 20), (2, 20), (3, 2), (5, 20)]
)
def test_hot_movie_handling_does_not_change_pairs(
    skewed, all_pairs, min_common, crowd_size
):
    pairs = cosines.compute_cosine_pairs(
        similarity.to_user_cells(skewed), min_common, crowd_size
    ).fillna(0.0)
    assert same_value(
        collect_sorted_rows(pairs),
        [pair for pair in all_pairs if pair[2] >= min_common],
    )


def test_products_are_aggregated_map_side(skewed):
    plan = get_final_plan(similarity.compute_user_pairs(skewed))
    assert (
        re.findall("Exchange|Generate|Join|Cartesian|Python", plan)
        == ["Generate", "Generate", "Exchange"] * 2
    )


def test_single_user_pairs_shuffle_only_ratings_of_their_movies(
    spark, skewed, all_pairs
):
    pairs = similarity.compute_user_pairs(
        skewed, involving=spark.range(600, 601).toDF("user_id")
    )
    expected = [pair for pair in all_pairs if 600 in pair[:2] and pair[2]]
    assert count_shuffle_rows(pairs) < 20
    assert expected and same_value(collect_sorted_rows(pairs), expected)


def test_all_user_pairs_include_non_overlapping_pairs(skewed, all_pairs):
    assert same_value(
        collect_sorted_rows(similarity.compute_all_user_pairs(skewed)), all_pairs
    )


def test_skipping_one_hot_movie_reduces_pair_count(skewed, all_pairs):
    pairs, hot_contexts = cosines.compute_non_hot_pairs(
        similarity.to_user_cells(skewed), crowd_size=150
    )
    assert hot_contexts == [0] and pairs.count() < 0.7 * sum(
        pair[2] > 0 for pair in all_pairs
    )


def make_skewed_ratings(num_users):
    """Generate ratings where every user rates the same two hot movies, plus one movie shared with three other users."""
    rng = random.Random(0)
    return {
        user: {movie: rng.randint(1, 5) for movie in (-1, -2, user // 4)}
        for user in range(num_users)
    }


def test_pair_count_scales_linearly_with_users_of_two_hot_movies(spark):
    def count_pairs(num_users):
        cells = similarity.to_user_cells(
            make_centred_ratings(spark, make_skewed_ratings(num_users))
        )
        pairs, hot_contexts = cosines.compute_non_hot_pairs(cells)
        return (
            pairs.count()
            + cosines.compute_group_cosines(
                cosines.group_hot_context_members(cells, hot_contexts)[1]
            ).count()
        )

    baseline_count = count_pairs(1500)
    assert baseline_count < 4000 and count_pairs(3000) <= 2 * baseline_count


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the thresholds so that small inputs take the large-input code path and some members count as heavy."""
    monkeypatch.setattr(partners, "MANY_PRODUCTS", 5000)
    monkeypatch.setattr(partners, "HEAVY_LOAD", 200)


def test_edges_are_filtered_before_shuffle(skewed, all_pairs, as_if_large):
    edges, hot_contexts = cosines.compute_non_hot_edges(
        similarity.to_user_cells(skewed), lambda edge: edge["common"] > 6, 20
    )
    expected = [
        (*endpoints, *pair[2:])
        for pair in all_pairs
        if pair[2] > 6
        for endpoints in itertools.permutations(pair[:2])
    ]
    actual = edges.select("member", "other", "common", "similarity").fillna(0.0)
    assert (
        len(hot_contexts) == 6
        and count_shuffle_rows(actual) < sum(pair[2] > 0 for pair in all_pairs) / 4
    )
    assert expected and same_value(
        sorted(map(tuple, actual.collect())), sorted(expected)
    )


def test_heavy_member_tiles_receive_only_that_members_contexts(spark):
    cells = spark.range(4000).selectExpr(
        "id % 2000 AS member", "id DIV 4 AS context", "1D AS value"
    )

    def to_output_batch(sums):
        return pa.record_batch(
            {"other": sums["right_member"], "common": sums["common"]}
        )

    actual = partners._map_tiled_pair_sums(
        cells,
        spark.range(1).toDF("member"),
        to_output_batch,
        "other bigint, common bigint",
        [],
    )
    assert count_shuffle_rows(actual) < 50 and collect_sorted_rows(actual) == [
        (1, 2),
        (2, 2),
        (3, 2),
    ]


def test_rater_lists_are_compressed_for_shuffle(spark, monkeypatch):
    monkeypatch.setattr(partners, "MANY_PRODUCTS", 5000)
    cells = spark.range(40_000).selectExpr(
        "id % 200 AS member", "id DIV 200 AS context", "id % 7 - 3 AS value"
    )
    pairs = cosines.compute_cosine_pairs(cells)
    # Each member's context list takes 8 bytes per cell; one uncompressed copy of the rater lists would add 16 more.
    assert count_shuffle_bytes(pairs) < 20 * 40_000
    assert [pair.common for pair in pairs.collect()] == [200] * math.comb(200, 2)


def test_packed_lists_preserve_extreme_ids_and_nulls():
    min_id, max_id = -(2**63), 2**63 - 1
    list_type = pa.list_(pa.struct({"member": pa.int64(), "value": pa.float64()}))
    cells = pa.array(
        [
            [(max_id, 0.1), (min_id, None), (0, -2.0)],
            [(7, 1e300)],
            [(9, 0.0), (8, 1.0)],
        ],
        list_type,
    )
    member_attributes = pa.array(
        [[(max_id, 0.5)], [], [(9, None), (8, 3.0)]], list_type
    )
    actual = sparse.unpack_lists(sparse.pack_lists(cells, member_attributes), 1)
    members = [min_id, 0, max_id, 7, 8, 9]
    values = [math.nan, -2, 0.1, 1e300, 1, 0]
    np.testing.assert_equal(
        actual, ([3, 1, 2], members, values, [2, 4, 5], [[0.5, 3, math.nan]])
    )


@pytest.mark.parametrize("step", [1, 2**50, 2**51, 2**60])
def test_argsort_is_stable_for_any_key_width(step):
    keys = np.random.default_rng(0).integers(0, 8, 1000) * step
    assert sparse.stable_argsort(keys).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


def test_large_input_pairs_match_brute_force(skewed, all_pairs, as_if_large):
    expected = [pair for pair in all_pairs if pair[2] >= 2]
    assert same_value(
        collect_sorted_rows(
            cosines.compute_cosine_pairs(
                similarity.to_user_cells(skewed), 2, 20
            ).fillna(0.0)
        ),
        expected,
    )
    assert same_value(
        collect_sorted_rows(
            similarity.compute_overlapping_user_pairs(skewed, 2, crowd_size=20)
        ),
        expected,
    )


@pytest.mark.parametrize("min_common", [1, 2])
def test_large_input_pairs_for_user_subset_are_computed_per_user(
    skewed, all_pairs, as_if_large, min_common
):
    cells = similarity.to_user_cells(skewed).selectExpr(
        "*", "member % 3 != 1 AS in_focus"
    )
    pairs = cosines.compute_cosine_pairs(cells, min_common, 20).fillna(0.0)
    expected = [
        pair
        for pair in all_pairs
        if pair[2] >= min_common and (pair[0] % 3 != 1 or pair[1] % 3 != 1)
    ]
    assert "FlatMapGroupsInArrow" in get_final_plan(pairs)
    assert same_value(sorted(map(tuple, pairs.collect())), expected)


def test_large_input_agreement_counts_match_brute_force(
    skewed, skewed_ratings, all_pairs, as_if_large
):
    flags_by_user = {user: [] for user in sorted(skewed_ratings)}
    for first, second, common, cosine in all_pairs:
        for user in (first, second):
            flags_by_user[user].append(
                (
                    cosine > 0,
                    cosine < 0,
                    common > 0 and cosine == 0,
                    common == 0,
                    common == 1,
                )
            )
    expected = [(user, *map(sum, zip(*flags))) for user, flags in flags_by_user.items()]
    assert (
        collect_sorted_rows(similarity.count_user_agreement(skewed, crowd_size=80))
        == expected
    )


def test_aggregating_hot_movies_by_sign_preserves_agreement_counts(skewed):
    assert_same_frames(
        similarity.count_user_agreement(skewed, crowd_size=20),
        similarity.count_user_agreement(skewed),
    )


def test_long_chain_forms_single_community(spark):
    chain = random.Random(0).sample(range(1, 301), 300)
    edges = spark.createDataFrame(
        [*itertools.pairwise(chain), (400, 401)],
        "first_user bigint, second_user bigint",
    )
    users = spark.createDataFrame(
        [(user,) for user in [*chain, 400, 401, 500]], "user_id bigint"
    )
    expected = [(user, 1, 300) for user in sorted(chain)] + [
        (400, 400, 2),
        (401, 400, 2),
        (500, 500, 1),
    ]
    assert collect_sorted_rows(graph.find_communities(users, edges)) == expected


def test_out_of_order_and_repeated_refreshes_match_full_recomputation(
    spark, awkward_dir, tmp_path
):
    output_dir = jobs.store_similarity(spark, awkward_dir, str(tmp_path / "out")).folder
    newer_uploads_dir = write_tables(
        tmp_path / "late",
        rating_uploads=[
            row for row in generate_edge_case_tables()["rating_uploads"] if row[0] > 40
        ],
    )
    for input_dir in (newer_uploads_dir, awkward_dir, awkward_dir):
        snapshot = jobs.refresh_similarity(spark, input_dir, output_dir)
    lines = ratings.parse_uploads(read_table(spark, awkward_dir, "rating_uploads"))
    uploaded_df = ratings.get_uploaded_ratings(lines)
    uploaded_df = uploaded_df.withColumn("line_no", uploaded_df.line_no + 10**6)
    usable_df = ratings.get_usable_ratings(
        read_table(spark, awkward_dir, "ratings")
    ).union(uploaded_df)
    assert_same_frames(snapshot.read("means"), ratings.user_means(usable_df))
    assert_same_frames(
        snapshot.read("pairs"),
        similarity.compute_user_pairs(
            materialize(ratings.compute_centred_ratings(usable_df))
        ),
    )
    assert_same_frames(
        snapshot.read("bad_lines"), ratings.get_invalid_upload_lines(lines)
    )
    assert snapshot.read("pair_changes").isEmpty()


def test_merge_uploads_is_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    output_dir = rating_jobs.store_current_ratings(
        spark, awkward_dir, str(tmp_path / "out")
    ).folder
    newer_uploads_dir = write_tables(
        tmp_path / "late",
        rating_uploads=[
            row for row in generate_edge_case_tables()["rating_uploads"] if row[0] > 40
        ],
    )
    for input_dir in (newer_uploads_dir, awkward_dir, awkward_dir):
        snapshot = rating_jobs.merge_uploads(spark, input_dir, output_dir)
    assert_same_rows(
        snapshot.read("current_ratings").drop("line_id").toArrow(),
        run_sql(awkward_dir, RATINGS_MERGE_SQL),
    )


def test_every_rating_and_upload_line_is_used_or_quarantined(
    spark, awkward_dir, tmp_path
):
    means_snapshot = rating_jobs.compute_user_means(
        spark, awkward_dir, str(tmp_path / "means")
    )
    used_count = sum(
        count
        for (count,) in collect_sorted_rows(
            means_snapshot.read("means"), "rating_count"
        )
    )
    assert used_count + means_snapshot.read("unusable_ratings").count() == len(
        generate_edge_case_tables()["ratings"]
    )
    uploads_snapshot = rating_jobs.ingest_uploads(
        spark, awkward_dir, str(tmp_path / "uploads")
    )
    header_count = sum(
        count
        for (count,) in collect_sorted_rows(
            uploads_snapshot.read("line_counts").filter("status = 'header'"),
            "line_count",
        )
    )
    processed_count = (
        uploads_snapshot.read("ratings").count()
        + uploads_snapshot.read("bad_lines").count()
        + header_count
    )
    assert processed_count == len(generate_edge_case_tables()["rating_uploads"])


def test_profiles_are_exported_as_json_keyed_by_movie(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", ratings=make_rating_rows({3: SAMPLE_RATINGS[3]})
    )
    snapshot = rating_jobs.export_rating_profiles(
        spark, input_dir, str(tmp_path / "out")
    )
    expected = '{"id":3,"average":3.0,"ratings":{"1":{"rating":2,"diff":-1.0},"4":{"rating":4,"diff":1.0}}}'
    assert collect_sorted_rows(spark.read.text(snapshot.paths("profiles_json"))) == [
        (expected,)
    ]


def test_low_cardinality_lists_are_dictionary_encoded():
    rng = random.Random(0)
    list_type = pa.list_(pa.struct({"member": pa.int64(), "value": pa.float64()}))
    diffs = [rng.randint(1, 5) - 22 / 7 for _ in range(1000)]
    cells = pa.array(
        [[(3, 0.1)], list(enumerate(diffs)), [(1, None), (2, None)]], list_type
    )
    packed_lists = sparse.pack_lists(cells, pa.array([[]] * 3, list_type))
    assert len(packed_lists[1].as_py()) < len(diffs)
    np.testing.assert_array_equal(
        sparse.unpack_lists(packed_lists, 1)[2], [0.1, *diffs, math.nan, math.nan]
    )


def test_flagging_few_hot_contexts_does_not_shuffle_ratings(spark, monkeypatch):
    shuffle_row_counts = []
    original_materialize = cosines.materialize_measured

    def materialize_spy(df, **metrics):
        shuffle_row_counts.append(count_shuffle_rows(df))
        return original_materialize(df, **metrics)

    monkeypatch.setattr(cosines, "materialize_measured", materialize_spy)
    cells = materialize(
        spark.range(20_000).selectExpr(
            "id AS member", "if(id < 50, 0, id) AS context", "1D AS value"
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        cells_with_sizes, candidates = cosines.find_overlap_candidates(cells, 2, 20)
    assert shuffle_row_counts == [0] and candidates.isEmpty()
    assert collect_sorted_rows(cells_with_sizes.groupBy("size", "crowds").count()) == [
        (None, 0, 19_950),
        (50, 1, 50),
    ]


def test_ratings_are_centred_with_one_shuffle_except_for_heavy_users(
    spark, skewed_ratings, monkeypatch
):
    rows = make_rating_rows(skewed_ratings)
    rows += [(len(rows) + 1, 500, 1, "1", None), (len(rows) + 2, 600, 1600, "5", None)]
    usable_df = ratings.get_usable_ratings(
        spark.createDataFrame(rows, SCHEMAS["ratings"])
    )
    expected = ratings.subtract_user_means(
        ratings.current_ratings(usable_df), ratings.user_means(usable_df)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffle_rows(ratings.compute_centred_ratings(usable_df)) == len(
            rows
        ) + len(skewed_ratings)
    assert_same_frames(ratings.compute_centred_ratings(usable_df), expected)
    monkeypatch.setattr(ratings, "MAX_LOCAL_LOAD", 100)
    assert_same_frames(ratings.compute_centred_ratings(usable_df), expected)


def test_influence_shuffles_one_adjacency_list_per_user(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    edges = spark.range(1600).selectExpr(
        "id DIV 40 AS user_id", "id % 40 AS neighbour_id", "1D AS similarity"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_sorted_rows(
            graph.influence(spark.range(40).toDF("user_id"), edges, iterations=2)
        )
        assert count_shuffle_rows(materialized_dfs[-1]) < 400
    assert same_value(actual, [(user, 40, 1 / 40) for user in range(40)])
