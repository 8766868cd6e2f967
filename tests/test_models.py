import json
import math
import random
from datetime import timedelta

import numpy as np
import pytest

from reelwise.jobs import models as jobs
from reelwise.jobs.documents import load_source_documents
from reelwise.models import click_ranking, factors
from reelwise.models.biases import fit_biases
from reelwise.operators.analysis import ABSTRACT_MAPPING
from reelwise.operators.index import build_index, build_unit_vectors
from reelwise.plans import models
from reelwise.plans.collaborative_sql import HOLDOUT_CTES
from reelwise.plans.search_sql import HIT_CTES
from reelwise.sources.scratch import materialize
from reelwise.sources.tables import read_tables
from tests.awkward_tables import (
    MONDAY,
    generate_edge_case_tables,
    add_row_numbers,
    write_tables,
)
from tests.comparing import (
    assert_same_frames,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    same_value,
    settings,
    count_shuffle_rows,
)


@pytest.fixture(scope="module")
def two_tastes(spark):
    """Return ratings that biases alone cannot fit: 5 if the user and movie IDs have the same parity, otherwise 1."""
    rng = random.Random(0)
    rows = [
        (u, m, 5 if u % 2 == m % 2 else 1)
        for u in range(40)
        for m in range(40)
        if rng.random() < 0.7
    ]
    return materialize(
        spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int")
    )


def test_biases_are_independent_of_join_strategy(two_tastes):
    assert_same_frames(
        fit_biases(two_tastes, 2, max_broadcast=0).as_table(),
        fit_biases(two_tastes, 2).as_table(),
    )


def test_factors_fit_preferences_and_are_independent_of_partitioning(two_tastes):
    coalesced_model, repartitioned_model = (
        factors.fit_factors(df, 2, 3)
        for df in (two_tastes.coalesce(1), two_tastes.repartition(5))
    )
    predictions, repartitioned_predictions = (
        collect_sorted_rows(factors.predict(model, two_tastes))
        for model in (coalesced_model, repartitioned_model)
    )
    assert coalesced_model.users.count() == coalesced_model.movies.count() == 40
    assert all(abs(prediction - rating) < 1 for _, _, rating, prediction in predictions)
    assert np.array(repartitioned_predictions) == pytest.approx(
        np.array(predictions), abs=1e-9
    )


def test_factors_are_unchanged_when_long_rating_lists_are_split_across_blocks(
    two_tastes, monkeypatch
):
    expected = collect_sorted_rows(
        factors.predict(factors.fit_factors(two_tastes, 2, 1), two_tastes)
    )
    monkeypatch.setattr(factors, "MAX_LOCAL_RATINGS", 28)
    actual = collect_sorted_rows(
        factors.predict(factors.fit_factors(two_tastes, 2, 1), two_tastes)
    )
    assert np.array(actual) == pytest.approx(np.array(expected), abs=1e-9)


def test_als_iteration_avoids_per_rating_shuffle(two_tastes, monkeypatch):
    shuffle_counts = []

    def materialize_spy(df):
        if "factors" in df.columns:
            shuffle_counts.append(count_shuffle_rows(df))
        return materialize(df)

    monkeypatch.setattr(factors, "materialize", materialize_spy)
    with settings(
        two_tastes.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        factors.fit_factors(two_tastes, 2, 1)
    assert len(shuffle_counts) == 2 and max(shuffle_counts) < two_tastes.count() / 3


def test_factors_outperform_user_mean_baseline_on_holdout(spark, medium_dir, tmp_path):
    metrics = (
        jobs.evaluate_factors(spark, medium_dir, str(tmp_path)).read("errors").first()
    )
    assert (
        metrics.held_out > 2000
        and metrics.prediction_rmse < 0.8 * metrics.baseline_rmse
    )


def test_holdout_ratings_do_not_leak_into_training(spark, awkward_dir, tmp_path):
    holdout = run_sql(
        awkward_dir,
        f"WITH {HOLDOUT_CTES} SELECT held.*, average AS baseline FROM held JOIN users USING (user_id)",
    )
    predictions_df = models.factor_rating_model(spark, awkward_dir)
    assert_same_rows(
        predictions_df.drop("prediction").toArrow(), holdout.drop_columns("line_no")
    )
    holdout_lines = set(holdout["line_no"].to_pylist())
    perturbed_ratings = [
        (*row[:3], "9" if row[0] in holdout_lines else row[3], row[4])
        for row in generate_edge_case_tables()["ratings"]
    ]
    perturbed_predictions_df = models.factor_rating_model(
        spark, write_tables(tmp_path, ratings=perturbed_ratings)
    )
    before, after = (
        [row[2] for row in collect_sorted_rows(df, "user_id", "movie_id", "prediction")]
        for df in (predictions_df, perturbed_predictions_df)
    )
    assert all(map(math.isfinite, before)) and after == pytest.approx(before, abs=1e-5)


def test_pruned_factor_recommendations_match_brute_force(spark):
    rng = np.random.default_rng(0)
    user_params = rng.normal(0, 0.6, (60, 4))
    movie_params = rng.normal(0, 0.4, (500, 4))
    user_params[1] *= 20
    movie_params[490:] = 0
    seen = rng.random((60, 500)) < np.linspace(0, 0.99, 60)[:, None]

    def make_factors_df(entity, params):
        rows = [
            (entity_id, row[0], row[1:])
            for entity_id, row in enumerate(params.tolist())
        ]
        return spark.createDataFrame(
            rows, f"{entity}_id bigint, bias double, factors array<double>"
        )

    model = factors.FactorModel(
        3.0,
        3,
        make_factors_df("user", user_params),
        make_factors_df("movie", movie_params[:490]),
    )
    rated_df = spark.createDataFrame(
        np.argwhere(seen).tolist(), "user_id bigint, movie_id bigint"
    )
    recommendations_df = factors.recommend(
        model, spark.range(500).toDF("movie_id"), rated_df
    )
    scores = movie_params[:, 0] + user_params[:, 1:] @ movie_params[:, 1:].T
    top_movies = [
        [m for m in np.argsort(-scores[user], kind="stable") if not seen[user, m]][:10]
        for user in range(60)
    ]
    expected = [
        (user, *ranked)
        for user in range(60)
        for ranked in enumerate(top_movies[user], 1)
    ]
    assert (
        collect_sorted_rows(recommendations_df, "user_id", "pick_rank", "movie_id")
        == expected
    )


def test_recommends_unseen_catalogue_movies_to_every_user_with_ratings(
    spark, awkward_dir
):
    rated_by_user = {}
    for row in run_sql(
        awkward_dir, f"WITH {HOLDOUT_CTES} SELECT user_id, movie_id FROM latest"
    ).to_pylist():
        rated_by_user.setdefault(row["user_id"], set()).add(row["movie_id"])
    catalogue = {row[0] for row in generate_edge_case_tables()["movies"]}
    recommendations = collect_sorted_rows(
        models.factor_recommendations(spark, awkward_dir), "user_id", "movie_id"
    )
    for user, rated in rated_by_user.items():
        recommended = {movie for user_id, movie in recommendations if user_id == user}
        assert recommended <= catalogue - rated and len(recommended) == min(
            10, len(catalogue - rated)
        )


def test_genre_classifier_holdout_accuracy(spark, medium_dir, tmp_path):
    report = (
        jobs.classify_genres(spark, medium_dir, str(tmp_path)).read("accuracy").first()
    )
    assert report.test_rows > 100 and report.correct_share > 0.75


def test_genre_is_predicted_from_abstract_only(spark, tmp_path):
    samples = dict.fromkeys([1, 2, 3, 4, 6, 7], ("War", "tanks trenches"))
    samples |= dict.fromkeys([8, 9, 11, 12, 13], ("Love", "kisses"))
    samples |= {
        5: ("Secret", "a kiss"),
        14: (None, "a kiss"),
        16: ("|", "unheard words"),
        10: ("War", "the of"),
    }
    movies = [(movie_id, "", genres) for movie_id, (genres, _) in samples.items()]
    content = add_row_numbers(
        (movie_id, json.dumps({"abstract": text}))
        for movie_id, (_, text) in samples.items()
    )
    predictions_df = models.genre_classifier(
        spark, write_tables(tmp_path, movies=movies, movie_content=content)
    )
    assert collect_sorted_rows(predictions_df) == [
        (5, "test", "Love"),
        (14, "unlabelled", "Love"),
        (16, "unlabelled", "War"),
    ]


@pytest.mark.parametrize(("tables", "gain"), [("awkward_dir", 0), ("medium_dir", 1.35)])
def test_clusters_are_cohesive_and_centroid_similarity_is_exact(
    spark, request, tmp_path, tables, gain
):
    data_dir = request.getfixturevalue(tables)
    snapshot = jobs.cluster_abstracts(spark, data_dir, str(tmp_path))
    ids, clusters, similarities = map(
        np.array, zip(*collect_sorted_rows(snapshot.read("movies")))
    )
    term_weights = build_unit_vectors(
        build_index(load_source_documents(spark, data_dir), ABSTRACT_MAPPING), 5
    ).toPandas()
    vectors = term_weights.pivot(
        index="movie_id", columns="term", values="weight"
    ).fillna(0)
    assert list(vectors.index) == list(ids) and set(clusters) <= set(range(20))

    def compute_centroid_similarities(labels):
        centroids = vectors.groupby(labels).transform("mean").to_numpy()
        return (vectors.to_numpy() * centroids).sum(axis=1) / np.linalg.norm(
            centroids, axis=1
        )

    assert similarities == pytest.approx(
        compute_centroid_similarities(clusters), abs=1e-9
    )
    assert similarities.mean() > gain * compute_centroid_similarities(ids % 20).mean()
    rounded_vectors = [tuple(vector) for vector in vectors.to_numpy().round(12)]
    assert len(set(zip(rounded_vectors, clusters))) == len(set(rounded_vectors))
    themes = collect_sorted_rows(snapshot.read("themes"))
    assert sum(size for _, size, _ in themes) == len(ids) and all(
        0 < len(terms) <= 10 for _, _, terms in themes
    )


def test_click_model_recovers_true_exponents_from_synthetic_clicks(spark):
    rng, rows = np.random.default_rng(0), []
    for search_id in range(30):
        text_score, importance, paid_class = (
            rng.uniform(1, 9, 40),
            rng.random(40),
            rng.integers(0, 4, 40),
        )
        click_weights = text_score**2 * (0.001 + importance) ** 0.5
        for week, clicks in enumerate(
            rng.multinomial(500, click_weights / click_weights.sum(), 2)
        ):
            columns = (
                values.tolist()
                for values in (text_score, importance, paid_class, clicks)
            )
            rows += [(search_id, week, 1.0, *row) for row in zip(*columns)]
    column_names = [
        "search_id",
        "week_end",
        "exposure",
        *click_ranking.FEATURE_EXPRS,
        "clicks",
    ]
    examples_df = materialize(spark.createDataFrame(rows, column_names))
    exponents = click_ranking.fit_exponents(examples_df.where("week_end = 0"))
    assert exponents == pytest.approx(
        {"text_score": 2, "importance": 0.5, "paid_class": 0}, abs=0.1
    )
    holdout_df = examples_df.where("week_end = 1")
    losses = click_ranking.compute_holdout_loss(
        holdout_df, plain=click_ranking.TEXT_ONLY_EXPONENTS, learned=exponents
    ).first()
    assert losses.learned_loss < losses.plain_loss


def test_click_examples_cover_every_click_with_point_in_time_features(spark, tmp_path):
    def days_ago(days):
        return MONDAY - timedelta(days=days)

    click_events = [(1, 0), (1, 3), (1, 4), (2, 100), (2, 100), (1, 101)]
    data_dir = write_tables(
        tmp_path,
        movies=[(movie, "", "") for movie in (1, 2, 3)],
        paid_boosts=[(1, 1, 2, days_ago(3.5))],
        result_clicks=add_row_numbers(
            (movie, None, 7, None, days_ago(days)) for movie, days in click_events
        ),
    )
    hits_df = spark.sql(
        "VALUES (7L, 1L, 2D), (7L, 2L, 1D) AS hits (search_id, movie_id, score)"
    )
    examples_df = click_ranking.build_click_examples(
        hits_df, *read_tables(spark, data_dir, "movies", "paid_boosts", "result_clicks")
    )
    assert same_value(
        collect_sorted_rows(
            examples_df,
            "is_latest",
            "movie_id",
            "paid_class",
            "exposure",
            "importance",
            "clicks",
        ),
        [
            (False, 1, 0, 1.0, 0.0, 1),
            (False, 2, 0, 1.0, 0.0, 2),
            (True, 1, 0, 0.5, 0.5, 1),
            (True, 1, 2, 0.5, 0.5, 2),
            (True, 2, 0, 1.0, 1.0, 0),
        ],
    )


def test_learned_ranking_outperforms_text_only_baseline_on_holdout(
    spark, medium_dir, tmp_path
):
    report = (
        jobs.learn_search_ranking(spark, medium_dir, str(tmp_path))
        .read("evaluation")
        .first()
    )
    assert report.test_clicks > 20 and report.learned_loss < report.text_only_loss


def test_learned_ranking_fills_first_page_with_matching_hits(spark, awkward_dir):
    hits = run_sql(
        awkward_dir, f"WITH {HIT_CTES} SELECT search_id, hit_rank, movie_id FROM hits"
    ).to_pylist()
    ranked_df = models.learned_search_ranking(spark, awkward_dir)
    first_pages = sorted(
        (hit["search_id"], hit["hit_rank"]) for hit in hits if hit["hit_rank"] <= 10
    )
    assert collect_sorted_rows(ranked_df, "search_id", "hit_rank") == first_pages
    assert set(collect_sorted_rows(ranked_df, "search_id", "movie_id")) <= {
        (hit["search_id"], hit["movie_id"]) for hit in hits
    }


@pytest.mark.parametrize(
    "query",
    [
        models.factor_rating_model,
        models.factor_recommendations,
        models.genre_classifier,
        models.abstract_clusters,
        models.learned_search_ranking,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
