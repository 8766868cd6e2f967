import numpy as np

from reelwise.models import factors
from reelwise.sources.scratch import materialize
from tests.comparing import collect_sorted_rows, settings, count_shuffle_rows


def test_recommend_finds_top_movies_without_shuffling_candidates(spark, monkeypatch):
    shuffle_counts = []

    def materialize_spy(df):
        shuffle_counts.append(count_shuffle_rows(df) if "bar" in df.columns else 0)
        return materialize(df)

    def make_factors_df(id_column, vectors):
        rows = [
            (entity_id, 0.0, vector)
            for entity_id, vector in enumerate(vectors.tolist())
        ]
        return materialize(
            spark.createDataFrame(
                rows, f"{id_column} long, bias double, factors array<double>"
            )
        )

    monkeypatch.setattr(factors, "materialize", materialize_spy)
    user_factors, movie_factors = np.random.default_rng(0).normal(size=(2, 200, 3))
    model = factors.FactorModel(
        3.0,
        3,
        make_factors_df("user_id", user_factors),
        make_factors_df("movie_id", movie_factors),
    )
    rankings = np.argsort(-user_factors @ movie_factors.T).tolist()
    seen_df = spark.createDataFrame(
        [(user, ranking[0]) for user, ranking in enumerate(rankings)],
        "user_id long, movie_id long",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        recommendations = collect_sorted_rows(
            factors.recommend(model, model.movies, seen_df),
            "user_id",
            "pick_rank",
            "movie_id",
        )
    assert recommendations == [
        (user, rank, ranking[rank])
        for user, ranking in enumerate(rankings)
        for rank in range(1, 11)
    ]
    assert 0 < sum(shuffle_counts) < 5 * len(user_factors)
