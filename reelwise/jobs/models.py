"""Jobs that train, persist and evaluate the models."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs.documents import load_source_documents
from reelwise.jobs.search import search_source_documents
from reelwise.models import click_ranking, factors, genres, themes
from reelwise.models.biases import fit_biases
from reelwise.operators import ratings
from reelwise.operators.analysis import ABSTRACT_MAPPING, analyze
from reelwise.operators.importance import with_ranking_signals
from reelwise.operators.index import build_index, build_unit_vectors
from reelwise.operators.joins import join_skewed
from reelwise.operators.prediction import hold_out_latest
from reelwise.operators.ratings import RATING_KEY
from reelwise.operators.search import get_top_hits, with_titles
from reelwise.sources.scratch import materialize
from reelwise.sources.store import PendingSnapshot, Snapshot, Store
from reelwise.sources.tables import read_table, read_tables


def _read_current_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    return ratings.current_ratings(
        ratings.get_usable_ratings(read_table(spark, input_dir, "ratings"))
    )


def _materialize_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    return materialize(
        _read_current_ratings(spark, input_dir).select(*RATING_KEY, "rating")
    )


def train_biases(
    spark: SparkSession, input_dir: str, output_dir: str, iterations: int = 10
) -> Snapshot:
    """Fit the user and movie biases, and persist them with the global mean rating."""
    biases = fit_biases(_materialize_ratings(spark, input_dir), iterations)
    with Store(spark, output_dir).replace() as snapshot:
        snapshot.write("biases", biases.as_table())
        snapshot.properties["mean"] = biases.mean
    return snapshot


def load_factor_model(snapshot: Snapshot) -> factors.FactorModel:
    """Load the factor model from a snapshot."""
    user_factors = snapshot.read("users")
    movie_factors = snapshot.read("movies")
    return factors.FactorModel(
        snapshot.properties["mean"],
        snapshot.properties["rank"],
        user_factors,
        movie_factors,
    )


def _write_factor_model(
    snapshot: PendingSnapshot, model: factors.FactorModel
) -> factors.FactorModel:
    snapshot.write_all(users=model.users, movies=model.movies)
    snapshot.properties.update(mean=model.mean, rank=model.rank)
    return load_factor_model(snapshot)


def evaluate_factors(
    spark: SparkSession, input_dir: str, output_dir: str, rank: int = 8
) -> Snapshot:
    """Train a factor model, holding out each user's latest 20% of ratings, and compare RMSE to a user-mean baseline."""
    train_ratings, holdout_ratings = hold_out_latest(
        _read_current_ratings(spark, input_dir)
    )
    baselines = ratings.user_means(train_ratings).selectExpr(
        "user_id", "average AS baseline"
    )
    targets = join_skewed(
        holdout_ratings.select(*RATING_KEY, "rating"), baselines, "user_id"
    )
    rmse_exprs = [
        f"sqrt(avg(pow({column} - rating, 2))) AS {column}_rmse"
        for column in ("baseline", "prediction")
    ]
    with Store(spark, output_dir).replace() as snapshot:
        model = _write_factor_model(snapshot, factors.fit_factors(train_ratings, rank))
        predictions = snapshot.write("predictions", factors.predict(model, targets))
        snapshot.write(
            "errors", predictions.selectExpr("count(*) AS held_out", *rmse_exprs)
        )
    return snapshot


def recommend_by_factors(
    spark: SparkSession, input_dir: str, output_dir: str, rank: int = 8
) -> Snapshot:
    """Train a factor model on all ratings, and write the top ten unseen catalogue movies for each user with ratings."""
    current_ratings = _materialize_ratings(spark, input_dir)
    movies = read_table(spark, input_dir, "movies")
    with Store(spark, output_dir).replace() as snapshot:
        model = _write_factor_model(
            snapshot, factors.fit_factors(current_ratings, rank)
        )
        recommendations = with_titles(
            factors.recommend(model, movies, current_ratings), movies
        )
        snapshot.write(
            "recommendations",
            recommendations.select(
                "user_id", "pick_rank", "movie_id", "title", "prediction"
            ),
        )
    return snapshot


def classify_genres(spark: SparkSession, input_dir: str, output_dir: str) -> Snapshot:
    """Train a genre classifier on the abstracts, classify the held-out and unlabelled movies, and report accuracy."""
    docs = materialize(
        load_source_documents(spark, input_dir).select("movie_id", "genres", "abstract")
    )
    postings = materialize(
        analyze(docs, ABSTRACT_MAPPING, ["movie_id"]).select("movie_id", "term")
    )
    splits = materialize(genres.split_documents(docs, postings))
    model = genres.train(splits.filter("split_name = 'train'"), postings)
    with Store(spark, output_dir).replace() as snapshot:
        model = genres.GenreModel(
            *snapshot.write_all(labels=model.labels, evidence=model.evidence)
        )
        predictions = snapshot.write(
            "predictions",
            genres.classify(model, splits.filter("split_name != 'train'"), postings),
        )
        snapshot.write("accuracy", genres.compute_accuracy(predictions))
    return snapshot


def cluster_abstracts(
    spark: SparkSession, input_dir: str, output_dir: str, clusters: int = 20
) -> Snapshot:
    """Cluster the abstracts into themes, and write each theme's size and top-weighted terms."""
    index = build_index(load_source_documents(spark, input_dir), ABSTRACT_MAPPING)
    vectors = materialize(build_unit_vectors(index, min_doc_freq=5))
    assignments = themes.assign_themes(vectors, clusters)
    with Store(spark, output_dir).replace() as snapshot:
        centroids = snapshot.write(
            "centres", themes.compute_theme_centroids(vectors, assignments)
        )
        snapshot.write_all(
            movies=themes.compute_centroid_similarity(vectors, assignments, centroids),
            themes=themes.describe_themes(centroids),
        )
    return snapshot


def learn_search_ranking(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Snapshot:
    """Fit the weight of each ranking signal on the full click log, and rank all hits.

    The evaluation holds out the last week of clicks, and tests weights fitted on the earlier clicks only.
    """
    signal_tables = read_tables(
        spark, input_dir, "movies", "paid_boosts", "result_clicks"
    )
    hits = materialize(search_source_documents(spark, input_dir))
    examples = click_ranking.build_click_examples(hits, *signal_tables)
    train_exponents = click_ranking.fit_exponents(examples.filter("NOT is_latest"))
    exponents_by_model = {
        "text_only": click_ranking.TEXT_ONLY_EXPONENTS,
        "learned": train_exponents,
    }
    final_exponents = click_ranking.fit_exponents(examples, start=train_exponents)
    ranked_hits = get_top_hits(
        with_ranking_signals(hits, *signal_tables).selectExpr(
            "*", f"{click_ranking.score(final_exponents)} AS score"
        )
    )
    with Store(spark, output_dir).replace() as snapshot:
        snapshot.write_all(
            hits=ranked_hits.select(
                "search_id",
                "hit_rank",
                "movie_id",
                *click_ranking.FEATURE_EXPRS,
                "score",
            ),
            evaluation=click_ranking.compute_holdout_loss(
                examples.filter("is_latest"), **exponents_by_model
            ),
        )
        snapshot.properties["exponents"] = final_exponents
    return snapshot
