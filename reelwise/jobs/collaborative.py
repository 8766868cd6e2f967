"""Jobs that export user similarities as files and tables, and derive predictions and recommendations from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelwise.functions.core import format_fixed_point
from reelwise.operators import neighbours, ratings, similarity
from reelwise.operators.cosines import SIMILARITY_DECIMALS
from reelwise.operators.joins import join_skewed
from reelwise.operators.prediction import predict, predict_pairs
from reelwise.operators.ratings import RATING_KEY
from reelwise.operators.recommendations import by_neighbours
from reelwise.operators.search import with_titles
from reelwise.session import run_in_parallel
from reelwise.sources.csv_files import read_csv
from reelwise.sources.scratch import materialize, materialize_step
from reelwise.sources.store import Snapshot, Store
from reelwise.sources.tables import read_parsed_table, read_table, get_table_version

PAIR_KEY = ["first_user", "second_user"]
CHUNK_SIZE = 1000

_FORMATTED_SIMILARITY = format_fixed_point("similarity", SIMILARITY_DECIMALS)


def load_centred_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the "ratings" table from ``input_dir`` and return the materialized mean-centred ratings."""
    return materialize_step(
        lambda: ratings.compute_centred_ratings(
            ratings.get_usable_ratings(read_parsed_table(spark, input_dir, "ratings"))
        )
    )


def _format_comparison(pairs: DataFrame, similarity_expr: str) -> DataFrame:
    return pairs.selectExpr(
        "first_user AS first",
        "second_user AS second",
        f"{similarity_expr} AS similarity",
    )


def export_similarity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    include_unrelated: bool = False,
    keep_pairs: bool = False,
) -> Snapshot:
    """Write the user means ("averages") and the similarity of users with co-rated movies ("comparison") as CSV.

    ``include_unrelated`` also includes all other pairs, with similarity 0. ``keep_pairs`` also writes the pairs as a
    typed table, with their co-rated movie counts.
    """
    ratings_version, raw_ratings = run_in_parallel(
        spark,
        lambda: get_table_version(spark, input_dir, "ratings"),
        lambda: read_parsed_table(spark, input_dir, "ratings"),
    )
    with Store(spark, output_dir).replace() as snapshot:
        snapshot.properties["ratings_version"] = ratings_version
        centred_ratings, _ = snapshot.write_all(
            centred=ratings.compute_centred_ratings(
                ratings.get_usable_ratings(raw_ratings)
            ),
            unusable_ratings=ratings.unusable_ratings(raw_ratings),
        )

        def write_comparison() -> None:
            pairs = (
                similarity.compute_all_user_pairs(centred_ratings)
                if include_unrelated
                else similarity.compute_user_pairs(centred_ratings)
            )
            pairs = snapshot.write("pairs", pairs) if keep_pairs else pairs
            snapshot.write(
                "comparison", _format_comparison(pairs, _FORMATTED_SIMILARITY), "csv"
            )

        averages = centred_ratings.selectExpr("user_id AS user", "average").distinct()
        run_in_parallel(
            spark, write_comparison, lambda: snapshot.write("averages", averages, "csv")
        )
    return snapshot


def export_similarity_with_self(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Snapshot:
    """Write user similarities as CSV for exploratory analysis, including self-pairs. Undefined cosines become nan."""
    with Store(spark, output_dir).replace() as snapshot:
        pairs = snapshot.write(
            "pairs",
            similarity.compute_user_pairs_with_self(
                load_centred_ratings(spark, input_dir)
            ),
        )
        snapshot.write(
            "comparison",
            _format_comparison(pairs, f"coalesce({_FORMATTED_SIMILARITY}, 'nan')"),
            "csv",
        )
    return snapshot


def _read_means(spark: SparkSession, averages_path: str) -> DataFrame:
    averages = read_csv(
        spark,
        averages_path,
        StructType.fromDDL("user bigint, average double"),
        multi_line=False,
    )
    return averages.toDF("user_id", "average")


def _read_neighbours(means: DataFrame, comparison_path: str, k: int) -> DataFrame:
    schema = StructType.fromDDL("first bigint, second bigint, similarity double")
    pairs = read_csv(
        means.sparkSession, comparison_path, schema, multi_line=False
    ).toDF(*PAIR_KEY, "similarity")
    return neighbours.nearest_from_pairs(pairs, means.select("user_id"), k)


def predict_ratings(
    spark: SparkSession, input_dir: str, output_dir: str, k: int = neighbours.NEIGHBOURS
) -> Snapshot:
    """Predict ratings from the "averages" and "comparison" exports in ``output_dir``.

    The exports are regenerated first if they are missing or were built from a different ratings version. The nearest
    neighbours are also persisted, so that a rerun does not rescan all pairs.
    """
    store = Store(spark, output_dir)
    exported_version = store.snapshot().properties.get("ratings_version")
    if exported_version is None or exported_version != get_table_version(
        spark, input_dir, "ratings"
    ):
        export_similarity(spark, input_dir, output_dir)
    with store.update() as snapshot:
        means = snapshot.read("averages").toDF("user_id", "average")
        if snapshot.properties.get("neighbours") != k:
            snapshot.write(
                "neighbours", _read_neighbours(means, *snapshot.paths("comparison"), k)
            )
            snapshot.properties["neighbours"] = k
        movies = read_table(spark, input_dir, "movies")
        snapshot.write(
            "predictions",
            predict(
                snapshot.read("neighbours"), means, snapshot.read("centred"), movies
            ),
        )
    return snapshot


def predict_requests(
    spark: SparkSession,
    averages_path: str,
    comparison_path: str,
    input_dir: str,
    requests_path: str,
    output_dir: str,
    k: int = neighbours.NEIGHBOURS,
) -> Snapshot:
    """Predict ratings for the requested (user, movie) pairs from two CSV files, falling back to the user's mean.

    The files may come from any source, but must have the headers "user,average" and "first,second,similarity".
    ``input_dir`` contains the ratings and movies tables. Requests have user_id and movie_id columns and are read as CSV
    if their path ends in ".csv", otherwise as Parquet. No state from previous runs is reused.
    """
    if requests_path.rstrip("/").endswith(".csv"):
        requests = read_csv(
            spark, requests_path, StructType.fromDDL("user_id bigint, movie_id bigint")
        )
    else:
        requests = spark.read.parquet(requests_path)
    means = _read_means(spark, averages_path)
    current_ratings = ratings.current_ratings(
        ratings.get_usable_ratings(read_table(spark, input_dir, "ratings"))
    )
    centred_ratings = join_skewed(current_ratings, means, "user_id").selectExpr(
        *RATING_KEY, "rating - average AS diff"
    )
    nearest_neighbours = _read_neighbours(means, comparison_path, k)
    movies = read_table(spark, input_dir, "movies")
    return Store(spark, output_dir).publish(
        predictions=predict_pairs(
            requests, nearest_neighbours, means, centred_ratings, movies
        )
    )


def recommend_movies(spark: SparkSession, input_dir: str, output_dir: str) -> Snapshot:
    """Overwrite each user's recommendations with the unseen movies with the highest neighbour-based predictions."""
    movies = read_table(spark, input_dir, "movies")
    recommendations = materialize_step(
        lambda: by_neighbours(load_centred_ratings(spark, input_dir), movies)
    )
    recommendations = with_titles(recommendations, movies).select(
        "user_id", "pick_rank", "movie_id", "title", "voters", "prediction"
    )
    return Store(spark, output_dir).publish(
        recommendations=recommendations.sortWithinPartitions("user_id", "pick_rank")
    )


def list_neighbours(spark: SparkSession, input_dir: str, output_dir: str) -> Snapshot:
    """Write each user's full adjacency list of neighbours and their similarities, most similar first."""
    pairs = similarity.compute_user_pairs(load_centred_ratings(spark, input_dir))
    return Store(spark, output_dir).publish(
        neighbour_lists=neighbours.adjacency_lists(pairs)
    )


def list_neighbour_chunks(
    spark: SparkSession, input_dir: str, output_dir: str, chunk_size: int = CHUNK_SIZE
) -> Snapshot:
    """Write the adjacency lists in chunks, to bound the row size even for a user paired with every other user."""
    pairs = similarity.compute_user_pairs(load_centred_ratings(spark, input_dir))
    return Store(spark, output_dir).publish(
        chunks=neighbours.adjacency_chunks(pairs, chunk_size)
    )


def list_profile_chunks(
    spark: SparkSession, input_dir: str, output_dir: str, chunk_size: int = CHUNK_SIZE
) -> Snapshot:
    """Write each user's mean and current ratings in chunks, to bound the row size even for a shared account."""
    chunks = ratings.build_profile_chunks(
        load_centred_ratings(spark, input_dir), chunk_size
    )
    return Store(spark, output_dir).publish(chunks=chunks)


def store_similarity(spark: SparkSession, input_dir: str, output_dir: str) -> Snapshot:
    """Write user means, current ratings and user pairs as tables that can be refreshed incrementally from uploads."""
    usable_ratings = ratings.get_usable_ratings(
        read_parsed_table(spark, input_dir, "ratings")
    )
    current_ratings = ratings.current_ratings(usable_ratings).selectExpr(
        *RATING_KEY, "rating", "bigint(NULL) AS line_id"
    )
    with Store(spark, output_dir).replace() as snapshot:
        current_ratings, means = snapshot.write_all(
            current_ratings=current_ratings, means=ratings.user_means(usable_ratings)
        )
        snapshot.write(
            "pairs",
            similarity.compute_user_pairs(
                ratings.subtract_user_means(current_ratings, means)
            ),
        )
    return snapshot


def refresh_similarity(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Snapshot:
    """Apply unprocessed upload lines, and recompute only the pairs that involve their users.

    Files may arrive out of order: each line is applied once, and never overwrites a rating with a higher line id. The
    "pair_changes" table lists the recomputed pairs with their old and new similarity.
    """
    with Store(spark, output_dir).update() as snapshot:
        uploads = read_table(spark, input_dir, "rating_uploads")
        if "applied_lines" in snapshot:
            uploads = uploads.join(
                snapshot.read("applied_lines"), "line_id", "left_anti"
            )
        parsed_lines = materialize(ratings.parse_uploads(uploads))
        uploaded_ratings = ratings.get_uploaded_ratings(parsed_lines)
        newer_ratings = ratings.get_newer_uploads(
            ratings.current_ratings(uploaded_ratings),
            snapshot.read("current_ratings").drop("rating"),
        )
        newer_ratings = newer_ratings.selectExpr(
            *RATING_KEY, "rating", "line_no AS line_id"
        )
        updated_users, *_ = run_in_parallel(
            spark,
            lambda: snapshot.upsert(
                "means",
                ratings.update_user_means(snapshot.read("means"), uploaded_ratings),
                ["user_id"],
            ),
            lambda: snapshot.upsert("current_ratings", newer_ratings, RATING_KEY),
            lambda: snapshot.append(
                "bad_lines", ratings.get_invalid_upload_lines(parsed_lines)
            ),
            lambda: snapshot.append("applied_lines", parsed_lines.select("line_id")),
        )

        # Cosine similarity is computed over co-rated movies, so only movies rated by the updated users are needed.
        current_ratings = snapshot.read("current_ratings")
        affected_movies = (
            join_skewed(current_ratings, updated_users, "user_id", "left_semi")
            .select("movie_id")
            .distinct()
        )
        affected_ratings = join_skewed(
            current_ratings, affected_movies, "movie_id", "left_semi"
        )
        centred_ratings = materialize(
            ratings.subtract_user_means(affected_ratings, snapshot.read("means"))
        )
        old_pairs = snapshot.read("pairs").selectExpr(
            *PAIR_KEY, "similarity AS old_similarity"
        )
        new_pairs = snapshot.upsert(
            "pairs",
            similarity.compute_user_pairs(centred_ratings, involving=updated_users),
            PAIR_KEY,
        )
        # A small set of new pairs is broadcast for the semi join, so the stored pairs are scanned without a shuffle.
        changes = new_pairs.join(
            old_pairs.join(new_pairs, PAIR_KEY, "left_semi"), PAIR_KEY, "left"
        )
        changes = changes.selectExpr(
            *PAIR_KEY, "common_movies", "old_similarity", "similarity AS new_similarity"
        )
        snapshot.write("pair_changes", changes)
    return snapshot
