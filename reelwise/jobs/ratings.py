"""Jobs that ingest, merge and report on ratings."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelwise.operators import ratings
from reelwise.operators.ratings import RATING_KEY
from reelwise.sources.scratch import materialize
from reelwise.sources.store import Snapshot, Store
from reelwise.sources.tables import read_table


def list_popular_movies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    threshold: float = ratings.POPULAR_SHARE,
    text_order: bool = False,
) -> Snapshot:
    """Write the movies whose rating count exceeds ``threshold`` times that of the most rated movie, sorted by id.

    ``text_order`` sorts the ids lexicographically, so that 10 comes before 2.
    """
    popular_movies = ratings.popular(
        ratings.rating_counts(read_table(spark, input_dir, "ratings")), threshold
    )
    sort_key = F.expr("string(movie_id)" if text_order else "movie_id")
    return Store(spark, output_dir).publish(popular=popular_movies.orderBy(sort_key))


def compute_user_means(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Snapshot:
    """Compute each user's mean rating, and quarantine the unusable rows with their rejection reasons."""
    raw_ratings = read_table(spark, input_dir, "ratings")
    means = ratings.user_means(ratings.get_usable_ratings(raw_ratings)).select(
        "user_id", "rating_count", "average"
    )
    return Store(spark, output_dir).publish(
        means=means, unusable_ratings=ratings.unusable_ratings(raw_ratings)
    )


def export_rating_profiles(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Snapshot:
    """Aggregate the ratings into one nested record per user, written as a table and as JSON keyed by movie id."""
    centred_ratings = ratings.compute_centred_ratings(
        ratings.get_usable_ratings(read_table(spark, input_dir, "ratings"))
    )
    ratings_map_expr = "map_from_arrays(rated.movie_id, transform(rated, r -> struct(r.rating, r.diff))) AS ratings"
    with Store(spark, output_dir).replace() as snapshot:
        profiles = snapshot.write(
            "profiles", ratings.build_rating_profiles(centred_ratings)
        )
        snapshot.write(
            "profiles_json",
            profiles.selectExpr("user_id AS id", "average", ratings_map_expr),
            "json",
        )
    return snapshot


def ingest_uploads(spark: SparkSession, input_dir: str, output_dir: str) -> Snapshot:
    """Parse uploaded rating files into a typed table, quarantine invalid lines, and count lines by file and status."""
    with Store(spark, output_dir).replace() as snapshot:
        parsed_lines = snapshot.write(
            "lines",
            ratings.parse_uploads(read_table(spark, input_dir, "rating_uploads")),
        )
        snapshot.write_all(
            ratings=ratings.get_uploaded_ratings(parsed_lines),
            bad_lines=ratings.get_invalid_upload_lines(parsed_lines),
            line_counts=parsed_lines.groupBy("file_name", "status").agg(
                F.expr("count(*) AS line_count")
            ),
        )
    return snapshot


def store_current_ratings(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Snapshot:
    """Write the latest usable rating for each user and movie, as the target table for merging uploads."""
    current_ratings = ratings.current_ratings(
        ratings.get_usable_ratings(read_table(spark, input_dir, "ratings"))
    )
    merge_target = current_ratings.selectExpr(
        *RATING_KEY,
        "rating",
        "rated_at",
        "'kept' AS outcome",
        "bigint(NULL) AS line_id"
    )
    return Store(spark, output_dir).publish(current_ratings=merge_target)


def merge_uploads(spark: SparkSession, input_dir: str, output_dir: str) -> Snapshot:
    """Idempotently upsert uploaded ratings into the stored current ratings, keeping the latest line for each key."""
    parsed_lines = ratings.parse_uploads(read_table(spark, input_dir, "rating_uploads"))
    latest_uploads = materialize(
        ratings.current_ratings(ratings.get_uploaded_ratings(parsed_lines))
    )
    with Store(spark, output_dir).update() as snapshot:
        newer_ratings = ratings.get_newer_uploads(
            latest_uploads,
            snapshot.read("current_ratings").select(*RATING_KEY, "outcome", "line_id"),
        )
        outcome_expr = (
            "if(outcome IN ('kept', 'replaced'), 'replaced', 'inserted') AS outcome"
        )
        changes = newer_ratings.selectExpr(
            *RATING_KEY, "rating", "rated_at", outcome_expr, "line_no AS line_id"
        )
        snapshot.upsert("current_ratings", changes, RATING_KEY)
    return snapshot
