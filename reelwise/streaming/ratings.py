"""Rating stream jobs. Running aggregates live in Spark's state store, and only changed rows are written."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators import ratings
from reelwise.operators.ratings import RATING_KEY
from reelwise.session import cached
from reelwise.sources.store import PendingSnapshot, Snapshot
from reelwise.streaming.runner import StreamOutput


def keep_current_ratings(output: StreamOutput, rating_uploads: DataFrame) -> Snapshot:
    """Maintain the latest uploaded rating per user and movie, and quarantine invalid lines."""
    parsed_lines = ratings.parse_uploads(rating_uploads)
    latest_ratings = ratings.current_ratings(
        ratings.get_uploaded_ratings(parsed_lines)
    ).withColumnRenamed("line_no", "last_line_id")
    output.maintain(
        latest_ratings,
        lambda draft, batch: draft.upsert("current_ratings", batch, RATING_KEY),
    )
    output.set_aside("bad_lines", ratings.get_invalid_upload_lines(parsed_lines))
    return output.wait()


def keep_user_means(output: StreamOutput, raw_ratings: DataFrame) -> Snapshot:
    """Maintain each user's mean rating, and quarantine invalid rows."""
    means = ratings.user_means(ratings.get_usable_ratings(raw_ratings))
    means = means.select("user_id", "rating_count", "average", "last_rated_at")
    output.maintain(
        means, lambda draft, batch: draft.upsert("means", batch, ["user_id"])
    )
    output.set_aside("unusable_ratings", ratings.unusable_ratings(raw_ratings))
    return output.wait()


def keep_popular_movies(output: StreamOutput, raw_ratings: DataFrame) -> Snapshot:
    """Publish the list of popular movies after every batch.

    The maximum rating count never decreases, so a movie can only be popular if it already was or is rated in the
    current batch. The counts of all other movies stay in the state store and are not read.
    """

    def publish_popular_movies(draft: PendingSnapshot, counts: DataFrame) -> None:
        if "popular" in draft:
            combined_counts = counts.unionByName(draft.read("popular").drop("share"))
            counts = combined_counts.groupBy("movie_id").agg(
                F.expr("max(rating_count) AS rating_count")
            )
        with cached(counts) as candidates:
            draft.write("popular", ratings.popular(candidates))

    output.maintain(ratings.rating_counts(raw_ratings), publish_popular_movies)
    return output.wait()
