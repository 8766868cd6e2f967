"""Rating validation, and the per-user and per-movie aggregates used for recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions import rating_text
from reelwise.functions.core import to_columns, literal, evaluate_once
from reelwise.functions.text import comma_tokens
from reelwise.operators.joins import MAX_LOCAL_LOAD, join_skewed, with_global_aggregate
from reelwise.operators.ranking import collect_sorted_chunks
from reelwise.sources.scratch import materialize_measured

POPULAR_SHARE = 0.25
RATING_KEY = ["user_id", "movie_id"]

_RATINGS_PER_TASK = 1_000_000


def get_usable_ratings(raw: DataFrame) -> DataFrame:
    """Return the rows with a user id, a movie id and a parsable rating, truncating the rating to an integer."""
    typed = raw.selectExpr(
        "line_no",
        *RATING_KEY,
        f"{rating_text.parse_rating('rating')} AS rating",
        "rated_at",
    )
    return typed.filter(
        "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"
    )


def unusable_ratings(raw: DataFrame) -> DataFrame:
    """Return the rows rejected by ``get_usable_ratings``, unchanged except for an added ``reason`` column."""
    reason_expr = f"""CASE WHEN user_id IS NULL THEN 'no_user'
                      WHEN movie_id IS NULL THEN 'no_movie'
                      WHEN {rating_text.parse_rating('rating')} IS NULL THEN 'bad_rating' END"""
    return raw.selectExpr("*", f"{reason_expr} AS reason").filter("reason IS NOT NULL")


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each uploaded line into a ``status`` and, if the status is "ok", typed columns. Supports streaming."""
    lines = uploads.selectExpr(
        "*", f"{rating_text.strip_carriage_return('line_text')} AS line"
    )
    parsed_expr = f"""named_struct(
        'user_id', {rating_text.parse_unsigned_int('get(cells, 0)', 18)},
        'movie_id', {rating_text.parse_unsigned_int('get(cells, 1)', 18)},
        'rating', {rating_text.parse_rating('get(cells, 2)')},
        'rated_at', timestamp_seconds({rating_text.parse_unsigned_int('get(cells, 3)', 10)}))"""
    status_expr = f"""CASE WHEN line IS NULL OR line = '' THEN 'blank'
                      WHEN line = {literal(rating_text.UPLOAD_HEADER)} THEN 'header'
                      WHEN cells IS NULL OR size(cells) != 4 THEN 'malformed'
                      WHEN parsed.user_id IS NULL OR parsed.movie_id IS NULL THEN 'bad_id'
                      WHEN parsed.rating IS NULL THEN 'bad_rating' ELSE 'ok' END"""
    typed_exprs = [
        f"if(status = 'ok', parsed.{name}, NULL) AS {name}"
        for name in (*RATING_KEY, "rating", "rated_at")
    ]
    return (
        lines.selectExpr(
            "*", f"{evaluate_once(rating_text.split_csv_line('line'))} AS cells"
        )
        .selectExpr("*", f"{evaluate_once(parsed_expr)} AS parsed")
        .selectExpr("*", f"{status_expr} AS status")
        .selectExpr(*uploads.columns, "status", *typed_exprs)
    )


def get_uploaded_ratings(parsed: DataFrame) -> DataFrame:
    """Return the valid upload lines in the schema of ``get_usable_ratings``, with ``line_id`` as ``line_no``."""
    return parsed.filter("status = 'ok'").selectExpr(
        "line_id AS line_no", *RATING_KEY, "rating", "rated_at"
    )


def get_invalid_upload_lines(parsed: DataFrame) -> DataFrame:
    """Return the upload lines that are neither a valid rating nor a header."""
    return parsed.filter("status NOT IN ('ok', 'header')").select(
        "line_id", "file_name", "line_text", "status"
    )


def user_means(usable: DataFrame) -> DataFrame:
    """Compute each user's mean over all their usable ratings, including superseded ones. Supports streaming."""
    totals = usable.groupBy("user_id").agg(
        *to_columns(
            "count(*) AS rating_count",
            "sum(rating) AS rating_sum",
            "max(rated_at) AS last_rated_at",
        )
    )
    return totals.selectExpr("*", "rating_sum / rating_count AS average")


def update_user_means(stored: DataFrame, usable: DataFrame) -> DataFrame:
    """Merge new usable ratings into the stored means, returning only the affected users."""
    combined = stored.join(usable, "user_id", "left_semi").unionByName(
        user_means(usable)
    )
    totals = combined.groupBy("user_id").agg(
        *to_columns(
            "sum(rating_count) AS rating_count",
            "sum(rating_sum) AS rating_sum",
            "max(last_rated_at) AS last_rated_at",
        )
    )
    return totals.selectExpr("*", "rating_sum / rating_count AS average")


def current_ratings(usable: DataFrame) -> DataFrame:
    """Deduplicate to the last written rating per user and movie, counting rows in ``line_count``. Supports streaming."""
    return usable.groupBy(*RATING_KEY).agg(
        *to_columns(
            "max_by(rating, line_no) AS rating",
            "max_by(rated_at, line_no) AS rated_at",
            "max(line_no) AS line_no",
            "count(*) AS line_count",
        )
    )


def get_newer_uploads(uploads: DataFrame, stored: DataFrame) -> DataFrame:
    """Left join the uploads' ``current_ratings`` to the stored rows, keeping those with no ``line_id`` or an older one."""
    # The semi join broadcasts a small upload, which avoids shuffling the whole stored table for the outer join.
    stored = stored.join(uploads, RATING_KEY, "left_semi")
    return uploads.join(stored, RATING_KEY, "left").filter(
        "line_id IS NULL OR line_id < line_no"
    )


def subtract_user_means(current: DataFrame, means: DataFrame) -> DataFrame:
    """Mean-centre the current ratings, adding the user's ``rating_count`` and ``average``, ``diff`` and ``scaled_diff``.

    ``diff`` is the rating minus the average, and ``scaled_diff`` is ``diff`` times the user's rating count. That factor
    cancels out of the cosine between users and makes the value an integer, so sums of products are exact and
    independent of row order.
    """
    return _compute_mean_diffs(join_skewed(current, means, "user_id"))


def _compute_mean_diffs(ratings_with_means: DataFrame) -> DataFrame:
    return ratings_with_means.selectExpr(
        *RATING_KEY,
        "rating",
        "rating_count",
        "average",
        "rating - average AS diff",
        "double(rating) * rating_count - rating_sum AS scaled_diff",
    )


def compute_centred_ratings(usable: DataFrame) -> DataFrame:
    """Compute the result of ``subtract_user_means`` directly from the usable ratings.

    Most users' rows are shuffled once, into partitions of bounded size. To avoid skew, the rows of very active users
    are also partitioned by movie.
    """
    is_hot_user = f"rating_count > {MAX_LOCAL_LOAD}"
    metric_exprs = {
        "rows": F.expr("nvl(sum(rating_count), 0)"),
        "any_active": F.expr(f"any({is_hot_user})"),
    }
    means, metrics = materialize_measured(
        user_means(usable).drop("last_rated_at"), **metric_exprs
    )
    n_partitions = max(
        usable.sparkSession.sparkContext.defaultParallelism,
        metrics["rows"] // _RATINGS_PER_TASK,
    )

    def centre_by_user(df: DataFrame) -> DataFrame:
        current = current_ratings(df.repartition(n_partitions, "user_id"))
        return _compute_mean_diffs(
            current.join(means.repartition(n_partitions, "user_id"), "user_id")
        )

    if not metrics["any_active"]:
        return centre_by_user(usable)
    hot_user_means = F.broadcast(means.filter(is_hot_user))
    non_hot_ratings, hot_ratings = (
        usable.join(hot_user_means, "user_id", how)
        for how in ("left_anti", "left_semi")
    )
    return centre_by_user(non_hot_ratings).union(
        subtract_user_means(current_ratings(hot_ratings), hot_user_means)
    )


def build_rating_profiles(centred: DataFrame) -> DataFrame:
    """Build one nested record per user, with all their current ratings sorted by movie id.

    By design, a record grows with the user's number of distinct movies. Use ``build_profile_chunks`` to bound its size.
    """
    grouped = centred.groupBy("user_id", "average")
    return grouped.agg(
        *to_columns(
            "count(*) AS movie_count",
            "sort_array(collect_list(struct(movie_id, rating, diff))) AS rated",
        )
    )


def build_profile_chunks(centred: DataFrame, chunk_size: int) -> DataFrame:
    """Build profiles from a materialized table, in rows of at most ``chunk_size`` ratings numbered by ``chunk_no``."""
    entries = centred.selectExpr(
        "user_id", "average", "struct(movie_id, rating, diff) AS rated"
    )
    return collect_sorted_chunks(
        entries, "user_id", ["rated.movie_id"], chunk_size
    ).selectExpr(
        "user_id",
        "chunk_no",
        "entries[0].average AS average",
        "list_size AS movie_count",
        "entries.rated AS rated",
    )


def rating_counts(raw: DataFrame) -> DataFrame:
    """Count the rating rows per movie, including unusable ones. Supports streaming."""
    return (
        raw.filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(F.expr("count(*) AS rating_count"))
    )


def popular(counts: DataFrame, threshold: float = POPULAR_SHARE) -> DataFrame:
    """Return the movies whose rating count exceeds ``threshold`` times the maximum count."""
    with_max = with_global_aggregate(counts, "most", "max(rating_count)")
    return with_max.selectExpr(
        "movie_id", "rating_count", "rating_count / most AS share"
    ).filter(f"share > {threshold}D")


def get_popular_by_genre(
    counts: DataFrame, movies: DataFrame, threshold: float = POPULAR_SHARE
) -> DataFrame:
    """Return, per genre, the movies whose rating count exceeds ``threshold`` times the genre's maximum count."""
    genre_movies = movies.join(counts, "movie_id").selectExpr(
        f"explode(array_distinct({comma_tokens('genres')})) AS genre",
        "movie_id",
        "title",
        "rating_count",
    )
    max_counts = genre_movies.groupBy("genre").agg(F.expr("max(rating_count) AS most"))
    shares = join_skewed(genre_movies, max_counts, "genre").selectExpr(
        *genre_movies.columns, "rating_count / most AS share"
    )
    return shares.filter(f"share > {threshold}D")
