"""Approximate aggregations using mergeable sketches, where an exact result would shuffle every distinct value."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions import times
from reelwise.functions.core import to_columns, literal
from reelwise.operators.importance import with_reference_time

# HyperLogLog sketches have 2^precision registers, giving standard errors of 0.4% and 0.8% respectively.
_VOCABULARY_PRECISION = 16
_AUDIENCE_PRECISION = 14
# Frequent-term sketches are sharded by term so that no single task has to merge them all.
_TERM_SHARDS = 16


def estimate_vocabulary_sizes(postings: DataFrame) -> DataFrame:
    """Return the exact token count and the approximate distinct term count, per field and for "all"."""
    # Hash the terms first, because the sketch ignores empty strings.
    sketches = postings.groupBy("field_name").agg(
        *to_columns(
            "sum(term_freq) AS tokens",
            f"hll_sketch_agg(xxhash64(term), {_VOCABULARY_PRECISION}) AS sketch",
        )
    )
    scoped_sketches = sketches.selectExpr(
        "explode(array(field_name, 'all')) AS field_name", "tokens", "sketch"
    )
    return scoped_sketches.groupBy("field_name").agg(
        *to_columns(
            "sum(tokens) AS token_count",
            "hll_sketch_estimate(hll_union_agg(sketch)) AS vocabulary",
        )
    )


def estimate_frequent_terms(
    tokens: DataFrame, min_share: float = 0.001, max_error: float = 0.0001
) -> DataFrame:
    """Return terms with at least ``min_share`` of all tokens, overcounted by at most ``max_error`` of all tokens."""
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of its input size.
    num_counters = math.ceil(3.5 / max_error)
    top_k = math.ceil(1 / (min_share - max_error))
    shards = tokens.groupBy(F.expr(f"pmod(hash(term), {_TERM_SHARDS})")).agg(
        *to_columns(
            "count(*) AS tokens",
            f"approx_top_k(term, {top_k}, {num_counters}) AS leaders",
        )
    )
    return (
        shards.selectExpr("leaders", "sum(tokens) OVER () AS token_count")
        .selectExpr("inline(leaders) AS (term, occurrences)", "token_count")
        .filter(f"occurrences >= {min_share} * token_count")
    )


def estimate_rating_count_quantiles(
    raw_ratings: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the row count per movie and per user, with a rank error of at most 0.01%."""
    entity_ids = raw_ratings.selectExpr(
        "stack(2, 'movie', movie_id, 'user', user_id) AS (entity, id)"
    ).filter("id IS NOT NULL")
    fractions = ", ".join(f"{percentile}D / 100" for percentile in percentiles)
    summaries = entity_ids.groupBy("entity", "id").count().groupBy("entity")
    summaries = summaries.agg(
        *to_columns(
            "count(*) AS entity_count",
            f"percentile_approx(count, array({fractions}), 10000) AS counts",
        )
    )
    return summaries.selectExpr(
        "entity", "entity_count", "posexplode(counts) AS (place, rating_count)"
    ).selectExpr(
        "entity",
        f"array({', '.join(map(str, percentiles))})[place] AS pct",
        "entity_count",
        "rating_count",
    )


def estimate_audience_sizes(clicks: DataFrame) -> DataFrame:
    """Estimate the number of distinct users who clicked each movie per period, omitting periods with none."""
    periods = times.reporting_period_conditions("clicked_at", "now")
    valid_clicks = with_reference_time(
        clicks.filter("movie_id IS NOT NULL AND user_id IS NOT NULL"), clicks
    )
    estimate_exprs = [
        f"hll_sketch_estimate(hll_sketch_agg(if({condition}, user_id, NULL), {_AUDIENCE_PRECISION})) AS in_{name}"
        for name, condition in periods.items()
    ]
    stack_args = ", ".join(f"{literal(name)}, in_{name}" for name in periods)
    estimates = valid_clicks.groupBy("movie_id").agg(*to_columns(*estimate_exprs))
    per_period = estimates.selectExpr(
        "movie_id", f"stack({len(periods)}, {stack_args}) AS (period_name, audience)"
    )
    return per_period.filter("audience > 0")
