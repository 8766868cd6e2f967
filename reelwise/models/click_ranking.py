"""Learn ranking weights for text score, click importance and paid class from the click log.

A hit's score is a product of powers of the three signals, and users are assumed to click a search's hits in
proportion to their scores (a conditional logit model). The exponents are fitted by Newton's method; each step is one
aggregation that returns the gradient and Hessian (12 values).
"""

import itertools

import numpy as np
from pyspark.sql import DataFrame

from reelwise.functions.core import to_columns
from reelwise.operators.importance import (
    WEEK_MICROS,
    build_paid_class_timeline,
    compute_importance_at_week_start,
    bucket_clicks_by_week,
)
from reelwise.operators.joins import join_skewed
from reelwise.sources.scratch import materialize

# Log-transformed signals. The offset prevents a zero score for movies with no clicks.
FEATURE_EXPRS = {
    "text_score": "ln(text_score)",
    "importance": "ln(0.001D + importance)",
    "paid_class": "ln(1 + paid_class)",
}
TEXT_ONLY_EXPONENTS = {"text_score": 1.0, "importance": 0.0, "paid_class": 0.0}

# Strength of the prior, in pseudo-clicks, that shrinks the exponents towards the text-only ranking.
_PRIOR_STRENGTH = 5.0
_TOLERANCE = 0.01
# Identifies a choice set: the hits of one search in one week.
_CHOICE_SET_KEY = ["search_id", "week_end"]


def _compute_class_exposure(movie_weeks: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return one row per movie, week and ``paid_class``, with the fraction of the week in that class as ``exposure``."""
    end_expr = "(unix_micros(week_end) + 1)"
    overlap_expr = f"least(unix_micros(valid_to), {end_expr}) - greatest(unix_micros(valid_from), {end_expr} - {WEEK_MICROS})"
    paid_intervals = (
        join_skewed(movie_weeks, timeline, "movie_id")
        .selectExpr("*", f"{overlap_expr} AS micros")
        .filter("micros > 0")
    )
    # The whole week defaults to class 0 (unpaid); each paid interval moves its duration from class 0 to its own class.
    deltas = paid_intervals.selectExpr(
        *movie_weeks.columns,
        "stack(2, paid_class, micros, 0, -micros) AS (paid_class, micros)",
    )
    by_class = deltas.union(movie_weeks.selectExpr("*", "0", f"{WEEK_MICROS}")).groupBy(
        *movie_weeks.columns, "paid_class"
    )
    return by_class.agg(*to_columns(f"sum(micros) / {WEEK_MICROS} AS exposure")).filter(
        "exposure > 0"
    )


def build_click_examples(
    hits: DataFrame, movies: DataFrame, boosts: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Build one example per hit, week and paid class, with its ``clicks``, for weeks in which the search had a clicked hit.

    Uses the full log and attributes each click to the movie's paid class at the time it was received. Importance is
    itself a click count, so it is computed from earlier weeks to avoid leakage. ``is_latest`` flags the last week.
    """
    weekly_clicks = materialize(bucket_clicks_by_week(clicks))
    timeline = materialize(build_paid_class_timeline(boosts))
    hit_clicks = join_skewed(
        weekly_clicks,
        hits.select("search_id", "movie_id"),
        ["search_id", "movie_id"],
        "left_semi",
    )
    paid_clicks = join_skewed(hit_clicks, timeline, "movie_id").filter(
        "valid_from <= received_at AND received_at < valid_to"
    )
    clicks_with_class = hit_clicks.join(
        paid_clicks.select("click_id", "paid_class"), "click_id", "left"
    ).fillna(0, "paid_class")
    example_key = [*_CHOICE_SET_KEY, "movie_id", "paid_class"]
    click_counts = clicks_with_class.groupBy(*example_key).agg(
        *to_columns("count(*) AS clicks")
    )

    choice_sets = hit_clicks.selectExpr(
        *_CHOICE_SET_KEY, "week_end = now AS is_latest"
    ).distinct()
    candidates = join_skewed(
        hits.withColumnRenamed("score", "text_score"), choice_sets, "search_id"
    )
    signals = _compute_class_exposure(
        materialize(compute_importance_at_week_start(movies, weekly_clicks)), timeline
    )
    examples = join_skewed(
        join_skewed(candidates, signals, ["movie_id", "week_end"]),
        click_counts,
        example_key,
        "left",
    )
    return materialize(examples.fillna(0, "clicks"))


def score(exponents: dict[str, float]) -> str:
    """Return the SQL expression for a hit's score under the given exponents."""
    return (
        "exp("
        + " + ".join(
            f"{exponents[name]!r}D * {feature}"
            for name, feature in FEATURE_EXPRS.items()
        )
        + ")"
    )


def fit_exponents(
    examples: DataFrame,
    start: dict[str, float] = TEXT_ONLY_EXPONENTS,
    max_steps: int = 20,
) -> dict[str, float]:
    """Fit the exponents that maximize the regularized likelihood of the observed clicks."""
    features = list(FEATURE_EXPRS.values())
    prior = np.array(list(TEXT_ONLY_EXPONENTS.values()))
    indices = range(len(features))
    index_pairs = list(itertools.product(indices, indices))
    weights = np.array([start[name] for name in FEATURE_EXPRS])
    for _ in range(max_steps):
        scored = examples.selectExpr(
            "*",
            f"exposure * {score(dict(zip(FEATURE_EXPRS, weights.tolist())))} AS score",
        )
        choice_set_stats = scored.groupBy(*_CHOICE_SET_KEY).agg(
            *to_columns(
                "sum(clicks) AS clicks",
                *(f"sum(clicks * {features[i]}) AS observed_{i}" for i in indices),
                *(
                    f"sum(score * {features[i]}) / sum(score) AS mean_{i}"
                    for i in indices
                ),
                *(
                    f"sum(score * {features[i]} * {features[j]}) / sum(score) AS moment_{i}_{j}"
                    for i, j in index_pairs
                ),
            )
        )
        totals = choice_set_stats.selectExpr(
            *(f"nvl(sum(observed_{i} - clicks * mean_{i}), 0)" for i in indices),
            *(
                f"nvl(sum(clicks * (moment_{i}_{j} - mean_{i} * mean_{j})), 0)"
                for i, j in index_pairs
            ),
        ).first()
        gradient = np.array(totals[: len(indices)]) - _PRIOR_STRENGTH * (
            weights - prior
        )
        neg_hessian = np.reshape(
            totals[len(indices) :], (len(indices), -1)
        ) + _PRIOR_STRENGTH * np.eye(len(indices))
        step = np.linalg.solve(neg_hessian, gradient)
        # Cap the step size, since a full Newton step can overshoot far from the optimum.
        weights = weights + step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return dict(zip(FEATURE_EXPRS, weights.tolist()))


def compute_holdout_loss(
    examples: DataFrame, **rankings: dict[str, float]
) -> DataFrame:
    """Return the total click count and the mean negative log-likelihood per click for each named set of exponents."""
    agg_exprs = ["sum(clicks) AS clicks"]
    for name, exponents in rankings.items():
        score_expr = score(exponents)
        agg_exprs.append(
            f"sum(clicks) * ln(sum(exposure * {score_expr})) - sum(clicks * ln({score_expr})) AS {name}"
        )
    loss_exprs = (
        f"try_divide(sum({name}), sum(clicks)) AS {name}_loss" for name in rankings
    )
    return (
        examples.groupBy(*_CHOICE_SET_KEY)
        .agg(*to_columns(*agg_exprs))
        .selectExpr("nvl(sum(clicks), 0) AS test_clicks", *loss_exprs)
    )
