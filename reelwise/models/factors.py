"""Latent factor model: user and movie biases, plus alternating least squares (ALS) on the residuals."""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.core import to_columns
from reelwise.models.biases import fit_biases
from reelwise.models.blocks import Block, estimate_block_count, pack_blocks, map_blocks
from reelwise.operators.circles import with_user_blocks
from reelwise.operators.joins import join_skewed, join_sliced
from reelwise.operators.ranking import top_k
from reelwise.operators.ratings import RATING_KEY
from reelwise.operators.recommendations import PICKS, best_picks
from reelwise.session import task_count
from reelwise.sources.scratch import materialize, materialize_measured, release_tables

# A user or movie with more ratings than this is a hot key, and its ratings are spread across all blocks.
MAX_LOCAL_RATINGS = 100_000

# Number of leading axes whose signs are used to bucket vectors into orthants.
_SIGNED_AXES = 6
# Number and size of the steps per dimension of the 2D grid that buckets users within an orthant.
_GRID_STEPS = 48
_GRID_STEP = 0.0625
_USERS_PER_SLICE = 2000


@dataclass(frozen=True)
class FactorModel:
    """A fitted model. ``users`` and ``movies`` each hold an id, a ``bias`` and a ``factors`` array of length ``rank``."""

    mean: float
    rank: int
    users: DataFrame
    movies: DataFrame

    def side(self, entity: str) -> DataFrame:
        """Return the "user" or "movie" table flattened to scalar columns, prefixed with the entity name for joining."""
        table = self.users if entity == "user" else self.movies
        factor_exprs = [
            f"factors[{axis}] AS {entity}_{axis}" for axis in range(self.rank)
        ]
        flattened = table.selectExpr(
            f"{entity}_id", f"bias AS {entity}_bias", *factor_exprs
        )
        orthant_expr = " + ".join(
            f"if({entity}_{axis} > 0, {1 << axis}, 0)"
            for axis in range(self.signed_axes)
        )
        norm_expr = f"sqrt({self.dot(entity, entity)})"
        return flattened.selectExpr(
            "*",
            f"{norm_expr} AS {entity}_length",
            f"{orthant_expr} AS {entity}_orthant",
        )

    @property
    def signed_axes(self) -> int:
        return min(self.rank, _SIGNED_AXES)

    def dot(self, left: str = "user", right: str = "movie") -> str:
        return (
            "("
            + " + ".join(f"{left}_{axis} * {right}_{axis}" for axis in range(self.rank))
            + ")"
        )


def _solve_normal_equations(sums: Column, rank: int) -> Column:
    """Solve normal equations packed as the matrix's upper triangle followed by the right-hand side."""

    def solve(equations: pa.Array) -> pa.Array:
        upper_indices = np.triu_indices(rank)
        values = (
            equations.flatten().to_numpy().reshape(-1, len(upper_indices[0]) + rank)
        )
        matrices = np.zeros((len(values), rank, rank))
        matrices[:, upper_indices[0], upper_indices[1]] = matrices[
            :, upper_indices[1], upper_indices[0]
        ] = values[:, :-rank]
        solutions = np.linalg.solve(matrices, values[:, -rank:, None])
        return pa.ListArray.from_arrays(
            np.arange(len(values) + 1) * rank, solutions.ravel()
        )

    return F.arrow_udf(solve, "array<double>")(sums)


@dataclass(frozen=True)
class _PackedResiduals:
    """Packed user or movie residuals: ``whole`` for keys in a single block, ``spread`` for hot keys split across blocks."""

    key: str
    whole: DataFrame
    spread: list[DataFrame]


def _pack_residuals(
    residuals: DataFrame, key: str, biases: DataFrame, num_blocks: int
) -> _PackedResiduals:
    (other_key,) = set(RATING_KEY) - {key}
    entries = residuals.select("block", key, other_key, "residual")
    hot_keys = biases.filter(f"rating_count > {MAX_LOCAL_RATINGS}").select(key)
    hot_keys, metrics = materialize_measured(hot_keys, owners=F.count("*"))
    if not metrics["owners"]:
        return _PackedResiduals(key, pack_blocks(entries, num_blocks), [])
    regular_entries, hot_entries = (
        join_skewed(entries, hot_keys, key, how) for how in ("left_anti", "left_semi")
    )
    hot_entries = hot_entries.withColumn(
        "block", F.expr(f"int(pmod(xxhash64({other_key}), {num_blocks}))")
    )
    return _PackedResiduals(
        key,
        pack_blocks(regular_entries, num_blocks),
        [pack_blocks(hot_entries, num_blocks)],
    )


def _solve_factors(
    residuals: _PackedResiduals, others: DataFrame, rank: int, regularisation: float
) -> DataFrame:
    """Solve for each user's or movie's least-squares factors, holding the other side's factors (``others``) fixed.

    The normal equations are additive across blocks, so no single task needs all the ratings of a hot key.
    """
    key = residuals.key
    upper_indices = [(i, j) for i in range(rank) for j in range(i, rank)]

    def build_equations(block: Block, factors: np.ndarray) -> pa.Table:
        x = factors.take(block["slots"], axis=1)
        gram_terms = (x[i] * x[j] + regularisation * (i == j) for i, j in upper_indices)
        terms = chain(gram_terms, (block["values"] * component for component in x))
        sums = np.column_stack(
            [np.add.reduceat(term, block["starts"]) for term in terms]
        )
        packed_sums = pa.ListArray.from_arrays(
            np.arange(len(sums) + 1) * sums.shape[1], sums.ravel()
        )
        return pa.table({key: block["owners"], "sums": packed_sums})

    schema = f"{key} {residuals.whole.schema['owners'].dataType.elementType.simpleString()}, sums array<double>"
    equations = map_blocks(residuals.whole, others, rank, build_equations, schema)
    elementwise_sum = F.array(
        *to_columns(
            *(f"sum(sums[{index}])" for index in range(len(upper_indices) + rank))
        )
    )
    for blocks in residuals.spread:
        equations = equations.union(
            map_blocks(blocks, others, rank, build_equations, schema)
            .groupBy(key)
            .agg(elementwise_sum)
        )
    return materialize(
        equations.select(
            key, _solve_normal_equations(F.col("sums"), rank).alias("factors")
        )
    )


def fit_factors(
    ratings: DataFrame, rank: int = 8, iterations: int = 6, regularisation: float = 0.1
) -> FactorModel:
    """Fit a model to a materialized table with one rating per user and movie."""
    biases = fit_biases(ratings, iterations=2, shrinkage=3)
    num_blocks = estimate_block_count(ratings)
    rows = with_user_blocks(
        ratings.selectExpr(*RATING_KEY, f"rating - {biases.mean!r}D AS residual"),
        num_blocks,
    )
    for key, bias_table in zip(RATING_KEY, (biases.users, biases.movies)):
        rows = join_skewed(rows, bias_table, key).selectExpr(
            *RATING_KEY, "block", "residual - bias AS residual"
        )
    residuals = materialize(rows)
    # Assign each movie to the block of one of its raters, chosen by hash to keep block sizes roughly balanced.
    movie_blocks = residuals.groupBy("movie_id").agg(
        F.expr("min_by(block, xxhash64(movie_id, user_id)) AS block")
    )
    by_user = _pack_residuals(residuals, "user_id", biases.users, num_blocks)
    by_movie = _pack_residuals(
        join_skewed(residuals.drop("block"), movie_blocks, "movie_id"),
        "movie_id",
        biases.movies,
        num_blocks,
    )
    release_tables(residuals)
    initial_factors = ", ".join(
        f"xxhash64({axis}, user_id) / {2.0**64}D" for axis in range(rank)
    )
    users = biases.users.selectExpr("user_id", f"array({initial_factors}) AS factors")
    stale_tables = []
    for _ in range(iterations):
        movies = _solve_factors(by_movie, users, rank, regularisation)
        users = _solve_factors(by_user, movies, rank, regularisation)
        release_tables(*stale_tables)
        stale_tables = [users, movies]
    release_tables(by_user.whole, by_movie.whole, *by_user.spread, *by_movie.spread)
    users = biases.users.join(users, "user_id")
    movies = biases.movies.join(movies, "movie_id")
    return FactorModel(
        biases.mean, rank, users.drop("rating_count"), movies.drop("rating_count")
    )


def predict(model: FactorModel, rows: DataFrame) -> DataFrame:
    """Add a ``prediction`` to (user_id, movie_id) rows. Unknown users and movies get zero bias and zero factors."""
    joined = rows
    for entity in ("user", "movie"):
        joined = join_skewed(joined, model.side(entity), f"{entity}_id", "left")
    prediction_expr = f"{model.mean!r}D + nvl(user_bias, 0) + nvl(movie_bias, 0) + nvl({model.dot()}, 0)"
    return joined.selectExpr(*rows.columns, f"{prediction_expr} AS prediction")


def _with_score_thresholds(
    model: FactorModel, movies: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Return each user with a score threshold (``bar``) that at least ``k`` unseen movies reach, or else -infinity.

    The threshold comes from scoring the most promising movies in the user's own and adjacent orthants. Their number is
    bounded regardless of catalogue size, so they are broadcast and the scored pairs are never shuffled.
    """
    users = model.side("user").repartition(task_count(movies.sparkSession), "user_id")
    heuristic_order = "movie_bias + movie_length / 2 DESC, movie_id"
    seed_movies = F.broadcast(
        materialize(top_k(movies, ["movie_orthant"], heuristic_order, 3 * k, "guess"))
    )
    adjacent_orthants = ", ".join(
        f"user_orthant ^ {1 << axis}" for axis in range(model.signed_axes)
    )
    seen_seeds = (
        seen.join(seed_movies, "movie_id", "left_semi")
        .groupBy("user_id")
        .agg(F.expr("collect_set(movie_id) AS known"))
    )
    probes = users.join(seen_seeds, "user_id", "left")
    probes = probes.selectExpr(
        "*", f"explode(array(user_orthant, {adjacent_orthants})) AS movie_orthant"
    )
    unseen = probes.join(seed_movies, "movie_orthant").filter(
        "array_contains(known, movie_id) IS NOT TRUE"
    )
    unseen = unseen.selectExpr(*RATING_KEY, f"movie_bias + {model.dot()} AS appeal")
    kth_best = best_picks(unseen, "appeal", k).filter(f"pick_rank = {k}")
    # The margin retains movies that tie with the threshold once scores are rounded for ranking.
    thresholds = kth_best.selectExpr("user_id", "appeal - 1e-5 AS bar")
    return materialize(
        users.join(thresholds, "user_id", "left").fillna(float("-inf"), "bar")
    )


def _grid_index_expr(value: str) -> str:
    return f"int(least({_GRID_STEPS - 1}, greatest(0, {value} / {_GRID_STEP})))"


def generate_candidates(
    model: FactorModel, catalogue: DataFrame, seen: DataFrame, k: int = PICKS
) -> DataFrame:
    """Pair each user with the catalogue movies that could reach their score threshold (``bar``).

    Axes on which the two vectors have opposite signs cannot increase the dot product. A movie's score is therefore at
    most its bias plus its norm times ``reach``, the user's norm over the remaining axes. Users with similar reach and
    threshold share one candidate list per orthant, holding the movies whose upper bound is high enough.
    """
    movies = materialize(
        catalogue.select("movie_id")
        .join(model.side("movie"), "movie_id", "left")
        .fillna(0)
    )
    sign_diff_mask = "(user_orthant ^ movie_orthant)"
    squared_norm_expr = " + ".join(
        f"if({sign_diff_mask} & {1 << axis} = 0, user_{axis} * user_{axis}, 0)"
        for axis in range(model.rank)
    )
    probes = (
        _with_score_thresholds(model, movies, seen, k)
        .selectExpr(
            "*", f"explode(sequence(0, {2**model.signed_axes - 1})) AS movie_orthant"
        )
        .selectExpr("*", f"sqrt({squared_norm_expr}) AS reach")
        .selectExpr(
            "*",
            f"{_grid_index_expr('reach')} * {_GRID_STEPS} + {_grid_index_expr('bar')} AS cell",
        )
    )
    cell_key = ["movie_orthant", "cell"]
    cell_stats = probes.groupBy(*cell_key).agg(
        *to_columns(
            "max(reach) AS furthest", "min(bar) AS lowest", "count(*) AS list_size"
        )
    )
    # The grid bounds the number of cells, so they can be broadcast. User vectors are shuffled only to cells with candidates.
    cell_stats = F.broadcast(materialize(cell_stats))
    cell_movies = movies.join(cell_stats, "movie_orthant").filter(
        "movie_bias + furthest * movie_length >= lowest"
    )
    cell_users = probes.join(
        F.broadcast(materialize(cell_movies.select(*cell_key, "list_size").distinct())),
        cell_key,
    )
    return join_sliced(cell_movies, cell_users, cell_key, "user_id", _USERS_PER_SLICE)


def recommend(
    model: FactorModel, catalogue: DataFrame, seen: DataFrame, k: int = PICKS
) -> DataFrame:
    """Return each user's exact top ``k`` unseen catalogue movies by predicted rating, without scoring all pairs."""
    score_expr = f"(movie_bias + {model.dot()})"
    unseen = (
        generate_candidates(model, catalogue, seen, k)
        .filter(f"{score_expr} >= bar")
        .selectExpr(
            *RATING_KEY, f"{model.mean!r}D + user_bias + {score_expr} AS prediction"
        )
        .join(seen, RATING_KEY, "left_anti")
    )
    return best_picks(unseen, "prediction", k).select(
        "user_id", "pick_rank", "movie_id", "prediction"
    )
