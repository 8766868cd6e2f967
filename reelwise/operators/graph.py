"""Iterative algorithms on the user similarity graph. Results are materialized every few steps to truncate lineage."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.core import to_columns
from reelwise.operators.joins import join_skewed
from reelwise.sources.scratch import materialize, materialize_measured, release_tables

_CHECKPOINT_INTERVAL = 5


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the smallest node that endpoint points to, if any."""
    parents = edges.groupBy(F.expr("high AS low")).agg(F.expr("min(low) AS parent"))
    edges_with_parent = join_skewed(edges, parents, "low", "left")
    return edges_with_parent.selectExpr(
        "high", "coalesce(parent, low) AS low", "parent IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node at its smallest neighbour only, and link its other smaller neighbours to that neighbour."""
    parents = edges.groupBy("high").agg(F.expr("min(low) AS parent"))
    updated_edges = join_skewed(edges, parents, "high").selectExpr(
        "if(low = parent, high, low) AS high",
        "parent AS low",
        "moved OR low != parent AS moved",
    )
    return updated_edges.groupBy("high", "low").agg(F.expr("any(moved) AS moved"))


def find_component_roots(links: DataFrame, first: str, second: str) -> DataFrame:
    """Return (node, root) for each linked non-root node, where root is the smallest node in its connected component.

    Alternating large-star and small-star steps (Kiveris et al., 2014) converge in few iterations even on long chains,
    and never increase the edge count. They repeat until no edge changes, at which point every node points at its root.
    """
    edges = links.selectExpr(
        f"greatest({first}, {second}) AS high", f"least({first}, {second}) AS low"
    )
    edges, metrics = materialize_measured(edges, moving=F.expr("count(*) > 0"))
    while metrics["moving"]:
        updated_edges, metrics = materialize_measured(
            _small_star(_large_star(edges)), moving=F.expr("any(moved)")
        )
        release_tables(edges)
        edges = updated_edges
    return edges.selectExpr("high AS node", "low AS root")


def find_communities(users: DataFrame, links: DataFrame) -> DataFrame:
    """Assign users to connected components of the (first_user, second_user) links, identified by smallest user id."""
    roots = find_component_roots(links, "first_user", "second_user").withColumnRenamed(
        "node", "user_id"
    )
    members = users.join(roots, "user_id", "left").selectExpr(
        "user_id", "coalesce(root, user_id) AS community_id"
    )
    sizes = roots.groupBy(F.expr("root AS community_id")).agg(
        F.expr("count(*) + 1 AS community_size")
    )
    return join_skewed(members, sizes, "community_id", "left").fillna(
        1, "community_size"
    )


def _propagate_walk_mass(
    users: DataFrame, adjacency_lists: DataFrame, max_steps: int
) -> DataFrame:
    """Propagate one unit of mass per user along the weighted edges, returning (user_id, steps, mass) for each step."""
    checkpoints = [materialize(users.selectExpr("user_id", "0 AS steps", "1D AS mass"))]
    for completed_steps in range(0, max_steps, _CHECKPOINT_INTERVAL):
        levels = [checkpoints[-1].filter(f"steps = {completed_steps}")]
        for steps in range(
            completed_steps + 1,
            min(completed_steps + _CHECKPOINT_INTERVAL, max_steps) + 1,
        ):
            # The aggregation leaves each level partitioned by user, so each step needs only one shuffle.
            messages = adjacency_lists.join(levels[-1].hint("shuffle_hash"), "user_id")
            messages = messages.selectExpr(
                "mass",
                "inline(arrays_zip(neighbour_ids, weights)) AS (neighbour_id, weight)",
            )
            # Catalyst would infer this filter only where a level is joined again, which would prevent exchange reuse.
            messages_by_user = messages.filter("neighbour_id IS NOT NULL").groupBy(
                F.expr("neighbour_id AS user_id")
            )
            levels.append(
                messages_by_user.agg(
                    *to_columns(f"{steps} AS steps", "sum(mass * weight) AS mass")
                )
            )
        checkpoints.append(materialize(functools.reduce(DataFrame.union, levels[1:])))
    return functools.reduce(DataFrame.union, checkpoints)


def influence(
    users: DataFrame, neighbours: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute similarity-weighted PageRank over the short neighbour lists, returning (user_id, followers, influence).

    Mass that an iteration does not pass along an edge is redistributed uniformly to all users (teleportation). The
    result is therefore the sum of these teleport shares, each propagated for the remaining iterations. Propagation is
    independent of the shares, so no iteration has to wait for a global aggregate; the shares are derived afterwards
    from the constraint that influence sums to 1.
    """
    weight_expr = f"{damping}D * similarity / sum(similarity) OVER (PARTITION BY user_id) AS weight"
    edges_by_user = neighbours.selectExpr(
        "user_id", "neighbour_id", weight_expr
    ).groupBy("user_id")
    adjacency_lists = edges_by_user.agg(
        F.expr("collect_list(struct(neighbour_id, weight)) AS links")
    )
    adjacency_lists = materialize(
        adjacency_lists.selectExpr(
            "user_id", "links.neighbour_id AS neighbour_ids", "links.weight AS weights"
        )
    )
    walks = _propagate_walk_mass(users, adjacency_lists, iterations)
    mass_by_step = dict(walks.groupBy("steps").sum("mass").take(iterations + 1))
    teleport_shares: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            share * mass_by_step.get(steps, 0)
            for steps, share in enumerate(teleport_shares, 1)
        )
        teleport_shares.insert(0, (1 - propagated_mass) / mass_by_step.get(0, 1))
    share_expr = (
        f"array({', '.join(f'{share!r}D' for share in teleport_shares)})[steps]"
    )
    scores = walks.groupBy("user_id").agg(
        F.expr(f"sum(mass * {share_expr}) AS influence")
    )
    follower_counts = (
        adjacency_lists.selectExpr("explode(neighbour_ids) AS user_id")
        .groupBy("user_id")
        .count()
    )
    return scores.join(follower_counts, "user_id", "left").selectExpr(
        "user_id", "nvl(count, 0) AS followers", "influence"
    )
