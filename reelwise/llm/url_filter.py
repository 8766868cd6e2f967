"""URL filtering with static rules and a learned per-host tree of path templates, using only built-in expressions."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.core import to_columns, literal
from reelwise.operators.joins import join_skewed
from reelwise.sources.scratch import materialize, materialize_measured, release_tables


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


class TemplateTreeConfig(NamedTuple):
    """Thresholds for building and rejecting path templates.

    A segment shared by fewer than ``min_urls`` URLs under one parent becomes a wildcard. A branch needs ``min_labels``
    labels to be compared with its siblings, and is considered different beyond ``z_score`` standard errors. The tree
    has ``levels`` levels, and the last one treats the rest of the path as a single segment. ``max_purity`` is the
    highest smoothed fraction of unwanted pages a template may have without being rejected.
    """

    min_urls: int = 5
    min_labels: int = 5
    z_score: float = 2.0
    levels: int = 6
    max_purity: float = 0.8


_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ID_OR_NUMBER_PATTERN = "[0-9a-fA-F-]{16,}|[0-9]+"
_COUNT_AGGREGATES = (
    "sum(urls) AS urls",
    "sum(labelled) AS labelled",
    "sum(unwanted) AS unwanted",
)
# Laplace smoothing: an unlabelled template scores 0.5, and it takes several labels to move far from that prior.
_PURITY_EXPR = "(unwanted + 1) / (labelled + 2)"
_PURITY_BANDS = 5


def _parse_urls(pages: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the URL's host, path and ``shape`` (the path with wildcards for ids and numbers)."""
    host, path = (
        f"regexp_extract(coalesce(url, ''), '{_HOST_PATH_PATTERN}', {group})"
        for group in (1, 2)
    )
    lowercase_host = (
        f"translate({host}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    parsed = pages.selectExpr(*columns, f"{lowercase_host} AS host", f"{path} AS path")
    return parsed.selectExpr(
        "*", f"regexp_replace(path, '{_ID_OR_NUMBER_PATTERN}', '*') AS shape"
    )


def _assign_branch_names(shapes: DataFrame, settings: TemplateTreeConfig) -> DataFrame:
    """Assign a branch name to each non-wildcard (host, template, segment). Merged siblings share a name.

    Siblings whose label rate does not differ significantly from the parent's are merged. The rest merge by purity band.
    """
    parent_key = ["host", "template"]
    branches = (
        shapes.filter("segment IS NOT NULL")
        .groupBy(*parent_key, "segment")
        .agg(*to_columns(*_COUNT_AGGREGATES))
    )
    parents = (
        branches.groupBy(*parent_key)
        .agg(*to_columns(*_COUNT_AGGREGATES))
        .selectExpr(*parent_key, f"{_PURITY_EXPR} AS expected")
    )
    band_expr = f"""CASE
        WHEN labelled < {settings.min_labels} THEN concat('only ', segment)
        WHEN abs(unwanted - labelled * expected) <= {settings.z_score} * sqrt(labelled * expected * (1 - expected))
            THEN 'like its parent'
        ELSE string(floor({_PURITY_BANDS} * {_PURITY_EXPR}))
    END AS band"""
    frequent = join_skewed(
        branches.filter(f"urls >= {settings.min_urls}"), parents, parent_key
    )
    banded = frequent.selectExpr(*parent_key, "segment", band_expr)
    name_expr = "if(count(*) = 1, min(segment), concat('{', min(segment), '..', max(segment), '}')) AS name"
    return join_skewed(
        banded,
        banded.groupBy(*parent_key, "band").agg(*to_columns(name_expr)),
        [*parent_key, "band"],
    ).drop("band")


def learn_templates(
    pages: DataFrame, settings: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Build each host's template tree from (url, unwanted) rows. ``unwanted`` is a boolean, or null if unlabelled.

    Returns (host, shape, template, urls, labelled, purity, rejected) per path shape, with its template's statistics.
    The tree is built level by level, so the children of merged branches are pooled before they are compared. URLs are
    pre-aggregated by shape and every step is an aggregation or a join, so no task holds an entire host. Duplicate rows
    are each counted.
    """
    count_cols = to_columns(
        "count(*) AS urls",
        "count(unwanted) AS labelled",
        "count_if(unwanted) AS unwanted",
    )
    segments_expr = (
        f"array_remove(split(shape, '/+', {settings.levels + 1}), '') AS segments"
    )
    shape_counts = (
        _parse_urls(pages, "unwanted").groupBy("host", "shape").agg(*count_cols)
    )
    initial_shapes = shape_counts.selectExpr("*", segments_expr, "'' AS template")
    shapes, metrics = materialize_measured(
        initial_shapes, depth=F.expr("coalesce(max(size(segments)), 0)")
    )
    for level in range(metrics["depth"]):
        with_segment = shapes.selectExpr("*", f"get(segments, {level}) AS segment")
        with_name = join_skewed(
            with_segment,
            _assign_branch_names(with_segment, settings),
            ["host", "template", "segment"],
            "left",
        )
        template_expr = "if(segment IS NULL, template, concat(template, '/', coalesce(name, '*'))) AS template"
        next_shapes = materialize(
            with_name.selectExpr(*shapes.drop("template").columns, template_expr)
        )
        release_tables(shapes)
        shapes = next_shapes
    templates = shapes.groupBy("host", "template").agg(*to_columns(*_COUNT_AGGREGATES))
    templates = templates.selectExpr(
        "host", "template", "urls", "labelled", f"{_PURITY_EXPR} AS purity"
    )
    scored = join_skewed(
        shapes.select("host", "shape", "template"), templates, ["host", "template"]
    )
    return scored.selectExpr("*", f"purity > {settings.max_purity} AS rejected")


def _longest_matching_rule_expr(rules: Sequence[UrlRule]) -> str:
    """Build a SQL expression for the (name, verdict) struct of the longest matching rule. Ties go to the first rule."""
    cases = (
        f"WHEN endswith(concat('.', host), {literal('.' + rule.host)}) AND startswith(path, {literal(rule.path)}) "
        f"THEN named_struct('name', {literal(rule.host + rule.path)}, 'verdict', {literal(rule.verdict)})"
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    null_struct = "CAST(NULL AS struct<name: string, verdict: string>)"
    return f"CASE {' '.join(cases)} END" if rules else null_struct


def classify_urls(
    pages: DataFrame, templates: DataFrame, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, template and purity for each (page_id, url) row, including duplicates.

    The longest matching rule determines the verdict. If none matches, a URL is blocked when ``learn_templates``
    rejected its template and allowed otherwise, including when its shape is unseen. The host follows the first ``://``
    and has A-Z lowercased. A null URL, or one without ``://``, has an empty host and path. URLs are never truncated,
    null ids pass through, other columns are ignored, and empty input gives empty output.
    """
    urls = _parse_urls(pages, "page_id").selectExpr(
        "*", f"{_longest_matching_rule_expr(rules)} AS fitting"
    )
    return join_skewed(urls, templates, ["host", "shape"], "left").selectExpr(
        "page_id",
        "host",
        "path",
        "fitting.name AS rule",
        "coalesce(fitting.verdict, if(rejected, 'block', 'allow')) AS verdict",
        "template",
        "purity",
    )
