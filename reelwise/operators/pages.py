"""Indexing web pages by the tag that each word stands in, so that a heading counts for more than a paragraph."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.core import evaluate_once
from reelwise.functions.html import concat_zone_text, extract_zone_passages
from reelwise.functions.term_vectors import term_vector
from reelwise.operators.analysis import ENGLISH, Analyzer, Mapping

PAGE_FIELD = "page"
PAGE_MAPPING: Mapping = {PAGE_FIELD: ENGLISH}

# The tokens of a page's zones are laid end to end, so a position tells which zone it came from.
_ZONE_PREDICATES = {
    "h1": "pos < h1_end",
    "p": "pos >= h1_end AND pos < p_end",
    "other": "pos >= p_end",
}


@dataclass(frozen=True)
class ZoneWeights:
    """How many times an occurrence counts in each zone of a page."""

    h1: int = 3
    p: int = 1
    other: int = 1

    def weight(self, prefix: str = "") -> str:
        """SQL for the weighted sum of the three counts, which are columns or the fields of the struct ``prefix``."""
        return " + ".join(
            f"{getattr(self, zone)} * {prefix}{zone}_count" for zone in _ZONE_PREDICATES
        )


def _with_term_vectors(pages: DataFrame, stem: bool) -> DataFrame:
    """Add a ``vector`` of each distinct term of the ``tokens`` with its positions.

    Pages are long, so their tokens leave the JVM only to be stemmed. Otherwise they are sorted and cut into runs.
    """
    if stem:
        return pages.withColumn("vector", term_vector("tokens", F.lit(True)))
    in_order = "sort_array(arrays_zip(tokens, places))"
    starts = "filter(places, at -> get(terms, at) IS NOT NULL AND NOT get(terms, at) <=> get(terms, at - 1))"
    run = (
        "slice(positions, start + 1, nvl(get(starts, number + 1), size(terms)) - start)"
    )
    vector = f"transform(starts, (start, number) -> struct(terms[start] AS term, {run} AS positions))"
    return (
        pages.selectExpr("*", "sequence(0, size(tokens)) AS places")
        .selectExpr("*", f"{evaluate_once(in_order)} AS in_order")
        .selectExpr(
            "*",
            "inline(array(struct(in_order.tokens, in_order.places))) AS (terms, positions)",
        )
        .selectExpr("*", f"{evaluate_once(starts)} AS starts")
        .selectExpr(*pages.columns, f"{vector} AS vector")
    )


def count_terms_by_zone(
    pages: DataFrame, analyzer: Analyzer, factors: ZoneWeights
) -> DataFrame:
    """Per page and term, its count in each zone, their weighted sum, and that sum over the page. Needs no shuffle."""
    counts = [
        f"bigint(size(filter(entry.positions, pos -> {test}))) AS {zone}_count"
        for zone, test in _ZONE_PREDICATES.items()
    ]
    per_term = f"transform(vector, entry -> struct(entry.term, {', '.join(counts)}))"
    return (
        pages.filter("html IS NOT NULL")
        .selectExpr(
            "page_id", f"{evaluate_once(extract_zone_passages('html'))} AS passages"
        )
        .selectExpr(
            "page_id",
            *(
                f"{analyzer.tokens(concat_zone_text('passages', zone))} AS {zone}"
                for zone in _ZONE_PREDICATES
            ),
        )
        .selectExpr(
            "page_id",
            "concat(h1, p, other) AS tokens",
            "size(h1) AS h1_end",
            "size(h1) + size(p) AS p_end",
        )
        .transform(_with_term_vectors, analyzer.stem)
        .selectExpr("page_id", f"{evaluate_once(per_term)} AS counts")
        .selectExpr(
            "*",
            f"aggregate(counts, 0L, (total, entry) -> total + {factors.weight('entry.')}) AS page_weight",
        )
        .selectExpr("page_id", "inline(counts)", "page_weight")
        .selectExpr("*", f"{factors.weight()} AS weight")
    )


def build_page_postings(pages: DataFrame, factors: ZoneWeights) -> DataFrame:
    """Postings for ranked search, in which frequencies and lengths are weighted by zone. They have no positions."""
    return count_terms_by_zone(pages, PAGE_MAPPING[PAGE_FIELD], factors).selectExpr(
        "page_id",
        f"'{PAGE_FIELD}' AS field_name",
        "term",
        "weight AS term_freq",
        "page_weight AS field_length",
    )
