"""Benchmark decontamination: use the positional index to find and drop documents that overlap with benchmark items."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.core import to_columns, literal
from reelwise.llm.corpus import TEXT, select_with_text_key, row_struct
from reelwise.llm.positional_index import (
    build_index,
    find_phrases,
    get_indexed_documents,
)
from reelwise.operators.joins import join_skewed
from reelwise.sources.scratch import materialize

WINDOW_SIZE = 10

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Null-safe composite join key built from the nullable id and the text hash.
_DOCUMENT_KEY_EXPR = "concat_ws(' ', doc_id, text_key) AS document"


def build_item_windows(items: DataFrame, window_size: int = WINDOW_SIZE) -> DataFrame:
    """Return (item_id, phrase_id, terms) for each sliding window of ``window_size`` terms in each item.

    A shorter item produces a single window, and an empty item produces none.
    """
    lowercase_expr = (
        f"translate({TEXT}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    tokenized = items.selectExpr(
        "item_id",
        f"regexp_extract_all({lowercase_expr}, {literal(_TERM_PATTERN)}, 0) AS words",
    )
    starts_expr = f"sequence(1, greatest(size(words) - {window_size - 1}, 1))"
    windows = tokenized.filter("size(words) > 0").selectExpr(
        "item_id",
        f"explode(transform({starts_expr}, start -> slice(words, start, {window_size}))) AS terms",
    )
    return windows.selectExpr("item_id", "xxhash64(terms) AS phrase_id", "terms")


def _find_window_matches(index: DataFrame, windows: DataFrame, slop: int) -> DataFrame:
    matches = find_phrases(index, windows.select("phrase_id", "terms").distinct(), slop)
    return matches.selectExpr(_DOCUMENT_KEY_EXPR, "phrase_id", "start", "end")


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into ``spans``, and count the words they cover."""
    window_spec_prefix = (
        "PARTITION BY document ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    with_start_flags = matches.selectExpr(
        "*", f"start > max(end) OVER ({window_spec_prefix} 1 PRECEDING) AS opens"
    )
    with_span_ids = with_start_flags.selectExpr(
        "*",
        "count_if(opens) OVER (PARTITION BY document ORDER BY start, end) AS span_no",
    )
    spans = with_span_ids.groupBy("document", "span_no").agg(
        *to_columns("min(start) AS start", "max(end) AS end")
    )
    return spans.groupBy("document").agg(
        *to_columns(
            "sum(end - start) AS n_hit",
            "sort_array(collect_list(struct(start, end))) AS spans",
        )
    )


def measure_contamination(
    index: DataFrame, items: DataFrame, window_size: int = WINDOW_SIZE, slop: int = 2
) -> DataFrame:
    """Return doc_id, n_words, n_hit, spans, item_ids and near_item_ids for each document in a stored index.

    ``items`` has the columns (item_id, text). A word counts as a hit if it lies within an exact match of an item
    window. ``spans`` are the contiguous ranges of hit words, and ``item_ids`` are the items with an exact match.
    ``near_item_ids`` are the other items with a window that matches with up to ``slop`` extra words inside it.

    Null and empty texts have no words, so they never match. Items that share an id are treated as one, and an item with
    a null id produces hits but is not listed. Duplicate documents and documents with null ids each get their own row.
    Texts are searched in full regardless of length, and other columns are ignored. Empty ``items`` produce no hits, and
    an empty index produces no rows.
    """
    windows = build_item_windows(items, window_size)
    phrase_items = windows.selectExpr(
        "phrase_id", "item_id", "size(terms) AS size"
    ).distinct()
    matches_with_size = join_skewed(
        _find_window_matches(index, windows, slop),
        phrase_items.drop("item_id").distinct(),
        "phrase_id",
    )
    matches = materialize(
        matches_with_size.selectExpr(
            "document", "phrase_id", "start", "end", "end - start = size AS exact"
        )
    )
    matched_phrases = matches.groupBy("document", "phrase_id").agg(
        F.expr("any(exact) AS exact")
    )
    matched_items = join_skewed(matched_phrases, phrase_items, "phrase_id").groupBy(
        "document"
    )
    matched_items = matched_items.agg(
        *to_columns(
            "collect_set(if(exact, item_id, NULL)) AS exact",
            "collect_set(item_id) AS near",
        )
    )
    contamination = matched_items.join(
        _merge_match_spans(matches.filter("exact")), "document", "left"
    )
    documents = get_indexed_documents(index).selectExpr(
        "doc_id", "n_words", _DOCUMENT_KEY_EXPR
    )
    return join_skewed(documents, contamination, "document", "left").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(sort_array(exact), array()) AS item_ids",
        "coalesce(sort_array(array_except(near, exact)), array()) AS near_item_ids",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_size: int = WINDOW_SIZE, slop: int = 0
) -> DataFrame:
    """Drop documents that contain any window of a benchmark item, leaving all columns unchanged."""
    contaminated_keys = (
        _find_window_matches(
            materialize(build_index(docs)), build_item_windows(items, window_size), slop
        )
        .select("document")
        .distinct()
    )
    keyed_docs = select_with_text_key(docs, row_struct()).selectExpr(
        _DOCUMENT_KEY_EXPR, "row"
    )
    return join_skewed(
        keyed_docs, materialize(contaminated_keys), "document", "left_anti"
    ).select("row.*")
