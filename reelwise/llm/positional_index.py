"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document. A segment covers a few megabytes of whole documents and numbers their words
consecutively, so even the most common term has short posting lists, and building the index requires no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelwise.functions.core import to_columns
from reelwise.llm.batches import (
    TokenizedTexts,
    encode_binary_array,
    decode_binary_array,
    sizes_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    chunk_by_size,
    split_batches,
    to_struct_array,
)
from reelwise.llm.corpus import TEXT, select_with_text_key
from reelwise.operators.joins import join_skewed
from reelwise.sources.scratch import materialize, materialize_measured

# Terms are delimited by non-alphanumeric ASCII characters.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

_DOCUMENT_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "text_key": pa.string(),
        "first": pa.int64(),
        "n_words": pa.int64(),
    }
)
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "frequency": pa.int64(),
        "gaps": pa.binary(),
        "document": _DOCUMENT_TYPE,
    }
)
_MATCH_SCHEMA = pa.schema(
    {
        "phrase_id": pa.int64(),
        "doc_id": pa.int64(),
        "text_key": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_POSITION_BITS = 32
_PHRASES_PER_BLOCK = 200_000
_ANCHORS_AT_ONCE = 500_000
_MAX_BROADCAST_BYTES = 64 << 20


def _build_segment_rows(
    batch: pa.RecordBatch, segment_id: int
) -> Iterator[pa.RecordBatch]:
    words = TokenizedTexts(batch["text"], _SEPARATORS)
    terms = words.strings().dictionary_encode()
    term_ids = terms.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids))).astype(
        "<u4"
    )
    frequencies = np.bincount(term_ids)
    offsets = sizes_to_offsets(frequencies)
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    postings = {
        "term": terms.dictionary,
        "frequency": frequencies,
        "gaps": encode_binary_array(gaps, offsets),
    }
    documents = to_struct_array(
        doc_id=batch["doc_id"],
        text_key=batch["text_key"],
        first=words.bounds[:-1],
        n_words=np.diff(words.bounds),
    )
    for num_rows, columns in (
        (len(frequencies), postings),
        (len(batch), {"document": documents}),
    ):
        null_columns = {
            field.name: pa.nulls(num_rows, field.type) for field in _INDEX_SCHEMA
        }
        yield pa.record_batch(
            {**null_columns, "segment": np.full(num_rows, segment_id), **columns},
            schema=_INDEX_SCHEMA,
        )


def build_index(docs: DataFrame, segment_bytes: int = 8 << 20) -> DataFrame:
    """Build the index rows, which are meant to be written to Parquet and read back for searching.

    A posting row holds a segment's ``term``, its ``frequency``, and its delta-encoded positions (``gaps``) as
    little-endian uint32. A ``document`` row holds the range of word positions that one input row occupies in the
    segment. Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << _POSITION_BITS
        for segment_id, batch in enumerate(
            split_batches(batches, "text", segment_bytes), first_segment_id
        ):
            yield from _build_segment_rows(batch, segment_id)

    return select_with_text_key(docs, F.expr(f"{TEXT} AS text")).mapInArrow(
        index_partition, from_arrow_schema(_INDEX_SCHEMA)
    )


def get_indexed_documents(index_df: DataFrame) -> DataFrame:
    """Return (doc_id, text_key, n_words) for every indexed row."""
    return index_df.where("document.first IS NOT NULL").select(
        "document.doc_id", "document.text_key", "document.n_words"
    )


class _PhraseMatcher:
    """Matches phrases against one segment's posting lists, stored as a single sorted array of (term, position) keys."""

    def __init__(self, postings: pa.Table, phrases: pa.Table, slop: int):
        gaps, self.lists = decode_binary_array(postings["gaps"].combine_chunks(), "<u4")
        prefix_sums = sizes_to_offsets(gaps)
        posting_term_ids = offsets_to_group_ids(self.lists)
        self.positions = (
            prefix_sums[1:] - prefix_sums[self.lists[:-1]][posting_term_ids]
        )
        self.keys = np.concatenate(
            [[-(2**62)], posting_term_ids << _POSITION_BITS | self.positions, [2**62]]
        )
        terms, plans = (
            phrases[name].combine_chunks() for name in ("terms", "rarest_first")
        )
        self.sizes = terms.value_lengths().to_numpy()
        self.firsts = sizes_to_offsets(self.sizes)[:-1]
        term_ids = pc.index_in(
            terms.flatten(), postings["term"].combine_chunks()
        ).fill_null(len(postings))
        self.codes = term_ids.to_numpy().astype(np.int64)
        self.plans = plans.flatten().to_numpy()
        self.slop = slop
        self.anchor_offsets = self.plans[self.firsts]

    def _nearest(
        self,
        phrase_idx: np.ndarray,
        offsets: np.ndarray,
        positions: np.ndarray,
        direction: int = 1,
    ) -> np.ndarray:
        """Find each term's nearest occurrence from ``positions`` in ``direction``, or an out-of-range value if none."""
        term_keys = self.codes[self.firsts[phrase_idx] + offsets] << _POSITION_BITS
        if direction > 0:
            return (
                self.keys[np.searchsorted(self.keys, term_keys + positions)] - term_keys
            )
        return (
            self.keys[np.searchsorted(self.keys, term_keys + positions, "right") - 1]
            - term_keys
        )

    def _intersect(
        self, phrase_idx: np.ndarray, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the anchors where every other term occurs within ``slop`` of its expected position, checking rarest first."""
        rank = 1
        while len(active := np.flatnonzero(self.sizes[phrase_idx] > rank)):
            offsets = self.plans[self.firsts[phrase_idx[active]] + rank]
            shifts = offsets - self.anchor_offsets[phrase_idx[active]]
            earliest = anchors[active] + shifts - self.slop * (shifts < 0)
            unmatched = active[
                self._nearest(phrase_idx[active], offsets, earliest)
                > earliest + self.slop
            ]
            phrase_idx = np.delete(phrase_idx, unmatched)
            anchors = np.delete(anchors, unmatched)
            rank = rank + 1
        return phrase_idx, anchors

    def _edge(
        self, phrase_idx: np.ndarray, anchors: np.ndarray, direction: int
    ) -> np.ndarray:
        """Match terms greedily outward from each anchor, and return the last (direction 1) or first (-1) term's position."""
        positions = anchors.copy()
        offsets = self.anchor_offsets[phrase_idx] + direction
        while len(
            active := np.flatnonzero(
                (offsets >= 0) & (offsets < self.sizes[phrase_idx])
            )
        ):
            nearest = self._nearest(
                phrase_idx[active],
                offsets[active],
                positions[active] + direction,
                direction,
            )
            positions[active] = np.clip(nearest, -(2**31), 2**31)
            offsets[active] += direction
        return positions

    def matches(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (phrase index, start, end) arrays in bounded chunks, anchoring matches on each phrase's rarest term."""
        rarest_terms = self.codes[self.firsts + self.anchor_offsets]
        counts = np.diff(self.lists)[rarest_terms]
        for chunk in chunk_by_size(counts, _ANCHORS_AT_ONCE):
            phrase_idx = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
            phrase_idx, anchors = self._intersect(
                phrase_idx,
                self.positions[
                    concat_ranges(self.lists[rarest_terms[chunk]], counts[chunk])
                ],
            )
            starts = self._edge(phrase_idx, anchors, -1)
            ends = self._edge(phrase_idx, anchors, 1) + 1
            within_slop = ends - starts <= self.sizes[phrase_idx] + self.slop
            yield tuple(
                np.unique(
                    [phrase_idx[within_slop], starts[within_slop], ends[within_slop]],
                    axis=1,
                )
            )


def _search_segment(index_rows: pa.Table, phrases: pa.Table, slop: int) -> pa.Table:
    results = [_MATCH_SCHEMA.empty_table()]
    if len(phrases):
        documents = pa.Table.from_struct_array(
            index_rows["document"].drop_null()
        ).sort_by([("first", "ascending"), ("n_words", "ascending")])
        doc_starts = documents["first"].to_numpy()
        doc_lengths = documents["n_words"].to_numpy()
        for phrase_idx, starts, ends in _PhraseMatcher(
            index_rows.filter(index_rows["term"].is_valid()), phrases, slop
        ).matches():
            doc_idx = np.searchsorted(doc_starts, starts, "right") - 1
            id_columns = [
                phrases["phrase_id"].take(phrase_idx),
                documents["doc_id"].take(doc_idx),
                documents["text_key"].take(doc_idx),
            ]
            matches = pa.table(
                [*id_columns, starts - doc_starts[doc_idx], ends - doc_starts[doc_idx]],
                schema=_MATCH_SCHEMA,
            )
            results.append(
                matches.filter(ends - doc_starts[doc_idx] <= doc_lengths[doc_idx])
            )
    return pa.concat_tables(results)


def find_phrases(
    index_df: DataFrame, phrases_df: DataFrame, slop: int = 0
) -> DataFrame:
    """Search the index for (phrase_id, terms) rows and return (phrase_id, doc_id, text_key, start, end) matches.

    Phrase ids must be unique integers. A match contains the terms in order between word positions ``start`` and ``end``
    (exclusive), with at most ``slop`` other words among them. The shortest span around each occurrence of the phrase's
    rarest term is returned, so every exact occurrence is included. A phrase is routed only to segments that contain its
    rarest term. Large phrase sets are split into blocks, so a task holds one segment and one block at a time.
    """
    estimated_bytes = F.expr(
        "coalesce(sum(octet_length(concat_ws('', terms)) + 32 * size(terms)), 0)"
    )
    phrases_df, stats = materialize_measured(
        phrases_df.select("phrase_id", "terms"),
        size=F.count("*"),
        bytes=estimated_bytes,
    )
    num_blocks = stats["size"] // _PHRASES_PER_BLOCK + 1
    phrases_df = phrases_df.selectExpr(
        "*", f"int(pmod(xxhash64(phrase_id), {num_blocks})) AS block"
    )
    terms_df = phrases_df.selectExpr(
        "phrase_id", "block", "posexplode(terms) AS (offset, term)"
    )
    query_terms_df = terms_df.select("term", "block").distinct()
    postings_df = join_skewed(
        index_df,
        (
            F.broadcast(query_terms_df)
            if stats["bytes"] <= _MAX_BROADCAST_BYTES
            else query_terms_df
        ),
        "term",
    )

    term_segments_df = materialize(
        postings_df.select("term", "block", "segment", "frequency")
    )
    term_totals_df = term_segments_df.groupBy("term", "block").agg(
        F.expr("sum(frequency) AS total")
    )
    rarest_first_expr = "sort_array(collect_list(struct(coalesce(total, 0), offset))).offset AS rarest_first"
    plans_df = (
        join_skewed(terms_df, term_totals_df, ["term", "block"], "left")
        .groupBy("phrase_id")
        .agg(*to_columns(rarest_first_expr))
    )
    planned_df = phrases_df.join(plans_df, "phrase_id").selectExpr(
        "*", "terms[rarest_first[0]] AS term"
    )
    queries_df = planned_df.join(term_segments_df, ["term", "block"]).select(
        "segment", "block", "phrase_id", "terms", "rarest_first"
    )

    documents_df = index_df.where("document.first IS NOT NULL")
    documents_df = documents_df.selectExpr(
        "segment", f"explode(sequence(0, {num_blocks - 1})) AS block", "document"
    )
    index_rows_df = postings_df.select("segment", "block", "term", "gaps").unionByName(
        documents_df, allowMissingColumns=True
    )
    # Both sides share lineage, so re-alias one with toDF to avoid ambiguous column references in the cogroup.
    cogrouped = index_rows_df.groupBy("segment", "block").cogroup(
        queries_df.toDF(*queries_df.columns).groupBy("segment", "block")
    )
    return cogrouped.applyInArrow(
        lambda index_rows, queries: _search_segment(index_rows, queries, slop),
        from_arrow_schema(_MATCH_SCHEMA),
    )
