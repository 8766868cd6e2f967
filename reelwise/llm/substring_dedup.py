"""Substring deduplication: find and remove exact or near-duplicate passages of earlier documents.

1. Each distinct text is encoded as one 16-bit code per word. Every k-mer is a seed, and k is small enough that a
   passage shares several seeds with its source regardless of where the edits fall.
2. Each seed is joined only to the first text that contains it, so a passage in n texts produces n matches.
3. The matches for each pair of texts are chained. Every chain, even a single seed, is aligned within a local window.
4. Parts of a passage may first occur in different texts, so steps 2 and 3 are repeated with long seeds around matches
   not yet covered by a passage. Long seeds are runs of ``min_words`` words for exact duplicates, and ordered pairs of
   seeds up to ``min_words`` apart for near duplicates.

Texts are partitioned into slices of bounded size. Seeds, matches and chains are shuffled as packed blocks per slice
rather than as individual rows.
"""

import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelwise.functions.sparse import packed, unpack_array
from reelwise.llm.batches import (
    TokenizedTexts,
    encode_binary_array,
    group_offsets,
    group_by_hash,
    mix64,
    decode_binary_array,
    sizes_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    chunk_by_size,
    hash_spans,
    to_struct_array,
    text_udf,
)
from reelwise.llm.chaining import Match, align_chains, build_chains, chain_spans
from reelwise.llm.corpus import (
    TEXT,
    build_distinct_texts,
    deduplicate_by_text,
    select_with_text_key,
)
from reelwise.operators.joins import join_skewed
from reelwise.session import eager_shuffle_cleanup, task_count
from reelwise.sources.scratch import materialize, materialize_measured, release_tables


class PassageSettings(NamedTuple):
    """Thresholds and alignment parameters for passage matching.

    A passage has at least ``min_words`` words and at most one edit per ``words_per_edit`` words. ``gap_cost`` is the
    chaining penalty per skipped word, and ``reach`` is how many words an alignment may extend past a chain's ends.
    """

    min_words: int = 50
    words_per_edit: int = 5
    gap_cost: float = 0.05
    reach: int = 100

    @property
    def max_edits(self) -> int:
        """Edits allowed in a minimum-length passage, and the number of consecutive edits an alignment can span."""
        return self.min_words // self.words_per_edit

    @property
    def seed_words(self) -> int:
        """Seed length: the longest run of unedited words that every passage is guaranteed to contain."""
        return max(
            length for length in range(1, self.min_words + 1) if self.intact(length) > 0
        )

    def intact(self, k: int) -> int:
        """Return the minimum number of k-mers a passage shares with its source. Each edit changes at most k of them."""
        if k > self.words_per_edit:
            return 0
        sizes = self.min_words, (self.max_edits + 1) * self.words_per_edit
        return min(size - k + 1 - k * (size // self.words_per_edit) for size in sizes)


_CODE, _CODE_BYTES = "<u2", 2
_SEED_DTYPES = {"seed": "<i8", "text_no": "<i8", "start": "<i4"}
_BLOCK_SCHEMA = "bucket long, slice long, seed binary, text_no binary, start binary"
_SLICE_DTYPES = {
    "text_no": "<i8",
    "start": "<i4",
    "source_no": "<i8",
    "source_start": "<i4",
    "asked": "?",
}
_SLICE_SCHEMA = ", ".join(["slice long", *(f"{name} binary" for name in _SLICE_DTYPES)])
_PAIR_KEY = ("text_no", "source_no")
_CHAIN_COLUMNS = (*_PAIR_KEY, "sizes", "anchors")
_EXCERPTS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["text_no", "start", "end"], pa.int64()))
)
_CHAIN_SCHEMA = pa.schema(
    {
        "slice": pa.int64(),
        "part": pa.int64(),
        **dict.fromkeys(_CHAIN_COLUMNS, pa.binary()),
        "excerpts": _EXCERPTS_TYPE,
    }
)
_PASSAGE_SCHEMA = pa.schema(
    dict.fromkeys(["slice", *_PAIR_KEY], pa.int64())
    | dict.fromkeys(Match._fields, pa.int32())
)
_NO_TEXT_SENTINEL = np.iinfo(np.int64).max
# Excerpts per bigram bitmap and bits per bigram hash, sized so that the bitmap fits in the CPU cache.
_MARKED_ROWS, _MARK_BITS = 32, 14
# Seeds take more space than their texts, so they are split into shards that are matched sequentially.
_NUM_SHARDS = 3
_SEEDS_PER_BATCH = 500_000
_LONG_SEEDS_PER_BATCH = 3_000_000
_ANCHORS_AT_ONCE = 60_000
_WORD_AND_SPACE = re.compile(r"\S+\s*", re.ASCII)


def _encode_words(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    return encode_binary_array(words.hashes().astype(_CODE), words.bounds)


def _hash_kmers(codes: np.ndarray, starts: np.ndarray, k: int) -> np.ndarray:
    """Hash the k-mer at each start position, reading four codes at a time."""
    packed_codes = np.ndarray(
        len(codes), "<u8", np.append(codes, np.zeros(3, _CODE)), strides=(_CODE_BYTES,)
    )
    hashes = np.uint64(1)
    for offset in range(0, k, 4):
        hashes = mix64(
            hashes
            + (
                packed_codes[starts + offset]
                << 8 * _CODE_BYTES * max(offset + 4 - k, 0)
            )
        )
    return hashes.view(np.int64)


def _extract_seeds(
    texts: pa.Table, k: int, shard: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (seed, text_no, start) arrays for one shard of seeds, sorted by text_no and start."""
    texts = texts.sort_by("text_no")
    codes, offsets = decode_binary_array(texts["codes"], _CODE)
    in_shard = (codes * 31 + np.roll(codes, 1 - k)) // (
        np.iinfo(_CODE).max // _NUM_SHARDS + 1
    ) == shard
    in_shard[offsets[1:, None] - np.arange(1, k)] = False
    positions = np.flatnonzero(in_shard)
    counts = np.diff(np.searchsorted(positions, offsets))
    starts = (positions - offsets[:-1].repeat(counts)).astype(np.int32)
    return (
        _hash_kmers(codes, positions, k),
        texts["text_no"].to_numpy().repeat(counts),
        starts,
    )


def _hash_positions(text_nos: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return mix64(
        mix64(text_nos.astype(np.uint64) + np.uint64(1)) + starts.astype(np.uint64)
    )


def _unpack_blocks(blocks: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(b"".join(blocks[name].to_pylist()), dtype)
        for name, dtype in _SEED_DTYPES.items()
    ]


def _pack_blocks(
    keys: np.ndarray, indices: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, list[pa.Array]]:
    """Return the selected seeds' distinct keys and one block per key and column. Order is kept for good compression."""
    sort_keys = np.sort(keys << 32 | indices)
    offsets, indices = group_offsets(sort_keys >> 32), sort_keys & (1 << 32) - 1
    return sort_keys[offsets[:-1]] >> 32, [
        encode_binary_array(column[indices], offsets) for column in columns
    ]


def _emit_seed_blocks(
    slice_id: int,
    num_buckets: int,
    indices: np.ndarray,
    seeds: np.ndarray,
    *positions: np.ndarray,
) -> pa.Table:
    """Pack a slice's selected seeds and their positions into one row per hash bucket."""
    bucket_ids, blocks = _pack_blocks(
        seeds[indices] % num_buckets, indices, seeds, *positions
    )
    return pa.table(
        [bucket_ids, np.full(len(bucket_ids), slice_id), *blocks],
        ["bucket", "slice", *_SEED_DTYPES],
    )


def _repeat_duplicate_groups(offsets: np.ndarray) -> np.ndarray:
    """Return each seed group's index, listing groups of several seeds twice to signal a duplicate within the slice."""
    return np.append(np.arange(len(offsets) - 1), np.flatnonzero(np.diff(offsets) > 1))


def _find_first_occurrences(candidates: DataFrame) -> DataFrame:
    """For each slice, return the first occurrence of each of its seeds that appears more than once in ``candidates``.

    Each slice emits only its own first occurrence of a seed, so frequent seeds do not skew their buckets.
    """

    def resolve_bucket(bucket: pa.Table) -> pa.Table:
        seeds, text_nos, starts = _unpack_blocks(bucket)
        seed_slices = (
            bucket["slice"]
            .to_numpy()
            .repeat(pc.binary_length(bucket["seed"]).to_numpy() // seeds.itemsize)
        )
        order, offsets = group_by_hash(seeds)
        repeated = np.flatnonzero(np.diff(offsets) > 1)
        counts = offsets[repeated + 1] - offsets[repeated]
        order = order[concat_ranges(offsets[repeated], counts)]
        group_starts = sizes_to_offsets(counts)[:-1]
        is_first = text_nos[order] == np.minimum.reduceat(
            text_nos[order], group_starts
        ).repeat(counts)
        first_idx = np.maximum.reduceat(order * is_first, group_starts).repeat(counts)
        slice_ids, blocks = _pack_blocks(
            seed_slices[order], first_idx, seeds, text_nos, starts
        )
        return pa.table(
            [np.zeros_like(slice_ids), slice_ids, *blocks],
            ["bucket", "slice", *_SEED_DTYPES],
        )

    return candidates.groupBy("bucket").applyInArrow(resolve_bucket, _BLOCK_SCHEMA)


def _lookup_first_occurrences(
    seeds: np.ndarray, occurrences: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of the seeds resolved by ``_find_first_occurrences``, with their first text_no and start."""
    known_seeds, text_nos, starts = _unpack_blocks(occurrences)
    lookup_idx = pc.index_in(seeds, pa.array(known_seeds)).fill_null(-1).to_numpy()
    matched_idx = np.flatnonzero(lookup_idx >= 0)
    return (
        matched_idx,
        text_nos[lookup_idx[matched_idx]],
        starts[lookup_idx[matched_idx]],
    )


class _Slice(NamedTuple):
    """A slice's repeated seeds in position order, each with its first occurrence and a long-seed request flag."""

    number: int
    texts: np.ndarray
    starts: np.ndarray
    sources: np.ndarray
    source_starts: np.ndarray
    asked: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Slice":
        chunks = (
            [unpack_array(data, dtype) for data in rows[name].to_pylist()]
            for name, dtype in _SLICE_DTYPES.items()
        )
        merged = cls(rows["slice"][0].as_py(), *map(np.concatenate, chunks))
        return (
            merged.take(
                np.argsort(merged.places(merged.texts, merged.starts), kind="stable")
            )
            if len(rows) > 1
            else merged
        )

    def row(self) -> pa.Table:
        return pa.table(
            [[self.number], *([packed(column)] for column in self[1:])],
            ["slice", *_SLICE_DTYPES],
        )

    def take(self, indices: np.ndarray) -> "_Slice":
        return _Slice(self.number, *(column[indices] for column in self[1:]))

    def places(self, texts: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Encode (text, start) pairs as sortable integer positions, with a large gap between different texts."""
        return (
            np.searchsorted(
                np.unique(self.texts[group_offsets(self.texts)[:-1]]), texts
            )
            << 32
            | starts
        )

    def names(self) -> np.ndarray:
        """Return an id for each seed: the hash of its first occurrence."""
        return _hash_positions(self.sources, self.source_starts)

    def anchor_bounds(self) -> np.ndarray:
        """Return the group offsets of the anchors: exact matches made of seeds that are consecutive in both texts."""
        indices = np.arange(len(self.starts))
        return group_offsets(
            self.texts,
            self.sources,
            self.starts - indices,
            self.source_starts - indices,
        )

    def _combined(
        self, shard: int, num_shards: int, settings: PassageSettings
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        span = settings.min_words
        seeds_per_run = settings.min_words - settings.seed_words + 1
        seed_ids = self.names()
        positions = self.places(self.texts, self.starts)
        left = np.flatnonzero(seed_ids % np.uint64(num_shards) == shard)
        run_starts = left[left + seeds_per_run <= len(positions)]
        run_starts = run_starts[
            positions[run_starts + seeds_per_run - 1] - positions[run_starts]
            < seeds_per_run
        ]
        yield hash_spans(seed_ids, run_starts, run_starts + seeds_per_run), run_starts
        # Skip pairs whose seeds first occur together, as they would only match the same source again. This is always
        # the case for seeds in the same anchor.
        offsets = self.anchor_bounds()
        mixed_ids = mix64(seed_ids)
        right = offsets[1:].repeat(np.diff(offsets))[left]
        stops = np.searchsorted(positions, positions[left] + span, "right")
        while (active := np.flatnonzero(right < stops)).size:
            left = left[active]
            right = right[active]
            stops = stops[active]
            distance = self.source_starts[right] - self.source_starts[left]
            new_pairs = np.flatnonzero(
                (self.sources[left] != self.sources[right])
                | (distance <= 0)
                | (distance > span)
            )
            yield mix64(mixed_ids[left[new_pairs]] + seed_ids[right[new_pairs]]), left[
                new_pairs
            ]
            right += 1

    def long_seeds(
        self, shard: int, num_shards: int, settings: PassageSettings
    ) -> tuple[np.ndarray, ...]:
        """Return a shard's ordered distinct long seeds, their first and all starting seed indices, and their counts."""
        seeds, left_idx = (
            np.concatenate(chunks)
            for chunks in zip(*self._combined(shard, num_shards, settings))
        )
        order, offsets = group_by_hash(seeds.view(np.int64))
        seeds = seeds[order[offsets[:-1]]].view(np.int64)
        left_idx = left_idx[order]
        return (
            seeds,
            np.minimum.reduceat(left_idx, offsets[:-1]),
            left_idx,
            np.diff(offsets),
        )


def _find_repeated_seeds(
    encoded: DataFrame, k: int, shard: int, num_buckets: int
) -> DataFrame:
    """Return the seeds in one shard that occur more than once, as one row per slice."""

    def emit_candidates(texts: pa.Table) -> pa.Table:
        seeds, *positions = _extract_seeds(texts, k, shard)
        order, offsets = group_by_hash(seeds)
        return _emit_seed_blocks(
            texts["slice"][0].as_py(),
            num_buckets,
            order[offsets[_repeat_duplicate_groups(offsets)]],
            seeds,
            *positions,
        )

    def match_seeds(texts: pa.Table, occurrences: pa.Table) -> pa.Table:
        seeds, text_nos, starts = _extract_seeds(texts, k, shard)
        idx, *first_positions = _lookup_first_occurrences(seeds, occurrences)
        return _Slice(
            texts["slice"][0].as_py(),
            text_nos[idx],
            starts[idx],
            *first_positions,
            np.zeros(len(idx), bool),
        ).row()

    occurrences = _find_first_occurrences(
        encoded.groupBy("slice").applyInArrow(emit_candidates, _BLOCK_SCHEMA)
    )
    return (
        encoded.groupBy("slice")
        .cogroup(occurrences.groupBy("slice"))
        .applyInArrow(match_seeds, _SLICE_SCHEMA)
    )


def _flag_unresolved_seeds(
    repeated_seeds: DataFrame, passages: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Set ``asked`` on matched seeds in, or within ``min_words`` of, an anchor that no passage covers."""

    def flag_slice(rows: pa.Table, spans: pa.Table) -> pa.Table:
        seed_slice, spans = _Slice.of(rows), spans.sort_by(
            [("text_no", "ascending"), ("start", "ascending")]
        )
        matched_idx = np.flatnonzero(seed_slice.texts > seed_slice.sources)
        positions = seed_slice.places(seed_slice.texts, seed_slice.starts)[matched_idx]
        offsets = seed_slice.take(matched_idx).anchor_bounds()
        starts = positions[offsets[:-1]]
        ends = positions[offsets[1:] - 1] + settings.seed_words
        span_starts, span_ends = (
            seed_slice.places(spans["text_no"].to_numpy(), spans[name].to_numpy())
            for name in ("start", "end")
        )
        is_uncovered = (
            ends
            > np.maximum.accumulate(np.append(0, span_ends))[
                np.searchsorted(span_starts, starts, "right")
            ]
        )
        prev_window_end = np.maximum.accumulate(
            np.where(is_uncovered, ends + settings.min_words, -1)
        )
        next_window_start = np.minimum.accumulate(
            np.where(is_uncovered, starts - settings.min_words, _NO_TEXT_SENTINEL)[::-1]
        )[::-1]
        anchor_ids = offsets_to_group_ids(offsets)
        seed_slice.asked[matched_idx] = (positions <= prev_window_end[anchor_ids]) | (
            positions >= next_window_start[anchor_ids]
        )
        return seed_slice.row()

    return (
        repeated_seeds.groupBy("slice")
        .cogroup(passages.groupBy("slice"))
        .applyInArrow(flag_slice, _SLICE_SCHEMA)
    )


def _filter_requested_seeds(
    slices: DataFrame, num_buckets: int, span: int
) -> DataFrame:
    """Keep only seeds flagged ``asked`` at some occurrence, and add an upper bound on each slice's ``long_seeds``."""

    def emit_candidates(row: pa.Table) -> pa.Table:
        seed_slice = _Slice.of(row)
        seed_ids = seed_slice.names().view(np.int64)
        order, offsets = group_by_hash(seed_ids)
        requesters = np.minimum.reduceat(
            np.where(seed_slice.asked, seed_slice.texts, _NO_TEXT_SENTINEL)[order],
            offsets[:-1],
        )
        seed_ids = seed_ids[order[offsets[:-1]]]
        return _emit_seed_blocks(
            seed_slice.number,
            num_buckets,
            _repeat_duplicate_groups(offsets),
            seed_ids,
            requesters,
            np.zeros(len(seed_ids), np.int32),
        )

    def filter_slice(row: pa.Table, occurrences: pa.Table) -> pa.Table:
        seed_slice = _Slice.of(row)
        idx, requesters, _ = _lookup_first_occurrences(
            seed_slice.names().view(np.int64), occurrences
        )
        seed_slice = seed_slice.take(idx[requesters != _NO_TEXT_SENTINEL])
        positions = seed_slice.places(seed_slice.texts, seed_slice.starts)
        max_long_seeds = (
            np.searchsorted(positions, positions + span, "right")
            - np.arange(len(positions))
        ).sum()
        return seed_slice.row().append_column("long_seeds", pa.array([max_long_seeds]))

    occurrences = _find_first_occurrences(
        slices.groupBy("slice").applyInArrow(emit_candidates, _BLOCK_SCHEMA)
    )
    return (
        slices.groupBy("slice")
        .cogroup(occurrences.groupBy("slice"))
        .applyInArrow(filter_slice, f"{_SLICE_SCHEMA}, long_seeds long")
    )


def _find_long_seed_sources(
    slices: DataFrame,
    shard: int,
    num_shards: int,
    num_buckets: int,
    settings: PassageSettings,
) -> DataFrame:
    """For each slice, return the first occurrences of the shard's long seeds that also appear in another slice."""

    def emit_candidates(row: pa.Table) -> pa.Table:
        seed_slice = _Slice.of(row)
        seeds, first_idx, _, _ = seed_slice.long_seeds(shard, num_shards, settings)
        return _emit_seed_blocks(
            seed_slice.number,
            num_buckets,
            np.arange(len(seeds)),
            seeds,
            seed_slice.texts[first_idx],
            seed_slice.starts[first_idx],
        )

    return _find_first_occurrences(
        slices.groupBy("slice").applyInArrow(emit_candidates, _BLOCK_SCHEMA)
    )


def _alignment_windows(
    anchors: np.ndarray, offsets: np.ndarray, reach: int
) -> np.ndarray:
    """Return the word ranges in both texts that each chain's alignment may use. Ends may exceed the text length."""
    return np.maximum(chain_spans(anchors, offsets) + (-reach, reach, -reach, reach), 0)


def _merge_excerpts(
    texts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent (text_no, start, end) intervals and return them as a single list."""
    text_bases = np.unique(texts, return_inverse=True)[1] << 32
    order = np.argsort(text_bases | starts)
    running_end = np.maximum.accumulate((text_bases | ends)[order])
    first_idx = np.flatnonzero(
        (text_bases | starts)[order] > np.append(-1, running_end[:-1])
    )
    texts = texts[order[first_idx]]
    starts = starts[order[first_idx]]
    ends = np.maximum.reduceat(ends[order], first_idx)
    return pa.ListArray.from_arrays(
        [0, len(first_idx)], to_struct_array(text_no=texts, start=starts, end=ends)
    )


def _chain_matches(
    matched: _Slice, settings: PassageSettings, min_seeds: int = 1
) -> pa.Table:
    """Chain text pairs with at least ``min_seeds`` matching seeds. Returns one row per part, with its excerpts."""
    offsets = matched.anchor_bounds()
    order = np.lexsort((matched.sources[offsets[:-1]], matched.texts[offsets[:-1]]))
    first_seeds = matched.take(offsets[order])
    n_seeds = np.diff(offsets)[order]
    lengths, offsets = n_seeds + settings.seed_words - 1, group_offsets(
        first_seeds.texts, first_seeds.sources
    )
    all_anchors = np.column_stack(
        [
            start + size
            for start in (first_seeds.starts, first_seeds.source_starts)
            for size in (0, lengths)
        ]
    )
    has_min_seeds = np.add.reduceat(n_seeds, offsets[:-1]) >= min_seeds
    pair_starts = offsets[:-1][has_min_seeds]
    sizes = np.diff(offsets)[has_min_seeds]
    batches = []
    for part, chunk in enumerate(chunk_by_size(sizes, _ANCHORS_AT_ONCE)):
        indices = concat_ranges(pair_starts[chunk], sizes[chunk])
        anchors, offsets, pair_idx = build_chains(
            all_anchors[indices],
            pair_starts[chunk].repeat(sizes[chunk]),
            settings.gap_cost,
        )
        text_pairs = np.column_stack(
            [first_seeds.texts[pair_idx], first_seeds.sources[pair_idx]]
        )
        excerpts = _merge_excerpts(
            text_pairs.ravel(),
            *_alignment_windows(anchors, offsets, settings.reach).reshape(-1, 2).T,
        )
        columns = (
            [packed(column)] for column in (*text_pairs.T, np.diff(offsets), anchors.T)
        )
        batches.append(
            pa.record_batch(
                [[matched.number], [part], *columns, excerpts], schema=_CHAIN_SCHEMA
            )
        )
    return pa.Table.from_batches(batches, _CHAIN_SCHEMA)


def _build_direct_chains(
    repeated_seeds: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Build chains between each text and the earlier texts in which its seeds first occur."""

    def chain_slice(rows: pa.Table) -> pa.Table:
        seed_slice = _Slice.of(rows)
        # If a source matches fewer seeds than a passage guarantees, the rest first occur in earlier texts. The
        # long-seed pass handles that case.
        return _chain_matches(
            seed_slice.take(seed_slice.texts > seed_slice.sources),
            settings,
            settings.intact(settings.seed_words),
        )

    return repeated_seeds.groupBy("slice").applyInArrow(
        chain_slice, from_arrow_schema(_CHAIN_SCHEMA)
    )


def _build_long_seed_chains(
    slices: DataFrame,
    long_seed_sources: DataFrame,
    num_shards: int,
    settings: PassageSettings,
) -> DataFrame:
    """Build chains between ``asked`` seeds and the earlier texts in which long seeds starting with them first occur."""

    def chain_slice(row: pa.Table, occurrences: pa.Table) -> pa.Table:
        seed_slice, shard_matches = _Slice.of(row), []
        for shard in range(num_shards):
            seeds, first_idx, left_idx, counts = seed_slice.long_seeds(
                shard, num_shards, settings
            )
            sources = seed_slice.texts[first_idx]
            source_starts = seed_slice.starts[first_idx]
            idx, *first_positions = _lookup_first_occurrences(seeds, occurrences)
            sources[idx], source_starts[idx] = first_positions
            group_ids = offsets_to_group_ids(sizes_to_offsets(counts))
            is_match = seed_slice.asked[left_idx] & (
                seed_slice.texts[left_idx] > sources[group_ids]
            )
            left_idx = left_idx[is_match]
            group_ids = group_ids[is_match]
            matches = pa.table(
                {
                    "left": left_idx,
                    "source_no": sources[group_ids],
                    "source_start": source_starts[group_ids],
                }
            )
            shard_matches.append(
                matches.group_by(matches.column_names, use_threads=False).aggregate([])
            )
        left_idx, sources, source_starts = (
            column.to_numpy() for column in pa.concat_tables(shard_matches).columns
        )
        matched = seed_slice.take(left_idx)._replace(
            sources=sources, source_starts=source_starts
        )
        order = np.lexsort(
            (matched.starts, source_starts - matched.starts, sources, matched.texts)
        )
        return _chain_matches(matched.take(order), settings)

    return (
        slices.groupBy("slice")
        .cogroup(long_seed_sources.groupBy("slice"))
        .applyInArrow(chain_slice, from_arrow_schema(_CHAIN_SCHEMA))
    )


def _count_shared_bigrams(words: pa.Array, source_words: pa.Array) -> np.ndarray:
    """Count, per row, the bigrams of ``words`` that also occur in ``source_words``."""

    def encode_bigrams(excerpts: pa.Array) -> np.ndarray:
        codes, offsets = decode_binary_array(excerpts, _CODE)
        row_ids = offsets_to_group_ids(offsets)
        return np.sort(
            ((row_ids[1:] << 16 | codes[:-1]) << 16 | codes[1:])[
                row_ids[1:] == row_ids[:-1]
            ]
        )

    bigrams = encode_bigrams(words)
    source_bigrams = encode_bigrams(source_words)
    shared = bigrams[
        np.append(source_bigrams, -1)[np.searchsorted(source_bigrams, bigrams)]
        == bigrams
    ]
    return np.bincount(shared >> 32, minlength=len(words))


def _shared_bigrams_upper_bound(words: pa.Array, source_words: pa.Array) -> np.ndarray:
    """Return an upper bound on ``_count_shared_bigrams``, using a bitmap of hashed source bigrams to avoid sorting."""

    def hash_to_slots(excerpts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        codes, offsets = decode_binary_array(excerpts, _CODE)
        row_bases = (
            np.arange(len(excerpts), dtype=np.int32) % _MARKED_ROWS << _MARK_BITS
        )
        hashes = (codes * 31 + np.roll(codes, -1)) & (1 << _MARK_BITS) - 1
        return (
            np.split(
                np.repeat(row_bases, np.diff(offsets)) | hashes, offsets[::_MARKED_ROWS]
            ),
            offsets,
        )

    (slots, offsets), (source_slots, _) = hash_to_slots(words), hash_to_slots(
        source_words
    )
    bitmap = np.zeros(_MARKED_ROWS << _MARK_BITS, bool)
    hits = []
    for probe_slots, build_slots in zip(slots, source_slots):
        bitmap[build_slots.astype(np.intp)] = True
        hits.append(bitmap.take(probe_slots))
        bitmap.fill(False)
    return np.diff(np.searchsorted(np.flatnonzero(np.concatenate(hits)), offsets))


def _has_min_shared_bigrams(
    words: np.ndarray, windows: np.ndarray, min_bigrams: int
) -> np.ndarray:
    """Check whether the two sides of each (start, end, source_start, source_end) window share ``min_bigrams``."""
    starts = windows[:, ::2]
    sizes = windows[:, 1::2] - windows[:, ::2]
    meets_threshold = np.zeros(len(windows), bool)
    for chunk in chunk_by_size(sizes.sum(axis=1), _SEEDS_PER_BATCH):
        sides = (
            encode_binary_array(words[concat_ranges(*side)], sizes_to_offsets(side[1]))
            for side in zip(starts[chunk].T, sizes[chunk].T)
        )
        batch = pa.record_batch(
            [np.arange(chunk.start, chunk.stop), *sides],
            ["row", "words", "source_words"],
        )
        for count_bigrams in (_shared_bigrams_upper_bound, _count_shared_bigrams):
            batch = batch.filter(
                count_bigrams(batch["words"], batch["source_words"]) >= min_bigrams
            )
        meets_threshold[batch["row"].to_numpy()] = True
    return meets_threshold


def _align_passages(
    chains: DataFrame, encoded: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Align chains and materialize the passages. Each part fetches the words within ``reach`` of its chains once."""
    # The bigram prefilter is only valid when the windows are wide enough to contain a whole passage.
    min_bigrams = settings.intact(2) if settings.reach >= 2 * settings.min_words else 0
    align_params = (
        settings.min_words,
        settings.words_per_edit,
        settings.max_edits,
        settings.reach,
    )

    def align_part(row: pa.Table, excerpts: pa.Table) -> pa.Table:
        text_nos, sources, sizes, anchors = (
            unpack_array(row[name][0].as_py()) for name in _CHAIN_COLUMNS
        )
        anchors = anchors.reshape(4, -1).T
        excerpts = excerpts.sort_by([("held", "ascending"), ("start", "ascending")])
        excerpt_texts = excerpts["held"].to_numpy()
        excerpt_starts = excerpts["start"].to_numpy()
        words, offsets = decode_binary_array(excerpts["words"], _CODE)
        windows = _alignment_windows(anchors, sizes_to_offsets(sizes), settings.reach)
        window_keys = (
            np.searchsorted(excerpt_texts, np.column_stack([text_nos, sources])) << 32
            | windows[:, ::2]
        )
        excerpt_idx = (
            np.searchsorted(
                np.searchsorted(excerpt_texts, excerpt_texts) << 32 | excerpt_starts,
                window_keys,
                "right",
            ).repeat(2, axis=1)
            - 1
        )
        shifts = offsets[excerpt_idx] - excerpt_starts[excerpt_idx]
        anchors = anchors + shifts.repeat(sizes, axis=0)
        windows = np.minimum(windows + shifts, offsets[excerpt_idx + 1])
        # Single-anchor chains skip the prefilter because extending them is faster than filtering them.
        is_candidate = sizes == 1
        is_candidate[sizes > 1] = _has_min_shared_bigrams(
            words, windows[sizes > 1], min_bigrams
        )
        candidate_idx = np.flatnonzero(is_candidate)
        alignments, chain_idx = align_chains(
            words,
            anchors[is_candidate.repeat(sizes)],
            sizes_to_offsets(sizes[candidate_idx]),
            windows[candidate_idx],
            *align_params,
        )
        chain_idx = candidate_idx[chain_idx]
        alignments[:, :4] -= shifts[chain_idx]
        slice_ids = np.full(len(alignments), row["slice"][0].as_py())
        return pa.table(
            [
                slice_ids,
                text_nos[chain_idx],
                sources[chain_idx],
                *alignments.T.astype(np.int32),
            ],
            schema=_PASSAGE_SCHEMA,
        )

    chains = materialize(chains)
    part_key = ("slice", "part")
    excerpt_ranges = join_skewed(
        chains.selectExpr(*part_key, "inline(excerpts)"),
        encoded.drop("slice"),
        "text_no",
    )
    excerpt_expr = f"substr(codes, int({_CODE_BYTES} * start + 1), int({_CODE_BYTES} * (end - start))) AS words"
    excerpt_words = excerpt_ranges.selectExpr(
        "slice AS for_slice",
        "part AS for_part",
        "text_no AS held",
        "start",
        excerpt_expr,
    )
    cogrouped = (
        chains.drop("excerpts")
        .groupBy(*part_key)
        .cogroup(excerpt_words.groupBy("for_slice", "for_part"))
    )
    passages = materialize(
        cogrouped.applyInArrow(align_part, from_arrow_schema(_PASSAGE_SCHEMA))
    )
    release_tables(chains)
    return passages


def _find_passages(
    encoded: DataFrame, n_words: int, settings: PassageSettings
) -> DataFrame:
    """Materialize the passages of texts totalling ``n_words`` words, dropping passages contained in another."""
    num_buckets = max(
        task_count(encoded.sparkSession), n_words // (_NUM_SHARDS * _SEEDS_PER_BATCH)
    )
    encoded = encoded.selectExpr(
        f"pmod(xxhash64(text_no), {num_buckets}) AS slice", "text_no", "codes"
    )
    seed_shards = [
        materialize(
            _find_repeated_seeds(encoded, settings.seed_words, shard, num_buckets)
        )
        for shard in range(_NUM_SHARDS)
    ]
    repeated_seeds = reduce(lambda left, right: left.union(right), seed_shards)
    direct_passages = _align_passages(
        _build_direct_chains(repeated_seeds, settings), encoded, settings
    )

    flagged_seeds = materialize(
        _flag_unresolved_seeds(repeated_seeds, direct_passages, settings)
    )
    release_tables(*seed_shards)
    metric_exprs = {
        name: F.expr(f"coalesce({name}(long_seeds), 0)") for name in ("sum", "max")
    }
    slices, metrics = materialize_measured(
        _filter_requested_seeds(flagged_seeds, num_buckets, settings.min_words),
        **metric_exprs,
    )
    release_tables(flagged_seeds)
    # Long seeds can far outnumber the words, so they are matched in shards no larger than the short-seed shards.
    num_shards = 1 + max(
        metrics["sum"] // (num_buckets * _SEEDS_PER_BATCH),
        metrics["max"] // _LONG_SEEDS_PER_BATCH,
    )
    source_shards = [
        materialize(
            _find_long_seed_sources(slices, shard, num_shards, num_buckets, settings)
        )
        for shard in range(num_shards)
    ]
    long_seed_sources = reduce(lambda left, right: left.union(right), source_shards)
    long_seed_passages = _align_passages(
        _build_long_seed_chains(slices, long_seed_sources, num_shards, settings),
        encoded,
        settings,
    )
    release_tables(slices, *source_shards)
    all_passages = direct_passages.union(long_seed_passages).drop("slice")

    order_by = "start, end DESC, source_no, edits, source_start, source_end"
    window_spec = f"PARTITION BY text_no ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    maximal_passages = all_passages.selectExpr(
        "*", f"max(end) OVER ({window_spec}) AS covered"
    ).where("end > coalesce(covered, 0)")
    result = materialize(maximal_passages.drop("covered"))
    release_tables(direct_passages, long_seed_passages)
    return result


def _collect_passages_by_text(docs: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return (text_key, first_id, n_words, passages) per distinct text of ``min_words`` or more that has repeats."""
    if settings.intact(1) < 1:
        raise ValueError("a passage must have a word that is not edited")
    texts = build_distinct_texts(select_with_text_key(docs))
    encoded = select_with_text_key(
        docs, text_udf(lambda: _encode_words, "binary")(F.expr(TEXT)).alias("codes")
    )
    encoded = deduplicate_by_text(encoded).join(
        texts.select("text_key", "text_no"), "text_key"
    )
    with_word_count = encoded.selectExpr(
        "text_no", "codes", f"int(length(codes) / {_CODE_BYTES}) AS n_words"
    )
    eligible = with_word_count.where(f"n_words >= {settings.min_words}")
    encoded, metrics = materialize_measured(
        eligible, words=F.expr("coalesce(sum(n_words), 0)")
    )
    matches = _find_passages(encoded, metrics["words"], settings)

    sources = texts.selectExpr("text_no AS source_no", "doc_id AS source_id")
    passages = join_skewed(matches, sources, "source_no").groupBy("text_no")
    passages = passages.agg(
        F.sort_array(F.collect_set(F.struct(*Match._fields, "source_id"))).alias(
            "passages"
        )
    )
    joined = texts.join(encoded.drop("codes"), "text_no").join(
        passages, "text_no", "left"
    )
    duplicated = joined.where("copies > 1 OR passages IS NOT NULL")
    result = materialize(
        duplicated.selectExpr("text_key", "doc_id AS first_id", "n_words", "passages")
    )
    release_tables(texts, encoded, matches)
    return result


def find_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return doc_id, text and the ``passages`` shared with lower-id documents for each input row.

    Each passage has word offsets ``start`` and ``end`` (exclusive), the corresponding offsets in its source, the number
    of ``edits`` and the ``source_id``. Passages from different sources may overlap. Words are split on ASCII whitespace
    and A-Z is lowercased. Every exact repeat of ``min_words`` words is covered. A near duplicate is aligned against the
    text in which its seeds first occur and each text in which a pair of them first occurs, and ends where matches no
    longer outnumber edits. Hash collisions make one in 65,536 pairs of different words compare equal.

    Null, empty and short texts have no passages, and repeats within a single text are not reported. Rows with the same
    id and text count as one document. Ties between different texts with the same id are broken deterministically, and
    null ids sort last. Texts are never truncated. Other columns are ignored, and empty input gives empty output.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        passages_by_text = _collect_passages_by_text(docs, settings)
    full_text_expr = """struct(0 AS start, n_words AS end, 0 AS source_start, n_words AS source_end, 0 AS edits,
                      first_id AS source_id)"""
    passages_expr = f"if(n_words IS NULL OR doc_id <=> first_id, coalesce(passages, array()), array({full_text_expr})) AS passages"
    return join_skewed(
        select_with_text_key(docs, F.col("text")), passages_by_text, "text_key", "left"
    ).selectExpr("doc_id", "text", passages_expr)


def _remove_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    cleaned = [None] * len(texts)
    n_removed = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(passages.value_lengths().to_numpy()):
        words = _WORD_AND_SPACE.findall(text := texts[row].as_py())
        keep_mask = np.ones(len(words), bool)
        for passage in passages[row].as_py():
            keep_mask[passage["start"] : passage["end"]] = False
        cleaned[row] = text[: text.index(words[0])] + "".join(
            np.array(words, object)[keep_mask]
        )
        n_removed[row] = len(words) - keep_mask.sum()
    return to_struct_array(text=pa.array(cleaned, pa.string()), n_removed=n_removed)


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove the passages found by ``find_repeated_passages`` from ``text`` and add the word count ``n_removed``.

    Each word is removed along with its trailing whitespace. Texts without passages, including nulls, are unchanged.
    """
    removal_col = text_udf(lambda: _remove_passages, "text string, n_removed long")(
        F.expr(TEXT), F.col("passages")
    )
    cleaned = find_repeated_passages(docs, settings).withColumn("cut", removal_col)
    return cleaned.selectExpr(
        "doc_id", "coalesce(cut.text, text) AS text", "cut.n_removed", "passages"
    )
