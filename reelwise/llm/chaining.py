"""Collinear chaining of exact matches (anchors) between two texts, and alignment of chains into fuzzy matches.

Processing is vectorized across many text pairs. Their matches are the rows of an array with the columns of ``Match``.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from reelwise.llm.batches import group_offsets, sizes_to_offsets, offsets_to_group_ids

# Sized so that the wavefronts of one batch fit in the CPU cache.
_EXTENSIONS_PER_BATCH = 8192
# Number of words compared per step when scanning a run of equal words.
_COMPARE_STRIDE = 8


class Match(NamedTuple):
    """An alignment of words ``start:end`` of a text to ``source_start:source_end`` of a source, with its edit count."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0


def _merge_overlaps_by_pair(
    anchors: np.ndarray, pair_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``merge_overlaps`` within each text pair, and return the merged anchors and their pair ids."""
    diagonals = anchors[:, 2] - anchors[:, 0]
    order = np.lexsort((anchors[:, 0], (pair_ids << 32) + diagonals))
    anchors = anchors[order]
    pair_ids = pair_ids[order]
    diagonals = diagonals[order]
    diagonal_keys = offsets_to_group_ids(group_offsets(pair_ids, diagonals)) << 32
    running_max_end = np.maximum.accumulate(diagonal_keys + anchors[:, 1])
    first_indices = np.flatnonzero(
        diagonal_keys + anchors[:, 0] > np.append(-1, running_max_end[:-1])
    )
    starts = anchors[first_indices, 0]
    ends = np.maximum.reduceat(anchors[:, 1], first_indices)
    pair_ids = pair_ids[first_indices]
    diagonals = diagonals[first_indices]
    order = np.lexsort((ends, pair_ids << 32 | starts))
    return (
        np.column_stack([starts, ends, starts + diagonals, ends + diagonals])[order],
        pair_ids[order],
    )


def merge_overlaps(anchors: Sequence[Match]) -> list[Match]:
    """Merge overlapping or adjacent exact matches on the same diagonal, and sort them by start."""
    anchor_array = np.array(anchors, np.int64).reshape(-1, len(Match._fields))
    return [
        Match(*anchor)
        for anchor in _merge_overlaps_by_pair(
            anchor_array, np.zeros(len(anchor_array), np.int64)
        )[0].tolist()
    ]


def _fenwick_paths(
    nodes: np.ndarray, tree_sizes: np.ndarray, is_update: np.ndarray
) -> np.ndarray:
    """Return the Fenwick tree nodes visited by each update or prefix query, padding short paths with the last node."""
    paths, signs = [nodes], np.where(is_update, 1, -1)
    for _ in range(1, int(tree_sizes.max()).bit_length()):
        next_nodes = paths[-1] + signs * (paths[-1] & -paths[-1])
        paths.append(
            np.where(
                (next_nodes > 0) & (next_nodes <= tree_sizes), next_nodes, paths[-1]
            )
        )
    return np.column_stack(paths)


def score_chains(
    anchors: Sequence[Match] | np.ndarray,
    gap_cost: float,
    pair_ids: np.ndarray | int = 0,
) -> tuple[list[float], list[int]]:
    """Return the best score of a chain ending at each anchor, and the anchor's predecessor in that chain (-1 if none).

    Anchors must be sorted by pair and start. A chain's score is its matched word count minus ``gap_cost`` for each word
    skipped in either text. The gap cost separates into one term per anchor, so the best predecessor is a prefix maximum
    over the source positions of the anchors that a sweep line over the text has passed: O(n log n) overall. The sweeps
    of all pairs advance in lockstep.
    """
    if not (num_anchors := len(anchors)):
        return [], []
    starts, ends, source_starts, source_ends = np.asarray(anchors, np.int64).T[:4]
    offsets = group_offsets(np.broadcast_to(pair_ids, num_anchors))
    pair_ids = offsets_to_group_ids(offsets)
    sorted_end_keys = np.sort(pair_ids << 32 | source_ends)
    update_nodes = np.searchsorted(sorted_end_keys, pair_ids << 32 | source_ends) + 1
    query_nodes = np.searchsorted(
        sorted_end_keys, pair_ids << 32 | source_starts, "right"
    )

    # Each anchor queries its pair's Fenwick tree at its start and updates it at its end. Queries run on even steps.
    events = np.argsort(
        np.tile(pair_ids << 32, 2) | np.append(ends, starts), kind="stable"
    )
    steps = offsets_to_group_ids(group_offsets(events < num_anchors))
    steps -= np.repeat(steps[2 * offsets[:-1]], 2 * np.diff(offsets))
    events = events[np.argsort(steps, kind="stable")]
    event_anchors = events % num_anchors
    tree_ids = pair_ids[events % num_anchors]
    paths = _fenwick_paths(
        np.append(update_nodes, query_nodes)[events] - offsets[tree_ids],
        np.diff(offsets)[tree_ids],
        events < num_anchors,
    )
    paths += (offsets[tree_ids] + tree_ids)[:, None]

    # NumPy orders complex numbers lexicographically, so each node stores (chain value, last anchor) as (real, imag).
    nodes = np.full(num_anchors + len(offsets), -1j)
    scores = np.zeros(num_anchors)
    predecessors = np.zeros(num_anchors, np.int64)
    lengths = ends - starts
    start_costs = gap_cost * (starts + source_starts)
    end_credits = gap_cost * (ends + source_ends)
    for step, (low, high) in enumerate(
        pairwise(sizes_to_offsets(np.bincount(steps)).tolist())
    ):
        anchor_ids = event_anchors[low:high]
        step_paths = paths[low:high]
        if step % 2:
            np.maximum.at(
                nodes,
                step_paths.ravel(),
                (scores[anchor_ids] + end_credits[anchor_ids] + 1j * anchor_ids).repeat(
                    step_paths.shape[1]
                ),
            )
        else:
            best = nodes.take(step_paths).max(axis=1)
            gains = best.real - start_costs[anchor_ids]
            scores[anchor_ids], predecessors[anchor_ids] = lengths[
                anchor_ids
            ] + np.maximum(gains, 0), np.where(gains > 0, best.imag, -1)
    return scores.tolist(), predecessors.tolist()


def build_chains(
    anchors: np.ndarray, pair_ids: np.ndarray, gap_cost: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Partition each pair's anchors into collinear chains. A shared anchor is assigned to the highest-scoring chain.

    Returns the anchors grouped by chain, the chain offsets, and the pair id of each chain.
    """
    anchors, pair_ids = _merge_overlaps_by_pair(anchors, pair_ids)
    scores, predecessors = score_chains(anchors, gap_cost, pair_ids)
    ranks = np.empty(len(anchors), np.int64)
    ranks[np.argsort(np.negative(scores), kind="stable")] = np.arange(len(anchors))
    chain_ids = ranks.tolist()
    for i in np.flatnonzero(np.array(predecessors) >= 0)[::-1].tolist():
        chain_ids[predecessors[i]] = min(chain_ids[predecessors[i]], chain_ids[i])
    chain_ids, order = np.divmod(
        np.sort(np.array(chain_ids) * len(anchors) + np.arange(len(anchors))),
        len(anchors),
    )
    chain_offsets = group_offsets(chain_ids)
    return anchors[order], chain_offsets, pair_ids[order[chain_offsets[:-1]]]


def _furthest_reaching_points(
    words: Sequence[int], source: Sequence[int], max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (edits, position, source position) for the furthest-reaching point on each diagonal (Ukkonen, 1985)."""
    wavefront = {0: -1}
    size = len(words)
    source_size = len(source)
    for edits in range(max_edits + 1):
        get_previous, wavefront = wavefront.get, {}
        for diagonal in range(-min(edits, size), min(edits, source_size) + 1):
            max_pos = min(size, source_size - diagonal)
            pos = min(
                max_pos,
                max(
                    get_previous(diagonal, -2) + 1,
                    get_previous(diagonal + 1, -2) + 1,
                    get_previous(diagonal - 1, -2),
                ),
            )
            while pos < max_pos and words[pos] == source[pos + diagonal]:
                pos += 1
            wavefront[diagonal] = pos
            yield edits, pos, pos + diagonal


def edit_distance(
    words: Sequence[int], source: Sequence[int], max_edits: int
) -> int | None:
    """Return the Levenshtein distance between two sequences, or None if it exceeds ``max_edits``."""
    if (
        max(len(words), len(source)) - sum(map(set(source).__contains__, words))
        > max_edits
    ):
        return None
    points = _furthest_reaching_points(words, source, max_edits)
    return next(
        (
            edits
            for edits, pos, source_pos in points
            if pos == len(words) and source_pos == len(source)
        ),
        None,
    )


def _common_prefix_lengths(
    windows: np.ndarray,
    positions: np.ndarray,
    source_positions: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length, in words, at each pair of positions, capped at ``max_lengths``."""
    lengths = np.zeros(len(positions), np.int32)
    active = np.arange(len(positions))
    while len(active):
        mismatches = (
            windows[positions[active] + lengths[active]]
            != windows[source_positions[active] + lengths[active]]
        )
        # View each window's mismatch flags as one integer, so counting trailing zero bits locates the first mismatch.
        flags = mismatches.view("<u8").ravel()
        lengths[active] += np.bitwise_count(~flags & (flags - np.uint64(1))) // 8
        active = active[(flags == 0) & (lengths[active] < max_lengths[active])]
    return np.minimum(lengths, max_lengths)


def _iter_extension_endpoints(
    words: np.ndarray, extensions: np.ndarray, max_edits_without_gain: int
) -> Iterator[np.ndarray]:
    """Yield (extension id, edits, length, source length) rows wherever an extension reaches a new best score.

    The score improves when an extension has gained more matches than edits since its previous endpoint. Each row of
    ``extensions`` is (id, start, maximum length, source start, maximum source length). All extensions advance in
    lockstep, one edit at a time, along the same diagonals as in ``_furthest_reaching_points``.
    """
    windows = np.lib.stride_tricks.sliding_window_view(words, _COMPARE_STRIDE)
    extensions = np.ascontiguousarray(extensions.T, np.int32)
    best_scores, edits_at_best = np.zeros((2, extensions.shape[1]), np.int32)
    wavefront = np.zeros((1, extensions.shape[1]), np.int32)
    edits = 0
    while extensions.size:
        extension_ids, starts, sizes, source_starts, source_sizes = extensions
        diagonals = np.arange(-edits, edits + 1, dtype=np.int32)[:, None]
        max_lengths = np.minimum(sizes, source_sizes - diagonals)
        np.minimum(wavefront, max_lengths, out=wavefront)
        positions = (wavefront + starts).ravel()
        source_positions = (wavefront + source_starts + diagonals).ravel()
        is_match = words.take(positions, mode="clip") == words.take(
            source_positions, mode="clip"
        )
        matched = np.flatnonzero(is_match & (wavefront < max_lengths).ravel())
        wavefront.ravel()[matched] += _common_prefix_lengths(
            windows,
            positions[matched],
            source_positions[matched],
            max_lengths.take(matched) - wavefront.take(matched),
        )

        scores = wavefront + (np.minimum(diagonals, 0) - 2 * edits)
        improved = np.flatnonzero(scores.max(axis=0) > best_scores)
        running_max = np.maximum.accumulate(
            np.vstack([best_scores[improved], scores[:, improved]])
        )
        rows, columns = np.nonzero(running_max[1:] > running_max[:-1])
        lengths = wavefront[rows, improved[columns]]
        yield np.column_stack(
            [
                extension_ids[improved[columns]],
                np.full(len(lengths), edits),
                lengths,
                lengths + rows - edits,
            ]
        )
        best_scores[improved], edits_at_best[improved] = running_max[-1], edits

        edits += 1
        active = np.flatnonzero(
            (edits <= edits_at_best + max_edits_without_gain)
            & (np.minimum(sizes, source_sizes) - 2 * edits > best_scores)
        )
        extensions = extensions.take(active, axis=1)
        best_scores = best_scores[active]
        edits_at_best = edits_at_best[active]
        previous = np.full((len(wavefront) + 4, len(active)), -2, np.int32)
        wavefront.take(active, axis=1, out=previous[2:-2], mode="clip")
        wavefront = np.maximum(
            np.maximum(previous[1:-1], previous[2:]) + 1, previous[:-2]
        )


def _find_extension_endpoints(
    words: np.ndarray,
    spans: np.ndarray,
    limits: np.ndarray,
    max_edits_without_gain: int,
    max_extension: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (edits, length, source length) endpoints grouped by extension, and the group offsets.

    Each group begins with a row of zeros. The first half of the extensions run backward from the span starts, and the
    second half run forward from the span ends.
    """
    max_lengths = np.minimum(np.abs(limits - spans), max_extension)
    # A backward extension is computed as a forward extension over the reversed words.
    mirrored_words = np.concatenate(
        [words, words[::-1], np.zeros(_COMPARE_STRIDE, words.dtype)]
    )
    mirrored_spans = 2 * len(words) - spans
    backward = np.column_stack(
        [
            mirrored_spans[:, 0],
            max_lengths[:, 0],
            mirrored_spans[:, 2],
            max_lengths[:, 2],
        ]
    )
    forward = np.column_stack(
        [spans[:, 1], max_lengths[:, 1], spans[:, 3], max_lengths[:, 3]]
    )
    extensions = np.column_stack(
        [np.arange(2 * len(spans)), np.vstack([backward, forward])]
    )
    endpoint_batches = [np.pad(extensions[:, :1], ((0, 0), (0, 3)))]
    for batch_start in range(0, len(extensions), _EXTENSIONS_PER_BATCH):
        endpoint_batches += _iter_extension_endpoints(
            mirrored_words,
            extensions[batch_start : batch_start + _EXTENSIONS_PER_BATCH],
            max_edits_without_gain,
        )
    endpoints = np.vstack(endpoint_batches)
    return endpoints[np.argsort(endpoints[:, 0], kind="stable"), 1:], sizes_to_offsets(
        np.bincount(endpoints[:, 0])
    )


def _split_chains_at_gaps(
    words: np.ndarray, anchors: np.ndarray, chain_offsets: np.ndarray, max_edits: int
) -> tuple[np.ndarray, ...]:
    """Split chains into segments at gaps that need more than ``max_edits``.

    Returns the segment offsets and each anchor's cumulative edits within its segment.
    """
    is_continuation = np.ones(len(anchors) + 1, bool)
    edits = np.zeros(len(anchors), np.int64)
    is_continuation[chain_offsets] = False
    successors = np.flatnonzero(is_continuation)
    gaps = np.column_stack(
        [successors, anchors[successors - 1, 1::2], anchors[successors, ::2]]
    )
    for i, start, source_start, end, source_end in gaps.tolist():
        distance = None
        if abs(end - start - source_end + source_start) <= max_edits:
            distance = edit_distance(
                words[start:end].tolist(),
                words[source_start:source_end].tolist(),
                max_edits,
            )
        is_continuation[i], edits[i] = distance is not None, distance or 0
    segment_offsets = np.flatnonzero(~is_continuation)
    edits = edits.cumsum()
    return segment_offsets, edits - np.repeat(
        edits[segment_offsets[:-1]], np.diff(segment_offsets)
    )


def _find_longest_matches(
    segment: Sequence[Match], backward: Sequence, forward: Sequence, words_per_edit: int
) -> Iterator[Match]:
    """Yield a segment's longest matches within the edit budget that start and end at anchors or extension endpoints."""
    (start, _, source_start, _, _), (_, end, _, source_end, segment_edits) = (
        segment[0],
        segment[-1],
    )
    starts = [
        (start - length, source_start - source_length, -edits)
        for edits, length, source_length in reversed(backward)
    ]
    starts += [(anchor.start, anchor.source_start, anchor.edits) for anchor in segment]
    ends = [
        (end + length, source_end + source_length, segment_edits + edits)
        for edits, length, source_length in reversed(forward)
    ]
    ends += [
        (anchor.end, anchor.source_end, anchor.edits) for anchor in reversed(segment)
    ]
    # Ends are ordered furthest first, so the first one within the edit budget gives the longest match.
    max_slack = list(
        accumulate(
            (match_end - words_per_edit * edits for match_end, _, edits in ends), max
        )
    )
    best_end_idx = len(ends)
    for match_start, match_source_start, start_edits in starts:
        end_idx = bisect_left(max_slack, match_start - words_per_edit * start_edits)
        if end_idx < best_end_idx and ends[end_idx][0] > match_start:
            best_end_idx, (match_end, match_source_end, edits) = end_idx, ends[end_idx]
            yield Match(
                match_start,
                match_end,
                match_source_start,
                match_source_end,
                edits - start_edits,
            )


def chain_spans(anchors: np.ndarray, chain_offsets: np.ndarray) -> np.ndarray:
    """Return the span of each chain, from the start of its first anchor to the end of its last."""
    spans = anchors[chain_offsets[:-1]]
    spans[:, 1::2] = anchors[chain_offsets[1:] - 1, 1::2]
    return spans


def align_chains(
    words: np.ndarray,
    anchors: np.ndarray,
    chain_offsets: np.ndarray,
    limits: np.ndarray,
    min_words: int,
    words_per_edit: int,
    max_edits: int,
    max_extension: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest matches of at least ``min_words`` with at most one edit per ``words_per_edit``, and chain ids.

    Chain i is ``anchors[chain_offsets[i]:chain_offsets[i + 1]]`` and stays within ``limits[i]``. All positions index
    into ``words``, which holds both texts and sources.

    The gap between two anchors is aligned if it needs at most ``max_edits``; otherwise the chain is split there. Each
    end is extended by up to ``max_extension`` words, as far as matches outnumber edits. The edit rate is checked over
    the whole match, so edits may be concentrated in one part of it.
    """
    segment_offsets, cumulative_edits = _split_chains_at_gaps(
        words, anchors, chain_offsets, max_edits
    )
    chain_ids = offsets_to_group_ids(chain_offsets)[segment_offsets[:-1]]
    spans = chain_spans(anchors, segment_offsets)
    endpoints, endpoint_offsets = _find_extension_endpoints(
        words, spans, limits[chain_ids], max_edits, max_extension
    )
    backward, forward = np.split(endpoints[endpoint_offsets[1:] - 1], 2)
    extended = np.column_stack(
        [
            spans,
            backward[:, 0] + cumulative_edits[segment_offsets[1:] - 1] + forward[:, 0],
        ]
    )
    extended[:, 0:4:2] -= backward[:, 1:]
    extended[:, 1:4:2] += forward[:, 1:]
    within_budget = extended[:, 1] - extended[:, 0] >= words_per_edit * extended[:, 4]

    max_lengths = (
        spans[:, 1]
        - spans[:, 0]
        + sum(np.split(np.maximum.reduceat(endpoints[:, 1], endpoint_offsets[:-1]), 2))
    )
    anchors, trimmed = np.column_stack([anchors, cumulative_edits]), []
    for i in np.flatnonzero(~within_budget & (max_lengths >= min_words)).tolist():
        segment = [
            Match(*anchor)
            for anchor in anchors[segment_offsets[i] : segment_offsets[i + 1]].tolist()
        ]
        segment_endpoints = (
            endpoints[
                endpoint_offsets[ext_id] + 1 : endpoint_offsets[ext_id + 1]
            ].tolist()
            for ext_id in (i, len(spans) + i)
        )
        trimmed += [
            (*match, chain_ids[i])
            for match in _find_longest_matches(
                segment, *segment_endpoints, words_per_edit
            )
        ]
    matches = np.column_stack([extended, chain_ids])[within_budget]
    matches = np.vstack(
        [matches, np.array(trimmed, np.int64).reshape(-1, matches.shape[1])]
    )
    matches = matches[matches[:, 1] - matches[:, 0] >= min_words]
    return matches[:, :-1], matches[:, -1]
