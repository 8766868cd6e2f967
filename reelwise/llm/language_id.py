"""Language identification with unigram models over a fixed vocabulary of byte pieces.

Each language has its own piece probabilities. A text's likelihood is the sum over all its segmentations into pieces,
computed with the forward algorithm, and the probabilities are fitted to that likelihood by expectation maximization.
No piece can span two bytes that are never adjacent in the vocabulary, so texts are split at those positions into short
units whose likelihoods multiply. Each distinct unit in a batch is scored once. The sum is exact for long units too.
"""

import base64
import itertools
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.core import literal
from reelwise.llm.batches import (
    TextBuffer,
    encode_binary_array,
    decode_binary_array,
    sizes_to_offsets,
    split_batches,
    to_struct_array,
    text_udf,
)
from reelwise.llm.corpus import TEXT, sample_texts, with_struct_fields
from reelwise.session import task_count
from reelwise.sources.scratch import materialize, release_tables

UNDETERMINED = "und"

# Long units are split into segments of about this size, at the candidate position spanned by the fewest pieces.
_SEGMENT_BYTES = 2048
_MAX_SPLIT_CANDIDATES = 8
_TEXTS_PER_TASK = 500
_SLICE_BYTES = 4 << 20
_SMOOTHING = 0.01
_DEAD, _ROOT = 0, 1


class Vocabulary:
    """Byte pieces in a trie that branches on nibbles. Every single byte is a piece, so any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = sorted(
            {*filter(None, pieces), *(bytes([byte]) for byte in range(256))}
        )
        self.longest = max(map(len, self.pieces))
        self.neighbours = np.zeros(1 << 16, bool)
        data, offsets = decode_binary_array(pa.array(self.pieces), "u1")
        piece_ids = np.arange(len(self.pieces))
        nodes = np.full(len(self.pieces), _ROOT)
        edges = []
        num_nodes = _ROOT + 1
        for depth in range(self.longest):
            piece_ids = piece_ids[np.diff(offsets)[piece_ids] > depth]
            positions = offsets[piece_ids] + depth
            self.neighbours[data[positions - 1].astype(int) << 8 | data[positions]] |= (
                depth > 0
            )
            for nibble in (data[positions] >> 4, data[positions] & 15):
                new_edges, inverse = np.unique(
                    nodes[piece_ids] * 16 + nibble, return_inverse=True
                )
                edges.append(new_edges)
                nodes[piece_ids], num_nodes = num_nodes + inverse, num_nodes + len(
                    new_edges
                )
        self._children = np.full(num_nodes * 16, _DEAD, np.int32)
        self._children[np.concatenate(edges)] = np.arange(_ROOT + 1, num_nodes)
        self.piece_at = np.full(num_nodes, -1, np.int32)
        self.piece_at[nodes] = np.arange(len(self.pieces))

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Load the vocabulary from a ``.tiktoken`` rank file."""
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
            ]
        )

    def step(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        return self._children.take(
            self._children.take(nodes * 16 + (data >> 4)) * 16 + (data & 15)
        )

    def units(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into dictionary-encoded units, and return them with the offset of each text's first unit."""
        buffer = TextBuffer(texts)
        is_boundary = np.ones(len(buffer.data) + 1, bool)
        is_boundary[1:-1] = ~self.neighbours.take(
            buffer.data[:-1].astype(np.uint16) << 8 | buffer.data[1:]
        )
        is_boundary[buffer.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return encode_binary_array(
            buffer.data, offsets
        ).dictionary_encode(), np.searchsorted(offsets, buffer.offsets)

    @cached_property
    def _numbers(self) -> dict[bytes, int]:
        return {piece: piece_id for piece_id, piece in enumerate(self.pieces)}

    def bridges(self, data: bytes, position: int) -> list[tuple[int, int, int]]:
        """Return (start, end, piece_id) for each piece that spans ``position``.

        The result also includes an empty piece, with id ``len(self.pieces)``, that represents a boundary there.
        """
        spanning = (
            (start, end, piece_id)
            for start in range(max(position - self.longest + 1, 0), position)
            for end in range(position + 1, min(start + self.longest, len(data)) + 1)
            if (piece_id := self._numbers.get(data[start:end])) is not None
        )
        return [(position, position, len(self.pieces)), *spanning]


class Lattice:
    """The segmentation lattice of a batch of units, processed together, longest first, one byte position at a time.

    A state is a (unit, position) pair. Each step holds the pieces that end at one position, as arrays of their units,
    start states and piece ids.
    """

    def __init__(self, vocabulary: Vocabulary, units: pa.Array):
        data, offsets = decode_binary_array(units, "u1")
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        unit_starts = offsets[order]
        active_counts = np.bincount(lengths, minlength=1)[::-1].cumsum()[::-1]
        self._layers = sizes_to_offsets(active_counts)
        self._finals = self._layers[lengths] + np.argsort(order)
        self._steps = []
        unit = state = node = np.zeros(0, np.int32)
        for position, count in enumerate(active_counts[1:]):
            active_units = np.arange(count, dtype=np.int32)
            ongoing = np.flatnonzero((node != _DEAD) & (unit < count))
            unit = np.append(unit[ongoing], active_units)
            state = np.append(
                state[ongoing], active_units + int(self._layers[position])
            )
            node = np.append(node[ongoing], np.full_like(active_units, _ROOT))
            node = vocabulary.step(
                node, data[unit_starts[:count] + position].take(unit)
            )
            piece = vocabulary.piece_at.take(node)
            matched = np.flatnonzero(piece >= 0)
            self._steps.append((unit[matched], state[matched], piece[matched]))

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the forward log probability of each state, summed over all segmentations that reach it."""
        forward = np.zeros(self._layers[-1])
        for (unit, state, piece), prev_start, start, stop in zip(
            self._steps, *(self._layers[shift:] for shift in range(3))
        ):
            # Scale by the previous position to keep the sums within floating-point range.
            scale = forward[prev_start : prev_start + stop - start]
            path_probs = np.exp(
                forward.take(state) + log_probabilities.take(piece) - scale.take(unit)
            )
            forward[start:stop] = scale + np.log(np.bincount(unit, path_probs))
        return forward

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each unit, marginalized over all its segmentations."""
        return self._forward(log_probabilities)[self._finals]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, given the unit frequencies in ``weights``."""
        forward = self._forward(log_probabilities)
        counts = np.zeros(len(log_probabilities))
        state_counts = np.zeros(len(forward))
        state_counts[self._finals] = weights
        for (unit, state, piece), start in zip(self._steps[::-1], self._layers[-2::-1]):
            edge_counts = state_counts[start + unit] * np.exp(
                forward[state] + log_probabilities[piece] - forward[start + unit]
            )
            np.add.at(state_counts, state, edge_counts)
            np.add.at(counts, piece, edge_counts)
        return counts


class SegmentedLattice:
    """Computes the same results as ``Lattice``, but iterates over a bounded number of positions for any unit length.

    At any position in a long unit, a segmentation has either a boundary or exactly one piece that spans it (a bridge).
    The segments between the bridges at selected split points are therefore scored as separate units, and a second,
    small forward pass sums over the choices of bridge. Its layers hold (source node, target node, term) edges,
    alternating between segments and bridges. Term ids index the pieces, the empty piece, the units and the segments,
    in that order.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        units: pa.Array,
        segment_bytes: int = _SEGMENT_BYTES,
    ):
        spacing = max(segment_bytes, 2 * vocabulary.longest + _MAX_SPLIT_CANDIDATES)
        is_long = pc.binary_length(units).to_numpy() > 2 * spacing
        self._long = np.flatnonzero(is_long)
        self._first_unit = len(vocabulary.pieces) + 1
        self._layers, self._finals = [], np.zeros_like(self._long)
        segments, node_ids = {}, itertools.count(1)

        def get_term_id(segment: bytes) -> int:
            return (
                self._first_unit
                + len(units)
                + segments.setdefault(segment, len(segments))
            )

        for index, data in enumerate(units.take(self._long).to_pylist()):
            split_candidates = [
                range(first, first + _MAX_SPLIT_CANDIDATES)
                for first in range(spacing, len(data) - spacing, spacing)
            ]
            end_nodes = {0: 0}
            for positions in [*split_candidates, [len(data)]]:
                bridges = min(
                    (vocabulary.bridges(data, position) for position in positions),
                    key=len,
                )
                start_nodes = dict(zip({start for start, _, _ in bridges}, node_ids))
                segment_edges = [
                    (end_nodes[end], start_nodes[start], get_term_id(data[end:start]))
                    for end in end_nodes
                    for start in start_nodes
                ]
                end_nodes = dict(zip({end for _, end, _ in bridges}, node_ids))
                bridge_edges = [
                    (start_nodes[start], end_nodes[end], piece)
                    for start, end, piece in bridges
                ]
                self._layers += [
                    np.transpose(segment_edges),
                    np.transpose(bridge_edges),
                ]
            self._finals[index] = end_nodes[len(data)]
        self._nodes = next(node_ids)
        lattice_inputs = [
            pc.if_else(is_long, pa.scalar(b"", units.type), units),
            pa.array(list(segments), units.type),
        ]
        self._lattice = Lattice(vocabulary, pa.concat_arrays(lattice_inputs))

    def _forward(self, log_probabilities: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the log probability of each term and the forward log probability of each node."""
        terms = np.concatenate(
            [log_probabilities, [0.0], self._lattice.log_likelihoods(log_probabilities)]
        )
        forward = np.append(0.0, np.full(self._nodes - 1, -np.inf))
        for source, target, term in self._layers:
            np.logaddexp.at(forward, target, forward[source] + terms[term])
        return terms, forward

    def log_likelihoods(
        self, log_probabilities: np.ndarray, unit_ids: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood of each unit in ``unit_ids``, marginalized over all its segmentations."""
        terms, forward = self._forward(log_probabilities)
        unit_scores = terms[self._first_unit :]
        unit_scores[self._long] = forward[self._finals]
        return unit_scores[unit_ids]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, given the unit frequencies in ``weights``."""
        terms, forward = self._forward(log_probabilities)
        node_counts = np.zeros(self._nodes)
        counts = np.zeros(len(terms))
        node_counts[self._finals] = weights[self._long]
        counts[self._first_unit : self._first_unit + len(weights)] = weights
        for source, target, term in reversed(self._layers):
            edge_counts = node_counts[target] * np.exp(
                forward[source] + terms[term] - forward[target]
            )
            np.add.at(node_counts, source, edge_counts)
            np.add.at(counts, term, edge_counts)
        bridge_counts = counts[: len(log_probabilities)]
        return bridge_counts + self._lattice.expected_counts(
            log_probabilities, counts[self._first_unit :]
        )


class LanguageModel(NamedTuple):
    """Unigram log probabilities, with one row per language and one column per vocabulary piece."""

    vocabulary: Vocabulary
    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a log-likelihood matrix with one row per language and one column per text."""
        units, offsets = self.vocabulary.units(texts)
        lattice = SegmentedLattice(self.vocabulary, units.dictionary)
        unit_ids = units.indices.to_numpy()
        unit_scores = (
            np.append(lattice.log_likelihoods(row, unit_ids), 0)
            for row in self.log_probabilities
        )
        return np.stack(
            [np.add.reduceat(scores, offsets[:-1]) for scores in unit_scores]
        ) * (np.diff(offsets) > 0)

    def predict(self, texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(self.languages)
        log_scores = (
            self.log_likelihoods(texts)
            if is_scorable.any()
            else np.zeros((1, len(texts)))
        )
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            np.where(is_scorable, log_scores.argmax(axis=0) + 1, 0)
        )
        return to_struct_array(
            lang_pred=labels,
            score=is_scorable / np.exp(log_scores - log_scores.max(axis=0)).sum(axis=0),
        )


def _compute_expected_counts(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Run the E-step: compute expected piece counts per partition, then sum them by language and piece."""

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            languages = batch["language"].to_numpy()
            for language in np.unique(languages):
                units, _ = model.vocabulary.units(
                    batch["text"].filter(languages == language)
                )
                lattice = SegmentedLattice(model.vocabulary, units.dictionary)
                piece_counts = lattice.expected_counts(
                    model.log_probabilities[language],
                    np.bincount(units.indices.to_numpy()),
                )
                piece_ids = np.flatnonzero(piece_counts)
                yield pa.record_batch(
                    {
                        "cell": language * len(piece_counts) + piece_ids,
                        "uses": piece_counts[piece_ids],
                    }
                )

    totals = (
        sample.mapInArrow(count_pieces, "cell long, uses double")
        .groupBy("cell")
        .agg(F.sum("uses").alias("n"))
        .toArrow()
    )
    counts = np.zeros(model.log_probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts


def fit_language_model(
    labelled: DataFrame, vocabulary: Vocabulary, max_docs: int = 1000, steps: int = 3
) -> LanguageModel:
    """Fit a model on (text, lang) rows with ``steps`` iterations of expectation maximization.

    At most ``max_docs`` distinct texts per language are sampled by hash and used in full. Rows with a null language or
    no text are ignored, and duplicate rows count once. Raises ``ValueError`` if there are more than 500 languages.
    """
    sampled, languages = sample_texts(labelled, max_docs, "lang")
    num_partitions = task_count(labelled.sparkSession)
    sample = materialize(
        sampled.repartition(
            num_partitions, "stratum", F.expr(f"draw DIV {_TEXTS_PER_TASK}")
        )
    )

    def build_model(counts: np.ndarray) -> LanguageModel:
        smoothed = counts + _SMOOTHING
        return LanguageModel(
            vocabulary,
            languages,
            np.log(smoothed / smoothed.sum(axis=1, keepdims=True)),
        )

    model = build_model(np.zeros((len(languages), len(vocabulary.pieces))))
    for _ in range(steps if languages else 0):
        indexed = sample.select(
            (F.array_position(F.lit(languages), F.col("stratum")) - 1).alias(
                "language"
            ),
            "text",
        )
        model = build_model(_compute_expected_counts(indexed, model))
    release_tables(sample)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full text as ``lang_pred``, and its posterior probability as ``score``.

    Only ``text`` is read, so ids and duplicate rows do not affect the result. The prior over languages is uniform, and
    ties are broken by language name. Texts that are null or have no letters get ``und`` with a score of 0, as do all
    texts if the model has no languages. Existing columns with these names are replaced and all others are passed
    through. Empty input gives empty output.
    """
    predict = text_udf(
        lambda: model.predict, "lang_pred string, score double", _SLICE_BYTES
    )
    has_letter = F.expr(f"{TEXT} RLIKE {literal(r'\p{L}')}")
    return with_struct_fields(
        docs, predict(F.expr(TEXT), has_letter), "lang_pred", "score"
    )
