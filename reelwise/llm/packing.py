"""Pack tokenized documents into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so the packing is planned on the length histogram, which has at most
``capacity`` entries regardless of corpus size. Spark then ranks the pieces within each length and joins them to their
planned slots. The result is equivalent to a single best-two-fit run over the whole corpus.
"""

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from reelwise.llm.batches import (
    encode_binary_array,
    sizes_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    split_batches,
)
from reelwise.llm.corpus import TEXT, row_struct
from reelwise.operators.ranking import number_rows
from reelwise.sources.scratch import materialize, release_tables

SEQUENCE_LENGTH = 2048

_SLICE_BYTES = 4 << 20
_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 200
# Latin-1 letters with an optional trailing period or comma. Normalization only lowercases these words.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
_PROBE_TEXT = " Ünbelievably, it's\t\v\f\r\nSTRAßE. 42  e\u0301 "
_SLOT_SCHEMA = "length long, first_rank long, last_rank long, copies long, first_sequence long, first_offset long"


class _CachingEncoder:
    """Encodes texts, caching token ids per word if the tokenizer lowercases, drops whitespace and marks word ends."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._bare = Tokenizer(self._tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.CharDelimiterSplit(" "), byte_level]
        )
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        tokens = map(
            self._tokenizer.id_to_token,
            range(self._tokenizer.get_vocab_size() if suffix else 0),
        )
        self._ends_word = np.array([token.endswith(suffix) for token in tokens])
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self._by_word = suffix and np.array_equal(
            self._encode_words(probe)[0], self._encode_each(probe).flatten()
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _encode_each(
        self, texts: pa.Array, tokenizer: Tokenizer | None = None
    ) -> pa.ListArray:
        encode = (tokenizer or self._tokenizer).encode_batch_fast
        return pa.array(
            (
                encode([text], add_special_tokens=False)[0].ids
                for text in texts.to_pylist()
            ),
            self._ids.type,
        )

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words in batches, bypassing the normalizer, and split the ids at end-of-word tokens."""
        groups = pa.ListArray.from_arrays(
            [*range(0, len(words), _WORDS_PER_CALL), len(words)], words
        )
        lines = pc.replace_substring_regex(
            pc.utf8_lower(pc.binary_join(groups, " ")), "[.,]", r" \0"
        )
        ids = self._encode_each(lines, self._bare).flatten()
        pretoken_counts = 1 + pc.match_substring_regex(words, "[.,]$").to_numpy(
            zero_copy_only=False
        )
        pretoken_offsets = np.append(
            0, np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        )
        return pa.ListArray.from_arrays(
            pretoken_offsets[sizes_to_offsets(pretoken_counts)], ids
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > _MAX_CACHED_WORDS:
            self._forget()
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        cache_indices = (
            pc.index_in(words.dictionary, self._words).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            words.dictionary.take(misses), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        for indices, encode in (
            (misses[is_plain], self._encode_plain),
            (misses[~is_plain], self._encode_each),
        ):
            cache_indices[indices], new_words = len(self._words) + np.arange(
                len(indices)
            ), words.dictionary.take(indices)
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, encode(new_words)])
        encoded = self._ids.take(cache_indices[words.indices.to_numpy()])
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts, and the offsets at which each text's ids start."""
        if self._by_word:
            return self._encode_words(texts)
        encoded = self._encode_each(texts)
        return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each row's text, append ``end_id``, and split the result only if it is longer than ``capacity``.

    Returns (doc_id, piece, start, length, ids), with the ids encoded as little-endian uint32. A null or empty text
    yields one piece containing only ``end_id``. Duplicate rows and null ids are preserved; other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            encoder = encoder or _CachingEncoder(tokenizer_json)
            ids, offsets = encoder(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            rows = offsets_to_group_ids(sizes_to_offsets(piece_counts))
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(doc_lengths[rows] - piece_indices * capacity, capacity)
            ids_with_eos = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            columns = [
                batch["doc_id"].take(rows),
                piece_indices.astype(np.int32),
                piece_indices * capacity,
                lengths,
            ]
            yield pa.record_batch(
                [
                    *columns,
                    encode_binary_array(ids_with_eos, sizes_to_offsets(lengths)),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text")
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _find_best_pair(length_counts: np.ndarray, max_sum: int) -> list[int]:
    """Return the two available lengths with the largest sum up to ``max_sum``, or an empty list if no pair fits."""
    lengths = np.flatnonzero(length_counts[:max_sum])
    lengths = np.repeat(lengths, np.minimum(length_counts[lengths], 2))
    partners = (
        np.minimum(
            np.searchsorted(lengths, max_sum - lengths, "right"),
            np.arange(len(lengths)),
        )
        - 1
    )
    sums = np.where(partners >= 0, lengths + lengths[partners], 0)
    if not sums.any():
        return []
    best = sums.argmax()
    return [int(lengths[best]), int(lengths[partners[best]])]


def _fill_bin(length_counts: np.ndarray, capacity: int) -> list[int]:
    """Fill one bin and return its lengths, decrementing ``length_counts`` in place.

    Greedily takes the largest lengths that fit, then swaps the smallest for a pair while that leaves less free space.
    """
    selected: list[int] = []
    free_space = capacity
    while len(candidates := np.flatnonzero(length_counts[: free_space + 1])):
        length = int(candidates[-1])
        copies = min(int(length_counts[length]), free_space // length)
        selected += [length] * copies
        length_counts[length] -= copies
        free_space -= length * copies
    while (
        free_space
        and sum(pair := _find_best_pair(length_counts, free_space + selected[-1]))
        > selected[-1]
    ):
        length_counts[selected[-1]] += 1
        np.subtract.at(length_counts, pair, 1)
        selected = sorted(selected[:-1] + pair, reverse=True)
        free_space = capacity - sum(selected)
    return selected


def best_two_fit(
    histogram: dict[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Bin-pack a {length: count} histogram. Yields each pattern (the lengths in a bin) and how many bins use it."""
    length_counts = np.zeros(capacity + 1, np.int64)
    length_counts[list(histogram)] = list(histogram.values())
    while length_counts.any():
        pattern = Counter(_fill_bin(length_counts, capacity))
        extra_bins = min(
            int(length_counts[length]) // copies for length, copies in pattern.items()
        )
        length_counts[list(pattern)] -= extra_bins * np.array(list(pattern.values()))
        yield pattern, extra_bins + 1


def _plan_slots(histogram: dict[int, int], capacity: int) -> Iterator[tuple]:
    """Yield a ``_SLOT_SCHEMA`` row per pattern and length: the rank range of its pieces and the first one's position."""
    assigned_counts, first_sequence = Counter(), 0
    for pattern, num_bins in best_two_fit(histogram, capacity):
        offset = 0
        for length, copies in pattern.items():
            yield length, assigned_counts[length] + 1, assigned_counts[
                length
            ] + num_bins * copies, copies, first_sequence, offset
            assigned_counts[length] += num_bins * copies
            offset += length * copies
        first_sequence += num_bins


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Existing columns with these two names are replaced, and all others are passed through. Every row is placed exactly
    once, including duplicates. Rows of equal length are ordered by a hash of their values, so the result does not
    depend on partitioning. An empty input gives an empty result. Raises ``ValueError`` on a null or out-of-range length.
    """
    pieces_df = materialize(
        pieces_df.drop("sequence_id", "offset").select(
            row_struct(), F.col("length").cast("long")
        )
    )
    histogram = dict(
        pieces_df.groupBy(F.expr(f"if(length BETWEEN 1 AND {capacity}, length, 0)"))
        .count()
        .collect()
    )
    if 0 in histogram:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    ranked_df = number_rows(
        pieces_df.selectExpr("*", "xxhash64(row) AS tie"), ["tie"], "rank", ["length"]
    )
    release_tables(pieces_df)
    # Every pattern nearly exhausts one length, so the number of slots scales with the capacity, not the corpus size.
    slots_df = pieces_df.sparkSession.createDataFrame(
        list(_plan_slots(histogram, capacity)), _SLOT_SCHEMA
    )
    return (
        ranked_df.join(F.broadcast(slots_df), "length")
        .filter("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_parts = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_parts)
    ids_expr = "aggregate(parts, binary(''), (so_far, part) -> concat(so_far, part.ids)) AS ids"
    return sequences_df.selectExpr(
        "sequence_id", ids_expr, "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )
