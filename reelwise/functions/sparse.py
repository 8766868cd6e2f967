"""Vectorized helpers for computing a single task's part of a sparse matrix product."""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PRODUCTS_PER_BATCH = 100_000
_SIZE_FIELD_BYTES = 4


def group_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(np.append(len(keys) > 0, keys[1:] != keys[:-1]))


def flatten_lists(lists: pa.ChunkedArray) -> pa.Array:
    """Flatten a list column into a single array of its elements."""
    return lists.combine_chunks().flatten()


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Merge batches until each has at least ``min_rows`` rows. The last may be smaller, but none is empty."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= min_rows:
            batch = pa.concat_batches(buffer)
            buffer = []
            num_rows = 0
            yield batch
    if num_rows:
        yield pa.concat_batches(buffer)


def factorize_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and each input id's index into them."""
    encoded = ids.dictionary_encode()
    unique_ids, inverse = np.unique(
        encoded.dictionary.to_numpy(zero_copy_only=False), return_inverse=True
    )
    return unique_ids, inverse[encoded.indices.to_numpy()]


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[starts[i], starts[i] + sizes[i])`` for all i."""
    shifts = (starts + sizes - sizes.cumsum()).repeat(sizes)
    return shifts + np.arange(len(shifts))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative keys, using a faster plain sort when key and index fit in one int64."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & (1 << index_bits) - 1


def packed(numbers: np.ndarray) -> bytes:
    """Compress an array losslessly. It is byte-shuffled first, as bytes of equal significance tend to be similar."""
    byte_planes = (
        numbers.ravel().view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    )
    return len(byte_planes).to_bytes(_SIZE_FIELD_BYTES) + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def unpack_array(data: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decompress the output of ``packed`` into a one-dimensional array."""
    byte_planes = pa.decompress(
        data[_SIZE_FIELD_BYTES:],
        int.from_bytes(data[:_SIZE_FIELD_BYTES]),
        "zstd",
        asbytes=True,
    )
    return (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(np.dtype(dtype).itemsize, -1)
        .T.flatten()
        .view(dtype)
    )


def pack_lists(cells: pa.Array, described: pa.Array) -> pa.Array:
    """Encode each row's (member, value) ``cells`` and (member, attributes...) ``described`` as one binary value.

    ``described`` covers a subset of the members. Low-cardinality values, such as a user's ratings, are
    dictionary-encoded.
    """

    def to_sorted_arrays(lists: pa.Array) -> list[np.ndarray]:
        members, *value_columns = (
            field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
        )
        stacked = np.stack(
            [
                members,
                *(col.astype(np.float64).view(np.int64) for col in value_columns),
            ],
            dtype=np.int64,
        )
        sizes = lists.value_lengths().to_numpy()
        sorted_entries = stacked[
            :, np.lexsort((members, np.repeat(np.arange(len(sizes)), sizes)))
        ]
        return [
            sorted_entries[:, start:stop]
            for start, stop in pairwise([0, *sizes.cumsum().tolist()])
        ]

    rows = []
    for (members, values), attrs in zip(
        to_sorted_arrays(cells), to_sorted_arrays(described)
    ):
        attrs[0] = members.searchsorted(attrs[0])
        deltas = members[1:] - members[:-1]
        distinct = set(values.tolist())
        dictionary = np.array(
            sorted(distinct) if 2 * len(distinct) <= len(values) else [], np.int64
        )
        values = dictionary.searchsorted(values) if len(dictionary) else values
        parts = [
            [len(members), len(dictionary)],
            members[:1],
            deltas,
            values,
            dictionary,
            attrs.T.ravel(),
        ]
        rows.append(packed(np.concatenate(parts)))
    return pa.array(rows, pa.binary())


def unpack_lists(lists: pa.ChunkedArray, num_attrs: int) -> tuple[np.ndarray, ...]:
    """Decode to list sizes, flattened members and values, indices of members with attributes, and a row per attribute.

    Null values and attributes are returned as NaN.
    """
    numbers = [unpack_array(data) for data in lists.to_pylist()]
    lengths, numbers = np.array(
        [len(row) for row in numbers], np.int64
    ), np.concatenate([np.zeros(0, int), *numbers])
    starts = lengths.cumsum() - lengths
    sizes = numbers[starts]
    dict_sizes = numbers[starts + 1]
    member_starts = starts + 2
    list_offsets = sizes.cumsum() - sizes
    attr_lengths = lengths - 2 - 2 * sizes - dict_sizes
    members = numbers[spans(member_starts, sizes)].cumsum()
    members -= np.repeat(members[list_offsets] - numbers[member_starts], sizes)
    values = numbers[spans(member_starts + sizes, sizes)]
    is_encoded = dict_sizes > 0
    encoded_idx = spans(list_offsets[is_encoded], sizes[is_encoded])
    values[encoded_idx] = numbers[
        values[encoded_idx]
        + np.repeat((member_starts + 2 * sizes)[is_encoded], sizes[is_encoded])
    ]
    attrs = (
        numbers[spans(starts + lengths - attr_lengths, attr_lengths)]
        .reshape(-1, 1 + num_attrs)
        .T
    )
    member_idx = attrs[0] + np.repeat(list_offsets, attr_lengths // (1 + num_attrs))
    return (
        sizes,
        members,
        values.view(np.float64),
        member_idx,
        attrs[1:].view(np.float64),
    )


def iter_pair_batches(
    left_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, right_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pair ``left_ids[i]`` with ``sizes[i]`` right ids from offset ``starts[i]``, in batches that never split a left id.

    Both id arrays must be encoded with ``factorize_ids``. Yields the left and right indices of each match, sorted by
    (left id, right id), and the start offset of each distinct id pair's matches.
    """
    left_order = stable_argsort(left_ids)
    right_bits = int(right_ids.max(initial=0)).bit_length()
    offsets = np.append(0, np.cumsum(sizes[left_order], dtype=np.int64))
    left_starts = group_starts(left_ids[left_order])
    for low, high in pairwise(
        [
            *left_starts[group_starts(offsets[left_starts] // _PRODUCTS_PER_BATCH)],
            len(left_ids),
        ]
    ):
        batch_idx = left_order[low:high]
        left_idx = np.repeat(batch_idx, sizes[batch_idx])
        right_idx = np.repeat(
            starts[batch_idx] - offsets[low:high], sizes[batch_idx]
        ) + np.arange(offsets[low], offsets[high])
        keys = (
            np.repeat(
                (left_ids[batch_idx] - left_ids[batch_idx[0]]) << right_bits,
                sizes[batch_idx],
            )
            | right_ids[right_idx]
        )
        order = stable_argsort(keys)
        yield left_idx[order], right_idx[order], group_starts(keys[order])


def positions_in_group(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each key within its run of equal keys."""
    starts = group_starts(keys)
    return np.arange(len(keys)) - starts.repeat(np.diff(starts, append=len(keys)))


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch as a compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()
