"""Vectorized NumPy and Arrow helpers that run on executors: size-bounded batching, tokenization and hashing."""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
ASCII_WHITESPACE = b" \t\n\v\f\r"

_ROW_OVERHEAD_BYTES = 64
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 32
# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` over a string or binary array, which must not contain nulls."""
    return chunk_by_size(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, max_bytes
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``max_bytes`` of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch[column], max_bytes)
    )


def text_udf(
    kernel_factory: Callable[[], Callable],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that processes a text column, and any additional columns, in size-bounded slices.

    ``kernel_factory`` runs once per task and returns the kernel, which maps Arrow arrays to one array of equal length.
    """

    def apply_kernel(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_text_slices(columns[0], max_bytes):
                yield kernel(*(column[row_slice] for column in columns))

    return F.arrow_udf(apply_kernel, return_type)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def encode_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose element i holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def decode_binary_array(binary: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary array into values and offsets. The inverse of ``encode_binary_array``."""
    values = np.frombuffer(b"".join(binary.to_pylist()), dtype)
    return values, sizes_to_offsets(
        pc.binary_length(binary).to_numpy() // values.itemsize
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to offsets: the start of each group, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Convert group offsets to the group id of each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the groups of consecutive items that are equal on all keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_FIRST)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_SECOND)
    return values ^ (values >> 31)


def group_by_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable argsort of 64-bit hashes, and the offsets of the groups of equal hashes in that order.

    Sorting the high bits with the index packed into the low bits is much faster than an argsort, and leaves the hashes
    almost fully sorted.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    return order, group_offsets(sorted_hashes)


def hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial rolling hash of each ``hashes[start:end]``, at a cost independent of span length."""
    bases = _GOLDEN, pow(_GOLDEN, -1, 2**64)
    powers, inverse_powers = (
        np.full(len(hashes) + 1, base, np.uint64).cumprod() for base in bases
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[:-1], out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, reading eight bytes at a time."""
    blocks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = ends - starts
    seeds = lengths.astype(np.uint64) * np.uint64(_GOLDEN)
    hashes = mix64(
        seeds ^ (blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            )
        )
        pending = pending[remaining > 8]
    hashes[pending] = np.array(
        [xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]]) for i in pending],
        np.uint64,
    )
    return hashes


def build_normalization_table(separators: bytes = b"") -> bytes:
    """Build a translation table that lowercases A-Z and maps the separators to spaces."""
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(separators + upper, b" " * len(separators) + lower)


class TextBuffer:
    """Texts concatenated into one UTF-8 byte array, each followed by ``ending``. Text i starts at ``offsets[i]``."""

    def __init__(
        self, texts: pa.Array, ending: str = "", translation_table: bytes | None = None
    ):
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()), "", ending
        )
        self.offsets = sizes_to_offsets(pc.binary_length(terminated_texts).to_numpy())
        self.data = np.frombuffer(
            terminated_texts.buffers()[2].to_pybytes().translate(translation_table),
            np.uint8,
            self.offsets[-1],
        )

    def code_points(self, rows: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the buffer to code point offsets within the texts given by ``rows``."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.offsets[rows]
        return (
            byte_offsets
            - text_starts
            - (
                np.searchsorted(continuations, byte_offsets)
                - np.searchsorted(continuations, text_starts)
            )
        )


class TokenizedTexts(TextBuffer):
    """Texts split into words on ASCII separators, with A-Z lowercased. Text i has words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array, separators: bytes = ASCII_WHITESPACE):
        super().__init__(texts, " ", build_normalization_table(separators))
        self._inside = self.data != ord(" ")
        word_boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_byte_ranges(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        return encode_binary_array(
            self.data[self._inside], sizes_to_offsets(self.ends - self.starts)
        ).view(pa.string())
