"""Detect and mask credentials using three regexes, plus a conditional random field (CRF) for secrets they miss.

The CRF assigns each token a BIO tag (beginning of, inside or outside a secret). Its features are the shapes of the
token and its neighbours, nearby cue words, and the file type inferred from the text.
"""

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm.batches import (
    ASCII_WHITESPACE,
    TextBuffer,
    hash_byte_ranges,
    concat_ranges,
    text_udf,
)
from reelwise.llm.corpus import TEXT
from reelwise.llm.crf import BEGIN, INSIDE, OUTSIDE, LinearChainCrf

# Maps each secret kind to (regex whose last group captures the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
TAGGED_KIND = "tagged"

_WHOLE_MATCH, _SECRET = 0, 1
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_FOREIGN = 8
_MARK = 16
_SHAPES = 640
_GAPS = 3
_FILE_KINDS = 8
_CUES = 256
# Cardinality of each token attribute. A feature template is an (attribute, relative token offset) pair.
_ATTRIBUTE_SIZES = {
    "classes": _MARK + 1,
    "spaced": _SHAPES * _GAPS,
    "filed": _SHAPES * _FILE_KINDS,
    "cue": _CUES + 1,
}
_FEATURE_TEMPLATES = (
    ("classes", 0),
    ("filed", 0),
    *(("spaced", offset) for offset in range(-2, 3)),
    *(("cue", offset) for offset in range(-4, 2)),
)
# Four padding tokens after each text prevent features from leaking between adjacent texts.
_PADDING = 4
_LENGTH_BINS = np.searchsorted([2, 3, 5, 8, 12, 20, 32], np.arange(33), "right")
_TRANSITION_COUNT_BINS = np.array([0, 1, 2, 2, 2, 2, 3])
# Tokens longer than _LONGEST_CUE are hashed by prefix only, since keys are recognisable by their prefix.
_LONGEST_CUE, _PREFIX_BYTES = 15, 3
_MIN_CUE_COUNT = 20
_SLICE_BYTES = 1 << 18
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def _classify_byte(byte: bytes) -> int:
    classes = {
        _LOWER: byte.islower(),
        _UPPER: byte.isupper(),
        _DIGIT: byte.isdigit(),
        _FOREIGN: not byte.isascii(),
    }
    return (
        0
        if byte in ASCII_WHITESPACE
        else next((code for code, is_match in classes.items() if is_match), _MARK)
    )


_BYTE_CLASSES = bytes(_classify_byte(bytes([byte])) for byte in range(256))


class _TokenBatch(TextBuffer):
    """A batch of texts tokenized into alphanumeric runs and single punctuation characters.

    The tokens of text i, including its padding, are ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array):
        super().__init__(texts, "\n" + "\0" * _PADDING + "\n")
        classes = np.frombuffer(self.data.tobytes().translate(_BYTE_CLASSES), np.uint8)
        in_token = classes > 0
        is_alnum = classes % _MARK > 0
        continues_token = is_alnum & np.roll(is_alnum, 1)
        self.starts = np.flatnonzero(in_token & ~continues_token)
        self.ends = np.flatnonzero(in_token & ~np.roll(continues_token, -1)) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.is_padding = np.zeros(len(self.starts), bool)
        self.is_padding[
            concat_ranges(self.bounds[1:] - _PADDING, np.full(len(texts), _PADDING))
        ] = True
        self._classes = np.bitwise_or.reduceat(classes, self.starts).astype(np.intp)
        class_transitions = np.flatnonzero(
            continues_token & (classes != np.roll(classes, 1))
        )
        self._switches = np.bincount(
            np.searchsorted(self.ends, class_transitions, "right"),
            minlength=len(self.starts),
        )

    def words(self) -> np.ndarray:
        """Return a case-insensitive hash of each token."""
        ends = np.where(
            self.ends - self.starts > _LONGEST_CUE,
            self.starts + _PREFIX_BYTES,
            self.ends,
        )
        return hash_byte_ranges(self.data | 0x20, self.starts, ends)

    def _file_kinds(self, first_bytes: np.ndarray) -> np.ndarray:
        """Return a 3-bit mask per token: whether its text is dense in assignments, punctuation or random-looking tokens."""
        token_counts = np.diff(self.bounds)
        is_assignment = (first_bytes == ord("=")) | (first_bytes == ord(":"))
        indicators = (
            (is_assignment, 0.04),
            (self._classes == _MARK, 0.35),
            (self._switches > 5, 0.1),
        )
        bits = (
            np.add.reduceat(flags, self.bounds[:-1], dtype=np.intp)
            > threshold * token_counts
            for flags, threshold in indicators
        )
        return np.repeat(
            sum(bit << position for position, bit in enumerate(bits)), token_counts
        )

    def features(self, cues: pd.Index) -> list[np.ndarray]:
        """Return one array of feature indices per feature template."""
        first_bytes = self.data[self.starts]
        preceding_bytes = self.data[self.starts - 1]
        length_bins = _LENGTH_BINS.take(self.ends - self.starts, mode="clip")
        alnum_shapes = length_bins * 4 + _TRANSITION_COUNT_BINS.take(
            self._switches, mode="clip"
        )
        shapes = self._classes * 32 + np.where(
            self._classes == _MARK, first_bytes, alnum_shapes
        )
        gaps = (self.starts != np.roll(self.ends, 1)).astype(np.uint8) + (
            preceding_bytes == ord("\n")
        )
        attributes = {
            "classes": self._classes,
            "spaced": shapes * _GAPS + gaps,
            "filed": shapes * _FILE_KINDS + self._file_kinds(first_bytes),
            "cue": cues.get_indexer(self.words()) + 1,
        }
        base_indices = np.cumsum(
            [0, *(_ATTRIBUTE_SIZES[name] for name, _ in _FEATURE_TEMPLATES)]
        )
        return [
            np.roll(attributes[name], -offset) + base
            for (name, offset), base in zip(_FEATURE_TEMPLATES, base_indices)
        ]


class SecretTagger(NamedTuple):
    cues: pd.Index
    field: LinearChainCrf

    def spans(self, texts: pa.Array) -> list[tuple[int, int, int]]:
        """Return the (row, start, end) of each secret in the most likely tag sequences, with offsets in code points."""
        tokens = _TokenBatch(texts)
        tags = self.field.decode(tokens.features(self.cues), tokens.is_padding)
        secret_tokens = np.flatnonzero(tags != OUTSIDE)
        first_tokens = secret_tokens[
            (tags[secret_tokens] == BEGIN) | (tags[secret_tokens - 1] == OUTSIDE)
        ]
        last_tokens = secret_tokens[tags[secret_tokens + 1] != INSIDE]
        rows = np.searchsorted(tokens.bounds, first_tokens, "right") - 1
        starts, ends = tokens.code_points(
            rows, np.stack([tokens.starts[first_tokens], tokens.ends[last_tokens]])
        )
        return list(zip(rows.tolist(), starts.tolist(), ends.tolist()))


def _find_pattern_spans(
    texts: pa.Array, group: int = _SECRET
) -> list[list[tuple[str, int, int]]]:
    """Return the (kind, start, end) of ``group`` for each regex match, per text.

    A fast vectorized prefilter selects the few candidate texts that need to be scanned in Python.
    """
    spans: list[list] = [[] for _ in range(len(texts))]
    is_candidate = pc.match_substring_regex(
        texts, "|".join(pattern for pattern, _ in SECRET_PATTERNS.values())
    )
    for row in np.flatnonzero(is_candidate):
        text = texts[row].as_py()
        for kind, (pattern, min_length) in SECRET_PATTERNS.items():
            matches = re.finditer(pattern, text, re.ASCII)
            spans[row] += [
                (kind, *match.span(group))
                for match in matches
                if len(match[1]) >= min_length
            ]
    return spans


def fit_tagger(
    labelled_df: DataFrame, max_examples: int = 3000, epochs: int = 5
) -> SecretTagger:
    """Train a tagger on at most ``max_examples`` short (text, spans) rows, sampled by text hash.

    ``spans`` lists each secret's (start, end) in code points; null is treated as empty. Regex matches outside these
    spans are also labelled as secrets. Cue words are the tokens that most often precede or begin a secret. A tagger
    trained on empty input predicts no spans.
    """
    sample = (
        labelled_df.selectExpr(f"{TEXT} AS text", "spans")
        .orderBy(F.xxhash64("text"))
        .limit(max_examples)
        .toArrow()
    )
    crf = LinearChainCrf(sum(_ATTRIBUTE_SIZES[name] for name, _ in _FEATURE_TEMPLATES))
    if not len(sample):
        return SecretTagger(pd.Index([], np.uint64), crf)
    texts = sample["text"].combine_chunks()
    tokens = _TokenBatch(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(tokens.bounds))
    starts, ends = tokens.code_points(rows, np.stack([tokens.starts, tokens.ends]))
    tags = np.full(len(rows), OUTSIDE)
    for row, (labelled_spans, regex_spans) in enumerate(
        zip(sample["spans"].to_pylist(), _find_pattern_spans(texts))
    ):
        row_tokens = np.arange(tokens.bounds[row], tokens.bounds[row + 1] - _PADDING)
        for start, end in [
            (span["start"], span["end"]) for span in labelled_spans or []
        ] + [span[1:] for span in regex_spans]:
            span_tokens = row_tokens[
                (ends[row_tokens] > start) & (starts[row_tokens] < end)
            ]
            if (tags[span_tokens] == OUTSIDE).all():
                tags[span_tokens], tags[span_tokens[:1]] = INSIDE, BEGIN
    context_tokens = np.flatnonzero(tags == BEGIN)[:, None] - np.arange(_PADDING + 1)
    word_hashes, counts = np.unique(tokens.words()[context_tokens], return_counts=True)
    top_indices = np.argsort(-counts, kind="stable")[:_CUES]
    cues = pd.Index(word_hashes[top_indices[counts[top_indices] >= _MIN_CUE_COUNT]])
    crf.fit(
        np.stack(tokens.features(cues)), tokens.is_padding, tags, tokens.bounds, epochs
    )
    return SecretTagger(cues, crf)


def _find_all_spans(
    texts: pa.Array, tagger: SecretTagger, group: int
) -> list[list[tuple[str, int, int]]]:
    spans_by_row = _find_pattern_spans(texts, group)
    for row, start, end in tagger.spans(texts):
        spans_by_row[row].append((TAGGED_KIND, start, end))
    for spans in filter(None, spans_by_row):
        sorted_spans = sorted(spans, key=lambda span: span[1])
        max_end = 0
        spans.clear()
        for kind, start, end in sorted_spans:
            if kind != TAGGED_KIND or end > max_end:
                spans.append((kind, start, end))
            max_end = max(max_end, end)
    return spans_by_row


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """Add a ``secrets`` column of (kind, start, end) spans over the full text, in code points with an exclusive end.

    Each regex's leftmost matches are reported in full (including the key name for assignments), even if different
    kinds overlap. Tagger spans are included unless a regex match covers them. Spans are sorted by start, then by
    ``SECRET_PATTERNS`` order. Null or empty text yields no spans. Only ``text`` is read, so IDs and duplicate rows do
    not affect the result. Other columns are passed through, and empty input produces empty output.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_find_all_spans(texts, tagger, _WHOLE_MATCH), _SPANS_TYPE)

    scan_udf = text_udf(
        lambda: scan_batch,
        "array<struct<kind: string, start: long, end: long>>",
        _SLICE_BYTES,
    )
    return docs.withColumn("secrets", scan_udf(F.expr(TEXT)))


def mask_secrets(
    docs: DataFrame, tagger: SecretTagger, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, merging overlapping spans. Other content and nulls are preserved."""

    def mask_text(text: pa.Scalar, spans: list[tuple[str, int, int]]) -> str | None:
        if not spans:
            return None
        original, parts, cursor = text.as_py(), [], 0
        for _, start, end in spans:
            if start >= cursor:
                parts += [original[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join(parts) + original[cursor:]

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(mask_text, texts, _find_all_spans(texts, tagger, _SECRET)), pa.string()
        )

    masked_col = text_udf(lambda: mask_batch, "string", _SLICE_BYTES)(F.expr(TEXT))
    return docs.withColumn("text", F.coalesce(masked_col, "text"))
