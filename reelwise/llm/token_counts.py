"""Incremental token counts that are updated after edits without re-encoding the whole document.

A byte-level BPE tokenizer splits text into pre-tokens and encodes each independently, and no pre-token crosses from
non-whitespace into whitespace. Each document is split at these boundaries into leaves of a few pre-tokens, indexed by a
segment tree of character and token sums. An edit locates its leaves by the character sums, re-encodes only those, and
updates their ancestors. The trees are plain array columns stored alongside the text, so no shuffle is needed.
"""

import base64
import re
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.core import to_columns
from reelwise.llm.batches import to_struct_array, text_udf
from reelwise.llm.corpus import TEXT, with_struct_fields

LEAF_WORDS = 16

# The pre-tokenization pattern used by byte-level vocabularies, and the characters it treats as whitespace.
_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LEAF_PATTERN = re.compile(
    f"(?:[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]++){{1,{LEAF_WORDS}}}|[{_WHITESPACE_CHARS}]+"
)
# A leaf may grow to this multiple of its initial size before the tree is rebuilt.
_LEAF_GROWTH_FACTOR = 4
_SUMS_TYPE = pa.list_(pa.int32())


class _Tree:
    """Segment tree of character and token sums in heap layout: node 1 is the root, and n has children 2n and 2n + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @staticmethod
    def _heap(leaves: list[int]) -> list[int]:
        level = leaves + [0] * (
            (1 << max(len(leaves) - 1, 0).bit_length()) - len(leaves)
        )
        heap = level
        while len(level) > 1:
            level = [left + right for left, right in zip(level[::2], level[1::2])]
            heap = level + heap
        return [0, *heap]

    @classmethod
    def over(cls, chars: list[int], tokens: list[int]) -> "_Tree":
        return cls(cls._heap(chars), cls._heap(tokens))

    def leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the leaf containing ``offset`` (clamped to the text) and that leaf's start offset."""
        node = 1
        start = 0
        offset = min(max(offset, 0), self.chars[1] - 1)
        while (node := 2 * node) < len(self.chars):
            if offset >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node // 2, start

    def replace(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> None:
        """Distribute the new counts across leaves ``first`` through ``last`` and update their ancestors."""
        num_leaves = last - first + 1
        for sums, values in ((self.chars, chars), (self.tokens, tokens)):
            if len(values) > _LEAF_GROWTH_FACTOR * num_leaves:
                leaves = sums[len(sums) // 2 : first] + values + sums[last + 1 :]
                sums[:] = self._heap([leaf for leaf in leaves if leaf])
                continue
            for i in range(num_leaves):
                sums[first + i] = sum(
                    values[
                        i
                        * len(values)
                        // num_leaves : (i + 1)
                        * len(values)
                        // num_leaves
                    ]
                )
            for height in range(1, first.bit_length()):
                for node in range(first >> height, (last >> height) + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]


class _TokenCounter:
    def __init__(self, rank_bytes: bytes):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_bytes.splitlines())
        }
        encoding = tiktoken.Encoding(
            "own", pat_str=_PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._encode = encoding.encode_ordinary

    def _leaves(self, text: str) -> tuple[list[int], list[int]]:
        leaves = _LEAF_PATTERN.findall(text)
        return [len(leaf) for leaf in leaves], [
            len(self._encode(leaf)) for leaf in leaves
        ]

    def build(self, texts: pa.Array) -> pa.Array:
        return to_struct_array(
            **_trees_to_columns(
                [_Tree.over(*self._leaves(text)) for text in texts.to_pylist()]
            )
        )

    def _edit(
        self, text: str, tree: _Tree, edits: list[dict | None]
    ) -> tuple[str, int]:
        encoded_chars = 0
        for edit in edits:
            if edit and edit["start"] is not None:
                start = min(max(edit["start"], 0), len(text))
                end = min(max(edit["end"] or 0, start), len(text))
                # Include one extra character on each side so the region's boundaries remain valid split points.
                (first_leaf, region_start), (last_leaf, last_leaf_start) = tree.leaf_at(
                    start - 1
                ), tree.leaf_at(end)
                region_end = last_leaf_start + tree.chars[last_leaf]
                region = (
                    text[region_start:start]
                    + (edit["replacement"] or "")
                    + text[end:region_end]
                )
                tree.replace(first_leaf, last_leaf, *self._leaves(region))
                text = text[:region_start] + region + text[region_end:]
                encoded_chars = encoded_chars + len(region)
        return text, encoded_chars

    def update(
        self, texts: pa.Array, chars: pa.Array, tokens: pa.Array, edits: pa.Array
    ) -> pa.Array:
        trees = list(map(_Tree, chars.to_pylist(), tokens.to_pylist()))
        edited_texts, encoded_chars = zip(
            *map(
                self._edit,
                texts.to_pylist(),
                trees,
                (row_edits or [] for row_edits in edits.to_pylist()),
            )
        )
        return to_struct_array(
            text=pa.array(edited_texts),
            encoded_chars=pa.array(encoded_chars),
            **_trees_to_columns(trees),
        )


def _trees_to_columns(trees: list[_Tree]) -> dict[str, pa.Array]:
    return {
        "char_sums": pa.array([tree.chars for tree in trees], _SUMS_TYPE),
        "token_sums": pa.array([tree.tokens for tree in trees], _SUMS_TYPE),
        "n_tokens": pa.array([tree.tokens[1] for tree in trees]),
    }


def count_tokens(docs: DataFrame, rank_path: str) -> DataFrame:
    """Add ``n_tokens`` using a ``.tiktoken`` rank file, plus the segment tree as ``char_sums`` and ``token_sums``.

    Null and empty texts have zero tokens, and special tokens are encoded as ordinary text. Each row is counted
    independently and in full, regardless of its id. Existing columns with these names are overwritten and all others
    pass through. Empty input gives empty output.
    """
    rank_bytes = Path(rank_path).read_bytes()
    build_udf = text_udf(
        lambda: _TokenCounter(rank_bytes).build,
        "char_sums array<int>, token_sums array<int>, n_tokens long",
    )
    return with_struct_fields(
        docs, build_udf(F.expr(TEXT)), "n_tokens", "char_sums", "token_sums"
    )


def apply_edits(
    counted_docs: DataFrame, rank_path: str, edits: str = "edits"
) -> DataFrame:
    """Apply a column of edits to the output of ``count_tokens`` or ``apply_edits``, updating the text, count and tree.

    The column is an array of (start, end, replacement), applied in order, each to the result of the previous edit.
    Offsets are in code points and clamped to the text, and ``end`` is exclusive. An end that is null or before the
    start inserts, a null replacement deletes, and a null array, edit or start is a no-op. Null text is treated as
    empty. ``encoded_chars`` is the number of characters that were re-encoded.
    """
    rank_bytes = Path(rank_path).read_bytes()
    result_schema = "text string, encoded_chars long, char_sums array<int>, token_sums array<int>, n_tokens long"
    update_udf = text_udf(lambda: _TokenCounter(rank_bytes).update, result_schema)
    updated = update_udf(*to_columns(TEXT, "char_sums", "token_sums"), F.col(edits))
    return with_struct_fields(
        counted_docs,
        updated,
        "text",
        "n_tokens",
        "char_sums",
        "token_sums",
        "encoded_chars",
    )
