"""Stemming and per-document token grouping on Arrow batches.

A batch of documents has far fewer distinct words than tokens, so only its vocabulary is stemmed, using vectorized
kernels. Grouping tokens within each row then allows a corpus to be indexed without a shuffle.

This is the Porter stemmer ("An algorithm for suffix stripping", 1980) with the usual amendments: ``bli`` becomes
``ble``, ``logi`` becomes ``log``, and words shorter than three characters are left unchanged.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKENS_PER_SLICE = 250_000

# Patterns for the stem conditions. During stemming, a y that acts as a consonant is written as Y.
_VOWEL, _CONSONANT = "[aeiouy]", "[^aeiouy]"
_MEASURE_GT_0 = _VOWEL + _CONSONANT
_MEASURE_GT_1 = f"{_MEASURE_GT_0}.*{_MEASURE_GT_0}"
_SHORT_STEM = f"^{_CONSONANT}+{_VOWEL}[^aeiouywxY]"

# Suffix replacements for steps 1a, 2, 3 and 4 of the algorithm.
_STEP_1A_SUFFIXES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_STEP_2_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "logi": "log",
}
_STEP_3_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_STEP_4_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)


def _matches(words: pa.Array, pattern: str) -> pa.Array:
    return pc.match_substring_regex(words, pattern)


def _rewrite_where(words: pa.Array, mask: pa.Array, rewrite) -> pa.Array:
    return pc.replace_with_mask(words, mask, rewrite(words.filter(mask)))


def _replace_suffix(
    words: pa.Array, suffixes: dict[str, str], stem_pattern: str, unless: str = "^$"
) -> pa.Array:
    """Replace each word's longest listed suffix if its stem matches ``stem_pattern``. Skip words matching ``unless``."""
    suffix_array = pa.array(list(suffixes))
    replacements = pa.array(list(suffixes.values()))
    suffix_pattern = f"(?P<suffix>{'|'.join(suffixes)})$"

    def rewrite(candidates: pa.Array) -> pa.Array:
        stems, matched_suffixes = pc.extract_regex(
            candidates, f"^(?P<stem>.*?){suffix_pattern}"
        ).flatten()
        replaced = pc.binary_join_element_wise(
            stems, replacements.take(pc.index_in(matched_suffixes, suffix_array)), ""
        )
        return pc.if_else(
            pc.and_not(_matches(stems, stem_pattern), _matches(candidates, unless)),
            replaced,
            candidates,
        )

    return _rewrite_where(words, _matches(words, suffix_pattern), rewrite)


def _strip_verb_ending(words: pa.Array) -> pa.Array:
    stems = pc.replace_substring_regex(words, "(ed|ing)$", "")
    stems = pc.replace_substring_regex(stems, f"(at|bl|iz|{_SHORT_STEM})$", r"\1e")
    is_doubled = pc.equal(
        pc.utf8_slice_codeunits(stems, -2, -1),
        pc.ascii_lower(pc.utf8_slice_codeunits(stems, -1)),
    )
    return pc.if_else(
        pc.and_(is_doubled, _matches(stems, "[^aeiouylsz]$")),
        pc.utf8_slice_codeunits(stems, 0, -1),
        stems,
    )


def stem(words: pa.Array) -> pa.Array:
    """Apply the Porter stemmer to an array of lowercase words."""
    stems = pc.replace_substring_regex(words, f"(^|{_VOWEL})y", r"\1Y")
    stems = _replace_suffix(stems, _STEP_1A_SUFFIXES, "")
    has_verb_ending = pc.and_not(
        _matches(stems, f"{_VOWEL}.*(ed|ing)$"), pc.ends_with(stems, "eed")
    )
    stems = _rewrite_where(
        _replace_suffix(stems, {"eed": "ee"}, _MEASURE_GT_0),
        has_verb_ending,
        _strip_verb_ending,
    )
    stems = _replace_suffix(stems, {"y": "i", "Y": "i"}, _VOWEL)
    stems = _replace_suffix(stems, _STEP_2_SUFFIXES, _MEASURE_GT_0)
    stems = _replace_suffix(stems, _STEP_3_SUFFIXES, _MEASURE_GT_0)
    stems = _replace_suffix(stems, _STEP_4_SUFFIXES, _MEASURE_GT_1, unless="[^st]ion$")
    stems = _replace_suffix(stems, {"e": ""}, _MEASURE_GT_0, unless=f"{_SHORT_STEM}e$")
    stems = _replace_suffix(stems, {"l": ""}, _MEASURE_GT_1, unless="[^l]l$")
    return pc.if_else(
        pc.less(pc.utf8_length(words), 3), words, pc.replace_substring(stems, "Y", "y")
    )


def _group_tokens(tokens: pa.Array, should_stem: pa.Array) -> pa.Array:
    sizes = tokens.value_lengths().fill_null(0).to_numpy()
    flat_tokens = tokens.flatten()
    valid_idx = np.flatnonzero(flat_tokens.is_valid().to_numpy(zero_copy_only=False))
    rows = np.repeat(np.arange(len(tokens)), sizes)[valid_idx]
    positions = valid_idx - (np.cumsum(sizes) - sizes)[rows]

    words = flat_tokens.drop_null().dictionary_encode()
    terms = words.dictionary
    codes = words.indices.to_numpy()
    stem_mask = should_stem.to_numpy(zero_copy_only=False)[rows]
    if stem_mask.any():
        merged = pa.concat_arrays([terms, stem(terms)]).dictionary_encode()
        terms, codes = (
            merged.dictionary,
            merged.indices.to_numpy()[codes + stem_mask * len(terms)],
        )

    # A stable sort groups equal terms within each row and keeps their positions in ascending order.
    row_term_keys = rows * len(terms) + codes
    order = np.argsort(row_term_keys, kind="stable")
    starts = np.flatnonzero(np.diff(row_term_keys[order], prepend=-1))
    entry_rows = rows[order[starts]]
    entries = pa.StructArray.from_arrays(
        [
            terms.take(codes[order[starts]]),
            pa.ListArray.from_arrays(
                np.append(starts, len(order)), positions[order].astype(np.int32)
            ),
            pa.array(np.bincount(rows)[entry_rows]),
        ],
        ["term", "positions", "field_length"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(entry_rows, np.arange(len(tokens) + 1)), entries
    )


def _group_in_slices(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Group tokens in slices to limit memory use, since grouping needs many times the memory of its input."""
    for tokens, should_stem in batches:
        slice_ids = (
            tokens.value_lengths().fill_null(0).to_numpy().cumsum() // _TOKENS_PER_SLICE
        )
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(tokens)]
        ):
            yield _group_tokens(tokens[start:stop], should_stem[start:stop])


def term_vector(tokens: Column | str, should_stem: Column | str) -> Column:
    """Return one (term, positions, field_length) struct per distinct term in a token array.

    Null tokens occupy a position but produce no term. Tokens are stemmed in rows where ``should_stem`` is true.
    """
    result_type = (
        "array<struct<term: string, positions: array<int>, field_length: bigint>>"
    )
    return F.arrow_udf(_group_in_slices, result_type)(tokens, should_stem)


def _stem_words(words: pa.Array) -> pa.Array:
    encoded = words.dictionary_encode()
    return stem(encoded.dictionary).take(encoded.indices)


def stem_word(word: Column | str) -> Column:
    """Return the stem of a lowercase word."""
    return F.arrow_udf(_stem_words, "string")(word)
