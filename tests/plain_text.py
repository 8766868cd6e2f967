"""Unoptimized pure-Python reference implementations of the text processing rules, used to verify the Spark versions."""

import itertools
import json
import unicodedata

STOP_WORDS = set(
    "a an and are as at be but by for if in into is it no not of on or such that the their then there "
    "these they this to was will with".split()
)

# The suffix tables of steps 2, 3 and 4 in Porter's "An algorithm for suffix stripping" (1980).
STEP_2_RULES = dict(
    pair.split(":")
    for pair in "ational:ate tional:tion enci:ence anci:ance izer:ize bli:ble alli:al entli:ent eli:e ousli:ous "
    "ization:ize ation:ate ator:ate alism:al iveness:ive fulness:ful ousness:ous aliti:al iviti:ive biliti:ble "
    "logi:log".split()
)
STEP_3_RULES = dict(
    pair.split(":")
    for pair in "icate:ic ative: alize:al iciti:ic ical:ic ful: ness:".split()
)
STEP_4_SUFFIXES = "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split()


def shape(word):
    """Return the word's consonant/vowel pattern as a string of 'c' and 'v'."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def porter_measure(word):
    return shape(word).count("vc")


def ends_with_cvc(word):
    return shape(word).endswith("cvc") and word[-1] not in "wxy"


def split_suffix(word, suffixes):
    suffix = max((s for s in suffixes if word.endswith(s)), key=len, default="")
    return word[: len(word) - len(suffix)], suffix


def stem(word):
    if len(word) < 3:
        return word
    base, suffix = split_suffix(word, ["sses", "ies", "ss", "s"])
    word = base + {"sses": "ss", "ies": "i", "ss": "ss"}.get(suffix, "")
    base, suffix = split_suffix(word, ["eed", "ed", "ing"])
    if suffix == "eed":
        word = word[:-1] if porter_measure(base) else word
    elif suffix and "v" in shape(base):
        word = base
        if word.endswith(("at", "bl", "iz")):
            word += "e"
        elif word[-2:] == word[-1] * 2 and shape(word).endswith("c"):
            word = word if word[-1] in "lsz" else word[:-1]
        elif porter_measure(word) == 1 and ends_with_cvc(word):
            word += "e"
    if word.endswith("y") and "v" in shape(word[:-1]):
        word = word[:-1] + "i"
    for rules in (STEP_2_RULES, STEP_3_RULES):
        base, suffix = split_suffix(word, rules)
        if suffix and porter_measure(base):
            word = base + rules[suffix]
    base, suffix = split_suffix(word, STEP_4_SUFFIXES)
    if porter_measure(base) > 1 and (suffix != "ion" or base.endswith(("s", "t"))):
        word = base
    if word.endswith("e") and (
        porter_measure(word) > 1
        or (porter_measure(word) == 1 and not ends_with_cvc(word[:-1]))
    ):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and porter_measure(word) > 1 else word


def standard(text):
    """Return the (position, term) pairs produced by the standard analyzer."""
    text = text or ""
    is_alnum = [unicodedata.category(char)[0] in "LN" for char in text]
    in_token = [
        is_alnum[i]
        or (
            char in "'’"
            and 0 < i < len(text) - 1
            and is_alnum[i - 1]
            and is_alnum[i + 1]
        )
        for i, char in enumerate(text)
    ]
    runs = itertools.groupby(zip(text, in_token), key=lambda pair: pair[1])
    return list(
        enumerate(
            "".join(char for char, _ in run).lower()
            for is_token, run in runs
            if is_token
        )
    )


def english(text, stop_words=STOP_WORDS):
    words = [
        (pos, word[:-2] if word.endswith(("'s", "’s")) else word)
        for pos, word in standard(text)
    ]
    return [(pos, stem(word)) for pos, word in words if word not in stop_words]


def whitespace(text):
    runs = itertools.groupby(text or "", key=lambda char: char in " \t\n\v\f\r")
    return list(
        enumerate("".join(run) for is_whitespace, run in runs if not is_whitespace)
    )


def comma(text):
    return list(
        enumerate(token for token in (text or "").replace("|", ",").split(",") if token)
    )


def parse_json_object(text):
    """Parse the text as strict JSON, returning None unless it is a valid object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def to_string_list(value):
    if isinstance(value, list):
        return [element for element in value if isinstance(element, str)]
    return [value] if isinstance(value, str) else None
