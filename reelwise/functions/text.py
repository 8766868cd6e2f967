"""Tokenizers and token filters. Text is tokenized into an array indexed by token position."""

from reelwise.functions.core import literal

# The standard short list of English stop words.
ENGLISH_STOP_WORDS = tuple(
    "a an and are as at be but by for if in into is it no not of on or such that the their then there "
    "these they this to was will with".split()
)


def _extract_all(text: str, pattern: str) -> str:
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def standard_tokens(text: str) -> str:
    """Tokenize into lowercase alphanumeric runs, keeping single inner apostrophes within a token."""
    # Tokenize first: lowercasing can introduce combining marks, which would split tokens.
    tokens = _extract_all(text, r"[\p{L}\p{N}]++(?:['’][\p{L}\p{N}]++)*+")
    return f"transform({tokens}, token -> lower(token))"


def whitespace_tokens(text: str) -> str:
    """Split on ASCII whitespace, without normalising tokens."""
    return _extract_all(text, r"\S+")


def comma_tokens(text: str) -> str:
    """Split on commas or pipes, dropping empty tokens and leaving the rest unchanged."""
    return _extract_all(text, "[^,|]+")


def pattern_tokens(text: str, separator: str) -> str:
    """Split on a Java regular expression, dropping empty tokens and leaving the rest unchanged."""
    return f"array_remove(split({text}, {literal(separator)}), '')"


def keyword_tokens(text: str) -> str:
    """Return the entire value as a single token."""
    return f"array({text})"


TOKENIZERS = {
    "standard": standard_tokens,
    "whitespace": whitespace_tokens,
    "comma": comma_tokens,
    "keyword": keyword_tokens,
}


def without_possessives(tokens: str) -> str:
    """Strip one trailing 's from each token, with either a straight or a curly apostrophe."""
    is_possessive = " OR ".join(
        f"endswith(token, {literal(suffix)})" for suffix in ("'s", "’s")
    )
    return f"transform({tokens}, token -> if({is_possessive}, left(token, length(token) - 2), token))"


def mask_tokens(tokens: str, condition: str) -> str:
    """Replace each ``token`` that matches the condition with null, preserving position gaps for phrase queries."""
    return f"transform({tokens}, token -> if({condition}, NULL, token))"
