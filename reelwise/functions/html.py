"""Extraction of visible text from HTML, split into zones delimited by h1 and p tags."""

from reelwise.functions.core import literal

_TAG_NAME_END = r"(?![\p{L}\p{N}])"
_TAG_END = "[^>]*+>?"
# A single alternation scans the page left to right, so tags inside comments and scripts are never matched as tags.
_MARKUP_PATTERN = "(?is)" + "|".join(
    [
        r"<!--.*?(?:-->|\z)",
        rf"<(script|style){_TAG_NAME_END}.*?(?:</\1{_TAG_NAME_END}{_TAG_END}|\z)",
        f"<(/?(?:h1|p)){_TAG_NAME_END}{_TAG_END}",
        f"<{_TAG_END}",
    ]
)
_ENTITY_OR_EMPTY_TAG_PATTERN = "<>|&#?[A-Za-z0-9]++;"


def extract_zone_passages(html: str) -> str:
    """Parse HTML into an array of (zone, text) structs, where zone is "h1", "p" or "other".

    Comments, scripts, styles, entities and all other tags become spaces. Unclosed markup runs to the end of the page.
    """
    zone_tags_only = f"regexp_replace(regexp_replace({html}, {literal(_MARKUP_PATTERN)}, '<$2>'), {literal(_ENTITY_OR_EMPTY_TAG_PATTERN)}, ' ')"
    zone = "CASE lower(substring_index(piece, '>', 1)) WHEN 'h1' THEN 'h1' WHEN 'p' THEN 'p' ELSE 'other' END"
    passage = (
        f"named_struct('zone', {zone}, 'text', substr(piece, instr(piece, '>') + 1))"
    )
    return f"transform(split(concat('>', {zone_tags_only}), '<'), piece -> {passage})"


def concat_zone_text(passages: str, zone: str) -> str:
    """Concatenate all text in the given zone, separated by spaces."""
    return f"array_join(transform({passages}, passage -> if(passage.zone = {literal(zone)}, passage.text, NULL)), ' ')"
