"""Parsing of rating values and rating CSV lines from raw text."""

from reelwise.functions.core import literal

UPLOAD_HEADER = "user_id,movie_id,rating,timestamp"

_RATING_PATTERN = r"\A *(-?[0-9]{1,9})(?:\.[0-9]+)? *\z"
# Matches a cell and its leading comma, anchored at the end of the previous match. Quoted commas are part of the cell.
_CSV_CELL_PATTERN = r'\G,((?:[^,"]++|"[^"]*+")*+)'


def parse_rating(text: str) -> str:
    """Parse a decimal number and truncate it to an integer ("4.5" becomes 4). Return null for invalid input."""
    is_single_digit = f"octet_length({text}) = 1 AND {text} >= '0' AND {text} <= '9'"
    return f"int(if({is_single_digit}, {text}, nullif(regexp_extract({text}, {literal(_RATING_PATTERN)}, 1), '')))"


def parse_unsigned_int(text: str, max_digits: int) -> str:
    """Parse an unsigned integer of 1 to ``max_digits`` ASCII digits. Return null for invalid input."""
    digits_pattern = rf"\A[0-9]{{1,{max_digits}}}\z"
    return (
        f"if({text} RLIKE {literal(digits_pattern)}, try_cast({text} AS bigint), NULL)"
    )


def strip_carriage_return(line: str) -> str:
    """Remove a single trailing carriage return, if present."""
    return rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def split_csv_line(line: str) -> str:
    """Split a CSV line into cells, stripping surrounding spaces and then quotes. Return null for unbalanced quotes."""
    cells = f"transform(regexp_extract_all(concat(',', {line}), {literal(_CSV_CELL_PATTERN)}, 1), cell -> trim(cell))"
    unquoted = f"""transform({cells}, cell -> if(cell LIKE '"%"', substr(cell, 2, length(cell) - 2), cell))"""
    return f"""if(regexp_count({line}, '"') % 2 = 0, {unquoted}, NULL)"""
