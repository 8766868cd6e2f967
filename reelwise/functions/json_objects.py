"""Strict parsing of JSON objects with an unknown schema.

Spark's variant parser rejects duplicate keys, and ``from_json`` cannot distinguish the string "5" from the number 5.
Every JSON string is therefore prefixed with ``#`` before parsing. A parsed value with that prefix was a string; any
other value is JSON text whose first character identifies its type.
"""

from reelwise.functions.core import let_binding, literal

_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_JSON_PARSE_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                  'maxStringLen', '2147483647', 'columnNameOfCorruptRecord', 'corrupt')"""


def members(text: str) -> str:
    """Parse a JSON object into (key, value) members in reverse order; null unless the text is exactly one valid object.

    Keys are plain strings. Use the other functions in this module to decode the values.
    """
    prefixed = f"""regexp_replace({text}, {literal(_JSON_STRING_PATTERN)}, '"#$1')"""
    # The parser ignores trailing content, so append an unprefixed sentinel key to force it to read the whole input.
    wrapped = f"""concat('{{"objects":[', {prefixed}, ',{{"end":null}}]}}')"""
    parsed = f"from_json({wrapped}, 'objects array<map<string, string>>, corrupt string', {_JSON_PARSE_OPTIONS})"
    is_valid = (
        "parsed.corrupt IS NULL AND map_contains_key(get(parsed.objects, 1), 'end')"
    )
    entries = let_binding(
        "parsed",
        parsed,
        f"if({is_valid}, reverse(map_entries(get(parsed.objects, 0))), NULL)",
    )
    return f"transform({entries}, entry -> named_struct('key', substr(entry.key, 2), 'value', entry.value))"


def has_key(entries: str, key: str) -> str:
    """Check whether the key is present, even if its value is JSON null."""
    return f"exists({entries}, entry -> entry.key = {literal(key)})"


def get_value(entries: str, key: str) -> str:
    """Return the value for a key. For duplicate keys, use the last occurrence in the JSON text."""
    return f"get(filter({entries}, entry -> entry.key = {literal(key)}), 0).value"


def deduplicate_members(entries: str) -> str:
    """Deduplicate members by key, keeping the last occurrence in the JSON text."""
    deduplicated = f"filter({entries}, (entry, place) -> array_position(keys, entry.key) = place + 1)"
    return let_binding(
        "keys",
        f"{entries}.key",
        f"if(array_distinct(keys) = keys, {entries}, {deduplicated})",
    )


def json_type(value: str) -> str:
    """Return the value's JSON type name: string, number, boolean, null, array or object."""
    return f"""CASE coalesce(left({value}, 1), 'n')
        WHEN '#' THEN 'string' WHEN '[' THEN 'array' WHEN '{{' THEN 'object'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number' END"""


def as_string(value: str) -> str:
    """Return the decoded string, or null for any other type."""
    return let_binding(
        "held", value, "if(startswith(held, '#'), substr(held, 2), NULL)"
    )


def as_string_array(value: str) -> str:
    """Return a string as a one-element array, or an array's top-level strings; null for any other type."""
    to_array = "CASE left(held, 1) WHEN '#' THEN array(held) WHEN '[' THEN from_json(held, 'array<string>') END"
    elements = let_binding("held", value, to_array)
    return f"transform(filter({elements}, held -> startswith(held, '#')), held -> substr(held, 2))"
