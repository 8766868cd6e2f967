"""Synthetic training examples for the secret tagger, for corpora without labelled secrets.

Each example is a corpus passage injected with random credentials in publicly known formats and with hard negatives
(harmless strings that resemble credentials). None of the generated credentials are real.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame

from reelwise.llm.corpus import sample_texts

# In the templates below, <name n> or <name n-m> expands to n (or n to m) random characters from the named alphabet.
_ALPHABETS = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "caps": string.ascii_uppercase + string.digits,
    "alnum": string.ascii_letters + string.digits,
    "urlsafe": string.ascii_letters + string.digits + "-_",
    "base64": string.ascii_letters + string.digits + "+/",
}
_KEY_TEMPLATES = (
    "AKIA<caps 16>",
    "AIza<urlsafe 34><alnum 1>",
    "ghp_<alnum 36>",
    "glpat-<alnum 20>",
    "sk-<alnum 32-48>",
    "sk_live_<alnum 24>",
    "xoxb-<digit 12>-<digit 12>-<alnum 24>",
    "eyJ<alnum 17-33>.eyJ<urlsafe 30-60>.<urlsafe 42><alnum 1>",
    "<alnum 1><base64 38><alnum 1>",
    "<alnum 24-64>",
    "<hex 32-64>",
    "<HEX 32-64>",
)
# Passwords can only be identified as secrets from their surrounding context.
_PASSWORD_TEMPLATES = (
    "<alnum 8-16>",
    "<lower 5-9><digit 1-4>",
    "<upper 1><lower 4-8><digit 2-4>",
    "<alnum 4-7>!<alnum 3-6>",
)
_SECRET_NAMES = "password passwd pwd pass passphrase secret token api_key apikey access_key client_secret DB_PASS auth".split()
_SETTING_NAMES = "host port user name timeout level version path region mode id max_tokens key_size".split()
_ASSIGNMENT_TEMPLATES = (
    '{} = "|"',
    "{} = '|'",
    "{}=|",
    "{}: |",
    '"{}": "|",',
    "export {}=|",
    "--{} |",
    "the {} is |",
)
_CONTEXT_TEMPLATES = (
    "Authorization: Bearer |",
    "postgres://<lower 3-8>:|@<lower 2-9>.example.com:<digit 4>/<lower 3-8>",
)
_NON_SECRET_TEMPLATES = (
    "<lower 3-10>",
    "<digit 1-5>",
    "true",
    "None",
    "<digit 1>.<digit 1-2>.<digit 1>",
    "${<upper 4-9>}",
)
_HARD_NEGATIVE_TEMPLATES = (
    "<lower 3-12>.<digit 2>@<lower 3-6><digit 0-1>.example.com",
    "<digit 1-3>.<digit 1-3>.<digit 1-3>.<digit 1-3>",
    "+1 (<digit 3>) 555-<digit 4>",
    "20<digit 2>-0<digit 1>-1<digit 1>T1<digit 1>:<digit 2>:<digit 2>Z",
    "<hex 8>-<hex 4>-<hex 4>-<hex 4>-<hex 12>",
    "https://www.example.org/<lower 2-8>/<digit 1-7>?<lower 3-6>=<lower 1-6>",
    "<lower 3-6><upper 1><lower 3-8><upper 1><lower 3-8>(<lower 1-5>)",
    "<upper 1><lower 3-9><upper 1><lower 3-9><upper 1><lower 3-9>",
    "<upper 3-9>_<upper 3-9>",
    "<lower 1-4><digit 1-3>",
    "<lower 14-40>",
    "<upper 14-40>",
    "<digit 1-12>",
)
_PLACEHOLDER_PATTERN = re.compile(r"<(\w+) (\d+)(?:-(\d+))?>")
_EXAMPLE_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return "".join(
            rng.choices(
                _ALPHABETS[match[1]],
                k=rng.randint(int(match[2]), int(match[3] or match[2])),
            )
        )

    return _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)


def _generate_snippet(rng: random.Random) -> tuple[str, str, str]:
    """Return a random (prefix, secret, suffix) tuple. Half of all snippets are negatives with an empty secret."""
    name = rng.choice((str, str.upper))(rng.choice(_SECRET_NAMES))
    prefix, suffix = rng.choice(
        [template.format(name) for template in _ASSIGNMENT_TEMPLATES]
        + [*_CONTEXT_TEMPLATES]
    ).split("|")
    setting = rng.choice(_ASSIGNMENT_TEMPLATES).format(rng.choice(_SETTING_NAMES))
    templates = rng.choice(
        [
            (prefix, rng.choice(_KEY_TEMPLATES), suffix),
            (prefix, rng.choice(_PASSWORD_TEMPLATES), suffix),
            ("", rng.choice(_KEY_TEMPLATES), ""),
            (
                rng.choice([name, prefix + rng.choice(_NON_SECRET_TEMPLATES) + suffix]),
                "",
                "",
            ),
            (
                setting.replace(
                    "|", rng.choice(_NON_SECRET_TEMPLATES + _HARD_NEGATIVE_TEMPLATES)
                ),
                "",
                "",
            ),
            (rng.choice(_HARD_NEGATIVE_TEMPLATES), "", ""),
        ]
    )
    return tuple(_fill_template(template, rng) for template in templates)


def inject_secrets(passage: str, rng: random.Random) -> dict:
    """Insert random snippets between the words of a passage and return the ``text`` and its secret ``spans``.

    For an empty passage, and for 20% of the others, generate a file with one snippet per line instead.
    """
    is_file = not passage or rng.random() < 0.2
    parts = [] if is_file else [(word, "", "") for word in passage.split(" ")]
    for _ in range(rng.randint(2, 8) if is_file else rng.randint(0, 3)):
        parts.insert(rng.randint(0, len(parts)), _generate_snippet(rng))
    text, spans = "", []
    for prefix, secret, suffix in parts:
        if secret:
            spans.append(
                {"start": len(text + prefix), "end": len(text + prefix + secret)}
            )
        text += prefix + secret + suffix + ("\n" if is_file else " ")
    return {"text": text, "spans": spans}


def generate_synthetic_examples(
    docs: DataFrame, count: int = 3000, passage_chars: int = 240, seed: int = 0
) -> DataFrame:
    """Generate ``count`` (text, spans) rows, using one passage per document and sampling documents by text hash.

    If the corpus has too few documents, the remaining passages are generated from random words.
    """
    start_expr = f"int(pmod(xxhash64({seed}, text), greatest(length(text) - {passage_chars}, 1))) + 1"
    sampled_df = sample_texts(docs, count)[0].selectExpr(
        "draw", f"substr(text, {start_expr}, {passage_chars}) AS passage"
    )
    passages, rng = [
        row.passage for row in sorted(sampled_df.collect())
    ], random.Random(seed)
    sentence_template = (
        "<upper 1><lower 1-7> "
        + "<lower 1-11> " * 5
        + "<lower 2-9>, <lower 1-4> <lower 3-12>. "
    )
    passages += [
        _fill_template(2 * sentence_template, rng) for _ in range(count - len(passages))
    ]
    return docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(
            [inject_secrets(passage, rng) for passage in passages], _EXAMPLE_SCHEMA
        )
    )
