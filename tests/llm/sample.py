"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally. Every sample table includes them to test for name collisions.
CONFLICTING_COLUMN_NAMES = "row words lines text_key text_no document kept secrets score n_tokens length passages sketch codes".split()

_SYLLABLES = "ka lo mi ra tu ven sol dri na po qui wes".split()


def words(seed, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholder words."""
    return " ".join(
        f"new{i}x" if i in positions else word for i, word in enumerate(text.split(" "))
    )


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\r "),
    (None, generate_text("no id", 70)),
    (None, None),
    (904, generate_text("twice", 80)),
    (904, generate_text("twice", 80)),
    (905, generate_text("one id", 60)),
    (905, generate_text("two texts", 60)),
    (906, generate_text("long", 30_000)),
    (907, "z" * 20_000),
    (
        908,
        "Ünï cödé wörds, 日本語のテキスト 😀 İstanbul ΟΔΟΣ é it's\x00nul \x01 \x1c <|endoftext|> 12345 end",
    ),
    (-909, "one"),
]


def documents(spark, rows, num_partitions: int = 2):
    """Create a DataFrame from (doc_id, text) rows, adding the ``CONFLICTING_COLUMN_NAMES`` columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    table = pa.table(
        columns
        | {
            name: pa.array(["theirs"] * len(ids), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        }
    )
    return spark.createDataFrame(table).coalesce(num_partitions)


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples, sorted by ``repr`` so that any values have a deterministic order."""
    return sorted(map(tuple, rows), key=repr)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def read_column_by_key(
    folder, table_name: str, key_column: str, value_column: str
) -> dict:
    """Read a Parquet table into a dict that maps ``key_column`` to ``value_column``."""
    return dict(
        zip(
            *pq.read_table(
                f"{folder}/{table_name}.parquet", columns=[key_column, value_column]
            )
            .to_pydict()
            .values()
        )
    )
