"""Small input tables covering many edge cases. All titles, names and malformed text are synthetic test data."""

import itertools
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelwise.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

GUEST_ID = 2**40
MOVIE_IDS = [-3, 0, *range(1, 38), 2**62]
# Both a Monday and the first of a month, three weeks after a DST transition in the test session's time zone.
MONDAY = datetime(2024, 4, 1, tzinfo=UTC)

WORDS = (
    "The of and a it's film films Detective's detectives ponies pony hopped hopping sky skies relational "
    "happy happiness Sci-Fi 2.5 O'Neil o’clock ñandú ΟΔΟΣ İzmir 映画 𝒜𝒜s cafe\u0301 snake_case 🙂 war star wars story"
).split()
TITLES = [
    None,
    "",
    "  Padded\t(1999) ",
    'Say "Hi", \\ back',
    "Two\r\nLines\rMore\n",
    "Star\u00a0Wars",
    "Star Wars Story",
]
TITLES += ["𝒜" * 256, "x" * 257, "The Star of Wars", "#1 \\N", '""']
GENRES = [
    None,
    "",
    "Drama",
    "Drama|Sci-Fi",
    "drama| Drama||Drama|Drama",
    "Road Movie,War",
    "Sci-Fi|War|Drama",
    "|",
]
NAMES = ["Ada Quill", "ada quill", "Bo Finch", "", " Bo Finch", "O'Neil ${x} \\"]
MALFORMED_JSON = [
    None,
    "",
    "null",
    '["abstract"]',
    '{"abstract": "cut off',
    '{"abstract": "trailing"} text',
    '{"abstract": "two"}, {"abstract": "objects"}',
    "{'abstract': 'single quotes'}",
    '{"abstract": "comma",}',
    '{"abstract": "not a number", "runtime": NaN}',
    '{"Abstract": "wrong case"}',
    '{"film": {"abstract": "nested"}}',
    "{}",
]
EDGE_CASE_JSON = [
    '{"abstract": null, "subject": null}',
    '{"abstract": 5, "starring": {"a": 1, "a": 2}, "": true}',
    '{"abstract": "first", "subject": "x", "abstract": "last story story story", "subject": [["y"], 1, null, "5"]}',
    ' {\n"\\u0061bstract": "\\ud83d\\ude42 \\"star\\" wars\\\\", "subject": "[\\"not a list\\"]", "starring": []}\n',
    '{"abstract": "of the", "rank": -1.5e3}',
]


def write_tables(folder, **tables) -> str:
    """Write each table's rows, given as tuples, to ``<folder>/<name>.parquet``."""
    for name, rows in tables.items():
        write_rows(Path(folder, f"{name}.parquet"), name, rows)
    return str(folder)


def write_rows(path: Path, name: str, rows: list[tuple]) -> None:
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def add_row_numbers(rows) -> list[tuple]:
    return [(row_number, *row) for row_number, row in enumerate(rows, 1)]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_text(max_words):
        return " ".join(rng.choices(WORDS, k=rng.randint(0, max_words)))

    def random_content_json():
        keys = [key for key in ("subject", "starring") if choice([0, 1, 1])]
        list_fields = {key: rng.choices(NAMES, k=rng.randint(0, 4)) for key in keys}
        return json.dumps(
            {"abstract": random_text(choice([4, 25, 60])), **list_fields},
            ensure_ascii=choice([True, False]),
        )

    def random_movie_id():
        return choice([*MOVIE_IDS, *[1] * 15, 999, None])

    def random_timestamp():
        days = choice([0, 0, 1, 7, 20, 28, 28, 29, 56])
        offset_micros = choice([0, 0, -1, 1, 5 * 3_600_000_000])
        return MONDAY - timedelta(days=days) + timedelta(microseconds=offset_micros)

    def random_click():
        clicked_at = random_timestamp()
        delay_seconds = choice([-1, 0, 0, 0, 86_400, 86_401])
        received_at = min(
            clicked_at + timedelta(seconds=delay_seconds), MONDAY + timedelta(hours=2)
        )
        user_id = choice([None, GUEST_ID, 1, 2, 3])
        search_id = choice([None, *range(1, 30)])
        return (
            random_movie_id(),
            user_id,
            search_id,
            choice([*[clicked_at] * 9, None]),
            received_at,
        )

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5)

    duplicate_json = random_content_json()
    content = [
        (
            movie_id,
            choice([duplicate_json, random_content_json(), random_content_json()]),
        )
        for movie_id in MOVIE_IDS[1:]
    ]
    content += [(random_movie_id(), payload) for payload in MALFORMED_JSON] + list(
        zip(range(2, 30, 3), EDGE_CASE_JSON)
    )
    content += [(None, duplicate_json), (999, duplicate_json), (999, None)]

    rating_values = [
        *"12345" * 6,
        "4.5",
        " 3 ",
        "-0.5",
        "10",
        "007",
        "3,5",
        "NaN",
        "",
        None,
        "4\n",
        "+4",
        "٤",
        "1234567890",
    ]
    ratings = [
        (user_id, random_movie_id(), choice(rating_values))
        for user_id in range(-1, 70)
        for _ in range(choice([1, 2, 3, 8, 20, 35]))
    ]
    ratings += [
        (choice([GUEST_ID, GUEST_ID, None]), random_movie_id(), choice(rating_values))
        for _ in range(400)
    ]
    ratings += [(80, movie_id, "3") for movie_id in MOVIE_IDS[:9]] + [
        (81, 777, "5"),
        (82, 1, "good"),
    ]

    lines = [
        None,
        "",
        "\r",
        " ",
        "user_id,movie_id,rating,timestamp\r",
        "1,2,3",
        "1,2,3,4,5",
        "1;2;3;4",
        '1,"2,3,4',
    ]
    lines += [' "5" , 1 ," 4.5 ",12\r', '5,1,"3,5",1', '" 5",1,3,1', "-1,1,3,1"]
    lines += [f"{'9' * 19},1,3,1", f"{'9' * 18},1,3,"]
    lines += [
        "6,2,3,12345678901",
        "6,2,4,2024-01-01",
        "6,3,3,1\r\r",
        ",,,",
        '""1"",2,3,4',
        "7,2,1,0",
        "7,2,1,0",
    ]
    uploader_ids = rng.choices([1, 2, 3, 80, 90, 91], k=40)
    lines += [
        f"{user_id},{choice(range(1, 12))},{choice('12345')},{choice(range(99))}"
        for user_id in uploader_ids
    ]

    queries = [
        None,
        "",
        "of the",
        "star wars",
        "star of wars",
        "The Detective's PONIES",
        "story story",
        "film",
        "οδος",
    ]
    searches = list(
        itertools.product(["match", "phrase"], ["abstract", "title"], queries)
    )
    searches += [
        (kind, "genres", query)
        for kind in ("match", "phrase")
        for query in [*GENRES, "sci-Fi", "War,Drama"]
    ]
    searches += [
        ("exact", field, value)
        for field in ("starring", "subject", "subjects")
        for value in [*NAMES, None]
    ]
    searches += [("exact", "title.keyword", title) for title in TITLES]
    searches += [
        ("exact", "title", "star"),
        ("exact", "title", "Star"),
        ("phrase", "abstract", random_text(3)),
    ]
    searches += [
        ("match", "plot", "film"),
        ("match", None, "film"),
        (None, "title", "star"),
    ]

    markup = [
        "<h1>",
        "</h1>",
        "<H1 class='a'>",
        "<p>",
        "</P>",
        "<p/>",
        "<pre>",
        "<h10>",
        "<b>",
        "< p>",
    ]
    markup += ["&amp;", "&#39;", "&", ">"]
    markup += [
        "<!-- <h1> -->",
        "<script>'<h1>'</SCRIPT >",
        "<style a=b>p>b{}</style>",
        "<scripts>",
        "&am<b>p;",
    ]
    suffixes = ["", "", "<!-- star", "<script>star", "<p star", "<"]
    pages = [None, "", "star wars"]
    pages += [
        "".join(choice(markup) + random_text(3) for _ in range(20)) + choice(suffixes)
        for _ in range(20)
    ]

    field_lists = [None, [], ["abstract"], ["abstract", "abstract", None]]
    field_lists += [["plot", "starring"], ["genres", "title", "subject"]]
    payloads = (
        MALFORMED_JSON + EDGE_CASE_JSON + [random_content_json() for _ in range(30)]
    )
    tables = {
        "movies": [
            (movie_id, TITLES[i % len(TITLES)], choice(GENRES))
            for i, movie_id in enumerate(MOVIE_IDS)
        ],
        "movie_content": add_row_numbers(content),
        "ratings": add_row_numbers(
            (*row, choice([random_timestamp(), None]))
            for row in rng.sample(ratings, len(ratings))
        ),
        "user_profiles": [
            (user_id, choice([None, "", "18-24"]), choice(TITLES), "00123")
            for user_id in range(3, 95)
        ],
        "rating_uploads": add_row_numbers(
            (choice(["a.csv", "b.csv"]), line) for line in lines
        ),
        "document_updates": add_duplicates(
            add_row_numbers(
                (
                    random_movie_id(),
                    choice(TITLES),
                    choice(GENRES),
                    payload,
                    random_timestamp(),
                )
                for payload in payloads
            )
        ),
        "saved_searches": add_row_numbers(searches),
        "like_requests": add_row_numbers(
            (
                movie_id,
                choice(field_lists),
                choice([None, 0, 1, 2]),
                choice([None, -1, 0, 3, 25]),
            )
            for movie_id in [None, 999, 1, 1, *MOVIE_IDS]
        ),
        "result_clicks": add_duplicates(
            add_row_numbers(random_click() for _ in range(400))
        ),
        "paid_boosts": add_row_numbers(
            (
                random_movie_id(),
                choice([None, 0, 1, 1, 2, 2, 3, 4]),
                choice([*[random_timestamp()] * 9, None]),
            )
            for _ in range(90)
        ),
        "movie_pages": add_row_numbers(
            (random_movie_id(), "https://films.example/page", html) for html in pages
        ),
        "pages": add_row_numbers(
            ("https://films.example/page", html) for html in pages
        ),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
