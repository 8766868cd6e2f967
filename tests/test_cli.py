import json
import re

import pyarrow.parquet as pq
import pytest

from reelwise import cli
from reelwise.sources.store import Store
from tests.awkward_tables import MOVIE_IDS, add_row_numbers, write_tables


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    "command", ["", *(job.__name__.replace("_", "-") for job in cli.COMMANDS)]
)
def test_every_command_supports_help(command):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command.split(), "--help"])


def test_index_can_be_built_inspected_queried_and_dropped(run, awkward_dir, tmp_path):
    index_dir = tmp_path / "index"
    mapping = '{"title": {"tokenizer": "whitespace"}, "abstract": {"stem": true}}'
    run(
        "index-movies",
        "--input-dir",
        awkward_dir,
        "--output-dir",
        index_dir,
        "--mapping",
        mapping,
        "--no-quarantine",
    )
    metadata = json.loads(run("describe", "--output-dir", index_dir))
    assert list(metadata["tables"]) == ["documents", "postings", "terms"]
    assert metadata["properties"]["mapping"]["title"]["tokenizer"] == "whitespace"
    assert "Wars" in run(
        "show",
        "--output-dir",
        index_dir,
        "--table",
        "terms",
        "--where",
        "term LIKE 'W%'",
    )
    options = ["--fields", "abstract", "plot", "--max-query-terms", 3]
    similar_metadata = json.loads(
        run(
            "find-similar-movies",
            "--index-dir",
            index_dir,
            "--output-dir",
            tmp_path / "similar",
            *options,
        )
    )
    assert similar_metadata["properties"] == {"unknown_fields": ["plot"]}
    run("drop", "--output-dir", index_dir)
    assert len(run("list-unused", "--output-dir", index_dir).split()) == 3


def test_popularity_threshold_is_configurable(spark, run, awkward_dir, tmp_path):
    metadata = json.loads(
        run(
            "list-popular-movies",
            "--input-dir",
            awkward_dir,
            "--output-dir",
            tmp_path,
            "--threshold",
            0,
        )
    )
    assert spark.read.parquet(*metadata["tables"]["popular"]).count() == 42


def test_popular_movies_can_be_sorted_lexicographically_by_id(run, tmp_path):
    write_tables(
        tmp_path, ratings=add_row_numbers((1, movie, "3", None) for movie in (2, 10, 1))
    )
    for option, expected in (
        ("--text-order", [1, 10, 2]),
        ("--no-text-order", [1, 2, 10]),
    ):
        stdout = run(
            "list-popular-movies",
            "--input-dir",
            tmp_path,
            "--output-dir",
            tmp_path / "out",
            option,
        )
        assert (
            pq.read_table(*json.loads(stdout)["tables"]["popular"])[
                "movie_id"
            ].to_pylist()
            == expected
        )


def test_search_supports_custom_tokenizers_and_inferred_fields(run, tmp_path):
    descriptions = [
        {"abstract": "Deep Sea;; Reef", "director": ["Ada Quill", 5]},
        {"abstract": "Sea", "director": 7},
    ]
    write_tables(
        tmp_path,
        movies=[(1, "Film 1", None), (2, "Film 2", None)],
        movie_content=add_row_numbers(
            (movie_id, json.dumps(fields))
            for movie_id, fields in enumerate(descriptions, 1)
        ),
    )
    dir_args = ["--input-dir", tmp_path, "--output-dir", tmp_path / "index"]

    def find_movie_ids(field, text, *options):
        stdout = run(
            "find",
            "--index-dir",
            dir_args[3],
            "--field",
            field,
            "--text",
            text,
            *options,
        )
        return re.findall(r"Film (\d)", stdout)

    settings = {
        "tokenizers": {"semicolons": ";+ *"},
        "fields": {"abstract": {"tokenizer": "semicolons"}},
    }
    run("index-movies", *dir_args, "--mapping", json.dumps(settings))
    assert find_movie_ids("abstract", "Deep Sea") == ["1"]
    assert json.loads(run("index-inferred", *dir_args))["properties"] == {}
    assert (
        find_movie_ids("director", "QUILL")
        == find_movie_ids("director.keyword", "Ada Quill", "--kind", "exact")
        == ["1"]
    )


def test_ad_hoc_queries_against_stored_index(run, tmp_path):
    abstracts = dict.fromkeys(range(1, 6), "Zombies meet aliens") | {
        6: "Aliens meet zombies",
        7: "A quiet life",
    }
    write_tables(
        tmp_path,
        movies=[(movie_id, f"Film {movie_id}", "Sci-Fi") for movie_id in abstracts],
        movie_content=add_row_numbers(
            (movie_id, json.dumps({"abstract": text}))
            for movie_id, text in abstracts.items()
        ),
    )
    index_args = ["--index-dir", tmp_path / "index"]
    run("index-movies", "--input-dir", tmp_path, "--output-dir", index_args[1])

    def query_movie_ids(*args):
        return re.findall(r"Film (\d)", run(*args, *index_args))

    assert query_movie_ids(
        "find", "--field", "abstract", "--text", "alien", "--rows", 2
    ) == ["1", "2"]
    assert query_movie_ids(
        "find", "--field", "abstract", "--text", "meet zombie", "--kind", "phrase"
    ) == ["6"]
    assert query_movie_ids("find", "--field", "genres", "--text", "sci-Fi") == []
    assert query_movie_ids("like", "--movie-id", 2) == ["1", "3", "4", "5", "6"]
    assert "zombi" in run(
        "explain",
        *index_args,
        "--field",
        "abstract",
        "--text",
        "zombies",
        "--movie-id",
        6,
    )
    assert "quiet" in run("terms", *index_args, "--movie-id", 7)


def test_query_command_publishes_named_query(spark, run, awkward_dir, tmp_path):
    run(
        "query",
        "--name",
        "importance.click_importance",
        "--input-dir",
        awkward_dir,
        "--output-dir",
        tmp_path,
    )
    assert Store(spark, tmp_path).read("result").count() == len(MOVIE_IDS)
