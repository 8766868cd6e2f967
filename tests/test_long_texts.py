"""Check that very long values are processed without truncation or regex stack overflows."""

import json

from reelwise.operators import analysis, pages
from reelwise.plans import ratings, text
from tests.awkward_tables import write_tables
from tests.comparing import get_final_plan, collect_sorted_rows

REPEAT_COUNT = 200_000


def test_long_abstract_is_indexed_without_truncation(spark, tmp_path):
    long_token = "o'" * REPEAT_COUNT + "o"
    abstract = '"ponies"\n' * REPEAT_COUNT + long_token + " " * 21_000_000 + "end"
    write_tables(
        tmp_path,
        movies=[(1, None, None)],
        movie_content=[(1, 1, json.dumps({"abstract": abstract}))],
    )
    counts = collect_sorted_rows(
        text.tf_idf_top_terms(spark, str(tmp_path)), "term", "total_term_freq"
    )
    assert counts == [("end", 1), (long_token, 1), ("poni", REPEAT_COUNT)]


def test_long_page_is_parsed_without_truncation(spark, tmp_path):
    html = f"<script>{'x<y ' * REPEAT_COUNT}</script><!--{'- ' * REPEAT_COUNT}-->{'<p>a&amp;</p>' * REPEAT_COUNT}<h1>end"
    write_tables(tmp_path, pages=[(1, "https://films.example/long", html)])
    counts = collect_sorted_rows(
        text.tag_weighted_terms(spark, str(tmp_path)), "term", "h1_count", "p_count"
    )
    assert counts == [("a", 0, REPEAT_COUNT), ("end", 1, 0)]


def test_long_csv_line_is_parsed(spark, tmp_path):
    lines = ["1,2,3," + '",x"y' * REPEAT_COUNT, "1," * REPEAT_COUNT]
    write_tables(
        tmp_path,
        rating_uploads=[(line_id, "a.csv", line) for line_id, line in enumerate(lines)],
    )
    statuses = collect_sorted_rows(
        ratings.ratings_csv_ingest(spark, str(tmp_path)), "line_id", "status"
    )
    assert statuses == [(0, "ok"), (1, "malformed")]


def test_page_terms_are_counted_without_python_udfs(spark):
    rows = [(1, "<h1>b a</h1>é a<p>a B a"), (2, "<p></p>"), (3, None), (4, "z")]
    pages_df = spark.createDataFrame(rows, "page_id int, html string")
    counts_df = pages.count_terms_by_zone(
        pages_df, analysis.STANDARD, pages.ZoneWeights()
    )
    assert "EvalPython" not in get_final_plan(counts_df)
    expected = [
        (1, "a", 1, 2, 1, 11, 6),
        (1, "b", 1, 1, 0, 11, 4),
        (1, "é", 0, 0, 1, 11, 1),
        (4, "z", 0, 0, 1, 1, 1),
    ]
    assert collect_sorted_rows(counts_df) == expected
