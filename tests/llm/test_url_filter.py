import pytest

from reelwise.llm import __main__ as command_line
from reelwise.llm.queries import URL_RULES
from reelwise.llm.url_filter import TemplateTreeConfig, classify_urls, learn_templates
from tests.comparing import get_final_plan

SCHEMA = "page_id long, url string, unwanted boolean"

# All URLs are synthetic test data.
EXPECTED_RULE_MATCHES = {
    "https://WWW.Example.COM/en/a?x=/y": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://blog.example.com/en/1#top": (
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://example.com/en/": ("example.com", "/en/", "example.com/en/", "block"),
    "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
    "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "x://a.net/es/b://c.com/": ("a.net", "/es/b://c.com/", "net/es/", "block"),
    "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
    "http://É.net/fr/\n1": ("É.net", "/fr/\n1", "net/fr/", "block"),
    "http://deep.test" + "/a" * 5000: ("deep.test", "/a" * 5000, None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}
LABELLED_URLS = [
    *(
        (f"http://shop.test/{section}/{number}", True)
        for section in ("ads", "promo")
        for number in range(10)
    ),
    *(
        (f"http://shop.test/{section}/{number}", False)
        for section in ("news", "help")
        for number in range(20)
    ),
    *((f"http://shop.test/manual/{number}", None) for number in range(10)),
    *(
        (f"http://forum.test/{user}/{page}", page == "links")
        for user in "ghijklmn"
        for page in ("links", "posts")
    ),
    *((f"http://other.test/ads/{number}", False) for number in range(6)),
    *[("http://small.test/1", True)] * 2,
]
UNSEEN_URLS = ["http://shop.test/ads/777", "http://new.test/ads/1"]


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(None, url, None) for url in EXPECTED_RULE_MATCHES] + [
        (i, *row) for i, row in enumerate(LABELLED_URLS)
    ]
    pages = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'theirs' AS host", "0 AS template", "1 AS verdict"
    )
    templates = learn_templates(pages, TemplateTreeConfig(levels=2))
    unseen_pages = spark.createDataFrame(
        [(0, url, None) for url in UNSEEN_URLS], SCHEMA
    )
    verdicts = classify_urls(
        pages.unionByName(unseen_pages, allowMissingColumns=True), templates, URL_RULES
    )
    assert "Python" not in get_final_plan(verdicts)
    return verdicts.collect()


def test_longest_matching_rule_takes_precedence(judged):
    assert sorted(
        (row[1:5] for row in judged if row.page_id is None), key=repr
    ) == sorted(EXPECTED_RULE_MATCHES.values(), key=repr)
    assert len(judged) == len(EXPECTED_RULE_MATCHES) + len(LABELLED_URLS) + len(
        UNSEEN_URLS
    )


def test_branches_are_merged_and_classified_by_smoothed_purity(judged):
    results_by_url = {
        row.host + row.path: (row.template, row.purity, row.verdict) for row in judged
    }
    assert (
        results_by_url["shop.test/promo/3"]
        == results_by_url["shop.test/ads/777"]
        == ("/{ads..promo}/*", 21 / 22, "block")
    )
    assert results_by_url["shop.test/news/3"] == ("/{help..news}/*", 1 / 42, "allow")
    assert results_by_url["shop.test/manual/3"] == ("/manual/*", 0.5, "allow")
    assert results_by_url["forum.test/g/links"] == ("/*/links", 0.9, "block")
    assert results_by_url["forum.test/g/posts"] == ("/*/posts", 0.1, "allow")
    assert results_by_url["other.test/ads/3"] == ("/ads/*", 1 / 8, "allow")
    assert results_by_url["small.test/1"] == ("/*", 0.75, "allow")
    assert results_by_url["new.test/ads/1"] == (None, None, "allow")


def test_empty_input_returns_no_rows(spark):
    pages = spark.createDataFrame([], SCHEMA)
    assert classify_urls(pages, learn_templates(pages)).collect() == []


def test_cli_publishes_verdict_for_every_page(
    spark, data_root, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        [
            "url-verdicts",
            "--input-dir",
            str(data_root / "sf0.001"),
            "--output-dir",
            str(tmp_path),
        ]
    )
    verdicts = spark.read.parquet(capsys.readouterr().out.strip()).filter(
        "verdict IN ('allow', 'block')"
    )
    assert (
        verdicts.count()
        == spark.read.parquet(str(data_root / "sf0.001" / "pages.parquet")).count()
    )
