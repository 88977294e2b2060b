"""Tests for URL filter rules and verdict propagation to aliases. All URLs are synthetic."""

from pyspark.sql.functions import col, lit

from billweave.llm import urls
from billweave.llm.jobs import URL_RULES
from billweave.llm.url_filter import judge_urls, create_rules_df
from tests.llm.corpus import documents
from tests.support import assert_rows, create_df

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_canonical_html(target: str) -> str:
    return f"<head><LINK href='{target}' rel=canonical></head>"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.NET/en/x?q=/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("ftp://net/", "net", "/", "net/", "block"),
        ("http://other.net?u=http://example.com/de/", "other.net", "", None, "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        (
            "http://É.org/fr/" + "a" * 100_000,
            "É.org",
            "/fr/" + "a" * 100_000,
            "org/fr/",
            "allow",
        ),
        ("http://tie.test/", "tie.test", "/", "tie.test/", "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    rules_df = create_rules_df(
        spark, [*URL_RULES, ("block", "TIE.test", "/"), ("allow", "tie.test", "/")]
    )
    result_df = judge_urls(
        documents(spark, [(None, case[0]) for case in cases], PAGES_SCHEMA), rules_df
    )
    assert_rows(
        result_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )


def test_blocks_propagate_to_aliases_unless_one_is_explicitly_allowed(
    spark, as_if_large
):
    pages = [
        (1, "http://a.test/1", make_canonical_html("https://spam.net/x")),
        (
            2,
            "http://a.test/dir/2",
            '<meta content="0; URL=../1/?utm_source=x" http-equiv="Refresh">',
        ),
        (3, "https://www.a.test/1#top", None),
        (4, "http://hop.test/0", ""),
        (
            5,
            "http://a.test/5",
            f"<!-- {make_canonical_html('https://spam.net/x')} --><a href='https://spam.net/x'>",
        ),
        (6, "http://a.test/1?page=2", None),
        (7, "http://b.test/7", make_canonical_html("//spam.net/y")),
        (8, "http://spam.net/y", make_canonical_html("http://example.net/en/y")),
    ]
    redirects = [
        (f"http://hop.test/{n}", f"http://hop.test/{(n + 1) % 12}") for n in range(12)
    ]
    redirects += [("http://hop.test/6", "http://spam.net/x"), (None, "")]
    redirects_df = create_df(spark, "url string, target string", redirects)
    result_df = judge_urls(
        documents(spark, pages, PAGES_SCHEMA),
        create_rules_df(spark, URL_RULES),
        redirects_df,
    )
    expected = [(n, "block", "net/") for n in (1, 2, 3, 4)]
    expected += [
        (5, "allow", None),
        (6, "allow", None),
        (7, "allow", "example.net/en/"),
        (8, "block", None),
    ]
    assert_rows(result_df.select("page_id", "verdict", "alias_rule"), expected)


def test_resolves_relative_links_against_page_url(spark):
    cases = {
        "c": "/a/c",
        "./c?x": "/a/c?x",
        "../../../c": "/c",
        "/c/": "/c/",
        "?x": "/a/b?x",
        "#x": "/a/b?q",
    }
    targets_df = create_df(spark, "target string", zip(cases))
    result_df = targets_df.select(
        "target", urls.resolve_url(lit("http://h.test/a/b?q"), col("target"))
    )
    assert_rows(
        result_df,
        [(target, f"http://h.test{suffix}") for target, suffix in cases.items()],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        judge_urls(
            documents(spark, [], PAGES_SCHEMA), create_rules_df(spark, [])
        ).collect()
        == []
    )
