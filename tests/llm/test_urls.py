"""Tests for URL rules and the weighted blocklist vocabulary. All URLs are synthetic."""

from odowatch.llm.queries import URL_RULES
from odowatch.llm.urls import UrlRule, BlocklistVocabulary, classify_urls
from tests.llm.corpus import (
    collect_by_id,
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
)


def classify_cases(spark, cases, columns, *args):
    rows_by_url = collect_by_id(
        classify_urls(table(spark, "url string", zip(cases)), *args), "url"
    )
    return {
        url: tuple(row[name] for name in columns) for url, row in rows_by_url.items()
    }


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://A.Example.COM/en/x?q=/#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/porn": ("example.com", "/EN/porn", "com/", "allow"),
        "http://É.com?x=http://b.net/es/": ("É.com", "", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "://net/fr/\nline": ("net", "/fr/\nline", "net/fr/", "block"),
    }
    assert (
        classify_cases(spark, cases, ["host", "path", "rule", "verdict"], URL_RULES)
        == cases
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "http://casino.example/CASINO7": ("block", 2, []),
        "http://a.example/%70orn": ("block", 1, []),
        "http://cheappills.example": ("block", 0, ["cheap", "pills"]),
        "http://a.example/free?bets": ("block", 0, ["bets", "free"]),
        "http://poker.example/poker/poker": ("allow", 0, ["poker"]),
        "http://a.example/free-hot-soup": ("allow", 0, ["free", "hot"]),
        "http://essex.example/alphabets/specialist/winter": ("allow", 0, []),
        f"http://{'a.' * 200_000}example/{'b' * 200_000}/xxx": ("block", 1, []),
    }
    assert (
        classify_cases(spark, cases, ["verdict", "strict_hits", "soft_terms"]) == cases
    )


def test_handles_tied_rules_empty_vocabulary_duplicates_and_conflicting_columns(spark):
    pages = table(
        spark, "url string", [("http://a.example/porn",)] * 2 + [("http://porn",)]
    )
    rules = [
        UrlRule("allow", "example"),
        UrlRule("block", "example"),
        UrlRule("allow", "example"),
    ]
    result = classify_urls(
        with_conflicting_columns(pages, "host", "Verdict"),
        rules,
        BlocklistVocabulary(frozenset(), {}),
    )
    assert sorted(row.verdict for row in result.collect()) == [
        "allow",
        "block",
        "block",
    ]
    assert preserves_conflicting_columns(result)
