"""All URLs in these tests are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from facetwire.llm.queries import URL_RULES
from facetwire.llm.url_filter import (
    ALLOW,
    BLOCK,
    GlobAutomaton,
    glob_rule,
    apply_url_rules,
    site_rule,
)
from tests.llm.corpus import make_df, records, with_conflicting_columns

WILDCARDS = {"**": ".*", "*": "[^/]*", "?": "[^/]"}


def collect_url_verdicts(
    spark, urls: list[str | None], rules, **options
) -> list[tuple]:
    pages = with_conflicting_columns(
        make_df(spark, [(url,) for url in urls], "url string"),
        "host",
        "verdict",
        "outcome",
    )
    rows = records(apply_url_rules(pages, rules, **options))
    assert all(row["outcome"] == "given" for row in rows)
    return [(row["host"], row["path"], row["rule"], row["verdict"]) for row in rows]


@pytest.mark.parametrize("count", [0, 1, 20, 400])
def test_glob_automaton_matches_regex_reference(count):
    rng = random.Random(count)
    tokens = [*"aabé/?*", "**", r"\*"]
    globs = [
        "".join(rng.choices(tokens, k=rng.randint(0, 3) + 5 * (n % 9 > 0)))
        for n in range(count)
    ]
    globs.sort(key=lambda glob: glob.count("*") - len(glob))
    texts = [
        "".join(rng.choices("aaabé/*😀", k=rng.randint(0, 9))) for _ in range(1500)
    ]
    patterns = [
        re.compile(
            re.sub(
                r"\\.|\*\*|.",
                lambda match: WILDCARDS.get(match[0], re.escape(match[0][-1])),
                glob,
            )
        )
        for glob in globs
    ]
    expected = [
        next(
            (n for n, pattern in enumerate(patterns) if pattern.fullmatch(text)), count
        )
        for text in texts
    ]
    assert GlobAutomaton(globs).first_matches(texts).tolist() == expected


def test_glob_can_span_multiple_bitset_words():
    automaton = GlobAutomaton(["x", "ab" * 100 + "*z"])
    assert automaton.first_matches(
        ["ab" * 100 + "yz", "ab" * 99 + "z", "x"]
    ).tolist() == [1, 2, 0]


def test_longest_matching_site_rule_takes_precedence(spark):
    long_path = "/en/" + "a" * 20_000
    cases = {
        "https://Example.COM/en/1?to=/es/#x": (
            "example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "https://example.com?/en/": ("example.com", "", None, ALLOW),
        "https://a.org/b.net/es/": ("a.org", "/b.net/es/", None, ALLOW),
        "https://a.net:80/es/": ("a.net:80", "/es/", None, ALLOW),
        "ftp://É.net/fr/\nhttp://b.com/": (
            "É.net",
            "/fr/\nhttp://b.com/",
            "net/fr/",
            BLOCK,
        ),
        f"http://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/en/",
            BLOCK,
        ),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    assert (
        collect_url_verdicts(spark, list(cases) * 2, URL_RULES)
        == list(cases.values()) * 2
    )


def test_glob_rules_host_boundaries_tie_breaking_and_default_verdict(spark):
    rules = [
        site_rule(ALLOW, "a.org"),
        glob_rule(ALLOW, "*/ad?/**"),
        glob_rule(BLOCK, "**/*.exe"),
    ]
    rules.append(site_rule(ALLOW, "*.io"))
    urls = [
        "http://a.org",
        "http://b.a.org/x",
        "http://a.organ/",
        "http://a.org/ads/x.exe",
        "http://b.io/",
    ]
    assert [
        row[2:] for row in collect_url_verdicts(spark, urls, rules, default=BLOCK)
    ] == [
        ("a.org", ALLOW),
        ("a.org", ALLOW),
        (None, BLOCK),
        ("**/*.exe", BLOCK),
        (None, BLOCK),
    ]


def test_handles_empty_rules_and_empty_input(spark):
    assert collect_url_verdicts(spark, ["http://a.org/"], []) == [
        ("a.org", "/", None, ALLOW)
    ]
    assert collect_url_verdicts(spark, [], URL_RULES) == []
