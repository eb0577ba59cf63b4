"""Small test tables in which nearly every row is an edge case. All data, including corrupt records, is synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    make_arrow_table,
    at,
    item,
    to_json_line,
    march_date,
    profile,
    tweet,
)

REPORTS = ["searches/bikes"] * 4 + [
    "searches/c++ 100%",
    "searches/tram",
    "timelines/Alda",
    "timelines/_bex",
    "loose",
]
NAMES = [
    "Alda",
    "alda",
    "_bex",
    "Dov",
    "bex",
    "9lives",
    "Émile",
    "emile",
    "zo",
    "",
    None,
]
TAGS = ["Bike", "bike", "tram", "RAIN", "ΟΔΟΣ", "İz", "ab", "🚲🚲🚲", "", None]
TEXT_FRAGMENTS = [
    *"bike Bike tram rain r&d C++ d'or None straße ΟΔΟΣ 🚲🚲🚲 a1b2cde x_y_z back\\slash".split(),
    *[
        "http://short.example/x",
        "htt://",
        "https://post.example/1",
        "https://post.example/2",
        "xhttp://a",
    ],
]
SEPARATORS = [
    " ",
    " ",
    "  ",
    "   ",
    "\n",
    "\r\n",
    "\t",
    " ",
    "　",
    "\x1d",
    "\u0085",
    '"',
    "-",
]
SOURCES = [
    '<a href="http://a.example">Desk</a>',
    '<a href="http://a.example">Desk</a> via <a href="http://b.example">Re\rlay</a>',
    '<a href="http://a.example"></a>',
    "web",
    "ab",
    None,
]
IMAGE_URLS = [*(f"https://img.example/{n}" for n in range(8)), "", None]
PUB_DATES = [
    "Fri, 01 Mar 2024 10:00:00 GMT",
    "Tue, 05 MAR 2024 23:00:00 -0900",
    "Tue, 02 apr 2024",
    "Tue, 5 Mar 2024 10:00:00 GMT",
    "Sat, 31 Feb 2024 10:00:00 GMT",
    "Thu, 01 Jan 1970 00:00:00 GMT",
    "2024-03-05T10:00:00Z",
    "n/a",
    "",
    None,
]
WATCH_WORDS = [
    "bike",
    "BIKE",
    "bike",
    "r&d",
    "d'or",
    "tr_m",
    "b%rain",
    "c++",
    "STRASSE",
    "k\\s",
    "post.ex",
    "%",
    "qqq",
]
FACETS = ["hashtags", "media", "tweets_by_day", "words", "users"]


def _text(rng: random.Random, fragments: list[str]) -> str:
    return "".join(
        rng.choice(fragments) + rng.choice(SEPARATORS) for _ in range(rng.randrange(7))
    )


def _entities(rng: random.Random, field: str, values: list) -> list | None:
    entities = [
        {field: rng.choice(values), "start": rng.choice([0, 0, None])}
        for _ in range(rng.randrange(4))
    ]
    return rng.choice([entities, entities, entities, [*entities, None], None])


def _generate_author(rng: random.Random) -> dict | None:
    counts = {
        name: rng.choice([0, 7, 90, 4000, -1, None])
        for name in ("followers_count", "friends_count")
    }
    profile_fields = {
        "description": rng.choice(["a\tb\r\nc", "", None]),
        "favourites_count": 3,
        "statuses_count": 5,
    }
    return (
        None
        if rng.random() < 0.1
        else profile(rng.choice(NAMES), **counts, **profile_fields)
    )


def _generate_tweets(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for i in range(count):
        day = 33 if i % 5 == 0 else rng.randrange(1, 40)
        base_tweet = tweet(
            2**60 + i,
            created_at=at(
                day,
                rng.choice([0, 0, 1, 23]),
                rng.choice([0, 30, 59]),
                rng.choice([0, 0, 1, 59_999]),
            ),
            text=rng.choice(
                [_text(rng, TEXT_FRAGMENTS)] * 5
                + ["RT @Dov: bike\nnews", "RT @dov: bike\nnews", "RT @x: ", None]
            ),
            lang=rng.choice(["en", "und", "e", None]),
            source=rng.choice(SOURCES),
            in_reply_to_screen_name=rng.choice([None, rng.choice(NAMES)]),
            in_reply_to_status_id=rng.choice(
                [None, 2**60 + i - 1, 2**60 + rng.randrange(-9, count), 2**60]
            ),
            hashtag_entities=_entities(rng, "text", TAGS),
            user_mention_entities=_entities(rng, "screen_name", NAMES),
            media_entities=_entities(rng, "media_url_https", IMAGE_URLS),
            user_id=rng.choice([1, rng.randrange(2, 20), rng.randrange(2, 20)]),
            author=_generate_author(rng),
            report=rng.choice(REPORTS),
            file_day=march_date(day + rng.choice([0, 0, 0, 1, 2, 3, 15, -6])),
        )
        overrides = [
            {},
            {"report": rng.choice(REPORTS)},
            {"file_day": march_date(day + 2)},
            {"author": _generate_author(rng)},
            {"created_at": at(rng.randrange(1, 45)), "user_id": 2},
        ]
        rows += [
            base_tweet,
            *(
                base_tweet | override
                for override in rng.sample(overrides, rng.randrange(3))
            ),
        ]
    return rows


def _generate_tweet_lines(rng: random.Random, stored_tweets: list[dict]) -> list[tuple]:
    fetched_tweets = [
        row | {"file_day": rng.choice([row["file_day"], march_date(50)])}
        for row in stored_tweets[::8]
    ] + _generate_tweets(rng, 15)
    lines = [
        (
            to_json_line(row, ensure_ascii=rng.random() < 0.5),
            row["report"],
            row["file_day"],
        )
        for row in fetched_tweets
    ]
    valid_line = to_json_line(tweet(5))
    malformed_lines = [
        *[
            "",
            "{}",
            "[1]",
            "7",
            "<html>busy</html>",
            valid_line[:40],
            valid_line + valid_line,
            valid_line + " x",
        ],
        to_json_line(tweet(6, created_at="2024-03-01")),
        to_json_line(tweet(2**63)),
        '{"limit": {"track": [[1, -2.5e3], [{"deep": [null, true, "a\\":1"]}], []], "k9": {}}}',
    ]
    return lines + [
        (line, "searches/bikes", march_date(day))
        for line in malformed_lines
        for day in (1, 1, 60)
    ]


def _generate_news_lines(rng: random.Random) -> list[tuple]:
    fragments = [
        "bike",
        "Tram",
        "rain",
        "r&amp;d",
        "&lt;b&gt;",
        "&lt;",
        "&gt;",
        "&#10;",
        "&#13;",
        "<![CDATA[r&d <i>]]>",
    ]

    def generate_text() -> str | None:
        duplicate_texts = ["Tram 'strike'\tends", "tram strike ends!", " ", "", None]
        return rng.choice([" ".join(rng.choices(fragments, k=4))] * 3 + duplicate_texts)

    lines = []
    for _ in range(70):
        line = item(
            generate_text(),
            description=generate_text(),
            pubDate=rng.choice(PUB_DATES),
            link=rng.choice(
                [f"https://post.example/{rng.randrange(12)}"] * 3 + ["", None]
            ),
            rss_source=rng.choice(["post", "Post", " post\t", "None", "", None]),
            rss_category=rng.choice(["city", "City", "sport", "", None]),
            image=rng.choice([None, "<title>logo</title><link>x</link>"]),
        )
        lines += [
            (line, march_date(rng.choice([1, 2, 31, 32, 33, 34, 44])))
            for _ in range(rng.randrange(1, 4))
        ]
    valid_line = item()
    malformed_lines = [
        "",
        "bike feed timed out",
        item("bike & tram"),
        item("&nbsp;"),
        valid_line[:-3],
        valid_line + valid_line,
        valid_line + "x",
    ]
    return lines + [
        (line, march_date(day)) for line in malformed_lines for day in (1, 45)
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    tweets = _generate_tweets(rng, 220)
    facet_texts = [
        "2\tNone",
        "2\tNA",
        "007\t007",
        '3\t"a\tb" ',
        "2\ta\rb",
        "",
        "5",
        "5\t",
        "\tx",
        "9" * 19 + "\tx",
    ]
    periods = [
        ("03", "*"),
        ("04", "*"),
        ("04", "02"),
        ("3", "*"),
        ("04", "31"),
        ("04/02", "*"),
    ]
    tables = {
        "tweets": tweets,
        "tweet_lines": _generate_tweet_lines(rng, tweets),
        "rss_lines": _generate_news_lines(rng),
        "known_users": [
            {
                "user_id": user_id,
                "tweet_id": 2**60 + rng.choice([-5, 219, 999]),
                **profile("old"),
            }
            for user_id in range(1, 30, 2)
        ],
        "facet_lines": [
            (
                rng.choice(facet_texts),
                rng.choice(REPORTS),
                rng.choice(["2023/12", "2023/12/05"]),
                rng.choice(FACETS),
            )
            for _ in range(400)
        ],
        "watch_words": [(word,) for word in WATCH_WORDS],
        "report_requests": [
            (
                i,
                rng.choice([*REPORTS, "searches/none"]),
                "2024",
                *periods[i % 6],
                top_n,
                i % 4 == 0,
            )
            for i, top_n in enumerate(rng.choices([20, 2, 0, None], k=30))
        ],
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)
