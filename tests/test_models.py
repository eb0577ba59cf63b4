"""Test model invariants, quality on held-out data, and recovery of known structure in synthetic data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import comb

import numpy as np
import pytest

from facetwire.analytics.listings import sample_tweet_listing
from facetwire.models import (
    communities,
    expansion,
    forecast,
    news_text,
    segments,
    stories,
    suggestions,
)
from facetwire.operators.keywords import create_watch_words_df
from facetwire.plans import estimates, news_sql, tweets_sql
from facetwire.plans import shared_sql as shared
from tests.builders import item, march_date, profile, table, tweet
from tests.compare import to_multiset, run_sql

HASHTAG_USAGE_SQL = f"""
    SELECT DISTINCT user_id, {shared.lower("h.text")}, {shared.DAY} > (SELECT max({shared.DAY}) FROM tweets) - 14
    FROM tweets, unnest(hashtag_entities) AS _(h) WHERE h.text IS NOT NULL"""
PROFILE_COUNTS_SQL = f"""
    SELECT user_id, followers_count, friends_count, favourites_count, statuses_count FROM {shared.LATEST_PROFILES}
    WHERE followers_count >= 0 AND friends_count >= 0 AND favourites_count >= 0 AND statuses_count >= 0
    ORDER BY user_id"""
DAILY_TWEETS_SQL = (
    f"SELECT report, {shared.DAY}, count(DISTINCT id) FROM tweets GROUP BY ALL"
)
ARTICLE_WORDS_SQL = f"""
    SELECT link, list_distinct(list_concat({shared.words("title")}, {shared.words("description")})) AS terms
    FROM ({news_sql.NEWS_LINK_HISTORY}) WHERE len(terms) > 0"""


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices("bcdfgklmnprstv", k=7)) for _ in range(count)]


def test_communities_have_correct_stats_and_high_modularity(
    spark, data_dir, sample_dir
):
    rows = estimates.hashtag_communities(spark, data_dir).collect()
    community_by_tag = {row.tag: row.community for row in rows}
    weight = Counter()
    internal_weight = Counter()
    members = defaultdict(set)
    for a, b, n, *_ in run_sql(data_dir, tweets_sql.HASHTAG_PAIRS):
        for tag in (a, b):
            weight[tag] += n
            internal_weight[tag] += n * (community_by_tag[a] == community_by_tag[b])
            members[community_by_tag[tag]].add(tag)
    assert to_multiset(rows) == to_multiset(
        (t, min(tags), len(tags), weight[t], internal_weight[t])
        for tags in members.values()
        for t in tags
    )
    if data_dir == sample_dir:
        expected_fraction = sum(
            (sum(weight[tag] for tag in tags) / weight.total()) ** 2
            for tags in members.values()
        )
        assert internal_weight.total() / weight.total() - expected_fraction >= 0.5


def test_detects_planted_communities_despite_bridge_edges(spark, either_size):
    cliques = [[f"{prefix}{n}" for n in range(5)] for prefix in "abc"]
    tag_lists = (
        cliques * 6 + [["a0", "b0"], ["b1", "c1"]] * 2 + [["alone"], [None, "a1"]]
    )
    tweets = table(
        spark, "tweets", [tweet(n, tags=tags) for n, tags in enumerate(tag_lists)]
    )
    result = communities.detect_hashtag_communities(tweets).select("tag", "community")
    assert to_multiset(result) == to_multiset(
        (tag, tags[0]) for tags in cliques for tag in tags
    )


def test_suggestions_exclude_used_tags_and_beat_popularity_baseline(
    spark, data_dir, sample_dir
):
    train_tags = defaultdict(set)
    test_tags = defaultdict(set)
    suggestions_by_user = defaultdict(list)
    for user, tag, held_out in run_sql(data_dir, HASHTAG_USAGE_SQL):
        (test_tags if held_out else train_tags)[user].add(tag)
    for row in estimates.hashtag_suggestions(spark, data_dir).orderBy("rank").collect():
        suggestions_by_user[row.user_id].append(row)
    user_counts = Counter(tag for tags in train_tags.values() for tag in tags)
    popular_tags = sorted(user_counts, key=lambda tag: (-user_counts[tag], tag))

    assert suggestions_by_user.keys() <= train_tags.keys()
    hits = baseline_hits = 0
    for user in train_tags:
        rows = suggestions_by_user[user]
        unused, tags = [tag for tag in popular_tags if tag not in train_tags[user]], {
            row.tag for row in rows
        }
        assert [row.rank for row in rows] == list(range(1, len(unused[:5]) + 1))
        assert len(tags) == len(rows) and tags <= set(unused)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
        hits += bool(test_tags[user] & tags)
        baseline_hits += bool(test_tags[user] & set(unused[:5]))
    assert hits > baseline_hits or data_dir != sample_dir


def test_suggestions_favor_similar_authors_and_return_all_candidates_below_limit(
    spark, either_size
):
    tag_lists = (
        [["bike", "helmet"]] * 6
        + [["cake", "oven"]] * 9
        + [["bike"], ["Bike", "helmet", "cake", "oven"]]
    )
    tweets = table(
        spark,
        "tweets",
        [tweet(n, tags=tags, user_id=n) for n, tags in enumerate(tag_lists)],
    )
    result = (
        suggestions.suggest_hashtags(tweets)
        .filter("user_id >= 15")
        .select("user_id", "rank", "tag")
    )
    assert to_multiset(result) == to_multiset(
        [(15, 1, "helmet"), (15, 2, "cake"), (15, 3, "oven")]
    )


def test_least_used_tag_can_determine_top_suggestion(spark):
    frequent_tags = ["cake", "oven", "flour", "sugar", "eggs"]
    tag_lists = (
        [frequent_tags] * 6
        + [["bike", "helmet"]] * 6
        + [[f"other{n % 10}"] for n in range(80)]
    )
    rows = [tweet(n, tags=tags, user_id=n) for n, tags in enumerate(tag_lists)]
    rows += [
        tweet(100 + n, tags=tags, user_id=100)
        for n, tags in enumerate([frequent_tags, frequent_tags, ["bike"]])
    ]
    result = suggestions.suggest_hashtags(table(spark, "tweets", rows))
    assert result.filter("user_id = 100 AND rank = 1").first().tag == "helmet"


def test_suggests_remaining_tags_to_author_with_thousands_of_tags(spark):
    used_tags = [f"tag{n}" for n in range(2 * suggestions.RANKS_PER_BLOCK + 1)]
    rows = [tweet(n, tags=used_tags, user_id=n) for n in range(2)] + [
        tweet(2, tags=[*used_tags, "rare", "rarer"], user_id=2)
    ]
    result = suggestions.suggest_hashtags(table(spark, "tweets", rows)).select(
        "user_id", "tag"
    )
    assert to_multiset(result) == to_multiset(
        (user, tag) for user in range(2) for tag in ("rare", "rarer")
    )


def test_segments_are_compact_with_correct_centroid_distances(
    spark, data_dir, sample_dir
):
    rows = estimates.author_segments(spark, data_dir).orderBy("user_id").collect()
    users = run_sql(data_dir, PROFILE_COUNTS_SQL)
    assert [row.user_id for row in rows] == [user[0] for user in users]
    log_counts = np.log1p([user[1:] for user in users])
    points = (log_counts - log_counts.mean(axis=0)) / np.where(
        np.ptp(log_counts, axis=0) > 0, log_counts.std(axis=0), np.inf
    )
    labels = np.array([row.segment for row in rows])
    centroid_distances = {
        s: np.linalg.norm(points - points[labels == s].mean(axis=0), axis=1)
        for s in set(labels)
    }
    assigned_distances = np.array(
        [centroid_distances[s][i] for i, s in enumerate(labels)]
    )

    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert (
        np.mean(
            assigned_distances
            <= np.min(list(centroid_distances.values()), axis=0) + 1e-9
        )
        >= 0.95
    )
    if data_dir == sample_dir:
        assert set(labels) == set(range(5)) and np.mean(assigned_distances**2) <= 2.4


def test_authors_with_identical_features_share_one_segment(spark):
    author = profile(**dict.fromkeys(segments.FEATURE_COLUMNS, 7))
    tweets = table(
        spark,
        "tweets",
        [tweet(n, user_id=n, author=author) for n in range(3)] + [tweet(9, user_id=9)],
    )
    assert to_multiset(segments.segment_authors(tweets)) == to_multiset(
        (n, 0, 0.0) for n in range(3)
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, sample_dir):
    actual = Counter(
        {
            (report, day.toordinal()): n
            for report, day, n in run_sql(data_dir, DAILY_TWEETS_SQL)
        }
    )
    result = estimates.daily_volume_forecast(spark, data_dir)
    rows = {(row.report, row.day.toordinal()): row for row in result.collect()}
    last_day = max(day for _, day in actual)
    assert rows.keys() == {
        (report, last_day - offset) for report, _ in actual for offset in range(7)
    }
    assert all(
        row.actual == actual[key] and 0 <= row.forecast < np.inf
        for key, row in rows.items()
    )
    error = sum(abs(row.forecast - row.actual) for row in rows.values())
    naive_error = sum(
        abs(actual[report, day - 7] - actual[report, day]) for report, day in rows
    )
    assert error < naive_error or data_dir != sample_dir


@pytest.mark.parametrize("n_days", [3, 9, 30])
def test_held_out_days_do_not_leak_into_forecast(spark, n_days):
    base_rows = [
        tweet(day * 10 + n, day)
        for day in range(1, n_days + 1)
        for n in range(1 + day % 7)
    ]
    spike_rows = [tweet(1000 + n, n_days - 1) for n in range(50)]
    base_df, spike_df = (
        forecast.forecast_volume(table(spark, "tweets", rows))
        for rows in (base_rows, base_rows + spike_rows)
    )
    assert to_multiset(base_df.drop("actual")) == to_multiset(spike_df.drop("actual"))
    assert base_df.count() == min(n_days, 7)


def test_forecast_uses_long_term_history(spark):
    rows = [
        tweet(day * 10 + n, day)
        for day in range(1, 101)
        for n in range(5 if day <= 60 else 1)
    ]
    result = forecast.forecast_volume(table(spark, "tweets", rows), half_life_days=1000)
    assert to_multiset(result.select("forecast")) == {(5.0,): 7}


def test_category_model_predicts_only_training_labels_and_meets_accuracy_threshold(
    spark, data_dir, sample_dir
):
    rows = estimates.news_category_model(spark, data_dir).collect()
    splits_sql = f"""
        SELECT link, CASE WHEN coalesce(category, '') = '' THEN 'unlabelled'
            WHEN first_day > (SELECT max(file_day) FROM rss_lines) - 14 THEN 'test' ELSE 'train' END,
            nullif(lower(category), '')
        FROM ({news_sql.NEWS_LINK_HISTORY})"""
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        run_sql(data_dir, splits_sql)
    )
    assert {row.predicted for row in rows} <= {
        row.label for row in rows if row.split == "train"
    }
    if data_dir == sample_dir:
        assert (
            np.mean([row.predicted == row.label for row in rows if row.split == "test"])
            >= 0.7
        )


def test_saved_model_scores_new_data_without_test_label_leakage(spark, tmp_path):
    def make_news_df(*articles: tuple):
        lines = [
            (item(title, link=title, rss_category=label), march_date(day))
            for title, label, day in articles
        ]
        return table(spark, "rss_lines", lines)

    training = [
        ("goal match", "Sport", 1),
        ("match referee", "sport", 1),
        ("vote senate", "politics", 1),
    ]
    mislabelled = [(f"goal {n}", "weather", 30) for n in range(5)]
    result = news_text.train_category_model(
        make_news_df(*training, *mislabelled), str(tmp_path)
    )
    assert {
        row.predicted for row in result.predictions.filter("split = 'test'").collect()
    } == {"sport"}
    assert result.test_accuracy == 0
    assert news_text.predict_categories(
        make_news_df(("senate", None, 99)), str(tmp_path)
    ).first() == ("senate", "politics")
    for name, train_rows, expected_label in [
        ("none", [], None),
        ("one", training[:1], "sport"),
    ]:
        predictions = news_text.train_category_model(
            make_news_df(*train_rows, *mislabelled), f"{tmp_path}/{name}"
        ).predictions
        assert {row.predicted for row in predictions.collect()} == {expected_label}


def test_topics_are_balanced_and_coherent(spark, data_dir, sample_dir):
    terms = dict(run_sql(data_dir, ARTICLE_WORDS_SQL))
    rows = estimates.news_topics(spark, data_dir).collect()
    sizes = Counter(row.topic for row in rows)
    topic_doc_freq = Counter(
        (row.topic, term) for row in rows for term in terms[row.link]
    )
    topic_summaries = {(row.topic, row.top_words) for row in rows}

    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (link, len(words)) for link, words in terms.items()
    )
    assert len(topic_summaries) == len(sizes) and set(sizes) <= set(range(10))
    for topic, top_words in topic_summaries:
        assert len(top_words.split()) <= 10 and all(
            topic_doc_freq[topic, word] for word in top_words.split()
        )
    if data_dir == sample_dir:
        doc_freq = Counter(term for words in terms.values() for term in words)
        intra_overlap, total_overlap, intra_pairs = (
            sum(comb(n, 2) for n in counts.values())
            for counts in (topic_doc_freq, doc_freq, sizes)
        )
        assert intra_overlap / intra_pairs >= 1.5 * (total_overlap - intra_overlap) / (
            comb(len(rows), 2) - intra_pairs
        )
        assert max(sizes.values()) <= len(rows) / 2


def test_similar_words_ranks_word_with_same_context_first(spark, either_size):
    rng = random.Random(4)
    filler = generate_random_words(rng, 30)
    phrases = [f"ride your {word} uphill fast" for word in ("bike", "bicycle", "bikes")]
    phrases += [f"bake your {word} with flour" for word in ("cake", "bread")]
    texts = [
        " ".join([*rng.sample(filler, 3), phrase, *rng.sample(filler, 3)])
        for phrase in phrases * 12
    ]
    tweets = table(
        spark,
        "tweets",
        [tweet(n, text=text) for n, text in enumerate([*texts[:30], "", None])],
    )
    news = table(
        spark,
        "rss_lines",
        [(item(text, description=""), march_date(1)) for text in texts[30:]],
    )

    result = expansion.find_similar_words(
        tweets, news, create_watch_words_df(spark, ["BIKE", "c_ke", "unseen", "%", ""])
    )
    assert to_multiset(result.filter("rank = 1").select("word", "term")) == to_multiset(
        [("BIKE", "bicycle"), ("c_ke", "bread")]
    )


def test_near_duplicate_articles_and_their_tweets_form_one_story(spark, either_size):
    rng = random.Random(6)
    body = generate_random_words(rng, 40)
    headline = "Harbour bridge closes after storm"

    def make_article(
        name: str, day: int, title: str | None = None, words: list[str] | None = None
    ) -> tuple:
        text = " ".join(words or generate_random_words(rng, 40))
        line = item(title, description=text, link=f"https://{name}", rss_source=name)
        return line, march_date(day)

    related = [
        make_article("a", 1, headline, body),
        make_article("b", 2, headline.upper() + "!", sorted(body[5:])),
        make_article("c", 4, "Bridge shut", body[:38] + ["says", "mayor"]),
    ]
    unrelated = [
        make_article("anniversary", 30, headline),
        make_article("untitled", 1),
        make_article("short", 1, "Storm", ["now"]),
    ]
    unrelated += [
        make_article(f"column{day}", day, "Your daily weather outlook")
        for day in range(1, 11)
    ]
    texts = [
        "see https://c",
        f"RT @a: {headline} #storm",
        "harbour bridge",
        "https://unknown",
        None,
    ]
    tweets = table(
        spark, "tweets", [tweet(n, 3, text=text) for n, text in enumerate(texts)] * 2
    )

    members = stories.build_story_members(
        tweets, table(spark, "rss_lines", (related + unrelated) * 2)
    )
    rows = stories.with_story_stats(members).collect()

    story = [row for row in rows if row.story == "https://a"]
    assert sorted(row.item for row in story) == [
        "0",
        "1",
        "https://a",
        "https://b",
        "https://c",
    ]
    assert {row[-6:] for row in story} == {
        (headline, march_date(1), march_date(4), 2, 3, 4)
    }
    assert [row.story == row.item for row in rows if row not in story] == [True] * len(
        unrelated
    )


def test_month_long_event_forms_one_story(spark):
    body = " ".join(generate_random_words(random.Random(7), 40))
    lines = [
        (item(description=body, link=f"{day}/{feed}"), march_date(day))
        for day in range(1, 31)
        for feed in "abc"
    ]
    members = stories.build_story_members(
        table(spark, "tweets", []), table(spark, "rss_lines", lines)
    )
    assert to_multiset(members.select("story")) == {("1/a",): 90}


@pytest.mark.parametrize(("min_words", "n_members"), [(2, 2), (3, 1)])
def test_headline_match_requires_min_words(spark, min_words, n_members):
    lines = table(
        spark, "rss_lines", [(item("Bridge closes", link="https://a"), march_date(1))]
    )
    tweets = table(spark, "tweets", [tweet(1, 1, text="bridge closes")])
    assert to_multiset(
        stories.build_story_members(tweets, lines, min_words).select("story")
    ) == {("https://a",): n_members}


def test_listing_sample_is_uniform_and_ignores_duplicates_and_row_order(
    spark, either_size
):
    rows = [tweet(2**60 + n, text="b\tc") for n in range(600)] + [
        tweet(1, report="small"),
        tweet(2, report="small"),
    ]
    duplicates = [row | {"text": "z"} for row in rows[:50]] * 20
    sample = sample_tweet_listing(table(spark, "tweets", rows))
    assert to_multiset(sample) == to_multiset(
        sample_tweet_listing(table(spark, "tweets", duplicates + rows[::-1]))
    )
    assert to_multiset(sample.drop("id")) == {
        ("searches/bikes", "b c", 600): 100,
        ("small", None, 2): 2,
    }
    assert 35 <= sample.filter(sample.id.between(2**60, 2**60 + 299)).count() <= 65
