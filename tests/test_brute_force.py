"""Queries without a SQL statement, checked against the plain-Python versions in brute.py."""

import datetime as dt
import os

import pytest

from poststream.plans import message_log, post_table
from tests import brute


def utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    root = os.path.join(data_root, request.param)
    rows = brute.messages(root)
    return root, rows, brute.posts(rows)


def test_post_versions_latest(spark, case):
    root, _, table = case
    got = {r.post_id: r for r in message_log.post_versions_latest(spark, root).collect()}
    assert set(got) == set(table)
    for pid, p in table.items():
        g = got[pid]
        assert (g.author_id, g.lang, g.text, g.like_count, g.copies) == (
            p["author_id"], p["lang"], p["text"], p["like_count"], p["copies"]
        ), pid
        assert utc(g.first_published) == utc(p["first_published"])


def test_engagement_by_author(spark, case):
    root, _, table = case
    got = {r.author_id: (r.posts, r.likes, r.replies, r.reposts, r.impressions, r.likes_per_post)
           for r in post_table.engagement_by_author(spark, root).collect()}
    want = brute.engagement(table)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k][:5] == v[:5]
        assert got[k][5] == pytest.approx(v[5])


def test_hashtag_counts_hourly(spark, case):
    root, _, table = case
    got = {(utc(r.hour), r.tag): (r.posts, r.authors) for r in post_table.hashtag_counts_hourly(spark, root).collect()}
    want = {(utc(h), t): v for (h, t), v in brute.hashtag_hourly(table).items()}
    assert got == want


def test_mention_counts(spark, case):
    root, _, table = case
    got = {r.handle: (r.posts, r.authors) for r in post_table.mention_counts(spark, root).collect()}
    assert got == brute.mention_counts(table)


def test_token_frequencies(spark, case):
    root, _, table = case
    got = {(r.lang, r.token): (r.occurrences, r.posts) for r in post_table.token_frequencies_by_lang(spark, root).collect()}
    assert got == brute.token_frequencies(table)


def test_language_mix(spark, case):
    root, _, table = case
    got = {(utc(r.hour), r.lang): (r.posts, r.share) for r in post_table.language_mix_hourly(spark, root).collect()}
    want = {(utc(h), l): v for (h, l), v in brute.language_mix(table).items()}
    assert got.keys() == want.keys()
    for k, (n, s) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(s)


def test_sensitive_share(spark, case):
    root, _, table = case
    got = {(r.day, r.lang): (r.posts, r.flagged, r.unknown, r.share) for r in post_table.sensitive_share_daily(spark, root).collect()}
    want = brute.sensitive_share(table)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k][:3] == v[:3]
        assert (got[k][3] is None and v[3] is None) or got[k][3] == pytest.approx(v[3])


def test_top_liked_posts(spark, case):
    root, _, table = case
    got = {(r.day, r.rank): (r.post_id, r.author_id, r.like_count) for r in post_table.top_liked_posts_daily(spark, root).collect()}
    assert got == brute.top_liked(table)


def test_exact_duplicate_texts(spark, case):
    root, _, table = case
    got = {r.text_hash: (r.posts, r.authors, r.first_post_id) for r in post_table.exact_duplicate_texts(spark, root).collect()}
    assert got == brute.exact_duplicates(table)


def test_approx_distinct_authors(spark, case):
    root, rows, _ = case
    exact = {(g, utc(p)): n for (g, p), n in brute.distinct_authors(rows).items()}
    got = {(r.grain, utc(r.period)): r.authors_estimate for r in message_log.approx_distinct_authors_hourly(spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n, k
        else:
            assert abs(got[k] - n) <= 0.05 * n, k


def test_like_quantiles(spark, case):
    root, _, table = case
    by_lang = {}
    for p in table.values():
        if p["like_count"] is not None:
            by_lang.setdefault(p["lang"], []).append(p["like_count"])
    for r in post_table.approx_like_quantiles_by_lang(spark, root).collect():
        values = by_lang[r.lang]
        assert r.posts == len(values)
        lo, hi = brute.rank_bounds(values, r.q)
        assert lo <= r.like_estimate <= hi, (r.lang, r.q)


def test_trending_hashtags(spark, case):
    root, _, table = case
    got = {(r.tag, utc(r.hour)): (r.posts, r.baseline) for r in post_table.trending_hashtags(spark, root).collect()}
    want = {(t, utc(h)): v for (t, h), v in brute.trending(table).items()}
    assert got.keys() == want.keys()
    for k, (n, b) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(b)


def test_top_hashtags_daily(spark, case):
    root, _, table = case
    got = {(r.day, r.rank): (r.tag, r.posts) for r in post_table.top_hashtags_daily(spark, root).collect()}
    assert got == brute.top_tags(table)


def test_hashtag_cooccurrence(spark, case):
    root, _, table = case
    got = {(r.tag_a, r.tag_b): r.posts for r in post_table.hashtag_cooccurrence(spark, root).collect()}
    assert got == brute.cooccurrence(table)


def test_author_cohort_retention(spark, case):
    root, _, table = case
    got = {(r.cohort_day, r.day_offset): (r.cohort_size, r.active) for r in post_table.author_cohort_retention(spark, root).collect()}
    assert got == brute.cohorts(table)


def test_top_authors(spark, case):
    root, rows, table = case
    got = {r.rank: (r.author_id, r.posts, r.deliveries, r.share) for r in post_table.top_authors_by_posts(spark, root).collect()}
    want = brute.top_authors(rows, table)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k][:3] == v[:3] and got[k][3] == pytest.approx(v[3])


def test_redelivery_stats(spark, case):
    root, rows, _ = case
    got = {utc(r.hour): (r.deliveries, r.first_deliveries, r.redeliveries, r.republished_posts)
           for r in message_log.redelivery_stats_hourly(spark, root).collect()}
    assert got == {utc(h): v for h, v in brute.redelivery(rows).items()}


def test_attribute_mismatch(spark, case):
    from collections import Counter

    root, rows, _ = case
    got = Counter((r.message_id, utc(r.publish_time), r.problem) for r in message_log.message_attribute_mismatch(spark, root).collect())
    want = Counter({(m, utc(t), p): n for (m, t, p), n in brute.attribute_mismatch(rows).items()})
    assert got == want


def test_minute_count_anomalies(spark, case):
    root, rows, _ = case
    got = {int(r.minute.timestamp()) // 60: (r.posts, r.trailing_mean, r.trailing_sd)
           for r in message_log.minute_count_anomalies(spark, root).collect()}
    want = brute.anomalies(rows)
    assert got.keys() == want.keys()
    for k, (n, mean, sd) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(mean) and got[k][2] == pytest.approx(sd, abs=1e-9)


@pytest.fixture(scope="module")
def feed_case(case):
    root, rows, table = case
    return root, brute.responses(root), brute.rules(root), rows, table


def test_apply_rule_history(spark, feed_case):
    from collections import Counter

    from poststream.plans import feed

    root, resp, rule_set, _, _ = feed_case
    got = Counter((r.post_id, utc(r.created_at), r.rule_id, r.stream_rule) for r in feed.apply_rule_history(spark, root).collect())
    want = Counter({(p, utc(t), rid, text): n for (p, t, rid, text), n in brute.apply_history(resp, rule_set).items()})
    assert got == want


def test_rule_backtest(spark, feed_case):
    from poststream.plans import feed

    root, resp, rule_set, _, _ = feed_case
    got = {(r.rule_id, r.day): (r.matches, r.authors) for r in feed.rule_backtest(spark, root).collect()}
    assert got == brute.backtest(resp, rule_set)


def test_rule_tag_audit(spark, feed_case):
    from poststream.plans import feed

    root, _, rule_set, rows, _ = feed_case
    got = {(r.day, r.outcome): r.deliveries for r in feed.rule_tag_audit(spark, root).collect()}
    assert got == brute.rule_audit(rows, rule_set)


def test_feed_to_message_log(spark, feed_case):
    from collections import Counter

    from poststream.plans import feed

    root, resp, _, _, _ = feed_case
    got = Counter(tuple(r) for r in feed.feed_to_message_log(spark, root).collect())
    assert got == brute.feed_messages(resp, "solar power")


def test_authors_by_location(spark, case):
    from poststream.plans import feed

    root, _, _ = case
    got = {r.location: (r.authors, r.verified_authors) for r in feed.authors_by_location(spark, root).collect()}
    assert got == brute.by_location(brute.current_profiles(brute.profiles(root)))


def test_mention_edges_resolved(spark, case):
    root, _, table = case
    got = {(r.post_id, r.handle): (r.author_id, r.mentioned_id, r.ambiguous)
           for r in post_table.mention_edges_resolved(spark, root).collect()}
    assert got == brute.mention_edges(table, brute.current_profiles(brute.profiles(root)))


def test_counts_backfill_merge(spark, case):
    from poststream.plans import counts_table

    root, _, _ = case
    merged = {r.timestamp: (r.num_tweets, r.source) for r in counts_table.counts_backfill_merge(spark, root).collect()}
    new = {r.timestamp: r.num_tweets for r in message_log.posts_per_minute(spark, root).collect()}
    old = {r.timestamp: str(r.num_tweets) for r in counts_table.counts_table_final(spark, root).collect()}
    want = {t: (n, "kept") for t, n in old.items()}
    want.update({t: (n, "recomputed") for t, n in new.items()})
    assert merged == want


def test_approx_delay_quantiles(spark, case):
    root, rows, _ = case
    by_day = {}
    for r in rows:
        d = (r["received_at"] - r["publish_time"]).total_seconds()
        by_day.setdefault(brute.day(r["publish_time"]), []).append(d)
    got = message_log.approx_delay_quantiles(spark, root).collect()
    assert {(r.day, r.q) for r in got} == {(d, q) for d in by_day for q in (0.5, 0.9, 0.99)}
    for r in got:
        lo, hi = brute.rank_bounds(by_day[r.day], r.q)
        assert lo - 1e-6 <= r.delay_estimate <= hi + 1e-6, (r.day, r.q)
