"""Queries over landed feed responses, the rule history and author profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poststream.functions import payload as P
from poststream.operators import authors, feed, rules
from poststream.operators.parsing import parsed_messages
from poststream.schemas import (
    FEED_RESPONSES_POSTS,
    FEED_RESPONSES_AUTHORS,
    FEED_RESPONSES_ENVELOPE,
    FEED_RESPONSES_REFERENCES,
    FEED_RESPONSES_UNWRAP,
)
from poststream.sources import read_author_profiles, read_feed_responses, read_post_messages, read_stream_rules

DEFAULT_RULE = "solar power"


def _envelopes(spark: SparkSession, root: str) -> DataFrame:
    return read_feed_responses(spark, root, FEED_RESPONSES_ENVELOPE)


def feed_errors(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_errors(_envelopes(spark, root))


def feed_error_summary(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_error_summary(feed.feed_errors(_envelopes(spark, root)))


def unwrap_posts(spark: SparkSession, root: str) -> DataFrame:
    return feed.unwrap_posts(read_feed_responses(spark, root, FEED_RESPONSES_UNWRAP))


def expand_authors(spark: SparkSession, root: str) -> DataFrame:
    return feed.expand_authors(read_feed_responses(spark, root, FEED_RESPONSES_AUTHORS))


def expand_references(spark: SparkSession, root: str) -> DataFrame:
    return feed.expand_references(read_feed_responses(spark, root, FEED_RESPONSES_REFERENCES))


def response_user_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return feed.response_user_mismatch(_envelopes(spark, root))


def dedup_feed_responses(spark: SparkSession, root: str) -> DataFrame:
    return feed.first_landings(read_feed_responses(spark, root))


def feed_to_message_log(spark: SparkSession, root: str, rule: str = DEFAULT_RULE) -> DataFrame:
    """Posts of the landed feed that match ``rule``, as they are published to the log."""
    return feed.feed_to_messages(read_feed_responses(spark, root), rule)


def apply_rule_history(spark: SparkSession, root: str) -> DataFrame:
    return rules.apply_rule_history(read_feed_responses(spark, root), read_stream_rules(spark, root))


def rule_backtest(spark: SparkSession, root: str) -> DataFrame:
    return rules.rule_backtest(read_feed_responses(spark, root), read_stream_rules(spark, root))


def rule_tag_audit(spark: SparkSession, root: str) -> DataFrame:
    objects = parsed_messages(read_post_messages(spark, root)).filter(F.col("kind") == "object").select(
        "publish_time", P.json_string(F.col("payload"), "$.stream_rule").alias("stream_rule")
    )
    return rules.rule_tag_audit(objects, read_stream_rules(spark, root))


def author_profile_latest(spark: SparkSession, root: str) -> DataFrame:
    return authors.author_profile_latest(read_author_profiles(spark, root))


def author_profile_history(spark: SparkSession, root: str) -> DataFrame:
    return authors.author_profile_history(read_author_profiles(spark, root))


def follower_growth(spark: SparkSession, root: str) -> DataFrame:
    return authors.follower_growth(read_author_profiles(spark, root))


def authors_by_location(spark: SparkSession, root: str) -> DataFrame:
    return authors.authors_by_location(authors.author_profile_latest(read_author_profiles(spark, root)))


def posts_with_author_profile_asof(spark: SparkSession, root: str) -> DataFrame:
    return authors.posts_with_author_profile_asof(read_feed_responses(spark, root), read_author_profiles(spark, root))


def late_author_expansion(spark: SparkSession, root: str) -> DataFrame:
    """Landed posts with the first profile of their author that arrives within a day."""
    responses = read_feed_responses(spark, root, FEED_RESPONSES_POSTS)
    return authors.expand_late_authors(responses, read_author_profiles(spark, root))


def enrich_messages_with_authors(spark: SparkSession, root: str) -> DataFrame:
    dimension = authors.author_profile_latest(read_author_profiles(spark, root))
    return authors.enrich_with_authors(parsed_messages(read_post_messages(spark, root)), dimension)


def author_sessions(spark: SparkSession, root: str) -> DataFrame:
    return authors.author_sessions(read_post_messages(spark, root))


# DuckDB statements of what the feed queries return, over the tables as views.
FEED_ERRORS_SQL = """
SELECT source_file, line_no, received_at, CAST(i AS INTEGER) AS position,
       errors[i + 1].title AS title, errors[i + 1].detail AS detail,
       errors[i + 1].resource_id AS resource_id, errors[i + 1].type AS type,
       data IS NOT NULL AS has_post
FROM (SELECT *, unnest(range(len(errors))) AS i FROM feed_responses WHERE errors IS NOT NULL)
"""

FEED_ERROR_SUMMARY_SQL = """
WITH e AS (
    SELECT source_file, line_no, received_at, data IS NOT NULL AS has_post, errors[i + 1].title AS title
    FROM (SELECT *, unnest(range(len(errors))) AS i FROM feed_responses WHERE errors IS NOT NULL)
)
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, title, has_post, count(*) AS errors,
       count(DISTINCT (source_file, line_no)) AS responses
FROM e GROUP BY 1, 2, 3
"""

UNWRAP_POSTS_SQL = """
SELECT data.id AS id, data.text AS text, data.author_id AS author_id, data.created_at AS created_at,
       data.lang AS lang, data.possibly_sensitive AS possibly_sensitive,
       data.organic_metrics.like_count AS like_count,
       data.non_public_metrics.impression_count AS impression_count,
       CAST(coalesce(len(data.referenced_tweets), 0) AS INTEGER) AS n_references,
       includes.users[1].id AS user_id, includes.users[1].username AS username
FROM feed_responses WHERE data IS NOT NULL
"""

EXPAND_AUTHORS_SQL = """
WITH r AS (
    SELECT data.id AS post_id, data.author_id AS author_id, includes.users AS users,
           list_position(list_transform(includes.users, lambda u: u.id), data.author_id) AS pos
    FROM feed_responses WHERE data IS NOT NULL AND data.author_id IS NOT NULL
)
SELECT post_id, author_id, users[pos].username AS username, users[pos].verified AS verified,
       users[pos].public_metrics.followers_count AS followers_count, coalesce(pos = 1, false) AS author_first
FROM r
"""

RESPONSE_USER_MISMATCH_SQL = """
WITH r AS (
    SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, includes.users AS users,
           list_position(list_transform(includes.users, lambda u: u.id), data.author_id) AS pos
    FROM feed_responses WHERE data IS NOT NULL
)
SELECT day,
       CASE WHEN users IS NULL OR len(users) = 0 THEN 'no_users'
            WHEN pos = 1 THEN 'author_first'
            WHEN pos > 1 THEN 'author_later'
            ELSE 'author_absent' END AS match_case,
       count(*) AS responses
FROM r GROUP BY 1, 2
"""

DEDUP_FEED_RESPONSES_SQL = """
SELECT data.id AS post_id,
       arg_min(source_file, (received_at, source_file, line_no)) AS source_file,
       arg_min(line_no, (received_at, source_file, line_no)) AS line_no,
       min(received_at) AS received_at,
       count(*) AS landings
FROM feed_responses WHERE data.id IS NOT NULL
GROUP BY data.id
"""

EXPAND_REFERENCES_SQL = """
WITH known AS (
    SELECT data.id AS ref_id, arg_max_null(data.author_id, (received_at, source_file, line_no)) AS ref_author_id
    FROM feed_responses WHERE data.id IS NOT NULL GROUP BY data.id
),
refs AS (
    SELECT data.id AS post_id, CAST(i AS INTEGER) AS position,
           data.referenced_tweets[i + 1].type AS ref_type, data.referenced_tweets[i + 1].id AS ref_id
    FROM (SELECT *, unnest(range(len(data.referenced_tweets))) AS i
          FROM feed_responses WHERE data IS NOT NULL AND data.referenced_tweets IS NOT NULL)
)
SELECT r.post_id, r.position, r.ref_type, r.ref_id, k.ref_id IS NOT NULL AS resolved, k.ref_author_id
FROM refs r LEFT JOIN known k ON r.ref_id = k.ref_id
"""

AUTHOR_PROFILE_LATEST_SQL = """
WITH ranked AS (
    SELECT *, (observed_at, public_metrics.followers_count IS NOT NULL, public_metrics.followers_count,
               username, name, location IS NOT NULL, location, verified IS NOT NULL, verified) AS k
    FROM author_profiles
)
SELECT id,
       arg_max_null(username, k) AS username,
       arg_max_null(name, k) AS name,
       arg_max_null(location, k) AS location,
       arg_max_null(verified, k) AS verified,
       arg_max_null(public_metrics.followers_count, k) AS followers_count,
       max(observed_at) AS observed_at,
       count(*) AS snapshots
FROM ranked GROUP BY id
"""

AUTHOR_PROFILE_HISTORY_SQL = """
WITH triples AS (SELECT DISTINCT id, observed_at, username, location FROM author_profiles),
ordered AS (
    SELECT *, lag(username) OVER w AS prev_user, lag(location) OVER w AS prev_loc, row_number() OVER w AS rn
    FROM triples
    WINDOW w AS (PARTITION BY id ORDER BY observed_at, username NULLS FIRST, location NULLS FIRST)
),
starts AS (
    SELECT * FROM ordered
    WHERE rn = 1 OR prev_user IS DISTINCT FROM username OR prev_loc IS DISTINCT FROM location
)
SELECT id, username, location, observed_at AS valid_from,
       lead(observed_at) OVER (PARTITION BY id ORDER BY observed_at, username NULLS FIRST, location NULLS FIRST)
           AS valid_to
FROM starts
"""

FOLLOWER_GROWTH_SQL = """
WITH s AS (
    SELECT id,
           arg_min_null(public_metrics.followers_count,
                        (observed_at, coalesce(-public_metrics.followers_count, 9223372036854775807))) AS first_followers,
           min(observed_at) AS first_at,
           arg_max_null(public_metrics.followers_count,
                        (observed_at, public_metrics.followers_count IS NOT NULL, public_metrics.followers_count))
               AS last_followers,
           max(observed_at) AS last_at
    FROM author_profiles GROUP BY id
)
SELECT id, first_followers, last_followers, last_followers - first_followers AS growth,
       (epoch_us(last_at) - epoch_us(first_at)) / 86400000000.0 AS days
FROM s WHERE first_followers IS NOT NULL OR last_followers IS NOT NULL
"""

AUTHOR_SESSIONS_SQL = """
WITH decoded AS (SELECT *, try(decode(value)) AS s FROM post_messages),
checked AS (
    SELECT *, s IS NOT NULL AND coalesce(json_valid(s), false)
              AND NOT regexp_matches(regexp_replace(s, '"(\\\\.|[^"\\\\])*"', '""', 'g'),
                                     '(NaN|Infinity|,[ \\t\\n\\r]*[\\]}])') AS valid
    FROM decoded
),
firsts AS (
    SELECT message_id,
           arg_min({'p': publish_time, 'v': valid, 'a': attributes['author_id']}, received_at) AS r
    FROM checked GROUP BY message_id
),
rows AS (SELECT message_id, r.p AS publish_time, r.a AS author_id FROM firsts WHERE r.v AND r.a IS NOT NULL),
flagged AS (
    SELECT *, CASE WHEN lag(publish_time) OVER w IS NULL
                     OR publish_time > lag(publish_time) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
    FROM rows WINDOW w AS (PARTITION BY author_id ORDER BY publish_time, message_id)
),
numbered AS (
    SELECT *, sum(st) OVER (PARTITION BY author_id ORDER BY publish_time, message_id ROWS UNBOUNDED PRECEDING) AS sid
    FROM flagged
)
SELECT author_id, min(publish_time) AS session_start, max(publish_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS messages
FROM numbered GROUP BY author_id, sid
"""

POSTS_WITH_AUTHOR_PROFILE_ASOF_SQL = """
WITH posts AS (
    SELECT data.id AS post_id, data.author_id AS author_id, try_cast(data.created_at AS TIMESTAMPTZ) AS t
    FROM feed_responses WHERE data.id IS NOT NULL AND data.author_id IS NOT NULL
),
timeline AS (
    SELECT post_id, author_id, t, 1 AS side, NULL AS f, NULL AS u, NULL AS snap FROM posts WHERE t IS NOT NULL
    UNION ALL
    SELECT NULL, id, observed_at, 0, public_metrics.followers_count, username,
           {'username': username, 'followers_count': public_metrics.followers_count, 'observed_at': observed_at}
    FROM author_profiles
),
carried AS (
    SELECT *, last_value(snap IGNORE NULLS) OVER (
        PARTITION BY author_id ORDER BY t NULLS FIRST, side, f NULLS FIRST, u NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur
    FROM timeline
)
SELECT post_id, author_id, t AS created_at, cur.username AS username, cur.followers_count AS followers_count,
       cur.observed_at AS observed_at
FROM carried WHERE side = 1
UNION ALL
SELECT post_id, author_id, NULL, NULL, NULL, NULL FROM posts WHERE t IS NULL
"""

LATE_AUTHOR_EXPANSION_SQL = """
WITH posts AS (
    SELECT row_number() OVER () AS landing, data.id AS post_id, data.author_id, received_at
    FROM feed_responses WHERE data.id IS NOT NULL AND data.author_id IS NOT NULL
),
matched AS (
    SELECT p.*, a.username, a.public_metrics.followers_count AS followers_count, a.observed_at,
           row_number() OVER (PARTITION BY landing ORDER BY a.observed_at, a.public_metrics.followers_count DESC NULLS LAST,
                              a.username DESC NULLS LAST) AS place
    FROM posts p LEFT JOIN author_profiles a
      ON a.id = p.author_id AND a.observed_at >= p.received_at AND a.observed_at <= p.received_at + INTERVAL 24 HOUR
)
SELECT post_id, author_id, received_at, username, followers_count, observed_at FROM matched WHERE place = 1
"""
