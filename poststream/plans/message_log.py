"""Queries over the message log (``post_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poststream.operators import backlog, delivery, lateness, parsing, posts
from poststream.sources import read_post_messages


def posts_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages per one-minute publish window over the whole log, as counts-table rows."""
    return delivery.posts_per_minute(read_post_messages(spark, root))


def parsed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages holding one strict JSON value, with the kind of that value."""
    return parsing.parsed_messages(read_post_messages(spark, root)).select(
        "message_id", "publish_time", "received_at", "kind"
    )


def dead_letter_routing(spark: SparkSession, root: str) -> DataFrame:
    """Messages that are not UTF-8 JSON, with the reason and the minute they are filed under."""
    return parsing.dead_letters(read_post_messages(spark, root)).select(
        "message_id", "reason", "window_start", "payload_bytes"
    )


def post_versions_latest(spark: SparkSession, root: str) -> DataFrame:
    """The post table: latest published version of every post id."""
    return posts.posts(read_post_messages(spark, root)).select(
        "post_id", "author_id", "lang", "text", "like_count", "first_published", "copies"
    )


def dedup_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each message once: its first arrival and the number of deliveries."""
    return delivery.first_deliveries(read_post_messages(spark, root))


def distinct_authors_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return delivery.distinct_authors_per_minute(read_post_messages(spark, root))


def sliding_window_counts(spark: SparkSession, root: str) -> DataFrame:
    return delivery.sliding_window_counts(read_post_messages(spark, root))


def arrival_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    return delivery.arrival_delay_stats(read_post_messages(spark, root))


def approx_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return delivery.approx_delay_quantiles(read_post_messages(spark, root))


def approx_distinct_authors_hourly(spark: SparkSession, root: str) -> DataFrame:
    return delivery.approx_distinct_authors(read_post_messages(spark, root))


def dead_letter_summary_hourly(spark: SparkSession, root: str) -> DataFrame:
    return delivery.dead_letter_summary_hourly(read_post_messages(spark, root))


def redelivery_stats_hourly(spark: SparkSession, root: str) -> DataFrame:
    return delivery.redelivery_stats_hourly(read_post_messages(spark, root))


def message_attribute_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return delivery.message_attribute_mismatch(read_post_messages(spark, root))


def messages_per_rule_daily(spark: SparkSession, root: str) -> DataFrame:
    return delivery.messages_per_rule_daily(read_post_messages(spark, root))


def unread_messages_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Messages waiting in the log at each minute, and the age of the oldest."""
    return backlog.unread_messages_by_minute(read_post_messages(spark, root))


def minute_count_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return delivery.minute_count_anomalies(read_post_messages(spark, root))


def lateness_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each valid delivery labelled on_time, late or dropped for the streamed minute count."""
    return lateness.lateness_labels(read_post_messages(spark, root)).select(
        "message_id", "publish_time", "received_at", "window_start", "label"
    )


def count_panes(spark: SparkSession, root: str) -> DataFrame:
    """Every pane of the per-minute count: the on-time count and one running total per late row."""
    return lateness.count_panes(lateness.lateness_labels(read_post_messages(spark, root)))


def message_log_to_minute_counts(spark: SparkSession, root: str) -> DataFrame:
    """Final state of the streamed minute count with the 600 s lateness cutoff."""
    return lateness.streamed_minute_counts(lateness.lateness_labels(read_post_messages(spark, root)))


def lateness_share_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Share of valid messages per publish hour that arrive late or past the allowed lateness."""
    return lateness.lateness_share_hourly(lateness.lateness_labels(read_post_messages(spark, root)))


def dropped_rows_by_window(spark: SparkSession, root: str) -> DataFrame:
    return lateness.dropped_rows_by_window(lateness.lateness_labels(read_post_messages(spark, root)))


# DuckDB statements of what the message-log queries return, over the tables as views. A
# payload is valid when it decodes as UTF-8, DuckDB's reader accepts it, and, outside string
# literals, it holds no NaN or Infinity and no comma before a closing bracket (which that
# reader tolerates but strict JSON does not).
VALID_MESSAGES_SQL = """
decoded AS (SELECT *, try(decode(value)) AS s FROM post_messages),
checked AS (
    SELECT *, s IS NOT NULL AND coalesce(json_valid(s), false)
              AND NOT regexp_matches(regexp_replace(s, '"(\\\\.|[^"\\\\])*"', '""', 'g'),
                                     '(NaN|Infinity|,[ \\t\\n\\r]*[\\]}])') AS valid
    FROM decoded
)
"""

POSTS_PER_MINUTE_SQL = f"""
WITH {VALID_MESSAGES_SQL}
SELECT strftime(date_trunc('minute', timezone('UTC', publish_time)), '%Y-%m-%dT%H:%M:%S') AS timestamp,
       CAST(count(*) AS VARCHAR) AS num_tweets
FROM checked WHERE valid GROUP BY 1
"""

PARSED_MESSAGES_SQL = f"""
WITH {VALID_MESSAGES_SQL}
SELECT message_id, publish_time, received_at,
       CASE json_type(s) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind
FROM checked WHERE valid
"""

DEAD_LETTER_ROUTING_SQL = f"""
WITH {VALID_MESSAGES_SQL}
SELECT message_id, CASE WHEN s IS NULL THEN 'invalid_utf8' ELSE 'invalid_json' END AS reason,
       (date_trunc('minute', publish_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS window_start, value AS payload_bytes
FROM checked WHERE NOT valid
"""

DISTINCT_AUTHORS_PER_MINUTE_SQL = f"""
WITH {VALID_MESSAGES_SQL}
SELECT (date_trunc('minute', publish_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS minute, count(*) AS deliveries,
       count(DISTINCT attributes['author_id']) AS authors
FROM checked WHERE valid GROUP BY 1
"""

DEAD_LETTER_SUMMARY_HOURLY_SQL = f"""
WITH {VALID_MESSAGES_SQL},
hours AS (SELECT (date_trunc('hour', publish_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS hour, count(*) AS messages FROM checked GROUP BY 1)
SELECT (date_trunc('hour', publish_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS hour,
       CASE WHEN s IS NULL THEN 'invalid_utf8' ELSE 'invalid_json' END AS reason,
       count(*) AS dead_letters, any_value(h.messages) AS messages,
       count(*) / any_value(h.messages) AS share
FROM checked JOIN hours h ON (date_trunc('hour', checked.publish_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') = h.hour
WHERE NOT valid GROUP BY 1, 2
"""

DEDUP_MESSAGES_SQL = """
SELECT message_id,
       arg_min(publish_time, (received_at, publish_time)) AS publish_time,
       min(received_at) AS received_at,
       count(*) AS deliveries
FROM post_messages GROUP BY message_id
"""

ARRIVAL_DELAY_STATS_SQL = """
WITH d AS (
    SELECT (date_trunc('hour', publish_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS hour,
           (epoch_us(received_at) - epoch_us(publish_time)) / 1000000.0 AS delay
    FROM post_messages
)
SELECT hour, count(*) AS messages,
       quantile_disc(delay, 0.50) AS p50, quantile_disc(delay, 0.95) AS p95,
       quantile_disc(delay, 0.99) AS p99, max(delay) AS max_delay,
       count(*) FILTER (WHERE delay > 600) AS over_600s
FROM d GROUP BY hour
"""

SLIDING_WINDOW_COUNTS_SQL = f"""
WITH {VALID_MESSAGES_SQL},
starts AS (
    SELECT (date_trunc('minute', publish_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') - to_minutes(k) AS window_start, attributes['author_id'] AS author_id
    FROM checked, range(5) t(k) WHERE valid
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS posts,
       count(DISTINCT author_id) AS authors
FROM starts GROUP BY 1
"""

LATENESS_LABELS_SQL = f"""
WITH {VALID_MESSAGES_SQL},
marked AS (
    SELECT *, max(publish_time) OVER (ORDER BY received_at
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS w,
           date_trunc('minute', publish_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start
    FROM checked
)
SELECT message_id, publish_time, received_at, window_start,
       CASE WHEN w IS NULL OR w < window_start + INTERVAL 60 SECOND THEN 'on_time'
            WHEN w < window_start + INTERVAL 660 SECOND THEN 'late'
            ELSE 'dropped' END AS label
FROM marked WHERE valid
"""

COUNT_PANES_SQL = f"""
WITH labels AS ({LATENESS_LABELS_SQL}),
windows AS (SELECT window_start, count(*) FILTER (WHERE label = 'on_time') AS on_time FROM labels GROUP BY 1),
late AS (
    SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY received_at, message_id) AS k
    FROM labels WHERE label = 'late'
)
SELECT strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS timestamp, 'ON_TIME' AS timing,
       0 AS pane_index, CAST(on_time AS VARCHAR) AS num_tweets
FROM windows WHERE on_time > 0
UNION ALL
SELECT strftime(l.window_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S'), 'LATE',
       CAST(l.k - 1 + CASE WHEN w.on_time > 0 THEN 1 ELSE 0 END AS INTEGER), CAST(w.on_time + l.k AS VARCHAR)
FROM late l JOIN windows w ON l.window_start = w.window_start
"""

MESSAGE_LOG_TO_MINUTE_COUNTS_SQL = f"""
WITH labels AS ({LATENESS_LABELS_SQL})
SELECT strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS timestamp,
       CAST(count(*) AS VARCHAR) AS num_tweets
FROM labels WHERE label <> 'dropped' GROUP BY window_start
"""

DROPPED_ROWS_BY_WINDOW_SQL = f"""
WITH labels AS ({LATENESS_LABELS_SQL})
SELECT window_start AS minute, count(*) AS all_rows,
       count(*) FILTER (WHERE label <> 'dropped') AS counted,
       count(*) FILTER (WHERE label = 'dropped') AS dropped,
       count(*) FILTER (WHERE label = 'late') AS late
FROM labels GROUP BY window_start HAVING count(*) FILTER (WHERE label = 'dropped') > 0
"""

LATENESS_SHARE_HOURLY_SQL = f"""
WITH labels AS ({LATENESS_LABELS_SQL})
SELECT date_trunc('hour', publish_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, count(*) AS messages,
       count(*) FILTER (WHERE label = 'late') AS late, count(*) FILTER (WHERE label = 'dropped') AS dropped,
       count(*) FILTER (WHERE label = 'late') / count(*) AS late_share,
       count(*) FILTER (WHERE label = 'dropped') / count(*) AS dropped_share
FROM labels GROUP BY 1
"""

MESSAGES_PER_RULE_DAILY_SQL = f"""
WITH {VALID_MESSAGES_SQL},
objects AS (
    SELECT publish_time,
           CASE WHEN json_type(s, '$.stream_rule') = 'VARCHAR' THEN json_extract_string(s, '$.stream_rule') END
               AS stream_rule,
           CASE WHEN json_type(s, '$.id') = 'VARCHAR' THEN json_extract_string(s, '$.id') END AS post_id
    FROM checked WHERE valid AND json_type(s) = 'OBJECT'
)
SELECT CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS day, stream_rule, count(*) AS deliveries,
       count(DISTINCT post_id) AS posts
FROM objects GROUP BY 1, 2
"""

REDELIVERY_STATS_HOURLY_SQL = """
WITH firsts AS (
    SELECT message_id, min(received_at) AS received_at,
           arg_min_null(attributes['id'], received_at) AS post_id
    FROM post_messages GROUP BY message_id
),
republished AS (
    SELECT post_id FROM firsts WHERE post_id IS NOT NULL GROUP BY post_id HAVING count(DISTINCT message_id) >= 2
),
first_stats AS (
    SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
           count(*) AS first_deliveries,
           count(DISTINCT CASE WHEN post_id IN (SELECT post_id FROM republished) THEN post_id END)
               AS republished_posts
    FROM firsts GROUP BY 1
),
all_stats AS (
    SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, count(*) AS deliveries
    FROM post_messages GROUP BY 1
)
SELECT a.hour, a.deliveries, coalesce(f.first_deliveries, 0) AS first_deliveries,
       a.deliveries - coalesce(f.first_deliveries, 0) AS redeliveries,
       coalesce(f.republished_posts, 0) AS republished_posts
FROM all_stats a LEFT JOIN first_stats f ON a.hour = f.hour
"""

MINUTE_COUNT_ANOMALIES_SQL = f"""
WITH {VALID_MESSAGES_SQL},
counts AS (
    SELECT epoch_us(publish_time) // 60000000 AS m, count(*) AS n FROM checked WHERE valid GROUP BY 1
),
bounds AS (SELECT min(m) AS lo, max(m) AS hi FROM counts),
dense AS (
    SELECT g.m, coalesce(c.n, 0) AS n
    FROM bounds, range((SELECT lo FROM bounds), (SELECT hi FROM bounds) + 1) g(m)
    LEFT JOIN counts c ON c.m = g.m
),
scored AS (
    SELECT m, n,
           avg(n) OVER w AS mean,
           count(*) OVER w AS k,
           avg(n * n) OVER w AS sq
    FROM dense WINDOW w AS (ORDER BY m ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
)
SELECT to_timestamp(m * 60) AS minute, n AS posts, mean AS trailing_mean,
       sqrt(greatest(sq - mean * mean, 0)) AS trailing_sd
FROM scored
WHERE k = 60 AND n > mean + 4 * sqrt(greatest(sq - mean * mean, 0)) AND n >= 10
"""

UNREAD_MESSAGES_BY_MINUTE_SQL = """
WITH firsts AS (
    SELECT arg_min(epoch_us(publish_time), (received_at, publish_time)) AS published, epoch_us(min(received_at)) AS received
    FROM post_messages GROUP BY message_id
),
minutes AS (
    SELECT unnest(generate_series(min((published + 59999999) // 60000000), max(received // 60000000))) AS m FROM firsts
)
SELECT to_timestamp(m * 60) AS minute, count(published) AS unread, (m * 60000000 - min(published)) // 1000000 AS oldest_seconds
FROM minutes LEFT JOIN firsts ON published <= m * 60000000 AND received > m * 60000000
GROUP BY m
"""
