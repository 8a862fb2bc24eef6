"""Queries over the append-only counts table, and its merge with a recount of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poststream.operators import counts, counts_table, delivery, lateness, reconciliation
from poststream.plans.message_log import LATENESS_LABELS_SQL
from poststream.sources import read_minute_counts, read_post_messages, read_table


def counts_table_final(spark: SparkSession, root: str) -> DataFrame:
    return counts.final_counts(read_minute_counts(spark, root))


def counts_table_hourly(spark: SparkSession, root: str) -> DataFrame:
    return counts_table.counts_rollup(read_minute_counts(spark, root))


def counts_table_gaps(spark: SparkSession, root: str) -> DataFrame:
    return counts_table.counts_gaps(read_minute_counts(spark, root))


def counts_backfill_merge(spark: SparkSession, root: str) -> DataFrame:
    recomputed = delivery.posts_per_minute(read_post_messages(spark, root))
    return counts_table.merge_counts(read_minute_counts(spark, root), recomputed)


def counts_table_pane_history(spark: SparkSession, root: str) -> DataFrame:
    """Every pane appended to the counts table, against what the log held for its minute at that time."""
    labelled = lateness.lateness_labels(read_post_messages(spark, root))
    return reconciliation.pane_history(read_table(spark, root, "count_appends"), labelled)


# DuckDB statements of what the counts-table queries return, over the tables as views.
COUNTS_TABLE_FINAL_SQL = """
SELECT timestamp, max(CAST(num_tweets AS BIGINT)) AS num_tweets, count(*) AS panes
FROM minute_counts
GROUP BY timestamp
"""

COUNTS_TABLE_HOURLY_SQL = """
WITH final AS (
    SELECT strptime(timestamp, '%Y-%m-%dT%H:%M:%S') AT TIME ZONE 'UTC' AS minute,
           max(CAST(num_tweets AS BIGINT)) AS n
    FROM minute_counts GROUP BY timestamp
)
SELECT 'hour' AS grain, date_trunc('hour', minute AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS period, CAST(sum(n) AS BIGINT) AS posts,
       count(*) AS minutes, max(n) AS peak
FROM final GROUP BY 2
UNION ALL
SELECT 'day', date_trunc('day', minute AT TIME ZONE 'UTC') AT TIME ZONE 'UTC', CAST(sum(n) AS BIGINT), count(*),
       max(n)
FROM final GROUP BY 2
"""

COUNTS_TABLE_GAPS_SQL = """
WITH present AS (
    SELECT DISTINCT CAST(epoch(strptime(timestamp, '%Y-%m-%dT%H:%M:%S')) AS BIGINT) // 60 AS m FROM minute_counts
),
nexts AS (SELECT m, lead(m) OVER (ORDER BY m) AS nx FROM present)
SELECT to_timestamp((m + 1) * 60) AS gap_start, to_timestamp((nx - 1) * 60) AS gap_end, nx - m - 1 AS missing_minutes
FROM nexts WHERE nx - m - 1 >= 30
"""

COUNTS_BACKFILL_MERGE_SQL = """
WITH decoded AS (SELECT *, try(decode(value)) AS s FROM post_messages),
checked AS (
    SELECT *, s IS NOT NULL AND coalesce(json_valid(s), false)
              AND NOT regexp_matches(regexp_replace(s, '"(\\\\.|[^"\\\\])*"', '""', 'g'),
                                     '(NaN|Infinity|,[ \\t\\n\\r]*[\\]}])') AS valid
    FROM decoded
),
recomputed AS (
    SELECT strftime(date_trunc('minute', publish_time AT TIME ZONE 'UTC'), '%Y-%m-%dT%H:%M:%S') AS timestamp,
           CAST(count(*) AS VARCHAR) AS num_tweets
    FROM checked WHERE valid GROUP BY 1
),
kept AS (
    SELECT timestamp, CAST(max(CAST(num_tweets AS BIGINT)) AS VARCHAR) AS num_tweets
    FROM minute_counts GROUP BY timestamp
)
SELECT timestamp, num_tweets, 'recomputed' AS source FROM recomputed
UNION ALL
SELECT timestamp, num_tweets, 'kept' FROM kept WHERE timestamp NOT IN (SELECT timestamp FROM recomputed)
"""

COUNTS_TABLE_PANE_HISTORY_SQL = f"""
WITH labels AS ({LATENESS_LABELS_SQL}),
panes AS (
    SELECT append_id, any_value(appended_at) AS appended_at, any_value(timestamp) AS timestamp,
           any_value(CAST(num_tweets AS BIGINT)) AS num_tweets
    FROM count_appends GROUP BY append_id
),
counted AS (
    SELECT p.*, (SELECT count(*) FROM labels l
                 WHERE l.label <> 'dropped' AND l.received_at <= p.appended_at
                   AND strftime(l.window_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') = p.timestamp) AS log_count
    FROM panes p
)
SELECT timestamp, CAST(row_number() OVER w - 1 AS INTEGER) AS pane_index, appended_at, num_tweets,
       num_tweets - lag(num_tweets) OVER w AS correction, log_count, num_tweets - log_count AS difference
FROM counted WINDOW w AS (PARTITION BY timestamp ORDER BY append_id)
"""
