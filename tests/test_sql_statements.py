"""Each query with a SQL statement of its result is compared with DuckDB on the same tables."""

import datetime as dt
import decimal
import math
import os

import pytest

from poststream.plans import counts_table, feed, message_log, recovery

PAIRS = [
    (counts_table.counts_table_final, counts_table.COUNTS_TABLE_FINAL_SQL),
    (counts_table.counts_table_hourly, counts_table.COUNTS_TABLE_HOURLY_SQL),
    (feed.feed_errors, feed.FEED_ERRORS_SQL),
    (feed.feed_error_summary, feed.FEED_ERROR_SUMMARY_SQL),
    (feed.unwrap_posts, feed.UNWRAP_POSTS_SQL),
    (feed.expand_authors, feed.EXPAND_AUTHORS_SQL),
    (feed.response_user_mismatch, feed.RESPONSE_USER_MISMATCH_SQL),
    (feed.dedup_feed_responses, feed.DEDUP_FEED_RESPONSES_SQL),
    (feed.expand_references, feed.EXPAND_REFERENCES_SQL),
    (feed.author_profile_latest, feed.AUTHOR_PROFILE_LATEST_SQL),
    (message_log.posts_per_minute, message_log.POSTS_PER_MINUTE_SQL),
    (message_log.parsed_messages, message_log.PARSED_MESSAGES_SQL),
    (message_log.dead_letter_routing, message_log.DEAD_LETTER_ROUTING_SQL),
    (message_log.distinct_authors_per_minute, message_log.DISTINCT_AUTHORS_PER_MINUTE_SQL),
    (message_log.dead_letter_summary_hourly, message_log.DEAD_LETTER_SUMMARY_HOURLY_SQL),
    (message_log.dedup_messages, message_log.DEDUP_MESSAGES_SQL),
    (message_log.arrival_delay_stats, message_log.ARRIVAL_DELAY_STATS_SQL),
    (message_log.sliding_window_counts, message_log.SLIDING_WINDOW_COUNTS_SQL),
    (message_log.lateness_labels, message_log.LATENESS_LABELS_SQL),
    (message_log.count_panes, message_log.COUNT_PANES_SQL),
    (message_log.message_log_to_minute_counts, message_log.MESSAGE_LOG_TO_MINUTE_COUNTS_SQL),
    (message_log.dropped_rows_by_window, message_log.DROPPED_ROWS_BY_WINDOW_SQL),
    (message_log.lateness_share_hourly, message_log.LATENESS_SHARE_HOURLY_SQL),
    (counts_table.counts_table_gaps, counts_table.COUNTS_TABLE_GAPS_SQL),
    (feed.author_profile_history, feed.AUTHOR_PROFILE_HISTORY_SQL),
    (feed.follower_growth, feed.FOLLOWER_GROWTH_SQL),
    (feed.author_sessions, feed.AUTHOR_SESSIONS_SQL),
    (message_log.messages_per_rule_daily, message_log.MESSAGES_PER_RULE_DAILY_SQL),
    (message_log.redelivery_stats_hourly, message_log.REDELIVERY_STATS_HOURLY_SQL),
    (message_log.minute_count_anomalies, message_log.MINUTE_COUNT_ANOMALIES_SQL),
    (counts_table.counts_backfill_merge, counts_table.COUNTS_BACKFILL_MERGE_SQL),
    (feed.posts_with_author_profile_asof, feed.POSTS_WITH_AUTHOR_PROFILE_ASOF_SQL),
    (counts_table.counts_table_pane_history, counts_table.COUNTS_TABLE_PANE_HISTORY_SQL),
    (feed.late_author_expansion, feed.LATE_AUTHOR_EXPANSION_SQL),
    (message_log.unread_messages_by_minute, message_log.UNREAD_MESSAGES_BY_MINUTE_SQL),
    (recovery.feed_log_reconciliation, recovery.FEED_LOG_RECONCILIATION_SQL),
    (recovery.dead_letter_recovery, recovery.DEAD_LETTER_RECOVERY_SQL),
]

TABLES = ["post_messages", "feed_responses", "author_profiles", "stream_rules", "raw_schema_fields", "minute_counts", "count_appends"]


def normalise(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return None
        return int(f) if f.is_integer() and abs(f) < 2**53 else round(f, 9)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def as_rows(rows):
    out = [tuple(normalise(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))


def duckdb_rows(root, sql):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'Asia/Kolkata'")  # results must not depend on the session zone
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, query, sql, scale):
    root = os.path.join(data_root, scale)
    got = as_rows(query(spark, root).collect())
    want = as_rows(duckdb_rows(root, sql))
    assert len(got) == len(want)
    assert got == want
