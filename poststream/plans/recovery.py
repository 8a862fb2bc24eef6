"""Comparing the feed with the message log, and recovering what was lost in between."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from poststream import schemas
from poststream.operators import reconciliation
from poststream.plans.message_log import VALID_MESSAGES_SQL
from poststream.session import checkpoint_folder
from poststream.sources import read_feed_responses, read_post_messages
from poststream.streaming.recovery import restore_posts

RULE = "solar power"


def feed_log_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Which posts of the feed reached the log, and which stand on one side only."""
    responses = read_feed_responses(spark, root, schemas.FEED_RESPONSES_POSTS)
    return reconciliation.feed_log_reconciliation(responses, read_post_messages(spark, root))


def dead_letter_recovery(spark: SparkSession, root: str) -> DataFrame:
    """What became of each post with a dead letter. The restored ones are published to a log of their own."""
    log = f"{checkpoint_folder(spark)}/recovered-{uuid.uuid4().hex}/post_messages.parquet"
    return restore_posts(read_post_messages(spark, root), read_feed_responses(spark, root), log, RULE)


FEED_LOG_RECONCILIATION_SQL = """
WITH landed AS (
    SELECT data.id AS post_id, min(received_at) AS first_landed, count(*) AS landings, count(data.author_id) AS authored
    FROM feed_responses WHERE data.id IS NOT NULL GROUP BY 1
),
published AS (
    SELECT attributes['id'] AS post_id, min(publish_time) AS first_published, count(DISTINCT message_id) AS messages
    FROM post_messages WHERE attributes['id'] IS NOT NULL GROUP BY 1
)
SELECT post_id,
       CASE WHEN landings IS NULL THEN 'unlanded' WHEN messages IS NOT NULL THEN 'published'
            WHEN authored = 0 THEN 'rejected' ELSE 'missing' END AS status,
       first_landed, first_published, coalesce(landings, 0) AS landings, coalesce(messages, 0) AS messages
FROM landed FULL JOIN published USING (post_id)
"""

DEAD_LETTER_RECOVERY_SQL = f"""
WITH {VALID_MESSAGES_SQL},
posts AS (
    SELECT attributes['id'] AS post_id, count(*) FILTER (WHERE NOT valid) AS dead_letters,
           bool_or(CASE WHEN valid THEN json_type(s) = 'OBJECT' ELSE false END) AS delivered
    FROM checked WHERE attributes['id'] IS NOT NULL GROUP BY 1
),
landed AS (
    SELECT data.id AS post_id, data.author_id, data.text,
           row_number() OVER (PARTITION BY data.id ORDER BY received_at, source_file, line_no) AS place
    FROM feed_responses WHERE data.author_id IS NOT NULL
)
SELECT p.post_id, p.dead_letters,
       CASE WHEN p.delivered THEN 'delivered' WHEN l.post_id IS NOT NULL THEN 'restored' ELSE 'lost' END AS outcome,
       CASE WHEN NOT p.delivered THEN l.author_id END AS author_id, CASE WHEN NOT p.delivered THEN l.text END AS text
FROM posts p LEFT JOIN landed l ON l.post_id = p.post_id AND l.place = 1
WHERE p.dead_letters > 0
"""
