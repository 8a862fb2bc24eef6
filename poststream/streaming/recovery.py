"""Publishing posts again whose messages became dead letters."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poststream.operators.parsing import decode_messages
from poststream.session import stored
from poststream.sources.sinks import publish_messages
from poststream.streaming.publisher import complete_posts, to_messages


def lost_posts(messages: DataFrame) -> DataFrame:
    """``post_id, dead_letters, delivered`` per post with a dead letter, by the message attribute ``id``.

    A post is delivered when any of its messages holds a JSON object.
    """
    readable = F.coalesce(F.col("valid") & (F.col("kind") == "object"), F.lit(False))
    rows = decode_messages(messages).select(F.col("attributes")["id"].alias("post_id"), "valid", readable.alias("readable"))
    per_post = rows.where("post_id is not null").groupBy("post_id").agg(
        F.count(F.when(~F.col("valid"), True)).alias("dead_letters"), F.max("readable").alias("delivered")
    )
    return per_post.where("dead_letters > 0")


def restore_posts(messages: DataFrame, responses: DataFrame, log_path: str, rule: str) -> DataFrame:
    """Publish every lost post that the feed still has, once, and return what became of each.

    One row per post with a dead letter: ``post_id, dead_letters, outcome, author_id, text``. A post is ``delivered``
    by another message, ``restored`` from its earliest landing with an author, or ``lost``. The restored posts are added to
    the message log at ``log_path`` by one atomic write. ``messages`` must include what earlier runs added
    there: a run after a restart then finds these posts delivered.
    """
    posts = lost_posts(messages)
    wanted = posts.where("not delivered").select("post_id")
    landed = responses.where("data.author_id is not null").withColumn("post_id", F.col("data.id"))
    order = F.struct("received_at", "source_file", "line_no")
    response = F.struct(*responses.columns)
    first = landed.join(wanted, "post_id", "left_semi").groupBy("post_id").agg(F.min_by(response, order).alias("response"))
    outcome = F.when(F.col("delivered"), "delivered").when(F.col("response").isNotNull(), "restored").otherwise("lost")
    found = stored(posts.join(first, "post_id", "left").withColumn("outcome", outcome), "dead-letter-posts")
    restored = found.where("outcome = 'restored'").select("response.*")
    if not restored.isEmpty():
        publish_messages(to_messages(complete_posts(restored, rule)), log_path, time.time_ns())
    return found.select("post_id", "dead_letters", "outcome", "response.data.author_id", "response.data.text")
