"""Posts carried by the message log, and the latest version of each post.

A post is a valid delivery whose payload is a JSON object with a string ``id``. Fields of
another JSON kind read as null (``"maybe"`` for a boolean, ``1.5`` or ``"12"`` for a count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poststream.functions import payload as P
from poststream.operators.parsing import parsed_messages

POST_FIELDS = (
    "post_id",
    "author_id",
    "lang",
    "text",
    "like_count",
    "reply_count",
    "retweet_count",
    "impression_count",
    "possibly_sensitive",
    "references",
    "stream_rule",
)
VERSION_FIELDS = [c for c in POST_FIELDS if c != "post_id"]


def post_columns(v):
    """Typed post fields read from a payload variant column ``v``."""
    return [
        P.json_string(v, "$.id").alias("post_id"),
        P.json_string(v, "$.author_id").alias("author_id"),
        P.json_string(v, "$.lang").alias("lang"),
        P.json_string(v, "$.text").alias("text"),
        P.json_bigint(v, "$.organic_metrics.like_count").alias("like_count"),
        P.json_bigint(v, "$.organic_metrics.reply_count").alias("reply_count"),
        P.json_bigint(v, "$.organic_metrics.retweet_count").alias("retweet_count"),
        P.json_bigint(v, "$.non_public_metrics.impression_count").alias("impression_count"),
        P.json_boolean(v, "$.possibly_sensitive").alias("possibly_sensitive"),
        P.json_references(v).alias("references"),
        P.json_string(v, "$.stream_rule").alias("stream_rule"),
    ]


def post_deliveries(messages: DataFrame) -> DataFrame:
    """One row per valid delivery holding a post: delivery columns plus typed post fields."""
    parsed = parsed_messages(messages).filter(F.col("kind") == "object")
    return parsed.select(
        "message_id", "publish_time", "received_at", "attributes", *post_columns(F.col("payload"))
    ).filter(F.col("post_id").isNotNull())


def latest_versions(deliveries: DataFrame, *fields: str) -> DataFrame:
    """One row per post id: the delivery with the latest publish_time, then greatest message_id.

    Only the named post ``fields`` are carried through the shuffle; all of them by default. Also ``first_published`` (earliest publish_time of the id) and ``copies`` (distinct
    message ids). A single aggregation with map-side partial aggregation, so a post delivered
    very many times does not gather its copies in one task before they are reduced.
    """
    latest = F.max_by(F.struct(*(fields or VERSION_FIELDS)), F.struct("publish_time", "message_id"))
    return (
        deliveries.groupBy("post_id")
        .agg(
            latest.alias("latest"),
            F.min("publish_time").alias("first_published"),
            F.countDistinct("message_id").alias("copies"),
        )
        .select("post_id", "latest.*", "first_published", "copies")
    )


def posts(messages: DataFrame, *fields: str) -> DataFrame:
    """The post table: latest version of every post in the log, with the named fields or all."""
    return latest_versions(post_deliveries(messages), *fields)


def post_table_rows(deliveries: DataFrame) -> DataFrame:
    """The stored form of the post table: latest version per id with its version key."""
    latest = F.max_by(
        F.struct(*VERSION_FIELDS, "publish_time", "message_id"), F.struct("publish_time", "message_id")
    )
    return (
        deliveries.groupBy("post_id")
        .agg(latest.alias("v"), F.min("publish_time").alias("first_published"))
        .select("post_id", "v.*", "first_published")
    )


def newest_versions(rows: DataFrame) -> DataFrame:
    """One row per post id of rows in the stored form, from any number of tables."""
    latest = F.max_by(F.struct(*VERSION_FIELDS, "publish_time", "message_id"), F.struct("publish_time", "message_id"))
    return rows.groupBy("post_id").agg(latest.alias("v"), F.min("first_published").alias("first_published")).select(
        "post_id", "v.*", "first_published"
    )


def merge_post_table(table: DataFrame, copies: DataFrame, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert new ``deliveries`` into a stored post table and its ``(post_id, message_id)`` list.

    A stored version is replaced only by a newer one (later publish_time, then greater
    message id); ``first_published`` keeps the earliest time; the id list is a set union, so
    applying the same deliveries again changes nothing. Returns the new table and id list;
    :func:`read_post_table` turns them into the query's shape.
    """
    merged = newest_versions(table.unionByName(post_table_rows(deliveries)))
    ids = copies.unionByName(deliveries.select("post_id", "message_id")).distinct()
    return merged, ids


def read_post_table(table: DataFrame, copies: DataFrame) -> DataFrame:
    counted = copies.groupBy("post_id").agg(F.count(F.lit(1)).alias("copies"))
    return table.join(counted, "post_id", "left").select(
        "post_id", *VERSION_FIELDS, "first_published", F.coalesce("copies", F.lit(0)).alias("copies")
    )
