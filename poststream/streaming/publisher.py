"""Publishing landed feed responses as post messages, and the one-parse fan-out.

:func:`publish_batch` turns a batch of responses into messages: responses' errors go to a
feed-error table, posts lacking ``id`` or ``author_id`` to a reject table, and posts matching
the rule are tagged, serialised as UTF-8 JSON (nulls kept) with ``id`` and ``author_id``
attributes, appended to the message log and to a JSON-lines archive. A message id is derived
from the landing (file and line), and every output is written under ``batch_id=N`` with
overwrite, so a restarted stream neither loses nor repeats a message. With ``once=True`` a
post id already published in an earlier batch is not published again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poststream.operators.feed import (
    DEFAULT_POST_FIELDS,
    embed_first_user,
    encode_payloads,
    feed_errors,
    filter_by_rule,
    message_attributes,
    select_post_fields,
    select_user_fields,
    tag_rule,
    unwrap_response,
)
from poststream.operators.parsing import decode_messages
from poststream.sources.sinks import publish_messages, write_archive
from poststream.sources.tables import read_if_present, read_table_stream

def enriched_posts(responses: DataFrame, rule: str) -> DataFrame:
    """Posts matching ``rule``: unwrapped, first included user embedded, fields projected and
    the rule tagged."""
    d = F.col("data")
    return complete_posts(filter_by_rule(responses.filter(d["id"].isNotNull() & d["author_id"].isNotNull()), rule), rule)


def complete_posts(responses: DataFrame, rule: str) -> DataFrame:
    """The posts of all given responses in the form in which they are published."""
    posts = select_user_fields(embed_first_user(unwrap_response(responses)))
    return tag_rule(select_post_fields(posts), rule)


ENRICHED_COLUMNS = list(DEFAULT_POST_FIELDS) + ["referenced_tweets", "user", "stream_rule"]


def to_messages(posts: DataFrame) -> DataFrame:
    """Message-log rows: JSON payload bytes with nulls kept, and the two attributes.

    A message id is derived from the landing (file and line), so republishing a landed line
    yields the same message.
    """
    encoded = message_attributes(encode_payloads(posts, ENRICHED_COLUMNS))
    return encoded.select(
        F.concat_ws(":", "source_file", F.col("line_no").cast("string")).alias("message_id"),
        F.current_timestamp().alias("publish_time"),
        F.current_timestamp().alias("received_at"),
        "value",
        "attributes",
        F.lit(None).cast("int").alias("delivery_attempt"),
    )


def publish_batch(batch: DataFrame, batch_id: int, out: str, rule: str, once: bool = False) -> None:
    spark = batch.sparkSession
    batch = batch.persist()
    feed_errors(batch).write.mode("overwrite").parquet(f"{out}/feed_errors/batch_id={batch_id}")
    d = F.col("data")
    batch.filter(d.isNotNull() & (d["id"].isNull() | d["author_id"].isNull())).select(
        "source_file", "line_no", "received_at", d["id"].alias("post_id"), d["author_id"].alias("author_id")
    ).write.mode("overwrite").parquet(f"{out}/rejects/batch_id={batch_id}")
    posts = enriched_posts(batch, rule)
    if once:
        first = posts.groupBy(F.col("id").alias("pid")).agg(
            F.min(F.struct("received_at", "source_file", "line_no")).alias("k")
        )
        posts = posts.join(
            first,
            (F.col("id") == F.col("pid")) & (F.struct("received_at", "source_file", "line_no") == F.col("k")),
            "left_semi",
        ).dropDuplicates(["source_file", "line_no"])
        seen = read_if_present(spark, "id string, batch_id long", f"{out}/_published_ids")
        if seen is not None:
            earlier = seen.filter(F.col("batch_id") < batch_id).select(F.col("id").alias("pid"))
            posts = posts.join(earlier, F.col("id") == F.col("pid"), "left_anti")
        posts.select("id").write.mode("overwrite").parquet(f"{out}/_published_ids/batch_id={batch_id}")
    messages = to_messages(posts).persist()
    publish_messages(messages, f"{out}/post_messages.parquet", batch_id)
    write_archive(posts.select(*ENRICHED_COLUMNS), f"{out}/archive", batch_id)
    messages.unpersist()
    batch.unpersist()


def start_publisher(spark: SparkSession, root: str, out: str, rule: str, checkpoint: str, once: bool = False,
                    available_now: bool = False):
    source = read_table_stream(spark, root, "feed_responses")
    writer = source.writeStream.foreachBatch(lambda df, bid: publish_batch(df, bid, out, rule, once)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


PARSED_COLUMNS = ["message_id", "publish_time", "received_at", "value", "attributes", "delivery_attempt",
                  "text", "valid", "reason", "kind", "payload"]


def start_fanout(spark: SparkSession, root: str, out: str, initial_fields: DataFrame, available_now: bool = False):
    """One parse of the message log shared by dead letters, minute counts and the raw table.

    A first query decodes every message once into ``<out>/parsed`` (payload kept as a
    variant); three queries read that table as a stream, each with its own checkpoint.
    Returns the four StreamingQuery objects in start order; call it again after a stop to
    resume every output where it left off.
    """
    from poststream.schemas import POST_MESSAGES
    from poststream.streaming.dead_letters import start_dead_letters
    from poststream.streaming.minute_counts import emit_panes
    from poststream.streaming.raw_table import start_raw_table

    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")

    parsed_path = f"{out}/parsed"
    log = read_table_stream(spark, root, "post_messages")
    parse = trig(
        decode_messages(log).select(*PARSED_COLUMNS).writeStream.format("parquet")
        .option("path", parsed_path).option("checkpointLocation", f"{out}/_checkpoints/parse")
    ).start()
    if available_now:
        parse.awaitTermination()
    parsed_schema = decode_messages(spark.createDataFrame([], POST_MESSAGES)).select(*PARSED_COLUMNS).schema
    parsed = spark.readStream.schema(parsed_schema).parquet(parsed_path)
    dead = start_dead_letters(spark, parsed, f"{out}/dead_letters", f"{out}/_checkpoints/dead_letters",
                              available_now=available_now)
    counts = trig(
        parsed.writeStream.foreachBatch(
            lambda df, bid: emit_panes(df, bid, f"{out}/counts", f"{out}/_counts_state")
        ).option("checkpointLocation", f"{out}/_checkpoints/counts")
    ).start()
    raw = start_raw_table(spark, parsed, f"{out}/raw", initial_fields, f"{out}/_checkpoints/raw",
                          available_now=available_now)
    return [parse, dead, counts, raw]
