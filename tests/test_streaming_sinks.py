"""Sinks of the streaming jobs: raw table versions, publishing round trip, fan-out totals."""

import json
import os

from pyspark.sql import functions as F

from poststream.operators.parsing import parsed_messages
from poststream.operators.posts import post_columns
from poststream.plans import feed
from poststream.sources import read_raw_schema_fields
from poststream.sources.tables import read_table
from poststream.streaming.publisher import publish_batch, start_fanout
from tests.helpers import messages, ts

# Payloads made up for the test.
FIRST = [{"id": "1", "text": "a", "n": 1}, {"id": "2", "text": "b", "user": {"verified": True}}]
SECOND = [{"id": "3"}, {"id": "4", "geo": {"lat": 1.5}}, {"id": "5", "n": "x"}]


def batch(spark, records, offset):
    rows = []
    for i, rec in enumerate(records):
        t = ts(f"2026-03-02 12:00:{offset + i:02d}")
        rows.append((f"m{offset + i}", t, t, json.dumps(rec).encode(), {}))
    return messages(spark, rows)


def test_published_messages_read_back(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "sf0.01")
    out = os.path.join(scratch_dir, "published")
    publish_batch(read_table(spark, root, "feed_responses"), 0, out, "solar power")
    log = read_table(spark, out, "post_messages")
    parsed = parsed_messages(log).select(
        "attributes", *post_columns(F.col("payload")), F.variant_get("payload", "$.user.id", "string").alias("user_id")
    )
    got = sorted((r.post_id, r.author_id, r.user_id, r.stream_rule, r.text) for r in parsed.collect())
    want = sorted(tuple(r) for r in feed.feed_to_message_log(spark, root).collect())
    assert got == want
    assert all(r.attributes["id"] == r.post_id for r in parsed.collect())
    errors = spark.read.parquet(os.path.join(out, "feed_errors")).count()
    assert errors == feed.feed_errors(spark, root).count()


def test_fanout_totals_reconcile(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "sf0.01")
    out = os.path.join(scratch_dir, "fanout")
    queries = start_fanout(spark, root, out, read_raw_schema_fields(spark, root), available_now=True)
    for q in queries:
        q.awaitTermination(600)
    total = read_table(spark, root, "post_messages").count()
    dead = spark.read.json(os.path.join(out, "dead_letters", "tweet_deadletter")).count()
    parsed = spark.read.parquet(os.path.join(out, "parsed")).filter("valid").count()
    raw = spark.read.parquet(os.path.join(out, "raw", "data")).count()
    rejected = spark.read.parquet(os.path.join(out, "raw", "_rejects")).count()
    assert total == parsed + dead
    assert parsed == raw + rejected
    # Restarting resumes from the checkpoints and adds nothing.
    for q in start_fanout(spark, root, out, read_raw_schema_fields(spark, root), available_now=True):
        q.awaitTermination(600)
    assert spark.read.parquet(os.path.join(out, "raw", "data")).count() == raw


def test_batch_dead_letters_one_file_per_window(spark, data_root, scratch_dir):
    from poststream.sources.sinks import write_dead_letters
    from poststream.streaming.dead_letters import dead_letter_rows

    root = os.path.join(data_root, "sf0.01")
    log = read_table(spark, root, "post_messages")
    out = os.path.join(scratch_dir, "dl")
    rows = dead_letter_rows(log)
    write_dead_letters(rows, out)
    folder = os.path.join(out, "tweet_deadletter")
    windows = [d for d in os.listdir(folder) if d.startswith("window_key=")]
    assert len(windows) == rows.select("window_key").distinct().count()
    for w in windows:
        assert len([f for f in os.listdir(os.path.join(folder, w)) if f.endswith(".json")]) == 1
    back = spark.read.json(folder)
    assert back.count() == rows.count()
    import base64

    got = {r.message_id: base64.b64decode(r.payload_bytes) for r in back.collect()}
    want = {r.message_id: bytes(r.payload_bytes) for r in rows.collect()}
    assert got == want
