"""Upserts: merging again changes nothing, and an older version never wins."""

import json
import os

from pyspark.sql import functions as F
from poststream.operators.posts import merge_post_table, post_deliveries, post_table_rows, posts, read_post_table
from poststream.sources.tables import read_table
from poststream.streaming import upserts
from poststream.streaming.publisher import publish_batch
from tests.helpers import messages, rows_as_tuples, ts


def test_post_table_merge(spark):
    # Deliveries made up for the test.
    def log(rows):
        return messages(spark, [(m, ts(t), ts(t), json.dumps(p).encode(), {}) for m, t, p in rows])

    first = log([("a", "2026-03-02 12:00:00", {"id": "1", "text": "old"}),
                 ("b", "2026-03-02 12:00:05", {"id": "2", "text": "only"})])
    second = log([("c", "2026-03-02 12:00:10", {"id": "1", "text": "new"}),
                  ("d", "2026-03-02 11:59:00", {"id": "1", "text": "older"})])
    d1, d2 = post_deliveries(first), post_deliveries(second)
    table, ids = post_table_rows(d1), d1.select("post_id", "message_id").distinct()
    table, ids = merge_post_table(table, ids, d2)
    again, again_ids = merge_post_table(table, ids, d2)
    result = {r.post_id: (r.text, r.copies) for r in read_post_table(again, again_ids).collect()}
    assert result == {"1": ("new", 3), "2": ("only", 1)}
    whole = {r.post_id: (r.text, r.copies) for r in posts(first.unionByName(second)).collect()}
    assert result == whole
    first_seen = {r.post_id: r.first_published for r in read_post_table(again, again_ids).collect()}
    assert first_seen["1"].replace(tzinfo=None).isoformat() == "2026-03-02T11:59:00"


def test_publish_each_post_once(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "sf0.01")
    responses = read_table(spark, root, "feed_responses")
    first_half = responses.filter(F.col("received_at") < F.lit("2026-03-05").cast("timestamp"))
    out = os.path.join(scratch_dir, "once")
    publish_batch(first_half, 0, out, "solar power", once=True)
    publish_batch(responses, 1, out, "solar power", once=True)
    publish_batch(responses, 1, out, "solar power", once=True)  # a replayed batch
    log = read_table(spark, out, "post_messages")
    ids = [r.attributes["id"] for r in log.collect()]
    assert len(ids) == len(set(ids))
    from poststream.operators.feed import feed_to_messages

    assert set(ids) == {r.post_id for r in feed_to_messages(responses, "solar power").collect()}


def test_stored_post_table_equals_the_whole_log(spark, data_root, scratch_dir):
    log = read_table(spark, os.path.join(data_root, "sf0.01"), "post_messages")
    out = os.path.join(scratch_dir, "post-table")
    part = lambda i: log.where(F.pmod(F.xxhash64("message_id", "received_at"), F.lit(3)) == i)
    upserts.upsert_posts(part(1), 0, out)
    upserts.upsert_posts(part(0), 1, out)
    upserts.compact_posts(spark, out)
    upserts.upsert_posts(part(2), 2, out)
    upserts.upsert_posts(part(2), 2, out)  # a replayed batch
    whole = rows_as_tuples(posts(log).select(*upserts.read_posts(spark, out).columns))
    assert rows_as_tuples(upserts.read_posts(spark, out)) == whole
    upserts.compact_posts(spark, out)
    assert rows_as_tuples(upserts.read_posts(spark, out)) == whole


def test_post_table_kept_by_a_stream(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "sf0.01")
    out = os.path.join(scratch_dir, "streamed-posts")
    for _ in range(2):  # the second start finds nothing new
        upserts.start_post_table(spark, root, out, f"{out}/_checkpoint", available_now=True).awaitTermination(300)
    assert upserts.read_posts(spark, out).count() == posts(read_table(spark, root, "post_messages")).count()
