"""Archives without separators, lost posts and the comparison of feed and log, on made-up rows."""

import os

import pytest
from pyspark.sql import functions as F

from poststream import schemas
from poststream.operators.reconciliation import feed_log_reconciliation
from poststream.sources import read_table
from poststream.sources.archive import archived_posts, read_records, write_records
from poststream.streaming.recovery import restore_posts
from tests.helpers import messages, ts

T0, T1 = ts("2026-03-02 12:00:00"), ts("2026-03-02 13:00:00")


@pytest.mark.parametrize("files", [1, 5])
@pytest.mark.parametrize("split", [64, 1 << 27])
def test_records_come_back_from_one_file_or_many(spark, scratch_dir, files, split):
    odd = ["}{", '"}{"', '\\"}{\\', "a}{b}{c", "\\\\", "", None, "}", "{", "line\nbreak 😀 é", '}{"id":"x"}{', "}{" * 500, "\\}{", "x" * 3000]
    records = [(str(i), odd[i % len(odd)], "en" if i % 3 else None, (f"u{i}",) if i % 2 else None) for i in range(200)]
    rows = spark.createDataFrame(records, "id string, text string, lang string, user struct<id: string>").coalesce(1).repartition(files)
    path = os.path.join(scratch_dir, "archive")
    write_records(rows, path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        found = archived_posts(read_records(spark, path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.post_id, r.text, r.lang, r.user_id) for r in found) == sorted((i, t, lang, u and u[0]) for i, t, lang, u in records)
    raw = b"".join(open(os.path.join(path, f), "rb").read() for f in os.listdir(path) if f.startswith("part-"))
    assert b"}\n{" not in raw and raw.count(b'{"id"') >= 200


def landed(spark, rows):
    """Landed responses from ``(file, line, time, post id, author, text)``."""
    def response(file, line, time, post, author, text):
        data = tuple({"id": post, "author_id": author, "text": text}.get(f.name) for f in schemas.POST.fields)
        return (file, line, time, data if text != "no post" else None, None, None)

    return spark.createDataFrame([response(*r) for r in rows], schemas.FEED_RESPONSES)


FEED = [
    ("f1", 2, T0, "lost twice", "a2", "second line"), ("f1", 1, T0, "lost twice", "a1", "first line"), ("f0", 9, T1, "lost twice", "a0", "later"),
    ("f1", 3, T0, "no author", None, "x"), ("f1", 4, T0, "fine", "a", "y"), ("f1", 4, T0, "fine", "a", "y"), ("f1", 5, T0, None, "a", "z"),
    ("f1", 6, T0, None, None, "no post"), ("f1", 7, T1, "never sent", "a", "t"), ("f1", 8, T1, "no author", None, "x"),
]
LOG = [
    ("m1", T0, T0, b"{", {"id": "lost twice"}), ("m1", T0, T1, b"{", {"id": "lost twice"}), ("m2", T1, T1, b"42", {"id": "lost twice"}),
    ("m3", T0, T0, b"'", {"id": "fine"}), ("m4", T0, T0, b"{}", {"id": "fine"}), ("m5", T0, T0, b"\xff", {"id": "gone"}),
    ("m6", T0, T0, b"{", {}), ("m7", T0, T0, b"{}", {"id": "only read"}), ("m8", T0, T0, b"", {"id": "no author"}),
]


def test_lost_posts_are_published_once(spark, scratch_dir):
    log, feed = messages(spark, LOG), landed(spark, FEED)
    path = os.path.join(scratch_dir, "post_messages.parquet")
    outcome = lambda df: {r.post_id: (r.dead_letters, r.outcome, r.author_id, r.text) for r in df.collect()}
    expected = {"fine": (1, "delivered", None, None), "gone": (1, "lost", None, None), "no author": (1, "lost", None, None)}
    found = outcome(restore_posts(log, feed, path, "solar power"))
    assert found == expected | {"lost twice": (2, "restored", "a1", "first line")}
    added = read_table(spark, scratch_dir, "post_messages").drop("batch_id")
    restored = added.selectExpr("attributes['id'] AS id", "get_json_object(cast(value AS string), '$.text') AS text").collect()
    assert [tuple(r) for r in restored] == [("lost twice", "first line")]
    again = outcome(restore_posts(log.unionByName(added), feed, path, "solar power"))
    assert again == expected | {"lost twice": (2, "delivered", None, None)}
    assert read_table(spark, scratch_dir, "post_messages").count() == 1


def test_posts_on_either_side_get_a_status(spark):
    found = feed_log_reconciliation(landed(spark, FEED), messages(spark, LOG[:-1])).withColumn("first_landed", F.unix_timestamp("first_landed"))
    late = int(T1.timestamp())
    assert {r.post_id: (r.status, r.landings, r.messages) for r in found.collect()} == {
        "lost twice": ("published", 3, 2), "fine": ("published", 2, 2), "gone": ("unlanded", 0, 1), "only read": ("unlanded", 0, 1),
        "no author": ("rejected", 2, 0), "never sent": ("missing", 1, 0),
    }
    assert {r.post_id: r.first_landed for r in found.collect()}["never sent"] == late
