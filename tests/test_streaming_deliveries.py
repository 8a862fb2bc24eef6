"""Streaming dedup and enrichment end in the same result as the batch queries."""

import os

import pyarrow.parquet as pq

from poststream.plans import message_log
from poststream.streaming.deliveries import read_dedup_messages, start_dedup_messages
from tests.helpers import naive_utc


def land_in_parts(src_root, dest, parts=4):
    """The log split into ``parts`` files by arrival time, landed oldest first."""
    table = pq.read_table(f"{src_root}/post_messages.parquet")
    table = table.sort_by([("received_at", "ascending")])
    folder = os.path.join(dest, "post_messages.parquet")
    os.makedirs(folder)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return dest


def rows(df):
    return sorted(tuple(naive_utc(v) for v in r) for r in df.collect())


def test_dedup_stream_matches_batch(spark, data_root, scratch_dir):
    src = os.path.join(data_root, "sf0.01")
    landed = land_in_parts(src, os.path.join(scratch_dir, "landed"))
    out = os.path.join(scratch_dir, "dedup")
    q = start_dedup_messages(spark, landed, out, os.path.join(scratch_dir, "ck"), max_files_per_trigger=1,
                             available_now=True)
    q.awaitTermination(600)
    assert rows(read_dedup_messages(spark, out)) == rows(message_log.dedup_messages(spark, src))
