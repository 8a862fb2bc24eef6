"""The streaming minute count on a replayed trace: one file per micro-batch."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from poststream.plans.message_log import message_log_to_minute_counts
from poststream.streaming.minute_counts import flush_panes, read_counts_table, start_minute_counts
from tests.helpers import ts

# Micro-batches of publish times made up for the test; each becomes one landed file.
BATCHES = [
    ["12:00:00", "12:00:59.999000"],
    ["12:01:00"],
    ["12:00:30", "12:00:40"],
    ["12:10:50"],
    ["12:10:55"],
    ["12:00:05"],
    ["12:11:00"],
    ["12:00:10"],
    ["12:00:20"],
]

ARROW_SCHEMA = pa.schema([
    ("message_id", pa.string()),
    ("publish_time", pa.timestamp("us", tz="UTC")),
    ("received_at", pa.timestamp("us", tz="UTC")),
    ("value", pa.binary()),
    ("attributes", pa.map_(pa.string(), pa.string())),
    ("delivery_attempt", pa.int32()),
])


def land(folder):
    table_dir = os.path.join(folder, "post_messages.parquet")
    os.makedirs(table_dir)
    n = 0
    for b, times in enumerate(BATCHES):
        rows = []
        for t in times:
            rows.append({
                "message_id": f"m{n:02d}",
                "publish_time": ts(f"2026-03-02 {t}"),
                "received_at": ts(f"2026-03-02 13:00:{n:02d}"),
                "value": b'{"id":"1"}',
                "attributes": [("id", "1")],
                "delivery_attempt": None,
            })
            n += 1
        path = os.path.join(table_dir, f"part-{b:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=ARROW_SCHEMA), path)
        os.utime(path, (1_000_000 + b, 1_000_000 + b))
    return folder


def run(spark, root, out):
    q = start_minute_counts(
        spark, root, f"{out}/counts", f"{out}/state", f"{out}/checkpoint", max_files_per_trigger=1, available_now=True
    )
    q.awaitTermination(300)


def test_panes_follow_the_trace(spark, scratch_dir):
    root = land(os.path.join(scratch_dir, "landed"))
    out = os.path.join(scratch_dir, "out")
    run(spark, root, out)
    panes = sorted((r.timestamp, int(r.num_tweets)) for r in read_counts_table(spark, f"{out}/counts").collect())
    assert [n for t, n in panes if t == "2026-03-02T12:00:00"] == [2, 4, 5]
    assert ("2026-03-02T12:01:00", 1) in panes
    assert ("2026-03-02T12:10:00", 2) in panes
    assert not [p for p in panes if p[0] == "2026-03-02T12:11:00"]

    before = sorted(read_counts_table(spark, f"{out}/counts").collect())
    run(spark, root, out)
    assert sorted(read_counts_table(spark, f"{out}/counts").collect()) == before


@pytest.mark.parametrize("files", [1, 4])
def test_replayed_log_counts_as_the_batch_job(spark, data_root, scratch_dir, files):
    """The log landed in order of arrival, cut between instants; a second run adds nothing."""
    log = pq.read_table(f"{data_root}/sf0.01/post_messages.parquet").sort_by("received_at")
    instants = log["received_at"].to_pylist()
    cuts = [0]
    for k in range(1, files):
        cut = k * len(log) // files
        while instants[cut] == instants[cut - 1]:
            cut += 1
        cuts.append(cut)
    folder = os.path.join(scratch_dir, "landed", "post_messages.parquet")
    os.makedirs(folder)
    for k, (start, end) in enumerate(zip(cuts, [*cuts[1:], len(log)])):
        path = os.path.join(folder, f"part-{k}.parquet")
        pq.write_table(log.slice(start, end - start), path)
        os.utime(path, (1_000_000 + k, 1_000_000 + k))
    out = os.path.join(scratch_dir, "out")
    for _ in range(2):
        run(spark, os.path.dirname(folder), out)
        flush_panes(spark, f"{out}/counts", f"{out}/state")
        final = {}
        for row in read_counts_table(spark, f"{out}/counts").collect():
            final[row.timestamp] = max(final.get(row.timestamp, 0), int(row.num_tweets))
        expected = message_log_to_minute_counts(spark, f"{data_root}/sf0.01").collect()
        assert final == {row[0]: int(row[1]) for row in expected}
