"""File sinks. Each write targets a folder of its own batch, so rerunning a batch replaces its
output instead of adding to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_messages(messages: DataFrame, log_path: str, batch_id: int) -> None:
    """Append messages (``message_id, publish_time, received_at, value, attributes, ...``)
    to the Parquet message log as batch ``batch_id``."""
    messages.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")


def write_archive(posts: DataFrame, archive_path: str, batch_id: int) -> None:
    """Append enriched posts as JSON lines, one record per line, nulls kept."""
    posts.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{archive_path}/batch_id={batch_id}")


def write_dead_letters(dead: DataFrame, root: str) -> None:
    """Write dead letters (with ``window_key``) as JSON lines under ``<root>/tweet_deadletter/``;
    one shuffle puts each window's rows in one task, so each window gets one file."""
    (
        dead.repartition("window_key")
        .write.mode("append")
        .option("ignoreNullFields", "false")
        .partitionBy("window_key")
        .json(f"{root.rstrip('/')}/tweet_deadletter")
    )


def write_counts(panes: DataFrame, counts_path: str, batch_id: int) -> None:
    """Append counts-table rows (``timestamp``, ``num_tweets`` strings) as batch ``batch_id``;
    the table is created by the first write."""
    panes.select(F.col("timestamp").cast("string"), F.col("num_tweets").cast("string")).coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{counts_path}/batch_id={batch_id}")
