"""Stored tables with one row per key, kept up to date by batches.

Each batch writes only its own reduced rows, so an upsert costs what the batch holds and not what the
table holds, and a batch that runs again replaces itself. Readers merge the rows of a key; :func:`compact`
does that once for all batches so far, and later reads start from its result. Superseded batches stay
where they are until the owner of the folder removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poststream.operators.authors import author_profile_latest, newest_profiles
from poststream.operators.posts import newest_versions, post_deliveries, post_table_rows, read_post_table
from poststream.sources.tables import read_if_present, read_table_stream

Merge = Callable[[DataFrame], DataFrame]


def upsert(rows: DataFrame, table: str, batch_id: int) -> None:
    """Store the rows of one batch, at most one per key. Later batches have greater numbers."""
    rows.write.mode("overwrite").parquet(f"{table}/batches/batch_id={batch_id}")


def read_merged(spark: SparkSession, table: str, merge: Merge) -> DataFrame:
    """The table with one row per key. ``merge`` reduces rows of equal keys, in any grouping; it sees the
    number of the batch a row came from as ``batch_id``."""
    batches = spark.read.parquet(f"{table}/batches").withColumn("batch_id", F.col("batch_id").cast("long"))
    marks = read_if_present(spark, "upto long", f"{table}/compacted")
    upto = marks.agg(F.max("upto")).first()[0] if marks is not None else None
    if upto is None:
        return merge(batches)
    return merge(spark.read.parquet(f"{table}/merged/upto={upto}").unionByName(batches.where(F.col("batch_id") > upto)))


def compact(spark: SparkSession, table: str, merge: Merge) -> None:
    """Merge all batches stored so far. Readers switch over once the result is complete."""
    upto = spark.read.parquet(f"{table}/batches").agg(F.max("batch_id")).first()[0]
    if upto is not None:
        merged = read_merged(spark, table, merge).withColumn("batch_id", F.lit(upto).cast("long"))
        merged.write.mode("overwrite").parquet(f"{table}/merged/upto={upto}")
        spark.createDataFrame([(upto,)], "upto long").coalesce(1).write.mode("append").parquet(f"{table}/compacted")


def upsert_posts(messages: DataFrame, batch_id: int, out: str) -> None:
    """Bring the post table up to date with a batch of messages; an older version never wins."""
    deliveries = post_deliveries(messages)
    upsert(post_table_rows(deliveries), f"{out}/posts", batch_id)
    upsert(deliveries.select("post_id", "message_id").distinct(), f"{out}/copies", batch_id)


def distinct_copies(rows: DataFrame) -> DataFrame:
    return rows.select("post_id", "message_id").distinct()


def read_posts(spark: SparkSession, out: str) -> DataFrame:
    """The stored post table: the latest version of every post, first publication and copies."""
    return read_post_table(read_merged(spark, f"{out}/posts", newest_versions), read_merged(spark, f"{out}/copies", distinct_copies))


def compact_posts(spark: SparkSession, out: str) -> None:
    compact(spark, f"{out}/posts", newest_versions)
    compact(spark, f"{out}/copies", distinct_copies)


def start_post_table(spark: SparkSession, root: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None,
                     available_now: bool = False):
    """Keep the post table up to date with the message log."""
    log = read_table_stream(spark, root, "post_messages", max_files_per_trigger)
    writer = log.writeStream.foreachBatch(lambda batch, batch_id: upsert_posts(batch, batch_id, out)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")).start()


def upsert_authors(profiles: DataFrame, batch_id: int, table: str) -> None:
    """Bring the author dimension up to date with a batch of profile snapshots. Read it with ``newest_profiles``."""
    upsert(author_profile_latest(profiles), table, batch_id)


def newest_counts(rows: DataFrame) -> DataFrame:
    """One row per minute of stored counts: those of the latest batch replace earlier ones."""
    return rows.groupBy("timestamp").agg(F.max_by("num_tweets", "batch_id").alias("num_tweets"))
