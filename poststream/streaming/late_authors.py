"""Completing landed posts with profiles that arrive later, as a stream of their own.

A first query gives every landed post an id and stores it, so no post can be lost or doubled later. A
second one joins the stored posts to the stream of profiles. Its state holds only posts that still wait
and profiles that a post within ``delay`` could still need: the watermark is that of the slower stream,
so one stream may run ahead of the other by any time. :func:`read_late_authors` gives every post with
the first profile found so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poststream.operators.authors import landed_posts
from poststream.sources.tables import read_if_present, read_table_stream

POSTS = "delivery string, post_id string, author_id string, received_at timestamp"
FOUND = "delivery string, observed_at timestamp, username string, followers_count long"


def start_late_authors(spark: SparkSession, root: str, out: str, wait_hours: int = 24, delay: str = "1 hour",
                       max_files_per_trigger: int | None = None, available_now: bool = False):
    """Start both queries and return them; call it again after a stop to go on.

    ``delay`` is how far out of order rows of one stream may come.
    """

    def start(rows: DataFrame, name: str):
        writer = rows.writeStream.format("parquet").option("path", f"{out}/{name}").option("checkpointLocation", f"{out}/_checkpoints/{name}")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()

    landed = landed_posts(read_table_stream(spark, root, "feed_responses", max_files_per_trigger))
    storing = start(landed.select(F.expr("uuid()").alias("delivery"), "*"), "posts")
    if available_now:
        storing.awaitTermination()
    posts = spark.readStream.schema(POSTS).parquet(f"{out}/posts").withWatermark("received_at", delay)
    profiles = read_table_stream(spark, root, "author_profiles", max_files_per_trigger).withWatermark("observed_at", delay)
    in_time = F.expr(f"observed_at >= received_at AND observed_at <= received_at + INTERVAL {wait_hours} HOURS")
    joined = posts.join(profiles, (F.col("author_id") == F.col("id")) & in_time)
    found = joined.select("delivery", "observed_at", "username", F.col("public_metrics.followers_count").alias("followers_count"))
    return [storing, start(found, "profiles")]


def read_late_authors(spark: SparkSession, out: str) -> DataFrame:
    """Every stored post with the first profile seen after it, null while there is none."""
    posts = spark.read.schema(POSTS).parquet(f"{out}/posts")
    found = read_if_present(spark, FOUND, f"{out}/profiles")
    if found is None:
        found = spark.createDataFrame([], FOUND)
    ranked = F.struct(F.col("followers_count").isNotNull(), "followers_count", "username")
    instants = found.groupBy("delivery", "observed_at").agg(F.max_by(F.struct("username", "followers_count", "observed_at"), ranked).alias("p"))
    first = instants.groupBy("delivery").agg(F.min_by("p", "observed_at").alias("p"))
    return posts.join(first, "delivery", "left").select("post_id", "author_id", "received_at", "p.username", "p.followers_count", "p.observed_at")
