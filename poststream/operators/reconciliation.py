"""Comparing what one job wrote with what another should have read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poststream.operators.counts import parse_counts_timestamp


def feed_log_reconciliation(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per post id found in the feed or in the log, with its status.

    ``published`` stands on both sides, ``unlanded`` only in the log. A post that only landed is ``missing`` from
    the log, or was ``rejected`` when no landing of it has an author. Each side is reduced to one row per id
    before they meet, so repeats on both sides never multiply.
    """
    landed = responses.where("data.id is not null").groupBy(F.col("data.id").alias("post_id")).agg(
        F.min("received_at").alias("first_landed"), F.count("*").alias("landings"), F.count("data.author_id").alias("authored")
    )
    published = messages.select("message_id", "publish_time", F.col("attributes")["id"].alias("post_id")).where("post_id is not null")
    published = published.groupBy("post_id").agg(
        F.min("publish_time").alias("first_published"), F.countDistinct("message_id").alias("messages")
    )
    status = (
        F.when(F.col("landings").isNull(), "unlanded").when(F.col("messages").isNotNull(), "published")
        .when(F.col("authored") == 0, "rejected").otherwise("missing")
    )
    none = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return landed.join(published, "post_id", "full").select(
        "post_id", status.alias("status"), "first_landed", "first_published", none("landings"), none("messages")
    )


def pane_history(appends: DataFrame, labelled: DataFrame) -> DataFrame:
    """Every pane of the counts table in order, with the count that the log had for its minute at that time.

    ``labelled`` are the log's valid rows with their lateness. Each falls between two panes of its minute, and
    the counts in between are summed up along the panes, so no log row meets more than one pane.
    """
    minute = parse_counts_timestamp(F.col("timestamp"))
    panes = appends.dropDuplicates(["append_id"]).select("*", minute.alias("minute"))
    times = panes.where("minute is not null").groupBy(F.col("minute").alias("window_start")).agg(F.array_sort(F.collect_set("appended_at")).alias("times"))
    counted = labelled.where("label != 'dropped'").select("window_start", "received_at").join(times, "window_start")
    seen_by = F.get(F.filter("times", lambda t: t >= F.col("received_at")), 0).alias("appended_at")
    between = counted.select(F.col("window_start").alias("minute"), seen_by).groupBy("minute", "appended_at").agg(F.count("*").alias("rows"))
    moments = panes.select("minute", "appended_at").distinct().join(between, ["minute", "appended_at"], "left")
    so_far = F.sum("rows").over(Window.partitionBy("minute").orderBy("appended_at"))
    moments = moments.select("minute", "appended_at", F.coalesce(so_far, F.lit(0)).alias("log_count"))
    order = Window.partitionBy("timestamp").orderBy("append_id")
    n = F.col("num_tweets").cast("bigint")
    return panes.join(moments, ["minute", "appended_at"], "left").select(
        "timestamp", (F.row_number().over(order) - 1).cast("int").alias("pane_index"), "appended_at", n.alias("num_tweets"),
        (n - F.lag(n).over(order)).alias("correction"), F.coalesce("log_count", F.lit(0)).alias("log_count"),
    ).withColumn("difference", F.col("num_tweets") - F.col("log_count"))
