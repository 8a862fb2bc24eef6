"""Jobs over the delivery log itself: duplicates, delays, per-minute activity and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poststream.functions import payload as P
from poststream.operators.counts import count_per_minute, minute_of, to_counts_format
from poststream.operators.parsing import decode_messages, parsed_messages
from poststream.operators.scan import keyed_scan

QUANTILES = (0.5, 0.9, 0.99)


def posts_per_minute(messages: DataFrame) -> DataFrame:
    """Valid deliveries per publish minute over the whole log, in the counts-table format."""
    return to_counts_format(count_per_minute(parsed_messages(messages)))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per message id: the earliest received delivery, then the earliest published.

    ``deliveries`` counts the rows of the id. An aggregation with map-side combine, so a
    message redelivered very often is reduced before its rows meet.
    """
    first = F.min_by(F.struct("received_at", "publish_time"), F.struct("received_at", "publish_time"))
    return (
        messages.groupBy("message_id")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("deliveries"))
        .select("message_id", "first.publish_time", "first.received_at", "deliveries")
    )


def distinct_authors_per_minute(messages: DataFrame) -> DataFrame:
    valid = parsed_messages(messages)
    return valid.groupBy(minute_of(F.col("publish_time")).alias("minute")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct(F.col("attributes")["author_id"]).alias("authors"),
    )


def sliding_window_counts(messages: DataFrame, length: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Valid deliveries in windows of ``length`` starting every ``slide``; each row counts in
    every window that holds it, redeliveries included."""
    valid = parsed_messages(messages)
    w = F.window("publish_time", length, slide)
    return valid.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.countDistinct(F.col("attributes")["author_id"]).alias("authors"),
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "posts",
        "authors",
    )


def delay_seconds(received, published):
    """``received - published`` in seconds with microsecond precision (may be negative)."""
    return (F.unix_micros(received) - F.unix_micros(published)) / F.lit(1_000_000.0)


def arrival_delay_stats(messages: DataFrame) -> DataFrame:
    """Exact nearest-rank delay percentiles per publish hour.

    The p-th percentile is the value at rank ``ceil(p * n)`` of the hour's sorted delays. Ranks
    come from a :func:`keyed_scan` running count, which splits a burst hour over several tasks
    rather than sorting it in one, and no aggregate holds an hour's values in memory.
    """
    d = messages.select(
        F.date_trunc("hour", "publish_time").alias("hour"),
        delay_seconds(F.col("received_at"), F.col("publish_time")).alias("delay"),
    )
    ranked = keyed_scan(d, ["hour"], ["delay"], F.lit(1), "sum", "rank")
    sizes = d.groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max("delay").alias("max_delay"),
        F.count(F.when(F.col("delay") > 600, True)).alias("over_600s"),
    )
    with_n = ranked.join(sizes, "hour")

    def at(p):
        return F.max(F.when(F.col("rank") == F.ceil(F.col("messages") * F.lit(p)), F.col("delay")))

    picked = with_n.filter(
        F.col("rank").isin(
            F.ceil(F.col("messages") * F.lit(0.50)),
            F.ceil(F.col("messages") * F.lit(0.95)),
            F.ceil(F.col("messages") * F.lit(0.99)),
        )
    ).groupBy("hour").agg(at(0.50).alias("p50"), at(0.95).alias("p95"), at(0.99).alias("p99"))
    return sizes.join(picked, "hour").select("hour", "messages", "p50", "p95", "p99", "max_delay", "over_600s")


def approx_delay_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Delay quantiles per publish day from mergeable quantile summaries (rank error 1/accuracy)."""
    d = messages.select(
        F.to_date("publish_time").alias("day"),
        delay_seconds(F.col("received_at"), F.col("publish_time")).alias("delay"),
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = d.groupBy("day").agg(F.percentile_approx("delay", qs, accuracy).alias("est"))
    return est.select(
        "day",
        F.posexplode(F.col("est")).alias("i", "delay_estimate"),
    ).select(
        "day",
        F.element_at(qs, F.col("i") + 1).alias("q"),
        F.col("delay_estimate").cast("double").alias("delay_estimate"),
    )


def approx_distinct_authors(messages: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct authors per hour and per day from HyperLogLog sketches.

    Hourly sketches are built once and their union gives the days, so the log is read once.
    The sketch counts exactly while a period has few authors and keeps about 1% relative
    error at any size. A sketch that was never merged also remembers the order of its rows, so
    each is merged with itself before it is read; the estimate then depends on the authors alone.
    """
    valid = parsed_messages(messages).select(
        "publish_time", F.col("attributes")["author_id"].alias("author_id")
    ).filter(F.col("author_id").isNotNull())
    hourly = valid.groupBy(F.date_trunc("hour", "publish_time").alias("period")).agg(
        F.hll_sketch_agg("author_id", lg_config_k).alias("sketch")
    )
    daily = hourly.groupBy(F.date_trunc("day", "period").alias("period")).agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return hourly.select(F.lit("hour").alias("grain"), "period", "sketch").unionByName(
        daily.select(F.lit("day").alias("grain"), "period", "sketch")
    ).select("grain", "period", F.hll_sketch_estimate(F.hll_union("sketch", "sketch")).alias("authors_estimate"))


def dead_letter_summary_hourly(messages: DataFrame) -> DataFrame:
    decoded = decode_messages(messages).select(
        F.date_trunc("hour", "publish_time").alias("hour"), "reason"
    )
    per_hour = decoded.groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("reason") == "invalid_utf8", True)).alias("invalid_utf8"),
        F.count(F.when(F.col("reason") == "invalid_json", True)).alias("invalid_json"),
    )
    stacked = per_hour.select(
        "hour",
        "messages",
        F.explode(
            F.array(
                F.struct(F.lit("invalid_utf8").alias("reason"), F.col("invalid_utf8").alias("n")),
                F.struct(F.lit("invalid_json").alias("reason"), F.col("invalid_json").alias("n")),
            )
        ).alias("r"),
    ).filter(F.col("r.n") > 0)
    return stacked.select(
        "hour",
        F.col("r.reason").alias("reason"),
        F.col("r.n").alias("dead_letters"),
        "messages",
        (F.col("r.n") / F.col("messages")).alias("share"),
    )


def redelivery_stats_hourly(messages: DataFrame) -> DataFrame:
    """Deliveries and first deliveries per received hour, and posts republished under new ids.

    The first delivery of a message id is found by aggregation (one row per id), then counted
    by the hour it was received in; no delivery row is joined back.
    """
    firsts = messages.groupBy("message_id").agg(
        F.min_by(F.struct("received_at", F.col("attributes")["id"].alias("post_id")), F.col("received_at")).alias("f")
    ).select("message_id", F.col("f.received_at").alias("received_at"), F.col("f.post_id").alias("post_id"))
    republished = (
        firsts.filter(F.col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(F.countDistinct("message_id").alias("ids"))
        .filter(F.col("ids") >= 2)
        .select("post_id", F.lit(True).alias("republished"))
    )
    first_stats = (
        firsts.join(republished, "post_id", "left")
        .groupBy(F.date_trunc("hour", "received_at").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("first_deliveries"),
            F.countDistinct(F.when(F.col("republished"), F.col("post_id"))).alias("republished_posts"),
        )
    )
    all_stats = messages.groupBy(F.date_trunc("hour", "received_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    return all_stats.join(first_stats, "hour", "left").select(
        "hour",
        "deliveries",
        F.coalesce("first_deliveries", F.lit(0)).alias("first_deliveries"),
        (F.col("deliveries") - F.coalesce("first_deliveries", F.lit(0))).alias("redeliveries"),
        F.coalesce("republished_posts", F.lit(0)).alias("republished_posts"),
    )


def message_attribute_mismatch(messages: DataFrame) -> DataFrame:
    """Deliveries whose attributes disagree with their payload, with the first problem found."""
    d = decode_messages(messages)
    v = F.col("payload")
    attrs = F.col("attributes")
    is_object = F.col("valid") & (F.col("kind") == "object")
    problem = (
        F.when(~is_object, F.lit("unparsed"))
        .when(~F.map_contains_key(attrs, "id") | ~F.map_contains_key(attrs, "author_id"), F.lit("missing_attribute"))
        .when(~F.coalesce(attrs["id"] == P.json_string(v, "$.id"), F.lit(False)), F.lit("id_mismatch"))
        .when(~F.coalesce(attrs["author_id"] == P.json_string(v, "$.author_id"), F.lit(False)), F.lit("author_mismatch"))
    )
    return d.select("message_id", "publish_time", problem.alias("problem")).filter(F.col("problem").isNotNull())


def messages_per_rule_daily(messages: DataFrame) -> DataFrame:
    objects = parsed_messages(messages).filter(F.col("kind") == "object")
    v = F.col("payload")
    return objects.select(
        F.to_date("publish_time").alias("day"),
        P.json_string(v, "$.stream_rule").alias("stream_rule"),
        P.json_string(v, "$.id").alias("post_id"),
    ).groupBy("day", "stream_rule").agg(
        F.count(F.lit(1)).alias("deliveries"), F.countDistinct("post_id").alias("posts")
    )


def minute_count_anomalies(messages: DataFrame, history: int = 60, sigmas: float = 4.0, floor: int = 10) -> DataFrame:
    """Minutes whose count is far above the mean of the ``history`` minutes before them.

    Empty minutes count as zero. Every minute's count is scattered to the ``history`` later
    minutes it is history for, and the trailing sums are aggregated per target minute; this
    equi-aggregation stays balanced however busy a minute is, unlike a window over the global
    time order, which would run in one task.
    """
    counts = count_per_minute(parsed_messages(messages)).withColumn(
        "m", F.unix_seconds("window_start") / 60
    ).select(F.col("m").cast("long").alias("m"), F.col("n"))
    first_minute = counts.agg(F.min("m")).scalar()
    scattered = counts.select(
        "m", F.col("n").cast("double").alias("n"), F.explode(F.sequence(F.lit(1), F.lit(history))).alias("step")
    ).select((F.col("m") + F.col("step")).alias("target"), "n")
    trailing = scattered.groupBy("target").agg(
        F.sum("n").alias("s1"), F.sum(F.col("n") * F.col("n")).alias("s2")
    )
    scored = (
        counts.filter(F.col("m") >= first_minute + history)
        .join(trailing, counts["m"] == trailing["target"], "left")
        .select(
            "m",
            "n",
            (F.coalesce("s1", F.lit(0.0)) / history).alias("mean"),
            (F.coalesce("s2", F.lit(0.0)) / history).alias("sq"),
        )
        .withColumn("sd", F.sqrt(F.greatest(F.col("sq") - F.col("mean") * F.col("mean"), F.lit(0.0))))
    )
    return scored.filter(
        (F.col("n") > F.col("mean") + sigmas * F.col("sd")) & (F.col("n") >= floor)
    ).select(
        F.timestamp_seconds(F.col("m") * 60).alias("minute"),
        F.col("n").alias("posts"),
        F.col("mean").alias("trailing_mean"),
        F.col("sd").alias("trailing_sd"),
    )
