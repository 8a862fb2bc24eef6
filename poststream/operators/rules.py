"""The history of filter rules: which rule was in force when, and what each rule matches.

A new rule replaces all earlier ones from its ``valid_from``; on equal ``valid_from`` the larger
``rule_id`` wins. Each rule therefore holds on ``[valid_from, next valid_from)``.

Looking up the rule in force is a range join. Rather than compare every post with every rule,
each closed rule interval is cut into the UTC days it covers and joined on the day, then checked
against the exact bounds. The cut table has one row per rule and day it spans, so the join is
an equi-join whatever the number of rules; Catalyst broadcasts it when its size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poststream.functions import text as TX
from poststream.operators.feed import matches_terms

def rule_intervals(rules: DataFrame) -> DataFrame:
    """``(rule_id, stream_rule, terms, valid_from, valid_to)`` for the distinct rules.

    ``valid_to`` is null for the rule still in force; a rule replaced at the same instant by one
    with a larger id gets an empty interval and never holds.
    """
    distinct = rules.select("rule_id", "stream_rule", "valid_from").distinct()
    order = Window.orderBy("valid_from", "rule_id")
    return distinct.withColumn("valid_to", F.lead("valid_from").over(order)).withColumn(
        "terms", TX.rule_terms(F.col("stream_rule"))
    )


def rule_in_force(events: DataFrame, time_col: str, rules: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``rule_id``, ``rule_text`` and ``terms`` of the rule in force at ``time_col``.

    Closed intervals are cut into the days they cover and equi-joined on the day; the one
    interval still open (at most one row, as only the last rule has no successor) is joined
    with a broadcast range test. With ``how="inner"`` events before the first rule drop out;
    with ``how="left"`` they keep null rule columns.
    """
    intervals = rule_intervals(rules)
    closed = intervals.filter(F.col("valid_to") > F.col("valid_from")).select(
        F.col("rule_id").alias("c_id"),
        F.col("stream_rule").alias("c_text"),
        F.col("terms").alias("c_terms"),
        F.col("valid_from").alias("c_from"),
        F.col("valid_to").alias("c_to"),
        F.explode(
            F.sequence(F.to_date("valid_from"), F.to_date("valid_to"), F.expr("INTERVAL 1 DAY"))
        ).alias("c_day"),
    )
    open_rule = intervals.filter(F.col("valid_to").isNull()).select(
        F.col("rule_id").alias("o_id"),
        F.col("stream_rule").alias("o_text"),
        F.col("terms").alias("o_terms"),
        F.col("valid_from").alias("o_from"),
    )
    t = F.col(time_col)
    ev = events.withColumn("_day", F.to_date(t))
    with_closed = ev.join(
        closed,
        (F.col("_day") == F.col("c_day")) & (t >= F.col("c_from")) & (t < F.col("c_to")),
        "left",
    )
    with_open = with_closed.join(F.broadcast(open_rule), t >= F.col("o_from"), "left")
    tagged = with_open.select(
        *[F.col(c) for c in events.columns],
        F.coalesce("c_id", "o_id").alias("rule_id"),
        F.coalesce("c_text", "o_text").alias("rule_text"),
        F.coalesce("c_terms", "o_terms").alias("terms"),
    )
    if how == "inner":
        tagged = tagged.filter(F.col("rule_id").isNotNull())
    return tagged


def parse_iso_instant(text: Column) -> Column:
    """An ISO-8601 UTC instant such as ``2026-03-02T00:32:51.334Z``; null when unreadable."""
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(text),
    )


def apply_rule_history(responses: DataFrame, rules: DataFrame) -> DataFrame:
    """Each landed post kept when its text matches the rule in force at its creation time."""
    d = F.col("data")
    post_rows = responses.filter(d["id"].isNotNull() & d["created_at"].isNotNull()).select(
        d["id"].alias("post_id"),
        parse_iso_instant(d["created_at"]).alias("created_at"),
        d["text"].alias("text"),
    ).filter(F.col("created_at").isNotNull())
    tagged = rule_in_force(post_rows, "created_at", rules)
    with_words = tagged.filter(F.col("text").isNotNull()).withColumn("_words", TX.words(F.col("text")))
    return with_words.filter(matches_terms(F.col("_words"), F.col("terms"))).select("post_id", "created_at", "rule_id", F.col("rule_text").alias("stream_rule"))


def rule_backtest(responses: DataFrame, rules: DataFrame) -> DataFrame:
    """Every rule tested against every distinct landed post, per day of the post's landing.

    Matching is an equi-join of rule terms with post words: a post matches a rule when it holds
    all of the rule's distinct terms. No post is compared with a rule that shares no word.
    """
    d = F.col("data")
    latest = F.max_by(
        F.struct(d["text"].alias("text"), d["author_id"].alias("author_id"), F.col("received_at")),
        F.struct("received_at", "source_file", "line_no"),
    )
    distinct_posts = (
        responses.filter(d["id"].isNotNull() & d["text"].isNotNull())
        .groupBy(d["id"].alias("post_id"))
        .agg(latest.alias("p"))
        .select("post_id", "p.author_id", F.to_date("p.received_at").alias("day"), "p.text")
    )
    post_words = distinct_posts.select(
        "post_id", "author_id", "day", F.explode(F.array_distinct(TX.words(F.col("text")))).alias("word")
    )
    terms = (
        rules.select("rule_id", "stream_rule")
        .distinct()
        .select("rule_id", TX.rule_terms(F.col("stream_rule")).alias("terms"))
        .select("rule_id", F.size("terms").alias("n_terms"), F.explode("terms").alias("word"))
    )
    hits = post_words.join(terms, "word").groupBy("rule_id", "n_terms", "post_id", "author_id", "day").agg(
        F.count(F.lit(1)).alias("hit")
    )
    matched = hits.filter(F.col("hit") == F.col("n_terms"))
    return matched.groupBy("rule_id", "day").agg(
        F.count(F.lit(1)).alias("matches"), F.countDistinct("author_id").alias("authors")
    )


def rule_tag_audit(objects: DataFrame, rules: DataFrame) -> DataFrame:
    """Compare each delivery's ``stream_rule`` with the rule in force when it was published.

    ``objects`` carries ``publish_time`` and ``stream_rule`` (null when absent or not a string).
    """
    tagged = rule_in_force(objects.select("publish_time", "stream_rule"), "publish_time", rules, how="left")
    outcome = (
        F.when(F.col("rule_id").isNull(), F.lit("no_rule"))
        .when(F.col("stream_rule").isNull(), F.lit("missing"))
        .when(F.col("stream_rule") == F.col("rule_text"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return tagged.groupBy(F.to_date("publish_time").alias("day"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("deliveries")
    )
