"""How many messages waited unread in the log at each minute, and how old the oldest one was."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poststream.operators.delivery import first_deliveries

# Spans are cut into aligned blocks of 1, 2, 4 ... 2^30 minutes, enough for 2,000 years.
LEVELS = 31


def unread_messages_by_minute(messages: DataFrame) -> DataFrame:
    """``(minute, unread, oldest_seconds)`` for every whole minute that the log spans.

    A message is unread from its publish time until its first delivery. Those minutes are covered by a
    few aligned blocks, at most two of each size, and equal blocks are counted together before they
    are shuffled. A minute then adds up the blocks that hold it, one of each size. So a message becomes
    a few dozen rows at most, however long it waited, and a burst is no more work than its messages.
    """
    # Minutes are numbered from 1970; ``start`` and ``end`` are the first not before each instant.
    waits = first_deliveries(messages).select(
        F.unix_micros("publish_time").alias("published"),
        F.expr("(unix_micros(publish_time) + 59999999) div 60000000").alias("start"),
        F.expr("(unix_micros(received_at) + 59999999) div 60000000").alias("end"),
        F.expr("unix_micros(received_at) div 60000000").alias("last"),
    )
    # Of the blocks of 2^k minutes inside a span, larger ones cover all but an odd one at either end.
    blocks = waits.select("published", F.expr(f"""
        explode(flatten(transform(
            transform(
                sequence(0, {LEVELS - 1}),
                k -> struct(k AS level, shiftright(start + shiftleft(1L, k) - 1, k) AS low, shiftright(`end`, k) AS high)
            ),
            s -> filter(
                array(
                    named_struct('level', s.level, 'block', if(s.low & 1 = 1, s.low, null)),
                    named_struct('level', s.level, 'block', if(s.high & 1 = 1, s.high - 1, null))
                ),
                side -> s.low < s.high AND side.block IS NOT NULL
            )
        )))""").alias("b"))
    held = blocks.groupBy("b.level", "b.block").agg(F.count(F.lit(1)).alias("n"), F.min("published").alias("oldest"))
    span = waits.agg(F.min("start").alias("first"), F.max("last").alias("last")).where("first <= last")
    minutes = span.select(F.explode(F.sequence("first", "last")).alias("at"))
    levels = minutes.select("at", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level"))
    found = levels.withColumn("block", F.expr("shiftright(at, level)")).join(held, ["level", "block"], "left")
    return found.groupBy("at").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("unread"), F.min("oldest").alias("oldest")).select(
        F.timestamp_seconds(F.col("at") * 60).alias("minute"),
        "unread",
        F.expr("(at * 60000000 - oldest) div 1000000").alias("oldest_seconds"),
    )
