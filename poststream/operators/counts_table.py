"""Jobs over the append-only counts table (``timestamp``, ``num_tweets`` as strings)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poststream.operators.counts import final_counts, parse_counts_timestamp
from poststream.operators.scan import keyed_scan


def counts_rollup(counts_table: DataFrame) -> DataFrame:
    """Hourly and daily totals of the final per-minute counts, from one pass over the minutes."""
    minutes = final_counts(counts_table).select(
        parse_counts_timestamp(F.col("timestamp")).alias("minute"), "num_tweets"
    )
    grains = F.explode(
        F.array(
            F.struct(F.lit("hour").alias("grain"), F.date_trunc("hour", "minute").alias("period")),
            F.struct(F.lit("day").alias("grain"), F.date_trunc("day", "minute").alias("period")),
        )
    )
    return minutes.select(grains.alias("g"), "num_tweets").groupBy("g.grain", "g.period").agg(
        F.sum("num_tweets").alias("posts"),
        F.count(F.lit(1)).alias("minutes"),
        F.max("num_tweets").alias("peak"),
    )


def counts_gaps(counts_table: DataFrame, min_minutes: int = 30) -> DataFrame:
    """Runs of at least ``min_minutes`` consecutive minutes without a row.

    A gap lies between a present minute and the next present one; the next minute comes from a
    :func:`keyed_scan` over the distinct minutes in descending order, so no single task orders
    the whole time line.
    """
    minutes = (
        counts_table.select((F.unix_seconds(parse_counts_timestamp(F.col("timestamp"))) / 60).cast("long").alias("m"))
        .filter(F.col("m").isNotNull())
        .distinct()
        .withColumn("desc_m", -F.col("m"))
    )
    nxt = keyed_scan(minutes, [], ["desc_m"], F.col("m"), "last", "next", inclusive=False)
    gaps = nxt.filter(F.col("next") - F.col("m") - 1 >= min_minutes)
    return gaps.select(
        F.timestamp_seconds((F.col("m") + 1) * 60).alias("gap_start"),
        F.timestamp_seconds((F.col("next") - 1) * 60).alias("gap_end"),
        (F.col("next") - F.col("m") - 1).alias("missing_minutes"),
    )


def merge_counts(existing_table: DataFrame, recomputed: DataFrame) -> DataFrame:
    """One final row per minute: recomputed minutes take the new count, others keep theirs.

    ``recomputed`` is in the counts-table format with one row per minute. Running the merge
    again on its own output gives the same table.
    """
    kept = final_counts(existing_table).select(
        "timestamp", F.col("num_tweets").cast("string").alias("num_tweets")
    )
    new = recomputed.select("timestamp", "num_tweets", F.lit("recomputed").alias("source"))
    return kept.join(new.select("timestamp"), "timestamp", "left_anti").select(
        "timestamp", "num_tweets", F.lit("kept").alias("source")
    ).unionByName(new)
