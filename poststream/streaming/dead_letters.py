"""Streaming dead letters: unparsable messages filed as JSON lines per one-minute window.

Rows go to ``<root>/tweet_deadletter/window_key=<minute>/`` with the payload text (when it is
UTF-8), the original bytes (base64 in JSON, so embedded newlines survive) and the reason.
Each trigger flushes what arrived since the last one (every 60 s of processing time by
default); the file sink's commit log makes a flushed row never repeat after a restart, and one
shuffle per flush puts each window's rows in one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poststream.operators.parsing import dead_letters
from poststream.sources.tables import read_table_stream


def dead_letter_rows(messages: DataFrame) -> DataFrame:
    rows = dead_letters(messages)
    return rows.withColumn("window_key", F.date_format("window_start", "yyyy-MM-dd'T'HH:mm"))


def start_dead_letters(spark: SparkSession, source: DataFrame, root: str, checkpoint: str,
                       flush: str = "60 seconds", available_now: bool = False):
    rows = dead_letter_rows(source).repartition("window_key")
    writer = (
        rows.writeStream.format("json")
        .option("path", f"{root.rstrip('/')}/tweet_deadletter")
        .option("checkpointLocation", checkpoint)
        .option("ignoreNullFields", "false")
        .partitionBy("window_key")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=flush)
    return writer.start()


def start_dead_letters_from_log(spark: SparkSession, root: str, out_root: str, checkpoint: str,
                                available_now: bool = False):
    return start_dead_letters(spark, read_table_stream(spark, root, "post_messages"), out_root, checkpoint,
                              available_now=available_now)
