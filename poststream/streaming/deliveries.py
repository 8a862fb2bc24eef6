"""Streaming forms of delivery-level jobs: first arrival per message id, and author enrichment.

The dedup job is a streaming aggregation in update mode: each micro-batch emits the current
first arrival of every message id it touched, written under ``batch_id=N`` (overwrite, so a
replayed batch replaces itself). Reading takes, per id, the row of the latest batch, which is
the final state. The aggregation keeps one row of state per message id; a feed that bounds
redelivery (say two days) can add a watermark on ``received_at`` to expire that state.

The enrichment job is a stream-static join: each micro-batch of valid messages is joined to
the author dimension as it is when the batch runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poststream.operators.authors import enrich_with_authors
from poststream.operators.parsing import parsed_messages
from poststream.sources.tables import read_table_stream


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_dedup_messages(spark: SparkSession, root: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = False):
    stream = read_table_stream(spark, root, "post_messages", max_files_per_trigger)
    first = F.min_by(F.struct("received_at", "publish_time"), F.struct("received_at", "publish_time"))
    state = stream.groupBy("message_id").agg(first.alias("first"), F.count(F.lit(1)).alias("deliveries"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "message_id", "first.publish_time", "first.received_at", "deliveries"
        ).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = state.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_dedup_messages(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.schema(
        "message_id string, publish_time timestamp, received_at timestamp, deliveries long, batch_id long"
    ).parquet(out)
    latest = F.max_by(F.struct("publish_time", "received_at", "deliveries"), "batch_id")
    return rows.groupBy("message_id").agg(latest.alias("r")).select(
        "message_id", "r.publish_time", "r.received_at", "r.deliveries"
    )


def start_enriched_messages(spark: SparkSession, root: str, dimension: DataFrame, out: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = False):
    stream = read_table_stream(spark, root, "post_messages", max_files_per_trigger)
    enriched = enrich_with_authors(parsed_messages(stream), dimension)
    writer = enriched.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()
