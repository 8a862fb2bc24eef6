"""Streaming minute counts with one on-time pane per window and running-total late panes.

Spark's own watermark offers either one final result (append mode, emitted only after the
allowed lateness) or updates before the window ends (update mode). The counts table wants
neither, so each micro-batch goes through :func:`emit_panes`, which keeps a small state table
of open windows beside the counts table:

- each row is labelled as in the batch job: its watermark is the largest publish time among the
  rows that arrived before it, in earlier batches or in its own; a row is dropped when that is
  ``allowed`` seconds past its window end;
- a window fires its on-time pane once the watermark passes its end;
- late rows emit a running total (late rows of one batch share a pane);
- windows whose lateness has expired leave the state.

When a replay ends, :func:`flush_panes` writes the windows that the watermark has not passed yet.

Outputs and state are written under ``batch_id=N`` folders with overwrite, so a batch that
Spark replays after a failure replaces its own output instead of appending it twice. The state
table holds only windows still open, a size bounded by the allowed lateness, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poststream.operators.counts import format_window_start
from poststream.operators.lateness import ALLOWED_LATENESS_SECONDS, arrival_watermarks, label_lateness
from poststream.operators.parsing import decode_messages
from poststream.sources.sinks import write_counts
from poststream.sources.tables import read_if_present, read_table_stream

STATE_SCHEMA = "window_start timestamp, n bigint, panes int, fired boolean"
COUNTS_SCHEMA = "timestamp string, num_tweets string"


def _saved_state(spark: SparkSession, state_path: str, before: int | None = None) -> tuple[int | None, object, DataFrame]:
    """``(batch, watermark, windows)`` as the latest batch (before ``before``, when given) left them.

    The watermark is written last and always has a row, so it tells which batch is complete.
    """
    marks = read_if_present(spark, "watermark timestamp, batch long", f"{state_path}/watermark")
    windows = read_if_present(spark, STATE_SCHEMA + ", batch long", f"{state_path}/windows")
    if marks is not None and before is not None:
        marks = marks.filter(F.col("batch") < before)
    last = marks.orderBy(F.desc("batch")).first() if marks is not None else None
    if last is None or windows is None:
        return None, None, spark.createDataFrame([], STATE_SCHEMA)
    return last["batch"], last["watermark"], windows.filter(F.col("batch") == last["batch"]).drop("batch")


def _pane(n: Column) -> list[Column]:
    return [format_window_start(F.col("window_start")).alias("timestamp"), n.cast("string").alias("num_tweets")]


def emit_panes(batch: DataFrame, batch_id: int, counts_path: str, state_path: str,
               allowed_seconds: int = ALLOWED_LATENESS_SECONDS) -> None:
    """Fold one micro-batch of messages into the pane state and append its panes."""
    spark = batch.sparkSession
    _, w0, previous = _saved_state(spark, state_path, before=batch_id)
    decoded = decode_messages(batch).select("publish_time", "received_at", "valid").persist()
    batch_max = decoded.agg(F.max("publish_time")).collect()[0][0]
    w1 = max([x for x in (w0, batch_max) if x is not None], default=None)

    saved = F.lit(w0).cast("timestamp")
    marks = arrival_watermarks(decoded).withColumn("watermark", F.greatest("watermark", saved))
    counted = label_lateness(decoded.filter("valid"), marks, allowed_seconds).groupBy("window_start").agg(
        F.count(F.when(F.col("label") == "on_time", True)).alias("on_time"),
        F.count(F.when(F.col("label") == "late", True)).alias("late"),
    ).filter("on_time + late > 0")
    w1_col = F.lit(w1).cast("timestamp")
    w_end = F.col("window_start") + F.expr("INTERVAL 60 SECONDS")
    late = F.coalesce("late", F.lit(0))
    state = previous.join(counted, "window_start", "full_outer").select(
        "window_start",
        (F.coalesce("n", F.lit(0)) + F.coalesce("on_time", F.lit(0))).alias("before_late"),
        late.alias("late"),
        F.coalesce("panes", F.lit(0)).alias("panes"),
        F.coalesce("fired", F.lit(False)).alias("fired"),
        F.coalesce(w_end <= w1_col, F.lit(False)).alias("ended"),
    ).withColumn("first_pane", F.expr("ended and not fired and before_late > 0")).persist()
    total = F.col("before_late") + F.col("late")
    panes = state.filter("first_pane").select(*_pane(F.col("before_late"))).unionByName(
        state.filter("late > 0").select(*_pane(total))
    )
    write_counts(panes, counts_path, batch_id)
    kept = state.select(
        "window_start",
        total.alias("n"),
        (F.col("panes") + F.col("first_pane").cast("int") + (F.col("late") > 0).cast("int")).alias("panes"),
        (F.col("fired") | F.col("ended")).alias("fired"),
    )
    if w1 is not None:
        kept = kept.filter(w_end + F.expr(f"INTERVAL {allowed_seconds} SECONDS") > w1_col)
    kept.coalesce(1).write.mode("overwrite").parquet(f"{state_path}/windows/batch={batch_id}")
    spark.createDataFrame([(w1,)], "watermark timestamp").coalesce(1).write.mode("overwrite").parquet(
        f"{state_path}/watermark/batch={batch_id}"
    )
    state.unpersist()
    decoded.unpersist()


def flush_panes(spark: SparkSession, counts_path: str, state_path: str) -> None:
    """Write the windows still open after the last batch, at the end of a replay.

    The state stays as it is: if the stream goes on, such a window fires again with its full count,
    and the largest count of a minute is its final one. The panes lie under a negative batch number,
    which no batch uses, so flushing twice writes them once.
    """
    last, _, windows = _saved_state(spark, state_path)
    if last is not None:
        write_counts(windows.filter("not fired").select(*_pane(F.col("n"))), counts_path, -1 - last)


def read_counts_table(spark: SparkSession, counts_path: str) -> DataFrame:
    """The counts table written by the job: every pane appended so far."""
    return spark.read.schema(COUNTS_SCHEMA + ", batch_id long").parquet(counts_path).select("timestamp", "num_tweets")


def start_minute_counts(spark: SparkSession, root: str, counts_path: str, state_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = False):
    """Start the streaming count over ``<root>/post_messages``; returns the StreamingQuery."""
    stream = read_table_stream(spark, root, "post_messages", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: emit_panes(df, batch_id, counts_path, state_path)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
