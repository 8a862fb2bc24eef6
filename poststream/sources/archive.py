"""The post archive whose JSON records follow one another without any separator.

A record is a JSON object, so ``}{`` stands between any two, and in a text now and then. The files are cut there,
at any number of places at once, and pieces that end inside a text are joined again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poststream.operators.scan import keyed_scan

BORDER = "}{"
POST_RECORD = (
    "id string, author_id string, user struct<id: string>, stream_rule string, lang string, "
    "organic_metrics struct<like_count: bigint>, text string"
)


def write_records(records: DataFrame, path: str) -> None:
    """Add ``records`` to the archive at ``path``, one JSON object each, directly after one another."""
    text = F.to_json(F.struct(*records.columns))
    # The closing brace of each record is written as the line separator, so nothing stands between two.
    records.select(F.substring(text, F.lit(1), F.length(text) - 1)).write.mode("append").option("lineSep", "}").text(path)


def _open_quotes(piece: Column) -> Column:
    """1 when a piece holds an odd number of quotes that are not escaped, else 0."""
    plain = F.replace(F.replace(piece, F.lit("\\\\"), F.lit("")), F.lit('\\"'), F.lit(""))
    return (F.length(plain) - F.length(F.replace(plain, F.lit('"'), F.lit("")))) % 2


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of every record, as ``record``, from one archive file or many.

    Spark cuts long files anywhere and each task finds the next border itself. A border lies inside a text when an
    odd number of quotes stands before it in its file; only the few pieces around such borders are brought together.
    """
    order = ["block", "at"]
    pieces = spark.read.option("lineSep", BORDER).text(path).select(
        F.col("value").alias("piece"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    ).withColumn("at", F.monotonically_increasing_id()).withColumn("open", _open_quotes(F.col("piece")))
    scanned = keyed_scan(pieces, ["file"], order, F.col("open"), "sum", "before", inclusive=False)
    place = F.struct(*order)
    ends = scanned.groupBy("file").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    starts = F.col("before") % 2 == 0
    marked = scanned.join(ends, "file").select(
        "file", *order, "open", starts.alias("starts"),
        # The border took a brace from either side.
        F.concat(F.when(place == F.col("first"), "").otherwise("{"), "piece", F.when(place == F.col("last"), "").otherwise("}")).alias("piece"),
    )
    whole = marked.where("starts and open = 0").select(F.col("piece").alias("record"))
    broken = keyed_scan(marked.where("not starts or open = 1"), ["file"], order, F.col("starts").cast("int"), "sum", "number")
    parts = F.array_sort(F.collect_list(F.struct(*order, "piece")))
    joined = broken.groupBy("file", "number").agg(F.array_join(F.transform(parts, lambda p: p["piece"]), "").alias("record"))
    return whole.unionByName(joined.select("record"))


def archived_posts(records: DataFrame) -> DataFrame:
    """Archive records as post rows; null or absent fields give null."""
    r = F.from_json("record", POST_RECORD)
    return records.select(r.alias("r")).select(
        F.col("r.id").alias("post_id"), "r.author_id", F.col("r.user.id").alias("user_id"), "r.stream_rule", "r.lang",
        "r.organic_metrics.like_count", "r.text",
    )
