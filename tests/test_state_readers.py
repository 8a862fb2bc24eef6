"""Only a missing table counts as empty, and sketches do not remember row order."""

import pytest
from pyspark.sql import functions as F

from poststream.operators.delivery import approx_distinct_authors
from poststream.sources.tables import read_if_present


def test_missing_is_empty_but_unreadable_is_an_error(spark, scratch_dir):
    assert read_if_present(spark, "id string", f"{scratch_dir}/none") is None
    with open(f"{scratch_dir}/part-0.parquet", "w") as file:
        file.write("made up: not a Parquet file")
    with pytest.raises(Exception, match="parquet|Parquet|PARQUET"):
        read_if_present(spark, "id string", scratch_dir).collect()


def test_author_estimates_do_not_depend_on_row_order(spark):
    rows = spark.range(60_000).select(
        F.col("id").cast("string").alias("message_id"),
        F.lit("2026-03-02 10:00:00").cast("timestamp").alias("publish_time"),
        F.encode(F.lit("{}"), "UTF-8").alias("value"),
        F.create_map(F.lit("author_id"), F.col("id").cast("string")).alias("attributes"),
        "id",
    )
    found = [approx_distinct_authors(rows.repartition(1).sortWithinPartitions(order)).where("grain = 'hour'").first() for order in (F.asc("id"), F.desc("id"))]
    assert found[0].authors_estimate == found[1].authors_estimate
