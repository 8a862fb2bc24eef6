"""Reading the corpus tables, each stored as ``<root>/NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poststream.session import prepare_session


def read(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a table, over all its rows."""
    prepare_session(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").select(*columns)
