"""Batch and streaming readers for the landed tables, each against its declared schema.

A table named ``NAME`` lives at ``<root>/NAME.parquet`` (a file or a folder of part files).
Reading with a schema skips inference; Catalyst still prunes columns and pushes filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from poststream import schemas
from poststream.session import prepare_session


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read one landed table in batch, against its declared schema or a narrower ``schema``.

    A narrower schema reads only the listed leaves. Use it when a query tests whether a struct
    is null but needs few of its fields: Spark keeps a struct whole when its nullness is
    tested, while a struct read with one leaf still carries its exact nullness.
    """
    prepare_session(spark)
    return spark.read.schema(schema or schemas.TABLES[name]).parquet(table_path(root, name))


def read_if_present(spark: SparkSession, schema: str, path: str) -> DataFrame | None:
    """A stored table, or None when nothing was ever written at ``path``.

    Any other failure is raised: taking an unreadable table for an empty one would lose its state.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_table_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read one landed table as an unbounded stream of files.

    A file source needs a directory, so a single-file table is read from its parent folder with
    a glob filter on the file name; a folder table is read as is.
    """
    import os

    prepare_session(spark)
    path = table_path(root, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def read_post_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "post_messages")


def read_feed_responses(spark: SparkSession, root: str, schema=None) -> DataFrame:
    return read_table(spark, root, "feed_responses", schema)


def read_author_profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "author_profiles")


def read_stream_rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stream_rules")


def read_raw_schema_fields(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_schema_fields")


def read_minute_counts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "minute_counts")
