"""Graph queries over the post table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poststream.operators import graphs, posts
from poststream.session import stored
from poststream.sources import read_post_messages


def _posts(spark: SparkSession, root: str, *fields: str) -> DataFrame:
    """The post table, read from the log once: every graph job goes over it several times."""
    return stored(posts.posts(read_post_messages(spark, root), *fields), "posts")


def conversation_components(spark: SparkSession, root: str) -> DataFrame:
    return graphs.conversation_components(_posts(spark, root, "references"))


def thread_roots(spark: SparkSession, root: str) -> DataFrame:
    return graphs.thread_roots(_posts(spark, root, "references"))


def thread_sizes(spark: SparkSession, root: str) -> DataFrame:
    table = _posts(spark, root, "author_id", "references")
    return graphs.thread_sizes(table, graphs.thread_roots(table))


def reply_graph_pagerank(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = graphs.author_graph(_posts(spark, root, "author_id", "references"))
    return graphs.pagerank(nodes, edges)
