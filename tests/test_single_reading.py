"""Queries that go over the posts several times read the message log once."""

import json
import os

import pytest

from poststream.operators.posts import posts
from poststream.plans import graphs
from tests.helpers import messages, ts


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A message log made up for the test: two authors answer each other."""
    at, folder = ts("2026-03-02 12:00:00"), str(tmp_path_factory.mktemp("log"))
    payloads = [{"id": str(i), "author_id": "ab"[i % 2], "text": "one two three four", "referenced_tweets": [{"type": "replied_to", "id": str(i - 1)}]} for i in range(6)]
    log = messages(spark, [(f"m{i}", at, at, json.dumps(p).encode(), {}) for i, p in enumerate(payloads)])
    log.write.parquet(os.path.join(folder, "post_messages.parquet"))
    return folder


def parsers(table):
    return table._jdf.queryExecution().optimizedPlan().toString().count("parseJson")


def test_a_payload_is_parsed_once_for_all_its_fields(spark, root):
    # One value is told from several by two parsers.
    assert parsers(posts(spark.read.parquet(f"{root}/post_messages.parquet"))) == 2


@pytest.mark.parametrize("query", [graphs.thread_roots, graphs.thread_sizes, graphs.reply_graph_pagerank])
def test_the_result_does_not_parse_the_log_again(spark, root, query):
    found = query(spark, root)
    assert parsers(found) == 0 and found.count() > 0
