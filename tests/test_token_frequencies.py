"""Word counts per language over the latest version of every post."""

import json

import pytest

from poststream.plans import post_table
from tests.helpers import messages, ts

# Posts made up for the test: (hour published, post id, language, text).
POSTS = [
    (1, "1", "en", "replaced words"),
    (2, "1", "en", "red Blue red, RED #blue"),
    (2, "2", "en", "blue ｂｌｕｅ"),
    (1, "3", None, "red"),
    (1, "4", "en", None),
    (1, "5", "en", ""),
    (1, "6", "en", "!?"),
    (1, "7", "de", "red"),
    (2, "7", "de", None),
    (1, None, "en", "red"),
]


@pytest.fixture(scope="module")
def frequencies(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("log"))
    rows = []
    for i, (hour, post_id, lang, text) in enumerate(POSTS):
        at = ts(f"2026-03-02 {hour:02}:00:00")
        rows.append((f"m{i}", at, at, json.dumps({"id": post_id, "lang": lang, "text": text}).encode(), {}))
    messages(spark, rows + rows[1:2]).write.parquet(f"{folder}/post_messages.parquet")
    return post_table.token_frequencies_by_lang(spark, folder)


def test_repeats_count_as_occurrences_and_once_per_post(frequencies):
    got = {(r.lang, r.token): (r.occurrences, r.posts) for r in frequencies.collect()}
    assert got == {("en", "red"): (3, 1), ("en", "blue"): (4, 2), (None, "red"): (1, 1)}


def test_words_are_shuffled_only_as_counts_per_language(frequencies):
    plan = frequencies.select("*")._jdf.queryExecution().executedPlan().toString()
    # One exchange finds the latest version of each post, the other adds up the counts.
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("ArrowEvalPython") == 1
