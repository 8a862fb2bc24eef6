"""Word, hashtag and mention rules, checked against a direct Python statement of each rule."""

import unicodedata

import pytest
import regex
from pyspark.sql import functions as F

from poststream.functions import text as TX
from poststream.operators.feed import filter_by_rule, rule_words

# Made-up post texts covering case, accents in both Unicode forms, full-width letters,
# emoji, retweet prefixes, mentions glued to words and very long repetition.
TEXTS = [
    "Solar POWER is here #Solar #solar #SOLAR",
    "café vs café #café #café",
    "Ｓｏｌａｒ #ＳｏｌａｒＰｏｗｅｒ",
    "RT @SunGrid: mail me@example.com and @Heat_Pump, @x",
    "tag#inside ##double #_under #123 #über-cool \U0001F50B#battery",
    "  spaced\tout\n\nlines  ",
    "solar-powered solarpower POWER, #solar",
    "",
    "word " * 2000,
]


def words_py(t):
    return regex.findall(r"[\p{L}\p{M}\p{Nd}_]+", unicodedata.normalize("NFKC", t).lower())


def tags_py(t):
    n = unicodedata.normalize("NFKC", t)
    return sorted({m.lower() for m in regex.findall(r"(?<![\p{L}\p{Nd}_])#([\p{L}\p{M}\p{Nd}_]+)", n)})


def mentions_py(t):
    return sorted({m.lower() for m in regex.findall(r"(?<![\p{L}\p{Nd}_])@([A-Za-z0-9_]+)", t)})


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, text string")
    out = df.select(
        "i",
        TX.words(F.col("text")).alias("w"),
        F.array_sort(TX.hashtags(F.col("text"))).alias("h"),
        F.array_sort(TX.mentions(F.col("text"))).alias("m"),
    ).collect()
    return {r.i: r for r in out}


def test_words(rows):
    for i, t in enumerate(TEXTS):
        assert rows[i].w == words_py(t), t


def test_hashtags(rows):
    for i, t in enumerate(TEXTS):
        assert rows[i].h == tags_py(t), t


def test_mentions(rows):
    for i, t in enumerate(TEXTS):
        assert rows[i].m == mentions_py(t), t


def test_rule_matching(spark):
    texts = ["POWER, #solar", "solar", "solar powered", "solar-powered", "solarpower", "Power of SOLAR!"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select(F.struct("text").alias("data"))
    kept = {r.data.text for r in filter_by_rule(df, "solar power").collect()}
    assert kept == {"POWER, #solar", "Power of SOLAR!"}


def test_rule_without_words_is_refused():
    with pytest.raises(ValueError):
        rule_words("  # ")
    assert rule_words(" #gridstorage  Battery ") == ["gridstorage", "battery"]
