"""Learned and approximate text jobs: sensitivity scoring, language identification,
near-duplicate pairs, heavy-hitter tokens and a volume forecast.

Training and scoring use Spark ML pipelines (feature hashing, so no vocabulary is collected),
so both run distributed. Only fitted model coefficients live on the driver.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark import StorageLevel

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    NGram,
    StringIndexer,
    UnivariateFeatureSelector,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poststream.functions import text as TX
from poststream.session import stored

SPLIT_DAY = dt.datetime(2026, 3, 7, tzinfo=dt.timezone.utc)


def _split(rows: DataFrame, split_at: dt.datetime):
    at = F.lit(split_at).cast("timestamp")
    return rows.filter(F.col("first_published") < at), rows.filter(F.col("first_published") >= at)


def sensitive_classifier(post_table: DataFrame, split_at: dt.datetime = SPLIT_DAY, min_share: float = 0.002,
                         top_words: int = 25) -> DataFrame:
    """Score posts published from ``split_at`` on with a model trained on earlier posts.

    Features are word presence over words in at least ``min_share`` of the training posts, reduced to
    the ``top_words`` most label-associated by a chi-square test, plus the post language; the
    model is a regularised logistic regression on that short vector. Labels of scored posts
    are never read during training.
    """
    rows = post_table.filter(F.col("possibly_sensitive").isNotNull()).select(
        "post_id",
        "first_published",
        F.coalesce("text", F.lit("")).alias("text"),
        F.concat(F.lit("lang="), F.coalesce("lang", F.lit("none"))).alias("lang_token"),
        F.col("possibly_sensitive").cast("double").alias("label"),
        F.col("possibly_sensitive").alias("flag"),
    ).withColumn("words", F.array_union(F.array_distinct(TX.words(F.col("text"))), F.array("lang_token")))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    train, score = _split(rows, split_at)
    pipeline = Pipeline(
        stages=[
            CountVectorizer(inputCol="words", outputCol="counts", minDF=min_share, vocabSize=50_000, binary=True),
            UnivariateFeatureSelector(
                featuresCol="counts", outputCol="features", labelCol="label", selectionMode="numTopFeatures"
            ).setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(top_words),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=25),
        ]
    )
    model = pipeline.fit(train)
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(score)
    return scored.select(
        "post_id",
        vector_to_array("probability").getItem(1).alias("score"),
        F.col("flag").alias("label"),
    )


def language_identification(post_table: DataFrame, split_at: dt.datetime = SPLIT_DAY) -> DataFrame:
    """Predict each later post's language from its text, trained on the reported languages.

    Features are hashed character 1- to 3-grams of the folded text; the model is multinomial
    naive Bayes, which trains in a single distributed pass.
    """
    rows = post_table.filter(F.col("lang").isNotNull() & (F.col("lang") != "und")).select(
        "post_id", "first_published", "lang", F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("chars", F.split(F.concat(F.lit(" "), TX.folded(F.col("text")), F.lit(" ")), ""))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    train, score = _split(rows, split_at)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="lang", outputCol="label"),
            NGram(n=2, inputCol="chars", outputCol="bi"),
            NGram(n=3, inputCol="chars", outputCol="tri"),
            HashingTF(inputCol="chars", outputCol="f1", numFeatures=1 << 12),
            HashingTF(inputCol="bi", outputCol="f2", numFeatures=1 << 16),
            HashingTF(inputCol="tri", outputCol="f3", numFeatures=1 << 16),
            VectorAssembler(inputCols=["f1", "f2", "f3"], outputCol="features"),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.5, modelType="multinomial"),
        ]
    )
    model = pipeline.fit(train)
    labels = model.stages[0].labels
    names = F.array(*[F.lit(x) for x in labels])
    scored = model.transform(score.withColumn("lang", F.lit(labels[0])))
    return scored.select(
        "post_id",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"),
    ).join(rows.select("post_id", F.col("lang").alias("actual")), "post_id")


def shingle_sets(post_table: DataFrame, width: int = 3) -> DataFrame:
    """``(post_id, shingles)``: the distinct, sorted ``width``-word shingles of each post text;
    posts with fewer than ``width`` words are left out."""
    words = post_table.filter(F.col("text").isNotNull()).select(
        "post_id", TX.words(F.col("text")).alias("w")
    ).filter(F.size("w") >= width)
    shingles = F.transform(
        F.sequence(F.lit(0), F.size("w") - width),
        lambda i: F.array_join(F.slice("w", i + 1, width), " "),
    )
    return words.select("post_id", F.array_sort(F.array_distinct(shingles)).alias("shingles"))


def near_duplicate_posts(post_table: DataFrame, threshold: float = 0.8, bands: int = 10, rows: int = 4) -> DataFrame:
    """Pairs of posts whose 3-word shingle sets have Jaccard similarity of at least ``threshold``.

    Posts with identical shingle sets are grouped first; MinHash signatures (``bands`` x
    ``rows`` hash functions) are computed once per distinct set by a grouped ``min`` over its
    shingles, and sets sharing any band become candidates. Every candidate's Jaccard is then
    computed exactly, so only true pairs are reported; with 10 bands of 4 rows a pair at 0.8
    is missed with probability below 1%. Pairs inside a group of identical sets all have
    similarity 1 and are listed as such.
    """
    sets = stored(shingle_sets(post_table), "shingles").withColumn("set_id", F.sha2(F.array_join("shingles", "\u0001"), 256))
    members = sets.select("post_id", "set_id")
    distinct_sets = sets.groupBy("set_id").agg(F.first("shingles").alias("shingles"))
    k = bands * rows
    signature = (
        distinct_sets.select("set_id", F.explode("shingles").alias("sh"))
        .groupBy("set_id")
        .agg(*[F.min(F.xxhash64("sh", F.lit(i))).alias(f"h{i}") for i in range(k)])
    )
    band_keys = signature.select(
        "set_id",
        F.explode(
            F.array(
                *[F.xxhash64(F.lit(b), *[F.col(f"h{b * rows + j}") for j in range(rows)]) for b in range(bands)]
            )
        ).alias("bucket"),
    ).distinct()
    a = band_keys.select(F.col("set_id").alias("a"), "bucket")
    b = band_keys.select(F.col("set_id").alias("b"), "bucket")
    candidates = a.join(b, "bucket").filter(F.col("a") < F.col("b")).select("a", "b").distinct()
    sa = distinct_sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("sa"))
    sb = distinct_sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("sb"))
    scored = candidates.join(sa, "a").join(sb, "b").select(
        "a",
        "b",
        (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("jaccard"),
    ).filter(F.col("jaccard") >= threshold)
    ma = members.select(F.col("post_id").alias("pa"), F.col("set_id").alias("a"))
    mb = members.select(F.col("post_id").alias("pb"), F.col("set_id").alias("b"))
    across = scored.join(ma, "a").join(mb, "b").select("pa", "pb", "jaccard")
    within = ma.join(mb, ma["a"] == mb["b"]).filter(F.col("pa") < F.col("pb")).select(
        "pa", "pb", F.lit(1.0).alias("jaccard")
    )
    return across.unionByName(within).select(
        F.least("pa", "pb").alias("post_a"), F.greatest("pa", "pb").alias("post_b"), "jaccard"
    )


def heavy_hitter_tokens(post_table: DataFrame, support: float = 0.001) -> DataFrame:
    """Tokens with at least ``support`` of all token occurrences, counted in bounded memory.

    Each task folds its token stream batch by batch into a Misra-Gries summary of
    ``k = 4 / support`` counters; summaries are merged by summing and cutting again at the ``k + 1``-th
    largest count (mergeable summaries, Agarwal et al., PODS 2012). Estimates undercount by at
    most N / (k + 1); a token is reported when its estimate reaches
    ``support - 1 / (k + 1)`` of N, which keeps every token at ``support`` and none
    below half of it.
    """
    k = math.ceil(4 / support)
    tokens = post_table.filter(F.col("text").isNotNull()).select(F.explode(TX.words(F.col("text"))).alias("token"))

    def summarise(batches):
        import pandas as pd

        def _misra_gries(counts, k):
            if len(counts) <= k:
                return counts
            ordered = counts.sort_values(ascending=False)
            kept = ordered.iloc[:k] - ordered.iloc[k]
            return kept[kept > 0]

        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["token"].value_counts()
            summary = _misra_gries(summary.add(counts, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({"token": summary.index.astype(str), "n": summary.values.astype("int64")})

    partial = tokens.mapInPandas(summarise, "token string, n long")
    merged = partial.groupBy("token").agg(F.sum("n").alias("n"))
    cut_row = merged.orderBy(F.desc("n")).limit(k + 1).agg(
        F.when(F.count(F.lit(1)) > k, F.min("n")).otherwise(F.lit(0)).alias("cut")
    )
    total = tokens.agg(F.count(F.lit(1))).scalar()
    cut = cut_row.scalar()
    estimates = merged.select("token", (F.col("n") - cut).alias("count_estimate"))
    floor = (support - 1.0 / (k + 1)) * total
    return estimates.filter((F.col("count_estimate") > 0) & (F.col("count_estimate") >= floor))


def volume_forecast(minute_counts_final: DataFrame, horizon_hours: int = 24, days: int = 7) -> DataFrame:
    """Hourly post volume for the ``horizon_hours`` after the last counted hour.

    Seasonal-naive with a level: each forecast hour takes the mean of the same hour of day over
    up to ``days`` previous days, scaled by how the hourly mean of the last 24 hours compares with
    that of the whole span, so a part day at either end does not count as a quiet one. Output: ``hour``, ``forecast_posts`` and the ``history_days`` behind it.
    """
    hourly = minute_counts_final.groupBy(F.date_trunc("hour", "minute").alias("hour")).agg(
        F.sum("num_tweets").alias("posts")
    )
    last_hour = hourly.agg(F.max("hour")).scalar()
    start = last_hour - F.expr(f"INTERVAL {days} DAYS")
    recent = hourly.filter(F.col("hour") > start)
    profile = recent.groupBy(F.hour("hour").alias("hod")).agg(
        F.avg("posts").alias("mean_posts"), F.countDistinct(F.to_date("hour")).alias("history_days")
    )
    hours = F.timestamp_diff("HOUR", F.min("hour"), F.max("hour")) + 1
    latest = F.sum(F.when(F.col("hour") > last_hour - F.expr("INTERVAL 24 HOURS"), F.col("posts")))
    level = recent.agg((latest / F.least(hours, F.lit(24)) / (F.sum("posts") / hours)).alias("level")).scalar()
    future = recent.agg(F.max("hour").alias("h")).select(
        F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("i"), "h"
    ).select((F.col("h") + F.make_interval(hours=F.col("i"))).alias("hour"))
    return future.join(profile, F.hour("hour") == F.col("hod"), "left").select(
        "hour",
        (F.coalesce("mean_posts", F.lit(0.0)) * F.coalesce(level, F.lit(1.0))).alias("forecast_posts"),
        F.coalesce("history_days", F.lit(0)).cast("bigint").alias("history_days"),
    )
