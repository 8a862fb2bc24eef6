"""Analytics over the post table (the latest version of each post)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poststream.functions import text as TX

QUANTILES = (0.5, 0.9, 0.99)


def top_authors_by_posts(post_table: DataFrame, deliveries: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` authors with the most distinct posts; ``deliveries`` counts their valid
    deliveries by the author attribute. Ranking is a top-k over one row per author: each task
    keeps only its best ``k`` before the final merge, so the hot author costs nothing extra."""
    authored = post_table.filter(F.col("author_id").isNotNull())
    total = post_table.agg(F.count(F.lit(1))).scalar()
    per_author = authored.groupBy("author_id").agg(F.count(F.lit(1)).alias("posts"))
    top = per_author.orderBy(F.desc("posts"), F.asc("author_id")).limit(k)
    sent = deliveries.select(F.col("attributes")["author_id"].alias("author_id")).groupBy("author_id").agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("posts"), F.asc("author_id"))).cast("int")
    )
    return ranked.join(sent, "author_id", "left").select(
        "rank",
        "author_id",
        "posts",
        F.coalesce("deliveries", F.lit(0)).alias("deliveries"),
        (F.col("posts") / total).alias("share"),
    )


def engagement_by_author(post_table: DataFrame) -> DataFrame:
    return (
        post_table.filter(F.col("author_id").isNotNull())
        .groupBy("author_id")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.coalesce(F.sum("like_count"), F.lit(0)).alias("likes"),
            F.coalesce(F.sum("reply_count"), F.lit(0)).alias("replies"),
            F.coalesce(F.sum("retweet_count"), F.lit(0)).alias("reposts"),
            F.sum("impression_count").alias("impressions"),
        )
        .withColumn("likes_per_post", F.col("likes") / F.col("posts"))
    )


def top_per_day(rows: DataFrame, day_col: str, order, k: int) -> DataFrame:
    """Keep ranks 1..k per day under ``order``; a filter on ``row_number`` right above a window
    lets Spark keep only the best ``k`` rows of each day in every task before shuffling."""
    w = Window.partitionBy(day_col).orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def top_liked_posts_daily(post_table: DataFrame, k: int = 10) -> DataFrame:
    rows = post_table.filter(F.col("like_count").isNotNull()).select(
        F.to_date("first_published").alias("day"), "post_id", "author_id", "like_count"
    )
    return top_per_day(rows, "day", [F.desc("like_count"), F.asc("post_id")], k).select(
        "day", "rank", "post_id", "author_id", "like_count"
    )


def language_mix_hourly(post_table: DataFrame) -> DataFrame:
    per = post_table.groupBy(F.date_trunc("hour", "first_published").alias("hour"), "lang").agg(
        F.count(F.lit(1)).alias("posts")
    )
    return per.withColumn("share", F.col("posts") / F.sum("posts").over(Window.partitionBy("hour")))


def sensitive_share_daily(post_table: DataFrame) -> DataFrame:
    per = post_table.groupBy(F.to_date("first_published").alias("day"), "lang").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("possibly_sensitive"), True)).alias("flagged"),
        F.count(F.when(F.col("possibly_sensitive").isNull(), True)).alias("unknown"),
    )
    known = F.col("posts") - F.col("unknown")
    return per.withColumn("share", F.when(known > 0, F.col("flagged") / known))


def author_cohort_retention(post_table: DataFrame) -> DataFrame:
    active = (
        post_table.filter(F.col("author_id").isNotNull())
        .select("author_id", F.to_date("first_published").alias("day"))
        .distinct()
    )
    cohorts = active.groupBy("author_id").agg(F.min("day").alias("cohort_day"))
    sizes = cohorts.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(cohorts, "author_id")
        .groupBy("cohort_day", F.datediff("day", "cohort_day").cast("int").alias("day_offset"))
        .agg(F.count(F.lit(1)).alias("active"))
        .join(sizes, "cohort_day")
        .select("cohort_day", "day_offset", "cohort_size", "active")
    )


def approx_like_quantiles_by_lang(post_table: DataFrame, accuracy: int = 10000) -> DataFrame:
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per = post_table.filter(F.col("like_count").isNotNull()).groupBy("lang").agg(
        F.count(F.lit(1)).alias("posts"), F.percentile_approx("like_count", qs, accuracy).alias("est")
    )
    return per.select("lang", "posts", F.posexplode("est").alias("i", "like_estimate")).select(
        "lang",
        F.element_at(qs, F.col("i") + 1).alias("q"),
        "posts",
        F.col("like_estimate").cast("bigint").alias("like_estimate"),
    )


def post_hashtags(post_table: DataFrame) -> DataFrame:
    """One row per post and distinct hashtag (NFKC-folded, lower case)."""
    return post_table.filter(F.col("text").isNotNull()).select(
        "post_id", "author_id", "first_published", F.explode(TX.hashtags(F.col("text"))).alias("tag")
    )


def hashtag_counts_hourly(tags: DataFrame) -> DataFrame:
    return tags.groupBy(F.date_trunc("hour", "first_published").alias("hour"), "tag").agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("author_id").alias("authors")
    )


def top_hashtags_daily(tags: DataFrame, k: int = 10) -> DataFrame:
    per = tags.groupBy(F.to_date("first_published").alias("day"), "tag").agg(
        F.countDistinct("post_id").alias("posts")
    )
    return top_per_day(per, "day", [F.desc("posts"), F.asc("tag")], k).select("day", "rank", "tag", "posts")


def trending_hashtags(tags: DataFrame, hours: int = 24, min_posts: int = 5, factor: float = 3.0) -> DataFrame:
    """Tag-hours at least ``factor`` times the tag's mean over the previous ``hours`` hours.

    Each tag-hour count is scattered to the ``hours`` later hours it is history for and summed
    per target, so missing hours count as zero without generating a dense tag-by-hour grid.
    """
    hourly = hashtag_counts_hourly(tags).select(
        "tag", (F.unix_seconds("hour") / 3600).cast("long").alias("h"), "posts"
    )
    scattered = hourly.select(
        "tag", "h", "posts", F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("step")
    ).select("tag", (F.col("h") + F.col("step")).alias("h"), F.col("posts").alias("past"))
    baseline = scattered.groupBy("tag", "h").agg((F.sum("past") / F.lit(float(hours))).alias("baseline"))
    joined = hourly.filter(F.col("posts") >= min_posts).join(baseline, ["tag", "h"], "left")
    base = F.coalesce("baseline", F.lit(0.0))
    return joined.filter(F.col("posts") >= F.lit(factor) * base).select(
        "tag", F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "posts", base.alias("baseline")
    )


def unordered_pairs(items):
    """Every pair ``(a, b)`` with ``a < b`` from a sorted array of distinct values."""
    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.size(items) - 1),
            lambda i: F.transform(
                F.slice(items, i + 2, F.size(items)),
                lambda b: F.struct(F.element_at(items, i + 1).alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )


def hashtag_cooccurrence(post_table: DataFrame, min_posts: int = 2) -> DataFrame:
    """Pairs of tags used in the same post. Pairs come from each post's own short tag list,
    so no shuffle happens before the final count, which combines map-side."""
    tags = post_table.filter(F.col("text").isNotNull()).select(
        F.array_sort(TX.hashtags(F.col("text"))).alias("tags")
    ).filter(F.size("tags") >= 2)
    pairs = tags.select(F.explode(unordered_pairs(F.col("tags"))).alias("p")).select("p.tag_a", "p.tag_b")
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts")).filter(F.col("posts") >= min_posts)


def post_mentions(post_table: DataFrame) -> DataFrame:
    return post_table.filter(F.col("text").isNotNull()).select(
        "post_id", "author_id", F.explode(TX.mentions(F.col("text"))).alias("handle")
    )


def mention_counts(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy("handle").agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("author_id").alias("authors")
    )


def mention_edges_resolved(mentions: DataFrame, directory: DataFrame) -> DataFrame:
    """Resolve each handle through a user directory keyed by lower-cased username.

    ``directory`` has one row per user id (``id``, ``username``). Keys shared by two or more ids
    are ambiguous and resolve to nothing. The key table has one row per distinct username, so
    the join is an ordinary equi-join that Catalyst may broadcast when it is small.
    """
    keys = directory.select(F.lower("username").alias("handle"), "id").groupBy("handle").agg(
        F.count(F.lit(1)).alias("ids"), F.min("id").alias("id")
    )
    joined = mentions.join(keys, "handle", "left")
    return joined.select(
        "post_id",
        "author_id",
        "handle",
        F.when(F.col("ids") == 1, F.col("id")).alias("mentioned_id"),
        F.coalesce(F.col("ids") >= 2, F.lit(False)).alias("ambiguous"),
    )


def token_frequencies_by_lang(post_table: DataFrame) -> DataFrame:
    """Occurrences of each word per language, and the posts that hold it.

    The post table has one row per post, so a word's first place in the sorted words of a row
    stands for the post. Both counts combine map-side and only words per language are shuffled.
    """
    words = post_table.filter(F.col("text").isNotNull()).select(
        "lang", F.sort_array(TX.words(F.col("text"))).alias("words")
    )
    # The outer form keeps a text without words until the next filter. For the inner form Spark adds a
    # filter on the size of the list, which folds and splits every text a second time.
    tokens = words.select("lang", "words", F.posexplode_outer("words").alias("i", "token")).filter(F.col("token").isNotNull())
    repeated = F.get("words", F.col("i") - 1).eqNullSafe(F.col("token"))
    return tokens.groupBy("lang", "token").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count(F.when(~repeated, True)).alias("posts")
    )


def normalise_for_duplicates(text):
    """NFKC, lower case, squeezed white space, then a leading ``rt @handle:`` marker removed."""
    return F.regexp_replace(TX.squeeze_space(TX.folded(text)), TX.RETWEET_PREFIX, "")


def exact_duplicate_texts(post_table: DataFrame) -> DataFrame:
    norm = post_table.filter(F.col("text").isNotNull()).select(
        "post_id", "author_id", "first_published", normalise_for_duplicates(F.col("text")).alias("norm")
    )
    grouped = norm.groupBy("norm").agg(
        F.count(F.lit(1)).alias("posts"),
        F.countDistinct("author_id").alias("authors"),
        F.min_by("post_id", F.struct("first_published", "post_id")).alias("first_post_id"),
    )
    return grouped.filter(F.col("posts") >= 2).select(
        F.sha2(F.encode("norm", "UTF-8"), 256).alias("text_hash"), "posts", "authors", "first_post_id"
    )

