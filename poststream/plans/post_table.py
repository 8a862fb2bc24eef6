"""Queries over the post table: the latest version of every post in the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poststream.operators import authors, post_analytics as PA, posts
from poststream.operators.parsing import parsed_messages
from poststream.sources import read_author_profiles, read_post_messages


def _posts(spark: SparkSession, root: str, *fields: str) -> DataFrame:
    return posts.posts(read_post_messages(spark, root), *fields)


def top_authors_by_posts(spark: SparkSession, root: str) -> DataFrame:
    """The hundred authors with most distinct posts, with their deliveries and share."""
    messages = read_post_messages(spark, root)
    return PA.top_authors_by_posts(posts.posts(messages, "author_id"), parsed_messages(messages))


def engagement_by_author(spark: SparkSession, root: str) -> DataFrame:
    return PA.engagement_by_author(_posts(spark, root, "author_id", "like_count", "reply_count", "retweet_count", "impression_count"))


def top_liked_posts_daily(spark: SparkSession, root: str) -> DataFrame:
    return PA.top_liked_posts_daily(_posts(spark, root, "author_id", "like_count"))


def language_mix_hourly(spark: SparkSession, root: str) -> DataFrame:
    return PA.language_mix_hourly(_posts(spark, root, "lang"))


def sensitive_share_daily(spark: SparkSession, root: str) -> DataFrame:
    return PA.sensitive_share_daily(_posts(spark, root, "lang", "possibly_sensitive"))


def author_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return PA.author_cohort_retention(_posts(spark, root, "author_id"))


def approx_like_quantiles_by_lang(spark: SparkSession, root: str) -> DataFrame:
    return PA.approx_like_quantiles_by_lang(_posts(spark, root, "lang", "like_count"))


def hashtag_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    return PA.hashtag_counts_hourly(PA.post_hashtags(_posts(spark, root, "author_id", "text")))


def top_hashtags_daily(spark: SparkSession, root: str) -> DataFrame:
    return PA.top_hashtags_daily(PA.post_hashtags(_posts(spark, root, "author_id", "text")))


def trending_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return PA.trending_hashtags(PA.post_hashtags(_posts(spark, root, "author_id", "text")))


def hashtag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return PA.hashtag_cooccurrence(_posts(spark, root, "text"))


def mention_counts(spark: SparkSession, root: str) -> DataFrame:
    return PA.mention_counts(PA.post_mentions(_posts(spark, root, "author_id", "text")))


def mention_edges_resolved(spark: SparkSession, root: str) -> DataFrame:
    directory = authors.author_profile_latest(read_author_profiles(spark, root))
    return PA.mention_edges_resolved(PA.post_mentions(_posts(spark, root, "author_id", "text")), directory)


def token_frequencies_by_lang(spark: SparkSession, root: str) -> DataFrame:
    return PA.token_frequencies_by_lang(_posts(spark, root, "lang", "text"))


def exact_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    return PA.exact_duplicate_texts(_posts(spark, root, "author_id", "text"))
