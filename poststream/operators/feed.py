"""Operators over landed feed responses: unwrapping, expansions, errors, rule filtering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poststream.functions import text as TX


def first_user(includes: Column | None = None) -> Column:
    """The first included user, null when ``includes`` or its user list is null or empty."""
    if includes is None:
        includes = F.col("includes")
    return F.get(includes.getField("users"), 0)


def unwrap_posts(responses: DataFrame) -> DataFrame:
    """Flat post columns with the first included user embedded (no id comparison)."""
    d = F.col("data")
    user = first_user()
    return responses.filter(d.isNotNull()).select(
        d["id"].alias("id"),
        d["text"].alias("text"),
        d["author_id"].alias("author_id"),
        d["created_at"].alias("created_at"),
        d["lang"].alias("lang"),
        d["possibly_sensitive"].alias("possibly_sensitive"),
        d["organic_metrics"]["like_count"].alias("like_count"),
        d["non_public_metrics"]["impression_count"].alias("impression_count"),
        F.coalesce(F.size(d["referenced_tweets"]), F.lit(0)).cast("int").alias("n_references"),
        user["id"].alias("user_id"),
        user["username"].alias("username"),
    )


def feed_errors(responses: DataFrame) -> DataFrame:
    """One row per reported error, with its position in the response's error list."""
    return responses.select(
        "source_file",
        "line_no",
        "received_at",
        F.col("data").isNotNull().alias("has_post"),
        F.posexplode("errors").alias("position", "e"),
    ).select(
        "source_file",
        "line_no",
        "received_at",
        F.col("position").cast("int").alias("position"),
        F.col("e.title").alias("title"),
        F.col("e.detail").alias("detail"),
        F.col("e.resource_id").alias("resource_id"),
        F.col("e.type").alias("type"),
        "has_post",
    )


def feed_error_summary(errors: DataFrame) -> DataFrame:
    return errors.groupBy(F.to_date("received_at").alias("day"), "title", "has_post").agg(
        F.count(F.lit(1)).alias("errors"),
        F.countDistinct("source_file", "line_no").alias("responses"),
    )


def expand_authors(responses: DataFrame) -> DataFrame:
    """Resolve ``author_id`` to the first included user with that id."""
    d = F.col("data")
    users = F.col("includes.users")
    position = F.array_position(F.transform(users, lambda u: u["id"]), d["author_id"])
    rows = responses.filter(d.isNotNull() & d["author_id"].isNotNull()).select(
        d["id"].alias("post_id"),
        d["author_id"].alias("author_id"),
        F.when(position > 0, F.element_at(users, position.cast("int"))).alias("u"),
        F.coalesce(position == 1, F.lit(False)).alias("author_first"),
    )
    return rows.select(
        "post_id",
        "author_id",
        F.col("u.username").alias("username"),
        F.col("u.verified").alias("verified"),
        F.col("u.public_metrics.followers_count").alias("followers_count"),
        "author_first",
    )


def known_posts(responses: DataFrame) -> DataFrame:
    """Distinct post ids of the feed with the author of their latest landing."""
    d = F.col("data")
    latest = F.max_by(d["author_id"], F.struct("received_at", "source_file", "line_no"))
    return responses.filter(d["id"].isNotNull()).groupBy(d["id"].alias("post_id")).agg(latest.alias("author_id"))


def expand_references(responses: DataFrame) -> DataFrame:
    """One row per referenced post id, resolved against every post seen in the feed."""
    d = F.col("data")
    refs = responses.filter(d.isNotNull()).select(
        d["id"].alias("post_id"), F.posexplode(d["referenced_tweets"]).alias("position", "r")
    ).select(
        "post_id",
        F.col("position").cast("int").alias("position"),
        F.col("r.type").alias("ref_type"),
        F.col("r.id").alias("ref_id"),
    )
    known = known_posts(responses).select(
        F.col("post_id").alias("ref_id"), F.col("author_id").alias("ref_author_id"), F.lit(True).alias("found")
    )
    return refs.join(known, "ref_id", "left").select(
        "post_id",
        "position",
        "ref_type",
        "ref_id",
        F.coalesce("found", F.lit(False)).alias("resolved"),
        "ref_author_id",
    )


def response_user_mismatch(responses: DataFrame) -> DataFrame:
    d = F.col("data")
    users = F.col("includes.users")
    position = F.array_position(F.transform(users, lambda u: u["id"]), d["author_id"])
    case = (
        F.when(users.isNull() | (F.size(users) == 0), F.lit("no_users"))
        .when(position == 1, F.lit("author_first"))
        .when(position > 1, F.lit("author_later"))
        .otherwise(F.lit("author_absent"))
    )
    return responses.filter(d.isNotNull()).groupBy(
        F.to_date("received_at").alias("day"), case.alias("match_case")
    ).agg(F.count(F.lit(1)).alias("responses"))


def first_landings(responses: DataFrame) -> DataFrame:
    """One row per post id: its earliest landing (received_at, source_file, line_no)."""
    d = F.col("data")
    order = F.struct("received_at", "source_file", "line_no")
    return (
        responses.filter(d["id"].isNotNull())
        .groupBy(d["id"].alias("post_id"))
        .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("landings"))
        .select("post_id", "first.source_file", "first.line_no", "first.received_at", "landings")
    )


def matches_terms(text_words: Column, terms: Column) -> Column:
    """True when every rule term is among the text's words."""
    return F.forall(terms, lambda t: F.array_contains(text_words, t))


def filter_by_rule(responses: DataFrame, rule: str) -> DataFrame:
    """Responses whose post text holds every word of ``rule`` (any order, case-folded)."""
    terms = F.array(*[F.lit(t) for t in rule_words(rule)])
    with_words = responses.filter(F.col("data.text").isNotNull()).withColumn(
        "_words", TX.words(F.col("data.text"))
    )
    return with_words.filter(matches_terms(F.col("_words"), terms)).drop("_words")


def rule_words(rule: str) -> list[str]:
    """The distinct words of a rule parameter, folded like post text; empty rules are refused."""
    import unicodedata

    import regex

    found = regex.findall(r"[\p{L}\p{M}\p{Nd}_]+", unicodedata.normalize("NFKC", rule).lower())
    if not found:
        raise ValueError(f"rule {rule!r} has no words to match")
    return list(dict.fromkeys(found))


def feed_to_messages(responses: DataFrame, rule: str) -> DataFrame:
    """Posts matching ``rule`` from responses with a post id and author, tagged with the rule."""
    d = F.col("data")
    kept = filter_by_rule(
        responses.filter(d.isNotNull() & d["id"].isNotNull() & d["author_id"].isNotNull()), rule
    )
    return kept.select(
        d["id"].alias("post_id"),
        d["author_id"].alias("author_id"),
        first_user()["id"].alias("user_id"),
        F.lit(rule).alias("stream_rule"),
        d["text"].alias("text"),
    )


DEFAULT_POST_FIELDS = (
    "id", "text", "author_id", "created_at", "lang", "non_public_metrics", "organic_metrics", "possibly_sensitive",
)
DEFAULT_USER_FIELDS = ("username", "description", "location", "public_metrics", "verified")


def unwrap_response(responses: DataFrame) -> DataFrame:
    """Responses that carry a post, as the post's columns plus ``includes`` and the landing."""
    return responses.filter(F.col("data").isNotNull()).select(
        "source_file", "line_no", "received_at", "data.*", "includes"
    )


def embed_first_user(posts: DataFrame) -> DataFrame:
    """Set ``user`` to the first included user, with no id comparison; null when none."""
    return posts.withColumn("user", first_user())


def select_user_fields(posts: DataFrame, fields=DEFAULT_USER_FIELDS) -> DataFrame:
    """Keep the requested fields of ``user`` (and always its ``id``)."""
    keep = ["id"] + [f for f in fields if f != "id"]
    return posts.withColumn(
        "user", F.when(F.col("user").isNotNull(), F.struct(*[F.col("user")[f].alias(f) for f in keep]))
    )


def select_post_fields(posts: DataFrame, fields=DEFAULT_POST_FIELDS) -> DataFrame:
    """Project the requested post fields; ``referenced_tweets`` and ``user`` pass through when
    present, and a requested field the input lacks becomes a typed null."""
    from poststream.schemas import POST

    types = {f.name: f.dataType for f in POST.fields}
    cols = []
    for f in fields:
        cols.append(F.col(f) if f in posts.columns else F.lit(None).cast(types.get(f, "string")).alias(f))
    extra = [c for c in ("referenced_tweets", "user") if c in posts.columns and c not in fields]
    landing = [c for c in ("source_file", "line_no", "received_at") if c in posts.columns]
    return posts.select(*landing, *cols, *extra)


def tag_rule(posts: DataFrame, rule: str) -> DataFrame:
    """Set ``stream_rule`` to the rule text, replacing any earlier value."""
    return posts.withColumn("stream_rule", F.lit(rule))


def message_attributes(posts: DataFrame) -> DataFrame:
    """Add ``attributes`` with the post's ``id`` and ``author_id``; both must be present."""
    return posts.withColumn(
        "attributes", F.create_map(F.lit("id"), F.col("id"), F.lit("author_id"), F.col("author_id"))
    )


def encode_payloads(posts: DataFrame, columns) -> DataFrame:
    """Add ``value``: the listed columns serialised as one UTF-8 JSON object, nulls kept."""
    return posts.withColumn(
        "value", F.encode(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), "UTF-8")
    )
