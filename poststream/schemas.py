"""Declared schemas of the landed tables and of the tables this package writes.

Reading against a declared schema keeps plans stable when a file lacks a column and avoids a
schema-inference pass over the data.
"""

from pyspark.sql import types as T

PUBLIC_METRICS = T.StructType([
    T.StructField("followers_count", T.LongType()),
    T.StructField("following_count", T.LongType()),
    T.StructField("tweet_count", T.LongType()),
    T.StructField("listed_count", T.LongType()),
])

USER = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("public_metrics", PUBLIC_METRICS),
])

REFERENCE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("id", T.StringType()),
])

POST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("possibly_sensitive", T.BooleanType()),
    T.StructField("non_public_metrics", T.StructType([
        T.StructField("impression_count", T.LongType()),
    ])),
    T.StructField("organic_metrics", T.StructType([
        T.StructField("like_count", T.LongType()),
        T.StructField("reply_count", T.LongType()),
        T.StructField("retweet_count", T.LongType()),
    ])),
    T.StructField("referenced_tweets", T.ArrayType(REFERENCE)),
])

INCLUDED_POST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("created_at", T.StringType()),
])

FEED_ERROR = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("resource_id", T.StringType()),
    T.StructField("type", T.StringType()),
])

FEED_RESPONSES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("data", POST),
    T.StructField("includes", T.StructType([
        T.StructField("users", T.ArrayType(USER)),
        T.StructField("tweets", T.ArrayType(INCLUDED_POST)),
    ])),
    T.StructField("errors", T.ArrayType(FEED_ERROR)),
])

POST_MESSAGES = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("delivery_attempt", T.IntegerType()),
])

AUTHOR_PROFILES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("public_metrics", PUBLIC_METRICS),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("protected", T.BooleanType()),
])

STREAM_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("stream_rule", T.StringType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("tag", T.StringType()),
])

RAW_SCHEMA_FIELDS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("description", T.StringType()),
])

MINUTE_COUNTS = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("num_tweets", T.StringType()),
])

COUNT_APPENDS = T.StructType([
    T.StructField("append_id", T.LongType()),
    T.StructField("appended_at", T.TimestampType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("num_tweets", T.StringType()),
])

# Narrow read of feed responses for following posts by their id.
FEED_RESPONSES_POSTS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("data", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("author_id", T.StringType()),
    ])),
])

TABLES = {
    "post_messages": POST_MESSAGES,
    "feed_responses": FEED_RESPONSES,
    "author_profiles": AUTHOR_PROFILES,
    "stream_rules": STREAM_RULES,
    "raw_schema_fields": RAW_SCHEMA_FIELDS,
    "minute_counts": MINUTE_COUNTS,
    "count_appends": COUNT_APPENDS,
}

# The enriched post as published: a post, its embedded user and the rule it was tagged with.
# Narrow read of feed responses for jobs that only need to know whether a post is present,
# its ids, the included users' ids and the errors.
FEED_RESPONSES_ENVELOPE = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("data", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("author_id", T.StringType()),
    ])),
    T.StructField("includes", T.StructType([
        T.StructField("users", T.ArrayType(T.StructType([T.StructField("id", T.StringType())]))),
    ])),
    T.StructField("errors", T.ArrayType(FEED_ERROR)),
])

# Narrow read of feed responses for resolving references between posts.
FEED_RESPONSES_REFERENCES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("data", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("author_id", T.StringType()),
        T.StructField("referenced_tweets", T.ArrayType(REFERENCE)),
    ])),
])

# Narrow read of feed responses for flattening posts: included users' id and username only.
FEED_RESPONSES_UNWRAP = T.StructType([
    T.StructField("data", POST),
    T.StructField("includes", T.StructType([
        T.StructField("users", T.ArrayType(T.StructType([
            T.StructField("id", T.StringType()),
            T.StructField("username", T.StringType()),
        ]))),
    ])),
])

# Narrow read of feed responses for resolving authors among the included users.
FEED_RESPONSES_AUTHORS = T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("author_id", T.StringType()),
    ])),
    T.StructField("includes", T.StructType([
        T.StructField("users", T.ArrayType(T.StructType([
            T.StructField("id", T.StringType()),
            T.StructField("username", T.StringType()),
            T.StructField("verified", T.BooleanType()),
            T.StructField("public_metrics", T.StructType([T.StructField("followers_count", T.LongType())])),
        ]))),
    ])),
])
