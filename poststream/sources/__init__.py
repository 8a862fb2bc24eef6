"""Readers for the landed tables and writers for the tables this package produces."""

from poststream.sources.sinks import publish_messages, write_archive, write_counts, write_dead_letters
from poststream.sources.tables import (
    read_author_profiles,
    read_feed_responses,
    read_minute_counts,
    read_post_messages,
    read_raw_schema_fields,
    read_stream_rules,
    read_table,
    table_path,
)

__all__ = [
    "publish_messages",
    "write_archive",
    "write_counts",
    "write_dead_letters",
    "read_author_profiles",
    "read_feed_responses",
    "read_minute_counts",
    "read_post_messages",
    "read_raw_schema_fields",
    "read_stream_rules",
    "read_table",
    "table_path",
]
